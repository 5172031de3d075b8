"""Detection of periodic runs: stretches of words that repeat the same few words over and over.

A run is a maximal stretch of words that agree with those ``period`` places
further on, and whose smallest such period fits into it four times or more.
Candidates come from a block convolution at dyadic scales:

* At scale b, the words are cut into blocks of b.  A run with a period from b to
  2b-1 holds two neighbouring blocks that recur one period later.
* Where a block recurs in the 2b words after it, the sum of squared differences
  of word numbers is zero.  One number-theoretic transform gives these sums for
  all distances at once, exactly, in n log b steps for a scale.
* Two neighbouring blocks that recur at one distance seed a run.  The words before
  and after them are compared one by one to find its ends.

Scales go up, so a run is found at its smallest period first, and seeds that lie
in it at a multiple of that period are passed over.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = 2013265921              # 15 * 2^27 + 1; products of two residues fit 64 bits
ROOT = 31                       # generates all residues other than 0
TIMES = 4                       # how often a period fits into its run
SHORTEST = 6
AT_ONCE = 1 << 18               # numbers in one transform, which bounds a task's memory
RUNS = "array<struct<start long, length long, period long>>"


@cache
def _powers(size: int) -> list[np.ndarray]:
    """For each step of a transform of ``size`` numbers, the powers of its root of unity."""
    powers = []
    while size > 1:
        root, own = pow(ROOT, (PRIME - 1) // size, PRIME), [1]
        for _ in range(size // 2 - 1):
            own.append(own[-1] * root % PRIME)
        powers.append(np.array(own, np.uint64))
        size //= 2
    return powers


def _reduced(sums: np.ndarray) -> np.ndarray:
    """Sums of two residues as residues: a difference below zero wraps to a huge number."""
    return np.minimum(sums, sums - np.uint64(PRIME))


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    shape, p = rows.shape, np.uint64(PRIME)
    for power in _powers(shape[1]):
        pair = rows.reshape(shape[0], -1, 2, len(power))
        low, high = pair[:, :, 0], pair[:, :, 1]
        rows = np.empty(pair.shape, np.uint64)
        rows[:, :, 0] = _reduced(low + high)
        np.remainder((low + p - high) * power, p, out=rows[:, :, 1])
    return rows.reshape(shape)


def inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    shape, p = rows.shape, np.uint64(PRIME)
    for power in reversed(_powers(shape[1])):
        back = np.concatenate([power[:1], p - power[:0:-1]])       # the powers of the inverse root
        pair = rows.reshape(shape[0], -1, 2, len(power))
        low, high = pair[:, :, 0], pair[:, :, 1] * back % p
        rows = np.stack([_reduced(low + high), _reduced(low + p - high)], axis=2)
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % p


def next_equal(words: np.ndarray) -> np.ndarray:
    """How far it is from each word to its next occurrence; the number of words if there is none."""
    order = np.argsort(words, kind="stable")
    gap = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return gap


def block_matches(words: np.ndarray, gap: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance): where each block of ``b`` words recurs ``b`` to ``2b-1`` words later.

    Blocks with a word that does not recur so soon (see ``next_equal``) need no
    transform.  Differences are summed modulo a prime; the words themselves are
    compared when a run is extended, so a sum that is a multiple of it does no harm.
    """
    whole = len(words) // b * b
    blocks = np.flatnonzero(gap[:whole].reshape(-1, b).max(1) < 2 * b)
    padded = np.concatenate([words, np.full(3 * b, -1)]) % PRIME    # the padding matches no word
    found = []
    step = max(1, AT_ONCE // (2 * b))
    for some in (blocks[i:i + step] for i in range(0, len(blocks), step)):
        block = padded[some[:, None] * b + np.arange(b)]
        after = padded[some[:, None] * b + np.arange(b, 3 * b)]
        squares = np.cumsum(np.pad(after * after % PRIME, ((0, 0), (1, 0))), axis=1)
        wanted = (block * block % PRIME).sum(1)[:, None] + squares[:, b:2 * b] - squares[:, :b]
        turned = np.zeros(after.shape, np.uint64)
        turned[:, 0], turned[:, b + 1:] = block[:, 0], block[:, :0:-1]      # the block, backwards
        products = inverse(transform(turned) * transform(after.astype(np.uint64)) % np.uint64(PRIME))
        row, distance = np.nonzero(wanted % PRIME == 2 * products[:, :b].astype(np.int64) % PRIME)
        found.append((some[row], distance + b))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def agreeing(words: np.ndarray, at: np.ndarray, lag: np.ndarray, most: int, way: int) -> np.ndarray:
    """How many words from ``at`` on (``way`` 1 or -1) equal those ``lag`` later, up to ``most``."""
    total = np.zeros(len(at), np.int64)
    live = np.arange(len(at))
    for i in range(most):
        one = at[live] + way * i
        inside = (one >= 0) & (one + lag[live] < len(words))
        same = inside.copy()
        same[inside] = words[one[inside]] == words[(one + lag[live])[inside]]
        live = live[same]
        total[live] += 1
        if not len(live):
            break
    return total


def periodic_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of the word numbers ``words`` as rows (start, length, period), by start, then period.

    ``longest`` bounds the length of a run, if the caller knows a bound.
    """
    runs, gap = np.zeros((0, 3), np.int64), next_equal(words)
    b = 1
    while TIMES * b <= (len(words) if longest is None else longest):
        block, lag = block_matches(words, gap, b)
        # Chains of neighbouring blocks that recur at one distance.
        order = np.lexsort((block, lag))
        block, lag = block[order], lag[order]
        new = np.concatenate([[True], (lag[1:] != lag[:-1]) | (block[1:] != block[:-1] + 1)])[:len(lag)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(lag))[:len(first)] - 1
        long = last > first
        start, end, lag = block[first[long]] * b, (block[last[long]] + 1) * b, lag[first[long]]
        if len(runs):
            # At most one run of a smaller period spans a chain and its recurrence: the one that reaches furthest.
            reach = runs[np.maximum.accumulate(np.where(
                runs[:, 0] + runs[:, 1] >= np.maximum.accumulate(runs[:, 0] + runs[:, 1]), np.arange(len(runs)), 0))]
            at = np.searchsorted(runs[:, 0], start, "right") - 1
            inside = (at >= 0) & (reach[at].sum(1) - reach[at, 2] >= end + lag) & (lag % reach[at, 2] == 0)
            start, end, lag = start[~inside], end[~inside], lag[~inside]
        start, end = (start - agreeing(words, start - 1, lag, len(words), -1),
                      end + agreeing(words, end, lag, len(words), 1))
        found = np.column_stack([start, end - start + lag, lag])
        found = found[found[:, 1] >= np.maximum(SHORTEST, TIMES * lag)]
        runs = np.unique(np.concatenate([runs, found]), axis=0)
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        b *= 2
    return runs


def runs_of_texts(texts: Iterable[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words.

    Texts are searched together, as many as fit a fixed number of words, and only
    these are held.  Between them stands a word of its own, so no run crosses.
    """
    found, starts, numbers, number, size = [], [], [], {}, 0

    def search():
        runs = periodic_runs(np.concatenate(numbers), max(map(len, numbers)))
        cuts = np.searchsorted(runs[:, 0], starts[1:])
        found.extend(own - [start, 0, 0] for start, own in zip(starts, np.split(runs, cuts)))

    for own in texts:
        if starts and size + len(own) >= AT_ONCE:
            search()
            starts, numbers, number, size = [], [], {}, 0
        own = [*own, len(starts)]
        numbers.append(np.fromiter(map(number.setdefault, own, count(size)), np.int64, len(own)))
        starts.append(size)
        size += len(own)
    if starts:
        search()
    return found


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space; a null text has none."""
    return (text or "").encode("utf-8", "replace").split()


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that are not repeats: those in no run, or only in the first period of one."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period:start + length] = False
    return [w for w, k in zip(words, keep) if k]


def find_runs(text: str | Column) -> Column:
    """The periodic runs of a text, and the text with every run cut down to its first period.

    A struct of ``runs``, an array of (start, length, period) in words from 0 and in
    order of start, then period; and ``collapsed``, the words left, joined by one
    space.  Both are empty for null texts.
    """
    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        runs = runs_of_texts(split_words(t) for t in texts)
        return pd.DataFrame({
            "runs": pd.Series([[{"start": s, "length": n, "period": p} for s, n, p in own.tolist()] for own in runs],
                              dtype=object),
            "collapsed": pd.Series([b" ".join(without_repeats(split_words(t), own)).decode()
                                    for t, own in zip(texts, runs)], dtype=object)})

    return found(text)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs: their number, the one that repeats most often, and hashes of all and of the rest.

    ``exponent_milli`` is how often the period fits into the run, in thousandths.
    """
    rows = (docs.select("doc_id", find_runs("text").alias("found"))
            .select("doc_id", "found.runs", F.sha2(F.col("found.collapsed").cast("binary"), 256)
                    .alias("collapsed_sha256")))
    # Exponents are compared as exact fractions, without dividing.
    ahead = lambda a, b: ((a["length"] * b["period"] > b["length"] * a["period"])
                          | ((a["length"] * b["period"] == b["length"] * a["period"])
                             & (F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"]))))
    most = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(ahead(run, best), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return (rows.withColumn("most", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
                    "collapsed_sha256"))
