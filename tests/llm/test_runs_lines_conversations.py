"""Periodic runs, shared lines and conversation repair against brute force, on small rows built here."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from starloom.llm.conversation_repair import conversation_edits, summarise_repairs
from starloom.llm.line_dedup import drop_lines_of_documents, drop_shared_lines
from starloom.llm.perfect_hash import PerfectHash
from starloom.llm.periodic_runs import find_runs, inverse, runs_of_texts, summarise_runs, transform

DOCS = "doc_id long, text string, runs string, n_lines string, row string"


def slow_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start:start + length]
            smallest = all(any(own[i] != own[i + p] for i in range(length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts(n):
    rng = random.Random(1)
    for _ in range(n):
        words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(120))]
        if words and rng.random() < 0.7:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randrange(3, 11)
            words[a:] = [words[a + i % p] for i in range(len(words) - a)]
        yield [str(w).encode() for w in words]


def test_transforms_are_exact():
    rows = np.random.default_rng(0).integers(0, 2013265921, (3, 32)).astype(np.uint64)
    assert (inverse(transform(rows)) == rows).all()


def test_runs_match_brute_force():
    texts = list(repetitive_texts(400))
    assert [[tuple(r) for r in own.tolist()] for own in runs_of_texts(texts)] == list(map(slow_runs, texts))


def test_a_long_text_of_one_word_is_one_run():
    assert [own.tolist() for own in runs_of_texts([[b"a"] * 40_000, [b"a"] * 5])] == [[[0, 40_000, 1]], []]


def test_run_summaries(spark):
    texts = [b" ".join(t).decode() for t in repetitive_texts(60)] + [None, "", " \t", "x\u00a0y " * 6 + "end"]
    docs = spark.createDataFrame([(i, t, "clash", None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in summarise_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = slow_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert got[i][1:] == (len(runs), *most, most[1] and 1000 * most[1] // most[2],
                              sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                              sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert summarise_runs(docs.limit(0)).count() == 0
    left = docs.filter("doc_id = 63").select(find_runs("text").alias("found")).first().found
    assert left == ([(0, 6, 1)], "x\u00a0y end")


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(2).integers(0, 2 ** 63, 50_000).astype(np.uint64))
    built = PerfectHash.of(keys)
    assert sorted(built.numbers(keys)) == list(range(len(keys)))
    assert len(built.words) * 64 < 4 * len(keys)
    other = built.numbers(keys + np.uint64(1))
    assert other.max() < len(keys)
    assert (PerfectHash.of(keys[:0]).numbers(keys) == -1).all()


def documents_with_shared_lines():
    rng = random.Random(4)
    shared = ["".join(rng.choice("abcdefg ") for _ in range(n)) + "x" for n in (38, 39, 40, 60, 300)]
    own = lambda: "".join(rng.choice("hijklmn ") for _ in range(50))
    odd = lambda line: rng.choice([line, line.upper(), f"\t {line}\r"])
    texts = ["\n".join(rng.choices([own(), *map(odd, shared)], k=rng.randrange(1, 12))) for _ in range(60)]
    texts += [None, "", "\n\n", "é" * 40, "É" * 40, shared[3], shared[3] + "\n" + shared[3]]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, (None, shared[4]), (3, shared[3]), (66, shared[3])]


@pytest.mark.parametrize("most_bytes", [1, 96 << 20])       # one shard for each pass, and all at once
def test_shared_lines_match_brute_force(spark, most_bytes):
    rows = documents_with_shared_lines()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-1 if i is None else i)
    want = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5
                or max(holders[key(x)]) == (-1 if i is None else i)]
        want[i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept), "clash"] += 1
    docs = spark.createDataFrame([(i, t, "-", "-", "clash") for i, t in rows], DOCS)
    got = drop_shared_lines(docs, shard_lines=1, most_bytes=most_bytes)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.row) for r in got.collect()) == want
    assert sum(r[3] for r in want) > 50
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_lines_of_stored_documents(spark, tmp_root):
    line = "Subscribe to our made-up newsletter for more stories"
    rows = [(i, f"{line}\nstory {i}") for i in range(6)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_root}/documents.parquet")
    got = {r.doc_id: r[1:] for r in drop_lines_of_documents(spark, tmp_root).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got == {i: (2, int(i < 5), sha(t if i == 5 else f"story {i}")) for i, t in rows}


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        last = re.findall("[^\x20\x09-\x0d]", text)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen
                   else "truncated" if last[0] not in ".!?" else "sound")
        seen.add((role, text))
    return out


def slow_repair(turns):
    """The least (cost, audit) and the repaired turns, by trying every edit from every turn on."""
    faults = faults_of(turns)
    follows = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}

    @cache
    def rest(i, before, inserts):
        ways = [(0, "", ())] if i == len(turns) and before in ("", "a") else []

        def go(cost, letter, initial, turn, to, n):
            if initial is None or (before, initial) in follows:
                more = rest(to, before if initial is None else initial, n)
                if more:
                    ways.append((cost + more[0], letter + more[1], (() if turn is None else (turn,)) + more[2]))

        if inserts < 3:
            for name in ("user", "assistant"):
                go(5, "I", name[0], (name, ""), i, inserts + 1)
        if i < len(turns):
            (role, text), stay = turns[i], 5 * (faults[i] == "truncated")
            go(2, "D", None, None, i + 1, 0)
            if faults[i] in ("sound", "truncated"):
                go(stay, "K", role[:1], (role, text), i + 1, 0)
                for name in ("user", "assistant"):
                    go(stay + 1, "R", name[0], (name, text), i + 1, 0)
        return min(ways, default=None)

    return rest(0, "", 0)


def test_repairs_match_brute_force(spark):
    rng = random.Random(8)
    # Made-up turns with every kind of fault.
    texts = ["Yes.", "No!", "Why?", "cut o", " \t", "", None, "Fine. \n", "So be it.", "Go on.", "Stop."]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""]),
             rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}.")
            for c in range(250) for _ in range(rng.randrange(1, 10))]
    rows = list({row[:2]: row for row in rows}.values())        # one turn for each number
    rows += [(300, 1, "user", "Hm."), (300, 1, "user", "Hm."), (300, 2, "assistant", "Ah.")]
    rows += [(301, i, "user", f"Again {i}.") for i in range(700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    edits = conversation_edits(turns)
    got = {r.conversation: r for r in summarise_repairs(edits).collect()}
    by_name = defaultdict(list)
    for c, t, role, text in rows:
        by_name[c].append((t is not None, t or 0, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(by_name)
    for c, own in by_name.items():
        own.sort(key=lambda x: x[:2])
        plain = [x[2:] for x in own]
        faults = Counter(faults_of(plain))
        numbers = [x[1] for x in own if x[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        r = got[c]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (
            gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal)
        if c == 301:
            assert (r.cost, len(r.audit)) == (350, 700)
            continue
        cost, audit, repaired = slow_repair(plain)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    assert summarise_repairs(conversation_edits(turns.limit(0))).count() == 0
