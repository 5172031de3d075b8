"""SimHash near-duplicates by an exact comparison of all fingerprints in tiles.

A fingerprint has one bit for each bit of the shingles' hashes, set where most
shingles have it set, so texts that share most shingles differ in few bits.
Equal fingerprints are merged first.  The rest are sorted by their population
counts and compared tile by tile with exclusive-or and bit counts.  Two
fingerprints differ in at least as many bits as their population counts do, and
the same holds for each quarter of the bits; tiles whose counts lie further
apart than the radius are skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.blocks import compare_near_blocks, sorted_blocks
from starloom.llm.disjoint_sets import DisjointSets
from starloom.operators.components import link_components
from starloom.session import checkpoint_root, written

TILE = 256


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit number.

    ASCII letters are lower-cased, words are split at ASCII white space.  A text
    with fewer words than a shingle is one shingle; without words (or null) it
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words)) - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                          zip(starts[:len(words) - k].tolist(), ends[k:].tolist())), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    half = bits.sum(0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(half, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str | Column, shingle: int = 4) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def quarter_counts(prints: np.ndarray) -> np.ndarray:
    """The population count of each 16-bit quarter."""
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4))


def near_links(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join everything within ``radius`` in sorted prints ``a`` (and ``b``).

    At most one link for each print: (print, another of its group).
    """
    prints = a if b is None else np.concatenate([a, b])
    sets = DisjointSets(len(prints))
    cut = lambda start, end: [(i, min(i + TILE, end)) for i in range(start, end, TILE)]
    left = cut(0, len(a))
    right = left if b is None else cut(len(a), len(prints))
    counts = quarter_counts(prints).astype(np.int16)
    box = lambda tiles: (np.array([counts[i:j].min(0) for i, j in tiles]),
                         np.array([counts[i:j].max(0) for i, j in tiles]))
    low, high = box(right)
    for (i, j), lo, hi in zip(left, *box(left)):
        gap = np.maximum(0, np.maximum(low - hi, lo - high)).sum(1)
        column = prints[i:j, None]
        for t in np.flatnonzero(gap <= radius):
            k, m = right[t]
            if b is not None or k >= i:
                row, col = np.nonzero(np.bitwise_count(column ^ prints[k:m]) <= radius)
                sets.link(row + i, col + k)
    one, other = sets.links()
    return prints[one], prints[other]


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id",
                   text: str = "text", rows_per_block: int = 1 << 15) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked where their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest id reachable through links.  Null
    and empty texts share fingerprint 0 and are linked like any other.
    Repeated ids are answered once for each row; null ids never name a group
    that has another id.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                         fingerprint_column(F.col(f"`{text}`"), shingle).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    ones = lambda i: F.bit_count(F.shiftrightunsigned("print", 16 * i).bitwiseAND(0xFFFF))
    order = ["q0", "q1", "q2", "q3", "print"]

    def pack(rows: pd.DataFrame):
        own = rows["print"].to_numpy(np.int64).view(np.uint64)
        counts = quarter_counts(own).astype(float)
        return counts.min(0), counts.max(0), own.tobytes()

    def compare(a: bytes, b: bytes | None) -> pd.DataFrame:
        one, other = near_links(np.frombuffer(a, np.uint64),
                                None if b is None else np.frombuffer(b, np.uint64), radius)
        return pd.DataFrame({"a": one.view(np.int64), "b": other.view(np.int64)})

    blocks = sorted_blocks(distinct.select("print", *[ones(i).alias(f"q{i}") for i in range(4)]),
                           order, rows_per_block, pack)
    links = compare_near_blocks(blocks, radius, 1, compare, "a long, b long")
    groups = link_components(links, "a", "b")
    named = (distinct.join(groups.toDF("print", "root"), "print", "left")
             .withColumn("root", F.coalesce("root", "print")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(named.join(smallest, "root").select("print", "component_id"), "print-groups")
    return (prints.join(named, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by SimHash: four-word shingles, at most four differing bits."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, radius=4)
