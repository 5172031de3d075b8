"""Exact removal of repeated passages by merged Burrows-Wheeler transforms.

A passage of ``length`` bytes that an earlier document holds too is removed
from all later ones.  Suffix arrays find such passages, but one array over a
whole corpus fits no machine.  So the corpus is divided such that equal passages
always meet:

* Every window of ``length`` bytes has an anchor, the k-gram in it with the
  smallest hash.  Equal windows have equal anchors.  The windows in a row that
  share one anchor form a piece of text.
* Whole copies of an earlier document need no search.  Of the rest, anchors that
  only one document has are dropped, which leaves little text, and equal pieces
  are merged before they are shuffled to their anchor's bucket.
* In a bucket, pieces are split into shards, each with a suffix array and its
  Burrows-Wheeler transform.  The transforms are merged by refining their
  interleave a character or two at a time (Holt and McMillan, "Merging of
  multi-string BWTs with applications", 2014).  After ``length`` steps the runs
  that still agree are the repeated windows.  Suffixes that agree with no other
  drop out on the way, and none is sorted twice.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bloom import BloomFilter, build_bloom
from starloom.llm.joins import join_measured, use_small_batches
from starloom.session import checkpoint_root

GRAM = 16                       # bytes of an anchor
STEP = 6                        # symbols that fit one sort key
SHARD_BYTES = 1 << 18
BUCKET_BYTES = 1 << 19          # a search takes up to 90 times as much memory
TEXTS_AT_ONCE = 500
PIECES_AT_ONCE = 30_000         # bounds a task's memory, whatever the batches hold
COMMON = 15_000                 # different pieces of one anchor that fill a bucket


def _read_words(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    words = raw.astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] | (words[width:] << np.uint64(8 * width))
    return words


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's windows: hash, first window and end of windows of each run.

    Texts shorter than a window have none.
    """
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = _read_words(raw)
    hashes = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(7)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    grams = length - GRAM + 1
    best, span = hashes, 1
    while 2 * span <= grams:
        best, span = np.minimum(best[:-span], best[span:]), 2 * span
    if span < grams:
        best = np.minimum(best[:span - grams], best[grams - span:])
    first = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
    return best[first], first, np.append(first[1:], len(best))


def first_symbols(text: np.ndarray) -> np.ndarray:
    """The ``STEP`` symbols from each position on, as one number."""
    padded = np.concatenate([text, np.zeros(STEP, text.dtype)]).astype(np.int64)
    key = np.zeros(len(text), np.int64)
    for k in range(STEP):
        key = (key << 9) | padded[k:k + len(text)]
    return key


def run_starts(sorted_key: np.ndarray) -> np.ndarray:
    """For each place in a sorted array, the first place that holds the same key."""
    new = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])[:len(sorted_key)]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def in_company(run: np.ndarray) -> np.ndarray:
    """Which places of a sorted array share their value with a neighbour."""
    same = np.concatenate([[False], run[1:] == run[:-1], [False]])
    return same[1:][:len(run)] | same[:-1][:len(run)]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The positions of all suffixes in sorted order, by prefix doubling.

    ``text`` holds symbols below 512, 0 for the end of a piece.  Each round
    sorts only the suffixes that still tie with another.
    """
    n, step = len(text), STEP
    order = np.argsort(first_symbols(text))
    starts = run_starts(first_symbols(text)[order])
    rank = np.zeros(n + 1, np.int64)                   # an extra one: the end of the text
    rank[order], rank[n] = starts, -1
    slots = np.flatnonzero(in_company(starts))
    while len(slots):
        tied = order[slots]
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + step, n)] + 1
        by = np.argsort(key)
        tied, starts = tied[by], slots[run_starts(key[by])]
        order[slots], rank[tied] = tied, starts
        slots, step = slots[in_company(starts)], 2 * step
    return order


def merged_repeats(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Repeated windows over all shards: their positions in the joined shards, and their classes.

    Windows are of one class if their ``length`` symbols agree; those that agree
    with no other are left out.  The last few places of a piece can appear too,
    in classes of their own.
    """
    bwt, before, places, keys, start = [], [], [], [], 0
    small = np.int32 if sum(map(len, shards)) < 1 << 31 else np.int64
    for text in shards:
        order = suffix_array(text)
        rank = np.empty(len(order), small)
        rank[order] = np.arange(len(order), dtype=small)
        bwt.append(np.where(order > 0, text[order - 1], 0).astype(np.uint16))
        before.append(rank[order - 1] + small(start))
        places.append((order + start).astype(small))
        keys.append(first_symbols(text)[order])
        start += len(text)
    bwt, before, places, keys = map(np.concatenate, (bwt, before, places, keys))
    # The interleave after h steps: suffixes in the order of their first h symbols, as places in
    # the joined transforms.  The first steps are one merge by the symbols themselves; after that,
    # preceding each suffix with its transform's symbols gives the next interleave.
    merged = np.argsort(keys, kind="stable").astype(small)
    keys = keys[merged]
    merged, run = _shared(merged, keys[1:] != keys[:-1])
    del keys
    for symbols, back in transform_steps(bwt, before, length - STEP):
        symbol = symbols[merged]
        inside = np.argsort(symbol, kind="stable")[len(symbol) - np.count_nonzero(symbol):]
        symbol, run = symbol[inside], run[inside]
        merged, run = _shared(back[merged[inside]], (symbol[1:] != symbol[:-1]) | (run[1:] != run[:-1]))
    return places[merged], run


def transform_steps(bwt: np.ndarray, before: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The steps that precede suffixes with ``length`` symbols: the symbols, and where they lead.

    Two symbols at a time, as one number, if few enough are in use for 16 bits.
    The number is 0 where a piece ends.
    """
    used = np.flatnonzero(np.bincount(bwt, minlength=1))
    used = used[used > 0]
    if length < 2 or len(used) > 254:
        return [(bwt, before)] * length
    code = np.zeros(512, np.uint16)
    code[used] = np.arange(1, len(used) + 1)
    one = code[bwt]
    first = one[before]
    two = np.where((first > 0) & (one > 0), first * np.uint16(len(used) + 1) + one, np.uint16(0))
    return [(two, before[before])] * (length // 2) + [(bwt, before)] * (length % 2)


def _shared(merged: np.ndarray, differs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that agree with a neighbour, and the number of each one's run.

    ``differs`` tells whether each suffix but the first differs from the one before.
    """
    new = np.concatenate([[True], differs, [True]])
    shared = ~(new[:-1] & new[1:])[:len(merged)]
    return merged[shared], np.cumsum(new[:-1][:len(merged)][shared], dtype=merged.dtype)


def first_owners(pieces: list[bytes], owners: np.ndarray, length: int) -> pd.DataFrame:
    """The smallest owner of every window of every piece, as runs (piece, low, high, owner)."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.uint16) + 1
    text[ends - 1] = 0
    piece = np.repeat(np.arange(len(pieces)), sizes)
    owner = owners[piece]
    cuts = ends[np.flatnonzero(np.diff(ends // SHARD_BYTES))]
    places, run = merged_repeats(np.split(text, cuts), length)
    if len(run):
        first = np.full(run.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, run, owner[places])
        owner[places] = first[run]
    place = np.arange(len(text)) - (ends - sizes)[piece]
    window = place + length < sizes[piece]
    piece, place, owner = piece[window], place[window], owner[window]
    new = np.flatnonzero(np.concatenate(
        [[True], (piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])])[:len(piece)])
    last = np.append(new[1:], len(piece))[:len(new)] - 1
    return pd.DataFrame({"piece": piece[new], "low": place[new], "high": place[last] + length,
                         "owner": owner[new]})


def merge_spans(spans) -> np.ndarray:
    """Sorted, disjoint (start, end) rows that cover the same bytes as ``spans``."""
    spans = np.array(spans, np.int64).reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])[:len(spans)]
    first = np.flatnonzero(new)
    return np.column_stack([spans[first, 0], reach[np.append(first[1:], len(spans))[:len(first)] - 1]])


def whole_copies(rows: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_bytes) of the documents whose whole text a smaller id has too."""
    hashed = rows.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.xxhash64("text").alias("k1"), F.xxhash64("text", F.lit(1)).alias("k2"))
    key = ["k1", "k2", "n_bytes"]
    first = (hashed.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .filter("last > first").drop("last"))
    return (join_measured(hashed, first, key, "inner").filter("doc_id > first")
            .select("doc_id", "text_key", "n_bytes").distinct())


def _raw(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8)


def shared_anchors(rows: DataFrame, length: int) -> DataFrame:
    """(anchor, count, pieces): anchors in several texts, in how many, and with how many pieces in all."""
    def anchor_hashes(batches):
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            own = [np.unique(anchors(_raw(t), length)[0], return_counts=True) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict(
                {"anchor": np.concatenate([np.zeros(0, np.uint64), *(a for a, _ in own)]).view(np.int64),
                 "pieces": np.concatenate([np.zeros(0, np.int64), *(n for _, n in own)])})

    return (rows.select("text").mapInArrow(anchor_hashes, "anchor long, pieces long")
            .groupBy("anchor").agg(F.count(F.lit(1)).alias("count"), F.sum("pieces").alias("pieces"))
            .filter("count > 1"))


def count_buckets(rows: DataFrame, shared: DataFrame, seen: BloomFilter, length: int, n_windows: int) -> int:
    """How many buckets hold the pieces that pass the filter ``seen``, were they all different.

    ``n_windows`` are pieces of a single window.  Anchors that pass by mistake
    count too: a filter at its largest size lets ever more of them through.
    """
    longest = 2 * length - GRAM
    n_pieces = shared.agg(F.coalesce(F.sum("pieces"), F.lit(0))).first()[0]
    mistaken = seen.false_rate()
    if mistaken > 0.001:
        # A text has about two anchors for every window's worth of anchor places.
        n_pieces += mistaken * 2 / (length - GRAM + 2) * rows.agg(F.sum(F.octet_length("text"))).first()[0]
    return int(max(1, (n_pieces * longest + n_windows * length) // BUCKET_BYTES))


def common_anchors(rows: DataFrame, shared: DataFrame, length: int, common: int) -> DataFrame:
    """(anchor, windows): the ``shared`` anchors with over ``common`` different pieces.

    ``windows`` counts the windows of these pieces.  Texts are read again only
    if an anchor has that many pieces, alike or not.
    """
    often = shared.filter(F.col("pieces") > common).select("anchor")
    n = often.count()
    if not n:
        return often.withColumn("windows", F.lit(0).cast("long"))
    seen = rows.sparkSession.sparkContext.broadcast(build_bloom(often, "anchor", n))

    def pieces(batches):
        for batch in batches:
            for text in batch["text"]:
                own = _raw(text)
                anchor, first, end = anchors(own, length)
                keep = seen.value.test(anchor)
                if keep.any():
                    anchor, first, end, whole = anchor[keep], first[keep], end[keep], own.tobytes()
                    keys = [xxhash.xxh64_intdigest(whole[a:b])
                            for a, b in zip(first.tolist(), (end + length - 1).tolist())]
                    yield pa.RecordBatch.from_pydict(
                        {"anchor": anchor.view(np.int64), "piece": np.array(keys, np.uint64).view(np.int64),
                         "windows": end - first})

    return (rows.select("text").mapInArrow(pieces, "anchor long, piece long, windows long").distinct()
            .groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum("windows").alias("windows"))
            .filter(F.col("n") > common).select("anchor", "windows"))


def repeated_spans(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                   common: int = COMMON) -> DataFrame:
    """(doc_id, text_key, spans): the byte ranges of each document that repeat an earlier one.

    ``spans`` lists (start, end) of the UTF-8 bytes, disjoint and in order.
    Documents without repeats, null ids and null texts have no row.  Rows of
    one id never remove each other's bytes; ``text_key``, a hash of the text, tells
    them apart.

    An anchor with over ``common`` different pieces has too many for one bucket,
    be they from many documents or from a few with many links.  Its pieces are
    single windows, which are equal as a whole or not at all, and may therefore
    go to any bucket.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    use_small_batches(spark)
    everything = (docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                              F.xxhash64(F.col(f"`{text}`")).alias("text_key"),
                              F.col(f"`{text}`").alias("text"))
                  .filter("doc_id is not null and octet_length(text) >= " + str(length)))
    copies = whole_copies(everything).checkpoint()
    rows = (join_measured(everything, copies.select("doc_id", "text_key"),
                          ["doc_id", "text_key"], "left_anti")
            .select("doc_id", "text_key", F.col("text").cast("binary").alias("text")))

    shared = shared_anchors(rows, length).checkpoint()
    wide_anchors = common_anchors(rows, shared, length, common).checkpoint()
    n_common, n_windows = wide_anchors.agg(F.count(F.lit(1)), F.coalesce(F.sum("windows"), F.lit(0))).first()
    seen = build_bloom(shared, "anchor", shared.count())
    buckets = count_buckets(rows, shared, seen, length, n_windows)
    seen = spark.sparkContext.broadcast(seen)
    often = spark.sparkContext.broadcast(build_bloom(wide_anchors, "anchor", n_common))

    def cut(own: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Where a document's shared pieces start, their buckets and their bytes."""
        anchor, first, end = anchors(own, length)
        keep = seen.value.test(anchor)
        anchor, first, end = anchor[keep], first[keep], end[keep]
        bucket, wide = (anchor % np.uint64(buckets)).astype(np.int64), often.value.test(anchor)
        if wide.any():
            single = [np.arange(a, b) if w else [a] for a, b, w in zip(first, end, wide)]
            counts = [len(x) for x in single]
            wide, bucket, end = (np.repeat(x, counts) for x in (wide, bucket, end))
            first = np.concatenate(single)
            end = np.where(wide, first + 1, end)
        whole = own.tobytes()
        pieces = [whole[a:b] for a, b in zip(first.tolist(), (end + length - 1).tolist())]
        for i in np.flatnonzero(wide).tolist():
            bucket[i] = zlib.crc32(pieces[i]) % buckets
        return first, bucket, pieces

    def shared_pieces(batches):
        """Tables of the documents' shared pieces, each of a bounded number of rows or one document."""
        for batch in batches:
            found, n_found = [], 0
            for name, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(),
                                       batch["text"]):
                first, bucket, pieces = cut(_raw(text))
                found.append(pa.table({"doc_id": np.full(len(first), name, np.int64),
                                       "text_key": np.full(len(first), key, np.int64),
                                       "start": first, "bucket": bucket,
                                       "piece": pa.array(pieces, pa.binary())}))
                n_found += len(first)
                if n_found >= PIECES_AT_ONCE:
                    yield pa.concat_tables(found).combine_chunks()
                    found, n_found = [], 0
            if n_found:
                yield pa.concat_tables(found).combine_chunks()

    def occurrences(batches):
        for found in shared_pieces(batches):
            yield from found.select(["doc_id", "text_key", "start", "piece"]).to_batches()

    def merged_pieces(batches):
        for found in shared_pieces(batches):
            merged = (found.group_by(["bucket", "piece"], use_threads=False)
                      .aggregate([("doc_id", "min"), ("doc_id", "max")]))
            yield from (merged.select(["bucket", "piece", "doc_id_min", "doc_id_max"])
                        .rename_columns(["bucket", "piece", "owner", "last"]).to_batches())

    # Dealt by bucket once, pieces are merged there and stay for the search.
    distinct = (rows.mapInArrow(merged_pieces, "bucket long, piece binary, owner long, last long")
                .repartition("bucket").groupBy("bucket", "piece")
                .agg(F.min("owner").alias("owner"), F.max("last").alias("last")))

    def find_owners(bucket: pd.DataFrame) -> pd.DataFrame:
        found = first_owners(bucket["piece"].tolist(), bucket["owner"].to_numpy(np.int64), length)
        of = found["piece"].to_numpy()
        # Windows that no later document has remove nothing.
        removes = found["owner"].to_numpy() < bucket["last"].to_numpy()[of]
        return found.assign(piece=bucket["piece"].to_numpy()[of])[removes]

    # The keys of pieces are computed after the shuffle, which they would double.
    owners = (distinct.groupBy("bucket")
              .applyInPandas(find_owners, "piece binary, low long, high long, owner long")
              .select(F.xxhash64("piece").alias("k1"), F.xxhash64("piece", F.lit(1)).alias("k2"),
                      "low", "high", "owner"))

    @F.pandas_udf("array<struct<start long, end long>>")
    def merged(spans: pd.Series) -> pd.Series:
        return spans.map(lambda s: [{"start": a, "end": b} for a, b in
                                    merge_spans([(x["start"], x["end"]) for x in s]).tolist()])

    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    placed = (rows.mapInArrow(occurrences, "doc_id long, text_key long, start long, piece binary")
              .select("doc_id", "text_key", "start", F.xxhash64("piece").alias("k1"),
                      F.xxhash64("piece", F.lit(1)).alias("k2")))
    return (placed.join(owners, ["k1", "k2"])
            .filter("owner < doc_id")
            .groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("start"),
                                         (F.col("start") + F.col("high")).alias("end"))).alias("spans"))
            .select("doc_id", "text_key", merged("spans").alias("spans"))
            .union(copies.select("doc_id", "text_key", whole)))


def cut_spans(content: bytes, spans) -> bytes:
    """``content`` without the bytes of ``spans``."""
    kept, at = [], 0
    for span in spans if spans is not None else ():
        kept.append(content[at:span["start"]])
        at = span["end"]
    return b"".join([*kept, content[at:]])


def with_spans(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the ``spans`` of each, null for documents without any."""
    spans = spans.select(F.col("doc_id").alias("_of"), F.col("text_key").alias("_text_key"), "spans")
    same = (F.col(f"`{doc_id}`") == F.col("_of")) & (F.xxhash64(F.col(f"`{text}`")) == F.col("_text_key"))
    return join_measured(docs, spans, same, values=F.size("spans") + 1).drop("_of", "_text_key")


def remove_repeated_passages(spark: SparkSession, folder: str, length: int = 50) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as counts and a hash."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            content = (text or "").encode("utf-8", "replace")
            kept = cut_spans(content, own)
            rows.append((len(content), len(content) - len(kept), 0 if own is None else len(own),
                         hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (with_spans(docs, repeated_spans(docs, length))
            .select("doc_id", digest("text", "spans").alias("d")).select("doc_id", "d.*"))
