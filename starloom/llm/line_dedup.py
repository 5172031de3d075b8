"""Removal of lines that many documents share, by a sharded minimal perfect hash.

Menus, notices and licence lines recur in thousands of documents.  Each of them
should stay once.  Joining all lines of a corpus with their counts would shuffle
the corpus line by line; here, documents look their lines up instead:

* Every document's distinct line hashes are counted, combined before the shuffle.
  A line that a third of all documents hold is therefore one row for each task.
* The hashes found in enough documents are dealt into shards.  Each shard gets a
  minimal perfect hash, which gives its n lines the places 0 to n-1 of three
  plain arrays: a fingerprint, the number of documents and the last of them.
  Neither lines nor their hashes are stored as keys.
* Tasks hold as many shards as a fixed number of bytes allows and pass over their
  documents.  Further shards take further passes, so no size of the corpus asks
  a task for more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.perfect_hash import PerfectHash
from starloom.session import checkpoint_root, written

WHITE = " \t\n\v\f\r"
SHARD_LINES = 1 << 18
BYTES_PER_LINE = 25             # the three arrays and the bits of the perfect hash
NO_ID = np.iinfo(np.int64).min  # stands for a null id, which is smaller than all others


def line_hashes(lines: list[str], shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The lines of at least ``shortest`` code points: their places and 128-bit hashes.

    White space at both ends is ignored, and so is the case of A-Z.
    """
    long, digests = [], []
    for i, line in enumerate(lines):
        key = line.strip(WHITE)
        if len(key) >= shortest:
            long.append(i)
            digests.append(xxhash.xxh3_128_digest(key.encode("utf-8", "replace").lower()))
    return np.array(long, np.int64), np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def count_lines(docs: DataFrame, shortest: int = 40, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(key, print, documents, last): each line's hash, in how many documents it is, and their largest id."""
    def hashed(batches):
        for batch in batches:
            ids, keys = [], []
            for name, own in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                found = np.unique(line_hashes((own or "").split("\n"), shortest)[1], axis=0)
                ids.append(np.full(len(found), NO_ID if name is None else name, np.int64))
                keys.append(found)
            if keys:
                key = np.concatenate(keys).view(np.int64)
                yield pa.RecordBatch.from_pydict({"key": np.ascontiguousarray(key[:, 0]),
                                                  "print": np.ascontiguousarray(key[:, 1]),
                                                  "id": np.concatenate(ids)})

    return (docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(hashed, "key long, print long, id long")
            .groupBy("key", "print").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("last")))


class LineShard:
    """One shard's lines: a perfect hash and the arrays that it indexes."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray, documents: np.ndarray, last: np.ndarray):
        self.places = PerfectHash.of(keys)
        order = np.argsort(self.places.numbers(keys))
        self.prints, self.last = prints[order], last[order]
        self.documents = np.minimum(documents[order], np.iinfo(np.int32).max).astype(np.int32)

    def columns(self) -> dict[str, bytes]:
        return {"sizes": self.places.sizes.tobytes(), "words": self.places.words.tobytes(),
                "prints": self.prints.tobytes(), "documents": self.documents.tobytes(),
                "last": self.last.tobytes()}

    @classmethod
    def read(cls, row) -> LineShard:
        shard = cls.__new__(cls)
        shard.places = PerfectHash(np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["words"], np.uint64))
        shard.prints = np.frombuffer(row["prints"], np.uint64)
        shard.documents = np.frombuffer(row["documents"], np.int32)
        shard.last = np.frombuffer(row["last"], np.int64)
        return shard

    def probe(self, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each line and the last of them; 0 for lines not in the shard."""
        at = self.places.numbers(keys)
        known = (at >= 0) & (self.prints[at] == prints) if len(self.prints) else np.zeros(len(at), bool)
        return np.where(known, self.documents[at], 0), np.where(known, self.last[at], NO_ID)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(16)) % np.uint64(shards)).astype(np.int64)


def index_lines(lines: DataFrame, shard_lines: int = SHARD_LINES) -> tuple[DataFrame, int]:
    """Deal the counted ``lines`` into shards of about ``shard_lines`` and index each in a task of its own.

    Returns the shards as a table, and how many there are; shards without lines have no row.
    """
    lines = written(lines, "lines")
    shards = max(1, -(-lines.count() // shard_lines))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        # A perfect hash needs distinct keys; that two lines share one is as good as impossible.
        part = part.drop_duplicates("key")
        shard = LineShard(part["key"].to_numpy(np.int64).view(np.uint64),
                          part["print"].to_numpy(np.int64).view(np.uint64),
                          part["documents"].to_numpy(np.int64), part["last"].to_numpy(np.int64))
        return pd.DataFrame({"shard": [part["shard"].iloc[0]]} | {k: [v] for k, v in shard.columns().items()})

    shard = F.pmod(F.shiftrightunsigned("key", 16), F.lit(shards))
    built = (lines.withColumn("shard", shard).groupBy("shard")
             .applyInPandas(build, "shard long, sizes binary, words binary, prints binary, "
                                   "documents binary, last binary"))
    return written(built, "line-shards"), shards


def _passes(index: DataFrame, shards: int, shard_lines: int, most_bytes: int) -> Iterator[dict[int, LineShard]]:
    """The shards, as many at a time as ``most_bytes`` hold."""
    at_once = max(1, most_bytes // (shard_lines * BYTES_PER_LINE))
    for start in range(0, shards, at_once):
        rows = index.filter(F.col("shard").between(start, start + at_once - 1)).collect()
        yield {r["shard"]: LineShard.read(r) for r in rows}


def drop_shared_lines(docs: DataFrame, min_documents: int = 5, shortest: int = 40, doc_id: str = "doc_id",
                      text: str = "text", shard_lines: int = SHARD_LINES, most_bytes: int = 96 << 20) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` documents or more share; the largest id keeps them.

    Lines are compared without white space at their ends and without the case of
    A-Z; those of fewer than ``shortest`` code points always stay.  Lines are cut
    from ``text`` with their line feed.  ``n_lines`` and ``n_dropped`` count a
    document's lines before and those cut; input columns of these names are
    replaced.  A null text is one empty line and stays null.  Rows of one id
    count as documents of their own, and all of them keep the lines if theirs is
    the largest id.  A null id is smaller than any other.

    Tasks hold at most ``most_bytes`` of the index.  If it is larger, the
    documents are written to the shared folder between passes.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    counted = count_lines(docs, shortest, doc_id, text).filter(F.col("documents") >= min_documents)
    index, shards = index_lines(counted, shard_lines)
    lines = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit("\n")), F.lit(0)) + 1
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    kept = docs.select(*[F.col(f"`{c}`") for c in rest], lines.cast("long").alias("n_lines"),
                       F.lit(0).cast("long").alias("n_dropped"))
    for number, part in enumerate(_passes(index, shards, shard_lines, most_bytes)):
        if number:
            kept = written(kept, "lines-left")
        if part:
            kept = _drop_listed(kept, spark.sparkContext.broadcast(part), shards, min_documents,
                                shortest, doc_id, text)
    return kept


def _drop_listed(docs: DataFrame, part, shards: int, min_documents: int, shortest: int,
                 doc_id: str, text: str) -> DataFrame:
    """Cut the lines that the shards of ``part`` list, and add their number to ``n_dropped``."""
    def repeated(keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Whether each line is shared and another document keeps it."""
        gone = np.zeros(len(keys), bool)
        where = shard_of(keys[:, 0], shards)
        for number, shard in part.value.items():
            at = np.flatnonzero(where == number)
            documents, last = shard.probe(keys[at, 0], keys[at, 1])
            gone[at] = (documents >= min_documents) & (last != own[at])
        return gone

    cut_type = T.StructType([T.StructField("text", T.StringType()), T.StructField("gone", T.LongType())])

    @F.pandas_udf(cut_type)
    def cut(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        split = [(t or "").split("\n") for t in texts]
        found = [line_hashes(lines, shortest) for lines in split]
        counts = [len(at) for at, _ in found]
        keys = np.concatenate([np.zeros((0, 2), np.uint64), *(k for _, k in found)])
        gone = repeated(keys, np.repeat(ids.to_numpy(np.int64), counts))
        left, dropped = [], []
        for text, lines, (at, _), end, n in zip(texts, split, found, np.cumsum(counts), counts):
            out = set(at[gone[end - n:end]].tolist())
            left.append("\n".join([x for i, x in enumerate(lines) if i not in out]) if out else text)
            dropped.append(len(out))
        return pd.DataFrame({"text": pd.Series(left, dtype=object), "gone": dropped})

    own_id = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(int(NO_ID)))
    names = [c for c in docs.columns if c != "n_dropped"]
    both = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       cut(own_id, F.col(f"`{text}`")).alias("cut"))
    return both.select(*[F.col("cut.text").alias(c) if c == text else F.col(f"row.`{c}`") for c in names],
                       (F.col("row.n_dropped") + F.col("cut.gone")).alias("n_dropped"))


def drop_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Drop shared lines from all documents and return counts and a hash of what is left of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    left = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", left.alias("kept_sha256"))
