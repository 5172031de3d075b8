"""Pack tokenized documents into sequences of bounded length by bulk-synchronous best-fit.

Only documents longer than a sequence are cut.  Everything shorter looks for
the smallest gap that takes it.  All pieces and gaps are range-sorted by size,
so that a piece and its successor, the next larger gap, meet in one task; each
task sweeps its range from the largest piece down.  Pieces that find no gap
wait for the next round, in which ranges are drawn anew and the gaps have their
new sizes.  How many sequences a round opens follows from the counts of pieces
and gaps of each size.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from starloom.llm.joins import use_small_batches
from starloom.session import checkpoint_root

#: How the vocabulary's texts are split before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


LONG_SPACE = re.compile(r"\s{5000}")


@functools.cache
def load_tokenizer(folder: str, name: str) -> Callable[[str], list[int]]:
    """The byte-level BPE ``name`` of ``folder``, as a function from a text to its token ids.

    The vocabulary lies there twice, as ``.tiktoken`` ranks for the faster
    library and as ``.json`` for the other, which alone can split texts with
    thousands of white space characters in a row.  Where a text holds the name of
    a special token, it becomes that token.
    """
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    path = os.path.join(folder, f"{name}.json")
    with open(path, encoding="utf-8") as file:
        special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"] if t["special"]}
    other = functools.cache(lambda: Tokenizer.from_file(path))      # few texts need it
    fast = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=merges, special_tokens=special)

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return other().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, tokenizer: tuple[str, str], capacity: int = 1024, end_id: int = 2,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for each piece of each document.

    ``tokenizer`` is the folder and name of a vocabulary (see load_tokenizer).
    A document is its token ids and ``end_id``; a null text is empty.  The
    first piece of a long document takes what full pieces leave over.
    """
    def cut(batches):
        for batch in batches:
            encode, rows = load_tokenizer(*tokenizer), []
            # One text at a time, as a batch can hold many long ones.
            for name, content in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(content.as_py() or ""), end_id], "<u4")
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(name, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                 schema=schema)

    of = F.col(f"`{doc_id}`")
    kind = docs.select(of).schema[0].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return (docs.select(of.alias("doc_id"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(cut, f"doc_id {kind.simpleString()}, piece int, start long, length long, ids_crc32 long"))


def sweep(items: np.ndarray, sizes: np.ndarray, gaps: np.ndarray, spaces: np.ndarray,
          opens: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
    """Best-fit of one range, the largest item first.

    Returns each item's sequence and offset (-1: it waits), and the gaps left
    by size.  An item without a gap opens a sequence of its own name where
    ``opens`` says so.
    """
    free: dict[int, list[int]] = {}
    for gap, space in zip(gaps.tolist(), spaces.tolist()):
        free.setdefault(space, []).append(gap)
    filled = sum(1 << s for s in free)                 # bit s: there is a gap of size s
    sequence, offset = np.full((2, len(items)), -1)
    for i in np.lexsort((items, -sizes)).tolist():
        size = int(sizes[i])
        above = filled >> size
        if above:
            space = size + (above & -above).bit_length() - 1
            gap = free[space].pop()
            if not free[space]:
                filled ^= 1 << space
        elif opens[i]:
            gap, space = int(items[i]), capacity
        else:
            continue
        sequence[i], offset[i] = gap, capacity - space
        if space > size:
            free.setdefault(space - size, []).append(gap)
            filled |= 1 << (space - size)
    return sequence, offset, free


def opening_shares(items: np.ndarray, gaps: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, the share of its items that should open a sequence in this round.

    ``items`` and ``gaps`` count by size.  Where larger gaps run out, items are
    stuck; the largest of them open as many sequences as their volume fills.
    """
    spare, stuck = 0, np.zeros(capacity + 1)
    for size in range(capacity, 0, -1):
        spare += gaps[size]
        stuck[size] = max(0, items[size] - spare)
        spare = max(0, spare - items[size])
    left, shares = np.ceil((stuck * np.arange(capacity + 1)).sum() / capacity), np.zeros(capacity + 1)
    for size in range(capacity, 0, -1):
        take = min(left, stuck[size])
        left -= take
        shares[size] = take / max(items[size], 1)
    return shares


def pack_best_fit(items: DataFrame, capacity: int, rows_per_task: int = 50_000) -> DataFrame:
    """(item, sequence_id, offset) for ``items`` (item, size), whose numbers are distinct.

    Sizes lie between 1 and ``capacity``.  A sequence has the number of the
    item that opened it.  What remains is a few counts for each size and round
    on the driver; once pieces and gaps fit one task, it finishes them.
    """
    checkpoint_root(items.sparkSession)
    # Items and gaps are rows of one kind: a gap has no item, a waiting item no sequence yet.
    none, columns = F.lit(-1).cast("long"), ["item", "size", "sequence_id", "offset"]
    state = items.select("item", F.col("size").cast("long"), none.alias("sequence_id"), none.alias("offset"))
    done, turn = [], 0
    while True:
        counts = np.zeros((2, capacity + 1), np.int64)
        for row in state.groupBy((F.col("item") < 0).cast("int").alias("gap"), "size").count().collect():
            counts[row["gap"], row["size"]] = row["count"]
        if not counts[0].any():
            break
        least = int(np.flatnonzero(counts[0])[0])      # smaller gaps have no use any more
        tasks = int(np.ceil((counts[0].sum() + counts[1, least:].sum()) / rows_per_task))
        shares = np.ones(capacity + 1) if tasks == 1 else opening_shares(*counts, capacity)

        def match(batches, shares=shares, turn=turn):
            rows = pd.concat([pd.DataFrame(columns=columns, dtype="int64"), *batches])
            own, gaps = rows[rows["item"] >= 0], rows[rows["item"] < 0]
            names, sizes = own["item"].to_numpy(np.int64), own["size"].to_numpy(np.int64)
            # A draw that depends on the item alone: a repeated task decides alike.
            draw = (names.astype(np.uint64) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            sequence, offset, free = sweep(names, sizes, gaps["sequence_id"].to_numpy(np.int64),
                                           gaps["size"].to_numpy(np.int64),
                                           (draw >> np.uint64(11)) / 2.0 ** 53 < shares[sizes], capacity)
            yield pd.DataFrame({"item": names, "size": sizes, "sequence_id": sequence, "offset": offset})
            left = np.array([(size, gap) for size, of in free.items() for gap in of], np.int64).reshape(-1, 2)
            yield pd.DataFrame({"item": -1, "size": left[:, 0], "sequence_id": left[:, 1], "offset": -1})

        useful = state.filter((F.col("item") >= 0) | (F.col("size") >= least))
        dealt = useful.repartition(1) if tasks == 1 else useful.repartitionByRange(
            tasks, "size", F.xxhash64(F.lit(turn), "item", "sequence_id"))
        swept = dealt.mapInPandas(match, "item long, size long, sequence_id long, offset long").checkpoint()
        done.append(swept.filter("offset >= 0"))
        state = swept.filter("offset < 0")
        turn += 1
    return functools.reduce(DataFrame.union, done, state.limit(0)).select("item", "sequence_id", "offset")


def pack_sequences(docs: DataFrame, tokenizer: tuple[str, str], capacity: int = 1024, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text", rows_per_task: int = 50_000) -> DataFrame:
    """Cut ``docs`` into pieces and add each piece's ``sequence_id`` and ``offset``.

    Rows that share an id are packed as documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    pieces = (token_pieces(docs, tokenizer, capacity, end_id, doc_id, text)
              .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    full = F.col("length") == capacity
    packed = pack_best_fit(pieces.filter(~full).select("item", F.col("length").alias("size")),
                           capacity, rows_per_task)
    alone = pieces.filter(full).select("item", F.col("item").alias("sequence_id"),
                                       F.lit(0).cast("long").alias("offset"))
    return pieces.join(packed.union(alone), "item").drop("item")


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens.

    ``tokenizers`` is the folder with the vocabulary, TOKENIZER_DIR by default.
    """
    tokenizer = (tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_sequences(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
