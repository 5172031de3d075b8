"""Shuffle a corpus too large for memory and write it in equal shards.

The first pass scatters the records into buckets that fit in memory, by a
seeded hash.  The second pass shuffles each bucket by itself (Fisher-Yates) and
writes it.  One bucket after the other is then a uniform permutation of all
records, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.joins import join_measured
from starloom.session import scratch_path


def shuffle_into_shards(docs: DataFrame, shards: int, path: str, seed: int = 0,
                        bucket_bytes: int = 32 << 20, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Write ``docs`` to the new folder ``path``, partitioned by shard, and read it back.

    ``shard`` counts from 0 and ``slot`` is the record's place in its shard,
    without gaps; input columns of these names are replaced.  The same records
    and seed give the same shards, however the input is partitioned.  Records
    are told apart by id and text; wholly equal records can trade places.
    """
    # Every record's key decides its bucket and, before the shuffle, its place there.
    key = F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    rest = [c for c in docs.columns if c not in ("shard", "slot")]
    size = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)) + 64
    total, rows = docs.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    buckets = int(total // bucket_bytes) + 1
    keyed = docs.select(*[F.col(f"`{c}`") for c in rest], key.alias("_key")).withColumn(
        "_bucket", F.pmod(F.col("_key"), F.lit(buckets)).cast("int"))

    def shuffle(bucket: pa.Table) -> pa.Table:
        order = np.argsort(bucket["_key"].to_numpy(), kind="stable")
        number = bucket["_bucket"][0].as_py()
        order = order[np.random.default_rng([seed, number]).permutation(len(order))]
        return bucket.take(pa.array(order)).append_column("_place", pa.array(np.arange(len(order))))

    schema = T.StructType([*keyed.schema.fields, T.StructField("_place", T.LongType())])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("_bucket").count()            # one row for each bucket
              .select(F.col("_bucket").alias("_b"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.col("_start") + F.col("_place")
    shard = F.expr(f"(_start + _place) * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    # The starts are few, so the texts are shuffled once only.
    (join_measured(keyed.groupBy("_bucket").applyInArrow(shuffle, schema), starts,
                   F.col("_bucket") == F.col("_b"), "inner")
     .withColumn("shard", shard).withColumn("slot", place - first)
     .select(*[F.col(f"`{c}`") for c in rest], F.col("shard").cast("int"), "slot")
     .write.partitionBy("shard").parquet(path))
    written = T.StructType([*[docs.schema[c] for c in rest], T.StructField("slot", T.LongType()),
                            T.StructField("shard", T.IntegerType())])
    return docs.sparkSession.read.schema(written).parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shuffle all documents into shards and return what each shard file holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = shuffle_into_shards(docs, shards, scratch_path(spark, "shards"), seed=11)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
