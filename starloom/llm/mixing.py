"""Mix sources to target weights by capped water-filling.

Each source asks for a share of the mix by its weight, but repeating a source
too often harms training, so no source gives more than ``max_epochs`` times its
size.  What a clamped source cannot give goes to the others by their weights,
until no source is above its limit.  Every document is then taken as many whole
times as its source needs, and the documents first in a seeded order once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.llm.joins import join_measured

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def cyclic_weights(sources: DataFrame, cycle: list[float], source: str = "source") -> DataFrame:
    """Weigh the distinct sources by ``cycle``, in code point order with null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())      # one row for each source
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return (sources.select(source).distinct()
            .withColumn("weight", values[(F.row_number().over(order) - 1) % len(cycle)]))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The sources that reach their limit are those with the least limit for each
    unit of weight.  Going through them in that order, the level is what is
    left of the mix for each unit of weight left.  It rises up to the first source
    that can meet it and then sets the targets of all the rest.
    """
    limit = max_epochs * F.col("source_size")
    asked = sources.filter(F.col("weight") > 0).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (asked
              .withColumn("mix", share * F.sum("source_size").over(everything))
              .withColumn("level", (F.col("mix") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onward))
              .withColumn("level", F.max(F.when(
                  F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                  .over(everything)))
    target = F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit"))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, share: float = 1.0,
                max_epochs: float = 2.0, seed: int = 0, doc_id: str = "doc_id",
                source: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``weights`` has one row (source, weight) for each source; sources without a
    positive weight are not taken.  The mix is ``share`` times the size of all
    weighted documents.  Documents with no copies stay in the result.  Null is
    a source like any other.  Rows that share an id are taken alike.  Input
    columns of the added names are replaced.

    The order for the extra copies is a hash of the id, cut into fine buckets;
    the last bucket taken is the one that brings the source nearest its target.
    """
    added = ("size", "source_size", "target", "copies")
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`")), F.lit(BUCKETS)).cast("int")
    sized = docs.select(F.struct(*rest).alias("doc"), F.col(f"`{source}`").alias("of"),
                        bucket.alias("bucket"), size.cast("long").alias("size"))
    sums = sized.groupBy(F.col("of").alias("source"), "bucket").agg(F.sum("size").alias("size"))
    given = weights.select(F.col(source).alias("w_source"), F.col("weight").cast("double"))
    targets = fill_targets(
        sums.groupBy("source").agg(F.sum("size").alias("source_size"))
        .join(given, F.col("source").eqNullSafe(F.col("w_source"))).drop("w_source"),
        share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    plan = (targets.withColumn("whole", F.coalesce(whole, F.lit(0)))
            .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumnRenamed("source", "t_source"))
    running = Window.partitionBy("t_source").orderBy("bucket")
    cut = (sums.join(plan, F.col("source").eqNullSafe(F.col("t_source")))
           .withColumn("miss", F.abs(F.sum("size").over(running) - F.col("extra")))
           .groupBy("t_source", "source_size", "target", "whole", "extra")
           .agg(F.min(F.struct("miss", "bucket")).alias("last"))
           .withColumn("cut", F.when(F.col("last.miss") < F.col("extra"), F.col("last.bucket"))
                       .otherwise(F.lit(-1)))
           .select("t_source", "source_size", "target", "whole", "cut"))
    copies = F.coalesce(F.col("whole") + (F.col("bucket") <= F.col("cut")).cast("long"), F.lit(0))
    return (join_measured(sized, cut, F.col("of").eqNullSafe(F.col("t_source")))
            .select("doc.*", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                    F.coalesce("target", F.lit(0.0)).alias("target"),
                    copies.cast("long").alias("copies")))


def word_count(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source", "text"), cyclic_weights(docs, [3, 1, 2]),
                        word_count(), share=1.5, max_epochs=2.0, seed=7)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
