"""Dense surrogate keys in a total order, at any scale.

A global ``row_number()`` window sends every row to one task, and
``monotonically_increasing_id()`` alone is sparse.  Instead the rows are range
partitioned and sorted in the key order, each partition's size is counted, and
the running total of those sizes (one number per partition) is broadcast back
as the partition's offset.  The ranged data is written to the shared
checkpoint folder first: range boundaries come from sampling, and a recompute
after a lost executor must see exactly the same partitions.

Keys are ``last_key + 1 .. last_key + n`` with no gaps.  When the order is
total (the caller adds tie-breakers) the result does not depend on how the
input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom.session import written


def assign_surrogate_keys(df: DataFrame, order: Sequence[str | Column], key_name: str,
                          last_key: int | Column = 0,
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows densely after ``last_key`` in ``order``.

    ``order`` entries are column names (ascending, nulls last) or sort
    expressions.  ``last_key`` may be a literal or a column holding the same
    value on every row.
    """
    spark = df.sparkSession
    sort = [c if isinstance(c, Column) else F.col(c).asc_nulls_last() for c in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(df.repartitionByRange(n, *sort)
                     .sortWithinPartitions(*sort)
                     .withColumn("_sk_part", F.spark_partition_id())
                     .withColumn("_sk_pos", F.monotonically_increasing_id()), "ranged")
    sizes = (ranged.groupBy("_sk_part")
             .agg(F.count(F.lit(1)).alias("_sk_n"), F.min("_sk_pos").alias("_sk_first")))
    # One row per partition: a bounded table, so one ordered window and a
    # broadcast are safe however large the data is.
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_sk_offset",
                               F.coalesce(F.sum("_sk_n").over(before), F.lit(0)))
    last = last_key if isinstance(last_key, Column) else F.lit(last_key)
    keyed = ranged.join(F.broadcast(offsets.select("_sk_part", "_sk_offset", "_sk_first")),
                        "_sk_part")
    key = (last.cast("bigint") + F.col("_sk_offset")
           + (F.col("_sk_pos") - F.col("_sk_first")) + F.lit(1))
    return keyed.withColumn(key_name, key.cast("bigint")).drop(
        "_sk_part", "_sk_pos", "_sk_first", "_sk_offset")


def dense_rank_within(df: DataFrame, group_cols: Sequence[str], order: Column,
                      value_col: str, rank_name: str = "rank") -> DataFrame:
    """Add the dense rank of ``value_col`` within each group, in ``order``.

    A window partitioned by the group would put a hot group (a country with
    a third of all customers) into one task.  Instead the distinct (group,
    value) pairs are numbered densely across the whole data set in (group,
    order) with ``assign_surrogate_keys``, and each group's first number is
    subtracted: one small row per group travels back to the rows.
    """
    pairs = df.select(*group_cols, value_col).distinct()
    keyed = assign_surrogate_keys(pairs, [*[F.col(c).asc_nulls_last() for c in group_cols],
                                          order], "_dr_pos")
    g = {c: f"_dr_g{i}" for i, c in enumerate(group_cols)}
    firsts = (keyed.groupBy(*[F.col(c).alias(g[c]) for c in group_cols])
              .agg(F.min("_dr_pos").alias("_dr_first")))
    ranks = (keyed.join(firsts, [F.col(c).eqNullSafe(F.col(g[c])) for c in group_cols])
             .select(*[F.col(c).alias(g[c]) for c in group_cols],
                     F.col(value_col).alias("_dr_v"),
                     (F.col("_dr_pos") - F.col("_dr_first") + 1).cast("int").alias(rank_name)))
    cond = [F.col(c).eqNullSafe(F.col(g[c])) for c in group_cols] + \
        [F.col(value_col).eqNullSafe(F.col("_dr_v"))]
    return df.join(ranks, cond).drop(*g.values(), "_dr_v")
