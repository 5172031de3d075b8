"""Data-quality checks that return the offending rows.

Table constraints (NOT NULL, PRIMARY KEY, UNIQUE, FOREIGN KEY, and the
one-source-row-per-target-row rule of MERGE) are not enforced by Parquet, so
each becomes a query: an empty result means the constraint holds.  All of
them are aggregations or anti joins, so they scale with the data and never
pull rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_nulls(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """One row per input row and listed column that is null (``column_name``)."""
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (df.select(*id_cols, F.explode(flags).alias("column_name")))


def find_repeated_keys(df: DataFrame, key: Column | str, group_cols: Sequence[str],
                       count_name: str = "n_lines", keep_null: bool = True) -> DataFrame:
    """Key values held by two or more rows within each group, with their count.

    With ``keep_null`` a null key is reported whatever its count (a primary
    key may not be null); otherwise null keys are ignored (UNIQUE semantics).
    Partial aggregation collapses hot keys before the shuffle.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    counted = (df.groupBy(*group_cols, key_col.alias("key_value"))
               .agg(F.count(F.lit(1)).alias(count_name)))
    cond = F.col(count_name) >= 2
    if keep_null:
        cond = cond | F.col("key_value").isNull()
    else:
        cond = cond & F.col("key_value").isNotNull()
    return counted.filter(cond)


def find_orphans(child: DataFrame, parent_keys: DataFrame, on: Sequence[str],
                 key: str) -> DataFrame:
    """Distinct non-null (on..., key) values of ``child`` with no parent row.

    ``parent_keys`` holds the (on..., key) pairs that exist.  Distinct values
    are taken first, so a key repeated on millions of child rows (a house
    account) travels through the shuffle once per map task, not once per row.
    """
    probe = child.select(*on, key).filter(F.col(key).isNotNull()).distinct()
    return probe.join(parent_keys.select(*on, key).distinct(), [*on, key], "left_anti")


def find_merge_conflicts(staged: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Staged keys that two or more staged rows would apply to one target row.

    Returns key and n_rows for keys present in the target (MERGE raises
    21000 on any of them).  Null keys never match and are ignored.
    """
    repeated = find_repeated_keys(staged, key, [], count_name="n_rows", keep_null=False)
    return (repeated.withColumnRenamed("key_value", key)
            .join(target_keys.select(key).distinct(), key, "left_semi"))
