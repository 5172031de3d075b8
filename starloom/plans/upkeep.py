"""Upkeep of a warehouse: freeing what old versions of its tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import model as M
from starloom.plans.bronze import Bronze, _union_all
from starloom.plans.history import StarHistory
from starloom.plans.joint_merges import merge_together
from starloom.plans.loader import Staging
from starloom.plans.valid_lines import ValidLines
from starloom.plans.validation import warehouse_for
from starloom.sources.feeds import FeedStore
from starloom.tables import TABLES, Warehouse


def stage_batches(bronze: Bronze) -> list[Staging]:
    """The staged rows of each accepted batch, in load order."""
    return [Staging(r["batch_id"], *(bronze.staged(s).filter(F.col("batch_id") == r["batch_id"]) for s in M.FEEDS),
                    checked=True)
            for r in bronze.batch_rows if r["accepted"]]


def kept_versions(wh: Warehouse, keep: int) -> DataFrame:
    """The latest ``keep`` versions of each star table, with the rows that they hold now."""
    frames = []
    for table in TABLES:
        versions = wh.versions(table)[-keep:]
        frames += [wh.read_version(table, r["publish_seq"]).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(table).alias("table_name"), F.lit(r["batch_id"]).cast("bigint").alias("batch_id"),
                           F.lit(r is versions[-1]).alias("is_current"), "row_count") for r in versions]
    empty = wh.spark.createDataFrame([], "table_name string, batch_id bigint, is_current boolean, row_count bigint")
    return _union_all([*frames, empty])


def remove_old_versions(spark: SparkSession, sf_dir: str, keep: int = 2) -> DataFrame:
    """Merge the valid lines of every batch, one after the other, and free the storage that
    only older versions than the latest ``keep`` of each table use."""
    wh = warehouse_for(spark, "old-versions")
    merge_together(StarHistory(ValidLines(FeedStore(spark, sf_dir))), wh)
    wh.remove_old_versions(keep)
    return kept_versions(wh, keep)
