"""Readers for delivered feeds stored as Parquet.

A feed store is a folder holding ``feed_files`` (one row per delivered file)
and one stored-line table per feed (``country_feed``, ``customer_feed``,
``product_feed``, ``sales_feed``).  Each stored line carries the raw text of
its fields, bound by position, with ``file_id``, ``line_no`` and ``n_fields``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import model as M


FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("header", T.StringType())])


def feed_line_schema(spec: M.FeedSpec) -> T.StructType:
    """Stored lines of a feed: file, line, the raw text of each field, field count."""
    return T.StructType([T.StructField("file_id", T.LongType()),
                         T.StructField("line_no", T.IntegerType())] +
                        [T.StructField(n, T.StringType()) for n in spec.names] +
                        [T.StructField("n_fields", T.IntegerType())])


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """A stored table; with a known schema the read needs no inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class FeedStore:
    """Lazy access to one folder of delivered feeds."""

    spark: SparkSession
    root: str
    overrides: dict = field(default_factory=dict)   # table name -> DataFrame

    _frames: dict = field(default_factory=dict)

    @cached_property
    def feed_files(self) -> DataFrame:
        if "feed_files" in self.overrides:
            return self.overrides["feed_files"]
        return read_table(self.spark, self.root, "feed_files", FEED_FILES_SCHEMA)

    def lines(self, spec: M.FeedSpec) -> DataFrame:
        """Stored lines of a feed (or the frame that replaces it, such as one
        micro-batch of a stream).  One DataFrame per table, so repeated uses
        share a plan that Spark can reuse."""
        if spec.table not in self._frames:
            cols = ["file_id", "line_no", *spec.names, "n_fields"]
            src = (self.overrides[spec.table] if spec.table in self.overrides
                   else read_table(self.spark, self.root, spec.table, feed_line_schema(spec)))
            self._frames[spec.table] = src.select(*cols)
        return self._frames[spec.table]

    def for_batches(self, batch_ids: list[int], replace: dict | None = None) -> "FeedStore":
        """The same store seen through the files of some batches only.

        Validation is per file and per batch (references stay inside a
        batch), so a store limited to the arriving batches validates them
        exactly, at the cost of those batches alone.  ``replace`` swaps in
        frames for whole tables (a stream's micro-batch of lines).
        """
        ids = [r["file_id"] for r in self.feed_files.filter(F.col("batch_id").isin(batch_ids))
               .select("file_id").collect()] if batch_ids else []
        keep = F.col("file_id").isin(ids) if ids else F.lit(False)
        overrides = {"feed_files": self.feed_files.filter(F.col("batch_id").isin(batch_ids)
                                                          if batch_ids else F.lit(False))}
        for spec in M.FEEDS:
            overrides[spec.table] = self.lines(spec).filter(keep)
        overrides.update(replace or {})
        return FeedStore(self.spark, self.root, overrides=overrides)

    def parts(self, spec: M.FeedSpec) -> dict[str, str]:
        """The files that a stored table consists of: each one's path, and path, size and time as text."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{spec.table}.parquet")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listFiles(folder, True)
        found = {}
        while files.hasNext():
            f = files.next()
            path = f.getPath().toString()
            if not f.getPath().getName().startswith(("_", ".")):
                found[path] = f"{path}|{f.getLen()}|{f.getModificationTime()}"
        return found
