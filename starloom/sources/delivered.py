"""Delivered CSV files split into stored feed lines, many tasks to a file.

A quoted field may hold commas, doubled quotes and line breaks, so a record can span
several lines: a line starts a record when the quotes before it in the file are even in
number.  No task needs the whole file to know that.  Files are cut into blocks of lines.
Each block counts its quotes and notes the last line that would start a record, once for
either case of what came before.  Running totals over the blocks, one small row for each,
then settle the case, and all blocks are split at once.  One regular expression takes a
record apart.

Blank lines are skipped and the first record, the header, is ignored.  A record
whose quote is never closed runs to the end of its file and has no valid field
count, so it fails like any other malformed line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom import model as M
from starloom.session import scratch_path
from starloom.sources.feeds import FeedStore, read_table

# A quoted field, with doubled quotes inside it; possessive, as fields can be very long.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
# One field after its comma: quoted stretches and plain text.
FIELD = f',((?:{QUOTED_FIELD}|[^",]++)*+)'
BLOCK_LINES = 20_000            # of a file whose text comes in one piece

RECORD_SCHEMA = ("file_id bigint, line_no int, raw_text string, n_fields int, "
                 "fields array<string>, feed string")


def _field_value(token: Column) -> Column:
    """The text a field stands for: null if empty and unquoted, else without its quotes."""
    inner = F.replace(token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(token.startswith('"'), inner).when(token != "", token)


def split_records(raw_files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every record but the header of each file of ``raw_files`` (``RECORD_SCHEMA``).

    A file is a row with its whole text in ``content``.  One delivered twice under
    one id counts once.
    """
    lines = (raw_files.filter(F.col("file_id").isNotNull()).dropDuplicates(["file_id"])
             .select("file_id", "feed", F.octet_length("content").alias("size"),
                     F.posexplode(F.split("content", "\n", -1)).alias("place", "line")))
    return join_lines(lines.withColumn("block", F.floor(F.col("place") / block_lines)))


def join_lines(lines: DataFrame) -> DataFrame:
    """The records of files whose lines are given (``RECORD_SCHEMA``), without the headers.

    ``lines`` has (file_id, feed, size, block, place, line): the file's bytes, the
    block of the file that the line is in, and numbers that order a block's lines.
    ``line_no`` is the line on which a record starts, ``raw_text`` the record without
    its closing line end.
    """
    in_block = Window.partitionBy("file_id", "block").orderBy("place")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    inside = (lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))
              .withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
              .withColumn("nth", F.row_number().over(in_block) - 1))
    # What each block adds, whether it begins inside quotes or not: one row for each.
    sums = inside.groupBy("file_id", "block").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quotes").alias("quotes"),
        F.max(F.when(F.col("odd") == 0, F.col("nth"))).alias("start_outside"),
        F.max(F.when(F.col("odd") == 1, F.col("nth"))).alias("start_inside"),
        F.min(F.when(~F.col("line").isin("", "\r"), F.col("nth"))).alias("text"),
        F.sum(F.octet_length("line").cast("long") + 1).alias("bytes"), F.max("size").alias("size"))
    in_file = Window.partitionBy("file_id")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("inside") == 0, F.col("start_outside")).otherwise(F.col("start_inside"))
    # A file that does not end in a line feed is one byte short of its lines: its last one is not closed.
    unclosed = F.sum("bytes").over(in_file) > F.max("size").over(in_file)
    blocks = (sums.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("open_start", F.max(F.col("first") + start).over(earlier))
              .withColumn("header", F.min(F.col("first") + F.col("text")).over(in_file))
              .withColumn("unclosed", F.when(unclosed, F.sum("n").over(in_file) - 1))
              .select("file_id", "block", "first", "inside", "open_start", "header", "unclosed"))
    at = F.col("first") + F.col("nth")
    starts = F.when((F.col("odd") + F.col("inside")) % 2 == 0, at)
    placed = (inside.join(blocks, ["file_id", "block"]).withColumn("at", at)
              .withColumn("start", F.coalesce(F.max(starts).over(so_far), F.col("open_start"))))
    records = placed.filter(F.col("start") > F.col("header")).groupBy("file_id", "feed", "start").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "line"))),
                                 lambda x: x["line"]), "\n").alias("text"),
        (F.sum("quotes") % 2 == 1).alias("open"),
        F.coalesce(F.max(F.col("at") == F.col("unclosed")), F.lit(False)).alias("unclosed"))
    # The line feed is gone; a carriage return before it belongs to the line end too.
    text = F.when(~F.col("unclosed") & F.col("text").endswith("\r"),
                  F.col("text").substr(F.lit(1), F.length("text") - 1)).otherwise(F.col("text"))
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("raw_text")), F.lit(FIELD), 1)
    return (records.withColumn("raw_text", text).filter(F.col("raw_text") != "")
            .withColumn("tokens", tokens)
            .select("file_id", (F.col("start") + 1).cast("int").alias("line_no"), "raw_text",
                    F.when(F.col("open"), 0).otherwise(F.size("tokens")).alias("n_fields"),
                    F.transform("tokens", _field_value).alias("fields"), "feed"))


def feed_lines(records: DataFrame, spec: M.FeedSpec) -> DataFrame:
    """A feed's records as stored lines, with the declared columns bound by position."""
    return records.select("file_id", "line_no",
                          *[F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(spec.names)], "n_fields")


class DeliveredFiles(FeedStore):
    """A feed store over whole delivered files, which are split once and kept as Parquet."""

    def __init__(self, spark: SparkSession, root: str):
        raw = read_table(spark, root, "raw_files")
        path = scratch_path(spark, "delivered-records")
        split_records(raw).write.partitionBy("feed").parquet(path)
        self.records = spark.read.schema(RECORD_SCHEMA).parquet(path)
        files = (raw.filter("file_id is not null and batch_id is not null and received_at is not null")
                 .select("file_id", "batch_id", "feed", "file_name", "received_at",
                         F.lit(None).cast("string").alias("header")).dropDuplicates(["file_id"]))
        tables = {spec.table: feed_lines(self.records.filter(F.col("feed") == spec.feed), spec) for spec in M.FEEDS}
        super().__init__(spark, root, overrides={"feed_files": files, **tables})
