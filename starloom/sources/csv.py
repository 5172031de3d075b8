"""Reading delivered CSV files from their folders into stored feed lines.

Its fields bind by position to the feed's declared columns, whatever the header says;
every field is read as text (conversion happens later, in ``functions.conform``): an
unquoted empty field is null, a quoted empty field is '', and spaces are kept.

Spark's text source splits a large file into blocks for many tasks, and
``sources.delivered`` puts the lines of all blocks together into records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import model as M
from starloom.sources.delivered import feed_lines, join_lines
from starloom.sources.feeds import FeedStore, feed_line_schema


def _file_key(spark: SparkSession, path: str) -> str:
    """Host and decoded path of a file, as compared with Spark's file metadata."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return (uri.getHost() or "") + uri.getPath()


def _metadata_key(c):
    return F.concat(F.coalesce(F.parse_url(c, F.lit("HOST")), F.lit("")),
                    F.url_decode(F.parse_url(c, F.lit("PATH"))))


def read_delivered_csv(spark: SparkSession, files: list[tuple[int, str]],
                       spec: M.FeedSpec) -> DataFrame:
    """Stored lines (file_id, line_no, fields..., n_fields) of delivered CSV files.

    ``files`` pairs each file_id with the path of its file.
    """
    ids = spark.createDataFrame([(fid, _file_key(spark, p)) for fid, p in files],
                                "file_id bigint, path string")
    # A carriage return may stand in a quoted field, so only line feeds end a line here.
    lines = (spark.read.option("lineSep", "\n").text([p for _, p in files])
             .select(F.col("value").alias("line"), _metadata_key(F.col("_metadata.file_path")).alias("path"),
                     F.col("_metadata.file_size").alias("size"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"))
             .join(F.broadcast(ids), "path").withColumn("feed", F.lit(spec.feed)))
    return feed_lines(join_lines(lines), spec)


def csv_feed_store(spark: SparkSession, root: str, feed_files: DataFrame,
                   paths: dict[int, str]) -> FeedStore:
    """A feed store whose stored lines are read from delivered CSV files.

    ``feed_files`` is the delivered-file metadata; ``paths`` maps file_id to
    the file's location.
    """
    rows = feed_files.select("file_id", "feed").collect()
    overrides = {"feed_files": feed_files}
    for spec in M.FEEDS:
        files = [(r["file_id"], paths[r["file_id"]]) for r in rows if r["feed"] == spec.feed]
        overrides[spec.table] = (read_delivered_csv(spark, files, spec) if files else
                                 spark.createDataFrame([], feed_line_schema(spec)))
    return FeedStore(spark, root, overrides=overrides)
