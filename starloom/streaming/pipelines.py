"""Structured Streaming jobs: files and batches processed as they land.

* ``SalesIngestStream``: sales files stream in; each micro-batch is validated
  against its batch's customer and product files (static reference data read
  from the feed store) and appended to the landing and quarantine tables.
  The tables are partitioned by file and a file already written is not
  appended again, and the stream's checkpoint records the files each
  micro-batch took, so a restart neither loses nor repeats a line.
* ``FactMergeStream``: batch arrival notices stream in, in load order; each
  accepted batch is merged into the star: the first ones together, later ones by the step
  loader, which skips any (batch, step) already in the warehouse's publish log.  A batch is merged at
  most once however often the stream stops and restarts.
* ``DailyRevenueStream``: the merge stream also lands each accepted batch's
  resolved sales (per country and day, without those dated before the
  watermark when the batch arrives); a second query reads them with a 30-day
  event-time watermark and appends each country's daily revenue once the
  watermark has passed that day, keeping state only inside the watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import model as M
from starloom.operators.lookup import SALE_COLUMNS, resolve_within_batch
from starloom.plans.bronze import Bronze
from starloom.plans.joint_merges import merge_batches
from starloom.plans.validation import path_exists, read_quarantine, write_quarantine
from starloom.session import written
from starloom.sources.feeds import FeedStore, feed_line_schema
from starloom.tables import Warehouse


WATERMARK_DAYS = 30
# The revenue stream's state is one row per country and open day, however many sales there
# are, and every micro-batch saves each partition of it.
STATE_PARTITIONS = 4

# Per load batch: resolved sales per country and day.
RESOLVED_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("n_sales", T.LongType()),
    T.StructField("revenue", T.DecimalType(22, 2)),
    T.StructField("batch_id", T.LongType()),
    T.StructField("end_of_input", T.BooleanType())])

ARRIVAL_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                               T.StructField("end_of_input", T.BooleanType())])


def has_part_file(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a file that Spark finished writing."""
    parts = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/part-*")
    return bool(parts.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(parts))


class SalesIngestStream:
    """Valid sales lines to landing, the rest to quarantine, as files land."""

    def __init__(self, spark: SparkSession, store_root: str, source_dir: str, out_root: str):
        self.spark = spark
        self.store_root = store_root
        self.source_dir = source_dir
        self.out_root = out_root.rstrip("/")

    def _process(self, lines: DataFrame, epoch_id: int) -> None:
        full = FeedStore(self.spark, self.store_root)
        files = [r["file_id"] for r in lines.select("file_id").distinct().collect()]
        batches = [r["batch_id"] for r in full.feed_files.filter(F.col("file_id").isin(files))
                   .select("batch_id").distinct().collect()]
        # Only the arriving files' batches: their customer and product files
        # are all the reference data these lines need.
        # A large file can land in several parts: judge all of it that is there.
        landed = (self.spark.read.schema(feed_line_schema(M.SALES)).parquet(self.source_dir)
                  .filter(F.col("file_id").isin(files)))
        store = full.for_batches(batches, replace={"sales_feed": landed})
        write_quarantine(Bronze(store).quarantine_sales(keep_raw=True), self.out_root, files)

    def run(self, files_per_trigger: int = 1000):
        """Process every file landed so far, then stop (restartable).

        A large delivery lands in many parts, and each micro-batch judges all parts
        of its deliveries, so few micro-batches with many parts read them once.
        """
        stream = (self.spark.readStream.schema(feed_line_schema(M.SALES))
                  .option("maxFilesPerTrigger", files_per_trigger)
                  .parquet(self.source_dir))
        q = (stream.writeStream.foreachBatch(self._process)
             .option("checkpointLocation", f"{self.out_root}/_checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q

    def result(self) -> DataFrame:
        """Loaded and quarantined lines in the shape of the batch quarantine job."""
        return read_quarantine(self.spark, self.out_root)


class FactMergeStream:
    """Accepted batches merged into the star as their arrival notices land."""

    def __init__(self, spark: SparkSession, store_root: str, source_dir: str,
                 warehouse_root: str, resolved_dir: str | None = None):
        self.spark = spark
        self.store_root = store_root
        self.source_dir = source_dir
        self.wh = Warehouse(spark, warehouse_root)
        self.resolved_dir = resolved_dir

    def _process(self, arrivals: DataFrame, epoch_id: int) -> None:
        batch_ids = sorted({r["batch_id"] for r in arrivals.filter(~F.col("end_of_input"))
                            .select("batch_id").collect()})
        # Validate only the arriving batches: acceptance is decided per batch.
        b = Bronze(FeedStore(self.spark, self.store_root).for_batches(batch_ids))
        merge_batches(b, self.wh)
        if self.resolved_dir:
            self._land_resolved(b)
        if self.resolved_dir and arrivals.filter("end_of_input").limit(1).count():
            self._land_end_of_input(epoch_id)

    def _land_resolved(self, bronze: Bronze) -> None:
        """Land each accepted batch's sales, resolved within the batch, for the revenue stream.

        The watermark drops a sale by its date, so sales of one country and day
        are dropped or kept together: the batches are aggregated together per
        (country, day), a few thousand rows for each, and each lands as one file, so
        that one micro-batch of the revenue stream is exactly one load batch.
        """
        paths = {r["batch_id"]: f"{self.resolved_dir}/batch-{r['batch_id']:012d}"
                 for r in bronze.batch_rows if r["accepted"]}
        # The one file of a batch appears whole or not at all.
        paths = {b: path for b, path in paths.items() if not has_part_file(self.spark, path)}
        if not paths:
            return
        sales, customers, countries, products = (
            bronze.staged(s).filter(F.col("batch_id").isin(list(paths)))
            for s in (M.SALES, M.CUSTOMER, M.COUNTRY, M.PRODUCT))
        resolved = resolve_within_batch(sales.select("batch_id", *SALE_COLUMNS), customers, countries, products,
                                        on=["batch_id"])
        daily = written(resolved.groupBy("batch_id", "country_code", "transaction_date")
                        .agg(F.count(F.lit(1)).alias("n_sales"),
                             F.sum("total_amount").cast("decimal(22,2)").alias("revenue")), "daily-revenue")
        # Spark's aggregation only judges a row late against the watermark of
        # the batch before, so the rule "dated before the watermark when its
        # batch arrives" is applied here, from the latest date landed so far.
        latest = {r["batch_id"]: r["latest"] for r in
                  daily.groupBy("batch_id").agg(F.max("transaction_date").alias("latest")).collect()}
        landed = self._latest_dates()
        for batch_id, path in paths.items():                    # in load order
            # Recorded before the batch lands: a stop in between repeats the landing, and the
            # batch's own date does not count for its own watermark.
            self._record_latest(batch_id, latest.get(batch_id))
            earlier = [day for b, day in landed.items() if b != batch_id and day is not None]
            landed[batch_id] = latest.get(batch_id)
            rows = daily.filter(F.col("batch_id") == batch_id)
            if earlier:
                mark = max(earlier) - dt.timedelta(days=WATERMARK_DAYS)
                rows = rows.filter(F.col("transaction_date") >= F.lit(mark))
            (rows.withColumn("end_of_input", F.lit(False)).select(*RESOLVED_SCHEMA.fieldNames())
             .coalesce(1).write.mode("append").parquet(path))

    @property
    def _latest_path(self) -> str:
        return f"{self.wh.root}/_revenue_latest_dates"

    def _latest_dates(self) -> dict[int, dt.date | None]:
        """The latest sale date of each batch landed so far."""
        if not path_exists(self.spark, self._latest_path):
            return {}
        return {r["batch_id"]: r["latest"] for r in self.spark.read.parquet(self._latest_path).collect()}

    def _record_latest(self, batch_id: int, latest) -> None:
        (self.spark.createDataFrame([(batch_id, latest)], "batch_id bigint, latest date")
         .coalesce(1).write.mode("append").parquet(self._latest_path))

    def _land_end_of_input(self, epoch_id: int) -> None:
        """One row far in the future: moves the watermark past every open day.

        The harness or scheduler that knows the input has ended lands it by an
        arrival notice flagged ``end_of_input``.
        """
        path = f"{self.resolved_dir}/batch-end"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return
        row = [(None, dt.date(9999, 12, 31), 0, None, None, True)]
        self.spark.createDataFrame(row, RESOLVED_SCHEMA).coalesce(1).write.parquet(path)

    def run(self, batches_per_trigger: int = 1000):
        """Merge every batch that has arrived so far, then stop (restartable).

        The batches of a micro-batch are judged together and merged in load order, so
        how many it takes does not change the star.
        """
        stream = (self.spark.readStream.schema(ARRIVAL_SCHEMA)
                  .option("maxFilesPerTrigger", batches_per_trigger)
                  .parquet(self.source_dir))
        q = (stream.writeStream.foreachBatch(self._process)
             .option("checkpointLocation", f"{self.wh.root}/_stream_checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q

    def fact(self) -> DataFrame:
        return Warehouse(self.spark, self.wh.root).read(M.SALES_FACT.name)


class DailyRevenueStream:
    """Daily revenue per country from streamed resolved sales with a 30-day watermark.

    The watermark when a batch arrives is the latest sale date of the earlier
    batches minus 30 days; sales dated before it were already left out when
    the batch landed.  Spark's event-time watermark, with the same delay,
    keeps the aggregation state to open days and appends each day's total
    once the watermark has passed it.  Spark treats an event at the watermark
    as late, so the delay carries one extra millisecond: dates are whole days.
    """

    DELAY = f"{WATERMARK_DAYS} days 1 millisecond"

    def __init__(self, spark: SparkSession, resolved_dir: str, out_root: str):
        self.spark = spark
        self.resolved_dir = resolved_dir
        self.out_root = out_root.rstrip("/")

    def run(self):
        # A session of its own, as a stream takes its number of state partitions from there.
        session = self.spark.newSession()
        for name in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
            session.conf.set(name, self.spark.conf.get(name))
        session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
        sales = (session.readStream.schema(RESOLVED_SCHEMA)
                 .option("maxFilesPerTrigger", 1)
                 .parquet(self.resolved_dir + "/*"))
        # The end-of-input row is not filtered out: a filter would be pushed
        # below the watermark into the scan, and the row would never move the
        # watermark.  It forms its own group (no country, year 9999) that the
        # watermark never passes, so it is never emitted.
        daily = (sales.withColumn("event_time", F.col("transaction_date").cast("timestamp"))
                 .withWatermark("event_time", self.DELAY)
                 .groupBy("country_code", "event_time")
                 .agg(F.sum("n_sales").cast("bigint").alias("n_sales"),
                      F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
        q = (daily.writeStream.outputMode("append").format("parquet")
             .option("path", f"{self.out_root}/daily_revenue")
             .option("checkpointLocation", f"{self.out_root}/_checkpoint")
             .start())
        # Drain what has landed, including the no-data batches that move the
        # watermark and emit the days it passed, then stop (restartable).
        q.processAllAvailable()
        q.stop()
        return q

    def result(self) -> DataFrame:
        return (self.spark.read.parquet(f"{self.out_root}/daily_revenue")
                .select("country_code", F.to_date("event_time").alias("day"), "n_sales",
                        "revenue"))
