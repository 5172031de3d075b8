"""Jobs over delivered files: conform, check, ingest and reload the landing layer.

Each job takes the Spark session and the folder of a feed store and returns a
DataFrame.  Jobs that write use a new warehouse folder under the session's
shared checkpoint folder (or the ``warehouse`` argument).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import model as M
from starloom.functions.conform import conform_lines
from starloom.operators.checks import find_repeated_keys
from starloom.plans.bronze import Bronze, _union_all
from starloom.session import scratch_path
from starloom.sources.feeds import FeedStore
from starloom.tables import BatchVersion, Publish, Warehouse


def bronze_of(spark: SparkSession, sf_dir: str) -> Bronze:
    return Bronze(FeedStore(spark, sf_dir))


def warehouse_for(spark: SparkSession, name: str, warehouse: str | None = None,
                  fault=None) -> Warehouse:
    return Warehouse(spark, warehouse or scratch_path(spark, name), fault=fault)


# --------------------------------------------------------------- line checks
def conform_feed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored line of the four feeds with its first conversion or not-null failure."""
    return bronze_of(spark, sf_dir).conform_report()


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored lines whose required field is null, one row per line and column."""
    return bronze_of(spark, sf_dir).null_report()


def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null or repeated landing keys per file, with how many stored lines carry them."""
    return bronze_of(spark, sf_dir).primary_key_report()


def check_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales lines whose customer or product id is not in the same batch's file."""
    return bronze_of(spark, sf_dir).foreign_key_report()


def check_merge_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged keys of a dimension file that two of its lines would both apply to
    a target row staged by an earlier accepted batch (MERGE would fail 21000)."""
    b = bronze_of(spark, sf_dir)
    frames = []
    for spec in M.DIMENSION_FEEDS:
        dups = (find_repeated_keys(b.key_text_lines(spec), "key_value", ["file_id"],
                                   keep_null=False)
                .join(b.files.select("file_id", "load_seq"), "file_id"))
        target = (b.staged(spec).groupBy(F.col(spec.key).alias("key_value"))
                  .agg(F.min("load_seq").alias("first_load_seq")))
        frames.append(dups.join(target, "key_value")
                      .filter(F.col("first_load_seq") < F.col("load_seq"))
                      .select(F.lit(spec.feed).alias("feed"), "file_id", "key_value",
                              "n_lines"))
    return _union_all(frames)


def feed_manifest_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch and feed: files delivered, stored lines, and whether it is loadable."""
    store = FeedStore(spark, sf_dir)
    feeds = F.array(*[F.lit(s.feed) for s in M.FEEDS])
    grid = (store.feed_files.select("batch_id").distinct()
            .select("batch_id", F.explode(feeds).alias("feed")))
    lines = _union_all([store.lines(s).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
                        .withColumn("feed", F.lit(s.feed)) for s in M.FEEDS])
    files = (store.feed_files.select("batch_id", "feed", "file_id")
             .join(lines, ["file_id", "feed"], "left"))
    per = files.groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(F.coalesce("n", F.lit(0))).alias("n_lines"))
    out = grid.join(per, ["batch_id", "feed"], "left")
    n_files = F.coalesce("n_files", F.lit(0)).cast("bigint")
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    return out.select("batch_id", "feed", n_files.alias("n_files"), n_lines.alias("n_lines"),
                      ((n_files == 1) & (n_lines >= 1)).alias("ok"))


def data_quality_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines per file and error code across every validation, by source folder."""
    b = bronze_of(spark, sf_dir)
    conform = (b.conform_report().filter(F.col("error_code").isNotNull())
               .groupBy("file_id", "error_code").agg(F.count(F.lit(1)).alias("n_lines")))
    repeated = (b.primary_key_report().filter(F.col("key_value").isNotNull())
                .groupBy("file_id").agg(F.sum("n_lines").alias("n_lines"))
                .withColumn("error_code", F.lit(M.DUPLICATE_KEY)))
    miss = b.missing_reference_pairs()
    sales = b._sales_ids()
    c = (miss.filter(F.col("column_name") == "customer_id")
         .select("batch_id", F.col("missing_id").alias("customer_id"), F.lit(True).alias("_c")))
    p = (miss.filter(F.col("column_name") == "product_id")
         .select("batch_id", F.col("missing_id").alias("product_id"), F.lit(True).alias("_p")))
    orphans = (sales.join(c, ["batch_id", "customer_id"], "left")
               .join(p, ["batch_id", "product_id"], "left")
               .filter(F.col("_c") | F.col("_p"))
               .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
               .withColumn("error_code", F.lit(M.ORPHAN)))
    counts = _union_all([conform, repeated.select("file_id", "error_code", "n_lines"),
                         orphans.select("file_id", "error_code", "n_lines")])
    return (counts.join(b.store.feed_files.select("file_id", "feed", "file_name"), "file_id")
            .select("file_id", F.substring_index("file_name", "/", 2).alias("source_dir"),
                    "feed", "error_code", F.col("n_lines").cast("bigint")))


# -------------------------------------------------------------------- ingest
def _rejection_entries(b: Bronze, spec: M.FeedSpec, procedure: str) -> list:
    """(procedure, code, message) for every rejected file of a feed (file metadata)."""
    rows = sorted((r for r in b.verdicts_of([spec]) if not r["passed"]),
                  key=lambda r: (r["load_seq"], r["file_id"]))
    return [(procedure, r["error_code"], f"file {r['file_name']} (file_id {r['file_id']}) "
                                         f"rejected with {r['error_code']}") for r in rows]


def ingest_feed(spark: SparkSession, sf_dir: str, spec: M.FeedSpec,
                warehouse: str | None = None) -> DataFrame:
    """Load each file of a feed into its typed landing table, all or nothing per file.

    Files that pass are written as the landing table; each rejected file
    gets one error-log row.  Returns the published landing rows.
    """
    b = bronze_of(spark, sf_dir)
    wh = warehouse_for(spark, f"ingest-{spec.feed}", warehouse)
    rows = b.passed_files(spec).select("file_id", "line_no", *spec.names)
    table = f"landing_{spec.feed}"
    wh.publish([Publish(table, rows, 0)], step=f"ingest_{spec.feed}")
    wh.log_errors(_rejection_entries(b, spec, f"BRONZE.ingest_{spec.feed}"))
    return wh.read(table)


def ingest_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country files into the typed landing table, rejecting bad or repeated lines."""
    return ingest_feed(spark, sf_dir, M.COUNTRY)


def ingest_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer files into the typed landing table, rejecting bad or repeated lines."""
    return ingest_feed(spark, sf_dir, M.CUSTOMER)


def ingest_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product files into the typed landing table with decimal prices."""
    return ingest_feed(spark, sf_dir, M.PRODUCT)


def ingest_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales files into the typed landing table, checking types, keys and references."""
    return ingest_feed(spark, sf_dir, M.SALES)


# -------------------------------------------------------------------- reload
def reload_landing(b: Bronze, wh: Warehouse) -> DataFrame:
    """Replace the four landing tables with each accepted batch, in load order.

    A batch replaces the landing tables only when all four of its files pass,
    parents before sales; otherwise they keep the last accepted batch.  Failed
    files are logged.  Returns the per-file report.
    """
    order = {r["batch_id"]: r["accepted_seq"] for r in b.batch_rows if r["accepted"]}
    feeds = [s.feed for s in M.FEEDS]       # country, customer, product, then sales
    files = sorted((r for r in b.verdict_rows if r["batch_id"] in order),
                   key=lambda r: (order[r["batch_id"]], feeds.index(r["feed"])))
    if files:
        wh.publish_batches({f"landing_{s.feed}": b.staged(s) for s in M.FEEDS},
                           [BatchVersion(f"landing_{r['feed']}", r["batch_id"], f"reload_{r['feed']}",
                                         r["n_lines"], r["n_lines"]) for r in files])
    failed = sorted((r for r in b.verdict_rows if not r["passed"]),
                    key=lambda r: (r["load_seq"], r["file_id"]))
    wh.log_errors([(f"BRONZE.reload_{r['feed']}", r["error_code"],
                    f"file {r['file_name']} (file_id {r['file_id']}) failed with "
                    f"{r['error_code']}") for r in failed])
    return b.reload_report()


def reload_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch in load order, validate all four files and replace the landing
    tables only when every file passes; one status row per file."""
    b = bronze_of(spark, sf_dir)
    return reload_landing(b, warehouse_for(spark, "reload-bronze"))


# ---------------------------------------------------------------- quarantine
def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def written_files(spark: SparkSession, table_root: str) -> set[int]:
    """file_ids with a committed partition under a table partitioned by file_id."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    out = set()
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("file_id="):
            out.add(int(name.split("=", 1)[1]))
    return out


def write_quarantine(result: DataFrame, root: str, files: list[int] | None = None) -> None:
    """Append valid lines to the landing table and the rest, with raw text and
    reason, to the quarantine table; both partitioned by file.

    ``result`` carries the typed values and the raw text (``raw_<name>``) of
    every line.  Lines that a table already holds are not appended to it again.
    A rerun therefore adds nothing twice, and completes a file that came in
    several parts or whose write was cut short.  ``files`` are the result's file ids,
    if known: the tables' other files are then not read.  The result is persisted
    while both tables are written, so the lines are judged once.
    """
    spark = result.sparkSession
    raw = [f"raw_{n}" for n in M.SALES.names]
    result = result.persist(StorageLevel.MEMORY_AND_DISK)
    valid = result.filter("valid").select("file_id", "line_no", *M.SALES.names)
    bad = result.filter(~F.col("valid")).select("file_id", "line_no", "reason", *raw)
    for df, name in ((valid, "landing_sales"), (bad, "quarantine_sales")):
        path = f"{root}/{name}"
        known = written_files(spark, path)
        if files is not None:
            known &= set(files)
        if known:
            held = (spark.read.parquet(path).select(F.col("file_id").cast("bigint"), "line_no")
                    .filter(F.col("file_id").isin(list(known))))
            df = df.join(held, ["file_id", "line_no"], "left_anti")
        df.write.mode("append").partitionBy("file_id").parquet(path)
    result.unpersist()


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Loaded and quarantined lines in the shape of ``quarantine_ingest_sales``."""
    def table(name: str) -> DataFrame:
        path = f"{root}/{name}"
        if not written_files(spark, path):
            return None
        return spark.read.parquet(path).withColumn("file_id", F.col("file_id").cast("bigint"))

    typed = [F.col(f.name).cast(f.spark_type).alias(f.name) for f in M.SALES.fields]
    nulls = [F.lit(None).cast(f.spark_type).alias(f.name) for f in M.SALES.fields]
    parts = []
    v = table("landing_sales")
    if v is not None:
        parts.append(v.select("file_id", "line_no", F.lit(True).alias("valid"),
                              F.lit(None).cast("string").alias("reason"), *typed))
    q = table("quarantine_sales")
    if q is not None:
        parts.append(q.select("file_id", "line_no", F.lit(False).alias("valid"), "reason",
                              *nulls))
    if not parts:
        schema = ("file_id bigint, line_no int, valid boolean, reason string, " +
                  ", ".join(f"{f.name} {f.spark_type}" for f in M.SALES.fields))
        return spark.createDataFrame([], schema)
    return _union_all(parts)


def quarantine_ingest_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid sales lines of every file loaded, the rest quarantined with a reason.

    Returns the written landing and quarantine rows.
    """
    b = bronze_of(spark, sf_dir)
    root = scratch_path(spark, "quarantine")
    write_quarantine(b.quarantine_sales(keep_raw=True), root)
    return read_quarantine(spark, root)


def late_sales_report(spark: SparkSession, sf_dir: str, min_days: int = 31) -> DataFrame:
    """Staged sales whose file arrived more than ``min_days`` after their date."""
    b = bronze_of(spark, sf_dir)
    staged = b.staged(M.SALES)
    days = F.datediff(F.to_date("received_at"), F.col("transaction_date"))
    return (staged.select("batch_id", "transaction_id", "transaction_date",
                          "received_at",
                          days.cast("int").alias("days_late"))
            .filter(F.col("days_late") > F.lit(min_days)))

