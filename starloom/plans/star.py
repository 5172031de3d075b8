"""Jobs that build and check the star: full loads, merges, logged runs, restarts.

Two paths produce the star:

* the loader (``plans.loader``) runs the steps a data team schedules: full
  reloads and incremental merges, batch by batch, each table published all or
  nothing, failures logged or raised;
* the history (``plans.history``) computes the merged star of every accepted
  batch in one pass, which the analytical jobs read.

Tests check that both give the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from starloom import model as M
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import SALE_COLUMNS, resolve_within_batch
from starloom.operators.upsert import differs
from starloom.plans.bronze import _union_all
from starloom.plans.full_loads import can_load_together, load_together
from starloom.plans.history import StarHistory
from starloom.plans.joint_merges import merge_batches
from starloom.plans.loader import StarLoader, Staging, StepResult, batch_stagings
from starloom.plans.publishing import publish_star
from starloom.plans.validation import bronze_of, reload_landing, warehouse_for
from starloom.tables import SCHEMAS, StopRequested, Warehouse

log = logging.getLogger("starloom.star")

STATS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("kept", T.LongType()), T.StructField("matched", T.LongType()),
    T.StructField("changed", T.LongType()), T.StructField("inserted", T.LongType()),
    T.StructField("rows_after", T.LongType())])

STEP_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("error_code", T.StringType()),
    T.StructField("rows_after", T.LongType())])


def _stats_frame(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    rows = [(r.batch_id, r.table_name, r.stats.get("kept", 0), r.stats.get("matched", 0),
             r.stats.get("changed", 0), r.stats.get("inserted", 0), r.stats.get("rows_after", 0))
            for r in results]
    return spark.createDataFrame(rows, STATS_SCHEMA)


def _steps_frame(spark: SparkSession, results: list[StepResult], package: str) -> DataFrame:
    rows = [(r.batch_id, f"{package}.{r.step}", r.status, r.error_code,
             r.stats.get("rows_after", 0)) for r in results]
    return spark.createDataFrame(rows, STEP_SCHEMA)


def _staging_of(b: Bronze, batch_id: int | None) -> Staging | None:
    """Checked staging of one accepted batch (default: the first in load order)."""
    stagings = batch_stagings(b, accepted_only=True)
    if not stagings:
        return None
    if batch_id is None:
        return stagings[0]
    return next(s for s in stagings if s.batch_id == batch_id)


def _empty(spark: SparkSession, table: M.TableSpec) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table.name])


# ------------------------------------------------------------------ full loads
def run_full_load(spark: SparkSession, sf_dir: str, batch_id: int | None = None,
                  warehouse: str | None = None) -> Warehouse:
    """Full load of one accepted batch into a fresh star; stops at the first failure."""
    b = bronze_of(spark, sf_dir)
    wh = warehouse_for(spark, "full-load", warehouse)
    staging = _staging_of(b, batch_id)
    if staging is not None:
        StarLoader(wh).run([staging], "full")
    return wh


def full_load(spark: SparkSession, sf_dir: str, batch_id: int | None = None) -> DataFrame:
    """The sales fact after a full load of one accepted batch (default: the first) into a
    fresh star."""
    return run_full_load(spark, sf_dir, batch_id).read(M.SALES_FACT.name)


def _load_one_dimension(spark: SparkSession, sf_dir: str, table: M.TableSpec,
                        batch_id: int | None = None, last_key: int = 0) -> DataFrame:
    b = bronze_of(spark, sf_dir)
    wh = warehouse_for(spark, f"load-{table.name}")
    staging = _staging_of(b, batch_id)
    if staging is None:
        return _empty(spark, table)
    StarLoader(wh).load_dimension(table, staging, last_key=last_key)
    return wh.read(table.name)


def load_country_dim(spark: SparkSession, sf_dir: str, batch_id: int | None = None,
                     last_key: int = 0) -> DataFrame:
    """Country dimension replaced by one accepted batch, keys after the last issued."""
    return _load_one_dimension(spark, sf_dir, M.COUNTRY_DIM, batch_id, last_key)


def load_customer_dim(spark: SparkSession, sf_dir: str, batch_id: int | None = None,
                      last_key: int = 0) -> DataFrame:
    """Customer dimension replaced by one accepted batch, keys after the last issued."""
    return _load_one_dimension(spark, sf_dir, M.CUSTOMER_DIM, batch_id, last_key)


def load_product_dim(spark: SparkSession, sf_dir: str, batch_id: int | None = None,
                     last_key: int = 0) -> DataFrame:
    """Product dimension replaced by one accepted batch, keys after the last issued."""
    return _load_one_dimension(spark, sf_dir, M.PRODUCT_DIM, batch_id, last_key)


def load_sales_fact(spark: SparkSession, sf_dir: str, batch_id: int | None = None,
                    last_key: int = 0) -> DataFrame:
    """Fact of one accepted batch resolved against its freshly loaded dimensions."""
    b = bronze_of(spark, sf_dir)
    wh = warehouse_for(spark, "load-fact")
    staging = _staging_of(b, batch_id)
    if staging is None:
        return _empty(spark, M.SALES_FACT)
    loader = StarLoader(wh)
    for t in (M.COUNTRY_DIM, M.CUSTOMER_DIM, M.PRODUCT_DIM):
        loader.load_dimension(t, staging, last_key=0)
    loader.load_fact(staging, last_key=last_key)
    return wh.read(M.SALES_FACT.name)


def rebuild_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the landing tables from every batch, then rebuild the star from them."""
    b = bronze_of(spark, sf_dir)
    wh = warehouse_for(spark, "rebuild-star")
    reload_landing(b, wh)
    landing = {s.feed: wh.read(f"landing_{s.feed}") for s in M.FEEDS}
    rows = [r for r in wh.log_rows() if r["table_name"] == "landing_country"]
    if not rows:
        return _empty(spark, M.SALES_FACT)
    staging = Staging(rows[-1]["batch_id"], landing["country"], landing["customer"],
                      landing["product"], landing["sales_transactions"], checked=True)
    StarLoader(wh).run([staging], "full")
    return wh.read(M.SALES_FACT.name)


# ---------------------------------------------------------- incremental loads
def run_incremental_load(spark: SparkSession, sf_dir: str, warehouse: str | None = None,
                         fault=None) -> tuple[Warehouse, list[StepResult]]:
    """Merge every accepted batch in load order; stop at the first failing step."""
    b = bronze_of(spark, sf_dir)
    wh = warehouse_for(spark, "incremental", warehouse, fault=fault)
    return wh, merge_batches(b, wh)


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per accepted batch and table: kept, matched, changed, inserted and rows after."""
    _, results = run_incremental_load(spark, sf_dir)
    return _stats_frame(spark, results)


def resume_incremental_load(spark: SparkSession, sf_dir: str, stop_at: int = 3) -> DataFrame:
    """The incremental load stopped once at its ``stop_at``-th write, then restarted.

    The restarted run skips steps already published and reports exactly what
    an uninterrupted run reports.
    """
    root = warehouse_for(spark, "resume").root
    writes = {"n": 0}

    def stop_once(label: str) -> None:
        writes["n"] += 1
        if writes["n"] == stop_at:
            raise StopRequested(label)

    try:
        run_incremental_load(spark, sf_dir, warehouse=root, fault=stop_once)
    except StopRequested:
        pass
    _, results = run_incremental_load(spark, sf_dir, warehouse=root)
    return _stats_frame(spark, results)


def rerun_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the last accepted batch a second time; nothing may change."""
    b = bronze_of(spark, sf_dir)
    wh, _ = run_incremental_load(spark, sf_dir)
    stagings = batch_stagings(b, accepted_only=True)
    schema = "table_name string, matched bigint, changed bigint, inserted bigint, rows_after bigint"
    if not stagings:
        return spark.createDataFrame([], schema)
    last = stagings[-1]
    loader = StarLoader(wh)
    results = [loader.merge_dimension(t, last, step=f"rerun_{t.step_merge}")
               for t in (M.COUNTRY_DIM, M.CUSTOMER_DIM, M.PRODUCT_DIM)]
    results.append(loader.merge_fact(last, step=f"rerun_{M.SALES_FACT.step_merge}"))
    rows = [(r.table_name, r.stats["matched"], r.stats["changed"], r.stats["inserted"],
             r.stats["rows_after"]) for r in results]
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------- logged runs
def run_logged(spark: SparkSession, sf_dir: str, mode: str,
               warehouse: str | None = None) -> tuple[Warehouse, list[StepResult]]:
    """Every batch's raw files in load order, logging failed steps and carrying on."""
    b = bronze_of(spark, sf_dir)
    wh = warehouse_for(spark, f"logged-{mode}", warehouse)
    if mode == "full" and can_load_together(b, wh):
        try:
            return wh, load_together(b, wh)
        except Exception as e:          # nothing is published yet: find the step that fails, and log it
            log.warning("full load of all batches together failed, going step by step: %s", e)
            if wh.log_rows():
                raise
    results = StarLoader(wh).run(batch_stagings(b, accepted_only=False), mode, logged=True)
    return wh, results


def full_load_logged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status of each full-load step of every batch, failures logged."""
    _, results = run_logged(spark, sf_dir, "full")
    return _steps_frame(spark, results, M.FULL_LOAD_PACKAGE)


def incremental_load_logged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status of each merge step of every batch, failures logged, tables kept."""
    _, results = run_logged(spark, sf_dir, "merge")
    return _steps_frame(spark, results, M.INCREMENTAL_PACKAGE)


def error_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The error log of the logged incremental run, newest first."""
    wh, _ = run_logged(spark, sf_dir, "merge")
    return wh.error_report()


# ------------------------------------------------------- the merged history
def history_of(spark: SparkSession, sf_dir: str, upto_seq: int | None = None) -> StarHistory:
    return StarHistory(bronze_of(spark, sf_dir), upto_seq)


def merge_country_dim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country dimension after merging every accepted batch in load order."""
    return history_of(spark, sf_dir).dimension(M.COUNTRY_DIM)


def merge_customer_dim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer dimension after merging every accepted batch (type 1)."""
    return history_of(spark, sf_dir).dimension(M.CUSTOMER_DIM)


def merge_product_dim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product dimension after merging every accepted batch (latest price wins)."""
    return history_of(spark, sf_dir).dimension(M.PRODUCT_DIM)


def merge_sales_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales fact after merging every accepted batch: re-sent sales update in place.

    The star is written all or nothing, and dropped sales are reported per batch.
    """
    wh = warehouse_for(spark, "merged-star")
    publish_star(history_of(spark, sf_dir), wh, M.SALES_FACT.step_merge)
    return wh.read(M.SALES_FACT.name)


def dropped_sales_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged sales the merge dropped, with the first reason."""
    return history_of(spark, sf_dir).dropped()


def dimension_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute changes of matched keys in every dimension merge, old and new as text."""
    h = history_of(spark, sf_dir)
    return _union_all([h.change_log(t) for t in M.DIMENSIONS])


def customer_dim_as_of(spark: SparkSession, sf_dir: str, batch_id: int | None = None) -> DataFrame:
    """The customer dimension right after a batch was merged (default: the median
    accepted batch in load order)."""
    b = bronze_of(spark, sf_dir)
    acc = [r for r in b.batch_rows if r["accepted"]]
    if not acc:
        return _empty(spark, M.CUSTOMER_DIM)
    if batch_id is None:
        seq = (len(acc) + 1) // 2
    else:
        seq = next(r["accepted_seq"] for r in acc if r["batch_id"] == batch_id)
    return StarHistory(b, upto_seq=seq).dimension(M.CUSTOMER_DIM)


def resolve_sales_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each accepted batch's staged sales resolved by natural keys within the batch:
    its staged customer (giving the country code), that staged country, and its
    product in the batch's product file."""
    b = bronze_of(spark, sf_dir)
    sales = b.staged(M.SALES).select("batch_id", *SALE_COLUMNS)
    cust = b.staged(M.CUSTOMER).select("batch_id", "customer_id", "country_code")
    country = b.staged(M.COUNTRY).select("batch_id", "country_code")
    product = b.staged(M.PRODUCT).select("batch_id", "product_id")
    x = resolve_within_batch(sales, cust, country, product, on=["batch_id"])
    return x.select("batch_id", "transaction_id", "transaction_date", "customer_id",
                    "product_id", "country_code", "quantity",
                    F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
                    F.col("total_amount").cast("decimal(12,2)").alias("total_amount"),
                    "payment_mode")


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch: stored, accepted, staged, resolved, dropped, inserted and updated sales."""
    b = bronze_of(spark, sf_dir)
    h = StarHistory(b)
    stored = (b.store.lines(M.SALES).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
              .join(b.files.filter(F.col("feed") == M.SALES.feed).select("file_id", "batch_id"),
                    "file_id")
              .groupBy("batch_id").agg(F.sum("n").alias("stored_lines")))
    staged = b.staged(M.SALES).groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged"))
    look = h.lookups.groupBy("batch_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("resolved"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("dropped"))
    fs = h.fact_stats().select("batch_id", F.col("inserted"), F.col("matched").alias("updated"))
    out = (b.batches.select("batch_id", "accepted")
           .join(stored, "batch_id", "left").join(staged, "batch_id", "left")
           .join(look, "batch_id", "left").join(fs, "batch_id", "left"))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("batch_id", z("stored_lines"), "accepted", z("staged"), z("resolved"),
                      z("dropped"), z("inserted"), z("updated"))


def star_integrity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows whose dimension keys have no row in their merged dimension."""
    h = history_of(spark, sf_dir)
    fact = h.fact_values()
    frames = []
    for t in M.DIMENSIONS:
        keys = h.dimension(t).select(F.col(t.surrogate_key).alias("missing_key"))
        frames.append(fact.select("transaction_id", F.col(t.surrogate_key).alias("missing_key"))
                      .filter(F.col("missing_key").isNotNull())
                      .join(keys, "missing_key", "left_anti")
                      .select("transaction_id", F.lit(t.surrogate_key).alias("column_name"),
                              "missing_key"))
    return _union_all(frames)


def check_unique_natural_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-null natural keys held by two or more rows of a merged dimension."""
    h = history_of(spark, sf_dir)
    frames = []
    for t in M.DIMENSIONS:
        frames.append(h.dimension(t).filter(F.col(t.natural_key).isNotNull())
                      .groupBy(F.col(t.natural_key).alias("natural_key"))
                      .agg(F.count(F.lit(1)).alias("n_rows"))
                      .filter(F.col("n_rows") >= 2)
                      .select(F.lit(t.name).alias("table_name"), "natural_key", "n_rows"))
    return _union_all(frames)


def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change of a product's standard price across accepted batches."""
    h = history_of(spark, sf_dir)
    v = h.versions(M.PRODUCT_DIM).select("product_id", "batch_id", "accepted_seq",
                                          "standard_price")
    w = Window.partitionBy("product_id").orderBy("accepted_seq")
    v = (v.withColumn("old_price", F.lag("standard_price").over(w))
         .withColumn("_first", F.row_number().over(w) == 1))
    return (v.filter(F.col("_first") | differs("standard_price", "old_price"))
            .select("product_id", "batch_id", F.col("old_price").cast("decimal(12,2)"),
                    F.col("standard_price").cast("decimal(12,2)").alias("new_price")))


def full_vs_incremental_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dimension rows of a full load of the last accepted batch against the merged
    dimensions restricted to that batch's keys; any row is a disagreement."""
    b = bronze_of(spark, sf_dir)
    h = StarHistory(b)
    last = batch_stagings(b, accepted_only=True)[-1:]
    wh = warehouse_for(spark, "full-load-of-last")
    frames = []
    for t in M.DIMENSIONS:
        cols = [t.natural_key, *t.attributes]
        for staging in last:
            StarLoader(wh).load_dimension(t, staging)
        a = wh.read(t.name).select(*cols)
        merged = h.dimension(t).select(*cols)
        bside = merged.join(a.select(t.natural_key), t.natural_key, "left_semi")
        A = a.select(*[F.col(c).alias(f"a_{c}") for c in cols])
        B = bside.select(*[F.col(c).alias(f"b_{c}") for c in cols])
        j = A.join(B, F.col(f"a_{t.natural_key}") == F.col(f"b_{t.natural_key}"), "full")
        diff = F.lit(False)
        for c in t.attributes:
            diff = diff | differs(f"a_{c}", f"b_{c}")
        side = (F.when(F.col(f"b_{t.natural_key}").isNull(), F.lit("A"))
                .when(F.col(f"a_{t.natural_key}").isNull(), F.lit("B"))
                .when(diff, F.lit("both")))
        frames.append(j.select(F.lit(t.name).alias("table_name"),
                               F.coalesce(f"a_{t.natural_key}", f"b_{t.natural_key}")
                               .cast("string").alias("natural_key"), side.alias("side"))
                      .filter(F.col("side").isNotNull()))
    return _union_all(frames)


def number_customer_lines(spark: SparkSession, sf_dir: str, last_key: int = 1000) -> DataFrame:
    """Dense keys after ``last_key`` for every valid stored customer line, in the
    order of its conformed values (nulls last), then file and line."""
    b = bronze_of(spark, sf_dir)
    valid = b.conformed(M.CUSTOMER).filter(F.col("error_code").isNull())
    keyed = assign_surrogate_keys(
        valid, ["customer_id", "customer_name", "country_code", "customer_type",
                "file_id", "line_no"], "surrogate_key", last_key)
    return keyed.select("surrogate_key", "file_id", "line_no", "customer_id")


def load_audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every table change of an incremental load of all accepted batches: the
    batch and step that made it, the version written, the last key issued and
    the rows after.  What an operator reads to audit restarts and key issue."""
    wh, _ = run_incremental_load(spark, sf_dir)
    return wh.publish_log().select("publish_seq", "batch_id", "step", "table_name",
                                   "version_path", "last_key", "inserted", "rows_after",
                                   "published_at")
