"""Jobs over whole delivered CSV files: load the star, archive sales, name bad records,
and take a batch back out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import model as M
from starloom.functions.conform import conform_lines, cut_text
from starloom.operators.checks import find_repeated_keys
from starloom.operators.keys import assign_surrogate_keys
from starloom.plans.bronze import Bronze, _union_all
from starloom.plans.history import StarHistory, WithdrawnHistory
from starloom.plans.publishing import publish_star
from starloom.plans.validation import reload_landing, warehouse_for
from starloom.sources.delivered import DeliveredFiles
from starloom.tables import ARCHIVE, BatchVersion


def load_star_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load delivered CSV files into the landing tables and the star; every sale of the
    final fact with the customer, product and country that its keys point to."""
    b = Bronze(DeliveredFiles(spark, sf_dir))
    wh = warehouse_for(spark, "star-from-csv")
    reload_landing(b, wh)
    publish_star(StarHistory(b), wh, "load_star_from_csv")
    country, customer, product = (wh.read(t.name) for t in M.DIMENSIONS)
    return (wh.read(M.SALES_FACT.name)
            .join(customer.drop("customer_id", "country_code"), "customer_key")
            .join(product.drop("product_id"), "product_key")
            .join(country, "country_key")
            .select("transaction_id", "transaction_date", "customer_id", "customer_name",
                    "customer_type", "country_code", "country_name", "region", "product_id",
                    "product_name", "category", "standard_price", "quantity", "unit_price",
                    "total_amount", "payment_mode"))


def archive_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the landed sales of every accepted batch to an archive that only grows.

    Keys run from 1 by load order and transaction_id.  Each batch is one insert,
    seen whole or not at all; rows stored before are not read or rewritten.
    """
    b = Bronze(DeliveredFiles(spark, sf_dir))
    wh = warehouse_for(spark, "sales-archive")
    keyed = assign_surrogate_keys(b.staged(M.SALES), ["accepted_seq", "transaction_id"], "archive_key")
    sizes = {r["batch_id"]: r["count"] for r in keyed.groupBy("batch_id").count().collect()}
    versions, last = [], 0
    for batch in (r["batch_id"] for r in b.batch_rows if r["accepted"]):
        n = sizes.get(batch, 0)
        last += n
        versions.append(BatchVersion(ARCHIVE, batch, "append_sales", n, last, last))
    if versions:
        wh.publish_batches({ARCHIVE: keyed}, versions)
    return wh.read_appended(ARCHIVE)


def rejected_file_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every failing record of the delivered CSV files, with its raw text and first error."""
    store = DeliveredFiles(spark, sf_dir)
    b = Bronze(store)
    missing = b.missing_reference_pairs()
    frames = []
    for spec in M.FEEDS:
        lines = conform_lines(store.lines(spec), spec, keep_raw=True)
        repeated = (find_repeated_keys(lines, spec.key, ["file_id"], keep_null=False)
                    .select("file_id", F.col("key_value").alias(spec.key), F.lit(True).alias("_repeat")))
        lines = lines.join(repeated, ["file_id", spec.key], "left")
        orphan = F.lit(None).cast("string")
        if spec is M.SALES:
            ids = ["customer_id", "product_id"]
            lines = lines.join(b.files.select("file_id", "batch_id"), "file_id")
            for name in ids:
                lost = missing.filter(F.col("column_name") == name).select(
                    "batch_id", F.col("missing_id").alias(f"_{name}"), F.lit(name).alias(f"_lost_{name}"))
                lines = (lines.withColumn(f"_{name}", cut_text(F.col(f"raw_{name}"), spec.field(name).width))
                         .join(lost, ["batch_id", f"_{name}"], "left"))
            orphan = F.coalesce(*[f"_lost_{name}" for name in ids])
        code = F.coalesce("error_code", F.when(F.col("_repeat"), F.lit(M.DUPLICATE_KEY)),
                          F.when(orphan.isNotNull(), F.lit(M.ORPHAN)))
        column = (F.when(F.col("error_code").isNotNull(), F.col("error_column"))
                  .when(F.col("_repeat"), F.lit(spec.key)).otherwise(orphan))
        frames.append(lines.select("file_id", "line_no", code.alias("error_code"),
                                   column.alias("error_column")).filter("error_code is not null"))
    return (_union_all(frames).join(store.records.select("file_id", "line_no", "raw_text"),
                                    ["file_id", "line_no"])
            .join(b.files.select("file_id", "file_name"), "file_id")
            .select("file_id", "file_name", "line_no", "error_code", "error_column", "raw_text"))


def withdraw_batch(spark: SparkSession, sf_dir: str, batch_id: int | None = None) -> DataFrame:
    """The fact after one merged batch is taken back out of the star.

    ``batch_id`` is an accepted batch; by default the second in load order, or the
    only one.  What it overwrote comes back, and every remaining row keeps its key.
    """
    b = Bronze(DeliveredFiles(spark, sf_dir))
    wh = warehouse_for(spark, "withdraw-batch")
    merged = StarHistory(b)
    publish_star(merged, wh, "merge_batches")
    accepted = [r["batch_id"] for r in b.batch_rows if r["accepted"]]
    if batch_id is None:
        batch_id = accepted[:2][-1] if accepted else None
    elif batch_id not in accepted:
        raise ValueError(f"batch {batch_id} is not an accepted batch")
    if batch_id is not None:
        issued = wh.read(M.SALES_FACT.name)
        publish_star(WithdrawnHistory(merged, batch_id, issued), wh, "withdraw_batch", batch_id)
    return wh.read(M.SALES_FACT.name)
