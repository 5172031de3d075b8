"""Analytical reports over the merged star.

All of them are aggregations with partial (map-side) combining, so a hot key
such as the house account adds one row per map task to the shuffle, not one
per sale.  Windows run over aggregated rows: per-country days (bounded by the
date span), per-category products ranked with a row-number filter that Spark
turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom import model as M
from starloom.operators.keys import dense_rank_within
from starloom.plans.star import history_of


def _star(spark: SparkSession, sf_dir: str):
    h = history_of(spark, sf_dir)
    return h, h.fact_values()


def _with_country(h, fact: DataFrame) -> DataFrame:
    dim = h.dimension(M.COUNTRY_DIM).select("country_key", "country_code", "region")
    return fact.join(dim, "country_key")


def sales_by_region_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue, quantity and sale count per region and calendar month."""
    h, fact = _star(spark, sf_dir)
    x = _with_country(h, fact)
    return (x.groupBy("region", F.trunc("transaction_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))


def revenue_by_customer_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and distinct buying customers per customer type and year."""
    h, fact = _star(spark, sf_dir)
    cust = h.dimension(M.CUSTOMER_DIM).select("customer_key", "customer_type")
    x = fact.join(cust, "customer_key")
    return (x.groupBy("customer_type", F.year("transaction_date").alias("year"))
            .agg(F.countDistinct("customer_key").cast("bigint").alias("customers"),
                 F.count(F.lit(1)).alias("n_sales"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))


def top_products_by_revenue(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue in each category."""
    h, fact = _star(spark, sf_dir)
    per_product = (fact.groupBy("product_key")
                   .agg(F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))
    prod = h.dimension(M.PRODUCT_DIM).select("product_key", "product_id", "product_name",
                                             "category")
    x = per_product.join(prod, "product_key")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (x.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "product_id", "product_name",
                    "revenue"))


def customer_revenue_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every buying customer ranked by revenue within its country, with its share.

    Ranks come from a global dense numbering (no window over a whole country),
    shares from per-country totals (one row per country).
    """
    h, fact = _star(spark, sf_dir)
    per = (fact.groupBy("country_key", "customer_key")
           .agg(F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))
    country = h.dimension(M.COUNTRY_DIM).select("country_key", "country_code")
    cust = h.dimension(M.CUSTOMER_DIM).select("customer_key", "customer_id")
    totals = per.groupBy("country_key").agg(F.sum("revenue").alias("_total"))
    ranked = dense_rank_within(per, ["country_key"], F.col("revenue").desc(), "revenue")
    x = ranked.join(totals, "country_key").join(country, "country_key").join(cust, "customer_key")
    share = F.when(F.col("_total") != 0,
                   F.col("revenue").cast("double") / F.col("_total").cast("double"))
    return x.select("country_code", "customer_id", "revenue", "rank", share.alias("share"))


def payment_mode_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and revenue per payment mode exactly as delivered, per year."""
    _, fact = _star(spark, sf_dir)
    return (fact.groupBy("payment_mode", F.year("transaction_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))


def amount_mismatch_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows whose total differs from quantity times unit price, exactly."""
    _, fact = _star(spark, sf_dir)
    product = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    diff = (F.col("total_amount") - product).cast("decimal(25,2)")
    return (fact.select("transaction_id", "quantity", "unit_price", "total_amount",
                        diff.alias("difference"))
            .filter(F.col("difference") != 0))


def daily_country_running_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily revenue per country and its running total through each day."""
    h, fact = _star(spark, sf_dir)
    x = _with_country(h, fact)
    daily = (x.groupBy("country_code", F.col("transaction_date").alias("day"))
             .agg(F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))
    w = (Window.partitionBy("country_code").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_revenue",
                            F.sum("revenue").over(w).cast("decimal(32,2)"))


def approx_distinct_customers_by_month(spark: SparkSession, sf_dir: str,
                                       lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct buying customers per country and month.

    A theta sketch per group is exact while the group has fewer distinct
    customers than its nominal entries (2**14) and has a relative standard
    error of about 1/128 beyond, so estimates stay well within 5%.  Sketches
    combine map-side, so the shuffle carries one sketch per group and task.
    """
    h, fact = _star(spark, sf_dir)
    x = _with_country(h, fact)
    return (x.groupBy("country_code", F.trunc("transaction_date", "month").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_nom_entries))
                 .cast("bigint").alias("customers")))


def approx_amount_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amount per region.

    ``percentile_approx`` returns values taken from the data with a rank error
    of at most n / accuracy.
    """
    h, fact = _star(spark, sf_dir)
    x = _with_country(h, fact)
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (x.groupBy("region").agg(F.count(F.lit(1)).alias("n_sales"), q.alias("q"))
            .select("region", "n_sales",
                    *[F.col("q")[i].cast("decimal(12,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))
