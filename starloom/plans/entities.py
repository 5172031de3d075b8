"""Customer records that probably describe one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import model as M
from starloom.functions.names import normalize_name
from starloom.operators.components import connected_components
from starloom.plans.validation import bronze_of


def duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Group customer ids linked, transitively, by equal normalized name and country.

    Two ids link when some row of each has the same normalized name and the
    same country_code as stored (nulls never link).  Returns one row per id in
    a component of two or more ids, with the smallest id as cluster_id.
    """
    links = (customers.select("customer_id",
                              normalize_name(F.col("customer_name")).alias("_name"),
                              "country_code")
             .filter(F.col("customer_id").isNotNull() & F.col("_name").isNotNull()
                     & F.col("country_code").isNotNull())
             .select("customer_id", F.struct("_name", "country_code").alias("_link")))
    comp = connected_components(links, "customer_id", "_link")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").filter(F.col("cluster_size") >= 2)
            .select("customer_id", F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def customer_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of customer ids over every valid staged customer line of accepted batches."""
    return duplicate_clusters(bronze_of(spark, sf_dir).staged(M.CUSTOMER))
