"""Physical plans: no Python in the row path, no pairs, filters reach the scan."""

import tempfile

import pytest

from starloom.plans import reports, star, validation
from tests.feedgen import three_batches, write_store


@pytest.fixture(scope="module")
def root(spark):
    return write_store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store",
                       three_batches())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    validation.conform_feed_lines, validation.check_foreign_key, validation.reload_bronze,
    star.merge_sales_fact, star.dropped_sales_report, reports.sales_by_region_month,
    reports.customer_revenue_rank, reports.top_products_by_revenue,
])
def test_no_python_udf_or_pairs(spark, root, job):
    plan = _plan(job(spark, root))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_accepted_files_are_pushed_to_the_scan(spark, root):
    from starloom import model as M
    from starloom.plans.validation import bronze_of
    plan = _plan(bronze_of(spark, root).staged(M.SALES))
    scans = [l for l in plan.splitlines() if "FileScan" in l and "sales_feed" in l]
    assert scans
    for line in scans:
        pushed = line.split("PushedFilters:")[1].split("]")[0]
        assert "In(file_id" in pushed or "EqualTo(file_id" in pushed


def test_null_check_reads_only_required_columns(spark, root):
    plan = _plan(validation.check_not_null(spark, root))
    sales_scans = [l for l in plan.splitlines() if "sales_feed.parquet" in l]
    assert sales_scans and all("payment_mode" not in l.split("ReadSchema:")[1]
                               for l in sales_scans)


def test_top_k_limits_each_group_before_the_shuffle(spark, root):
    plan = _plan(reports.top_products_by_revenue(spark, root))
    assert "WindowGroupLimit" in plan


def _joins_above(plan: str, leaf: str) -> int:
    """Joins on the way from the plan's root to the first line that holds ``leaf``."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if leaf in line)
    joins, depth = 0, len(lines[at])
    for line in reversed(lines[:at + 1]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            joins += line.lstrip(" :+-").startswith("Join ")
    return joins


def test_sales_take_part_in_two_joins(spark):
    from starloom.operators.lookup import SALE_COLUMNS, resolve_sales
    sales, customers, country, customer, product = [
        spark.createDataFrame([], ", ".join(f"{c} string" for c in cols)) for cols in (
            SALE_COLUMNS, ["customer_id", "country_code"], ["country_code", "country_key"],
            ["customer_id", "customer_key"], ["product_id", "product_key"])]
    x = resolve_sales(sales, customers, country, customer, product)
    plan = x._jdf.queryExecution().analyzed().toString()
    assert _joins_above(plan, "LogicalRDD [transaction_id") == 2
