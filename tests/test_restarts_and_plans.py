"""Files in several parts, interrupted streams, long chains and what reports leave out."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom import model as M
from starloom.functions.conform import conform_field
from starloom.operators.components import connected_components, link_components
from starloom.plans import history, reports, star, validation
from starloom.sources.delivered import QUOTED_FIELD
from starloom.sources.feeds import FeedStore
from starloom.streaming.pipelines import SalesIngestStream
from tests.feedgen import three_batches, write_store


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_store(spark, str(tmp_path_factory.mktemp("feeds") / "store"), three_batches())


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("field", [M.SALES.field("quantity"), M.PRODUCT.field("standard_price"),
                                   M.SALES.field("transaction_date")])
def test_a_final_line_feed_spoils_a_value(spark, field):
    text = "2024-01-05\n" if field.name == "transaction_date" else "5\n"
    value, code = conform_field(F.lit(text), field)
    got = spark.range(1).select(value.alias("v"), code.alias("c")).first()
    assert got.v is None and got.c is not None


def test_a_quoted_field_may_be_very_long(spark):
    line = spark.createDataFrame([('1,"' + 'a""b' * 25_000 + '",2',)], "value string")
    assert line.select(F.regexp_replace("value", QUOTED_FIELD, "q")).first()[0] == "1,q,2"


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).select("id", (F.col("id") + 1).alias("next"))
    got = link_components(links, "id", "next")
    assert got.count() == 1001 and got.filter("component != 0").count() == 0
    shared = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", None)],
                                   "node string, key int")
    assert dict(connected_components(shared, "node", "key").collect()) == {
        "a": "a", "b": "a", "c": "a", "d": "d"}


def test_a_sales_file_may_land_in_parts(spark, store, tmp_root):
    lines = FeedStore(spark, store).lines(M.SALES)
    stream = SalesIngestStream(spark, store, f"{tmp_root}/landed/part-*", f"{tmp_root}/out")
    for part in range(3):
        lines.filter(F.col("line_no") % 3 == part).coalesce(1).write.parquet(
            f"{tmp_root}/landed/part-{part}")
        stream.run()
    assert rows(stream.result()) == rows(validation.quarantine_ingest_sales(spark, store))


def test_parts_that_landed_together_are_judged_once(spark, store, tmp_root):
    lines = FeedStore(spark, store).lines(M.SALES)
    lines.repartition(6).write.parquet(f"{tmp_root}/landed/part-0")
    stream = SalesIngestStream(spark, store, f"{tmp_root}/landed/part-*", f"{tmp_root}/out")
    assert stream.run().lastProgress["batchId"] == 0
    assert stream.result().count() == lines.select("file_id", "line_no").distinct().count()


def test_quarantine_completes_a_partial_write(spark, store, tmp_root):
    judged = validation.bronze_of(spark, store).quarantine_sales(keep_raw=True)
    validation.write_quarantine(judged.filter("line_no % 2 = 0"), tmp_root)
    for _ in range(2):
        validation.write_quarantine(judged, tmp_root)
    assert rows(validation.read_quarantine(spark, tmp_root)) == rows(
        validation.quarantine_ingest_sales(spark, store))


def test_only_needed_keys_are_numbered(spark, store, monkeypatch):
    numbered = []
    assign = history.assign_surrogate_keys
    monkeypatch.setattr(history, "assign_surrogate_keys",
                        lambda df, order, key, *a: numbered.append(key) or assign(df, order, key, *a))
    assert star.merge_country_dim(spark, store).count() > 0
    assert numbered == ["country_key"]
    assert reports.payment_mode_mix(spark, store).count() > 0
    assert "sales_trans_key" not in numbered
