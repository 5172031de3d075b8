"""Saved verdicts on delivered files: what is judged again, and what is not even read."""

import os

import pytest

from starloom import model as M
from starloom.plans import validation
from starloom.plans.bronze import Bronze
from starloom.sources.feeds import FeedStore

from tests.feedgen import FEED_KEYS, three_batches, write_store


@pytest.fixture()
def judged(monkeypatch):
    """The files that each validation looks at, run by run."""
    seen, compute = [], Bronze.compute_file_verdicts

    def watched(self, specs=M.FEEDS):
        seen.append({s.feed: sorted(r["file_id"] for r in self.lines_seen(s)) for s in M.FEEDS if s in specs})
        return compute(self, specs)

    monkeypatch.setattr(Bronze, "lines_seen", lambda self, s: self.store.lines(s).select("file_id").distinct().collect(),
                        raising=False)
    monkeypatch.setattr(Bronze, "compute_file_verdicts", watched)
    return seen


def add_batches(spark, store, batches, folder):
    """Deliver more batches: each stored table gets further parts."""
    write_store(spark, folder, batches)
    for name in ["feed_files", *(s.table for s in FEED_KEYS.values())]:
        spark.read.parquet(f"{folder}/{name}.parquet").coalesce(1).write.mode("append").parquet(f"{store}/{name}.parquet")


def verdicts(spark, store):
    return {r["file_id"]: r["error_code"] for r in Bronze(FeedStore(spark, store)).verdict_rows}


def test_only_new_and_replaced_files_are_judged(spark, tmp_root, judged):
    first, second, third = three_batches()
    store = write_store(spark, f"{tmp_root}/store", [first])
    add_batches(spark, store, [second], f"{tmp_root}/second")
    assert set(verdicts(spark, store).values()) == {None}
    assert judged.pop() == {"country": [11, 21], "customer": [12, 22], "product": [13, 23],
                            "sales_transactions": [14, 24]}
    assert len(verdicts(spark, store)) == 8 and not judged           # nothing is judged twice

    third["sales"].append(third["sales"][0])                         # a repeated transaction
    add_batches(spark, store, [third], f"{tmp_root}/third")
    got = verdicts(spark, store)
    assert {i for i, code in got.items() if code} == {34} and got[34] == M.DUPLICATE_KEY
    assert judged.pop() == {"country": [31], "customer": [32], "product": [33], "sales_transactions": [34]}

    # Replace the part that holds the second batch's customers: they, and the sales that refer to them, are judged again.
    parts = FeedStore(spark, store).parts(M.CUSTOMER)
    part = next(p for p in parts if spark.read.parquet(p).first().file_id == 22)
    lines = spark.read.parquet(part).filter("customer_id != 'C000000005'").toPandas()
    os.remove(part.removeprefix("file:"))
    spark.createDataFrame(lines, spark.read.parquet(f"{store}/customer_feed.parquet").schema).coalesce(1).write.mode(
        "append").parquet(f"{store}/customer_feed.parquet")
    got = verdicts(spark, store)
    assert (got[22], got[24]) == (None, M.ORPHAN)
    assert judged.pop() == {"customer": [22], "sales_transactions": [24]}


def test_countries_are_ingested_without_reading_sales(spark, tmp_root):
    store = write_store(spark, f"{tmp_root}/store", three_batches())
    os.rename(f"{store}/sales_feed.parquet", f"{tmp_root}/elsewhere.parquet")
    assert validation.ingest_country(spark, store).count() == 8
    with pytest.raises(Exception):
        validation.ingest_sales(spark, store)
