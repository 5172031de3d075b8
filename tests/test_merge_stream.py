"""The merge stream takes all batches that have arrived, and merges them in load order."""

import datetime as dt
import os

from starloom import model as M
from starloom.plans.star import run_incremental_load
from starloom.streaming.pipelines import (ARRIVAL_SCHEMA, RESOLVED_SCHEMA, STATE_PARTITIONS, DailyRevenueStream,
                                          FactMergeStream)
from tests.feedgen import ts, write_store


def batch(batch_id: int, day: str, price: str) -> dict:
    """A made-up batch that corrects sale 1 and brings one of its own."""
    return {"batch_id": batch_id, "received_at": ts(f"{day} 00:00:00"),
            "country": [("AA", "Aland", "N")], "customer": [("C0", "House", "AA", "RETAIL")],
            "product": [("P0", "Fee", "F", price)],
            "sales": [("1", "2024-01-02", "C0", "P0", "1", price, price, "CARD"),
                      (str(10 + batch_id), "2024-01-03", "C0", "P0", "1", price, price, "CASH")]}


def test_arrived_batches_are_judged_in_one_micro_batch(spark, tmp_root):
    # Batch 1 is the last to load: its values of sale 1 must win.
    store = write_store(spark, f"{tmp_root}/store", [
        batch(1, "2024-04-01", "7"), batch(2, "2024-02-01", "5"), batch(3, "2024-03-01", "6")])
    for b in (2, 3, 1):
        spark.createDataFrame([(b, False)], ARRIVAL_SCHEMA).coalesce(1).write.parquet(f"{tmp_root}/in/arrival-{b}")
    job = FactMergeStream(spark, store, f"{tmp_root}/in/arrival-*", f"{tmp_root}/stream")
    query = job.run()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [3]
    merged, _ = run_incremental_load(spark, store)
    assert sorted(map(tuple, job.fact().collect())) == sorted(map(tuple, merged.read(M.SALES_FACT.name).collect()))


def test_revenue_state_is_kept_in_few_partitions(spark, tmp_root):
    row = [("AA", dt.date(2024, 1, 2), 1, None, 1, False), (None, dt.date(9999, 12, 31), 0, None, None, True)]
    for n, r in enumerate(row):
        spark.createDataFrame([r], RESOLVED_SCHEMA).coalesce(1).write.parquet(f"{tmp_root}/in/batch-{n}")
    job = DailyRevenueStream(spark, f"{tmp_root}/in", f"{tmp_root}/out")
    job.run()
    assert [(r.country_code, r.n_sales) for r in job.result().collect()] == [("AA", 1)]
    parts = [n for n in os.listdir(f"{tmp_root}/out/_checkpoint/state/0") if n.isdigit()]
    assert len(parts) == STATE_PARTITIONS < int(spark.conf.get("spark.sql.shuffle.partitions"))
