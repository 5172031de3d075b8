"""Logged runs over raw files: failed steps are logged, tables kept, later steps run."""

import tempfile

import pytest

from starloom import model as M
from starloom.plans.bronze import Bronze
from starloom.plans.loader import StarLoader, batch_stagings
from starloom.plans.star import run_logged
from starloom.sources.feeds import FeedStore
from starloom.tables import Warehouse
from tests.feedgen import ts, write_store


def dirty_batches():
    """Made-up batches with planted faults in batches 2 and 3."""
    b1 = {"batch_id": 1, "received_at": ts("2024-02-01 00:00:00"),
          "country": [("AA", "Aland", "N"), ("BB", "Borvia", "E")],
          "customer": [("C0", "House", "AA", "RETAIL"), ("C1", "Bo", "BB", "RETAIL")],
          "product": [("P0", "Fee", "F", "1")],
          "sales": [("1", "2024-01-02", "C0", "P0", "1", "1", "1", "CARD"),
                    ("2", "2024-01-03", "C1", "P0", "2", "1", "2", "CASH")]}
    b2 = {"batch_id": 2, "received_at": ts("2024-03-01 00:00:00"),
          "country": [("AA", "Aland", "N"), ("CC", "Cresta")],                 # short line
          "customer": [("C0", "House", "AA", "RETAIL"), ("C1", "Bo", "BB", "CORP"),
                       ("__copy__", 1)],                                        # C1 stored twice
          "product": [("P0", "Fee", "F", "1"), ("P1", "Box", "B", "5")],
          "sales": [("1", "2024-02-02", "C0", "P1", "1", "5", "5", "CARD"),
                    ("3", "2024-02-03", "C0", "P0", "1", "1", "1", "CARD"),
                    ("__copy__", 1)]}                                           # sale 3 twice
    b3 = {"batch_id": 3, "received_at": ts("2024-04-01 00:00:00"),
          "country": [("AA", "Aland", "N"), ("BB", "Borvia", "E")],
          "customer": [("C9", "New", "AA", "RETAIL"), ("C9", "New2", "BB", "RETAIL")],
          "product": [("P0", "Fee", "F", "1")],
          "sales": [("4", "2024-03-02", "C9", "P0", "two", "1", "1", "CARD")]}
    return [b1, b2, b3]


@pytest.fixture(scope="module")
def bronze(spark):
    root = write_store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store",
                       dirty_batches())
    return Bronze(FeedStore(spark, root))


def _run(spark, bronze, mode):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    results = StarLoader(wh).run(batch_stagings(bronze, accepted_only=False), mode, logged=True)
    return wh, [(r.batch_id, r.step, r.status, r.error_code, r.stats.get("rows_after"))
                for r in results]


def test_incremental_logged_run(spark, bronze):
    wh, got = _run(spark, bronze, "merge")
    assert got == [
        (1, "merge_country_dim", "ok", None, 2), (1, "merge_customer_dim", "ok", None, 2),
        (1, "merge_product_dim", "ok", None, 1), (1, "merge_sales_transaction_fact", "ok", None, 2),
        (2, "merge_country_dim", "failed", "22P04", 2),
        (2, "merge_customer_dim", "failed", "21000", 2),
        (2, "merge_product_dim", "ok", None, 2),
        (2, "merge_sales_transaction_fact", "ok", None, 4),
        (3, "merge_country_dim", "ok", None, 2),
        (3, "merge_customer_dim", "failed", "23505", 2),
        (3, "merge_product_dim", "ok", None, 2),
        (3, "merge_sales_transaction_fact", "failed", "22P02", 4)]
    fact = sorted((r["transaction_id"], r["sales_trans_key"]) for r in
                  wh.read(M.SALES_FACT.name).collect())
    assert fact == [(1, 1), (2, 2), (3, 3), (3, 4)]
    log = [(r["log_id"], r["procedure_name"], r["error_code"]) for r in wh.error_report().collect()]
    assert log == [(4, "PKG_INCREMENTAL_LOAD.merge_sales_transaction_fact", "22P02"),
                   (3, "PKG_INCREMENTAL_LOAD.merge_customer_dim", "23505"),
                   (2, "PKG_INCREMENTAL_LOAD.merge_customer_dim", "21000"),
                   (1, "PKG_INCREMENTAL_LOAD.merge_country_dim", "22P04")]


def test_full_logged_run(spark, bronze):
    wh, got = _run(spark, bronze, "full")
    assert got == [
        (1, "load_country_dim", "ok", None, 2), (1, "load_customer_dim", "ok", None, 2),
        (1, "load_product_dim", "ok", None, 1), (1, "load_sales_transaction_fact", "ok", None, 2),
        (2, "load_country_dim", "failed", "22P04", 2),
        (2, "load_customer_dim", "failed", "23505", 2),
        (2, "load_product_dim", "ok", None, 2),
        (2, "load_sales_transaction_fact", "ok", None, 3),
        (3, "load_country_dim", "ok", None, 2),
        (3, "load_customer_dim", "failed", "23505", 2),
        (3, "load_product_dim", "ok", None, 1),
        (3, "load_sales_transaction_fact", "failed", "22P02", 0)]
    keys = sorted(r["country_key"] for r in wh.read("country_dim").collect())
    assert keys == [3, 4]          # batch 3 reloaded the dimension after keys 1 and 2


def test_full_loads_together_equal_those_step_by_step(spark, bronze):
    def star(wh, results):
        logged = [{k: r[k] for k in ("table_name", "last_key", "batch_id", "step", "inserted", "rows_after", "dropped")}
                  for r in wh.log_rows()]
        tables = [sorted(map(tuple, wh.read_version(r["table_name"], r["publish_seq"]).collect()))
                  for r in wh.log_rows()]
        errors = [tuple(r)[:4] for r in wh.error_log().orderBy("log_id").collect()]
        steps = [(r.batch_id, r.step, r.status, r.error_code, r.stats["rows_after"]) for r in results]
        return steps, errors, logged, tables

    one = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    stepwise = StarLoader(one).run(batch_stagings(bronze, accepted_only=False), "full", logged=True)
    wh, together = run_logged(spark, bronze.store.root, "full")
    assert star(wh, together) == star(one, stepwise)
    assert len({r["published_at"] for r in wh.log_rows()}) == 1        # all batches in one append


def test_staging_many_batches_builds_one_plan_for_each_feed(bronze, monkeypatch):
    built, conformed = [], Bronze.conformed
    bronze.verdict_rows
    monkeypatch.setattr(Bronze, "conformed", lambda self, spec: built.append(spec.feed) or conformed(self, spec))
    assert len(batch_stagings(bronze, accepted_only=False)) == 3
    assert sorted(built) == sorted(s.feed for s in M.FEEDS)


def test_long_messages_are_cut(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    wh.log_error("PKG.step", "XX000", "x" * 5000)
    assert len(wh.error_log().first()["error_message"]) == 2000
