"""The merged star two ways (closed form and step by step) on a built feed store."""

import pytest
from pyspark.sql import functions as F

from starloom import model as M
from starloom.plans.bronze import Bronze
from starloom.plans.history import StarHistory
from starloom.plans.loader import StarLoader, batch_stagings
from starloom.sources.feeds import FeedStore
from starloom.tables import StopRequested, Warehouse
from tests.feedgen import three_batches, write_store


@pytest.fixture(scope="module")
def store(spark):
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    return write_store(spark, root, three_batches())


@pytest.fixture(scope="module")
def bronze(spark, store):
    return Bronze(FeedStore(spark, store))


@pytest.fixture(scope="module")
def loaded(spark, bronze):
    import tempfile
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    results = StarLoader(wh).run(batch_stagings(bronze, accepted_only=True), "merge")
    return wh, results


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_all_three_batches_accepted(bronze):
    assert [r["accepted_seq"] for r in bronze.batches.orderBy("load_seq").collect()] == [1, 2, 3]


def test_history_equals_step_by_step_merge(bronze, loaded):
    wh, results = loaded
    h = StarHistory(bronze)
    for t in M.DIMENSIONS:
        assert _rows(h.dimension(t), t.columns) == _rows(wh.read(t.name), t.columns)
    assert _rows(h.fact(), M.SALES_FACT.columns) == _rows(wh.read(M.SALES_FACT.name),
                                                          M.SALES_FACT.columns)
    stats = {(r.batch_id, r.table_name): tuple(r.stats[k] for k in
                                               ("kept", "matched", "changed", "inserted",
                                                "rows_after")) for r in results}
    closed = {(r["batch_id"], r["table_name"]): tuple(r[k] for k in
                                                      ("kept", "matched", "changed", "inserted",
                                                       "rows_after"))
              for r in h.load_stats().collect()}
    assert stats == closed


def test_merge_statistics_by_hand(loaded):
    _, results = loaded
    got = {(r.batch_id, r.table_name): tuple(r.stats[k] for k in
                                             ("kept", "matched", "changed", "inserted",
                                              "rows_after")) for r in results}
    assert got[(2, "country_dim")] == (1, 2, 1, 1, 4)
    assert got[(3, "country_dim")] == (2, 2, 0, 0, 4)
    assert got[(2, "customer_dim")] == (3, 2, 1, 1, 6)
    assert got[(3, "customer_dim")] == (4, 2, 1, 0, 6)
    assert got[(2, "product_dim")] == (1, 2, 1, 1, 4)
    assert got[(3, "product_dim")] == (2, 2, 0, 0, 4)
    assert got[(1, "sales_transactions_fact")] == (0, 0, 0, 3, 3)
    assert got[(2, "sales_transactions_fact")] == (1, 2, 2, 2, 5)
    assert got[(3, "sales_transactions_fact")] == (4, 1, 1, 2, 7)


def test_fact_keys_and_latest_values(loaded):
    wh, _ = loaded
    fact = {r["transaction_id"]: r for r in wh.read(M.SALES_FACT.name).collect()}
    assert {t: fact[t]["sales_trans_key"] for t in fact} == {
        101: 1, 102: 2, 103: 3, 201: 4, 202: 5, 301: 6, 302: 7}
    # Customer C000000001 moved to DD (first issued in batch 2): the re-sent sale follows.
    assert fact[102]["country_key"] == 4
    # Customer C000000002 moved to AA in batch 3, and its re-sent sale took it.
    assert (fact[103]["country_key"], fact[103]["quantity"], fact[103]["payment_mode"]) == \
        (1, 1, "CASH")


def test_dropped_sales_have_reasons(bronze):
    got = {(r["transaction_id"], r["reason"]) for r in StarHistory(bronze).dropped().collect()}
    assert got == {(104, "country_null"), (105, "country_unknown")}


def test_rerun_of_last_batch_changes_nothing(spark, bronze, loaded):
    import tempfile
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    loader = StarLoader(wh)
    stagings = batch_stagings(bronze, accepted_only=True)
    loader.run(stagings, "merge")
    before = {t: _rows(wh.read(t)) for t in ("country_dim", "customer_dim", "product_dim",
                                             "sales_transactions_fact")}
    last = stagings[-1]
    for t in M.DIMENSIONS:
        r = loader.merge_dimension(t, last, step="again")
        assert (r.stats["changed"], r.stats["inserted"]) == (0, 0)
    r = loader.merge_fact(last, step="again")
    assert (r.stats["matched"], r.stats["changed"], r.stats["inserted"]) == (3, 0, 0)
    after = {t: _rows(wh.read(t)) for t in before}
    assert before == after


@pytest.mark.parametrize("stop_at", [4, 11])
def test_resume_after_stop_matches_uninterrupted_run(spark, bronze, loaded, stop_at):
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    count = {"n": 0}

    def stop(label):
        count["n"] += 1
        if count["n"] == stop_at:
            raise StopRequested(label)

    stagings = batch_stagings(bronze, accepted_only=True)
    with pytest.raises(StopRequested):
        StarLoader(Warehouse(spark, root, fault=stop)).run(stagings, "merge")
    wh = Warehouse(spark, root)
    results = StarLoader(wh).run(stagings, "merge")
    ref_wh, ref_results = loaded
    assert [(r.batch_id, r.table_name, r.stats["rows_after"], r.stats["inserted"])
            for r in results] == \
        [(r.batch_id, r.table_name, r.stats["rows_after"], r.stats["inserted"])
         for r in ref_results]
    for t in ("country_dim", "customer_dim", "product_dim", "sales_transactions_fact"):
        assert _rows(wh.read(t)) == _rows(ref_wh.read(t))


def test_failed_write_keeps_previous_table(spark, bronze):
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    stagings = batch_stagings(bronze, accepted_only=True)
    wh = Warehouse(spark, root)
    StarLoader(wh).run(stagings[:1], "merge")
    before = _rows(wh.read("customer_dim"))

    def fail_customer(label):
        if label == "publish:merge_customer_dim":
            raise StopRequested(label)

    with pytest.raises(StopRequested):
        StarLoader(Warehouse(spark, root, fault=fail_customer)).run(stagings[1:2], "merge")
    assert _rows(Warehouse(spark, root).read("customer_dim")) == before


def test_full_loads_continue_keys_and_refuse_without_cascade(spark, bronze):
    import tempfile
    from starloom.operators.upsert import LoadError
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    loader = StarLoader(wh)
    first = batch_stagings(bronze, accepted_only=True)[0]
    loader.run([first], "full")
    keys1 = sorted(r["country_key"] for r in wh.read("country_dim").collect())
    with pytest.raises(LoadError) as e:
        loader.load_dimension(M.COUNTRY_DIM, first)
    assert e.value.code == "0A000"
    loader.run([first], "full")
    keys2 = sorted(r["country_key"] for r in wh.read("country_dim").collect())
    assert keys1 == [1, 2, 3] and keys2 == [4, 5, 6]
    empty = first.__class__(first.batch_id, first.country.filter(F.lit(False)), first.customer,
                            first.product, first.sales, checked=True)
    loader.load_dimension(M.COUNTRY_DIM, empty, cascade=True, step="empty")
    loader.load_dimension(M.COUNTRY_DIM, first, cascade=True, step="again")
    assert sorted(r["country_key"] for r in wh.read("country_dim").collect()) == [7, 8, 9]


def test_append_rows_fills_omitted_columns_and_continues_keys(spark):
    import tempfile
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    first = spark.createDataFrame([("BB", "Borvia"), ("AA", "Aland")],
                                  "country_code string, country_name string")
    assert wh.append_rows("country_dim", first) == 2
    assert wh.append_rows("country_dim", spark.createDataFrame(
        [("CC",)], "country_code string")) == 1
    got = sorted(tuple(r) for r in wh.read("country_dim").collect())
    assert got == [(1, "AA", "Aland", None), (2, "BB", "Borvia", None), (3, "CC", None, None)]
