"""Reports and history queries on a built three-batch store, against brute force."""

import datetime as dt
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from starloom.plans import reports, star, validation
from tests.feedgen import three_batches, write_store


@pytest.fixture(scope="module")
def root(spark):
    return write_store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store",
                       three_batches())


@pytest.fixture(scope="module")
def fact(spark, root):
    return [r.asDict() for r in star.merge_sales_fact(spark, root).collect()]


@pytest.fixture(scope="module")
def dims(spark, root):
    return {
        "country": {r["country_key"]: r.asDict()
                    for r in star.merge_country_dim(spark, root).collect()},
        "customer": {r["customer_key"]: r.asDict()
                     for r in star.merge_customer_dim(spark, root).collect()},
        "product": {r["product_key"]: r.asDict()
                    for r in star.merge_product_dim(spark, root).collect()},
    }


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_sales_by_region_month(spark, root, fact, dims):
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for f in fact:
        region = dims["country"][f["country_key"]]["region"]
        k = (region, f["transaction_date"].replace(day=1))
        want[k][0] += 1
        want[k][1] += f["quantity"]
        want[k][2] += f["total_amount"]
    got = {(r["region"], r["month"]): [r["n_sales"], r["quantity"], r["revenue"]]
           for r in reports.sales_by_region_month(spark, root).collect()}
    assert got == dict(want)


def test_revenue_by_customer_type(spark, root, fact, dims):
    want = defaultdict(lambda: [set(), 0, Decimal(0)])
    for f in fact:
        t = dims["customer"][f["customer_key"]]["customer_type"]
        k = (t, f["transaction_date"].year)
        want[k][0].add(f["customer_key"])
        want[k][1] += 1
        want[k][2] += f["total_amount"]
    got = {(r["customer_type"], r["year"]): [r["customers"], r["n_sales"], r["revenue"]]
           for r in reports.revenue_by_customer_type(spark, root).collect()}
    assert got == {k: [len(v[0]), v[1], v[2]] for k, v in want.items()}


def test_top_products_and_customer_ranks(spark, root, fact, dims):
    rev = defaultdict(Decimal)
    for f in fact:
        rev[f["product_key"]] += f["total_amount"]
    by_cat = defaultdict(list)
    for k, v in rev.items():
        p = dims["product"][k]
        by_cat[p["category"]].append((-v, p["product_id"], p["product_name"], v))
    want = []
    for cat, items in by_cat.items():
        for i, (_, pid, name, v) in enumerate(sorted(items)[:10], start=1):
            want.append((cat, i, pid, name, v))
    assert sorted(want, key=str) == sorted(_set(reports.top_products_by_revenue(spark, root)),
                                           key=str)

    cust = defaultdict(Decimal)
    for f in fact:
        cust[(f["country_key"], f["customer_key"])] += f["total_amount"]
    totals = defaultdict(Decimal)
    for (c, _), v in cust.items():
        totals[c] += v
    want = set()
    for (c, u), v in cust.items():
        distinct = sorted({x for (cc, _), x in cust.items() if cc == c}, reverse=True)
        share = float(v) / float(totals[c]) if totals[c] != 0 else None
        want.add((dims["country"][c]["country_code"], dims["customer"][u]["customer_id"], v,
                  distinct.index(v) + 1, share))
    got = {tuple(r) for r in reports.customer_revenue_rank(spark, root).collect()}
    assert got == want


def test_running_revenue_mismatch_and_payment_mix(spark, root, fact, dims):
    daily = defaultdict(Decimal)
    for f in fact:
        daily[(dims["country"][f["country_key"]]["country_code"], f["transaction_date"])] += \
            f["total_amount"]
    want = []
    for (c, d), v in sorted(daily.items()):
        run = sum(x for (cc, dd), x in daily.items() if cc == c and dd <= d)
        want.append((c, d, v, run))
    assert _set(reports.daily_country_running_revenue(spark, root)) == sorted(want)

    mism = sorted((f["transaction_id"], f["quantity"], f["unit_price"], f["total_amount"],
                   f["total_amount"] - f["quantity"] * f["unit_price"])
                  for f in fact if f["total_amount"] != f["quantity"] * f["unit_price"])
    assert _set(reports.amount_mismatch_report(spark, root)) == mism

    mix = defaultdict(lambda: [0, Decimal(0)])
    for f in fact:
        k = (f["payment_mode"], f["transaction_date"].year)
        mix[k][0] += 1
        mix[k][1] += f["total_amount"]
    got = {(r["payment_mode"], r["year"]): [r["n_sales"], r["revenue"]]
           for r in reports.payment_mode_mix(spark, root).collect()}
    assert got == dict(mix)


def test_sketches_exact_on_small_groups_and_quantiles_in_rank_bounds(spark, root, fact, dims):
    groups = defaultdict(set)
    amounts = defaultdict(list)
    for f in fact:
        c = dims["country"][f["country_key"]]
        groups[(c["country_code"], f["transaction_date"].replace(day=1))].add(f["customer_id"])
        amounts[c["region"]].append(f["total_amount"])
    got = {(r["country_code"], r["month"]): r["customers"]
           for r in reports.approx_distinct_customers_by_month(spark, root).collect()}
    assert got == {k: len(v) for k, v in groups.items()}
    for r in reports.approx_amount_quantiles(spark, root).collect():
        vals = sorted(amounts[r["region"]])
        n = len(vals)
        assert r["n_sales"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_history_queries_by_hand(spark, root):
    prices = _set(star.product_price_history(spark, root))
    assert prices == [("P000000000", 1, None, Decimal("1.00")),
                      ("P000000001", 1, None, Decimal("255.00")),
                      ("P000000001", 2, Decimal("255.00"), Decimal("260.00")),
                      ("P000000002", 1, None, Decimal("10.01")),
                      ("P000000003", 2, None, Decimal("3.50"))]
    changes = _set(star.dimension_change_log(spark, root))
    assert changes == sorted([
        (2, "country_dim", "BB", "region", "", "East"),
        (2, "customer_dim", "C000000001", "country_code", "AA", "DD"),
        (2, "customer_dim", "C000000001", "customer_type", None, "WHOLESALE"),
        (2, "product_dim", "P000000001", "category", None, "Tools"),
        (2, "product_dim", "P000000001", "standard_price", "255.00", "260.00"),
        (3, "customer_dim", "C000000002", "country_code", "BB", "AA")])
    as_of = {r["customer_id"]: (r["customer_key"], r["country_code"])
             for r in star.customer_dim_as_of(spark, root).collect()}
    assert as_of == {"C000000000": (1, "AA"), "C000000001": (2, "DD"), "C000000002": (3, "BB"),
                     "C000000003": (4, None), "C000000004": (5, "aa"), "C000000005": (6, "BB")}
    assert _set(validation.late_sales_report(spark, root)) == [
        (2, 202, dt.date(2023, 12, 1), dt.datetime(2024, 3, 2, 8, 0), 92)]
    resolved = {(r["batch_id"], r["transaction_id"]) for r in
                star.resolve_sales_fact(spark, root).collect()}
    assert resolved == {(1, 101), (1, 102), (1, 103), (2, 101), (2, 102), (2, 201), (2, 202),
                        (3, 103), (3, 301), (3, 302)}
    assert _set(star.load_reconciliation(spark, root)) == [
        (1, 5, True, 5, 3, 2, 3, 0), (2, 4, True, 4, 4, 0, 2, 2), (3, 3, True, 3, 3, 0, 2, 1)]
    for law in (star.star_integrity_check, star.check_unique_natural_keys,
                star.full_vs_incremental_check):
        assert law(spark, root).count() == 0


def test_surrogate_keys_over_customer_lines(spark, root):
    got = [(r["surrogate_key"], r["customer_id"]) for r in
           star.number_customer_lines(spark, root).orderBy("surrogate_key").collect()]
    ids = sorted(r[1] for r in got)
    assert [k for k, _ in got] == list(range(1001, 1001 + len(got)))
    assert [c for _, c in got] == ids


def test_resumed_and_rerun_jobs(spark, root):
    plain = _set(star.incremental_load(spark, root))
    assert len(plain) == 12
    assert _set(star.resume_incremental_load(spark, root)) == plain
    rerun = {r["table_name"]: (r["changed"], r["inserted"]) for r in
             star.rerun_batch(spark, root).collect()}
    assert rerun == {t: (0, 0) for t in ("country_dim", "customer_dim", "product_dim",
                                         "sales_transactions_fact")}
