import datetime as dt
import random
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.names import normalize_name_text
from starloom.plans.entities import duplicate_clusters
from starloom.plans.models import anomaly_scores, evaluate_payment_model, payment_features


def _brute_clusters(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, name, country in rows:
        if cid is None or name is None or country is None:
            continue
        key = (" ".join(unicodedata.normalize("NFKC", name).casefold().split()), country)
        by_key.setdefault(key, []).append(cid)
        find(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), set()).add(cid)
    return {(c, min(s), len(s)) for s in comps.values() if len(s) >= 2 for c in s}


def test_duplicate_clusters_match_union_find(spark):
    # Made-up customer names: full-width letters, case, spacing, a chain of links.
    rows = [("C1", "Ａｃｍｅ  Ltd", "AA"), ("C2", "acme ltd", "AA"), ("C3", " ACME LTD ", "AA"),
            ("C3", "Zeta", "AA"), ("C4", "zeta", "AA"), ("C5", "Straße", "AA"),
            ("C6", "STRASSE", "AA"), ("C7", "Solo", None), ("C8", "Solo", None),
            ("C9", None, "AA"), ("C10", "acme ltd", "aa")]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, country_code string")
    got = {tuple(r) for r in duplicate_clusters(df).collect()}
    assert got == _brute_clusters(rows)
    assert ("C4", "C1", 4) in got and ("C6", "C5", 2) in got


def test_name_normalization():
    assert normalize_name_text("  Ｆｏｏ\t\tBAR ") == "foo bar"
    assert normalize_name_text(None) is None


def test_payment_model_beats_majority_on_a_learnable_pattern(spark):
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        cust = f"C{rng.randrange(40):03d}"
        mode = "CARD" if int(cust[1:]) % 3 else ("CASH" if rng.random() < 0.85 else "CARD")
        rows.append((1, i + 2, i, dt.date(2024, 1, 1) + dt.timedelta(days=i % 300), cust,
                     f"P{rng.randrange(10)}", 1, Decimal("10.00"), Decimal("10.00"),
                     mode if rng.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, transaction_id int, "
                                     "transaction_date date, customer_id string, product_id string, "
                                     "quantity int, unit_price decimal(10,2), "
                                     "total_amount decimal(10,2), payment_mode string")
    res = evaluate_payment_model(payment_features(df))
    assert res["n"] > 500
    assert res["accuracy"] > res["baseline"] + 0.1


def test_anomaly_scores_flag_planted_outliers(spark):
    rows = []
    for i in range(200):
        rows.append((i, i, f"C{i % 10}", "P1", 2, Decimal("10.00"), Decimal("20.00")))
    rows.append((900, 900, "C1", "P1", 2, Decimal("500.00"), Decimal("1000.00")))   # price
    rows.append((901, 901, "C2", "P1", 400, Decimal("10.00"), Decimal("4000.00")))  # quantity
    rows.append((902, 902, "C3", "P1", 2, Decimal("10.00"), Decimal("25.00")))     # mismatch
    df = spark.createDataFrame(rows, "sales_trans_key bigint, transaction_id int, "
                                     "customer_id string, product_id string, quantity int, "
                                     "unit_price decimal(12,2), total_amount decimal(12,2)")
    flagged = {r["transaction_id"] for r in anomaly_scores(df).filter(F.col("is_anomaly")).collect()}
    assert flagged == {900, 901, 902}
