"""Whole CSV files into records, the star and back; every file here is made up for the tests."""

import csv
import glob
import io
import os

import pytest

from starloom.plans import deliveries, star, validation
from starloom.sources.delivered import split_records
from starloom.tables import ARCHIVE, SCHEMAS, BatchVersion, Warehouse
from tests.feedgen import FEED_KEYS, three_batches, write_store

RAW = ("file_id bigint, batch_id bigint, feed string, file_name string, received_at timestamp_ntz, "
       "content string")


def write_raw(spark, root, batches):
    rows = []
    for b in batches:
        for i, (key, spec) in enumerate(FEED_KEYS.items(), start=1):
            text = io.StringIO()
            out = csv.writer(text, quoting=csv.QUOTE_NOTNULL, lineterminator="\r\n")
            out.writerow(spec.names)
            out.writerows(b[key])
            rows.append((b["batch_id"] * 10 + i, b["batch_id"], spec.feed, f"{key}.csv",
                         b["received_at"], text.getvalue()))
    spark.createDataFrame(rows, RAW).write.parquet(f"{root}/raw_files.parquet")
    return root


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_records_keep_quotes_breaks_and_line_numbers(spark):
    long = "x" * 100_000
    text = ('﻿id,name\r\n'
            '1,"a ""b"", c\r\nd"\r\n'
            '\r\n'
            ',""\n'
            f'"{long}",y,z\n'
            '5,"open\n6,six\n')
    raw = spark.createDataFrame([(1, "country", text), (1, "country", text), (2, "country", None),
                                 (3, "country", ""), (None, "country", text)],
                                "file_id bigint, feed string, content string")
    got = split_records(raw).orderBy("line_no").select("line_no", "n_fields", "fields", "raw_text").collect()
    assert [tuple(r)[:3] for r in got[:3]] == [
        (2, 2, ["1", 'a "b", c\r\nd']), (5, 2, [None, ""]), (6, 3, [long, "y", "z"])]
    assert got[0]["raw_text"] == '1,"a ""b"", c\r\nd"'
    assert [(r["line_no"], r["n_fields"], r["raw_text"]) for r in got[3:]] == [(7, 0, '5,"open\n6,six\n')]


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("deliveries"))
    b = three_batches()
    return (write_raw(spark, os.path.join(root, "raw"), b),
            write_store(spark, os.path.join(root, "all"), b),
            write_store(spark, os.path.join(root, "without-2"), [b[0], b[2]]))


def test_withdrawn_batch_leaves_the_star_of_the_others_under_old_keys(spark, stores):
    raw, merged, others = stores
    got = deliveries.withdraw_batch(spark, raw)
    values = ["transaction_id", "transaction_date", "customer_id", "product_id", "quantity",
              "unit_price", "total_amount", "payment_mode"]
    assert rows_of(got, *values) == rows_of(star.merge_sales_fact(spark, others), *values)
    before = {r["transaction_id"]: r["sales_trans_key"]
              for r in star.merge_sales_fact(spark, merged).collect()}
    assert all(before[r["transaction_id"]] == r["sales_trans_key"] for r in got.collect())
    with pytest.raises(ValueError):
        deliveries.withdraw_batch(spark, raw, 99)


def test_archive_keeps_every_landed_sale_in_load_order(spark, stores):
    got = rows_of(deliveries.archive_sales(spark, stores[0]), "archive_key", "batch_id", "transaction_id")
    sent = [(b["batch_id"], int(s[0])) for b in three_batches() for s in sorted(b["sales"])]
    assert sorted(got) == [(i, *s) for i, s in enumerate(sent, start=1)]


def test_many_batches_are_appended_at_once(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    sales = spark.range(1, 61).selectExpr("id as archive_key", "id % 30 as batch_id", "cast(id as int) as transaction_id")
    rows = sales.selectExpr("*", *[f"cast(null as {t.dataType.simpleString()}) as {t.name}"
                                   for t in SCHEMAS[ARCHIVE] if t.name not in sales.columns])
    wh.publish_batches({ARCHIVE: rows}, [BatchVersion(ARCHIVE, b, "append_sales", 2, 2 * b + 2) for b in range(31)])
    assert len(glob.glob(f"{wh.log_path}/part-*")) == 1
    assert rows_of(wh.read_appended(ARCHIVE), "archive_key", "batch_id") == rows_of(rows, "archive_key", "batch_id")
    last = wh.versions(ARCHIVE)[-2:]
    assert wh.read_version(ARCHIVE, last[0]["publish_seq"]).count() == 2
    assert wh.read(ARCHIVE).count() == 0            # a batch without rows has a version too


def test_landing_tables_are_replaced_by_all_batches_in_one_append(spark, stores, tmp_root):
    wh = Warehouse(spark, tmp_root)
    validation.reload_landing(validation.bronze_of(spark, stores[1]), wh)
    assert len(glob.glob(f"{wh.log_path}/part-*")) == 1
    batches = three_batches()
    assert [(r["batch_id"], r["step"]) for r in wh.log_rows()] == [
        (b["batch_id"], f"reload_{spec.feed}") for b in batches for spec in FEED_KEYS.values()]
    assert rows_of(wh.read("landing_sales_transactions"), "transaction_id") == sorted(
        ((int(s[0]),) for s in batches[-1]["sales"]), key=repr)
