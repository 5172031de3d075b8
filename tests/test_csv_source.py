"""Delivered CSV files read back into stored lines, exactly."""

import os
import random

from starloom import model as M
from starloom.sources.csv import read_delivered_csv
from starloom.sources.delivered import feed_lines, split_records


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_fields_bind_by_position_with_csv_quoting(spark, tmp_root):
    # Made-up delivery: header in another order with a byte-order mark, CRLF ends.
    path = os.path.join(tmp_root, "customer_1.csv")
    _write(path, "﻿customer_type,customer_id,customer_name,country_code\r\n"
                 "C000000001,Ann,AA,RETAIL\r\n"
                 "C000000002,,\"\",\r\n"
                 "\"C00\"\"3\",\"Smith, J\", spaced ,CORPORATE\r\n"
                 "\r\n"
                 "C000000004,Short\r\n"
                 "C000000005,Long,AA,RETAIL,extra\r\n")
    got = sorted(tuple(r) for r in read_delivered_csv(spark, [(7, path)], M.CUSTOMER).collect())
    assert got == [
        (7, 2, "C000000001", "Ann", "AA", "RETAIL", 4),
        (7, 3, "C000000002", None, "", None, 4),
        (7, 4, 'C00"3', "Smith, J", " spaced ", "CORPORATE", 4),
        (7, 6, "C000000004", "Short", None, None, 2),
        (7, 7, "C000000005", "Long", "AA", "RETAIL", 5),
    ]


def test_line_numbers_hold_across_file_blocks(spark, tmp_root):
    rows = [f"{i},2024-01-01,C{i:09d},P000000001,1,1.00,1.00,CARD" for i in range(3000)]
    paths = []
    for fid in (1, 2):
        p = os.path.join(tmp_root, f"sales_{fid}.csv")
        _write(p, "\n".join([",".join(M.SALES.names)] + rows) + "\n")
        paths.append((fid, p))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_delivered_csv(spark, paths, M.SALES)
        got = sorted((r["file_id"], r["line_no"], r["transaction_id"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted((fid, i + 2, str(i)) for fid in (1, 2) for i in range(3000))


def test_one_file_is_split_by_many_tasks_like_its_whole_text(spark, tmp_root):
    # Made-up records: quoted line breaks of both kinds at many places, so that some lie on a block's edge.
    rng = random.Random(2)
    names = ["plain", '"two\nlines"', '"a ""b""\r\n,c"', '""', "", '"\n\n"', '"' + "long\n" * 40 + '"']
    records = [f"C{i:09d},{rng.choice(names)},AA,{rng.choice(names)}" for i in range(1500)]
    texts = {1: "\n\nid,name\r\n" + "\r\n".join(records) + "\r\n", 2: "id\n" + "\n\n".join(records[:700]),
             3: "id\n" + records[0] + '\n1,"never closed\nx,y\n\nz', 4: "\n\r\n", 5: "id\na,b\r", 6: ""}
    paths = []
    for fid, text in texts.items():
        paths.append((fid, os.path.join(tmp_root, f"customer_{fid}.csv")))
        _write(paths[-1][1], text)
    raw = spark.createDataFrame([(fid, "customer", t) for fid, t in texts.items()], "file_id long, feed string, content string")
    want = sorted(map(repr, feed_lines(split_records(raw, 10 ** 9), M.CUSTOMER).collect()))
    assert len(want) == 1500 + 700 + 2 + 1
    assert sorted(map(repr, feed_lines(split_records(raw, 7), M.CUSTOMER).collect())) == want
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(paths[0][1]).rdd.getNumPartitions() > 10
        assert sorted(map(repr, read_delivered_csv(spark, paths, M.CUSTOMER).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_validation_from_csv_files_matches_stored_lines(spark, tmp_root):
    import csv
    from starloom.plans.bronze import Bronze
    from starloom.sources.csv import csv_feed_store
    from starloom.sources.feeds import FeedStore
    from tests.feedgen import three_batches, write_store

    batches = three_batches()
    batches[1]["customer"].append(("C000000009", "Short"))          # a short line
    store = write_store(spark, os.path.join(tmp_root, "store"), batches)
    parquet = FeedStore(spark, store)
    paths = {}
    for spec in M.FEEDS:
        rows = parquet.lines(spec).orderBy("file_id", "line_no").collect()
        by_file = {}
        for r in rows:
            by_file.setdefault(r["file_id"], []).append(
                [r[n] for n in spec.names][:r["n_fields"]])
        for fid, lines in by_file.items():
            p = os.path.join(tmp_root, f"{spec.feed}_{fid}.csv")
            with open(p, "w", newline="", encoding="utf-8") as f:
                w = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\r\n")
                w.writerow(spec.names)
                w.writerows(lines)
            paths[fid] = p
    from_csv = csv_feed_store(spark, store, parquet.feed_files, paths)
    for spec in M.FEEDS:
        a = sorted(tuple(r) for r in parquet.lines(spec).collect())
        b = sorted(tuple(r) for r in from_csv.lines(spec).collect())
        assert a == b
    def verdicts(store):
        return sorted(Bronze(store).verdict_rows, key=lambda r: r["file_id"])

    assert verdicts(from_csv) == verdicts(parquet)


def test_writing_a_quarantine_part_twice_adds_nothing(spark, tmp_root):
    from starloom.plans.bronze import Bronze
    from starloom.plans.validation import read_quarantine, write_quarantine
    from starloom.sources.feeds import FeedStore
    from tests.feedgen import three_batches, write_store

    store = write_store(spark, os.path.join(tmp_root, "store2"), three_batches())
    result = Bronze(FeedStore(spark, store)).quarantine_sales(keep_raw=True)
    out = os.path.join(tmp_root, "quarantine")
    write_quarantine(result.filter("file_id = 14"), out)
    write_quarantine(result, out)
    first = sorted(tuple(r) for r in read_quarantine(spark, out).collect())
    write_quarantine(result, out)
    assert sorted(tuple(r) for r in read_quarantine(spark, out).collect()) == first
    assert len(first) == 12
