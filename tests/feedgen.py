"""Small feed stores built by tests, with the same layout as delivered feeds.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from starloom import model as M

FEED_KEYS = {"country": M.COUNTRY, "customer": M.CUSTOMER, "product": M.PRODUCT,
             "sales": M.SALES}


def _schema(spec: M.FeedSpec) -> T.StructType:
    return T.StructType([T.StructField("file_id", T.LongType()),
                         T.StructField("line_no", T.IntegerType())] +
                        [T.StructField(n, T.StringType()) for n in spec.names] +
                        [T.StructField("n_fields", T.IntegerType())])


def write_store(spark: SparkSession, root: str, batches: list[dict]) -> str:
    """Write feed_files and the four stored-line tables under ``root``.

    Each batch is a dict with ``batch_id``, ``received_at`` (datetime) and
    lists of raw field tuples under ``country``, ``customer``, ``product`` and
    ``sales``.  A tuple shorter than the declared fields is a short line (its
    missing fields null); a tuple ``("__copy__", i)`` stores line ``i`` again.
    Files are numbered batch_id * 10 + 1..4, lines from 2.
    """
    files, lines = [], {k: [] for k in FEED_KEYS}
    for b in batches:
        for i, (key, spec) in enumerate(FEED_KEYS.items(), start=1):
            if key not in b:
                continue
            fid = b["batch_id"] * 10 + i
            recv = b.get("received", {}).get(key, b["received_at"])
            files.append((fid, b["batch_id"], spec.feed, f"in/src{b.get('src', 0)}/{key}_{fid}.csv",
                          recv, ",".join(spec.names)))
            stored = []
            for j, row in enumerate(b[key]):
                if isinstance(row, tuple) and row and row[0] == "__copy__":
                    stored.append(stored[row[1]])
                    continue
                n = len(row)
                padded = list(row) + [None] * (len(spec.names) - n)
                stored.append((fid, j + 2, *padded[:len(spec.names)], n))
            lines[key].extend(stored)
    ff_schema = ("file_id bigint, batch_id bigint, feed string, file_name string, "
                 "received_at timestamp_ntz, header string")
    spark.createDataFrame(files, ff_schema).coalesce(1).write.parquet(f"{root}/feed_files.parquet")
    for key, spec in FEED_KEYS.items():
        (spark.createDataFrame(lines[key], _schema(spec)).coalesce(1)
         .write.parquet(f"{root}/{spec.table}.parquet"))
    return root


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def three_batches() -> list[dict]:
    """Three clean batches: renames, moves, price changes, re-sent and dropped sales."""
    b1 = {
        "batch_id": 1, "received_at": ts("2024-02-02 08:00:00"),
        "country": [("AA", "Aland", "North"), ("BB", "Borvia", ""), ("CC", "Cresta", None)],
        "customer": [("C000000000", "House", "AA", "RETAIL"),
                     ("C000000002", "Bo Ltd", "BB", "CORPORATE"),
                     ("C000000001", "Al Co", "AA", None),
                     ("C000000003", "Nulland", None, "RETAIL"),
                     ("C000000004", "Lower", "aa", "RETAIL")],
        "product": [("P000000000", "Surcharge", "Fee", "1"),
                    ("P000000002", "Widget", "Parts", "10.005"),
                    ("P000000001", "Gadget", None, "255")],
        "sales": [("101", "2024-01-05", "C000000000", "P000000001", "2", "255", "510", "CARD"),
                  ("102", "2024-01-06", "C000000001", "P000000002", "1", "10.01", "10.01", None),
                  ("103", "2024-01-07", "C000000002", "P000000000", "-1", "1", "-1", "cash "),
                  ("104", "2024-01-08", "C000000003", "P000000001", "1", "255", "255", "UPI"),
                  ("105", "2024-01-09", "C000000004", "P000000001", "1", "255", "250", "UPI")],
    }
    b2 = {
        "batch_id": 2, "received_at": ts("2024-03-02 08:00:00"),
        "country": [("AA", "Aland", "North"), ("BB", "Borvia", "East"), ("DD", "Dorn", "South")],
        "customer": [("C000000000", "House", "AA", "RETAIL"),
                     ("C000000001", "Al Co", "DD", "WHOLESALE"),
                     ("C000000005", "New One", "BB", "")],
        "product": [("P000000000", "Surcharge", "Fee", "1"),
                    ("P000000001", "Gadget", "Tools", "260"),
                    ("P000000003", "Doohickey", "Parts", "3.5")],
        "sales": [("101", "2024-02-05", "C000000000", "P000000001", "3", "260", "780", "CARD"),
                  ("102", "2024-02-06", "C000000001", "P000000001", "1", "260", "260", None),
                  ("201", "2024-02-07", "C000000005", "P000000003", "4", "3.5", "14", "WALLET"),
                  ("202", "2023-12-01", "C000000000", "P000000000", "1", "1", "1", "CARD")],
    }
    b3 = {
        "batch_id": 3, "received_at": ts("2024-04-02 08:00:00"),
        "received": {"sales": ts("2024-04-03 09:00:00")},
        "country": [("AA", "Aland", "North"), ("BB", "Borvia", "East")],
        "customer": [("C000000000", "House", "AA", "RETAIL"),
                     ("C000000002", "Bo Ltd", "AA", "CORPORATE")],
        "product": [("P000000000", "Surcharge", "Fee", "1.00"),
                    ("P000000002", "Widget", "Parts", "10.01")],
        "sales": [("103", "2024-03-05", "C000000002", "P000000000", "1", "1", "1", "CASH"),
                  ("301", "2024-03-06", "C000000000", "P000000002", "2", "10.01", "20.02", "CARD"),
                  ("302", "2024-03-07", "C000000000", "P000000000", "1", "1", "1", "CARD")],
    }
    return [b1, b2, b3]
