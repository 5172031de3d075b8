"""Merges that write only the ranges they touch, and the removal of old versions."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom import model as M
from starloom.plans.bronze import Bronze
from starloom.plans.history import StarHistory
from starloom.plans.loader import StarLoader
from starloom.plans.upkeep import kept_versions, remove_old_versions, stage_batches
from starloom.sources.feeds import FeedStore
from starloom.tables import StopRequested, Warehouse

from tests.feedgen import three_batches, write_store

FACT = M.SALES_FACT.name


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def bronze(spark, tmp_path_factory):
    return Bronze(FeedStore(spark, write_store(spark, str(tmp_path_factory.mktemp("feeds") / "store"),
                                               three_batches())))


def test_merges_keep_the_files_of_untouched_ranges(spark, bronze, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh", range_bits=6)          # 64 ids a range
    loader, files = StarLoader(wh), []
    for staging in stage_batches(bronze):
        loader.run([staging], "merge")
        files.append({k: (p, sorted(os.listdir(p))) for k, p in wh.range_folders(FACT).items()})
    # Sales 101 to 105 are in range 1, 201 and 202 in range 3, 301 and 302 in range 4.
    assert [sorted(f) for f in files] == [[1], [1, 3], [1, 3, 4]]
    assert files[1][3] == files[2][3]                              # the third batch has no sale of range 3
    assert files[1][1] != files[2][1]                              # but sends sale 103 again
    columns = M.SALES_FACT.columns
    for number, r in enumerate(wh.versions(FACT), start=1):
        want = StarHistory(bronze, number).fact().select(*columns)
        assert rows(wh.read_version(FACT, r["publish_seq"]).select(*columns)) == rows(want)
        assert r["rows_after"] == want.count()
    assert wh.last_key(FACT) == wh.read(FACT).agg(F.max("sales_trans_key")).first()[0]


def test_old_versions_go_and_stopped_writes_with_them(spark, bronze, tmp_root):
    stops = []

    def stop_once(label):
        if label == f"publish:{M.SALES_FACT.step_merge}" and not stops:
            stops.append(label)
            raise StopRequested(label)

    wh = Warehouse(spark, f"{tmp_root}/wh", fault=stop_once, range_bits=6)
    wh.log_error("step", "XX000", "made up for this test")
    with pytest.raises(StopRequested):
        StarLoader(wh).run(stage_batches(bronze), "merge")
    StarLoader(wh).run(stage_batches(bronze), "merge")
    before = {(t, r["publish_seq"]): rows(wh.read_version(t, r["publish_seq"]))
              for t in (FACT, "customer_dim") for r in wh.versions(t)[-2:]}
    assert wh.remove_old_versions(keep=2)
    assert before == {key: rows(wh.read_version(*key)) for key in before}
    assert wh.remove_old_versions(keep=2) == []
    assert wh.error_log().count() == 1
    needed = {p for r in wh.versions(FACT)[-2:] for p in wh.range_folders(FACT, r["publish_seq"]).values()}
    left = {f"{folder}/{n}" for folder, names, _ in os.walk(f"{wh.root}/tables/{FACT}") for n in names
            if n.startswith("id_range=")}
    assert left == needed
    assert len(os.listdir(f"{wh.root}/tables/customer_dim")) == 2
    # Another object may read the tables, but removes nothing that it did not write.
    assert Warehouse(spark, wh.root).remove_old_versions(keep=1) == []
    with pytest.raises(ValueError):
        wh.remove_old_versions(keep=0)


def test_kept_versions_of_merged_batches(spark, tmp_path):
    store = write_store(spark, str(tmp_path / "store"), three_batches())
    got = {(r.table_name, r.batch_id): (r.is_current, r.row_count) for r in remove_old_versions(spark, store).collect()}
    assert got == {("country_dim", 2): (False, 4), ("country_dim", 3): (True, 4),
                   ("customer_dim", 2): (False, 6), ("customer_dim", 3): (True, 6),
                   ("product_dim", 2): (False, 4), ("product_dim", 3): (True, 4),
                   (FACT, 2): (False, 5), (FACT, 3): (True, 7)}
    assert kept_versions(Warehouse(spark, str(tmp_path / "new")), 2).count() == 0
