import pytest
from pyspark.sql import functions as F

from starloom import model as M
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.upsert import LoadError, MergeStats, check_merge, upsert


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 37:03d}", i % 5 if i % 7 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, a int, id int")
    order = ["k", "a", "id"]
    one = assign_surrogate_keys(df.repartition(1), order, "sk", 1000, num_partitions=1)
    many = assign_surrogate_keys(df.repartition(16), order, "sk", 1000, num_partitions=16)
    a = sorted((r["id"], r["sk"]) for r in one.collect())
    b = sorted((r["id"], r["sk"]) for r in many.collect())
    assert a == b
    keys = sorted(k for _, k in a)
    assert keys == list(range(1001, 1501))


def test_dense_keys_follow_order_with_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("é",), ("Z",)], "k string")
    out = {r["k"]: r["sk"] for r in assign_surrogate_keys(df, ["k"], "sk", 0).collect()}
    # UTF-8 byte order: upper case before lower case, accented letters last.
    assert out == {"Z": 1, "a": 2, "b": 3, "é": 4, None: 5}


def _dim(spark, rows):
    return spark.createDataFrame(rows, "country_key bigint, country_code string, "
                                       "country_name string, region string")


def _staged(spark, rows):
    return spark.createDataFrame(rows, "country_code string, country_name string, region string")


def test_upsert_overwrites_with_nulls_keeps_keys_and_rows(spark):
    target = _dim(spark, [(1, "AA", "A", "R1"), (2, "BB", "B", "R2")])
    staged = _staged(spark, [("AA", "A2", None), ("CC", "C", "R3"), (None, "N", None)])
    check_merge(target, staged, M.COUNTRY_DIM, unique_new_keys=True)
    merged = upsert(target, staged, M.COUNTRY_DIM, last_key=2)
    rows = {r["country_code"]: (r["country_key"], r["country_name"], r["region"], r["_action"])
            for r in merged.collect()}
    assert rows == {"AA": (1, "A2", None, "changed"), "BB": (2, "B", "R2", "kept"),
                    "CC": (3, "C", "R3", "inserted"), None: (4, "N", None, "inserted")}
    st = MergeStats.from_actions(merged)
    assert (st.kept, st.matched, st.changed, st.inserted, st.rows_after) == (1, 1, 1, 2, 4)


def test_null_keys_insert_again_on_every_merge(spark):
    target = _dim(spark, [(1, None, "N", None)])
    staged = _staged(spark, [(None, "N", None)])
    merged = upsert(target, staged, M.COUNTRY_DIM, last_key=1)
    assert sorted(r["country_key"] for r in merged.collect()) == [1, 2]


def test_two_staged_rows_for_one_target_row_fail(spark):
    target = _dim(spark, [(1, "AA", "A", None)])
    staged = _staged(spark, [("AA", "x", None), ("AA", "y", None)])
    with pytest.raises(LoadError) as e:
        check_merge(target, staged, M.COUNTRY_DIM, unique_new_keys=True)
    assert e.value.code == "21000"


def test_new_dimension_key_staged_twice_fails_but_fact_inserts_twice(spark):
    target = _dim(spark, [(1, "AA", "A", None)])
    staged = _staged(spark, [("CC", "x", None), ("CC", "y", None)])
    with pytest.raises(LoadError) as e:
        check_merge(target, staged, M.COUNTRY_DIM, unique_new_keys=True)
    assert e.value.code == "23505"
    fact_cols = [c for c in M.SALES_FACT.columns if c != "sales_trans_key"]
    empty = spark.createDataFrame([], ", ".join(f"{c} {M.SALES_FACT.types[c]}"
                                                for c in M.SALES_FACT.columns))
    schema = ", ".join(f"{c} {M.SALES_FACT.types[c]}" for c in fact_cols)
    staged_fact = spark.createDataFrame(
        [tuple(7 if c == "transaction_id" else q if c == "quantity" else None
               for c in fact_cols) for q in (1, 2)], schema)
    check_merge(empty, staged_fact, M.SALES_FACT, unique_new_keys=False)
    merged = upsert(empty, staged_fact, M.SALES_FACT, last_key=0)
    assert sorted((r["sales_trans_key"], r["quantity"]) for r in merged.collect()) == [(1, 1), (2, 2)]


def test_dense_rank_within_matches_window_dense_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from starloom.operators.keys import dense_rank_within
    rows = [(g, v, i) for i, (g, v) in enumerate(
        [(1, 5), (1, 5), (1, 3), (1, 9), (2, 1), (2, 1), (3, 7), (None, 2), (None, 4)] * 3)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = sorted((r["id"], r["rank"]) for r in
                 dense_rank_within(df, ["g"], F.col("v").desc(), "v").collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = sorted((r["id"], r["rank"]) for r in
                  df.withColumn("rank", F.dense_rank().over(w)).collect())
    assert got == want


@pytest.mark.parametrize("seqs, code", [((1, 1), "23505"), ((1, 2, 2), "21000")])
def test_merged_history_refuses_a_key_staged_twice_in_one_batch(spark, seqs, code):
    from starloom.plans.history import StarHistory

    class Staged:
        """Stands in for the landing tables with made-up country lines."""

        def staged(self, feed):
            return spark.createDataFrame(
                [(s, s, "AA", f"name {i}", None) for i, s in enumerate(seqs)] +
                [(1, 1, "BB", "B", None), (2, 2, "BB", "B2", None)],
                "batch_id bigint, accepted_seq int, country_code string, "
                "country_name string, region string")

    with pytest.raises(Exception, match=code):
        StarHistory(Staged()).dimension(M.COUNTRY_DIM).collect()


def test_merge_check_reads_the_target_only_for_repeated_keys(spark):
    unread = spark.range(1).select(F.raise_error(F.lit("the target was read")).cast("string").alias("country_code"))
    staged = spark.createDataFrame([("AA",), ("BB",), (None,), (None,)], "country_code string")
    check_merge(unread, staged, M.COUNTRY_DIM, unique_new_keys=True)
