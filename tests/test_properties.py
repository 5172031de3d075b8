"""Properties of the type-1 upsert over random small batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom import model as M
from starloom.operators.upsert import check_merge, upsert

codes = st.sampled_from(["AA", "BB", "CC", "DD", "EE", "é", "aa", "A "])
names = st.one_of(st.none(), st.sampled_from(["x", "y", "", "Z"]))
batch = st.dictionaries(codes, st.tuples(names, names), max_size=6)


def _merge(spark, target_rows, staged: dict, last_key: int):
    target = spark.createDataFrame(target_rows, "country_key bigint, country_code string, "
                                                "country_name string, region string")
    staged_df = spark.createDataFrame([(k, a, b) for k, (a, b) in staged.items()],
                                      "country_code string, country_name string, region string")
    check_merge(target, staged_df, M.COUNTRY_DIM, unique_new_keys=True)
    rows = [tuple(r) for r in upsert(target, staged_df, M.COUNTRY_DIM, last_key).collect()]
    return sorted(r[:4] for r in rows), sorted(r[4] for r in rows)


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=batch, second=batch)
def test_merge_keeps_keys_and_is_idempotent(spark, first, second):
    after_first, _ = _merge(spark, [], first, 0)
    last = max([r[0] for r in after_first], default=0)
    after_second, _ = _merge(spark, after_first, second, last)
    keys_before = {r[1]: r[0] for r in after_first}
    keys_after = {r[1]: r[0] for r in after_second}
    # Existing keys never change, nothing is deleted, new keys are dense after the last.
    assert all(keys_after[k] == v for k, v in keys_before.items())
    new = sorted(v for k, v in keys_after.items() if k not in keys_before)
    assert new == list(range(last + 1, last + 1 + len(new)))
    # Merging the same batch again changes nothing.
    last2 = max([r[0] for r in after_second], default=0)
    again, actions = _merge(spark, after_second, second, last2)
    assert again == after_second
    assert "changed" not in actions and "inserted" not in actions
