"""Type-1 upsert of one staging batch into a keyed table.

Parquet has no MERGE, so the new table is made of three parts, the first two from
one join of the target with the staged rows:

* kept:     target rows whose natural key is not staged (never deleted);
* updated:  target rows whose key is staged, taking every staged attribute
            (nulls included) and keeping their surrogate key;
* inserted: staged rows whose key is null or not in the target, numbered
            after the last key issued, in natural-key order.

MERGE's rules on bad staging are checked first: two staged rows matching one
target row fail with 21000, and for a dimension a new key staged twice fails
with 23505.  A null key never matches, so it is inserted every time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import model as M
from starloom.operators.checks import find_repeated_keys
from starloom.operators.keys import assign_surrogate_keys


class LoadError(Exception):
    """A load step refused its input; ``code`` is a SQLSTATE-style code."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code
        self.message = message


def differs(a: str, b: str):
    """Null-safe inequality of two columns."""
    return ~F.col(a).eqNullSafe(F.col(b))


def typed(df: DataFrame, table: M.TableSpec, with_key: bool = True) -> DataFrame:
    cols = table.columns if with_key else [table.natural_key, *table.attributes]
    return df.select(*[F.col(c).cast(table.types[c]).alias(c) for c in cols])


def check_merge(target: DataFrame, staged: DataFrame, table: M.TableSpec,
                unique_new_keys: bool) -> None:
    """Raise LoadError for 21000 or (dimensions) 23505.

    Staged keys held by two or more staged rows are marked by whether the
    target holds them: such a key in the target would be updated twice
    (21000, checked first); a new one would be inserted twice, which a
    dimension's unique natural key forbids (23505).
    """
    nk = table.natural_key
    repeated = find_repeated_keys(staged, nk, [], count_name="n", keep_null=False)
    if repeated.isEmpty():              # the usual case, which needs no look at the target
        return
    in_target = (target.select(F.col(nk).alias("key_value")).filter(F.col("key_value").isNotNull())
                 .distinct().withColumn("_in_target", F.lit(True)))
    marked = repeated.join(in_target, "key_value", "left")
    if not unique_new_keys:
        marked = marked.filter(F.col("_in_target"))
    hit = marked.orderBy(F.col("_in_target").desc_nulls_last()).limit(1).collect()
    if not hit:
        return
    key = hit[0]["key_value"]
    if hit[0]["_in_target"]:
        raise LoadError(M.MERGE_CARDINALITY,
                        f"MERGE command cannot affect row a second time ({nk}={key})")
    raise LoadError(M.DUPLICATE_KEY, f"duplicate key value violates unique constraint ({nk}={key})")


def upsert(target: DataFrame, staged: DataFrame, table: M.TableSpec,
           last_key: int) -> DataFrame:
    """The merged table with an ``_action`` column: kept, updated, changed, inserted.

    ``changed`` marks an updated row whose values differ null-safely from the
    row it replaces.  Call ``check_merge`` first.
    """
    nk, sk, attrs = table.natural_key, table.surrogate_key, list(table.attributes)
    target = typed(target, table)
    staged = typed(staged, table, with_key=False)
    incoming = staged.select(nk, F.lit(True).alias("_staged"),
                             *[F.col(a).alias(f"_new_{a}") for a in attrs])
    any_diff = F.lit(False)
    for a in attrs:
        any_diff = any_diff | differs(a, f"_new_{a}")
    action = (F.when(F.col("_staged").isNull(), F.lit("kept"))
              .when(any_diff, F.lit("changed")).otherwise(F.lit("updated")))
    values = [F.when(F.col("_staged"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a)
              for a in attrs]
    existing = (target.join(incoming, nk, "left")
                .select(sk, nk, *values, action.alias("_action"))
                .select(*table.columns, "_action"))
    new_rows = staged.join(target.select(nk), nk, "left_anti")
    inserted = (assign_surrogate_keys(new_rows, [nk, *attrs], sk, last_key)
                .select(*table.columns).withColumn("_action", F.lit("inserted")))
    return existing.unionByName(inserted)


@dataclass
class MergeStats:
    kept: int
    matched: int
    changed: int
    inserted: int
    rows_after: int

    @classmethod
    def from_actions(cls, merged: DataFrame) -> "MergeStats":
        row = merged.agg(*[F.count(F.when(F.col("_action") == a, 1)).alias(a)
                           for a in ("kept", "updated", "changed", "inserted")]).first()
        matched = row["updated"] + row["changed"]
        return cls(row["kept"], matched, row["changed"], row["inserted"],
                   row["kept"] + matched + row["inserted"])
