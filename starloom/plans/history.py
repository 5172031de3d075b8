"""The incremental star computed for every accepted batch at once.

Merging accepted batches one after another (type 1: latest values win, keys
issued at first insert and never changed) has a closed form, because accepted
files carry each natural key at most once and never null:

* a key's surrogate is its position in the order (first batch that staged it,
  natural key) over all keys ever staged;
* its attributes are those of the last batch that staged it;
* in batch s it was matched when an earlier batch staged it, inserted when s
  is its first, and changed when its values differ from the previous version.

Sales resolve per batch against the same batch's staged customers and the
dimension keys first issued at or before that batch, then merge on
transaction_id the same way.  So the whole history is a few aggregations and
windows partitioned by natural key (groups no larger than the number of
batches), instead of one full-table rewrite per batch.  ``plans.loader``
produces the same tables step by step; tests check that they agree.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom import model as M
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import SALE_COLUMNS
from starloom.operators.upsert import differs
from starloom.plans.bronze import Bronze
from starloom.session import written

FEED_FOR_TABLE = {"country_dim": M.COUNTRY, "customer_dim": M.CUSTOMER,
                  "product_dim": M.PRODUCT}


def _any_differs(cols: list[str], prefix: str = "_prev_") -> Column:
    return reduce(lambda a, b: a | b, [differs(c, prefix + c) for c in cols])


def _merged_once(key: str) -> Column:
    """True when every batch in ``seqs`` stages the key once, else an error: two new rows
    break the unique key, and two later ones would update one row twice."""
    seqs = F.col("seqs")
    named = F.concat(F.lit(f" ({key}="), F.col(key).cast("string"), F.lit(")"))
    twice_new = F.raise_error(F.concat(
        F.lit(f"{M.DUPLICATE_KEY}: duplicate key value violates unique constraint"), named))
    twice_matched = F.raise_error(F.concat(
        F.lit(f"{M.MERGE_CARDINALITY}: MERGE command cannot affect row a second time"), named))
    return (F.when(F.size(F.array_distinct(seqs)) == F.size(seqs), F.lit(True))
            .when(F.get(seqs, F.lit(0)) == F.get(seqs, F.lit(1)), twice_new)
            .otherwise(twice_matched))


class StarHistory:
    """Dimensions, fact and per-batch merge statistics over accepted batches.

    ``upto_seq`` limits the history to accepted batches 1..upto_seq in load
    order (the star as it stood right after that batch).
    """

    def __init__(self, bronze: Bronze, upto_seq: int | None = None):
        self.bronze = bronze
        self.upto_seq = upto_seq

    def _limit(self, df: DataFrame) -> DataFrame:
        if self.upto_seq is None:
            return df
        return df.filter(F.col("accepted_seq") <= F.lit(self.upto_seq))

    # ------------------------------------------------------------ dimensions
    def versions(self, table: M.TableSpec) -> DataFrame:
        """Every staged row: batch_id, accepted_seq, natural key, typed attributes."""
        staged = self._limit(self.bronze.staged(FEED_FOR_TABLE[table.name]))
        cols = [table.natural_key, *table.attributes]
        return staged.select("batch_id", "accepted_seq",
                             *[F.col(c).cast(table.types[c]).alias(c) for c in cols])

    def dim_keys(self, table: M.TableSpec) -> DataFrame:
        """natural key, first_seq, surrogate key issued at first insert."""
        firsts = (self.versions(table).groupBy(table.natural_key)
                  .agg(F.min("accepted_seq").alias("first_seq")))
        return assign_surrogate_keys(firsts, ["first_seq", table.natural_key],
                                     table.surrogate_key)

    def dimension(self, table: M.TableSpec) -> DataFrame:
        """The merged dimension: latest staged values, key from the first insert.

        Fails as the merges would when one batch stages a key twice.
        """
        nk = table.natural_key
        latest = (self.versions(table).groupBy(nk)
                  .agg(F.max_by(F.struct(*table.attributes), F.col("accepted_seq")).alias("v"),
                       F.sort_array(F.collect_list("accepted_seq")).alias("seqs"))
                  .filter(_merged_once(nk))
                  .select(nk, *[F.col(f"v.{a}").alias(a) for a in table.attributes]))
        keys = self._keys(table).select(nk, table.surrogate_key)
        return latest.join(keys, nk).select(*table.columns)

    def _dim_steps(self, table: M.TableSpec) -> DataFrame:
        """Each staged row with its previous version and first_seq."""
        nk = table.natural_key
        w = Window.partitionBy(nk).orderBy("accepted_seq")
        v = self.versions(table)
        for a in table.attributes:
            v = v.withColumn(f"_prev_{a}", F.lag(a).over(w))
        return (v.withColumn("first_seq", F.min("accepted_seq").over(w.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing)))
                .withColumn("is_new", F.col("accepted_seq") == F.col("first_seq")))

    def dim_stats(self, table: M.TableSpec) -> DataFrame:
        """Per accepted batch: matched, changed and inserted rows of a dimension."""
        s = self._dim_steps(table)
        changed = ~F.col("is_new") & _any_differs(list(table.attributes))
        return (s.groupBy("batch_id", "accepted_seq")
                .agg(F.count(F.when(~F.col("is_new"), 1)).alias("matched"),
                     F.count(F.when(changed, 1)).alias("changed"),
                     F.count(F.when(F.col("is_new"), 1)).alias("inserted"))
                .withColumn("table_name", F.lit(table.name)))

    def change_log(self, table: M.TableSpec) -> DataFrame:
        """Matched keys whose attributes changed: old and new value as text."""
        s = self._dim_steps(table).filter(~F.col("is_new"))
        pairs = F.array(*[F.struct(F.lit(a).alias("column_name"),
                                   F.col(f"_prev_{a}").cast("string").alias("old_value"),
                                   F.col(a).cast("string").alias("new_value"),
                                   differs(a, f"_prev_{a}").alias("d"))
                          for a in table.attributes])
        return (s.select("batch_id", F.col(table.natural_key).cast("string").alias("natural_key"),
                         F.explode(pairs).alias("p"))
                .filter("p.d")
                .select("batch_id", F.lit(table.name).alias("table_name"), "natural_key",
                        "p.column_name", "p.old_value", "p.new_value"))

    # ------------------------------------------------------------------ sales
    @cached_property
    def _numbered(self) -> dict[str, DataFrame]:
        return {}

    def _keys(self, table: M.TableSpec) -> DataFrame:
        """Surrogate keys of a dimension, numbered and written at first use.

        So their size is known, and sales need no shuffle to meet a small dimension.
        """
        if table.name not in self._numbered:
            self._numbered[table.name] = written(self.dim_keys(table), f"keys-{table.name}")
        return self._numbered[table.name]

    def _sales_with_lookups(self) -> DataFrame:
        """Staged sales of each accepted batch with every lookup (left joins).

        The staged customers get their keys before they meet the sales.  A staged
        customer always has a key, first issued with this batch or an earlier one.
        """
        sales = self._limit(self.bronze.staged(M.SALES)).select(
            "batch_id", "accepted_seq", *SALE_COLUMNS)
        countries = self._keys(M.COUNTRY_DIM).select(
            F.col("country_code").alias("_cc"), F.col("first_seq").alias("_c_first"),
            "country_key")
        cust = (self._limit(self.bronze.staged(M.CUSTOMER))
                .select("batch_id", F.col("accepted_seq").alias("_seq"), "customer_id",
                        "country_code")
                .join(countries, (F.col("country_code") == F.col("_cc"))
                      & (F.col("_c_first") <= F.col("_seq")), "left")
                .join(self._keys(M.CUSTOMER_DIM).select("customer_id", "customer_key"),
                      "customer_id")
                .select("batch_id", "customer_id", "country_code", "country_key",
                        "customer_key"))
        x = sales.join(cust, ["batch_id", "customer_id"], "left")
        pk = self._keys(M.PRODUCT_DIM).select(
            "product_id", F.col("first_seq").alias("_p_first"), "product_key")
        x = x.join(pk, "product_id", "left").withColumn(
            "product_key", F.when(F.col("_p_first") <= F.col("accepted_seq"),
                                  F.col("product_key")))
        reason = (F.when(F.col("customer_key").isNull(), F.lit("customer_not_staged"))
                  .when(F.col("country_code").isNull(), F.lit("country_null"))
                  .when(F.col("country_key").isNull(), F.lit("country_unknown"))
                  .when(F.col("product_key").isNull(), F.lit("product_unknown")))
        return x.withColumn("reason", reason)

    @cached_property
    def lookups(self) -> DataFrame:
        return self._sales_with_lookups()

    def write_lookups(self) -> None:
        """Look the sales up now, once for all results that rest on them."""
        self.lookups = written(self.lookups, "looked-up-sales")

    def resolved(self) -> DataFrame:
        """Resolved sales per accepted batch with country_code and the three keys."""
        return (self.lookups.filter(F.col("reason").isNull())
                .select("batch_id", "accepted_seq", *SALE_COLUMNS, "country_code",
                        "country_key", "customer_key", "product_key"))

    def dropped(self) -> DataFrame:
        """Staged sales that did not resolve, with the first reason."""
        return (self.lookups.filter(F.col("reason").isNotNull())
                .select("batch_id", "transaction_id", "customer_id", "country_code", "reason"))

    FACT_VALUES = [*SALE_COLUMNS[1:], "country_key", "customer_key", "product_key"]

    def _fact_steps(self) -> DataFrame:
        w = Window.partitionBy("transaction_id").orderBy("accepted_seq")
        v = self.resolved()
        for c in self.FACT_VALUES:
            v = v.withColumn(f"_prev_{c}", F.lag(c).over(w))
        return (v.withColumn("first_seq", F.min("accepted_seq").over(w.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing)))
                .withColumn("is_new", F.col("accepted_seq") == F.col("first_seq")))

    def fact_values(self, *values: str) -> DataFrame:
        """The fact without its surrogate key, or some of its columns: the latest values of each sale."""
        types, values = M.SALES_FACT.types, values or self.FACT_VALUES
        latest = (self.resolved().groupBy("transaction_id")
                  .agg(F.max_by(F.struct(*values), F.col("accepted_seq")).alias("v")))
        return latest.select(F.col("transaction_id").cast(types["transaction_id"]).alias("transaction_id"),
                             *[F.col(f"v.{c}").cast(types[c]).alias(c) for c in values])

    def fact(self) -> DataFrame:
        """One row per transaction_id ever resolved: latest values, first key.

        Only the ids are sorted to number them; the values join their keys.
        """
        return self.fact_values().join(self._fact_keys(), "transaction_id").select(*M.SALES_FACT.columns)

    def _fact_keys(self) -> DataFrame:
        """transaction_id and the surrogate key issued when it was first resolved."""
        firsts = self.resolved().groupBy("transaction_id").agg(F.min("accepted_seq").alias("first_seq"))
        return assign_surrogate_keys(firsts, ["first_seq", "transaction_id"], "sales_trans_key").drop("first_seq")

    def keyed_versions(self, table: M.TableSpec) -> DataFrame:
        """Every row that a batch brought to a table, with ``accepted_seq`` and its surrogate key."""
        if table is not M.SALES_FACT:
            keys = self._keys(table).select(table.natural_key, table.surrogate_key)
            return self.versions(table).join(keys, table.natural_key)
        return self.resolved().join(self._fact_keys(), "transaction_id")

    def fact_stats(self) -> DataFrame:
        s = self._fact_steps()
        changed = ~F.col("is_new") & _any_differs(self.FACT_VALUES)
        return (s.groupBy("batch_id", "accepted_seq")
                .agg(F.count(F.when(~F.col("is_new"), 1)).alias("matched"),
                     F.count(F.when(changed, 1)).alias("changed"),
                     F.count(F.when(F.col("is_new"), 1)).alias("inserted"))
                .withColumn("table_name", F.lit(M.SALES_FACT.name)))

    # ------------------------------------------------------------ statistics
    def load_stats(self) -> DataFrame:
        """Per accepted batch and table: kept, matched, changed, inserted, rows_after.

        Built from per-batch counts (one row per batch and table), so the
        running totals are windows over a handful of rows.
        """
        accepted = self._limit(self.bronze.batches.filter("accepted")
                               .select("batch_id", "accepted_seq"))
        tables = F.array(*[F.lit(t) for t in
                           ["country_dim", "customer_dim", "product_dim",
                            M.SALES_FACT.name]])
        grid = accepted.select("batch_id", "accepted_seq", F.explode(tables).alias("table_name"))
        per = reduce(lambda a, b: a.unionByName(b),
                     [self.dim_stats(t) for t in M.DIMENSIONS] + [self.fact_stats()])
        x = grid.join(per.drop("accepted_seq"), ["batch_id", "table_name"], "left").fillna(
            0, ["matched", "changed", "inserted"])
        w = Window.partitionBy("table_name").orderBy("accepted_seq")
        x = x.withColumn("rows_after", F.sum("inserted").over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
        x = x.withColumn("rows_before", F.col("rows_after") - F.col("inserted"))
        return x.select("batch_id", "table_name",
                        (F.col("rows_before") - F.col("matched")).cast("bigint").alias("kept"),
                        F.col("matched").cast("bigint"), F.col("changed").cast("bigint"),
                        F.col("inserted").cast("bigint"),
                        F.col("rows_after").cast("bigint"))


class WithdrawnHistory(StarHistory):
    """The star as if one batch had never been merged, under the keys issued with it.

    ``issued`` is the fact that holds the sales' keys.
    """

    def __init__(self, merged: StarHistory, batch_id: int, issued: DataFrame):
        super().__init__(merged.bronze)
        self.merged, self.batch_id, self.issued = merged, batch_id, issued

    def _limit(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("batch_id") != self.batch_id)

    def dim_keys(self, table: M.TableSpec) -> DataFrame:
        firsts = (self.versions(table).groupBy(table.natural_key)
                  .agg(F.min("accepted_seq").alias("first_seq")))
        issued = self.merged._keys(table).select(table.natural_key, table.surrogate_key)
        return firsts.join(issued, table.natural_key)

    def fact(self) -> DataFrame:
        keys = self.issued.select("sales_trans_key", "transaction_id")
        return self.fact_values().join(keys, "transaction_id").select(*M.SALES_FACT.columns)
