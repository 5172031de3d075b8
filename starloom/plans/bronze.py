"""The landing (bronze) layer: conform, check and accept delivered files.

A file is accepted all or nothing: every stored line must conform, its key
may not repeat, and (for sales) every customer and product id must appear in
the same batch's customer and product files.  A batch is accepted when each of
its four feeds has exactly one file and all four pass.  Staging for the star
is the typed lines of accepted batches, tagged with their load order.

Everything is lazy DataFrame algebra: one scan per feed, aggregations per file
and distinct-key anti joins, so the plan grows with the data, not with the
number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import model as M
from starloom.functions.conform import conform_field, conform_lines, cut_text, key_text
from starloom.operators.checks import find_nulls, find_orphans, find_repeated_keys
from starloom.plans.verdicts import judge_files
from starloom.session import written
from starloom.sources.feeds import FeedStore


FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("header", T.StringType()),
    T.StructField("load_seq", T.IntegerType()),
    T.StructField("batch_received_at", T.TimestampNTZType())])

VERDICT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("load_seq", T.IntegerType()),
    T.StructField("batch_received_at", T.TimestampNTZType()),
    T.StructField("n_lines", T.LongType()), T.StructField("error_code", T.StringType()),
    T.StructField("passed", T.BooleanType())])

BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("load_seq", T.IntegerType()),
    T.StructField("batch_received_at", T.TimestampNTZType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("accepted_seq", T.IntegerType())])

# Every code a single line can fail with.
LINE_CODES = [M.BAD_FIELD_COUNT, M.TOO_LONG, M.OUT_OF_RANGE, M.BAD_TEXT, M.BAD_DATE_FORMAT,
              M.BAD_DATE_VALUE, M.NOT_NULL]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class Bronze:
    """Validation of every delivered file in a feed store."""

    def __init__(self, store: FeedStore):
        self.store = store
        self.spark = store.spark
        self._verdicts: dict[str, list[dict]] = {}      # of the feeds judged so far

    # ----------------------------------------------------------- file metadata
    @cached_property
    def file_rows(self) -> list[dict]:
        """Delivered files with each batch's load order (latest received_at of the
        batch, then batch_id).  File metadata: one small row per delivered file."""
        rows = [r.asDict() for r in self.store.feed_files.collect()]
        latest: dict = {}
        for r in rows:
            b = r["batch_id"]
            latest[b] = max(latest.get(b, r["received_at"]), r["received_at"])
        order = sorted(latest, key=lambda b: (latest[b], b))
        seq = {b: i + 1 for i, b in enumerate(order)}
        for r in rows:
            r["load_seq"] = seq[r["batch_id"]]
            r["batch_received_at"] = latest[r["batch_id"]]
        return rows

    @cached_property
    def files(self) -> DataFrame:
        """feed_files with each batch's load order, as a small local relation."""
        return self.spark.createDataFrame(
            [(r["file_id"], r["batch_id"], r["feed"], r["file_name"], r["received_at"],
              r["header"], r["load_seq"], r["batch_received_at"]) for r in self.file_rows],
            FILES_SCHEMA)

    def _file_batch(self, spec: M.FeedSpec) -> DataFrame:
        return (self.files.filter(F.col("feed") == spec.feed)
                .select("file_id", "batch_id", "load_seq"))

    # ---------------------------------------------------------------- conform
    def conformed(self, spec: M.FeedSpec, keep_raw: bool = False) -> DataFrame:
        """Every stored line of a feed, typed, with its first error."""
        return conform_lines(self.store.lines(spec), spec, keep_raw=keep_raw)

    def each_line_once(self, spec: M.FeedSpec) -> DataFrame:
        """Every line once, with ``_repeated`` if its key is on another line of its file.

        Keys and line numbers alone tell which keys are stored more than once.  So
        only those few lines are looked at together, and the others stay where they are.
        """
        stored = self.store.lines(spec).withColumn("_key", conform_field(F.col(spec.key), spec.field(spec.key))[0])
        several = written(
            stored.groupBy("file_id", "_key")
            .agg(F.count(F.lit(1)).alias("n"), (F.min("line_no") != F.max("line_no")).alias("_repeated"))
            .filter("n > 1").select(F.col("file_id").alias("_file"), F.col("_key").alias("_same"),
                                    (F.col("_repeated") & F.col("_key").isNotNull()).alias("_repeated")), "shared-keys")
        same = (F.col("file_id") == F.col("_file")) & F.col("_key").eqNullSafe(F.col("_same"))
        alone = conform_lines(stored.join(several, same, "left_anti"), spec, keep_raw=True)
        shared = (conform_lines(stored.join(several, same, "left_semi"), spec, keep_raw=True)
                  .dropDuplicates(["file_id", "line_no"]).withColumn("_key", F.col(spec.key))
                  .join(several, same).drop("_key", "_file", "_same"))
        return alone.withColumn("_repeated", F.lit(False)).unionByName(shared)

    def conform_report(self) -> DataFrame:
        """feed, file_id, line_no, error_code, error_column for all four feeds."""
        return _union_all([
            self.conformed(s).select(F.lit(s.feed).alias("feed"), "file_id", "line_no",
                                     "error_code", "error_column")
            for s in M.FEEDS])

    # ----------------------------------------------------------------- checks
    def null_report(self) -> DataFrame:
        """One row per stored line and required column whose field is null."""
        frames = []
        for s in M.FEEDS:
            required = [f.name for f in s.fields if f.required]
            frames.append(find_nulls(self.store.lines(s), required, ["file_id", "line_no"])
                          .select(F.lit(s.feed).alias("feed"), "file_id", "line_no",
                                  "column_name"))
        return _union_all(frames)

    def key_text_lines(self, spec: M.FeedSpec) -> DataFrame:
        """file_id, line_no, key_value: the landing key as comparable text."""
        return self.store.lines(spec).select("file_id", "line_no",
                                             key_text(spec).cast("string").alias("key_value"))

    def primary_key_report(self) -> DataFrame:
        """Null or repeated landing keys per file, with the stored lines carrying them."""
        return _union_all([
            find_repeated_keys(self.key_text_lines(s), "key_value", ["file_id"])
            .select(F.lit(s.feed).alias("feed"), "file_id", "key_value", "n_lines")
            for s in M.FEEDS])

    def parent_ids(self, spec: M.FeedSpec) -> DataFrame:
        """batch_id and cut id of every stored line of a parent feed."""
        f = spec.field(spec.key)
        return (self.store.lines(spec)
                .select("file_id", cut_text(F.col(f.name), f.width).alias(f.name))
                .join(self._file_batch(spec), "file_id")
                .select("batch_id", f.name))

    def _sales_ids(self) -> DataFrame:
        """Stored sales lines with batch_id and the cut customer and product ids."""
        c, p = M.SALES.field("customer_id"), M.SALES.field("product_id")
        return (self.store.lines(M.SALES)
                .select("file_id", "line_no",
                        cut_text(F.col("customer_id"), c.width).alias("customer_id"),
                        cut_text(F.col("product_id"), p.width).alias("product_id"))
                .join(self._file_batch(M.SALES).select("file_id", "batch_id"), "file_id"))

    def _reference_probe(self) -> DataFrame:
        """Distinct (file_id, batch_id, column_name, id) referenced by sales lines.

        Distinct values are taken before any join, so the house account's
        many lines travel through the shuffle once per map task.
        """
        refs = F.array(
            F.struct(F.lit("customer_id").alias("column_name"), F.col("customer_id").alias("id")),
            F.struct(F.lit("product_id").alias("column_name"), F.col("product_id").alias("id")))
        return (self._sales_ids().select("file_id", "batch_id", F.explode(refs).alias("r"))
                .select("file_id", "batch_id", "r.column_name", "r.id")
                .filter(F.col("id").isNotNull()).distinct())

    def _parent_refs(self) -> DataFrame:
        """(batch_id, column_name, id) of every stored customer and product line."""
        return (self.parent_ids(M.CUSTOMER).select("batch_id", F.lit("customer_id")
                                                   .alias("column_name"),
                                                   F.col("customer_id").alias("id"))
                .unionByName(self.parent_ids(M.PRODUCT).select(
                    "batch_id", F.lit("product_id").alias("column_name"),
                    F.col("product_id").alias("id")))
                .distinct())

    def missing_reference_pairs(self) -> DataFrame:
        """Distinct (batch_id, column_name, missing_id) with no line in the parent file."""
        probe = self._reference_probe().select("batch_id", "column_name", "id")
        return (find_orphans(probe, self._parent_refs(), ["batch_id", "column_name"], "id")
                .withColumnRenamed("id", "missing_id"))

    def foreign_key_report(self) -> DataFrame:
        """One row per stored sales line and id column whose id has no parent line."""
        sales = self._sales_ids()
        long = sales.select("file_id", "line_no", "batch_id", F.explode(F.array(
            F.struct(F.lit("customer_id").alias("column_name"),
                     F.col("customer_id").alias("missing_id")),
            F.struct(F.lit("product_id").alias("column_name"),
                     F.col("product_id").alias("missing_id")))).alias("ref"))
        long = long.select("file_id", "line_no", "batch_id", "ref.column_name", "ref.missing_id")
        return (long.join(self.missing_reference_pairs(),
                          ["batch_id", "column_name", "missing_id"], "inner")
                .select("file_id", "line_no", "column_name", "missing_id"))

    # --------------------------------------------------------------- verdicts
    def _line_facts(self, spec: M.FeedSpec) -> DataFrame:
        """file_id, the typed key as text, and the first failure encoded as a number.

        The failing line and its code travel as one number (line_no * 8 +
        code index), so the aggregations stay fixed-width hash aggregations.
        """
        codes = F.array(*[F.lit(c) for c in LINE_CODES])
        enc = F.when(F.col("error_code").isNotNull(),
                     F.col("line_no").cast("bigint") * 8
                     + F.array_position(codes, F.col("error_code")) - 1)
        return self.conformed(spec).select("file_id", F.col(spec.key).cast("string").alias("_key"),
                                           enc.alias("_enc"))

    def verdicts_of(self, specs: Sequence[M.FeedSpec]) -> list[dict]:
        """One row per delivered file of these feeds: batch, feed, stored lines and its error code.

        Only their own files are judged, and those that sales refer to.  A delivered
        file does not change, so its verdict is kept in the shared checkpoint folder
        (``plans.verdicts``) and used again for as long as its lines stay as they are.
        """
        missing = [s for s in specs if s.feed not in self._verdicts]
        if missing:
            found = judge_files(self, missing)
            for spec in missing:
                self._verdicts[spec.feed] = [
                    {**{c: r[c] for c in ("file_id", "batch_id", "feed", "file_name", "received_at",
                                          "load_seq", "batch_received_at")},
                     "n_lines": found[r["file_id"]][0], "error_code": found[r["file_id"]][1],
                     "passed": found[r["file_id"]][1] is None}
                    for r in self.file_rows if r["feed"] == spec.feed]
        return [r for s in specs for r in self._verdicts[s.feed]]

    @cached_property
    def verdict_rows(self) -> list[dict]:
        """The verdicts of all delivered files, by file_id."""
        return sorted(self.verdicts_of(M.FEEDS), key=lambda r: r["file_id"])

    @cached_property
    def file_verdicts(self) -> DataFrame:
        """``verdict_rows`` as a small local relation, so that plans can join it.

        error_code is the code of the failing line with the smallest line_no,
        else 23505 for a repeated key, else 23503 for an orphan; null when the
        file passes.  A delivered file with no stored lines passes.
        """
        return self.spark.createDataFrame([tuple(r.values()) for r in self.verdict_rows],
                                          VERDICT_SCHEMA)

    def compute_file_verdicts(self, specs: Sequence[M.FeedSpec] = M.FEEDS) -> DataFrame:
        """(file_id, n_lines, error_code) for each delivered file of these feeds, by one validation.

        The feeds are brought to one shape and checked together: one
        aggregation per (file, key) for repeated keys and the first failing
        line, one per file for the totals, and for sales one anti join of distinct
        (file, id) references for orphans.
        """
        codes = F.array(*[F.lit(c) for c in LINE_CODES])
        facts = _union_all([self._line_facts(s) for s in specs])
        per_key = facts.groupBy("file_id", "_key").agg(F.count(F.lit(1)).alias("_n"),
                                                       F.min("_enc").alias("_enc"))
        per_file = per_key.groupBy("file_id").agg(
            F.sum("_n").alias("n_lines"), F.min("_enc").alias("_first_err"),
            F.max(F.col("_key").isNotNull() & (F.col("_n") >= 2)).alias("has_repeat"))
        files = self.files.filter(F.col("feed").isin([s.feed for s in specs])).select("file_id")
        v = files.join(per_file, "file_id", "left")
        orphan = F.lit(None).cast("string")
        if M.SALES in specs:
            orphans = (self._reference_probe()
                       .join(self._parent_refs(), ["batch_id", "column_name", "id"], "left_anti")
                       .select("file_id").distinct().withColumn("has_orphan", F.lit(True)))
            v = v.join(orphans, "file_id", "left")
            orphan = F.when(F.col("has_orphan"), F.lit(M.ORPHAN))
        line_error = F.when(F.col("_first_err").isNotNull(),
                            F.element_at(codes, (F.col("_first_err") % 8 + 1).cast("int")))
        code = F.coalesce(line_error, F.when(F.col("has_repeat"), F.lit(M.DUPLICATE_KEY)), orphan)
        return v.select("file_id", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                        code.alias("error_code"))

    @cached_property
    def batch_rows(self) -> list[dict]:
        """Per batch: load order, whether it is accepted, and its accepted order.

        A batch is accepted when each of the four feeds has exactly one file
        and every file of the batch passes.
        """
        per: dict = {}
        for r in self.verdict_rows:
            b = per.setdefault(r["batch_id"], {"batch_id": r["batch_id"],
                                               "load_seq": r["load_seq"],
                                               "batch_received_at": r["batch_received_at"],
                                               "feeds": [], "passed": True})
            b["feeds"].append(r["feed"])
            b["passed"] = b["passed"] and r["passed"]
        out, n_acc = [], 0
        for b in sorted(per.values(), key=lambda x: x["load_seq"]):
            accepted = b["passed"] and sorted(b["feeds"]) == sorted(s.feed for s in M.FEEDS)
            n_acc += accepted
            out.append({"batch_id": b["batch_id"], "load_seq": b["load_seq"],
                        "batch_received_at": b["batch_received_at"], "accepted": accepted,
                        "accepted_seq": n_acc if accepted else None})
        return out

    @cached_property
    def batches(self) -> DataFrame:
        """batch_id, load_seq, batch_received_at, accepted, accepted_seq (null if not)."""
        return self.spark.createDataFrame([tuple(r.values()) for r in self.batch_rows],
                                          BATCH_SCHEMA)

    def reload_report(self) -> DataFrame:
        """One row per file: loaded, failed or skipped, error code, rows loaded."""
        v = self.file_verdicts.join(self.batches.select("batch_id", "accepted"), "batch_id")
        status = (F.when(F.col("accepted"), F.lit("loaded"))
                  .when(~F.col("passed"), F.lit("failed"))
                  .otherwise(F.lit("skipped")))
        return v.select("batch_id", "file_id", "feed", status.alias("status"), "error_code",
                        F.when(F.col("accepted"), F.col("n_lines"))
                        .otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"))

    # ---------------------------------------------------------------- staging
    @cached_property
    def _accepted_file_rows(self) -> list:
        acc = {b["batch_id"]: b["accepted_seq"] for b in self.batch_rows if b["accepted"]}
        return [{"file_id": r["file_id"], "feed": r["feed"], "batch_id": r["batch_id"],
                 "load_seq": r["load_seq"], "accepted_seq": acc[r["batch_id"]],
                 "received_at": r["received_at"]}
                for r in self.verdict_rows if r["batch_id"] in acc]

    def accepted_files(self, spec: M.FeedSpec) -> DataFrame:
        """file_id, batch_id, load_seq, accepted_seq of accepted files of a feed."""
        rows = [(r["file_id"], r["batch_id"], r["load_seq"], r["accepted_seq"], r["received_at"])
                for r in self._accepted_file_rows if r["feed"] == spec.feed]
        return self.spark.createDataFrame(
            rows, "file_id bigint, batch_id bigint, load_seq int, accepted_seq int, "
                  "received_at timestamp_ntz")

    def staged(self, spec: M.FeedSpec) -> DataFrame:
        """Typed landing rows of every accepted batch, with its load order.

        The accepted file ids are pushed to the Parquet scan as an IN filter.
        """
        ids = [r["file_id"] for r in self._accepted_file_rows if r["feed"] == spec.feed]
        lines = self.store.lines(spec).filter(F.col("file_id").isin(ids) if ids else F.lit(False))
        return (conform_lines(lines, spec).drop("n_fields", "error_code", "error_column")
                .join(self.accepted_files(spec), "file_id"))

    def passed_files(self, spec: M.FeedSpec) -> DataFrame:
        """Typed rows of every file that passes on its own (accepted or not)."""
        ok = self.spark.createDataFrame([(r["file_id"],) for r in self.verdicts_of([spec]) if r["passed"]],
                                        "file_id bigint")
        return (self.conformed(spec).drop("n_fields", "error_code", "error_column")
                .join(ok, "file_id"))

    # ------------------------------------------------------------- quarantine
    def quarantine_sales(self, keep_raw: bool = False) -> DataFrame:
        """Valid sales lines typed, the rest with the first failing reason.

        A line stored twice counts once.  Reasons in order: the conform code
        (22P04, then conversion and not-null codes left to right), 23505 when
        the transaction_id is on another line of the file, 23503 when an id has
        no line in the batch's customer or product file.  The checks join small
        tables (repeated ids, missing ids) to the lines, which stay where they are.
        With ``keep_raw`` the raw text of each field is kept as ``raw_<name>``.
        """
        c, p = M.SALES.field("customer_id"), M.SALES.field("product_id")
        conf = (self.each_line_once(M.SALES)
                .withColumn("_cid", cut_text(F.col("raw_customer_id"), c.width))
                .withColumn("_pid", cut_text(F.col("raw_product_id"), p.width))
                .join(self._file_batch(M.SALES).select("file_id", "batch_id"), "file_id"))
        miss = written(self.missing_reference_pairs(), "missing-references")
        cust_miss = (miss.filter(F.col("column_name") == "customer_id")
                     .select("batch_id", F.col("missing_id").alias("_cid"),
                             F.lit(True).alias("_cmiss")))
        prod_miss = (miss.filter(F.col("column_name") == "product_id")
                     .select("batch_id", F.col("missing_id").alias("_pid"),
                             F.lit(True).alias("_pmiss")))
        x = (conf.join(cust_miss, ["batch_id", "_cid"], "left")
             .join(prod_miss, ["batch_id", "_pid"], "left"))
        reason = F.coalesce(F.col("error_code"),
                            F.when(F.col("_repeated"), F.lit(M.DUPLICATE_KEY)),
                            F.when(F.col("_cmiss") | F.col("_pmiss"), F.lit(M.ORPHAN)))
        valid = reason.isNull()
        typed = [F.when(valid, F.col(n)).alias(n) for n in M.SALES.names]
        raw = [f"raw_{n}" for n in M.SALES.names] if keep_raw else []
        return x.select("file_id", "line_no", valid.alias("valid"), reason.alias("reason"),
                        *typed, *raw)
