"""Step-by-step star loads over a warehouse: full reloads and incremental merges.

Each step (a dimension or the fact) reads its staging and the published star,
checks its input, builds the new table lazily and publishes it all or nothing
(``starloom.tables``).  Plain runs stop at the first failing step; logged runs
record the failure in the error log, leave that table unchanged and carry on,
so a fact can load against a stale dimension.  A run that is restarted skips
every (batch, step) already in the publish log and reports its recorded
statistics, so an interrupted run finishes exactly like an uninterrupted one.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import model as M
from starloom.operators.checks import find_repeated_keys
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import resolve_sales
from starloom.operators.upsert import LoadError, check_merge, typed, upsert
from starloom.plans.bronze import LINE_CODES
from starloom.tables import Publish, StopRequested, Warehouse

log = logging.getLogger("starloom.loader")

DIM_ORDER = (M.COUNTRY_DIM, M.CUSTOMER_DIM, M.PRODUCT_DIM)
FEED_OF_TABLE = {"country_dim": M.COUNTRY.feed, "customer_dim": M.CUSTOMER.feed,
                 "product_dim": M.PRODUCT.feed, M.SALES_FACT.name: M.SALES.feed}


@dataclass
class Staging:
    """Staged rows of one batch for the four feeds.

    Each frame holds conformed lines (typed columns, ``line_no`` and
    ``error_code``).  ``checked`` says the lines already passed validation
    (an accepted batch), so steps skip re-checking them.
    """

    batch_id: int
    country: DataFrame
    customer: DataFrame
    product: DataFrame
    sales: DataFrame
    checked: bool = False
    # Per feed, the verdict of its file when known: (error code, message) or
    # None.  Lets a step fail on a known bad file without scanning it again.
    verdicts: dict | None = None

    def for_table(self, table: M.TableSpec) -> DataFrame:
        return {"country_dim": self.country, "customer_dim": self.customer,
                "product_dim": self.product, M.SALES_FACT.name: self.sales}[table.name]


@dataclass
class StepResult:
    batch_id: int | None
    step: str
    table_name: str
    status: str
    error_code: str | None = None
    stats: dict = field(default_factory=dict)


def first_line_error(lines: DataFrame) -> tuple[str, str] | None:
    """(code, message) of the failing line with the smallest line_no, if any."""
    bad = (lines.filter(F.col("error_code").isNotNull())
           .select("line_no", "error_code", "error_column")
           .orderBy("line_no").limit(1).collect())
    if not bad:
        return None
    r = bad[0]
    where = f" in column {r['error_column']}" if r["error_column"] else ""
    return r["error_code"], f"line {r['line_no']}: invalid input{where}"


def error_of(e: Exception) -> tuple[str, str]:
    """SQLSTATE-style code and message of a failure; XX000 when Spark gives none."""
    if isinstance(e, LoadError):
        return e.code, e.message
    state = None
    getter = getattr(e, "getSqlState", None)
    if callable(getter):
        try:
            state = getter()
        except Exception:
            state = None
    return state or "XX000", str(e)


def batch_stagings(bronze, accepted_only: bool) -> list[Staging]:
    """Staging for each batch in load order.

    ``accepted_only`` gives the typed rows of batches accepted by validation
    (checked); otherwise every batch's raw conformed lines, unchecked.  The
    batch and file lists are metadata; line data stays distributed and is
    selected by file_id filters that reach the Parquet scan.
    """
    order = [b["batch_id"] for b in bronze.batch_rows if b["accepted"] or not accepted_only]
    by_batch: dict = {}
    for r in bronze.file_rows:
        by_batch.setdefault(r["batch_id"], {}).setdefault(r["feed"], []).append(r["file_id"])
    verdict = {r["file_id"]: r for r in bronze.verdict_rows}
    # Built once: putting such a plan together takes longer than a small batch's steps.
    conformed = {spec.feed: bronze.conformed(spec) for spec in M.FEEDS}
    out = []
    for b in order:
        feeds = by_batch.get(b, {})
        frames, verdicts = {}, {}
        for spec in M.FEEDS:
            ids = feeds.get(spec.feed, [])
            frames[spec.feed] = conformed[spec.feed].filter(F.col("file_id").isin(ids) if ids else F.lit(False))
            if len(ids) == 1:
                v = verdict[ids[0]]
                verdicts[spec.feed] = (None if v["passed"] else
                                       (v["error_code"], f"file {v['file_name']} failed with "
                                                         f"{v['error_code']}"))
        out.append(Staging(b, frames["country"], frames["customer"], frames["product"],
                           frames["sales_transactions"], checked=accepted_only,
                           verdicts=verdicts))
    return out


class StarLoader:
    """Full and incremental loads of the sales star into one warehouse."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.run_id = run_id

    # ------------------------------------------------------------ validation
    def _check_lines(self, staging: Staging, lines: DataFrame, feed: str) -> None:
        """Fail on the file's first invalid line (smallest line_no)."""
        if staging.checked:
            return
        if staging.verdicts is not None and feed in staging.verdicts:
            v = staging.verdicts[feed]
            if v is not None and v[0] in LINE_CODES:
                raise LoadError(*v)
            return
        err = first_line_error(lines)
        if err:
            raise LoadError(*err)

    @staticmethod
    def _check_unique(rows: DataFrame, table: M.TableSpec) -> None:
        nk = table.natural_key
        rep = find_repeated_keys(rows, nk, [], count_name="n", keep_null=False).limit(1).collect()
        if rep:
            raise LoadError(M.DUPLICATE_KEY, f"duplicate key value violates unique constraint "
                                             f"({nk}={rep[0]['key_value']})")

    # ------------------------------------------------------------ full loads
    def load_dimension(self, table: M.TableSpec, staging: Staging, cascade: bool = False,
                       step: str | None = None, last_key: int | None = None) -> StepResult:
        """Replace a dimension with the staged rows, keys after the last issued.

        ``last_key`` overrides the last key recorded in the warehouse.
        """
        lines = staging.for_table(table)
        feed = FEED_OF_TABLE[table.name]
        self._check_lines(staging, lines, feed)
        rows = typed(lines, table, with_key=False)
        known = (staging.verdicts or {}).get(feed, "unknown")
        if known == "unknown":
            self._check_unique(rows, table)
        elif known is not None and known[0] == M.DUPLICATE_KEY:
            raise LoadError(*known)
        fact_rows = self.wh.count(M.SALES_FACT.name)
        if fact_rows and not cascade:
            raise LoadError("0A000", f"cannot truncate {table.name}: "
                                     f"{M.SALES_FACT.name} references it")
        last = self.wh.last_key(table.name) if last_key is None else last_key
        keyed = assign_surrogate_keys(rows, [table.natural_key, *table.attributes],
                                      table.surrogate_key, last)
        changes = [Publish(table.name, keyed.select(*table.columns), last)]
        if fact_rows:
            changes.append(Publish(M.SALES_FACT.name, None,
                                   self.wh.last_key(M.SALES_FACT.name), {"rows_after": 0}))
        stats = self.wh.publish(changes, staging.batch_id, step or table.step_full, self.run_id)
        return StepResult(staging.batch_id, step or table.step_full, table.name, "ok", stats=stats[0])

    def _resolve(self, staging: Staging) -> DataFrame:
        sales = staging.sales.select(*M.SALES.names)
        dims = {t.name: self.wh.read(t.name) for t in DIM_ORDER}
        return resolve_sales(sales, staging.customer, dims["country_dim"],
                             dims["customer_dim"], dims["product_dim"])

    def load_fact(self, staging: Staging, step: str | None = None,
                  last_key: int | None = None) -> StepResult:
        """Replace the fact with the batch's resolved sales; report dropped sales."""
        fact = M.SALES_FACT
        self._check_lines(staging, staging.sales, M.SALES.feed)
        resolved = typed(self._resolve(staging), fact, with_key=False)
        last = self.wh.last_key(fact.name) if last_key is None else last_key
        keyed = assign_surrogate_keys(resolved, [fact.natural_key, *fact.attributes],
                                      fact.surrogate_key, last)
        [stats] = self.wh.publish(
            [Publish(fact.name, keyed.select(*fact.columns), last, {"staged": staging.sales.count()})],
            staging.batch_id, step or fact.step_full, self.run_id)
        log.info("fact load of batch %s: %d sales loaded, %d dropped", staging.batch_id,
                 stats["inserted"], stats["dropped"])
        return StepResult(staging.batch_id, step or fact.step_full, fact.name, "ok", stats=stats)

    # ---------------------------------------------------------------- merges
    def _publish_merge(self, table: M.TableSpec, target: DataFrame, staged: DataFrame,
                       staging: Staging, step: str, extra: dict | None = None,
                       ranges: list[int] | None = None) -> StepResult:
        last = self.wh.last_key(table.name)
        [stats] = self.wh.publish(
            [Publish(table.name, upsert(target, staged, table, last), last, extra or {}, ranges)],
            staging.batch_id, step, self.run_id)
        return StepResult(staging.batch_id, step, table.name, "ok", stats=stats)

    def merge_dimension(self, table: M.TableSpec, staging: Staging,
                        step: str | None = None) -> StepResult:
        """Type-1 upsert of the batch's staged rows into a dimension."""
        lines = staging.for_table(table)
        self._check_lines(staging, lines, FEED_OF_TABLE[table.name])
        staged = typed(lines, table, with_key=False)
        target = self.wh.read(table.name)
        if not staging.checked:
            check_merge(target, staged, table, unique_new_keys=True)
        return self._publish_merge(table, target, staged, staging, step or table.step_merge)

    def merge_fact(self, staging: Staging, step: str | None = None) -> StepResult:
        """Upsert the batch's resolved sales into the fact on transaction_id.

        Only the ranges of transaction ids that the batch touches are read and written.
        """
        fact = M.SALES_FACT
        self._check_lines(staging, staging.sales, M.SALES.feed)
        resolved = typed(self._resolve(staging), fact, with_key=False)
        resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
        ranges = self.wh.touched_ranges(fact.name, resolved)
        target = self.wh.read(fact.name, ranges)
        check_merge(target, resolved, fact, unique_new_keys=False)
        out = self._publish_merge(fact, target, resolved, staging, step or fact.step_merge,
                                  {"staged": staging.sales.count()}, ranges)
        resolved.unpersist()
        return out

    # ------------------------------------------------------------- pipelines
    def _steps(self, mode: str):
        if mode == "full":
            return [(t.step_full, t, lambda s, t=t: self.load_dimension(t, s, cascade=True))
                    for t in DIM_ORDER] + \
                   [(M.SALES_FACT.step_full, M.SALES_FACT, lambda s: self.load_fact(s))]
        return [(t.step_merge, t, lambda s, t=t: self.merge_dimension(t, s))
                for t in DIM_ORDER] + \
               [(M.SALES_FACT.step_merge, M.SALES_FACT, lambda s: self.merge_fact(s))]

    def run(self, stagings: list[Staging], mode: str, logged: bool = False,
            run_id: str | None = None) -> list[StepResult]:
        """Run the four steps of every batch in order.

        mode is ``full`` (F1-F4, dimensions empty the fact) or ``merge``
        (M1-M4).  Plain runs raise at the first failing step; logged runs
        append one error row per failed step and continue.

        Steps of the same run already in the publish log are skipped and
        report their recorded statistics, so a restarted run picks up where
        it stopped.  A merge of a batch is one run per warehouse (a batch is
        merged at most once); every full load is a new run unless ``run_id``
        names the one to resume.
        """
        package = M.FULL_LOAD_PACKAGE if mode == "full" else M.INCREMENTAL_PACKAGE
        if run_id is None:
            run_id = f"{mode}-{'logged' if logged else 'plain'}"
            if mode == "full":
                run_id += f"-{uuid.uuid4().hex[:12]}"
        self.run_id = run_id
        results = []
        for staging in stagings:
            for step, table, fn in self._steps(mode):
                done = self.wh.step_rows(staging.batch_id, step, run_id)
                if done:
                    row = [r for r in done if r["table_name"] == table.name][0]
                    results.append(StepResult(staging.batch_id, step, table.name, "ok",
                                              stats={k: row[k] for k in
                                                     ("kept", "matched", "changed", "inserted",
                                                      "rows_after", "dropped")}))
                    continue
                try:
                    results.append(fn(staging))
                except Exception as e:  # the logged run records any failure of a step
                    if not logged or isinstance(e, StopRequested):
                        raise
                    code, message = error_of(e)
                    self.wh.log_error(f"{package}.{step}", code, message)
                    results.append(StepResult(staging.batch_id, step, table.name, "failed",
                                              code, {"rows_after": self.wh.count(table.name)}))
        return results
