"""Warehouse tables with all-or-nothing replacement and an error log.

Parquet has no transactions, and ``mode('overwrite')`` on a path that the job
also reads loses the old rows when the job fails.  So every write of a table
goes to a new version folder, and a table only changes when a row naming that
folder is appended to the publish log.  Readers follow the latest logged
version, so a half-written folder is never read, and a failed step leaves the
previous version in place.

A publish appends one small file holding the rows of every table the step
changes (a dimension load that also empties the fact publishes both at once).
Each row records the last surrogate key issued for the table and the load
batch and step that produced it, which is what a restarted run needs to skip
finished steps and to keep keys from being reused.

The fact is stored in ranges of its transaction ids, each in a folder of its own.
A merge writes only the ranges that its batch touches; the publish log tells where
each range lies now.  A range holds a fixed number of ids, so its size does not
grow with the table.

When many batches are merged into a new star together, each version of a row is written
once, and the table versions share folders.  An older version then leaves out the rows of
later merges.

Row counts and the last key issued are observed while a table is written, so no
table is read again, or computed twice, to be counted.

The error log is an append-only table with one row per failed step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import model as M
from starloom.operators.keys import assign_surrogate_keys

LOG_SCHEMA = T.StructType([
    T.StructField("publish_seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version_path", T.StringType()),
    T.StructField("last_key", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("step", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("kept", T.LongType()),
    T.StructField("matched", T.LongType()),
    T.StructField("changed", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("dropped", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    # Tables in ranges: the ranges written and their folders, and the bits of an id within a range.
    T.StructField("whole", T.BooleanType()),
    T.StructField("range_bits", T.IntegerType()),
    T.StructField("ranges", T.ArrayType(T.StructType([
        T.StructField("id_range", T.LongType()), T.StructField("path", T.StringType())]))),
    # Versions that share folders with later ones: these folders, and the last merge whose rows count.
    T.StructField("shared", T.StructType([
        T.StructField("folders", T.ArrayType(T.StringType())), T.StructField("upto", T.IntegerType())])),
])

ERROR_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("procedure_name", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

MAX_MESSAGE = 2000


class StopRequested(Exception):
    """Raised by a fault hook to stop a run at a chosen write."""


@dataclass
class Publish:
    """One table change inside a publish.

    ``df`` may have a column ``_action`` (see ``operators.upsert``) that tells what a
    merge did with each row.  With ``ranges``, it holds these ranges' rows alone, and
    the others stay as they are.  ``last_key`` is the last key issued so far.
    """

    table: str
    df: DataFrame | None          # None: the table becomes empty
    last_key: int
    stats: dict = field(default_factory=dict)
    ranges: list[int] | None = None


@dataclass
class BatchVersion:
    """One batch's version of a table, for ``Warehouse.log_batches``."""

    table: str
    batch_id: int
    step: str
    inserted: int | None
    rows_after: int
    last_key: int = 0
    dropped: int | None = None
    run_id: str | None = None
    emptied: bool = False           # the batch has no rows in this version


@dataclass
class MergedVersion:
    """The version of a table that one of many merges leaves, for ``Warehouse.log_merged``."""

    table: str
    batch_id: int
    merge: int                      # its number in load order, from 1
    step: str
    run_id: str
    stats: dict                     # kept, matched, changed, inserted, rows_after, dropped


def spark_type(name: str) -> T.DataType:
    """The Spark type of a declared type name (bigint, int, string, date, decimal(p,s))."""
    simple = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
              "date": T.DateType()}
    if name in simple:
        return simple[name]
    p, s = name[len("decimal("):-1].split(",")
    return T.DecimalType(int(p), int(s))


def _spark_type_schema(table: M.TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c, spark_type(t)) for c, t in table.types.items()])


def landing_schema(spec: M.FeedSpec) -> T.StructType:
    """Typed landing table of a feed: the file and line, then the declared fields."""
    return T.StructType([T.StructField("file_id", T.LongType()),
                         T.StructField("line_no", T.IntegerType())] +
                        [T.StructField(f.name, spark_type(f.spark_type))
                         for f in spec.fields])


ARCHIVE = "sales_archive"          # landed sales of every batch, only ever appended to
TABLES = {t.name: t for t in (*M.DIMENSIONS, M.SALES_FACT)}
RANGED = {M.SALES_FACT.name: M.SALES_FACT.natural_key}      # tables in ranges, and the id they go by
ACTIONS = ("kept", "updated", "changed", "inserted")
SCHEMAS = {**{n: _spark_type_schema(t) for n, t in TABLES.items()},
           **{f"landing_{s.feed}": landing_schema(s) for s in M.FEEDS},
           ARCHIVE: T.StructType(
               [T.StructField("archive_key", T.LongType()), T.StructField("batch_id", T.LongType())] +
               [T.StructField(f.name, spark_type(f.spark_type)) for f in M.SALES.fields])}


class Warehouse:
    """Versioned star tables, their publish log and the error log under ``root``.

    ``fault`` is called with a label before each write; raising from it stops
    the run there (used to prove that restarts are safe).  A range of a table
    that is stored in ranges holds ``2 ** range_bits`` ids.
    """

    def __init__(self, spark: SparkSession, root: str, fault=None, range_bits: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fault = fault
        self.range_bits = range_bits
        self._made: set[str] = set()        # version folders that this object wrote
        self._log_rows: list | None = None
        self._n_errors: int | None = None

    # ------------------------------------------------------------ publish log
    @property
    def log_path(self) -> str:
        return f"{self.root}/_publish_log"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(p)

    def log_rows(self) -> list:
        """All publish rows (one per table change; a small metadata table)."""
        if self._log_rows is None:
            if self._exists(self.log_path):
                self._log_rows = [r.asDict() for r in
                                  self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
                                  .orderBy("publish_seq").collect()]
            else:
                self._log_rows = []
        return self._log_rows

    def publish_log(self) -> DataFrame:
        if self._exists(self.log_path):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def _latest(self, table: str) -> dict | None:
        rows = [r for r in self.log_rows() if r["table_name"] == table]
        return rows[-1] if rows else None

    def last_key(self, table: str) -> int:
        r = self._latest(table)
        return int(r["last_key"]) if r else 0

    def step_rows(self, batch_id, step, run_id: str | None = None) -> list:
        """Publish rows of one step of one batch within a run."""
        return [r for r in self.log_rows() if r["batch_id"] == batch_id and r["step"] == step
                and r["run_id"] == run_id]

    # ---------------------------------------------------------------- tables
    def read(self, table: str, ranges: list[int] | None = None) -> DataFrame:
        """The published rows of a table (empty before the first publish), or of some of its ranges."""
        r, schema = self._latest(table), SCHEMAS[table]
        if table in RANGED:
            paths = [p for k, p in self.range_folders(table).items() if ranges is None or k in ranges]
        else:
            paths = [r["version_path"]] if r and r["version_path"] else []
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def range_folders(self, table: str, upto: int | None = None) -> dict[int, str]:
        """Where each range of a table lies, now or right after publish ``upto``."""
        folders: dict[int, str] = {}
        for r in self.log_rows():
            if r["table_name"] == table and (upto is None or r["publish_seq"] <= upto):
                if self._undivided(r):
                    folders = {0: r["version_path"]}
                    continue
                if r["whole"]:
                    folders = {}
                folders.update({x["id_range"]: x["path"] for x in r["ranges"] or []})
        return folders

    @staticmethod
    def _undivided(r: dict | None) -> bool:
        """Whether a publish wrote its table in one piece, as was done before there were ranges."""
        return r is not None and r["range_bits"] is None and r["version_path"] is not None

    def _bits(self, table: str) -> int:
        """The bits of an id within a range: those that the table began with."""
        latest = self._latest(table)
        return latest["range_bits"] if latest and latest["range_bits"] is not None else self.range_bits

    def range_column(self, table: str) -> Column:
        """The range that a row belongs to; rows without an id are in range 0."""
        return F.shiftright(F.coalesce(F.col(RANGED[table]).cast("long"), F.lit(0)), self._bits(table))

    def touched_ranges(self, table: str, rows: DataFrame) -> list[int] | None:
        """The ranges that ``rows`` belong to: 4096 at most for 32-bit ids and the default bits.

        None, for all, if the table is not stored in ranges yet.
        """
        if self._undivided(self._latest(table)):
            return None
        found = rows.select(self.range_column(table).alias("r")).distinct().collect()
        return sorted(r["r"] for r in found)

    def read_appended(self, table: str) -> DataFrame:
        """The rows of every publish of a table whose publishes add to each other."""
        paths = [r["version_path"] for r in self.log_rows() if r["table_name"] == table and r["version_path"]]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def count(self, table: str) -> int:
        r = self._latest(table)
        return int(r["rows_after"] or 0) if r else 0

    def _check_fault(self, label: str) -> None:
        if self.fault is not None:
            self.fault(label)

    def _write(self, ch: Publish, path: str) -> dict:
        """Write one change; return what was seen on the way: rows, the last key, and actions."""
        columns = SCHEMAS[ch.table].fieldNames()
        rows = ch.df
        if ch.table in RANGED:
            # Each range's rows in few files, and large ranges in several tasks.
            rows = rows.withColumn("id_range", self.range_column(ch.table)).hint("rebalance", "id_range")
        key = TABLES[ch.table].surrogate_key if ch.table in TABLES else None
        actions = ACTIONS if "_action" in rows.columns else ()
        seen = Observation()
        # Observed in the writing stage, where each task counts once, however often it is tried.
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"),
                            F.max(key if key else F.lit(0)).cast("long").alias("last"),
                            *(F.count_if(F.col("_action") == a).alias(a) for a in actions))
        self._made.add(path)
        if ch.table in RANGED:
            rows.select(*columns, "id_range").write.partitionBy("id_range").parquet(path)
        else:
            rows.select(*columns).write.parquet(path)
        return seen.get

    def _stats(self, ch: Publish, seen: dict) -> dict:
        """The statistics to log; ``staged`` rows that the table did not take are dropped ones."""
        stats = dict(ch.stats)
        if "inserted" in seen:
            matched, before = seen["updated"] + seen["changed"], self.count(ch.table)
            stats = {"kept": before - matched, "matched": matched, "changed": seen["changed"],
                     "inserted": seen["inserted"], "rows_after": before + seen["inserted"], **stats}
            taken = matched + seen["inserted"]
        else:
            stats = {"inserted": seen["rows"], "rows_after": seen["rows"], **stats}
            taken = seen["rows"]
        if "staged" in stats:
            stats["dropped"] = stats.pop("staged") - taken
        return stats

    def _written_parts(self, path: str, column: str) -> dict[int, str]:
        """The folder of each value of ``column`` in a table written in parts by it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        names = [x.getPath().getName() for x in
                 folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)]
        return {int(n.split("=")[1]): f"{path}/{n}" for n in names if n.startswith(f"{column}=")}

    def _written_ranges(self, path: str) -> dict[int, str]:
        return self._written_parts(path, "id_range")

    def _version_path(self, table: str, seq: int) -> str:
        return f"{self.root}/tables/{table}/v{seq:06d}-{uuid.uuid4().hex[:8]}"

    def _append_log(self, rows: list[tuple]) -> None:
        log = self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
        log.write.mode("append").parquet(self.log_path)
        # One writer per warehouse: the rows just appended are the log's new tail.
        self._log_rows = self.log_rows() + [
            dict(zip(LOG_SCHEMA.fieldNames(), r)) | {
                "ranges": [{"id_range": k, "path": p} for k, p in r[-2] or []],
                "shared": r[-1] and {"folders": r[-1][0], "upto": r[-1][1]}}
            for r in rows]

    def publish(self, changes: list[Publish], batch_id=None, step: str | None = None,
                run_id: str | None = None) -> list[dict]:
        """Write each changed table to a new folder, then log them in one append.

        Returns each change's statistics.
        """
        rows, all_stats = [], []
        seq0 = len(self.log_rows())
        now = dt.datetime.now()
        for i, ch in enumerate(changes):
            path, ranges, stats, last = None, None, dict(ch.stats), int(ch.last_key)
            ranged = ch.table in RANGED
            if ch.df is not None:
                path = self._version_path(ch.table, seq0 + i)
                self._check_fault(f"write:{ch.table}")
                seen = self._write(ch, path)
                last, stats = max(last, seen["last"] or 0), self._stats(ch, seen)
                if ranged:
                    ranges = sorted(self._written_ranges(path).items())
            bits = self._bits(ch.table) if ranged else None
            all_stats.append(stats)
            rows.append((seq0 + i, ch.table, path, last,
                         None if batch_id is None else int(batch_id), step, run_id,
                         stats.get("kept"), stats.get("matched"), stats.get("changed"),
                         stats.get("inserted"), int(stats.get("rows_after", 0)),
                         stats.get("dropped"), now, ch.ranges is None, bits, ranges, None))
        self._check_fault(f"publish:{step}")
        self._append_log(rows)
        return all_stats

    def publish_batches(self, rows: dict[str, DataFrame], versions: list[BatchVersion]) -> None:
        """Publish one version after the other, each with the rows of one batch.

        ``rows`` has the rows of all batches for each table, told apart by ``batch_id``.
        One job writes all versions of a table, and one append logs them in the given
        order.  So thousands of small batches take no more jobs than one.
        """
        folders = {table: self.write_batches(table, df)[1] for table, df in rows.items()}
        self.log_batches(versions, folders)

    def write_batches(self, table: str, df: DataFrame) -> tuple[DataFrame, dict[int, str]]:
        """Write the rows of many batches, told apart by ``batch_id``, each batch to its own folder.

        Returns the written rows, with ``batch_id``, and the folders.  ``log_batches`` publishes them.
        """
        self._check_fault(f"write:{table}")
        path = self._version_path(table, len(self.log_rows()))
        self._made.add(path)
        parts, df = ["of_batch"], df.withColumn("of_batch", F.col("batch_id"))
        if table in RANGED:
            parts, df = [*parts, "id_range"], df.withColumn("id_range", self.range_column(table))
        # Each part's rows in few files, and large parts in several tasks.
        columns = SCHEMAS[table].fieldNames()
        df.hint("rebalance", *parts).select(*columns, *parts).write.partitionBy(*parts).parquet(path)
        folders = self._written_parts(path, "of_batch")
        self._made = self._made - {path} | set(folders.values())
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("of_batch", T.LongType())])
        written = self.spark.read.schema(schema).parquet(path)
        return written.withColumn("batch_id", F.col("of_batch")).drop("of_batch"), folders

    def log_batches(self, versions: list[BatchVersion], folders: dict[str, dict[int, str]]) -> None:
        """Publish the versions of many batches, written by ``write_batches``, in the given order."""
        self._check_fault(f"publish:{versions[0].step if versions else None}")
        seq0, now, rows = len(self.log_rows()), dt.datetime.now(), []
        for i, v in enumerate(versions):
            path, ranged = None if v.emptied else folders[v.table].get(v.batch_id), v.table in RANGED
            rows.append((seq0 + i, v.table, path, v.last_key, v.batch_id, v.step, v.run_id, None, None, None,
                         v.inserted, v.rows_after, v.dropped, now, True, self._bits(v.table) if ranged else None,
                         sorted(self._written_ranges(path).items()) if ranged and path else None, None))
        if rows:
            self._append_log(rows)

    def write_merged(self, table: str, rows: DataFrame) -> tuple[DataFrame, dict[int, list[str]]]:
        """Write every version of a table's rows once, for the table versions of many merges.

        ``rows`` tells which merge brought each row version (``since``) and which one
        replaced it (``until``, 0 if none did).  Row versions that one merge replaced lie
        together, so they can be removed together.  Returns the written rows, and the
        folders by ``until``.  ``log_merged`` publishes them.
        """
        self._check_fault(f"write:{table}")
        path, parts = self._version_path(table, len(self.log_rows())), ["until"]
        self._made.add(path)
        if table in RANGED:
            parts = ["until", "id_range"]
            rows = rows.withColumn("id_range", F.when(F.col("until") == 0, self.range_column(table)).otherwise(F.lit(0)))
        rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(path)
        folders = self._written_parts(path, "until")
        self._made = self._made - {path} | set(folders.values())
        return (self.spark.read.schema("since int, merged_as string").parquet(path),
                {k: sorted(self._written_ranges(p).values()) if table in RANGED else [p] for k, p in folders.items()})

    def log_merged(self, versions: list[MergedVersion], folders: dict[str, dict[int, list[str]]]) -> None:
        """Publish the table versions of many merges, written by ``write_merged``, in the given order."""
        self._check_fault(f"publish:{versions[0].step}")
        seq0, now, rows, last = len(self.log_rows()), dt.datetime.now(), [], max(v.merge for v in versions)
        for i, v in enumerate(versions):
            parts, bits, ranges, shared, s = folders[v.table], None, None, None, v.stats
            if v.merge < last:
                shared = ([p for k, found in parts.items() if k == 0 or k > v.merge for p in found], v.merge)
            elif v.table in RANGED:
                ranges = [(int(p.rsplit("=", 1)[1]), p) for p in parts.get(0, [])]
            if v.table in RANGED:
                bits = self._bits(v.table)
            # The current rows' folder: all that the last version has, and a part of the others.
            path = next((p.split("/id_range=")[0] for p in parts.get(0, [])), None)
            rows.append((seq0 + i, v.table, path, s["rows_after"], v.batch_id, v.step, v.run_id, s["kept"],
                         s["matched"], s["changed"], s["inserted"], s["rows_after"], s["dropped"], now, True,
                         bits, ranges, shared))
        self._append_log(rows)

    def append_rows(self, table: str, rows: DataFrame, batch_id=None,
                    step: str | None = None) -> int:
        """Insert rows into a star table, all or nothing; returns how many.

        ``rows`` may hold any subset of the table's columns: omitted columns
        are null (the declared tables have no other defaults), and the
        surrogate key is issued after the last key ever issued, in
        natural-key order.  The new version is the old rows plus the new ones.
        """
        spec = TABLES[table]
        filled = rows.select(*[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(spec.types[c]).alias(c)
            for c in spec.columns if c != spec.surrogate_key])
        last = self.last_key(table)
        keyed = assign_surrogate_keys(filled, [spec.natural_key, *spec.attributes],
                                      spec.surrogate_key, last).select(*spec.columns)
        ranges = self.touched_ranges(table, keyed) if table in RANGED else None
        both = (self.read(table, ranges).withColumn("_action", F.lit("kept"))
                .unionByName(keyed.withColumn("_action", F.lit("inserted"))))
        return self.publish([Publish(table, both, last, ranges=ranges)], batch_id,
                            step or f"append_{table}")[0]["inserted"]

    # ------------------------------------------------------------ old versions
    def versions(self, table: str) -> list[dict]:
        """The publishes of a table, the first one first."""
        return [r for r in self.log_rows() if r["table_name"] == table]

    def version_folders(self, table: str, publish_seq: int) -> list[str]:
        """Where the rows of a table right after one of its publishes lie."""
        [r] = [r for r in self.versions(table) if r["publish_seq"] == publish_seq]
        if r["shared"]:
            return list(r["shared"]["folders"])
        if table in RANGED:
            return list(self.range_folders(table, publish_seq).values())
        return [r["version_path"]] if r["version_path"] else []

    def read_version(self, table: str, publish_seq: int) -> DataFrame:
        """The rows of a table right after one of its publishes."""
        paths, schema = self.version_folders(table, publish_seq), SCHEMAS[table]
        if not paths:
            return self.spark.createDataFrame([], schema)
        [shared] = [r["shared"] for r in self.versions(table) if r["publish_seq"] == publish_seq]
        if not shared:
            return self.spark.read.schema(schema).parquet(*paths)
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("since", T.IntegerType())]))
        return rows.parquet(*paths).filter(F.col("since") <= shared["upto"]).drop("since")

    def remove_old_versions(self, keep: int = 2) -> list[str]:
        """Free what the latest ``keep`` versions of each star table do not need.

        Kept versions share ranges with older ones, so a range's folder goes only
        when no kept version reads it.  Folders of stopped writes are in no version
        and go too.  Landing tables, the archive and the logs stay.  Only folders
        that this object wrote are removed; those of earlier runs are left to the
        warehouse's owner.  Returns the folders removed.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        needed = set()
        for table in TABLES:
            for r in self.versions(table)[-keep:]:
                needed |= set(self.version_folders(table, r["publish_seq"]))
        removed = []
        for path in sorted(self._made):
            if path[len(f"{self.root}/tables/"):].split("/")[0] not in TABLES:
                continue
            ranges = list(self._written_ranges(path).values()) if self._exists(path) else []
            gone = [path] if not needed & {path, *ranges} else [p for p in ranges if p not in needed]
            for one in gone:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(one)
                if folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True):
                    removed.append(one)
            if path in gone:
                self._made.discard(path)
        return removed

    # ------------------------------------------------------------- error log
    @property
    def error_path(self) -> str:
        return f"{self.root}/error_log"

    def error_log(self) -> DataFrame:
        if self._exists(self.error_path):
            return self.spark.read.schema(ERROR_SCHEMA).parquet(self.error_path)
        return self.spark.createDataFrame([], ERROR_SCHEMA)

    def log_error(self, procedure_name: str, error_code: str, error_message: str) -> None:
        """Append one error row with the next log_id and the wall-clock time."""
        self.log_errors([(procedure_name, error_code, error_message)])

    def log_errors(self, entries: list[tuple[str, str, str]]) -> None:
        """Append several error rows in one write, numbered in the given order.

        Messages longer than 2000 characters are cut, as the log column is
        declared that wide.  There is one writer per warehouse.
        """
        if not entries:
            return
        if self._n_errors is None:
            self._n_errors = self.error_log().count() if self._exists(self.error_path) else 0
        n = self._n_errors
        now = dt.datetime.now()
        rows = [(n + i + 1, (name or "")[:100], (code or None) and code[:20],
                 (msg or "")[:MAX_MESSAGE], now)
                for i, (name, code, msg) in enumerate(entries)]
        (self.spark.createDataFrame(rows, ERROR_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.error_path))
        self._n_errors = n + len(rows)

    def error_report(self) -> DataFrame:
        """The whole error log, newest first (ties by log_id, newest first)."""
        return self.error_log().orderBy(F.col("logged_at").desc_nulls_first(),
                                        F.col("log_id").desc())
