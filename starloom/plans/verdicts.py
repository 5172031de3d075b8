"""Verdicts on delivered files, kept for as long as the files stay as they are.

Delivered files pile up, and each run would judge them all again.  Instead, each
file's verdict is stored with a stamp of what it rests on: the path, size and time of
every part of the stored tables that holds the file's lines.  For sales, the parts
behind the batch's customer and product files count too.  A new delivery is then the
only one to be judged, and a part that is replaced has its files judged again.

Stamps and verdicts are file metadata, a few small rows for each delivered file.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import functions as F

from starloom import model as M
from starloom.session import checkpoint_root
from starloom.sources.feeds import FeedStore

if TYPE_CHECKING:
    from starloom.plans.bronze import Bronze

# Raise this with every change of what makes a line or file valid: saved verdicts then lapse.
RULES_VERSION = 3
PARTS = "part string, file_id bigint"
VERDICTS = "file_id bigint, stamp string, n_lines bigint, error_code string"


class SavedRows:
    """A small table in the shared folder that rows are only ever added to."""

    def __init__(self, spark, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self) -> list:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return []
        return self.spark.read.schema(self.schema).parquet(self.path).collect()

    def add(self, rows: list[tuple]) -> None:
        if rows:
            self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)


def parts_of_files(store: FeedStore, specs: Sequence[M.FeedSpec], root: str) -> dict[int, list[str]]:
    """The parts of the stored tables that hold each delivered file's lines.

    Parts are named by path, size and time.  Which files they hold is read once
    for each, from the file ids alone, and saved.
    """
    saved, known = SavedRows(store.spark, f"{root}/parts", PARTS), None
    found, new = defaultdict(set), []
    for spec in specs:
        parts = store.parts(spec)
        if len(parts) == 1:                     # then it holds all files of the feed
            [part] = parts.values()
            for r in store.feed_files.filter(F.col("feed") == spec.feed).select("file_id").collect():
                found[r["file_id"]].add(part)
            continue
        if known is None:
            known = defaultdict(list)
            for r in saved.read():
                known[r["part"]].append(r["file_id"])
        unread = {path: part for path, part in parts.items() if part not in known}
        if unread:
            by_name = {path.rsplit("/", 1)[1]: part for path, part in unread.items()}
            rows = (store.spark.read.schema("file_id bigint").parquet(*unread)
                    .select("file_id", F.col("_metadata.file_name").alias("name")).distinct().collect())
            held = [(by_name[r["name"]], r["file_id"]) for r in rows]
            held += [(part, None) for part in set(by_name.values()) - {part for part, _ in held}]
            for part, file_id in held:
                known[part].append(file_id)
            new += held
        for part in parts.values():
            for file_id in known[part]:
                found[file_id].add(part)
    saved.add(new)
    return {file_id: sorted(parts) for file_id, parts in found.items()}


def judge_files(bronze: Bronze, specs: Sequence[M.FeedSpec]) -> dict[int, tuple[int, str | None]]:
    """(stored lines, error code) of each delivered file of these feeds.

    Validates the files without a saved verdict, and reads no lines but theirs and,
    for sales, those of the same batches' customers and products.
    """
    store = bronze.store
    if store.overrides:                 # frames, such as a stream's, have no parts to go by
        return {r["file_id"]: (r["n_lines"], r["error_code"])
                for r in bronze.compute_file_verdicts(specs).collect()}
    root = f"{checkpoint_root(bronze.spark)}/validated-deliveries/rules-{RULES_VERSION}"
    parents = [M.CUSTOMER, M.PRODUCT] if M.SALES in specs else []
    needed = [s for s in M.FEEDS if s in specs or s in parents]
    parts = parts_of_files(store, needed, root)
    of_batch = defaultdict(list)
    for r in bronze.file_rows:
        of_batch[r["batch_id"]].append(r)
    stamps = {}
    for r in bronze.file_rows:
        if r["feed"] in [s.feed for s in specs]:
            rests_on = [r] + [x for x in of_batch[r["batch_id"]] if r["feed"] == M.SALES.feed
                              and x["feed"] in (M.CUSTOMER.feed, M.PRODUCT.feed)]
            text = repr([(x["file_id"], x["batch_id"], x["feed"], parts.get(x["file_id"], []))
                         for x in sorted(rests_on, key=lambda x: x["file_id"])])
            stamps[r["file_id"]] = hashlib.sha256(text.encode()).hexdigest()[:32]
    saved = SavedRows(bronze.spark, f"{root}/verdicts", VERDICTS)
    found = {r["file_id"]: (r["n_lines"], r["error_code"]) for r in saved.read()
             if stamps.get(r["file_id"]) == r["stamp"]}
    pending = [r for r in bronze.file_rows if r["file_id"] in stamps and r["file_id"] not in found]
    if pending:
        feeds = [s for s in specs if s.feed in {r["feed"] for r in pending}]
        ids = {r["file_id"] for r in pending}
        judged = [r for r in only_files(bronze, pending).compute_file_verdicts(feeds).collect()
                  if r["file_id"] in ids]
        saved.add([(r["file_id"], stamps[r["file_id"]], r["n_lines"], r["error_code"]) for r in judged])
        found |= {r["file_id"]: (r["n_lines"], r["error_code"]) for r in judged}
    return found


def only_files(bronze: Bronze, files: list[dict]) -> Bronze:
    """The same deliveries, limited to some files and, for sales among them, the files they refer to."""
    store = bronze.store
    ids = {r["file_id"] for r in files}
    batches = {r["batch_id"] for r in files if r["feed"] == M.SALES.feed}
    with_parents = ids | {r["file_id"] for r in bronze.file_rows if r["batch_id"] in batches
                          and r["feed"] in (M.CUSTOMER.feed, M.PRODUCT.feed)}
    if len(with_parents) == len(bronze.file_rows):
        return bronze
    # Parents that are not judged themselves still need their batch.
    overrides = {"feed_files": store.feed_files.filter(F.col("file_id").isin(list(with_parents)))}
    for spec in M.FEEDS:
        own = [r["file_id"] for r in bronze.file_rows if r["feed"] == spec.feed and r["file_id"] in with_parents]
        if own:                             # tables without any of these files are not read
            overrides[spec.table] = store.lines(spec).filter(F.col("file_id").isin(own))
    return type(bronze)(FeedStore(bronze.spark, store.root, overrides=overrides))
