"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart.  Vectors are
sorted by the cells of a grid of that width, laid over the directions in which
they vary most, and the sorted sequence is joined with itself: an interval pair
whose boxes lie further apart is skipped, a larger one is halved, and small
ones are compared exactly.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.blocks import compare_near_blocks, sorted_blocks
from starloom.llm.disjoint_sets import DisjointSets
from starloom.operators.components import link_components

LEAF = 512
SLACK = 1e-9                 # rounding of distances; never skips a pair at the threshold


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of length one in double precision, padded with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)     # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column, label: Column) -> Column:
    """Has a label and only finite components, not all of them zero."""
    inf = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_directions(vectors: DataFrame, width: int, count: int = 6,
                         sample: int = 5_000) -> np.ndarray:
    """The leading principal directions of at most ``sample`` vectors.

    They only decide how well the order groups near vectors, not which are
    linked, so a sample will do.
    """
    rows = vectors.orderBy(F.xxhash64("vector")).limit(sample).select("vector").toPandas()["vector"]
    if not len(rows):
        return np.zeros((width, count))
    unit = unit_rows(rows, width)
    return np.linalg.eigh(np.cov(unit.T, bias=True).reshape(width, width))[1][:, ::-1][:, :count]


def join_intervals(unit: np.ndarray, grid: np.ndarray, a: tuple[int, int], b: tuple[int, int],
                   threshold: float, reach: float, found) -> None:
    """Call ``found(i, j)`` with the near pairs between the intervals ``a`` and ``b``."""
    x, y = grid[a[0]:a[1]], grid[b[0]:b[1]]
    gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
    if (gap ** 2).sum() > reach ** 2:
        return
    longer = max(a, b, key=lambda s: s[1] - s[0])
    if longer[1] - longer[0] <= LEAF:
        i, j = np.nonzero(unit[a[0]:a[1]] @ unit[b[0]:b[1]].T >= threshold)
        found(i + a[0], j + b[0])
        return
    halves = lambda s: ((s[0], (s[0] + s[1]) // 2), ((s[0] + s[1]) // 2, s[1]))
    if a == b:
        (one, other) = halves(a)
        parts = [(one, one), (one, other), (other, other)]
    else:
        parts = [(h, b) for h in halves(a)] if longer is a else [(a, h) for h in halves(b)]
    for p, q in parts:
        join_intervals(unit, grid, p, q, threshold, reach, found)


def near_vector_groups(vectors: DataFrame, threshold: float, vec_id: str = "vec_id",
                       vector: str = "embedding", label: str = "label",
                       rows_per_block: int = 8192) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows are linked when their labels are equal, their vectors equally long and
    the cosine at least ``threshold``.  Rows without a label, and null or zero
    vectors or ones with null or non-finite components, link with nothing.
    Equal vectors are compared once and counted each.  ``component_id`` is the
    smallest id reachable by links; only that row is kept.
    """
    v, of = F.col(f"`{vector}`"), F.col(f"`{label}`")
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), v.alias("vector"),
                          of.alias("label"), usable(v, of).alias("usable"))
    distinct = (rows.filter("usable").groupBy("label", "vector")
                .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .filter("first_id is not null").checkpoint())
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    directions = principal_directions(distinct, width)
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    cells = [f"cell{k}" for k in range(directions.shape[1])]

    @F.pandas_udf(", ".join(f"{c} int" for c in cells))
    def grid_cells(of: pd.Series) -> pd.DataFrame:
        at = np.floor(unit_rows(of, width) @ directions / reach)
        return pd.DataFrame(at.astype(np.int32), columns=cells)

    def pack(block: pd.DataFrame):
        unit = unit_rows(block["vector"], width)
        kind = block["kind"].to_numpy(np.int64)
        # Kinds are hashes: different ones lie further apart than any reach.
        grid = np.column_stack([kind.astype(float), unit @ directions])
        data = (kind, block["first_id"].to_numpy(), block["copies"].to_numpy(), unit, grid)
        return grid.min(0), grid.max(0), pickle.dumps(data)

    def compare(one: bytes, other: bytes | None) -> pd.DataFrame:
        parts = [pickle.loads(x) for x in (one, other) if x is not None]
        kind, ids, copies, unit, grid = (np.concatenate(x) for x in zip(*parts))
        sets, links = DisjointSets(len(ids)), np.zeros(len(ids), np.int64)
        n = len(parts[0][0])
        first, second = (0, n), (0, n) if other is None else (n, len(ids))

        def found(i, j):
            near = (kind[i] == kind[j]) & (i < j)
            i, j = i[near], j[near]
            links[:] += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            links[:] += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            sets.link(i, j)

        join_intervals(unit, grid, first, second, threshold, reach, found)
        return pd.DataFrame({"id": ids, "other": ids[sets.find(np.arange(len(ids)))],
                             "links": links})[links > 0]

    kind = F.xxhash64("label", F.size("vector"))
    blocks = sorted_blocks(distinct.withColumn("kind", kind)
                           .select("*", grid_cells("vector").alias("at")).select("*", "at.*"),
                           ["kind", *cells, "first_id"], rows_per_block, pack)
    links = compare_near_blocks(blocks, reach, 2, compare, "id long, other long, links long")
    links = links.checkpoint()
    counted = links.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = link_components(links, "id", "other").toDF("first_id", "component_id")
    classes = (distinct.join(counted, "first_id", "left").join(groups, "first_id", "left")
               .select("label", "vector", F.coalesce("component_id", "first_id").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    done = rows.filter("usable").join(classes, ["label", "vector"], "left")
    alone = rows.filter("not usable").select("*", F.col("vec_id").alias("component_id"),
                                             F.lit(0).cast("long").alias("n_links"))
    return (done.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id")
            .union(alone.select("vec_id", "n_links", "component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of equal label whose cosine is at least 0.93."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.93)
