"""Connected components of links, in a number of steps that grows with the logarithm of a chain.

Each step rewires the links so that a node's neighbours hang on the smallest
node next to it, first for its larger neighbours, then for its smaller ones
(the large-star and small-star of Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014).  Components keep together, paths shrink, and once
nothing changes every node hangs on its component's smallest node.  There are
never more links than at the start, and only minima are computed for a node, so
a node with a third of all links stays cheap; they are written, so that Spark
splits the join at such a node.  Each step is checkpointed to the shared folder;
a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root, written


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node.

    Null ends are ignored, and so are links of a node with itself unless it has
    no other: it then forms its own component.
    """
    checkpoint_root(links.sparkSession)
    ends = [F.col(f"`{a}`"), F.col(f"`{b}`")]
    # Links run from the larger node u to the smaller node v.
    edges = (links.filter(ends[0].isNotNull() & ends[1].isNotNull())
             .select(F.greatest(*ends).alias("u"), F.least(*ends).alias("v"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        smallest = written(both.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("m")), "smallest")
        large = (both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), "m")
                 .union(edges.filter("u = v")).toDF("u", "v").distinct())
        smallest = written(large.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        edges = (large.join(smallest, "u")
                 .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m")))
                         .alias("e")).select("e.*").toDF("u", "v")
                 .distinct().checkpoint())
        # Unchanged links have the same count and the same sums of hashes.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """(node, component) for nodes linked through shared keys; component is the smallest node.

    ``edges`` holds one row per (node, key); null nodes or keys never link.  A
    key links each of its nodes with its smallest one, so a key that a third of
    all nodes share costs one link for each of them.
    """
    known = (edges.select(F.col(node).alias("n"), F.col(key).alias("k"))
             .filter(F.col("n").isNotNull() & F.col("k").isNotNull()))
    first = written(known.groupBy("k").agg(F.min("n").alias("first")), "first-nodes")
    return link_components(known.join(first, "k"), "n", "first").toDF(node, "component")
