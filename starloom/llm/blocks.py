"""Compare all rows with all rows in blocks, skipping blocks that lie too far apart.

Rows are range-sorted and packed into blocks of bounded size.  Each block knows
the box that its rows' coordinates span, and only blocks whose boxes are near
meet, each pair of them in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def sorted_blocks(rows: DataFrame, order: list[str], rows_per_block: int,
                  pack: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray, bytes]]) -> DataFrame:
    """Range-sort ``rows`` and pack them: one row (block, low, high, data) for each block.

    ``pack`` turns a block's sorted rows into the low and high corners of their
    box and the bytes that comparisons need.  The blocks are checkpointed, as
    their bounds come from a sample.
    """
    checkpoint_root(rows.sparkSession)
    n = int(np.ceil(max(rows.count(), 1) / rows_per_block))

    def packed(batches):
        parts = [b for b in batches if len(b)]
        if parts:
            low, high, data = pack(pd.concat(parts, ignore_index=True))
            yield pd.DataFrame({"low": [low], "high": [high], "data": [data]})

    return (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .mapInPandas(packed, "low array<double>, high array<double>, data binary")
            .withColumn("block", F.spark_partition_id())
            .checkpoint())


def compare_near_blocks(blocks: DataFrame, reach: float, norm: int,
                        compare: Callable[[bytes, bytes | None], pd.DataFrame],
                        schema: str) -> DataFrame:
    """Apply ``compare`` to every block (with None) and every pair of blocks within ``reach``.

    The distance of two boxes is the sum of the gaps between them (``norm`` 1)
    or their Euclidean distance (``norm`` 2).  The boxes, a few numbers for each
    block, go to all tasks.
    """
    boxes = blocks.select("block", "low", "high").orderBy("block").toPandas()
    if not len(boxes):
        return blocks.sparkSession.createDataFrame([], schema)
    names = boxes["block"].to_numpy()
    low, high = np.stack(boxes["low"].to_list()), np.stack(boxes["high"].to_list())

    @F.pandas_udf("array<int>")
    def partners(of: pd.Series) -> pd.Series:
        def near(block):
            i = np.searchsorted(names, block)
            gap = np.maximum(0, np.maximum(low - high[i], low[i] - high))
            return names[(gap ** norm).sum(1) <= reach ** norm]
        return of.map(near)

    met = (blocks.select("block", "data", F.explode(partners("block")).alias("other"))
           .select(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                   "block", "data"))

    def both(pair: pd.DataFrame) -> pd.DataFrame:
        data = pair.sort_values("block")["data"].tolist()
        return compare(data[0], data[1] if len(data) > 1 else None)

    return met.groupBy("a", "b").applyInPandas(both, schema)
