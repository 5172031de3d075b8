"""Ways to handle tables of large rows: small batches for Python workers, and joins that spare a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import written

#: Values that every task may hold of a broadcast table: some tens of MB.
MOST_VALUES = 1_000_000

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to the session's Python workers in batches of at most ``size`` bytes.

    An executor and its workers hold several copies of each batch, which Spark lets
    grow to 64 MB.  A smaller limit that the session has already stays.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > size:
        spark.conf.set(BATCH_BYTES, str(size))


def join_measured(rows: DataFrame, table: DataFrame, on: list[str] | Column, how: str = "left",
                  values: Column | None = None, most_values: int = MOST_VALUES) -> DataFrame:
    """Join ``rows`` with ``table``, whose size is measured first.

    ``values`` counts what a row of ``table`` holds (1 by default).  Up to
    ``most_values`` in all, the table is broadcast; beyond that, both sides are
    shuffled, and a key that many ``rows`` share is split.  The result is the same.
    """
    table = written(table, "measured")
    total = table.agg(F.sum(F.lit(1) if values is None else values)).first()[0] or 0
    return rows.join(F.broadcast(table) if total <= most_values else table, on, how)
