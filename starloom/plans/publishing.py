"""Writing a merged star to its warehouse in one all-or-nothing step."""

from __future__ import annotations

import logging

from starloom import model as M
from starloom.plans.history import StarHistory
from starloom.tables import Publish, Warehouse

log = logging.getLogger("starloom.publishing")


def publish_star(history: StarHistory, wh: Warehouse, step: str, batch_id: int | None = None) -> None:
    """Replace the three dimensions and the fact together, and report dropped sales per batch.

    The last key issued of a table never falls, so a key is not issued again even
    after its row is gone.
    """
    history.write_lookups()
    dropped = {r["batch_id"]: r["count"] for r in history.dropped().groupBy("batch_id").count().collect()}
    for batch, n in sorted(dropped.items()):
        log.warning("%s: %d sales of batch %s dropped", step, n, batch)
    changes = []
    for table, rows in [*((t, history.dimension(t)) for t in M.DIMENSIONS),
                        (M.SALES_FACT, history.fact())]:
        stats = {"dropped": sum(dropped.values())} if table is M.SALES_FACT else {}
        changes.append(Publish(table.name, rows, wh.last_key(table.name), stats))
    wh.publish(changes, batch_id, step)
