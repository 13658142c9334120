"""Stateful processors for ``groupBy(...).transformWithStateInPandas``.

A processor receives one key's rows of a micro-batch, in several pandas
chunks and in no order.  Each processor here gathers them, sorts them by
``seq`` and applies them one by one against the key's state, so that a
stream delivered in rising ``seq`` order gives exactly the batch result,
whatever the micro-batch sizes.  The rows gathered are one key's rows of one
micro-batch, bounded by the trigger size.

Sources deliver some rows twice.  The state holds the last ``seq`` applied;
rows at or below it, and copies within a batch, are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


def _ordered(rows: Iterator[pd.DataFrame], by: list[str], after: int | None = None) -> pd.DataFrame:
    """The rows in the order of ``by``, each delivery once; with ``after``,
    only those whose first ``by`` column is greater."""
    frames = [r for r in rows if len(r)]
    if not frames:
        return pd.DataFrame()
    data = pd.concat(frames, ignore_index=True).drop_duplicates(by)
    if after is not None:
        data = data[data[by[0]] > after]
    return data.sort_values(by, kind="mergesort")


def _last_seq(data: pd.DataFrame) -> int:
    return int(data["seq"].iloc[-1])


class ExpiringSumProcessor(StatefulProcessor):
    """Running sum per key whose state expires ``ttl_ms`` of processing time
    after its last write; every row writes and so renews it."""

    def __init__(self, ttl_ms: int = 5000):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total long", ttlDurationMs=self.ttl_ms)
        self.last = handle.getValueState("last", "seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        data = _ordered(rows, ["seq"], self.last.get()[0] if self.last.exists() else None)
        if data.empty:
            return
        self.last.update((_last_seq(data),))
        total = self.total.get()[0] if self.total.exists() else None
        out = []
        for seq, value in zip(data["seq"].tolist(), data["value"].tolist()):
            restarted = total is None
            total = value if restarted else total + value
            out.append((seq, key[0], value, total, restarted))
        self.total.update((total,))
        yield pd.DataFrame(out, columns=["seq", "key", "value", "total", "restarted"])
