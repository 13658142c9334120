"""Tables read as streams of consecutive ranges of their order column.

The offsets of the stream are values of the order column (``seq``, or a time in
microseconds).  A micro-batch is the next range, and its rows are read straight from
the tables, where the range reaches the scan as a filter.  So nothing is copied
first, tables that share one order advance together, and copies of a row, which
share its order value, meet in one batch.  A batch has as many rows as keep the whole
cluster busy.  The checkpoint holds the position, from which a restarted query goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from eventide.operators.scan import bucket_width

#: Rows of a micro-batch for each core of the cluster.
ROWS_PER_CORE = 1 << 18


class OrderRanges(DataSource):
    """Rows (first, last), one a micro-batch: ranges of ``width`` from ``first`` to ``last``."""

    @classmethod
    def name(cls) -> str:
        return "order_ranges"

    def schema(self) -> str:
        return "first long, last long"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _RangeReader(*(int(self.options[k]) for k in ("from", "to", "width")))


class _RangeReader(SimpleDataSourceStreamReader):
    def __init__(self, first: int, last: int, width: int):
        self.first, self.last, self.width = first, last, width

    def initialOffset(self) -> dict:
        return {"next": self.first}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        if start["next"] > self.last:
            return iter([]), start
        end = {"next": min(start["next"] + self.width, self.last + 1)}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(start["next"], end["next"] - 1)])


def _number(df: DataFrame, order: str) -> Column:
    return F.unix_micros(order) if df.schema[order].dataType.typeName() == "timestamp" else F.col(order).cast("long")


def _between(df: DataFrame, order: str, first: int, last: int) -> DataFrame:
    """The rows of a range, by a condition that the scan of a table can use."""
    if df.schema[order].dataType.typeName() == "timestamp":
        return df.where(F.col(order).between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    return df.where(F.col(order).between(first, last))


def run_in_ranges(spark: SparkSession, feeds: dict[str, DataFrame], checkpoint: str,
                  handle: Callable[..., None], order: str = "seq",
                  rows_per_batch: int | None = None, batches: int = 2, timed: bool = False) -> None:
    """Pass ``feeds`` to ``handle`` range by range, with the id of the micro-batch, until
    all rows there were at the start have been read.

    A batch has about ``rows_per_batch`` rows (by default ``ROWS_PER_CORE`` for each core),
    and there are at least about ``batches``.  With the ``checkpoint`` of a query that was
    stopped, the first batch is the one after its last finished batch; an unfinished
    batch is handled again, with the same id and the same rows.

    With ``timed``, ``handle`` is also given the time at which the batch began, in
    microseconds.  Spark keeps it in the checkpoint, so a batch that is handled again has
    the same time."""
    orders = None
    for df in feeds.values():
        own = df.select(_number(df, order).alias("o"))
        orders = own if orders is None else orders.unionByName(own)
    found = orders.agg(F.min("o").alias("first"), F.max("o").alias("last"), F.count("o").alias("n")).first()
    if not found["n"]:
        return
    rows = min(rows_per_batch or ROWS_PER_CORE * spark.sparkContext.defaultParallelism, -(-found["n"] // batches))
    width = orders.select(bucket_width(orders, F.col("o"), rows).alias("w")).first()["w"]

    def batch(ranges: DataFrame, batch_id: int) -> None:
        for first, last, now in ranges.collect():
            handle({name: _between(df, order, first, last) for name, df in feeds.items()}, batch_id, *[now] * timed)

    spark.dataSource.register(OrderRanges)
    query = (spark.readStream.format(OrderRanges.name()).options(**{"from": found["first"], "to": found["last"], "width": width}).load()
             .withColumn("now", F.unix_micros(F.current_timestamp())).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
