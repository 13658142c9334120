"""Feeding finite tables to stream operators as ordered streams.

A stateful stream operator sees micro-batches in the order they arrive and
rows within a batch in no order.  To replay a table as a stream in rising
``seq`` order, it is cut into seq-range chunks.  Each chunk is published and
read to its end as one micro-batch before the next is published.  Several
feeds that share one seq domain (orders and rules; lines and patterns) are
cut at the same boundaries, so a micro-batch covers the same seq range of
each and a rule is never seen after an order it precedes.

A chunk is as many files as staging had tasks for it, so all executors write
and read it.  Staging writes every feed once; publishing moves the finished
files into the folder that the stream watches, without writing them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

from eventide.operators.scan import bucket_width

CHUNK = "_chunk"


def stage(feeds: dict[str, DataFrame], folder: str, order: str = "seq",
          id_cols: dict[str, list[str]] | None = None, batches: int = 4,
          max_rows_per_chunk: int = 1_000_000, dedup: bool = True) -> list[int]:
    """Deduplicate each feed (unless ``dedup`` is off, for streams that drop
    copies themselves), cut all of them at common ``order`` chunk boundaries
    and write them under ``folder/_staging/<name>``.  Returns the chunk ids
    in order.

    The feeds are cut into about ``batches`` chunks, each of at most about
    ``max_rows_per_chunk`` rows.  One exchange by ``order`` ranges brings copies
    together and gives each chunk few, evenly filled files.
    """
    frames = list(feeds.values())
    spark = frames[0].sparkSession
    orders = frames[0].select(F.col(order).cast("long").alias("_o"))
    for df in frames[1:]:
        orders = orders.unionByName(df.select(F.col(order).cast("long").alias("_o")))
    total = orders.count()
    rows_per_chunk = max(1, min(max_rows_per_chunk, -(-total // batches)))
    width = orders.select(bucket_width(orders, F.col("_o"), rows_per_chunk).alias("w")).first()["w"]
    chunks = set()
    for name, df in feeds.items():
        ids = (id_cols or {}).get(name, [order])
        ranged = df.repartitionByRange(order)
        rows = ranged.dropDuplicates(ids) if dedup else ranged
        staged = rows.withColumn(CHUNK, F.call_function("div", F.col(order), F.lit(width)))
        staged.write.partitionBy(CHUNK).parquet(f"{folder}/_staging/{name}")
        chunks |= {r[0] for r in spark.read.parquet(f"{folder}/_staging/{name}")
                   .select(CHUNK).distinct().collect()}
    return sorted(chunks)


def publish(spark: SparkSession, folder: str, names: list[str], chunk: int) -> None:
    """Move one staged chunk of each feed to ``folder/<name>/c<chunk>/``, where
    its stream looks for new files.  A feed without rows in it stays as it is."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    for name in names:
        staged, target = path(f"{folder}/_staging/{name}/{CHUNK}={chunk}"), path(f"{folder}/{name}/c{chunk:012d}")
        files = staged.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(staged):
            files.mkdirs(target.getParent())
            if not files.rename(staged, target):
                raise OSError(f"could not publish {staged}")


def replay_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Stream over the published chunks of one feed."""
    return spark.readStream.schema(schema).parquet(f"{folder}/{name}/*/*.parquet")


def replay(spark: SparkSession, folder: str, names: list[str], chunks: list[int],
           query: Callable[[], DataStreamWriter]) -> None:
    """Publish the given chunks in order and run ``query`` over each.

    ``query`` builds the streaming query anew each time; its checkpoint carries
    state and read positions from chunk to chunk, as it does after a restart."""
    for chunk in chunks:
        publish(spark, folder, names, chunk)
        run_available(query())


def run_available(query_builder, timeout_s: float | None = None) -> None:
    """Start a query with ``trigger(availableNow=True)`` and wait until it
    has processed everything available, however long that takes, then stop.
    ``timeout_s`` sets a limit, for tests."""
    query = query_builder.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError("streaming query did not finish in time")
        if query.exception():
            raise query.exception()
    finally:
        query.stop()
