"""Streaming operators: each takes a streaming DataFrame and returns one.

Per-key operators use ``transformWithStateInPandas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ensure_rocksdb_state
from eventide.streaming.processors import ExpiringSumProcessor

EXPIRING_SCHEMA = "seq long, key long, value long, total long, restarted boolean"


def _stateful(df: DataFrame) -> DataFrame:
    ensure_rocksdb_state(df.sparkSession)
    return df


def expiring_sum(measurements: DataFrame, ttl_ms: int = 5000) -> DataFrame:
    """Needs ``spark.sql.streaming.noDataMicroBatches.enabled=false`` with an
    ``availableNow`` trigger, or processing-time queries keep running empty
    batches."""
    rows = measurements.filter(F.col("value").isNotNull()).select("seq", "key", "value")
    return _stateful(rows).groupBy("key").transformWithStateInPandas(
        ExpiringSumProcessor(ttl_ms), EXPIRING_SCHEMA, "Append", "ProcessingTime")


def ingestion_time(lines: DataFrame) -> DataFrame:
    """Each line with the time at which its micro-batch took it in.  Spark fixes
    that time in the checkpoint before the batch runs, so a batch that is
    repeated after a failure keeps its stamps.  The first copy of a line counts."""
    return lines.dropDuplicates(["seq"]).select("seq", "line", F.current_timestamp().alias("ingest_time"))
