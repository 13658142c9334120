"""The message topic: reading it as a stream, and tables merged from it.

``read_topic`` subscribes to a Kafka topic when a broker is given (the
Kafka connector must be on the classpath), and otherwise reads a folder of
parquet files with the same columns, which is how a topic is replayed or
archived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import MESSAGE_LOG


def read_topic(spark: SparkSession, *, servers: str | None = None, topic: str | None = None,
               path: str | None = None, max_files_per_trigger: int | None = None,
               starting_offsets: str = "earliest") -> DataFrame:
    """Stream of messages with the broker columns (key, value, topic,
    partition, offset, timestamp, timestampType)."""
    if servers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic)
                .option("startingOffsets", starting_offsets)
                .load())
    reader = spark.readStream.schema(MESSAGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _day_text(day) -> str:
    return day.isoformat() if isinstance(day, (dt.date, dt.datetime)) else str(day)


def merge_word_totals_day(spark: SparkSession, day_counts: DataFrame, day, work: str) -> bool:
    """Merge one day's ``(word, count)`` into the totals table under
    ``work``.  Returns False, changing nothing, if that day was merged
    before.

    Each merge writes a new version of the totals table (a full outer join
    of the previous version with the day) and then records the day in the
    applied-batch log; readers take the newest version that the log names.
    A merge that fails before its log entry leaves an orphan version that
    nobody reads, and is simply run again.
    """
    log_path = f"{work}/applied"
    applied = _applied(spark, log_path)
    key = _day_text(day)
    if key in {r["day"] for r in applied}:
        return False
    version = len(applied) + 1
    previous = _totals_version(spark, work, applied)
    day_rows = day_counts.select("word", F.col("count").alias("_n"),
                                 F.lit(day).cast("date").alias("_day"))
    if previous is None:
        merged = day_rows.select("word", F.col("_n").alias("count"),
                                 F.col("_day").alias("first_day"), F.col("_day").alias("last_day"))
    else:
        j = previous.join(day_rows, "word", "full_outer")
        merged = j.select(
            "word",
            (F.coalesce("count", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("count"),
            F.least("first_day", "_day").alias("first_day"),
            F.greatest("last_day", "_day").alias("last_day"))
    merged.write.parquet(f"{work}/totals/v{version:06d}")
    spark.createDataFrame([(key, version)], "day string, version int") \
        .write.mode("append").parquet(log_path)
    return True


def _applied(spark: SparkSession, log_path: str) -> list:
    try:
        return spark.read.schema("day string, version int").parquet(log_path).collect()
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def _totals_version(spark: SparkSession, work: str, applied: list) -> DataFrame | None:
    if not applied:
        return None
    latest = max(r["version"] for r in applied)
    return spark.read.parquet(f"{work}/totals/v{latest:06d}")


def read_word_totals(spark: SparkSession, work: str) -> DataFrame:
    """The current word totals table under ``work``."""
    return _totals_version(spark, work, _applied(spark, f"{work}/applied"))
