"""Explicit schemas and readers for the raw feeds.

Every feed is read with a fixed schema, never an inferred one, so that a
stream and a batch read of the same folder agree and a malformed file fails
loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

LINE_FEED = StructType([
    StructField("seq", LongType()),
    StructField("line", StringType()),
])

PATTERN_FEED = StructType([
    StructField("seq", LongType()),
    StructField("rule", StringType()),
])

MEASUREMENTS = StructType([
    StructField("seq", LongType()),
    StructField("key", LongType()),
    StructField("value", LongType()),
    StructField("clock", TimestampType()),
])

# The column layout a Kafka source produces.
MESSAGE_LOG = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

SCHEMAS = {
    "order_feed": LINE_FEED,
    "rule_feed": LINE_FEED,
    "text_lines": LINE_FEED,
    "timed_lines": LINE_FEED,
    "pattern_feed": PATTERN_FEED,
    "measurements": MEASUREMENTS,
    "message_log": MESSAGE_LOG,
}

# How one delivery is identified in each feed; rows sharing these columns
# are copies of one delivery.
DELIVERY_KEYS = {
    "order_feed": ["seq"],
    "rule_feed": ["seq"],
    "text_lines": ["seq"],
    "timed_lines": ["seq"],
    "pattern_feed": ["seq"],
    "measurements": ["seq"],
    "message_log": ["topic", "partition", "offset"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one feed with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
