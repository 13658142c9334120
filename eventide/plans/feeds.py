"""Audits across all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.audit import delivery_stats
from eventide.sources.tables import DELIVERY_KEYS, read_table

FEEDS = ["order_feed", "rule_feed", "text_lines", "pattern_feed", "timed_lines",
         "measurements", "message_log"]


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct deliveries and redelivered copies in each feed."""
    parts = [delivery_stats(read_table(spark, tables_dir, name).select(*DELIVERY_KEYS[name]),
                            name, DELIVERY_KEYS[name]) for name in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
