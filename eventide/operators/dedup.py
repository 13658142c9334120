"""Redelivered copies.

A feed may deliver a row twice; the copies are equal in every column.  One
delivery is identified by ``seq`` (or by topic, partition and offset for a
message log).  Deduplication is a shuffle on those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_deliveries(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per delivery."""
    return df.dropDuplicates(id_cols or ["seq"])
