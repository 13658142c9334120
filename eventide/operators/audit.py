"""Audits of raw feeds: redelivery, offset gaps, undecodable messages and
quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import is_well_formed_utf8


def delivery_stats(df: DataFrame, table: str, id_cols: list[str]) -> DataFrame:
    """One row: ``table``, ``row_count``, ``deliveries``, ``copies`` and
    ``max_copies``.  Copies are counted per delivery first (a combining
    aggregate), then summed."""
    per = df.groupBy(*id_cols).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("deliveries"),
                   F.max("_n").alias("max_copies")).select(
        F.lit(table).alias("table"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.col("deliveries").cast("long"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("deliveries")).cast("long").alias("copies"),
        F.coalesce(F.col("max_copies"), F.lit(0)).cast("long").alias("max_copies"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, distinct offsets and how many
    offsets inside the range are missing."""
    distinct = messages.select("topic", "partition", "offset").dropDuplicates()
    return (distinct.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("messages"))
            .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")))


def decode_failures(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot be used as text: ``problem`` is 'null',
    'empty' or 'invalid_utf8'."""
    problem = (F.when(F.col("value").isNull(), F.lit("null"))
               .when(F.length(F.col("value")) == 0, F.lit("empty"))
               .when(~is_well_formed_utf8(F.col("value")), F.lit("invalid_utf8")))
    return (messages.select("topic", "partition", "offset", problem.alias("problem"))
            .filter(F.col("problem").isNotNull())
            .dropDuplicates(["topic", "partition", "offset"]))
