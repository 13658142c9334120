"""The busiest stretch of event time per key, wherever it starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busiest_span(df: DataFrame, keys: list[str], ts: str = "ts_ms", span_ms: int = 60_000,
                 slice_ms: int = 3_600_000) -> DataFrame:
    """(keys, start_ms, readings): the ``span_ms`` that begins at one of the key's readings
    and holds most of them, the earliest on a tie.  A span ends just before ``span_ms`` later.

    Readings are counted per millisecond first, and a key's time is cut into slices that
    are counted side by side.  So however many readings a key has, a task gets at most one
    row per millisecond of a slice and its overlap with the next.  Within a slice, a span
    holds the readings before its end less those before its start, both from one running
    count."""
    counts = df.groupBy(*keys, F.col(ts).alias("start_ms")).agg(F.count("*").alias("n"))
    at = F.pmod("start_ms", F.lit(slice_ms))
    part = F.call_function("div", F.col("start_ms"), F.lit(slice_ms)) - F.when(F.col("start_ms") % slice_ms < 0, 1).otherwise(0)

    def mark(part, at, reading: int, sign: int):
        n = F.col("n") if reading else F.lit(0).cast("long")
        return F.struct(part.alias("part"), at.alias("at"), F.lit(reading).alias("reading"), n.alias("held"), F.lit(sign).alias("sign"))

    own = F.array(mark(part, at, 1, -1), mark(part, at + span_ms, 0, 1))
    # The slice before has spans that reach into this one.
    marks = F.when(at < span_ms, F.concat(own, F.array(mark(part - 1, at + slice_ms, 1, 0)))).otherwise(own)
    # The end of a span sorts before a reading at the same time, which it leaves out.
    so_far = Window.partitionBy(*keys, "part").orderBy("at", "reading").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("held").over(so_far) - F.col("held")
    spans = (counts.select(*keys, "start_ms", F.inline(marks)).withColumn("before", before).where("sign != 0")
             .groupBy(*keys, "part", "start_ms").agg(F.sum(F.col("sign") * F.col("before")).alias("readings")))
    best = F.max_by(F.struct("start_ms", "readings"), F.struct("readings", F.bitwise_not("start_ms"))).alias("best")
    return spans.groupBy(*keys).agg(best).select(*keys, "best.*")
