"""Event time, watermarks, tumbling windows and late data, in batch.

The watermark is global: after a row it is ``max(0, newest event time
seen) - delay`` and never falls.  A row is judged against the watermark of
the rows before it.  A window ``[start, start + size)`` closes once the
watermark reaches ``end - 1``; a row whose window has closed is dropped,
while a row merely behind the watermark is kept while its window is open.

The newest time seen before each row is a keyless prefix maximum, computed
with the bucketed scan: a per-bucket maximum over a table of at most a few
rows per bucket, then a maximum within each bucket.  No step gathers the
whole feed into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import utc_millis_text
from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, ScanSpec, prefix_scan

ON_TIME, BEHIND, DROPPED = "on_time", "behind", "dropped"


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window holding ``ts_ms`` (floor division,
    also for negative times)."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def newest_time_before(df: DataFrame, ts: str = "ts_ms", order: str = "seq",
                       out: str = "prev_max_ms",
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       dedup: list[str] | None = None) -> DataFrame:
    """Add the greatest ``ts`` among rows with a smaller ``order`` (null for
    the first row), over all keys.  ``dedup`` drops copies of a delivery in
    the scan's own exchange."""
    return prefix_scan(df, [], [order], [ScanSpec(out, "max", ts, inclusive=False)],
                       rows_per_bucket=rows_per_bucket, dedup=dedup)


def assign_event_time(df: DataFrame, ts: str = "ts_ms", delay_ms: int = 10_000,
                      order: str = "seq",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      dedup: list[str] | None = None) -> DataFrame:
    """Add ``event_time`` (a timestamp) and ``watermark_ms``, the watermark
    after this row: ``max(0, newest time up to this row) - delay``."""
    scanned = prefix_scan(df, [], [order], [ScanSpec("_max_incl", "max", ts)],
                          rows_per_bucket=rows_per_bucket, dedup=dedup)
    return (scanned
            .withColumn("event_time", F.timestamp_millis(F.col(ts)))
            .withColumn("watermark_ms", F.greatest(F.col("_max_incl"), F.lit(0)) - F.lit(delay_ms))
            .drop("_max_incl"))


def assign_ingestion_time(df: DataFrame, clock: str | None = None,
                          out: str = "ingest_time") -> DataFrame:
    """Stamp each row with the processing time at which the job took it in,
    whatever the row contains.  On a stream every row of one micro-batch
    gets that batch's time; a batch job is one ingestion.  ``clock`` names
    a column to use instead (a fixed clock, for replays and tests)."""
    stamp = F.col(clock) if clock else F.current_timestamp()
    return df.withColumn(out, stamp)


def lateness_audit(df: DataFrame, ts: str = "ts_ms", order: str = "seq",
                   delay_ms: int = 10_000, size_ms: int = 5_000,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   dedup: list[str] | None = None) -> DataFrame:
    """Add ``watermark_ms`` (from earlier rows), ``lateness_ms`` and
    ``status``: 'dropped' when the row's window had closed, 'behind' when
    the row is at or behind the watermark but its window is open, else
    'on_time'."""
    scanned = newest_time_before(df, ts, order, "_prev_max", rows_per_bucket, dedup)
    seen = F.greatest(F.coalesce(F.col("_prev_max"), F.lit(0)), F.lit(0))
    wm = seen - F.lit(delay_ms)
    end = window_start(F.col(ts), size_ms) + F.lit(size_ms)
    status = (F.when(end - F.lit(1) <= F.col("watermark_ms"), F.lit(DROPPED))
              .when(F.col(ts) <= F.col("watermark_ms"), F.lit(BEHIND))
              .otherwise(F.lit(ON_TIME)))
    lateness = F.when(F.col("_prev_max").isNull(), F.lit(0)).otherwise(
        F.greatest(F.col("_prev_max") - F.col(ts), F.lit(0)))
    return (scanned.withColumn("watermark_ms", wm)
            .withColumn("lateness_ms", lateness.cast("long"))
            .withColumn("status", status)
            .drop("_prev_max"))


def late_event_drop(df: DataFrame, ts: str = "ts_ms", order: str = "seq",
                    delay_ms: int = 10_000, size_ms: int = 5_000,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    dedup: list[str] | None = None) -> DataFrame:
    """Keep the rows whose window was still open when they arrived."""
    audited = lateness_audit(df, ts, order, delay_ms, size_ms, rows_per_bucket, dedup)
    return audited.filter(F.col("status") != DROPPED).drop("watermark_ms", "lateness_ms", "status")


def late_drop_blame(df: DataFrame, key: str = "key", ts: str = "ts_ms", order: str = "seq",
                    delay_ms: int = 10_000, size_ms: int = 5_000,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    dedup: list[str] | None = None) -> DataFrame:
    """Keys whose readings alone closed windows on other keys: ``key``, ``dropped`` (rows
    of other keys that would have been kept without this key), ``keys_hit``, ``first_seq``
    and ``last_seq``.

    Only the key with the newest time can be to blame, so each row needs the newest time
    before it, its key, and the newest time of all other keys.  The latter is a running
    maximum too: a row of another key adds its own time, or, if it takes the lead, the
    time that it overtakes."""
    led = prefix_scan(df.withColumn("_reading", F.struct(F.col(ts).alias("ts"), F.col(key).alias("key"))), [], [order],
                      [ScanSpec("_lead", "max", "_reading", inclusive=False)],
                      rows_per_bucket=rows_per_bucket, dedup=dedup, keep_bucket=True)
    other = F.col("_lead.key") != F.col(key)
    both = prefix_scan(led.withColumn("_behind", F.when(other, F.least(F.col(ts), F.col("_lead.ts")))), [], [order],
                       [ScanSpec("_next", "max", "_behind", inclusive=False)])
    last_ms = window_start(F.col(ts), size_ms) + F.lit(size_ms - 1)
    closed = last_ms <= F.greatest(F.col("_lead.ts"), F.lit(0)) - delay_ms
    open_without = last_ms > F.greatest(F.coalesce("_next", F.lit(0)), F.lit(0)) - delay_ms
    return (both.where(other & closed & open_without).groupBy(F.col("_lead.key").alias("_blamed"))
            .agg(F.count("*").alias("dropped"), F.count_distinct(key).alias("keys_hit"),
                 F.min(order).alias("first_seq"), F.max(order).alias("last_seq"))
            .withColumnRenamed("_blamed", "key"))


def tumbling_window_collect(df: DataFrame, keys: list[str], ts: str = "ts_ms",
                            order: str = "seq", size_ms: int = 5_000) -> DataFrame:
    """Gather ``ts`` per key and epoch-aligned window, in ``order``.
    Output: keys, ``window_start``, ``window_end`` (timestamps) and
    ``times``.  Collect-list aggregation combines map-side."""
    start = window_start(F.col(ts), size_ms)
    grouped = (df.withColumn("_start", start)
               .groupBy(*keys, "_start")
               .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(ts).alias("t"))))
                    .alias("_pairs")))
    return grouped.select(
        *keys,
        F.timestamp_millis(F.col("_start")).alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(size_ms)).alias("window_end"),
        F.transform(F.col("_pairs"), lambda p: p["t"]).alias("times"))


def window_report(windows: DataFrame, key: str = "key") -> DataFrame:
    """Add ``report``: ``key:(K)  data:T1-T2-...  startTime:S   endTime:E``
    with times as ``yyyy-MM-dd HH:mm:ss:SSS`` in UTC."""
    times = F.array_join(F.transform(F.col("times"), lambda t: utc_millis_text(t)), "-")
    start = utc_millis_text(F.unix_millis(F.col("window_start")))
    end = utc_millis_text(F.unix_millis(F.col("window_end")))
    return windows.withColumn(
        "report", F.format_string("key:(%s)  data:%s  startTime:%s   endTime:%s",
                                  F.col(key), times, start, end))


def drop_slack(df: DataFrame, ts: str = "ts_ms", order: str = "seq", size_ms: int = 5_000,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               dedup: list[str] | None = None) -> DataFrame:
    """Add ``slack_ms``: the row is dropped under delay ``d`` exactly when
    ``d <= slack_ms``.  One scan serves every delay."""
    scanned = newest_time_before(df, ts, order, "_prev_max", rows_per_bucket, dedup)
    seen = F.greatest(F.coalesce(F.col("_prev_max"), F.lit(0)), F.lit(0))
    last_ms = window_start(F.col(ts), size_ms) + F.lit(size_ms - 1)
    return scanned.withColumn("slack_ms", seen - last_ms).drop("_prev_max")


def delay_sweep(df: DataFrame, delays_ms: list[int], ts: str = "ts_ms", order: str = "seq",
                size_ms: int = 5_000,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                dedup: list[str] | None = None) -> DataFrame:
    """Rows kept and dropped under each delay, in one aggregation pass."""
    slack = drop_slack(df, ts, order, size_ms, rows_per_bucket, dedup)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(F.col("slack_ms") >= F.lit(d), F.lit(1))).alias(f"_d{i}")
             for i, d in enumerate(delays_ms)]
    totals = slack.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(d).cast("long").alias("delay_ms"),
                              (F.col("_rows") - F.col(f"_d{i}")).alias("kept"),
                              F.col(f"_d{i}").alias("dropped"))
                     for i, d in enumerate(delays_ms)])
    return totals.select(F.inline(rows))


def smallest_delay(df: DataFrame, max_drop_fraction: float = 0.01, step_ms: int = 1000,
                   ts: str = "ts_ms", order: str = "seq", size_ms: int = 5_000,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   dedup: list[str] | None = None) -> DataFrame:
    """The smallest delay, a multiple of ``step_ms`` from 0, that drops at
    most ``max_drop_fraction`` of the rows.  Output: one row with
    ``delay_ms``, ``rows`` and ``dropped``.

    Dropped rows at delay ``d`` are those with ``slack >= d``.  Rows are
    grouped by ``floor(slack / step)``; the drop count only changes at the
    step after each group, so a cumulative count over that (small) histogram
    gives every candidate exactly.  Rows that no delay drops share one group.
    """
    slack = drop_slack(df, ts, order, size_ms, rows_per_bucket, dedup)
    step = F.lit(step_ms)
    hist = (slack.withColumn("_k", F.greatest(F.floor(F.col("slack_ms") / step).cast("long"), F.lit(-1)))
            .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    from pyspark.sql import Window
    # Candidates: delay 0, and one step past each group's largest slack step.
    total_w = Window.partitionBy()
    above_w = Window.orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cand = (hist.withColumn("rows", F.sum("_n").over(total_w))
            .withColumn("dropped", F.coalesce(F.sum("_n").over(above_w), F.lit(0)))
            .withColumn("delay_ms", (F.col("_k") + 1) * step))
    zero = (hist.agg(F.sum("_n").alias("rows"),
                     F.sum(F.when(F.col("_k") >= 0, F.col("_n")).otherwise(0)).alias("dropped"))
            .withColumn("delay_ms", F.lit(0).cast("long")))
    options = (cand.filter(F.col("delay_ms") > 0).select("delay_ms", "rows", "dropped")
               .unionByName(zero.select("delay_ms", "rows", "dropped")))
    ok = options.filter(F.col("dropped") <= F.col("rows") * F.lit(max_drop_fraction))
    return ok.orderBy("delay_ms").limit(1).select(
        F.col("delay_ms").cast("long"), F.col("rows").cast("long"), F.col("dropped").cast("long"))
