"""Jobs over the timed readings (``key:epochMillis`` lines): parsing,
watermarks, lateness, tumbling windows and delay choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import drop_sentinel_events as drop_sentinels
from eventide.functions.parsing import parse_timed_events
from eventide.operators import eventtime as et
from eventide.operators.dedup import distinct_deliveries
from eventide.operators.peaks import busiest_span
from eventide.operators.scan import add_bucket
from eventide.plans.common import write_and_read
from eventide.session import new_work_dir
from eventide.sources.tables import read_table

DELAY_MS = 10_000
WINDOW_MS = 5_000
SWEEP_DELAYS_MS = [0, 1000, 5000, 10000, 30000, 60000, 600000, 3600000]


def parsed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_timed_events(read_table(spark, tables_dir, "timed_lines"))


def clean_events(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    """Parsed events without sentinels, one per delivery (or with copies,
    for operators that drop them inside their own exchange)."""
    events = drop_sentinels(parsed_events(spark, tables_dir)).select("seq", "key", "ts_ms")
    if dedup:
        return distinct_deliveries(events)
    # Copies are dropped later, inside the scan's exchange; the scan's seq
    # buckets are sized from the raw seq column.
    seqs = read_table(spark, tables_dir, "timed_lines").select("seq")
    return add_bucket(events, F.col("seq"), seqs)


ONCE = ["seq"]


def parse_timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery parsed into key and time, with a validity flag."""
    return distinct_deliveries(parsed_events(spark, tables_dir).select(
        "seq", "line", "key", "ts_ms", "valid"))


def drop_sentinel_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events whose key is not '0' and whose time is not 0."""
    return clean_events(spark, tables_dir)


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean event with its event time and the watermark after it."""
    out = et.assign_event_time(clean_events(spark, tables_dir, dedup=False), delay_ms=DELAY_MS,
                               dedup=ONCE)
    return out.select("seq", "key", "ts_ms", "event_time", "watermark_ms")


def audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return et.lateness_audit(clean_events(spark, tables_dir, dedup=False), delay_ms=DELAY_MS,
                             size_ms=WINDOW_MS, dedup=ONCE)


def lateness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean event against the watermark from earlier rows."""
    return audited(spark, tables_dir).select("seq", "key", "ts_ms", "watermark_ms", "status")


def kept_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audited(spark, tables_dir).filter(F.col("status") != et.DROPPED).select("seq", "key", "ts_ms")


def late_event_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events whose window was still open when they arrived."""
    return kept_events(spark, tables_dir)


def tumbling_window_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times per key and 5-second window, in arrival order; nothing
    is dropped for lateness."""
    return et.tumbling_window_collect(clean_events(spark, tables_dir), ["key"], size_ms=WINDOW_MS)


def event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    windows = et.tumbling_window_collect(kept_events(spark, tables_dir), ["key"], size_ms=WINDOW_MS)
    return et.window_report(windows)


def event_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, drop sentinels and late rows, gather 5-second windows per key
    and report each as text.  Invalid lines are written to a report and the
    window reports to an output folder, which the job returns."""
    work = new_work_dir(spark, "event_window_job")
    parsed_events(spark, tables_dir).filter(~F.col("valid")).select("seq", "line") \
        .dropDuplicates(["seq"]).write.parquet(f"{work}/invalid_lines")
    event_windows(spark, tables_dir).write.parquet(f"{work}/windows")
    return spark.read.parquet(f"{work}/windows").select(
        "key", "window_start", "window_end", "times", "report")


def lateness_profile_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: events on time, behind and dropped, and the worst lateness."""
    a = audited(spark, tables_dir)
    return a.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status") == et.ON_TIME, F.lit(1))).alias("on_time"),
        F.count(F.when(F.col("status") == et.BEHIND, F.lit(1))).alias("behind"),
        F.count(F.when(F.col("status") == et.DROPPED, F.lit(1))).alias("dropped"),
        F.max("lateness_ms").alias("max_lateness_ms"))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: approximate 50th, 90th and 99th percentile of how far events
    trail the newest time seen (rank error at most 0.1%)."""
    a = audited(spark, tables_dir)
    q = F.percentile_approx("lateness_ms", [0.5, 0.9, 0.99], 1000)
    return (a.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("key", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def delay_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept and dropped events for a range of watermark delays."""
    return et.delay_sweep(clean_events(spark, tables_dir, dedup=False), SWEEP_DELAYS_MS,
                          size_ms=WINDOW_MS, dedup=ONCE)


def delay_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest whole-second delay that drops at most 1% of events."""
    return et.smallest_delay(clean_events(spark, tables_dir, dedup=False), 0.01, 1000,
                             size_ms=WINDOW_MS, dedup=ONCE)


def hourly_device_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and event-time hour, kept readings and their time range."""
    kept = kept_events(spark, tables_dir)
    hour = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(3_600_000))
    return (kept.withColumn("_hour", hour).groupBy("key", "_hour")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("ts_ms").alias("first_ms"),
                 F.max("ts_ms").alias("last_ms"))
            .select("key", F.timestamp_millis(F.col("_hour")).alias("hour_start"),
                    "readings", "first_ms", "last_ms"))


def busiest_minute_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the minute of event time with the most readings, to plan for peak load.
    Late readings count like all others."""
    return busiest_span(clean_events(spark, tables_dir), ["key"], span_ms=60_000)


def late_drop_blame_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose fast clocks push the shared watermark ahead, so that readings of other
    devices come too late for their windows."""
    return et.late_drop_blame(clean_events(spark, tables_dir, dedup=False), delay_ms=DELAY_MS, size_ms=WINDOW_MS, dedup=ONCE)


#: Size of a lateness summary.  With 2,000 a rank is off by less than 0.2 % of the rows
#: in nearly all cases; the summary then takes up to some tens of kilobytes.
SUMMARY_SIZE = 2000


def lateness_summaries(events: DataFrame) -> DataFrame:
    """(key, start_ms, sketch): a quantile sketch of ``lateness_ms`` per key and hour of
    event time, which stays small however many rows it covers."""
    hour = F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))
    return events.groupBy("key", hour.alias("start_ms")).agg(
        F.kll_sketch_agg_bigint("lateness_ms", SUMMARY_SIZE).alias("sketch"))


def lateness_over(summaries: DataFrame, span: str, span_ms: int | None) -> DataFrame:
    """Lateness quantiles per key and range of ``span_ms`` (None: all time), from the hourly
    summaries alone."""
    start = F.lit(0).cast("long") if span_ms is None else F.col("start_ms") - F.pmod("start_ms", F.lit(span_ms))
    merged = summaries.groupBy("key", start.alias("start_ms")).agg(F.kll_merge_agg_bigint("sketch").alias("s"))
    return merged.select("key", F.lit(span).alias("span"), "start_ms", F.kll_sketch_get_n_bigint("s").alias("rows"), *[
        F.kll_sketch_get_quantile_bigint("s", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


def lateness_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a summary of lateness per device and hour, and answer quantiles per hour, day
    and for all time from that table, without reading the feed again."""
    summaries = write_and_read(spark, lateness_summaries(audited(spark, tables_dir)), "lateness_history_job", "summaries")
    spans = (("hour", 3_600_000), ("day", 86_400_000), ("all", None))
    hours, days, whole = (lateness_over(summaries, *s) for s in spans)
    return hours.unionByName(days).unionByName(whole)
