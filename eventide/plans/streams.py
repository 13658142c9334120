"""Streaming jobs.

Each job reads its feeds as an ordered stream and returns what its sink holds, which
must equal the result of a batch job over the whole input.  Most jobs run batch operators
on ranges of the feeds and carry small tables of state (:mod:`eventide.sources.ranges`,
:mod:`eventide.streaming.scans`).  Those that show Spark's own stateful operators replay the
feeds as files (:mod:`eventide.sources.replay`); their query stops after every chunk and
goes on from its checkpoint with the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

from eventide.functions.parsing import parse_rules
from eventide.operators.dedup import distinct_deliveries
from eventide.operators.eventtime import window_report, window_start
from eventide.operators.rewards import REWARDED
from eventide.operators.running import histories_at
from eventide.operators.words import MESSAGE_ID, decode_messages, tokens
from eventide.session import new_work_dir
from eventide.sources import ranges, replay
from eventide.sources.tables import MEASUREMENTS, MESSAGE_LOG, SCHEMAS, read_table
from eventide.streaming.scans import ExpiringSums, PairAverages, Rewards, Routes, RunningTotals, UnwrittenSums, ValueAlerts, WordTotals
from eventide.streaming.state import StateTable
from eventide.streaming.watermark import (WatermarkedEvents, WatermarkedSessions, WatermarkedWindows, is_late, latest_state,
                                          open_windows)


def _stage_all(spark: SparkSession, tables_dir: str, work: str, names: list[str]) -> list[int]:
    return replay.stage({n: read_table(spark, tables_dir, n) for n in names}, work)


def _replayed(spark: SparkSession, tables_dir: str, job: str, names: list[str],
              query: Callable[[str], DataStreamWriter]) -> str:
    """Replay the feeds through ``query``, a function of the job's new work
    folder, and return that folder."""
    work = new_work_dir(spark, job)
    chunks = _stage_all(spark, tables_dir, work, names)
    replay.replay(spark, work, names, chunks, lambda: query(work))
    return work


def _stream(spark: SparkSession, work: str, name: str) -> DataFrame:
    return replay.replay_stream(spark, work, name, SCHEMAS[name])


def _in_ranges(spark: SparkSession, tables_dir: str, names: list[str], work: str,
               handle: Callable[..., None], order: str = "seq", timed: bool = False) -> None:
    """Run ``handle`` on consecutive ranges of the feeds, with its checkpoint in ``work``."""
    ranges.run_in_ranges(spark, {n: read_table(spark, tables_dir, n) for n in names}, f"{work}/checkpoint", handle, order, timed=timed)


def _batches_to(folder: str, rows: Callable[[dict[str, DataFrame]], DataFrame]) -> Callable[[dict[str, DataFrame], int], None]:
    """Write ``rows`` of each micro-batch to a folder of its own."""
    return lambda feeds, batch_id: rows(feeds).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def table_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements fed as an ordered stream that ends, each delivery once."""
    work = new_work_dir(spark, "table_replay")
    _in_ranges(spark, tables_dir, ["measurements"], work,
               _batches_to(f"{work}/out", lambda feeds: distinct_deliveries(feeds["measurements"])))
    return spark.read.schema(MEASUREMENTS).parquet(f"{work}/out")


def stream_pair_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer mean of each complete pair per key, emitted when the pair
    completes; the pending value is kept as state."""
    work = new_work_dir(spark, "stream_pair_average")
    pairs = PairAverages(spark, work)
    _in_ranges(spark, tables_dir, ["measurements"], work, pairs)
    return pairs.result()


def measurement_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for each measurement that lies more than three standard deviations from
    the mean of at least ten earlier values of its key."""
    work = new_work_dir(spark, "measurement_alert_job")
    alerts = ValueAlerts(spark, work)
    _in_ranges(spark, tables_dir, ["measurements"], work, alerts)
    return alerts.result()


def _with_values(feeds: dict[str, DataFrame]) -> DataFrame:
    return feeds["measurements"].where("value is not null").select("seq", "key", "value")


def stream_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measurement with its key's values so far.

    The stream stores each value once, with its place among those of its key.  A history is
    the values up to a place, so what is stored grows with the input, not with its square;
    the lists are put together when the result is read."""
    work = new_work_dir(spark, "stream_value_history")
    places = RunningTotals(spark, work, lambda feeds: _with_values(feeds).withColumn("one", F.lit(1).cast("long")),
                           ["key"], "one", ["seq"], ["seq"], "place")
    _in_ranges(spark, tables_dir, ["measurements"], work, places)
    return histories_at(places.result().select("seq", "key", "value", "place"), ["key"], "value", "place").drop("place")


def stream_prior_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exact line was seen before, for every line."""
    work = new_work_dir(spark, "stream_prior_count")
    seen = RunningTotals(spark, work, lambda feeds: feeds["text_lines"].withColumn("one", F.lit(1).cast("long")),
                         ["line"], "one", ["seq"], ["seq"], "seen")
    _in_ranges(spark, tables_dir, ["text_lines"], work, seen)
    return seen.result().select("seq", "line", (F.col("seen") - 1).alias("prior"))


def stream_ttl_sum_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum per key whose state expires after 5 s of processing time
    without a write."""
    work = new_work_dir(spark, "stream_ttl_sum_wall_clock")
    sums = UnwrittenSums(spark, work)
    _in_ranges(spark, tables_dir, ["measurements"], work, sums, timed=True)
    return sums.result()


def _reward_trace(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    work = new_work_dir(spark, job)
    rewards = Rewards(spark, work)
    _in_ranges(spark, tables_dir, ["order_feed", "rule_feed"], work, rewards)
    return rewards.trace().select("seq", "category", "id", "name", "total", "threshold", "status")


def ttl_run_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of a sum that expires after 5 seconds without a write, written out once,
    when the arrival clock ends it: no later row of its key is needed."""
    work = new_work_dir(spark, "ttl_run_close_job")
    sums = ExpiringSums(spark, work)
    _in_ranges(spark, tables_dir, ["measurements"], work, sums)
    return sums.ended()


def stream_threshold_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewards appended as they are earned from interleaved order and rule
    streams."""
    return _reward_trace(spark, tables_dir, "stream_threshold_rewards").where(F.col("status") == REWARDED).drop("status")


def stream_reward_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that earn nothing, reported as they arrive, with the running
    total and the reason."""
    return _reward_trace(spark, tables_dir, "stream_reward_audit").where(F.col("status") != REWARDED)


def stream_ingestion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed line stamped with the wall-clock time at which it arrived."""
    work = new_work_dir(spark, "stream_ingestion_time")

    def stamp(feeds: dict[str, DataFrame], batch_id: int, now: int) -> None:
        rows = distinct_deliveries(feeds["timed_lines"]).select("seq", "line", F.timestamp_micros(F.lit(now)).alias("ingest_time"))
        rows.write.mode("overwrite").parquet(f"{work}/out/batch={batch_id}")

    _in_ranges(spark, tables_dir, ["timed_lines"], work, stamp, timed=True)
    return spark.read.parquet(f"{work}/out").drop("batch")


def topic_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed topic as a table of current values: the newest message of each
    key in a partition wins, and a tombstone deletes the key."""
    work, key = new_work_dir(spark, "topic_compaction_job"), ["topic", "partition", "key"]
    values = StateTable(spark, f"{work}/values", key)

    def merge(feeds: dict[str, DataFrame], batch_id: int) -> None:
        newest = F.max_by(F.struct("value", "offset", "timestamp"), "offset").alias("m")
        values.write(feeds["message_log"].where("key is not null").groupBy(*key).agg(newest).select(*key, "m.*"), batch_id)

    _in_ranges(spark, tables_dir, ["message_log"], work, merge, "offset")
    return values.rows().where("value is not null").select(*key, "value", "offset", "timestamp")


def reward_job_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming reward job stopped in the middle of the orders and resumed from its
    checkpoint: the position, the rules and each user's spend are restored, and the
    batch that was cut off is done again."""
    work = new_work_dir(spark, "reward_job_restart")
    rewards = Rewards(spark, work)

    def interrupted(feeds: dict[str, DataFrame], batch_id: int) -> None:
        rewards(feeds, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped on purpose, before the batch was recorded as done")

    try:
        _in_ranges(spark, tables_dir, ["order_feed", "rule_feed"], work, interrupted)
    except StreamingQueryException as stop:
        if "stopped on purpose" not in str(stop):
            raise
    _in_ranges(spark, tables_dir, ["order_feed", "rule_feed"], work, Rewards(spark, work))
    return rewards.trace().where(F.col("status") == REWARDED).select("seq", "category", "id", "name", "total", "threshold")


def stream_substring_router(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line routed as it arrives; both routes are appended to one sink
    under their labels."""
    work = new_work_dir(spark, "stream_substring_router")
    routes = Routes(spark, work)
    _in_ranges(spark, tables_dir, ["text_lines", "pattern_feed"], work, routes)
    return routes.result().select("seq", "line", "rule", "route", "output")


def _batch_folders(out: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _latest_per_key(spark: SparkSession, out: str, keys: list[str], cols: list[str]) -> DataFrame:
    """Read per-batch update folders back: the newest batch's row per key."""
    rows = spark.read.parquet(out)
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col("_v")[c].alias(c) for c in cols])


def stream_rules_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold in force per category, updated per micro-batch; the
    streaming aggregate keeps the newest rule per category as state."""
    def query(work: str) -> DataStreamWriter:
        rules = parse_rules(_stream(spark, work, "rule_feed")).filter(F.col("valid"))
        agg = rules.groupBy("category").agg(F.max_by("threshold", "seq").alias("threshold"),
                                            F.max("seq").alias("seq"))
        return (agg.writeStream.outputMode("update").foreachBatch(_batch_folders(f"{work}/updates"))
                .option("checkpointLocation", f"{work}/checkpoint"))

    work = _replayed(spark, tables_dir, "stream_rules_in_force", ["rule_feed"], query)
    return _latest_per_key(spark, f"{work}/updates", ["category"], ["threshold", "seq"])


def _word_totals(spark: SparkSession, tables_dir: str, job: str, lowercase: bool) -> DataFrame:
    work = new_work_dir(spark, job)
    totals = WordTotals(spark, work, lambda feeds: tokens(feeds["message_log"].dropDuplicates(MESSAGE_ID), lowercase))
    _in_ranges(spark, tables_dir, ["message_log"], work, totals, "offset")
    return totals.totals.rows()


def stream_word_totals_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word totals over the topic, updated every micro-batch."""
    return _word_totals(spark, tables_dir, "stream_word_totals_raw", lowercase=False)


def word_count_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word totals that survive a stop and restart.  Positions live in the
    checkpoint, totals in one folder; a batch adds the totals that it changed, and counts
    once all of them are written."""
    return _word_totals(spark, tables_dir, "word_count_restart", lowercase=True)


#: Offsets in one folder of the ingested message table.
OFFSETS_PER_PART = 1_000_000


def _merge_messages(table: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(MESSAGE_ID).withColumn(
            "part", F.call_function("div", F.col("offset"), F.lit(OFFSETS_PER_PART)))
        parts = fresh.agg(F.min("part"), F.max("part")).first()
        try:
            # Only the offset ranges that the batch touches are read.
            existing = (spark.read.schema(fresh.schema).parquet(table)
                        .filter(F.col("part").between(*parts)).select(*MESSAGE_ID))
            fresh = fresh.join(existing, MESSAGE_ID, "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
        fresh.write.mode("append").partitionBy("part").parquet(table)
    return merge


def message_ingest_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a table keyed by (topic, partition, offset).
    Read positions are checkpointed; each batch is merged with an anti join
    on the key, so copies and batches replayed after a restart add nothing."""
    work = new_work_dir(spark, "message_ingest_exactly_once")
    merge = _merge_messages(f"{work}/table")
    _in_ranges(spark, tables_dir, ["message_log"], work, lambda feeds, batch_id: merge(feeds["message_log"], batch_id), "offset")
    return spark.read.schema(MESSAGE_LOG).parquet(f"{work}/table").select(
        "key", "value", "topic", "partition", "offset", "timestamp")


def kafka_value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the topic as a stream, drop copies and decode each value
    as UTF-8 text into a table."""
    work = new_work_dir(spark, "kafka_value_decode")
    _in_ranges(spark, tables_dir, ["message_log"], work, _batches_to(f"{work}/out", lambda feeds: decode_messages(
        feeds["message_log"].dropDuplicates(MESSAGE_ID)).select("topic", "partition", "offset", "timestamp", "line")), "offset")
    return spark.read.parquet(f"{work}/out").drop("batch")


#: Tokens of one task in a running count.
TOKENS_PER_BUCKET = 1 << 20
#: Stands for the batch id in the folder of what the end of input closed.
END_OF_INPUT = (1 << 31) - 1
WINDOW_MS = 5_000


def _watermarked(spark: SparkSession, tables_dir: str, job: str, handler: type[WatermarkedEvents], **settings) -> str:
    work = new_work_dir(spark, job)
    handle = handler(f"{work}/out", f"{work}/state", **settings)
    _in_ranges(spark, tables_dir, ["timed_lines"], work, lambda feeds, batch_id: handle(feeds["timed_lines"], batch_id))
    return work


def _all_windows(spark: SparkSession, tables_dir: str, job: str, **settings) -> tuple[str, DataFrame]:
    """The job's work folder and the reports of all its windows.  The end of input
    closes the windows still open: their reports are appended last."""
    work = _watermarked(spark, tables_dir, job, WatermarkedWindows, **settings)
    still_open = open_windows(spark, f"{work}/state")
    if still_open is not None:
        still_open.write.mode("overwrite").parquet(f"{work}/out/windows/batch={END_OF_INPUT}")
    return work, spark.read.parquet(f"{work}/out/windows").drop("batch")


def stream_late_event_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass clean events whose window is still open; the watermark is
    carried across micro-batches."""
    work = _watermarked(spark, tables_dir, "stream_late_event_drop", WatermarkedEvents)
    return spark.read.parquet(f"{work}/out/events").filter(~is_late()).select("seq", "key", "ts_ms")


def stream_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second windows per key, each appended once when the watermark
    closes it."""
    work = _watermarked(spark, tables_dir, "stream_event_windows", WatermarkedWindows)
    return spark.read.parquet(f"{work}/out/windows").select(
        "key", "window_start", "window_end", "times", "report")


def _late_events(spark: SparkSession, work: str) -> DataFrame:
    """All clean events with their window and whether they were late for it."""
    return spark.read.parquet(f"{work}/out/events").select(
        "key", F.timestamp_millis(window_start(F.col("ts_ms"), WINDOW_MS)).alias("window_start"), "seq", "ts_ms",
        is_late(WINDOW_MS).alias("late"))


def stream_tumbling_window_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second windows per key, emitted when they close, with the number of
    rows that came too late for them.  A window with late rows only has no
    times."""
    work, windows = _all_windows(spark, tables_dir, "stream_tumbling_window_collect")
    late = _late_events(spark, work).filter("late").groupBy("key", "window_start").agg(F.count("*").alias("late_rows"))
    return windows.join(late, ["key", "window_start"], "full").select(
        "key", "window_start", (F.col("window_start") + F.expr(f"interval {WINDOW_MS // 1000} seconds")).alias("window_end"),
        F.coalesce("times", F.array().cast("array<bigint>")).alias("times"), F.coalesce("late_rows", F.lit(0)).alias("late_rows"))


def late_window_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window reports corrected for readings that came too late.  The stream puts
    late rows aside; the repair reads the windows they belong to again and
    writes the table of reports with those replaced or added.  Returns the
    repaired windows, with the times reported before and those now."""
    work, windows = _all_windows(spark, tables_dir, "late_window_repair_job")
    events, place = _late_events(spark, work), ["key", "window_start"]
    rows = F.array_sort(F.collect_list(F.struct("seq", "ts_ms", "late")))
    whole = (events.join(events.filter("late").select(*place).distinct(), place, "left_semi")
             .groupBy(*place).agg(rows.alias("rows")))
    repaired = window_report(whole.select(
        *place, (F.col("window_start") + F.expr(f"interval {WINDOW_MS // 1000} seconds")).alias("window_end"),
        F.transform(F.filter("rows", lambda r: ~r["late"]), lambda r: r["ts_ms"]).alias("reported"),
        F.transform("rows", lambda r: r["ts_ms"]).alias("times")))
    repaired.write.parquet(f"{work}/repaired")
    repaired = spark.read.parquet(f"{work}/repaired")
    (windows.join(repaired, place, "left_anti").unionByName(repaired.drop("reported"))
     .write.parquet(f"{work}/reports"))
    return repaired.select(*place, "window_end", "reported", F.col("times").alias("corrected"), "report")


def device_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's readings grouped into sessions that a minute of silence ends,
    from a stream that is out of order by up to 10 seconds.  A session is
    appended when the watermark closes it, and the end of input closes the rest."""
    work = _watermarked(spark, tables_dir, "device_session_job", WatermarkedSessions)
    still_open = latest_state(spark, f"{work}/state/open")
    if still_open is not None:
        still_open.write.mode("overwrite").parquet(f"{work}/out/sessions/batch={END_OF_INPUT}")
    return spark.read.parquet(f"{work}/out/sessions").select("key", "first_ms", "last_ms", "readings")


def stream_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measurement with its key's total so far, as a stream."""
    work = new_work_dir(spark, "stream_running_sum")
    sums = RunningTotals(spark, work, lambda feeds: _with_values(feeds).withColumn("amount", F.col("value")),
                         ["key"], "amount", ["seq"], ["seq"])
    _in_ranges(spark, tables_dir, ["measurements"], work, sums)
    return sums.result().select("seq", "key", "value", "total")


def _word_count_stream(spark: SparkSession, tables_dir: str, job: str, lowercase: bool) -> DataFrame:
    """Running count per token, messages in order of (timestamp, partition, offset)."""
    work, order = new_work_dir(spark, job), ["timestamp", "partition", "offset", "pos"]
    counts = RunningTotals(
        spark, work, lambda feeds: tokens(feeds["message_log"].dropDuplicates(MESSAGE_ID), lowercase).select(*order, "word", "count"),
        ["word"], "count", order, total="so_far", few_keys=True, rows_per_bucket=TOKENS_PER_BUCKET)
    _in_ranges(spark, tables_dir, ["message_log"], work, counts, "timestamp")
    return counts.result().select("partition", "offset", "pos", "word", F.col("so_far").alias("count"))


def stream_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased running count for every token as it arrives, over the topic
    read in timestamp order."""
    return _word_count_stream(spark, tables_dir, "stream_word_count_job", lowercase=True)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count job: read the topic as a stream with the broker
    schema, decode values as UTF-8, and emit a lower-cased running count for
    every token as it arrives; totals are kept from batch to batch."""
    return _word_count_stream(spark, tables_dir, "word_count_job", lowercase=True)


def raw_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case-sensitive word count job, as :func:`word_count_job` but with
    raw tokens (a leading empty token is kept)."""
    return _word_count_stream(spark, tables_dir, "raw_word_count_job", lowercase=False)


def pair_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair average job: measurements read as an ordered stream, each
    window appended when its second row arrives."""
    return stream_pair_average(spark, tables_dir)


def value_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value history job: measurements read as an ordered stream, each
    passed through with its key's values so far."""
    return stream_value_history(spark, tables_dir)


def line_repeat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line repeat job: log lines read as an ordered stream, each with
    how often the same line was seen before."""
    return stream_prior_count(spark, tables_dir)


def event_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event-time window job as a stream: parse key:millis lines (invalid
    lines are reported per micro-batch and the stream carries on), drop
    sentinels and late rows against the watermark carried across batches,
    and append each window's report to the output folder when the watermark
    closes it.  The end of input closes the windows still open: their reports
    are appended last, so the folder holds every window with a kept row."""
    _, windows = _all_windows(spark, tables_dir, "event_window_job", report_invalid=True)
    return windows.select("key", "window_start", "window_end", "times", "report")
