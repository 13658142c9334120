"""Streaming jobs against their batch forms, on the small tables full of
nulls, copies and repeated keys.  Each job replays the tables as an ordered
stream of several micro-batches."""

import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.plans import  streams, timed, topic
from eventide.sources import replay
from eventide.streaming import operators
from eventide.streaming.scans import UnwrittenSums
from tests.brute import INT, decode, messages, raw_tokens, lower_tokens
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


def test_table_replay_gives_each_delivery_once(spark, tables):
    got = streams.table_replay(spark, tables)
    m = pd.read_parquet(f"{tables}/measurements.parquet").drop_duplicates("seq")
    assert got.count() == len(m) == got.select("seq").distinct().count()


def test_stream_event_windows_emits_closed_windows(spark, tables):
    got = streams.stream_event_windows(spark, tables)
    clean = timed.clean_events(spark, tables)
    newest = clean.agg(F.max("ts_ms")).first()[0]
    w = max(newest, 0) - timed.DELAY_MS
    batch = timed.event_windows(spark, tables).filter(
        F.unix_millis("window_end") - 1 <= F.lit(w))
    assert_same(spark_rows(got), spark_rows(batch), batch.columns)


def _msg_tokens(tables, lowercase):
    m = messages(tables)
    out = Counter()
    for v in m.value:
        if v is not None:
            out.update(lower_tokens(decode(v)) if lowercase else raw_tokens(decode(v)))
    return out


def test_stream_word_totals_raw(spark, tables):
    got = streams.stream_word_totals_raw(spark, tables)
    want = [dict(word=w, count=n) for w, n in _msg_tokens(tables, False).items()]
    assert_same(spark_rows(got), want, ["word", "count"])


def test_word_count_restart(spark, tables):
    got = streams.word_count_restart(spark, tables)
    want = [dict(word=w, count=n) for w, n in _msg_tokens(tables, True).items()]
    assert_same(spark_rows(got), want, ["word", "count"])


def test_message_ingest_exactly_once(spark, tables):
    got = streams.message_ingest_exactly_once(spark, tables)
    m = messages(tables)
    want = [dict(key=None if k is None else bytes(k), value=None if v is None else bytes(v),
                 topic=t, partition=p, offset=o)
            for k, v, t, p, o in zip(m.key, m.value, m.topic, m.partition, m.offset)]
    rows = [dict(key=None if r["key"] is None else bytes(r["key"]),
                 value=None if r["value"] is None else bytes(r["value"]),
                 topic=r["topic"], partition=r["partition"], offset=r["offset"])
            for r in spark_rows(got)]
    assert_same(rows, want, ["key", "value", "topic", "partition", "offset"])


def test_stream_ttl_sum_wall_clock(spark, tables):
    got = spark_rows(streams.stream_ttl_sum_wall_clock(spark, tables))
    m = pd.read_parquet(f"{tables}/measurements.parquet").drop_duplicates("seq")
    assert len(got) == m.value.notna().sum()
    first = {}
    for r in sorted(got, key=lambda r: r["seq"]):
        if r["key"] not in first:
            first[r["key"]] = r
            assert r["restarted"]
        if r["restarted"]:
            assert r["total"] == r["value"]


def test_sums_expire_after_five_seconds_without_a_write(spark):
    sums = UnwrittenSums(spark, tempfile.mkdtemp(prefix="unwritten-"))
    batches = [(0, [(1, 7, 10), (2, 8, 1), (2, 8, 1), (3, 7, 5)]), (4_999_999, [(4, 7, 1), (5, 9, None)]), (9_000_000, [(6, 7, 2), (7, 8, 3)]),
               (14_000_000, [(8, 7, 4), (9, 7, 4)])]
    for batch_id, (now, rows) in enumerate(batches):
        sums({"measurements": spark.createDataFrame(rows, "seq long, key long, value long")}, batch_id, now)
    got = sums.result().orderBy("seq").select("seq", "total", "restarted").collect()
    assert [tuple(r) for r in got] == [(1, 10, True), (2, 1, True), (3, 15, False), (4, 16, False), (6, 18, False), (7, 3, True),
                                       (8, 4, True), (9, 8, False)]


def test_copies_within_and_across_batches_count_once(spark):
    folder = tempfile.mkdtemp(prefix="copies-")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    for rows in ([(1, 7, 10), (2, 7, 5), (2, 7, 5)], [(2, 7, 5), (3, 7, 7)]):
        spark.createDataFrame(rows, "seq long, key long, value long").write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema("seq long, key long, value long").parquet(f"{folder}/in")
        replay.run_available(operators.expiring_sum(stream).writeStream.format("parquet").option("path", f"{folder}/out")
                             .option("checkpointLocation", f"{folder}/checkpoint"))
    spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    assert sorted(r["value"] for r in spark.read.parquet(f"{folder}/out").collect()) == [5, 7, 10]


def test_topic_compaction_keeps_newest_values(spark, tables):
    newest = {}
    for r in messages(tables).sort_values("offset").itertuples():
        if r.key is not None:
            newest[r.topic, r.partition, bytes(r.key)] = (r.value, r.offset)
    want = {k: (bytes(v), o) for k, (v, o) in newest.items() if v is not None}
    got = {(r.topic, r.partition, bytes(r.key)): (bytes(r.value), r.offset)
           for r in streams.topic_compaction_job(spark, tables).collect()}
    assert want and got == want


def test_stream_ingestion_time_never_falls(spark, tables):
    rows = streams.stream_ingestion_time(spark, tables).orderBy("seq").collect()
    lines = pd.read_parquet(f"{tables}/timed_lines.parquet").drop_duplicates("seq").sort_values("seq")
    assert [(r.seq, r.line) for r in rows] == list(zip(lines.seq, lines.line))
    times = [r.ingest_time for r in rows]
    assert times == sorted(times) and times[0] < times[-1]


def _judged(tables):
    """(seq, key, ts, watermark before the row) of every clean event, in order."""
    lines = pd.read_parquet(f"{tables}/timed_lines.parquet").drop_duplicates("seq").sort_values("seq")
    newest, out = 0, []
    for seq, line in zip(lines.seq, lines.line):
        fields = line.split(":")
        if len(fields) > 1 and INT.match(fields[1]) and fields[0] != "0" and int(fields[1]):
            out.append((seq, fields[0], int(fields[1]), newest - 10_000))
            newest = max(newest, int(fields[1]))
    return out


def test_late_rows_are_counted_and_repaired(spark, tables):
    kept, late, whole = {}, Counter(), {}
    for _, key, ts, w in _judged(tables):
        window = key, ts - ts % 5000
        whole.setdefault(window, []).append(ts)
        if window[1] + 4999 <= w:
            late[window] += 1
        else:
            kept.setdefault(window, []).append(ts)
    start = F.unix_millis("window_start").alias("start")
    got = streams.stream_tumbling_window_collect(spark, tables).select("*", start).collect()
    assert late and len(got) == len(whole)
    assert {(r.key, r.start): (r.times, r.late_rows) for r in got} == {w: (kept.get(w, []), late[w]) for w in whole}
    got = streams.late_window_repair_job(spark, tables).select("*", start).collect()
    assert len(got) == len(late)
    assert {(r.key, r.start): (r.reported, r.corrected) for r in got} == {w: (kept.get(w, []), whole[w]) for w in late}
    assert all(r.report.startswith(f"key:({r.key})  data:") for r in got)


def test_sessions_do_not_depend_on_batches(spark, tables):
    sessions, closed = {}, []
    for _, key, ts, w in _judged(tables):
        own = sessions.setdefault(key, [])
        closed += [(key, *s) for s in own if s[1] + 59_999 <= w]
        own[:] = [s for s in own if s[1] + 59_999 > w]
        near = [s for s in own if s[0] - 60_000 <= ts <= s[1] + 60_000]
        if near or ts + 59_999 > w:
            own[:] = [s for s in own if s not in near] + [
                (min([ts, *(s[0] for s in near)]), max([ts, *(s[1] for s in near)]), 1 + sum(s[2] for s in near))]
    closed += [(key, *s) for key, own in sessions.items() for s in own]
    assert sorted(map(tuple, streams.device_session_job(spark, tables).collect())) == sorted(closed)
