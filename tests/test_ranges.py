"""Ranges of a table as micro-batches, tables of state, and scans that go on from batch
to batch."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventide.sources.ranges import run_in_ranges
from eventide.streaming.scans import RunningTotals
from eventide.streaming.state import StateTable


def test_a_stopped_query_repeats_only_the_unfinished_batch(spark, tmp_path):
    spark.range(0, 1000, 3).select(F.col("id").alias("seq")).write.parquet(f"{tmp_path}/t")
    table, seen = spark.read.parquet(f"{tmp_path}/t"), []

    def handle(feeds, batch_id):
        seen.append((batch_id, sorted(r["seq"] for r in feeds["t"].collect())))
        if len(seen) == 3:
            raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException):
        run_in_ranges(spark, {"t": table}, f"{tmp_path}/c", handle, rows_per_batch=50)
    run_in_ranges(spark, {"t": table}, f"{tmp_path}/c", handle, rows_per_batch=50)
    run_in_ranges(spark, {"t": table}, f"{tmp_path}/c", handle, rows_per_batch=50)
    assert seen[2] == seen.pop(3)
    assert [b for b, _ in seen] == list(range(len(seen))) and len(seen) >= 6
    assert [s for _, rows in seen for s in rows] == list(range(0, 1000, 3))


def test_timestamps_make_ranges_too(spark, tmp_path):
    table = spark.range(100).select(F.timestamp_micros(F.col("id") * 7 - 300).alias("at"), "id")
    ids = []
    run_in_ranges(spark, {"t": table, "none": table.limit(0)}, f"{tmp_path}/c",
                  lambda feeds, _: ids.append(sorted(r["id"] for r in feeds["t"].collect())), "at", rows_per_batch=30)
    assert len(ids) > 2 and sum(ids, []) == list(range(100))
    run_in_ranges(spark, {"t": table.limit(0)}, f"{tmp_path}/d", lambda *_: ids.append(None), "at")
    assert None not in ids


def test_state_keeps_the_newest_rows(spark, tmp_path):
    state, want = StateTable(spark, str(tmp_path), ["k"], merge_every=3), {}
    assert state.rows() is None
    rng = random.Random(2)
    for n in range(10):
        for attempt in range(1 + n % 2):  # every other batch is done twice
            changes = {rng.randrange(20): 100 * n + attempt for _ in range(4)}
            state.write(spark.createDataFrame(list(changes.items()), "k int, v int"), n)
        before = dict(map(tuple, state.rows(n).collect())) if n else {}
        assert before == want
        want |= changes
    assert dict(map(tuple, state.rows().collect())) == want
    some = spark.createDataFrame([(k,) for k in [*list(want)[:3], 99]], "k int")
    assert dict(map(tuple, state.rows(of=some).collect())) == {k: want[k] for k in list(want)[:3]}
    assert len(list((tmp_path / "whole").glob("batch=*"))) == 2


def test_running_totals_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, "the" if rng.random() < 0.5 else rng.choice("abc") if i % 9 else None, rng.randrange(-5, 9)) for i in range(3000)]
    spark.createDataFrame(rows + rows[:50], "seq long, word string, n long").write.parquet(f"{tmp_path}/t")
    table, sums, want = spark.read.parquet(f"{tmp_path}/t"), {}, {}
    for seq, word, n in rows:
        want[seq] = sums[word] = sums.get(word, 0) + n
    for size in (400, 5000):
        totals = RunningTotals(spark, f"{tmp_path}/{size}", lambda feeds: feeds["t"], ["word"], "n", ["seq"], ["seq"],
                               few_keys=size == 400, rows_per_bucket=100)
        run_in_ranges(spark, {"t": table}, f"{tmp_path}/{size}/c", totals, rows_per_batch=size)
        assert {r["seq"]: r["total"] for r in totals.result().collect()} == want
        # The frequent word is spread over buckets of about a hundred rows.
        assert totals.result().count() == 3000
