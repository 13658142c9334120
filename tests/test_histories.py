"""Runs that the clock ends, lateness quantiles from hourly summaries, and whole histories,
against plain versions."""

import bisect
from collections import defaultdict

import pandas as pd
import pytest
from eventide.plans import streams, timed
from tests.brute import INT


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_runs_end_by_the_clock(spark, tables):
    m = pd.read_parquet(f"{tables}/measurements.parquet").drop_duplicates("seq").sort_values("seq")
    clocks = (pd.to_datetime(m["clock"], utc=True) - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta("1us")
    now, runs, want = 0, {}, set()
    for seq, key, value, clock in zip(m["seq"], m["key"], m["value"], clocks):
        now = max(now, clock)
        for k in [k for k, r in runs.items() if now - r[4] >= 5_000_000]:
            first, last, n, total, at = runs.pop(k)
            want.add((k, first, last, n, total, at + 5_000_000))
        if value == value and value is not None:
            first, _, n, total, _ = runs.get(key, (seq, 0, 0, 0, 0))
            runs[key] = (first, seq, n + 1, total + int(value), now)
    got = streams.ttl_run_close_job(spark, tables).selectExpr(
        "key", "first_seq", "last_seq", "rows", "total", "unix_micros(expired_at)").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_quantiles_come_from_hourly_summaries(spark, tables):
    lines = pd.read_parquet(f"{tables}/timed_lines.parquet").drop_duplicates("seq").sort_values("seq")
    newest, late = None, defaultdict(list)
    for line in lines["line"]:
        fields = line.split(":")
        if len(fields) > 1 and INT.match(fields[1]) and fields[0] != "0" and int(fields[1]):
            ts = int(fields[1])
            for span, ms in (("hour", 3_600_000), ("day", 86_400_000), ("all", 0)):
                late[fields[0], span, ts - ts % ms if ms else 0].append(0 if newest is None else max(0, newest - ts))
            newest = ts if newest is None else max(newest, ts)
    rows = timed.lateness_history_job(spark, tables).collect()
    assert {(r["key"], r["span"], r["start_ms"]): r["rows"] for r in rows} == {k: len(v) for k, v in late.items()}
    for r in rows:
        values = sorted(late[r["key"], r["span"], r["start_ms"]])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            low, high = bisect.bisect_left(values, r[name]) + 1, bisect.bisect_right(values, r[name])
            slack = 0.01 * len(values) + 1
            assert low <= high and low - slack <= q * len(values) <= high + slack
