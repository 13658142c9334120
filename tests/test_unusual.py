"""Jobs that look for what is unusual (undone rewards, far values, fast clocks, trending
words, peaks), each against a plain-Python version."""

import datetime as dt
import math
import uuid
from collections import Counter, defaultdict
from fractions import Fraction

import pandas as pd
import pytest

from eventide.operators.eventtime import late_drop_blame
from eventide.operators.peaks import busiest_span
from eventide.plans import orders, streams, timed, topic
from eventide.streaming.scans import ValueAlerts
from tests.brute import decode, lower_tokens, messages, reward_trace
from tests.compare import assert_same, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def undone(trace):
    last, out = {}, []
    for t in trace:
        key = t["category"], t["id"]
        if t["status"] == "rewarded":
            last[key] = [t, t["total"]]
        elif t["amount"] < 0 and key in last:
            reward, left = last[key]
            last[key][1] = left = left + t["amount"]
            if left < reward["threshold"]:
                out.append({**reward, "undone_seq": t["seq"], "remaining": left})
                del last[key]
    return out


def test_reward_clawback(spark, tables):
    got = orders.reward_clawback_job(spark, tables)
    assert_same(spark_rows(got), undone(reward_trace(tables)), got.columns)


def far(rows):
    """Alerts among (seq, key, value), in order."""
    seen, out = defaultdict(lambda: (0, 0, 0)), []
    for seq, key, v in rows:
        n, s, q = seen[key]
        spread = n * q - s * s
        if n >= 10 and (n * v - s) ** 2 > 9 * spread:
            out.append({"seq": seq, "key": key, "value": v, "earlier": n, "mean": s / n, "deviation": math.sqrt(spread) / n})
        seen[key] = n + 1, s + v, q + v * v
    return out


def test_measurement_alerts(spark, tables):
    m = pd.read_parquet(f"{tables}/measurements.parquet", dtype_backend="pyarrow").drop_duplicates("seq").dropna(subset="value").sort_values("seq")
    got = streams.measurement_alert_job(spark, tables)
    assert_same(spark_rows(got), far(zip(m["seq"].tolist(), m["key"].tolist(), m["value"].tolist())), got.columns)


@pytest.mark.parametrize("batches", [1, 4])
def test_alerts_do_not_depend_on_rounding_or_batches(spark, batches):
    # Nine values at the mean and one 10 off it: 3 deviations are exactly 9 from a mean of 1.
    base = [0] * 9 + [10]
    rows, seq = [], 0
    for key, (shift, last) in enumerate([(0, 10), (0, 11), (2**62, 10), (2**62, 11), (-2**63, 10), (-2**63, 11), (2**63 - 12, -8), (5, -9)]):
        for v in base + [last]:
            seq += 1
            rows.append((seq, key, v + shift if -2**63 <= v + shift < 2**63 else shift))
    rows += [(seq + i, 99, 7) for i in range(1, 12)] + [(seq + 12, 99, 8)]
    work = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    alerts, step = ValueAlerts(spark, work), -(-len(rows) // batches)
    for b in range(batches):
        part = rows[b * step:(b + 1) * step]
        alerts({"measurements": spark.createDataFrame(part + part[:2], "seq long, key long, value long")}, b)
        alerts({"measurements": spark.createDataFrame(part, "seq long, key long, value long")}, b)  # repeated after a failure
    got = alerts.result()
    want = far(rows)
    assert {1, 3, 5} <= {w["key"] for w in want} and not {0, 2, 4} & {w["key"] for w in want}
    assert_same(spark_rows(got), want, got.columns)


def blamed(rows, delay=10_000, size=5_000):
    newest, hits = {}, defaultdict(list)
    for seq, key, ts in rows:
        last = ts - ts % size + size - 1
        if last <= max([0, *newest.values()]) - delay:
            for k in newest:
                if k != key and last > max([0, *(t for o, t in newest.items() if o != k)]) - delay:
                    hits[k].append((seq, key))
        newest[key] = max(ts, newest.get(key, ts))
    return [{"key": k, "dropped": len(h), "keys_hit": len({x for _, x in h}), "first_seq": h[0][0], "last_seq": h[-1][0]}
            for k, h in hits.items()]


def test_late_drop_blame(spark, data_root):
    tables = f"{data_root}/odd"
    events = sorted((r["seq"], r["key"], r["ts_ms"]) for r in timed.clean_events(spark, tables).collect())
    got = timed.late_drop_blame_job(spark, tables)
    assert_same(spark_rows(got), blamed(events), got.columns)


@pytest.mark.parametrize("rows_per_bucket", [3, 1 << 20])
def test_blame_for_changing_leaders_and_ties(spark, rows_per_bucket):
    times = [("a", 50_000), ("b", 90_000), ("a", 52_000), ("c", 90_000), ("a", 53_000), ("b", 140_000), ("c", 91_000), ("a", 95_000),
             ("a", 200_000), ("b", 141_000), ("a", 1_000), ("c", -7_000), ("b", 260_000), ("a", 201_000), ("b", 100_000), ("c", 199_999)]
    rows = [(i, k, t) for i, (k, t) in enumerate(times)]
    got = late_drop_blame(spark.createDataFrame(rows + rows[:3], "seq long, key string, ts_ms long"), dedup=["seq"],
                          rows_per_bucket=rows_per_bucket)
    want = blamed(rows)
    assert len(want) == 2
    assert_same(spark_rows(got), want, got.columns)


def test_trending_words(spark, tables):
    counts, m = defaultdict(Counter), messages(tables)
    for stamp, value in zip(m["timestamp"], m["value"]):
        if value is not None:
            counts[stamp.date()].update(lower_tokens(decode(value)))
    want = []
    for day, words in counts.items():
        week = sum((counts.get(day - dt.timedelta(d), Counter()) for d in range(1, 8)), Counter())
        if not week or not words:
            continue
        scored = []
        for word, n in words.items():
            expected = Fraction(week[word] * words.total(), week.total())
            if n > expected:
                scored.append((-(n - expected) ** 2 / (expected + 1), word, n, float(expected)))
        want += [{"day": day, "rank": i, "word": w, "count": n, "expected": e, "score": float(-s)}
                 for i, (s, w, n, e) in enumerate(sorted(scored)[:20], 1)]
    got = topic.trending_words_job(spark, tables)
    assert_same(spark_rows(got), want, got.columns)


def test_busiest_span_across_slices_and_at_the_ends_of_time(spark):
    times = [59_999, 60_000, 60_001, 119_999, 120_000, 120_000, -1, -60_000, -60_001, 2**63 - 1, -2**63, 179_999, 180_000]
    rows = [(k, t) for k in ("a", None) for t in times] + [("b", 5)]
    got = {r["key"]: (r["start_ms"], r["readings"]) for r in busiest_span(
        spark.createDataFrame(rows, "key string, ts_ms long"), ["key"], slice_ms=60_000).collect()}
    most = max(times, key=lambda s: (sum(s <= t < s + 60_000 for t in times), -s))
    want = most, sum(most <= t < most + 60_000 for t in times)
    assert got == {"a": want, None: want, "b": (5, 1)}
