import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.scan import ScanSpec, prefix_scan, with_bucket


def _rows():
    rng = random.Random(7)
    rows = []
    for seq in rng.sample(range(1, 10_000_000), 600):
        key = 7 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])
        value = rng.choice([None, -5, 0, 3, 10**9, rng.randint(-100, 100)])
        rows.append((seq, key, value))
    return rows


def test_prefix_scan_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "seq long, key long, value long")
    _compare(df, check_tail=False)
    _compare(df.filter("value is not null"), check_tail=True)


def _compare(df, check_tail):
    specs = [ScanSpec("s", "sum", "value"), ScanSpec("c_ex", "count", "value", inclusive=False),
             ScanSpec("m_ex", "max", "value", inclusive=False), ScanSpec("last", "last", "value"),
             ScanSpec("hist", "collect", "value"), ScanSpec("t3", "tail", "value", n=3),
             ScanSpec("t3_ex", "tail", "value", inclusive=False, n=3)]
    got = prefix_scan(df, ["key"], ["seq"], specs, rows_per_bucket=25)
    w = Window.partitionBy("key").orderBy("seq")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    ex = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "seq", F.coalesce(F.sum("value").over(cum), F.lit(0)).alias("s"),
        F.count("value").over(ex).alias("c_ex"), F.max("value").over(ex).alias("m_ex"),
        F.last("value", True).over(cum).alias("last"),
        F.collect_list("value").over(cum).alias("hist"),
        F.collect_list("value").over(w.rowsBetween(-2, 0)).alias("t3"),
        F.collect_list("value").over(w.rowsBetween(-3, -1)).alias("t3_ex"))
    g = {r["seq"]: r.asDict() for r in got.collect()}
    for r in want.collect():
        assert g[r["seq"]]["s"] == r["s"]
        assert g[r["seq"]]["c_ex"] == r["c_ex"]
        assert g[r["seq"]]["m_ex"] == r["m_ex"]
        assert g[r["seq"]]["last"] == r["last"]
        assert g[r["seq"]]["hist"] == r["hist"]
        if check_tail:
            assert g[r["seq"]]["t3"] == r["t3"]
            assert g[r["seq"]]["t3_ex"] == r["t3_ex"]


def test_keyless_scan(spark):
    df = spark.createDataFrame([(s, (s * 37) % 101) for s in range(1, 400)], "seq long, v long")
    got = prefix_scan(df, [], ["seq"], [ScanSpec("m", "max", "v", inclusive=False)], rows_per_bucket=17)
    best, want = None, {}
    for s in range(1, 400):
        want[s] = best
        v = (s * 37) % 101
        best = v if best is None else max(best, v)
    assert {r.seq: r.m for r in got.collect()} == want


def test_hot_key_is_spread_over_buckets(spark):
    # One key holds a third of all rows; seqs are sparse, as in real feeds.
    rows = [(s * 9973, 7 if s % 3 == 0 else s % 500, 1) for s in range(1, 30_001)]
    df = spark.createDataFrame(rows, "seq long, key long, value long")
    bucketed = with_bucket(df, F.col("seq"), 1000)
    sizes = bucketed.groupBy("key", "_bucket").count()
    hot = sizes.filter("key = 7")
    assert hot.count() >= 9
    assert hot.agg(F.max("count")).first()[0] <= 1000
    assert sizes.agg(F.max("count")).first()[0] <= 1000
