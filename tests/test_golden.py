"""Small hand-checked cases for each operator, built inside the tests,
including the edge rows: truncation toward zero, lost surplus, equality,
empty rules, leading empty tokens, exact-TTL gaps and late rows."""

from pyspark.sql import functions as F

from eventide.functions.parsing import drop_sentinel_events, order_amounts, parse_orders, parse_rules, parse_timed_events
from eventide.functions.text import words_lowercase, words_raw
from eventide.operators import eventtime as et
from eventide.operators.rules import asof_rule, route_by_substring


def test_rule_governs_later_orders_of_its_category_only(spark):
    orders = spark.createDataFrame([(s, f"u{s} n {c} 1 1") for s, c in [(10, "tea"), (20, "tea"), (21, "Tea"), (40, "tea")]],
                                   "seq long, line string")
    rules = spark.createDataFrame([(20, "tea 7"), (30, "tea many"), (35, "tea 0 extra")], "seq long, line string")
    valid = order_amounts(parse_orders(orders).filter("valid"))
    rule_rows = parse_rules(rules).filter("valid").select("seq", "category", "threshold")
    got = asof_rule(valid, rule_rows, ["category"], ["threshold"], rows_per_bucket=2)
    assert {r.seq: r.threshold for r in got.collect()} == {10: None, 20: None, 21: None, 40: 0.0}


def test_substring_route_cases(spark):
    lines = spark.createDataFrame([(1, "error early"), (3, "an error here"), (4, "ERROR loud"),
                                   (6, "abc error"), (7, "xa.cx"), (9, "anything"), (9, "anything")],
                                  "seq long, line string")
    patterns = spark.createDataFrame([(2, "error"), (5, "a.c"), (8, "")], "seq long, rule string")
    got = {r.seq: (r.route, r.output, r.reason) for r in route_by_substring(lines, patterns, rows_per_bucket=2).collect()}
    assert got == {1: ("rejected", "error early", "no_rule"), 3: ("matched", "error\tan error here", None),
                   4: ("rejected", "ERROR loud", "no_match"), 6: ("rejected", "abc error", "no_match"),
                   7: ("matched", "a.c\txa.cx", None), 9: ("matched", "\tanything", None)}


def test_tokens(spark):
    df = spark.createDataFrame([("Hello, hello world!",), (" world",), ("",), ("!!!",), ("café 果汁 a_1",)], "t string")
    got = [(r.raw, r.low) for r in df.select(words_raw(F.col("t")).alias("raw"),
                                             words_lowercase(F.col("t")).alias("low")).collect()]
    assert got == [(["Hello", "hello", "world"], ["hello", "hello", "world"]), (["", "world"], ["world"]),
                   ([""], []), ([], []), (["caf", "a_1"], ["caf", "a_1"])]


def test_timed_events_lateness_and_windows(spark):
    lines = ["a:1000", "a:4999", "a:5000", "b:14000", "a:2000", "b:15000", "a:3000", "oops", "a:x",
             "0:7000", "a:0", "a:6000:extra"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "seq long, line string")
    parsed = parse_timed_events(df)
    assert {r.seq for r in parsed.filter(~F.col("valid")).collect()} == {8, 9}
    clean = drop_sentinel_events(parsed).select("seq", "key", "ts_ms")
    audit = {r.seq: (r.watermark_ms, r.status) for r in et.lateness_audit(clean, rows_per_bucket=2).collect()}
    assert audit == {1: (-10000, "on_time"), 2: (-9000, "on_time"), 3: (-5001, "on_time"),
                     4: (-5000, "on_time"), 5: (4000, "behind"), 6: (4000, "on_time"),
                     7: (5000, "dropped"), 12: (5000, "on_time")}
    kept = et.late_event_drop(clean)
    windows = et.window_report(et.tumbling_window_collect(kept, ["key"]))
    got = {(r.key, r.window_start.timestamp()): r.times for r in windows.collect()}
    assert got == {("a", 0): [1000, 4999, 2000], ("a", 5): [5000, 6000], ("b", 10): [14000], ("b", 15): [15000]}
    report = windows.filter((F.col("key") == "a") & (F.unix_millis("window_start") == 0)).first().report
    assert report == ("key:(a)  data:1970-01-01 00:00:01:000-1970-01-01 00:00:04:999-1970-01-01 00:00:02:000"
                      "  startTime:1970-01-01 00:00:00:000   endTime:1970-01-01 00:00:05:000")


def test_merge_rules_is_order_free_and_idempotent(spark):
    from eventide.operators.rules import merge_rules
    schema = "seq long, category string, threshold double"
    a = spark.createDataFrame([(1, "book", 10.0), (5, "toys", 3.0)], schema)
    b = spark.createDataFrame([(3, "book", 20.0), (4, "book", 15.0)], schema)

    def final(batches):
        table, seen = None, a.limit(0)
        for batch in batches:
            table, fresh = merge_rules(table, seen, batch, ["category"], "threshold")
            seen = seen.unionByName(fresh)
        versions = {}
        for r in seen.collect():
            versions.setdefault(r.category, []).append(r.seq)
        rows = table.collect()
        assert all(r.versions == len(versions[r.category]) for r in rows)
        return sorted((r.category, r.threshold, r.seq, tuple(sorted(versions[r.category]))) for r in rows)

    want = [("book", 15.0, 4, (1, 3, 4)), ("toys", 3.0, 5, (5,))]
    assert final([a, b]) == want
    assert final([b, a]) == want
    assert final([b, a, b, a]) == want


def test_reward_job_reads_its_two_feeds_only(spark, tmp_path):
    from eventide.plans.orders import threshold_reward_job
    spark.createDataFrame([(2, "7 ana tea 2 3.0"), (3, "bad")], "seq long, line string").write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([(1, "tea 5")], "seq long, line string").write.parquet(f"{tmp_path}/rule_feed.parquet")
    assert [(r.seq, r.total) for r in threshold_reward_job(spark, str(tmp_path)).collect()] == [(2, 6.0)]
