"""Strict parsing of the three line formats on invented dirty lines."""

from pyspark.sql import functions as F

from eventide.functions.parsing import (order_reject_reason, parse_orders, parse_rules,
                                        parse_timed_events, rule_reject_reason,
                                        timed_reject_reason)


def _rows(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "seq long, line string")


def test_order_lines(spark):
    # Made-up order lines, each dirty in one way.
    lines = ["1 a book 2 4.5", " 1 a book 2 4.5", "1  a book 2 4.5", "1 a book +2 4.5",
             "1 a book 2.0 4.5", "1 a book 2 4.", "1 a book 2 .5", "1 a book 2 1e3",
             "1 a book 99999999999 1", "1 a book 2 4.5 extra fields " + "x" * 5000, "",
             "1 a book", "1 a book -3 0", "01 a Book 0 7"]
    df = parse_orders(_rows(spark, lines)).withColumn("reason", order_reject_reason(F.col("line")))
    got = {r.seq: (r.valid, r.reason, r["count"], r.price, r.id) for r in df.collect()}
    assert got[0] == (True, None, 2, 4.5, "1")
    assert got[1][:2] == (False, "bad_count") and got[1][4] == ""
    assert got[2][:2] == (False, "bad_count")
    assert got[3] == (True, None, 2, 4.5, "1")
    assert got[4][:2] == (False, "bad_count")
    assert got[5][:2] == (False, "bad_price")
    assert got[6][:2] == (False, "bad_price")
    assert got[7][:2] == (False, "bad_price")
    assert got[8][:2] == (False, "bad_count")
    assert got[9] == (True, None, 2, 4.5, "1")
    assert got[10][:2] == (False, "too_few_fields")
    assert got[11][:2] == (False, "too_few_fields")
    assert got[12] == (True, None, -3, 0.0, "1")
    assert got[13] == (True, None, 0, 7.0, "01")


def test_rule_lines(spark):
    lines = ["book 5", "book high", "book", "book 5 # set by hand", " 5.0", "BOOK 0"]
    df = parse_rules(_rows(spark, lines)).withColumn("reason", rule_reject_reason(F.col("line")))
    got = {r.seq: (r.valid, r.reason, r.category, r.threshold) for r in df.collect()}
    assert got == {0: (True, None, "book", 5.0), 1: (False, "bad_threshold", "book", None),
                   2: (False, "too_few_fields", "book", None), 3: (True, None, "book", 5.0),
                   4: (True, None, "", 5.0), 5: (True, None, "BOOK", 0.0)}


def test_timed_lines(spark):
    lines = ["k:5", "k: 5", " k:5", "k:+5", "k:-5", "k:99999999999999999999", "k:5:fw2.1",
             "0:5", "k:0", "oops", "", "k:", "é:7"]
    df = parse_timed_events(_rows(spark, lines)).withColumn("reason", timed_reject_reason(F.col("line")))
    got = {r.seq: (r.valid, r.key, r.ts_ms, r.reason) for r in df.collect()}
    assert got == {0: (True, "k", 5, None), 1: (False, "0", 0, "bad_time"),
                   2: (True, " k", 5, None), 3: (True, "k", 5, None), 4: (True, "k", -5, None),
                   5: (False, "0", 0, "bad_time"), 6: (True, "k", 5, None),
                   7: (True, "0", 5, "sentinel"), 8: (True, "k", 0, "sentinel"),
                   9: (False, "0", 0, "too_few_fields"), 10: (False, "0", 0, "too_few_fields"),
                   11: (False, "0", 0, "bad_time"), 12: (True, "é", 7, None)}


def test_valid_lines_go_on_next_to_the_quarantine(spark, data_root):
    from pathlib import Path

    from eventide.plans import orders
    from eventide.sources.tables import read_table
    tables = f"{data_root}/odd"
    path = Path(orders.bad_line_quarantine(spark, tables).inputFiles()[0].removeprefix("file:")).parent.parent
    for source in ("order_feed", "rule_feed", "timed_lines"):
        seqs = lambda df: sorted(r["seq"] for r in df.select("seq").collect())
        valid = seqs(spark.read.parquet(f"{path}/valid/{source}"))
        bad = seqs(spark.read.parquet(f"{path}/quarantine").where(f"source = '{source}'"))
        assert valid and bad and sorted(valid + bad) == seqs(read_table(spark, tables, source).distinct())
