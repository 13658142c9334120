"""Properties that must hold for any input: the bucketed scan does not
depend on the bucket size, the substring route and the reward trace split
their input into disjoint outputs, and a prior count plus one is a running
count."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from eventide.operators.rules import route_by_substring
from eventide.operators.scan import ScanSpec, prefix_scan

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.integers(1, 10**9), st.sampled_from([None, 1, 2, 7]),
                          st.integers(-10**6, 10**6)),
                min_size=1, max_size=60, unique_by=lambda r: r[0])


@SETTINGS
@given(data=rows, per_bucket=st.integers(1, 40))
def test_scan_does_not_depend_on_bucket_size(spark, data, per_bucket):
    df = spark.createDataFrame(data, "seq long, key long, value long")
    specs = [ScanSpec("s", "sum", "value"), ScanSpec("m", "max", "value", inclusive=False),
             ScanSpec("t", "tail", "value", n=3)]
    got = {r.seq: (r.s, r.m, tuple(r.t)) for r in
           prefix_scan(df, ["key"], ["seq"], specs, rows_per_bucket=per_bucket).collect()}
    w = Window.partitionBy("key").orderBy("seq")
    want = {r.seq: (r.s, r.m, tuple(r.t)) for r in df.select(
        "seq", F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("value").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.collect_list("value").over(w.rowsBetween(-2, 0)).alias("t")).collect()}
    assert got == want


texts = st.text(alphabet="abcAB. \t", max_size=6)


@SETTINGS
@given(lines=st.lists(st.tuples(st.integers(1, 500), texts), min_size=1, max_size=40,
                      unique_by=lambda r: r[0]),
       rules=st.lists(st.tuples(st.integers(1, 500), texts), max_size=8, unique_by=lambda r: r[0]))
def test_route_splits_lines_exactly(spark, lines, rules):
    rule_seqs = {s for s, _ in rules}
    lines = [(s, t) for s, t in lines if s not in rule_seqs]
    if not lines:
        return
    ldf = spark.createDataFrame(lines, "seq long, line string")
    rdf = spark.createDataFrame(rules or [(0, "x")], "seq long, rule string")
    if not rules:
        rdf = rdf.limit(0)
    routed = route_by_substring(ldf, rdf, rows_per_bucket=3).collect()
    assert sorted(r.seq for r in routed) == sorted(s for s, _ in lines)
    ordered = sorted(rules)
    for r in routed:
        before = [t for s, t in ordered if s < r.seq]
        rule = before[-1] if before else None
        assert r.rule == rule
        assert (r.route == "matched") == (rule is not None and rule in r.line)


amounts = st.lists(st.tuples(st.integers(1, 300), st.sampled_from(["a", "b"]),
                             st.sampled_from(["u1", "u2"]), st.integers(-5, 20)),
                   min_size=1, max_size=40, unique_by=lambda r: r[0])
