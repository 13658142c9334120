"""Batch operators that go on from where the micro-batch before them stopped.

Each handler here takes the tables' rows of one micro-batch, in ranges that follow
each other (:mod:`eventide.sources.ranges`), and runs the batch operator on them.  What the
operator needs of earlier rows, such as a key's total so far, is in a small table of
current values, which joins the batch as if it were its first row.  So a key with a large
share of a batch is spread over many tasks, as in the batch form, and results don't
depend on where batches are cut.

A handler writes to folders named by the batch, and its state last, so a batch that is
repeated after a failure gives the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import order_amounts, parse_orders, parse_rules
from eventide.operators.outliers import SUMS, far_values, sums_before, with_sums
from eventide.operators.rewards import START_SINCE, START_TOTAL, reward_fold, state_after
from eventide.operators.rules import asof_rule, latest_rules, route_by_substring
from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, ScanSpec, prefix_scan
from eventide.operators.words import word_counts
from eventide.streaming.state import StateTable

Feeds = dict[str, DataFrame]


class RunningTotals:
    """The running total of ``value`` per key, written with the rows to ``<work>/out``.

    ``rows`` makes the rows of a batch from its feeds; ``order`` sorts them and is unique
    in a key but for copies, which are dropped by ``dedup``.  ``few_keys`` says that there
    are far fewer keys than rows, as with words; otherwise a batch reads the totals of its own
    keys only."""

    def __init__(self, spark: SparkSession, work: str, rows: Callable[[Feeds], DataFrame], keys: list[str], value: str,
                 order: list[str], dedup: list[str] | None = None, total: str = "total", few_keys: bool = False,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
        self.work, self.rows, self.keys, self.value, self.order = work, rows, keys, value, order
        self.dedup, self.total, self.few_keys, self.rows_per_bucket = dedup, total, few_keys, rows_per_bucket
        self.state = StateTable(spark, f"{work}/totals", keys)

    def __call__(self, feeds: Feeds, batch_id: int) -> None:
        rows = self.rows(feeds).withColumn("_carried", F.lit(False))
        first = F.unix_micros(self.order[0]) if rows.schema[self.order[0]].dataType.typeName() == "timestamp" else F.col(self.order[0])
        sizes = rows.select(first.cast("long").alias("o"))
        before = self.state.rows(batch_id, None if self.few_keys else rows)
        if before is not None:
            carried = before.withColumnRenamed("_total", self.value).withColumn("_carried", F.lit(True))
            rows = rows.unionByName(carried, allowMissingColumns=True)
        path = f"{self.work}/out/batch={batch_id}"
        scanned = prefix_scan(rows, self.keys, self.order, [ScanSpec("_total", "sum", self.value)], dedup=self.dedup,
                              rows_per_bucket=self.rows_per_bucket, stats_from=sizes)
        scanned.where("not _carried").drop("_carried").write.mode("overwrite").parquet(path)
        last = F.max_by(F.struct(*self.order, "_total"), F.struct(*self.order))
        out = self.state.spark.read.parquet(path)
        self.state.write(out.groupBy(*self.keys).agg(last.alias("_v")).select(*self.keys, "_v.*"), batch_id)

    def result(self) -> DataFrame:
        """All rows so far, with their total as ``total``."""
        return self.state.spark.read.parquet(f"{self.work}/out").drop("batch").withColumnRenamed("_total", self.total)


class PairAverages:
    """Integer mean of each complete pair of consecutive values per key, appended to
    ``<work>/pairs`` in the batch that completes it.  State: each key's last value with its
    place, which in an odd place begins the next pair."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work, self.last = spark, work, StateTable(spark, f"{work}/last", ["key"])

    def __call__(self, feeds: Feeds, batch_id: int) -> None:
        new = feeds["measurements"].where("value is not null").select("key", "seq", "value", F.lit(1).cast("long").alias("step"))
        before = self.last.rows(batch_id, new)
        rows = new if before is None else new.unionByName(before.withColumnRenamed("place", "step"))
        path = f"{self.work}/placed/batch={batch_id}"
        prefix_scan(rows, ["key"], ["seq"], [ScanSpec("place", "sum", "step")], dedup=["seq"],
                    stats_from=new.select("seq")).drop("step").write.mode("overwrite").parquet(path)
        placed = self.spark.read.parquet(path)
        pair = F.call_function("div", F.col("place") + 1, F.lit(2)).alias("window_no")
        mean = F.call_function("div", F.sum(F.col("value").cast("decimal(20,0)")), F.lit(2)).alias("average")
        (placed.groupBy("key", pair).agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), mean, F.count("*").alias("n"))
         .where("n = 2").drop("n").write.mode("overwrite").parquet(f"{self.work}/pairs/batch={batch_id}"))
        last = F.max_by(F.struct("seq", "value", "place"), "place").alias("_v")
        self.last.write(placed.groupBy("key").agg(last).select("key", "_v.*"), batch_id)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/pairs").drop("batch")


class ValueAlerts:
    """Values far from what their key has sent before, appended to ``<work>/alerts`` in the
    batch in which they arrive.  State: the exact sums of each key's values."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work, self.sums = spark, work, StateTable(spark, f"{work}/sums", ["key"])

    def __call__(self, feeds: Feeds, batch_id: int) -> None:
        new = with_sums(feeds["measurements"].where("value is not null").select("key", "seq", "value"))
        before = self.sums.rows(batch_id, new)
        rows = new if before is None else new.unionByName(before, allowMissingColumns=True)
        path = f"{self.work}/summed/batch={batch_id}"
        sums_before(rows, ["key"], dedup=["seq"], stats_from=new.select("seq")).write.mode("overwrite").parquet(path)
        summed = self.spark.read.parquet(path)
        far_values(summed.where("value is not null"), ["key"]).write.mode("overwrite").parquet(f"{self.work}/alerts/batch={batch_id}")
        after = [(F.col(c) + F.col(f"{c}_before")).alias(c) for c in SUMS]
        self.sums.write(summed.groupBy("key").agg(F.max_by(F.struct("seq", *after), "seq").alias("_v")).select("key", "_v.*"), batch_id)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/alerts").drop("batch")


class Rewards:
    """The threshold reward fold over ``order_feed`` and ``rule_feed``; every valid order
    goes to ``<work>/trace`` with what became of it.  State: the rule in force per category,
    and the spend since the last reward per (category, user)."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work = spark, work
        self.rules = StateTable(spark, f"{work}/rules", ["category"])
        self.spend = StateTable(spark, f"{work}/spend", ["category", "id"])

    def __call__(self, feeds: Feeds, batch_id: int) -> None:
        orders = order_amounts(parse_orders(feeds["order_feed"]).where("valid")).select("seq", "category", "id", "name", "amount")
        new = parse_rules(feeds["rule_feed"]).where("valid").select("category", "threshold", "seq")
        known = self.rules.rows(batch_id)
        judged = asof_rule(orders, new if known is None else new.unionByName(known), ["category"], ["threshold"],
                           stats_from=feeds["order_feed"].select("seq"))
        judged = self._saved(judged, "orders", batch_id)
        spend = self.spend.rows(batch_id, judged)
        if spend is not None:
            judged = (judged.join(spend.drop("seq"), ["category", "id"], "left")
                      .fillna({START_TOTAL: 0.0, START_SINCE: 0}))
        trace = self._saved(reward_fold(judged).drop(START_TOTAL, START_SINCE), "trace", batch_id)
        total, since = state_after()
        last = F.max_by(F.struct(total.alias(START_TOTAL), since.alias(START_SINCE), "seq"), "seq")
        self.rules.write(latest_rules(new, ["category"], "threshold"), batch_id)
        self.spend.write(trace.groupBy("category", "id").agg(last.alias("_v")).select("category", "id", "_v.*"), batch_id)

    def _saved(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.work}/{name}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def trace(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/trace").drop("batch")


class Routes:
    """The substring route over ``text_lines`` and ``pattern_feed``, written to
    ``<work>/routes`` under each line's route.  State: the rule in force."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work, self.rule = spark, work, StateTable(spark, f"{work}/rule", [])

    def __call__(self, feeds: Feeds, batch_id: int) -> None:
        new, known = feeds["pattern_feed"].select("seq", "rule"), self.rule.rows(batch_id)
        routed = route_by_substring(feeds["text_lines"], new if known is None else new.unionByName(known),
                                    stats_from=feeds["text_lines"].select("seq"))
        routed.write.mode("overwrite").partitionBy("route").parquet(f"{self.work}/routes/batch={batch_id}")
        self.rule.write(new.agg(F.max_by(F.struct("seq", "rule"), "seq").alias("_v")).where("_v is not null").select("_v.*"), batch_id)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/routes").drop("batch")


class ExpiringSums:
    """Sums per key that expire ``ttl_ms`` after the key's last value, by the newest
    ``clock`` of any row so far.  Each run of a key is appended once to ``<work>/runs``, in the
    batch in which the clock ends it.  State: the clock, and the runs still open."""

    def __init__(self, spark: SparkSession, work: str, ttl_ms: int = 5000):
        self.spark, self.work, self.ttl = spark, work, ttl_ms * 1000
        self.clock, self.open = StateTable(spark, f"{work}/clock", []), StateTable(spark, f"{work}/open", ["key"])

    def __call__(self, feeds: Feeds, batch_id: int) -> None:
        before, runs = self.clock.rows(batch_id), self.open.rows(batch_id)
        known = None if before is None else before.first()["now"]
        rows = feeds["measurements"].select("seq", "key", "value", F.unix_micros("clock").alias("us"))
        timed = prefix_scan(rows, [], ["seq"], [ScanSpec("_newest", "max", "us")], dedup=["seq"])
        now = F.greatest("_newest", F.lit(known).cast("long"))
        path = f"{self.work}/timed/batch={batch_id}"
        timed.select("seq", "key", "value", now.alias("us")).write.mode("overwrite").parquet(path)
        timed = self.spark.read.parquet(path)
        end = timed.agg(F.max("us")).first()[0]
        # An open run is the first row of its key, with all that it holds.
        new = timed.where("value is not null").select(
            "key", "seq", "us", F.col("seq").alias("first_seq"), F.lit(1).cast("long").alias("rows"), F.col("value").alias("total"))
        if runs is not None:
            runs = runs.where("us is not null")
            new = new.unionByName(runs)
        paused = prefix_scan(new, ["key"], ["seq"], [ScanSpec("_before", "last", "us", inclusive=False)], keep_bucket=True)
        starts = F.when(F.col("_before").isNull() | (F.col("us") - F.col("_before") >= self.ttl), 1)
        numbered = prefix_scan(paused.withColumn("_start", starts), ["key"], ["seq"], [ScanSpec("run", "count", "_start")])
        path = f"{self.work}/merged/batch={batch_id}"
        numbered.groupBy("key", "run").agg(
            F.max("seq").alias("seq"), F.max("us").alias("us"), F.min("first_seq").alias("first_seq"), F.sum("rows").alias("rows"),
            F.sum("total").alias("total")).withColumn("ended", F.col("us") + self.ttl <= F.lit(end)).write.mode("overwrite").parquet(path)
        merged = self.spark.read.parquet(path)
        merged.where("ended").select(
            "key", "first_seq", F.col("seq").alias("last_seq"), "rows", "total", F.timestamp_micros(F.col("us") + self.ttl).alias("expired_at")
        ).write.mode("overwrite").parquet(f"{self.work}/runs/batch={batch_id}")
        # A key has at most one open run, its last; a key without one gets nulls.
        still = F.max_by(F.when(~F.col("ended"), F.struct("seq", "us", "first_seq", "rows", "total")), "run")
        self.open.write(merged.groupBy("key").agg(still.alias("_v")).select("key", "_v.*"), batch_id)
        self.clock.write(self.spark.range(1).select(F.lit(end).cast("long").alias("now")), batch_id)

    def ended(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/runs").drop("batch")


class UnwrittenSums:
    """Running sums per key that expire ``ttl_ms`` after the batch that last wrote them, by
    the time at which batches begin; appended to ``<work>/sums``, with ``restarted`` where a
    key has no sum to go on from.  State: each key's sum, and when it was written."""

    def __init__(self, spark: SparkSession, work: str, ttl_ms: int = 5000):
        self.spark, self.work, self.ttl = spark, work, ttl_ms * 1000
        self.totals = StateTable(spark, f"{work}/totals", ["key"])

    def __call__(self, feeds: Feeds, batch_id: int, now: int) -> None:
        new = feeds["measurements"].where("value is not null").select("key", "seq", "value", F.lit(False).alias("carried"))
        before, rows = self.totals.rows(batch_id, new), new
        if before is not None:
            alive = before.where(F.col("written") + self.ttl > now)
            rows = new.unionByName(alive.select("key", "seq", F.col("total").alias("value"), F.lit(True).alias("carried")))
        path = f"{self.work}/sums/batch={batch_id}"
        summed = prefix_scan(rows, ["key"], ["seq"], [ScanSpec("total", "sum", "value"), ScanSpec("earlier", "count", "value", inclusive=False)],
                             dedup=["seq"], stats_from=new.select("seq"))
        summed.where("not carried").select("seq", "key", "value", "total", (F.col("earlier") == 0).alias("restarted")).write.mode(
            "overwrite").parquet(path)
        last = F.max_by(F.struct("seq", "total"), "seq").alias("_v")
        self.totals.write(self.spark.read.parquet(path).groupBy("key").agg(last).select(
            "key", "_v.*", F.lit(now).cast("long").alias("written")), batch_id)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/sums").drop("batch")


class WordTotals:
    """Total count of every word.  A batch writes the totals of its own words only.
    ``tokens`` makes the token rows of a batch, each message once."""

    def __init__(self, spark: SparkSession, work: str, tokens: Callable[[Feeds], DataFrame]):
        self.tokens, self.totals = tokens, StateTable(spark, f"{work}/totals", ["word"])

    def __call__(self, feeds: Feeds, batch_id: int) -> None:
        counts, before = word_counts(self.tokens(feeds)), self.totals.rows(batch_id)
        if before is not None:
            both = counts.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
            counts = both.groupBy("word").agg(F.sum("count").alias("count"), F.max("new").alias("new")).where("new").drop("new")
        self.totals.write(counts, batch_id)
