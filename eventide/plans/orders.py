"""Jobs over the order and rule feeds: parsing, spend, rules in force and
the threshold reward fold with its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.parsing import (order_amounts, order_reject_reason, parse_orders,
                                        parse_rules, rule_reject_reason, timed_reject_reason)
from eventide.operators.dedup import distinct_deliveries
from eventide.operators.rewards import NO_RULE, REWARDED, reward_counts_on_grid, reward_fold, split_reward_fold, undone_rewards
from eventide.operators.rules import asof_rule, latest_rules, merge_rules, rule_versions as versions_of
from eventide.operators.scan import ScanSpec, bucket_width, prefix_scan
from eventide.plans.common import write_and_read, written_once
from eventide.session import new_work_dir
from eventide.sources.tables import read_table

ORDER_COLUMNS = ["seq", "id", "name", "category", "count", "price", "valid"]
REWARD_COLUMNS = ["seq", "category", "id", "name", "total", "threshold"]


def parsed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line parsed, copies included."""
    return parse_orders(read_table(spark, tables_dir, "order_feed"))


def valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders with their amount, copies included."""
    orders = parsed_orders(spark, tables_dir).filter(F.col("valid"))
    return order_amounts(orders).select("seq", "category", "id", "name", "amount")


def valid_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rules, copies included."""
    rules = parse_rules(read_table(spark, tables_dir, "rule_feed")).filter(F.col("valid"))
    return rules.select("seq", "category", "threshold")


def parse_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order items with a validity flag, one per delivery, written as
    a typed orders table."""
    typed = parsed_orders(spark, tables_dir).select(*ORDER_COLUMNS)
    return write_and_read(spark, distinct_deliveries(typed), "parse_order_lines", "orders")


def parse_rule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (category, threshold) rules with a validity flag."""
    rules = parse_rules(read_table(spark, tables_dir, "rule_feed"))
    return distinct_deliveries(rules.select("seq", "category", "threshold", "valid"))


def order_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid order with its (category, id) key and amount."""
    return distinct_deliveries(valid_orders(spark, tables_dir))


def rules_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold now in force per category: the last valid write wins."""
    return latest_rules(valid_rules(spark, tables_dir), ["category"], "threshold")


def rule_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rule with the seq range in which it was in force."""
    rules = distinct_deliveries(valid_rules(spark, tables_dir))
    out = versions_of(rules, ["category"])
    return out.select("category", "threshold", F.col("seq").alias("valid_from"), "valid_to")


def orders_with_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders, one per delivery, with the threshold and seq of the
    rule in force for their category when they arrived."""
    return asof_rule(valid_orders(spark, tables_dir), valid_rules(spark, tables_dir),
                     ["category"], ["threshold"], stats_from=raw_seqs(spark, tables_dir))


def raw_seqs(spark: SparkSession, tables_dir: str, feeds=("order_feed", "rule_feed")) -> DataFrame:
    """The raw ``seq`` column of feeds sharing one seq domain; sizes scan
    buckets from one narrow column."""
    out = None
    for name in feeds:
        seqs = read_table(spark, tables_dir, name).select("seq")
        out = seqs if out is None else out.unionByName(seqs)
    return out


def rule_asof_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid order with the threshold in force when it arrived."""
    return orders_with_rule(spark, tables_dir).select(
        "seq", "category", "id", "amount", "threshold", "rule_seq")


def reward_trace_of(spark: SparkSession, tables_dir: str, rows_per_block: int = 1 << 20) -> DataFrame:
    """The reward fold over the feeds.  If there are enough orders for a user to have
    more than ``rows_per_block``, users that do are spread over several tasks."""
    orders = orders_with_rule(spark, tables_dir)
    if read_table(spark, tables_dir, "order_feed").count() <= rows_per_block:
        return reward_fold(orders)
    work = new_work_dir(spark, "reward_fold")
    orders.write.parquet(f"{work}/orders")
    return split_reward_fold(spark.read.parquet(f"{work}/orders"), work, rows_per_block=rows_per_block)


def reward_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid order's effect on the reward fold."""
    return reward_trace_of(spark, tables_dir).select(
        "seq", "category", "id", "name", "amount", "total", "threshold", "status")


REJECT_REASONS = {"order_feed": order_reject_reason, "rule_feed": rule_reject_reason,
                  "timed_lines": timed_reject_reason}


def quarantine(spark: SparkSession, tables_dir: str,
               sources: tuple[str, ...] = ("order_feed", "rule_feed", "timed_lines")) -> DataFrame:
    """Every unparsable line of the given feeds, with the first check it fails."""
    parts = []
    for source in sources:
        reason = REJECT_REASONS[source]
        lines = read_table(spark, tables_dir, source)
        parts.append(lines.select(F.lit(source).alias("source"), "seq", "line",
                                  reason(F.col("line")).alias("reason"))
                     .filter(F.col("reason").isNotNull()))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.dropDuplicates(["source", "seq"])


def bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected lines of each feed to a quarantine table and return it.  The
    other lines go on: they are written next to it, in a table for each feed, once each."""
    work = new_work_dir(spark, "bad_line_quarantine")
    rejected = write_and_read(spark, quarantine(spark, tables_dir), "bad_line_quarantine", "quarantine", work=work)
    for source, reason in REJECT_REASONS.items():
        lines = read_table(spark, tables_dir, source)
        distinct_deliveries(lines.where(reason(F.col("line")).isNull())).write.parquet(f"{work}/valid/{source}")
    return rejected


def threshold_reward_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The reward job: quarantine bad lines, fold valid orders against the
    rules in force, write the rewards table and the audit of unrewarded
    orders next to it, and return the rewards.

    Reads the order and rule feeds only.  The fold runs once, and its trace is
    written once, in a folder for each status: rewards are one of them, the audit
    of unrewarded orders the others.

    ``work`` is the folder of the job's output, a new one by default.  A run that
    is given the folder of an interrupted run goes on after the last finished
    step, and no reward is lost or written twice.
    """
    work = work or new_work_dir(spark, "threshold_reward_job")
    written_once(spark, work, "quarantine", lambda path: quarantine(
        spark, tables_dir, ("order_feed", "rule_feed")).write.parquet(path))
    trace = reward_trace_of(spark, tables_dir)
    path = written_once(spark, work, "trace", lambda path: trace.write.partitionBy("status").parquet(path))
    written = spark.read.schema(trace.schema).parquet(path)
    return written.filter(F.col("status") == REWARDED).select(*REWARD_COLUMNS)


def reward_clawback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewards that later returns undo: the goods sent back take the spend that earned the
    reward below its threshold again."""
    changes = reward_trace(spark, tables_dir).where((F.col("status") == REWARDED) | (F.col("amount") < 0))
    return undone_rewards(write_and_read(spark, changes, "reward_clawback_job", "changes")).select(
        *REWARD_COLUMNS, "undone_seq", "remaining")


def reward_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders that earned nothing, with their total and why."""
    work = new_work_dir(spark, "reward_audit")
    reward_trace_of(spark, tables_dir).write.parquet(f"{work}/trace")
    trace = spark.read.parquet(f"{work}/trace")
    trace.filter(F.col("status") == REWARDED).select(*REWARD_COLUMNS).write.parquet(f"{work}/rewards")
    audit = trace.filter(F.col("status") != REWARDED).select(
        "seq", "category", "id", "name", "total", "threshold", "status")
    audit.write.parquet(f"{work}/audit")
    return spark.read.parquet(f"{work}/audit")


def reward_counts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewards per (category, user) with the latest reward's seq and name."""
    rewards = reward_trace_of(spark, tables_dir).filter(F.col("status") == REWARDED)
    return rewards.groupBy("category", "id").agg(
        F.count(F.lit(1)).alias("rewards"), F.max("seq").alias("last_reward_seq"),
        F.max_by("name", "seq").alias("last_name"))


def open_spend_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend gathered since the last reward, per (category, user), after the
    whole feed."""
    trace = reward_trace_of(spark, tables_dir)
    last = F.struct("seq", "total", "status", "since_reward")
    return (trace.groupBy("category", "id")
            .agg(F.max_by(last, "seq").alias("_last"),
                 F.count(F.when(F.col("status") == REWARDED, F.lit(1))).alias("rewards"))
            .select("category", "id",
                    F.when(F.col("_last.status") == REWARDED, F.lit(0.0))
                    .otherwise(F.col("_last.total")).alias("open_total"),
                    F.col("_last.since_reward").cast("long").alias("orders_since_reward"),
                    F.col("rewards").cast("long"),
                    F.col("_last.seq").alias("last_seq")))


def category_reward_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: valid orders, users, spend, rewards, rewarded users and
    orders met by no rule."""
    trace = reward_trace_of(spark, tables_dir)
    rewarded = F.col("status") == REWARDED
    return trace.groupBy("category").agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.count_distinct("id").alias("users"),
        F.sum("amount").alias("spend"),
        F.count(F.when(rewarded, F.lit(1))).alias("rewards"),
        F.count_distinct(F.when(rewarded, F.col("id"))).alias("rewarded_users"),
        F.count(F.when(F.col("status") == NO_RULE, F.lit(1))).alias("no_rule_orders"))


def rewards_per_rule_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid rule version: orders that met it and rewards it issued."""
    trace = reward_trace_of(spark, tables_dir).filter(F.col("rule_seq").isNotNull())
    stats = trace.groupBy("category", "rule_seq").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == REWARDED, F.lit(1))).alias("rewards"))
    rules = distinct_deliveries(valid_rules(spark, tables_dir)).select(
        "category", F.col("seq").alias("rule_seq"), "threshold")
    return (rules.join(stats, ["category", "rule_seq"], "left")
            .select("category", "rule_seq", "threshold",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("rewards", F.lit(0)).cast("long").alias("rewards")))


WHAT_IF_FACTORS = [0.5, 1.0, 2.0]


def reward_threshold_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewards per category with every threshold scaled by 0.5, 1 and 2.
    The three folds run as one, with the factor as an extra group key."""
    base = orders_with_rule(spark, tables_dir)
    factors = F.array(*[F.lit(f) for f in WHAT_IF_FACTORS])
    scaled = (base.withColumn("factor", F.explode(factors))
              .withColumn("threshold", F.col("threshold") * F.col("factor")))
    trace = reward_fold(scaled, ["factor", "category", "id"])
    rewarded = F.col("status") == REWARDED
    return trace.groupBy("factor", "category").agg(
        F.count(F.when(rewarded, F.lit(1))).alias("rewards"),
        F.count_distinct(F.when(rewarded, F.col("id"))).alias("rewarded_users"))


def top_spenders_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per category, the ``k`` users with the highest total valid spend.
    Ranking keeps only the top rows per partition before its shuffle."""
    orders = distinct_deliveries(valid_orders(spark, tables_dir))
    spend = orders.groupBy("category", "id").agg(F.sum("amount").alias("spend"),
                                                F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("category").orderBy(F.col("spend").desc(), F.col("id"))
    return (spend.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "id", "spend", "orders"))


def category_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid order, its category's total spend so far."""
    orders = valid_orders(spark, tables_dir).select("seq", "category", "amount")
    out = prefix_scan(orders, ["category"], ["seq"], [ScanSpec("total", "sum", "amount")],
                      dedup=["seq"], stats_from=raw_seqs(spark, tables_dir, ("order_feed",)))
    return out.select("seq", "category", "amount", "total")


def approx_distinct_users_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users with a valid order per category (HyperLogLog++,
    1% standard error).  Copies cannot change a distinct count, so the feed
    is not deduplicated."""
    orders = valid_orders(spark, tables_dir)
    return orders.groupBy("category").agg(
        F.approx_count_distinct("id", 0.01).cast("double").alias("users"))


SEARCH_MAX = 1_000_000
SEARCH_STEP = 500
SEARCH_SHARE = 0.01


def threshold_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the largest whole-number fixed threshold in
    [1, 1000000] at which at least 1% of the category's valid orders earn a
    reward (rule feed ignored).

    A coarse pass folds every order against thresholds 1, 501, 1001, ...
    and 1000000 at once; a fine pass then folds against every integer
    between the largest qualifying coarse threshold and the next coarse one.
    Both passes are exact folds.  Between two rewards at a threshold of 1 or
    more, any lower one earns a reward too, so rewards never rise with the
    threshold, and once a coarse threshold fails, all larger ones do.
    """
    orders = distinct_deliveries(valid_orders(spark, tables_dir)).select(
        "seq", "category", "id", "amount")
    sizes = orders.groupBy("category").agg(F.count(F.lit(1)).alias("valid_orders"))
    coarse_n = (SEARCH_MAX - 1) // SEARCH_STEP + 1
    coarse = reward_counts_on_grid(
        orders.withColumn("grid_lo", F.lit(1)).withColumn("grid_step", F.lit(SEARCH_STEP))
        .withColumn("grid_size", F.lit(coarse_n)))
    top = reward_counts_on_grid(
        orders.withColumn("grid_lo", F.lit(SEARCH_MAX)).withColumn("grid_step", F.lit(1))
        .withColumn("grid_size", F.lit(1)))
    counted = write_and_read(spark, coarse.unionByName(top).join(sizes, "category"),
                             "threshold_search", "coarse_counts")
    passing = counted.filter(F.col("rewards") >= F.col("valid_orders") * F.lit(SEARCH_SHARE))
    best = passing.groupBy("category").agg(F.max("threshold").alias("coarse"))
    fine_grid = best.select(
        "category", (F.col("coarse") + 1).alias("grid_lo"), F.lit(1).alias("grid_step"),
        F.least(F.lit(SEARCH_STEP - 1), F.lit(SEARCH_MAX) - F.col("coarse")).cast("int").alias("grid_size")
    ).filter(F.col("grid_size") > 0)
    fine = write_and_read(spark, reward_counts_on_grid(orders.join(fine_grid, "category")),
                          "threshold_search", "fine_counts")
    fine_pass = (fine.join(sizes, "category")
                 .filter(F.col("rewards") >= F.col("valid_orders") * F.lit(SEARCH_SHARE))
                 .groupBy("category").agg(F.max("threshold").alias("fine")))
    chosen = (best.join(fine_pass, "category", "left")
              .select("category", F.coalesce("fine", "coarse").alias("threshold")))
    at_chosen = counted.select("category", "threshold", "rewards").unionByName(
        fine.select("category", "threshold", "rewards"))
    result = (sizes.join(chosen, "category", "left")
              .join(at_chosen, ["category", "threshold"], "left")
              .select("category", F.col("threshold").cast("long"),
                      F.when(F.col("threshold").isNull(), F.lit(None))
                      .otherwise(F.coalesce("rewards", F.lit(0))).cast("long").alias("rewards"),
                      "valid_orders"))
    return result


MERGE_BATCHES = 4


def rule_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the rules-in-force table by upserting the rule feed in batches.

    The feed is cut into seq ranges that are merged out of order, with one
    range merged twice; each merge writes a new version of the table.  Rule
    versions that were merged are kept as rows, and a merge reads back only
    those of its own range to skip what it has seen.  The final table gives per
    category the newest valid rule and the number of distinct valid rule versions.
    """
    rules = valid_rules(spark, tables_dir)
    seqs = rules.select("seq")
    n = max(1, -(-seqs.count() // MERGE_BATCHES))
    width = seqs.select(bucket_width(seqs, F.col("seq"), n).alias("w")).first()["w"]
    batched = write_and_read(spark, distinct_deliveries(rules).withColumn(
        "part", F.call_function("div", F.col("seq"), F.lit(width))), "rule_table_merge", "batches", ["part"])
    ids = sorted(r[0] for r in batched.select("part").distinct().collect())
    plan = ids[len(ids) // 2:] + ids[:len(ids) // 2] + ids[:1]
    work = new_work_dir(spark, "rule_table_merge")
    table = seen = None
    for version, part in enumerate(plan):
        if version:
            seen = spark.read.schema("seq long, merge int, part int").parquet(f"{work}/merged").filter(
                (F.col("part") == part) & (F.col("merge") < version))
        merged, fresh = merge_rules(table, seen, batched.filter(F.col("part") == part), ["category"], "threshold")
        merged.write.parquet(f"{work}/rules/v{version:06d}")
        fresh.select("seq", F.lit(version).alias("merge"), "part").write.mode("append").partitionBy("part").parquet(
            f"{work}/merged")
        table = spark.read.parquet(f"{work}/rules/v{version:06d}")
    return table.select("category", "threshold", "seq", "versions")
