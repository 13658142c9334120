"""Jobs over the log lines and the substring rule feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedup import distinct_deliveries
from eventide.operators.rules import route_by_substring
from eventide.operators.running import prior_count
from eventide.operators.words import top_k
from eventide.sources.sinks import write_labelled
from eventide.session import new_work_dir
from eventide.sources.tables import read_table


def routed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "text_lines")
    patterns = read_table(spark, tables_dir, "pattern_feed")
    seqs = lines.select("seq").unionByName(patterns.select("seq"))
    return route_by_substring(lines, patterns, stats_from=seqs)


def substring_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each line by the rule in force: matched lines to the main
    output with the rule, the rest to a side output.  Both outputs are
    written as labelled parts of one folder; the job returns them read
    back."""
    routed = routed_lines(spark, tables_dir).select("seq", "line", "rule", "route", "output")
    path = f"{new_work_dir(spark, 'substring_route_job')}/routes"
    written = write_labelled(routed, "route", path)
    return written.select("seq", "line", "rule", "route", "output")


def labelled_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two route outputs written under labels 'matched' and 'rejected'
    into one folder and read back."""
    routed = routed_lines(spark, tables_dir).select(
        F.col("route").alias("label"), "seq", "output")
    path = f"{new_work_dir(spark, 'labelled_sink')}/outputs"
    return write_labelled(routed, "label", path).select("label", "seq", "output")


def substring_rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output: lines that miss the rule or come before any rule."""
    routed = routed_lines(spark, tables_dir)
    return routed.filter(F.col("route") == "rejected").select("seq", "line", "rule", "reason")


def substring_rule_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule version: the lines it judged and how many it matched."""
    routed = routed_lines(spark, tables_dir).filter(F.col("rule_seq").isNotNull())
    stats = routed.groupBy("rule_seq").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("route") == "matched", F.lit(1))).alias("matched"))
    versions = distinct_deliveries(read_table(spark, tables_dir, "pattern_feed")).select(
        F.col("seq").alias("rule_seq"), "rule")
    return (versions.join(stats, "rule_seq", "left")
            .select("rule_seq", "rule", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("matched", F.lit(0)).cast("long").alias("matched")))


def line_repeat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every line, how often exactly the same line was seen before it.
    A very frequent line is spread over seq buckets."""
    lines = read_table(spark, tables_dir, "text_lines")
    return prior_count(lines, ["line"], dedup=["seq"]).select("seq", "line", "prior")


def first_seen_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line with its first and last seq and occurrences."""
    lines = distinct_deliveries(read_table(spark, tables_dir, "text_lines"))
    return lines.groupBy("line").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                                     F.count(F.lit(1)).alias("occurrences"))


def line_frequency_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most repeated lines."""
    lines = distinct_deliveries(read_table(spark, tables_dir, "text_lines"))
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, k, "occurrences", "line")
