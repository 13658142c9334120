"""Jobs over the message topic: decoding, tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import words as W
from eventide.operators.audit import decode_failures, offset_gaps
from eventide.operators.dedup import distinct_deliveries
from eventide.operators.scan import add_bucket
from eventide.plans.common import write_and_read
from eventide.session import new_work_dir
from eventide.sources.tables import read_table
from eventide.sources.topic import merge_word_totals_day

TOKEN_COLUMNS = ["partition", "offset", "pos", "word", "count"]


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic, one row per (topic, partition, offset)."""
    return distinct_deliveries(read_table(spark, tables_dir, "message_log"), W.MESSAGE_ID)


def lower_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokens(messages(spark, tables_dir), lowercase=True)


def kafka_value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message with its value decoded as UTF-8 text."""
    decoded = W.decode_messages(messages(spark, tables_dir))
    return decoded.select("topic", "partition", "offset", "timestamp", "line")


def tokenize_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-kept tokens of each message, with a leading empty token when
    the message starts with a separator."""
    return W.tokens(messages(spark, tables_dir), lowercase=False).select(*TOKEN_COLUMNS)


def tokenize_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased non-empty tokens of each message."""
    return lower_tokens(spark, tables_dir).select(*TOKEN_COLUMNS)


MESSAGES_PER_BUCKET = 1 << 14


def _running(spark: SparkSession, tables_dir: str, lowercase: bool) -> DataFrame:
    raw = read_table(spark, tables_dir, "message_log")
    toks = W.tokens(raw, lowercase=lowercase).select(
        "topic", "partition", "offset", "timestamp", "pos", "word", "count")
    # Time buckets sized by message count, from the timestamp column alone.
    stamps = raw.select(F.unix_micros("timestamp").alias("us"))
    toks = add_bucket(toks, F.unix_micros("timestamp"), stamps, MESSAGES_PER_BUCKET)
    counted = W.running_word_count(toks, dedup=["topic", "partition", "offset", "pos"])
    return counted.select(*TOKEN_COLUMNS)


def raw_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive running count for every token as it arrives."""
    return _running(spark, tables_dir, lowercase=False)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased running count for every non-empty token as it arrives."""
    return _running(spark, tables_dir, lowercase=True)


def word_totals(spark: SparkSession, tables_dir: str, lowercase: bool = True) -> DataFrame:
    toks = W.tokens(messages(spark, tables_dir), lowercase=lowercase)
    return W.word_counts(toks)


def word_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased words."""
    return W.top_words(word_totals(spark, tables_dir), k)


def word_count_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word counts per UTC day of the message timestamp."""
    toks = W.with_day(lower_tokens(spark, tables_dir))
    return W.word_counts(toks, ["day"]).select("day", "word", "count")


def trending_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the 20 lower-cased words whose use rose most beyond what the week before
    leads one to expect."""
    return W.trending_words(write_and_read(spark, word_count_per_day(spark, tables_dir), "trending_words_job", "days"))


def new_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: words seen for the first time that day, and distinct
    words that day."""
    msgs = W.with_day(messages(spark, tables_dir).filter(F.col("value").isNotNull()))
    per_day = W.with_day(W.tokens(messages(spark, tables_dir), lowercase=True)) \
        .select("day", "word").dropDuplicates()
    first = per_day.groupBy("word").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    words = per_day.groupBy("day").agg(F.count(F.lit(1)).alias("words"))
    days = msgs.select("day").distinct()
    return (days.join(words, "day", "left").join(new, "day", "left")
            .select("day", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"),
                    F.coalesce("words", F.lit(0)).cast("long").alias("words")))


def approx_distinct_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct lower-cased words per UTC day (HyperLogLog++, 1%
    standard error)."""
    toks = W.with_day(W.tokens(read_table(spark, tables_dir, "message_log"), lowercase=True))
    return toks.groupBy("day").agg(
        F.approx_count_distinct("word", 0.01).cast("double").alias("distinct_words"))


def approx_heavy_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words that make up at least ``share`` of all tokens.  Counts are
    combined map-side per word, so only distinct words per partition cross
    the shuffle; the listed counts are exact."""
    counts = word_totals(spark, tables_dir)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.filter(F.col("count") >= total * F.lit(share))
            .select("word", F.col("count").alias("approx_count")))


def word_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals kept in a table that is merged one UTC day at a time; a
    log of applied days makes a repeated merge a no-op.  Each day is merged
    in order and the last day is merged twice to show that."""
    toks = W.with_day(lower_tokens(spark, tables_dir))
    # The topic is read once; each merge then reads the counts of its own day.
    per_day = write_and_read(spark, W.word_counts(toks, ["day"]), "word_totals_upsert", "days", ["day"])
    work = new_work_dir(spark, "word_totals_upsert")
    days = [r["day"] for r in per_day.select("day").distinct().orderBy("day").collect()]
    for day in days + days[-1:]:
        merge_word_totals_day(spark, per_day.filter(F.col("day") == F.lit(day)), day, work)
    from eventide.sources.topic import read_word_totals
    return read_word_totals(spark, work)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range read and offsets missing in it."""
    return offset_gaps(read_table(spark, tables_dir, "message_log"))


def decode_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose value is null, empty or not well-formed UTF-8."""
    return decode_failures(read_table(spark, tables_dir, "message_log"))
