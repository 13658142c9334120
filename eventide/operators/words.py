"""Words of a message topic: decoding, tokens and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import decode_utf8, utc_day, words_lowercase, words_raw
from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, ScanSpec, prefix_scan

MESSAGE_ID = ["topic", "partition", "offset"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``line``, the value decoded as UTF-8 (ill-formed sequences become
    U+FFFD; a null value gives a null line).  Works on streams too."""
    return messages.withColumn("line", decode_utf8(F.col("value")))


def tokens(messages: DataFrame, lowercase: bool) -> DataFrame:
    """One row per token of each non-null message: message columns, ``pos``
    (0-based), ``word`` and ``count`` (always 1).

    Lower-case tokens are the non-empty runs of ASCII word characters after
    lower-casing; raw tokens keep case and the splitting rules of a regex
    split (see :func:`eventide.functions.text.words_raw`).
    """
    text = decode_utf8(F.col("value"))
    words = words_lowercase(text) if lowercase else words_raw(text)
    return (messages.filter(F.col("value").isNotNull())
            .select("*", F.posexplode(words).alias("pos", "word"))
            .withColumn("count", F.lit(1).cast("long")))


def running_word_count(token_rows: DataFrame, order: list[str] | None = None,
                       dedup: list[str] | None = None,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Replace ``count`` with the number of equal tokens up to and including
    this one, messages in ``order`` (default timestamp, partition, offset)
    and tokens by position.  A frequent word is spread over time buckets."""
    order = order or ["timestamp", "partition", "offset", "pos"]
    return prefix_scan(token_rows.drop("count"), ["word"], order,
                       [ScanSpec("count", "count", "word")],
                       rows_per_bucket=rows_per_bucket, dedup=dedup)


def word_counts(token_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Token count per word (and ``by`` columns); partial aggregation runs
    before the shuffle."""
    return token_rows.groupBy(*(by or []), "word").agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int, count: str, item: str) -> DataFrame:
    """The ``k`` rows with the highest ``count``, ties by ``item`` in
    code-point order, numbered 1..k in ``rank``.

    ``orderBy().limit()`` keeps the top ``k`` of each partition before the
    single merge, so only ``k`` rows per partition leave their task; the
    rank is numbered over those ``k`` rows only.
    """
    from pyspark.sql import Window
    top = counts.orderBy(F.col(count).desc(), F.col(item)).limit(k)
    w = Window.orderBy(F.col(count).desc(), F.col(item))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), item, count)


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    return top_k(counts, k, "count", "word")


def with_day(messages: DataFrame, ts: str = "timestamp") -> DataFrame:
    return messages.withColumn("day", utc_day(F.col(ts)))


def trending_words(per_day: DataFrame, k: int = 20, days_before: int = 7) -> DataFrame:
    """The ``k`` words of each day whose use rose most: day, rank, word, count, expected, score.

    ``per_day`` has (day, word, count).  A word is expected as often as its share of all
    tokens of the ``days_before`` calendar days before says; the score is the squared excess
    over that, divided by ``expected + 1``.  Ties go by word in code-point order.  Days
    without tokens in the days before have no rows.

    A word has one row per day, so no task holds more than the days of a word, and each
    task passes on only its best ``k`` words of a day."""
    from pyspark.sql import Window
    earlier, number = (-days_before, -1), F.unix_date("day")
    totals = per_day.groupBy("day").agg(F.sum("count").alias("_today"))
    totals = totals.withColumn("_all_before", F.sum("_today").over(Window.orderBy(number).rangeBetween(*earlier)))
    own = F.coalesce(F.sum("count").over(Window.partitionBy("word").orderBy(number).rangeBetween(*earlier)), F.lit(0))
    rows = per_day.withColumn("_before", own).join(totals.where("_all_before > 0"), "day")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("count", "_before", "_today", "_all_before")}
    rose = rows.where(whole["count"] * whole["_all_before"] > whole["_before"] * whole["_today"])
    expected = F.col("_before").cast("double") * F.col("_today") / F.col("_all_before")
    excess = F.col("count") - F.col("expected")
    scored = rose.withColumn("expected", expected).withColumn("score", excess * excess / (F.col("expected") + 1))
    best = Window.partitionBy("day").orderBy(F.col("score").desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("day", "rank", "word", "count", "expected", "score"))
