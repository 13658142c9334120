"""Parsers for the three line formats, as Column expressions.

Numbers are checked against a strict pattern before they are cast, because
Spark's cast forgives things the feeds must reject (surrounding spaces,
``5.`` or ``1e3`` as a decimal).  ``\\A`` and ``\\z`` anchor the whole field;
``$`` would also match before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign followed by digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# An optional sign, digits, and an optional fraction of one or more digits.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

ORDER_FIELDS = ["id", "name", "category", "count", "price"]


def split_fields(line: Column, separator: str, fields: int) -> Column:
    """The first ``fields`` fields of a line split at a one-character
    separator, keeping empty fields (two separators in a row give an empty
    one).  The split stops after ``fields`` pieces; the rest of a long line
    stays in one extra element and is never split."""
    pattern = "\\" + separator if separator in ".:|" else separator
    return F.split(line, pattern, fields + 1)


def field(parts: Column, index: int) -> Column:
    """0-based field, or null when the line has fewer fields."""
    return F.get(parts, index)


def strict_int(text: Column) -> Column:
    """32-bit integer from an optional sign plus digits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """64-bit integer from an optional sign plus digits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def strict_decimal(text: Column) -> Column:
    """Double from a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_orders(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id, name, category, count, price, valid`` parsed from
    ``id name category count price`` lines split at single spaces.

    Extra fields are ignored.  Text fields are kept exactly as written.
    """
    parts = split_fields(F.col(line), " ", 5)
    return (df
            .withColumn("_parts", parts)
            .withColumn("id", field(F.col("_parts"), 0))
            .withColumn("name", field(F.col("_parts"), 1))
            .withColumn("category", field(F.col("_parts"), 2))
            .withColumn("count", strict_int(field(F.col("_parts"), 3)))
            .withColumn("price", strict_decimal(field(F.col("_parts"), 4)))
            .withColumn("valid", F.col("id").isNotNull() & F.col("name").isNotNull()
                        & F.col("category").isNotNull() & F.col("count").isNotNull()
                        & F.col("price").isNotNull())
            .drop("_parts"))


def order_reject_reason(line: Column) -> Column:
    """Why an order line does not parse, or null if it does.  The first
    failing check wins."""
    parts = split_fields(line, " ", 5)
    return (F.when(F.size(parts) < 5, F.lit("too_few_fields"))
            .when(strict_int(field(parts, 3)).isNull(), F.lit("bad_count"))
            .when(strict_decimal(field(parts, 4)).isNull(), F.lit("bad_price")))


def parse_rules(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``category, threshold, valid`` from ``category threshold`` lines."""
    parts = split_fields(F.col(line), " ", 2)
    return (df
            .withColumn("_parts", parts)
            .withColumn("category", field(F.col("_parts"), 0))
            .withColumn("threshold", strict_decimal(field(F.col("_parts"), 1)))
            .withColumn("valid", F.col("category").isNotNull() & F.col("threshold").isNotNull())
            .drop("_parts"))


def rule_reject_reason(line: Column) -> Column:
    parts = split_fields(line, " ", 2)
    return (F.when(F.size(parts) < 2, F.lit("too_few_fields"))
            .when(strict_decimal(field(parts, 1)).isNull(), F.lit("bad_threshold")))


def parse_timed_events(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key, ts_ms, valid`` from ``key:epochMillis`` lines.

    A line that does not parse becomes key ``'0'`` and time 0, the values
    that :func:`drop_sentinel_events` removes.
    """
    parts = split_fields(F.col(line), ":", 2)
    ts = strict_long(field(parts, 1))
    valid = (F.size(parts) >= 2) & ts.isNotNull()
    return (df
            .withColumn("valid", valid)
            .withColumn("key", F.when(valid, field(parts, 0)).otherwise(F.lit("0")))
            .withColumn("ts_ms", F.when(valid, ts).otherwise(F.lit(0).cast("long"))))


def timed_reject_reason(line: Column) -> Column:
    parts = split_fields(line, ":", 2)
    ts = strict_long(field(parts, 1))
    return (F.when(F.size(parts) < 2, F.lit("too_few_fields"))
            .when(ts.isNull(), F.lit("bad_time"))
            .when((field(parts, 0) == F.lit("0")) | (ts == 0), F.lit("sentinel")))


def drop_sentinel_events(df: DataFrame) -> DataFrame:
    """Keep events whose key is not exactly ``'0'`` and whose time is not 0.

    Unparsable lines carry exactly those values, so they go too.
    """
    return df.filter((F.col("key") != F.lit("0")) & (F.col("ts_ms") != 0))


def order_amounts(orders: DataFrame) -> DataFrame:
    """Add ``amount = count * price`` (a double) to parsed orders.  The
    (category, id) key stays two columns so no separator can merge keys."""
    return orders.withColumn("amount", F.col("count").cast("double") * F.col("price"))
