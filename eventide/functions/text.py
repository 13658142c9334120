"""UTF-8 decoding, word tokenizers and text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is an ASCII letter, digit or underscore; everything else,
# accented and non-Latin letters included, separates words.
WORD_RUN = "[A-Za-z0-9_]+"
STARTS_WITH_SEPARATOR = r"\A[^A-Za-z0-9_]"

# Time format used in window reports.
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss:SSS"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each maximal ill-formed byte sequence becomes U+FFFD.
    Null stays null and empty stays empty."""
    return F.make_valid_utf8(value.cast("string"))


def is_well_formed_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def words_lowercase(text: Column) -> Column:
    """Lower-case, then the non-empty runs of word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def words_raw(text: Column) -> Column:
    """Case-kept tokens with the splitting rules of a regex split on ``\\W+``
    that drops trailing empty pieces: an empty text gives one empty token, a
    text without word characters gives none, and a text that starts with a
    separator gets a leading empty token."""
    runs = F.regexp_extract_all(text, F.lit(WORD_RUN), 0)
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(F.size(runs) == 0, runs)
            .when(text.rlike(STARTS_WITH_SEPARATOR), F.concat(F.array(F.lit("")), runs))
            .otherwise(runs))


def utc_millis_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss:SSS`` in UTC, whatever the
    session time zone."""
    ntz = F.expr("timestampadd(MILLISECOND, 0, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    return F.date_format(F.timestamp_add("MILLISECOND", ms, ntz), REPORT_TIME_FORMAT)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    return F.date_from_unix_date(day.cast("int"))
