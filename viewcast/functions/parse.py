"""Typing of the raw text columns of the snapshot feed.

All functions return ``Column`` expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation and run unchanged
on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publish and trending times arrive in these text layouts; the first that
# parses a value completely wins, date-only layouts give midnight, 'Z' is a
# literal (no zone shift).
TIME_FORMATS = [
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyy/M/d H:mm[:ss]",
]

# Truth spellings (compared after trimming and lower-casing).
TRUE_TEXTS = ["1", "1.0", "true"]
FALSE_TEXTS = ["0", "0.0", "false"]

# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with(c: str | Column, fmt: str) -> Column:
    """Timestamp (without zone) of the trimmed text in one layout, else null.

    The text is read as UTC and taken back from the epoch, so clock changes of the session's
    time zone cannot shift it.
    """
    utc = F.try_to_timestamp(F.concat(F.trim(_col(c)), F.lit(" Z")), F.lit(f"{fmt} X"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(utc).cast("decimal(18,6)"))


def parse_time(c: str | Column, formats: list[str] | None = None) -> Column:
    """Row-wise: the first layout that parses the trimmed text, else null."""
    formats = formats or TIME_FORMATS
    return F.coalesce(*[parse_with(c, f) for f in formats])


def time_format_index(c: str | Column, formats: list[str] | None = None) -> Column:
    """1-based position of the layout that :func:`parse_time` used, else null."""
    formats = formats or TIME_FORMATS
    return F.coalesce(
        *[F.when(parse_with(c, f).isNotNull(), F.lit(i + 1)) for i, f in enumerate(formats)]
    ).cast("int")


def flag(c: str | Column) -> Column:
    """1/0 for the truth spellings, null for anything else."""
    t = F.lower(F.trim(_col(c)))
    return (
        F.when(t.isin(*TRUE_TEXTS), F.lit(1)).when(t.isin(*FALSE_TEXTS), F.lit(0)).cast("int")
    )


def truth(c: str | Column) -> Column:
    """Boolean form of :func:`flag`."""
    return flag(c) == 1


def is_decimal_text(c: str | Column) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(c: str | Column) -> Column:
    """The trimmed text read as a decimal number truncated to a whole count, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double").try_cast("bigint"))


def count_value(c: str | Column) -> Column:
    """Count columns: decimal text (exponent allowed) truncated, anything else 0."""
    return F.coalesce(decimal_or_null(c), F.lit(0).cast("bigint"))


def is_missing_text(c: str | Column) -> Column:
    """Null, blank after trimming, or the text 'nan' in any case."""
    col = _col(c)
    t = F.lower(F.trim(col))
    return col.isNull() | (t == "") | (t == "nan")


def time_period(hour: str | Column, names: tuple[str, str, str, str] = ("dawn", "morning", "afternoon", "evening")) -> Column:
    """Part of day of an hour: [0,6), [6,12), [12,18), [18,24); null hour gives null."""
    h = _col(hour)
    return (
        F.when(h < 6, names[0]).when(h < 12, names[1]).when(h < 18, names[2]).when(h < 24, names[3])
    )


def is_weekend(ts: str | Column) -> Column:
    """1 for Saturday or Sunday (weekday() counts Monday as 0)."""
    return F.when(F.weekday(_col(ts)) >= 5, 1).otherwise(0).cast("int")


WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def weekday_name(ts: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(_col(ts)) + 1)
