"""Cleaning of the raw snapshot feed: typing, validation, de-duplication, eligibility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.functions import parse
from viewcast.sources.tables import VIDEO_COLUMNS

COUNT_COLUMNS = ["view_count", "likes", "comment_count"]

# Validation rules of the typed table, in the order they are reported.
QUARANTINE_REASONS = ["missing_video_id", "missing_channel", "bad_published_at", "bad_count", "bad_flag"]


def row_key(columns: list[str] | None = None) -> Column:
    """Strong content hash of a raw row (identical rows share it)."""
    columns = columns or VIDEO_COLUMNS
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def distinct_rows(df: DataFrame, keep: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per identical raw row, projected to ``keep``.

    Only the 256-bit row hash and the kept columns are shuffled, not the full
    (possibly very long) raw text; partial aggregation removes copies that sit
    in the same input split before the shuffle.
    """
    # Identical raw rows share the hash, so grouping on (kept columns, hash) keeps one
    # of each; a plain distinct plans as a hash aggregate.
    return df.select(*keep, row_key(columns).alias("_row_key")).distinct()


def with_typed(df: DataFrame) -> DataFrame:
    """Add parsed columns next to the raw ones (raw columns stay unchanged)."""
    return df.select(
        "*",
        parse.parse_time("publishedAt").alias("published_at"),
        parse.flag("is_trending").alias("flag"),
        *[parse.count_value(c).alias(f"{c}_n") for c in COUNT_COLUMNS],
    )


def with_parsed(df: DataFrame) -> DataFrame:
    """Parse every raw text column once (``_pub``, ``_trend``, ``_<count>``, ``_flag``,
    ``_cd``) so later projections reference the results instead of repeating
    the parsing expressions."""
    return df.select(
        "*",
        parse.parse_time("publishedAt").alias("_pub"),
        parse.parse_time("trending_date").alias("_trend"),
        *[parse.decimal_or_null(c).alias(f"_{c}") for c in COUNT_COLUMNS],
        parse.flag("is_trending").alias("_flag"),
        parse.flag("comments_disabled").alias("_cd"),
    )


def quarantine_reason() -> Column:
    """First failed validation rule of a row of :func:`with_parsed`, null when valid."""
    bad_count = F.lit(False)
    for c in COUNT_COLUMNS:
        bad_count = bad_count | F.col(f"_{c}").isNull()
    return (
        F.when(F.col("video_id").isNull(), "missing_video_id")
        .when(F.col("channelId").isNull(), "missing_channel")
        .when(F.col("_pub").isNull(), "bad_published_at")
        .when(bad_count, "bad_count")
        .when(F.col("_flag").isNull(), "bad_flag")
    )


def typed_snapshot_columns() -> list[Column]:
    """Projection of a row of :func:`with_parsed` to the typed snapshot table."""
    return [
        F.col("video_id"),
        F.col("title"),
        F.col("_pub").alias("published_at"),
        F.col("channelId").alias("channel_id"),
        F.col("channelTitle").alias("channel_title"),
        F.col("categoryId").alias("category_id"),
        F.to_date("_trend").alias("trending_day"),
        F.col("tags"),
        *[F.col(f"_{c}").alias(c) for c in COUNT_COLUMNS],
        (F.col("_cd") == 1).alias("comments_disabled"),
        F.col("description"),
        (F.col("_flag") == 1).alias("is_trending"),
    ]


def typed_snapshots(raw: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """Valid typed rows, identical raw rows once (the batch form of the stream ingest).

    ``columns`` is a projection of the typed table.  It is applied before repeats are
    removed, so that long texts a job only derives numbers from are not shuffled.
    """
    valid = with_parsed(raw.withColumn("_row_key", row_key())).where(quarantine_reason().isNull())
    typed = valid.select("_row_key", *typed_snapshot_columns())
    if columns:
        typed = typed.select("_row_key", *columns)
    return typed.distinct().drop("_row_key")


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows failing validation with the first failed rule, identical raw rows once."""
    keep = ["video_id", "channelId", "publishedAt", "view_count", "likes", "comment_count", "is_trending"]
    bad = with_parsed(raw.withColumn("_row_key", row_key())).withColumn("reason", quarantine_reason())
    return bad.where(F.col("reason").isNotNull()).select("_row_key", *keep, "reason").distinct().drop("_row_key")


def classifier_eligible(raw: DataFrame, year: int | None = 2022) -> DataFrame:
    """Rows with every key column present, published in ``year`` (None: in any year).

    Key columns: video_id, title, channelId, channelTitle, categoryId, the
    three counts (raw text present), a parsed publish time and a flag.
    """
    typed = with_typed(raw)
    keys_present = (
        F.col("video_id").isNotNull()
        & F.col("title").isNotNull()
        & F.col("channelId").isNotNull()
        & F.col("channelTitle").isNotNull()
        & F.col("categoryId").isNotNull()
        & F.col("view_count").isNotNull()
        & F.col("likes").isNotNull()
        & F.col("comment_count").isNotNull()
        & F.col("flag").isNotNull()
    )
    return typed.where(keys_present & (F.col("published_at").isNotNull() if year is None else in_year("published_at", year)))


def in_year(ts: str, year: int) -> Column:
    """Whether the time lies in ``year``; names it once, as Spark parses a text again for each mention in a filter."""
    return F.year(ts) == year


def assert_complete(df: DataFrame, columns: list[str]) -> None:
    """Raise when any of ``columns`` has a missing value (one aggregation pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    missing = {c: counts[c] for c in columns if counts[c]}
    if missing:
        raise ValueError(f"missing values in required columns: {missing}")
