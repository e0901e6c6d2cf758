"""Per-channel activity and averages over trending videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import parse
from viewcast.operators import cleaning
from viewcast.operators.joins import join_group_stats
from viewcast.session import cut_lineage
from viewcast.sources import tables


def trending_distinct(spark: SparkSession, root: str, keep: list[str], materialize: bool = False) -> DataFrame:
    """Trending rows (flag 1), identical raw rows once, projected to ``keep`` + ``_row_key``.

    With ``materialize`` the narrow result is checkpointed, for plans that use
    it in several branches (otherwise each branch re-scans and re-shuffles).
    """
    raw = tables.videos(spark, root)
    cols = list(dict.fromkeys(keep + ["is_trending"]))
    rows = cleaning.distinct_rows(raw, cols)
    rows = rows.where(parse.flag("is_trending") == 1)
    return cut_lineage(rows) if materialize else rows


def _rates(df: DataFrame) -> DataFrame:
    v = parse.count_value("view_count")
    return df.select(
        "*",
        v.alias("views"),
        F.when(v != 0, parse.count_value("likes") / v).otherwise(F.lit(0.0)).alias("like_rate"),
        F.when(v != 0, parse.count_value("comment_count") / v).otherwise(F.lit(0.0)).alias("comment_rate"),
    )


def channel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per channel title: trending rows, mean views, mean like and comment rates,
    and how many channel ids share the title.

    Aggregates combine map-side, so a channel holding a large share of the rows
    is reduced inside each input task before the shuffle.
    """
    rows = trending_distinct(spark, root, ["channelTitle", "channelId", "view_count", "likes", "comment_count"])
    rows = _rates(rows.where(F.col("channelTitle").isNotNull()))
    return rows.groupBy(F.col("channelTitle").alias("channel_title")).agg(
        F.count(F.lit(1)).alias("channel_activity"),
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        F.avg("like_rate").alias("avg_like_rate"),
        F.avg("comment_rate").alias("avg_comment_rate"),
        F.count_distinct("channelId").alias("channel_ids"),
    )


def channel_leave_one_out_views(spark: SparkSession, root: str) -> DataFrame:
    """Per trending row: channel mean views with and without the row itself.

    The per-channel sums are joined back with :func:`join_group_stats`, which
    spreads the rows of very large channels over many tasks.
    """
    rows = trending_distinct(spark, root, ["video_id", "channelTitle", "view_count"])
    rows = rows.where(F.col("channelTitle").isNotNull()).select(
        "video_id", "channelTitle", "_row_key", parse.count_value("view_count").alias("views")
    )
    rows = cut_lineage(rows)
    stats = rows.groupBy("channelTitle").agg(F.count(F.lit(1)).alias("_n"), F.sum("views").alias("_sum"))
    joined = join_group_stats(rows, stats, "channelTitle", F.xxhash64("_row_key"))
    return joined.select(
        "video_id",
        F.col("channelTitle").alias("channel_title"),
        "views",
        F.col("_n").alias("n"),
        (F.col("_sum") / F.col("_n")).alias("channel_avg_views"),
        F.when(F.col("_n") > 1, (F.col("_sum") - F.col("views")) / (F.col("_n") - 1)).alias("loo_avg_views"),
    )
