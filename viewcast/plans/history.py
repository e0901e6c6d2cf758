"""What a channel had achieved before each of its videos was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.operators import cleaning
from viewcast.operators.ranking import running_sums
from viewcast.session import cut_lineage
from viewcast.sources import tables

TOTALS = ["videos", "trended", "views"]


def channel_history(snapshots: DataFrame) -> DataFrame:
    """For every video, its channel's earlier videos and how those had trended by then.

    ``snapshots`` are typed rows (``channel_id``, ``video_id``, ``published_at``, ``trending_day``,
    ``view_count``).  A video is published at the earliest time of its rows.  Two orders of time meet here:
    an earlier video must be published before this one, and its trending days must lie before
    this one's publish date.  Both hold from one moment on, so each new fact about a video, its publication
    and every new high of its views, becomes one entry at that moment, and the history
    is a running sum per channel.  The sum is split by ranges of time, so a channel with a large
    share of all rows is spread over many tasks.

    ``earlier_mean_views`` takes the highest count that each earlier video had shown by then.  Repeated rows
    and row order change nothing; videos published at the same moment don't count for each other.
    """
    key = ["channel_id", "video_id"]
    video = Window.partitionBy(*key)
    by_day = video.orderBy(F.asc_nulls_first("trending_day"))
    # One row for each video and day, at most; days are few, so a video's window is small.
    days = snapshots.groupBy(*key, "trending_day").agg(F.min("published_at").alias("first"), F.max("view_count").alias("most"))
    counted = F.when(F.col("trending_day").isNotNull(), F.col("most"))
    days = cut_lineage(
        days.select(
            *key,
            F.min("first").over(video).alias("published_at"),
            "trending_day",
            F.row_number().over(by_day).alias("row"),
            F.max(counted).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("high"),
            F.max(counted).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("high_before"),
        )
    )
    videos = days.where("row = 1").select(*key, "published_at")
    after_publication = F.col("published_at") + F.expr("INTERVAL '0.000001' SECOND")
    after_day = F.date_add("trending_day", 1).cast("timestamp_ntz")
    none = F.lit(0).cast("long")
    published = videos.select(
        "channel_id",
        after_publication.alias("at"),
        F.lit(1).cast("long").alias("videos"),
        none.alias("trended"),
        none.alias("views"),
        F.col("published_at").alias("published"),
    )
    highs = days.where("trending_day IS NOT NULL AND (high_before IS NULL OR high > high_before)").select(
        "channel_id",
        F.greatest(after_publication, after_day).alias("at"),
        none.alias("videos"),
        F.col("high_before").isNull().cast("long").alias("trended"),
        (F.col("high") - F.coalesce("high_before", none)).alias("views"),
        F.lit(None).cast("timestamp_ntz").alias("published"),
    )
    asked = videos.select(
        "channel_id", F.col("published_at").alias("at"), *[none.alias(c) for c in TOTALS], F.lit(None).cast("timestamp_ntz").alias("published")
    )
    moments = published.unionByName(highs).unionByName(asked).groupBy("channel_id", "at").agg(
        *[F.sum(c).alias(c) for c in TOTALS], F.max("published").alias("published")
    )
    history = running_sums(moments, [F.asc("channel_id"), F.asc("at")], TOTALS, ["channel_id"], max_cols=("published",))
    known = history.select(
        "channel_id",
        F.col("at").alias("published_at"),
        F.col("videos_cum").alias("earlier_videos"),
        F.col("published_cum").alias("previous_published_at"),
        F.col("trended_cum").alias("earlier_trending"),
        F.when(F.col("trended_cum") > 0, F.col("views_cum") / F.col("trended_cum")).alias("earlier_mean_views"),
    )
    return videos.join(known, ["channel_id", "published_at"]).select(
        *key, "published_at", "earlier_videos", "previous_published_at", "earlier_trending", "earlier_mean_views"
    )


def channel_history_at_publish(spark: SparkSession, root: str) -> DataFrame:
    """Creator history of every video without knowledge of the future, from the valid snapshots."""
    parsed = cleaning.with_parsed(tables.videos(spark, root)).where(cleaning.quarantine_reason().isNull())
    return channel_history(parsed.select(*cleaning.typed_snapshot_columns()))
