"""Current-row-per-video state table maintained by merging snapshot batches.

The state holds one row per (video, trending day) and is bucketed by the day,
so a batch of recent snapshots rewrites only the buckets of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewcast.streaming import state
from viewcast.streaming.ingest import typed_stream

DAY_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("trending_day", T.DateType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("is_trending", T.BooleanType()),
    ]
)
_ROW_FIELDS = ["channel_id", "category_id", "published_at", "view_count", "likes", "comment_count", "is_trending"]


def _best_per_day(df: DataFrame) -> DataFrame:
    """One row per (video, day): largest views, then likes, then comments (then the
    remaining fields, so the choice is deterministic)."""
    order = F.struct(
        F.col("view_count"), F.col("likes"), F.col("comment_count"), F.col("channel_id"),
        F.col("category_id"), F.col("published_at"), F.col("is_trending"),
    )
    return df.groupBy("video_id", "trending_day").agg(
        F.max_by(F.struct(*_ROW_FIELDS), order).alias("r")
    ).select("video_id", "trending_day", "r.*")


def merge_snapshots(prev: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of typed snapshots into the (video, day) state; idempotent."""
    part = batch.where(F.col("video_id").isNotNull()).select(*DAY_SCHEMA.fieldNames())
    return _best_per_day(prev.unionByName(part))


def current_rows(day_state: DataFrame) -> DataFrame:
    """One row per video: the latest trending day (null earliest) wins, then views,
    likes and comments."""
    order = F.struct(
        F.col("trending_day").isNotNull(), F.col("trending_day"), F.col("view_count"), F.col("likes"),
        F.col("comment_count"),
    )
    return day_state.groupBy("video_id").agg(
        F.max_by(F.struct("trending_day", *_ROW_FIELDS), order).alias("r"),
        F.count_distinct("trending_day").alias("snapshots"),
        F.min("trending_day").alias("first_trending_day"),
    ).select(
        "video_id", "r.channel_id", "r.category_id", "r.published_at",
        F.col("r.trending_day").alias("last_trending_day"), "first_trending_day", "snapshots",
        "r.view_count", "r.likes", "r.comment_count", "r.is_trending",
    )


def start_latest_upsert(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, file_glob: str = "*.parquet",
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    rows = typed_stream(spark, source_dir, file_glob, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        part = batch.where(F.col("video_id").isNotNull()).select(*DAY_SCHEMA.fieldNames())
        state.merge_state(spark, state_dir, DAY_SCHEMA, part, ["trending_day"], _best_per_day, batch_id)

    w = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_latest(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_rows(state.read_state(spark, state_dir, DAY_SCHEMA))
