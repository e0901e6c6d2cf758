"""Incremental refresh of the regression feature table as snapshot batches arrive.

Per-row features (views, tags, text) never change once a row is known; the
channel features depend on every row of the channel.  The row store and the
feature table are both bucketed by channel (see :mod:`viewcast.streaming.state`),
so all rows of a channel live in one bucket.  Each batch

1. finds the buckets its rows fall into and reads only those buckets' known
   rows;
2. keeps the batch rows not seen before (anti-join on the row hash) and writes
   the touched buckets of the row store anew;
3. recomputes the channel statistics and feature rows of the touched buckets
   from their complete rows; every other bucket of the feature table is
   carried over untouched.

Batch ``b`` reads only state written before ``b``, so a replay after a
restart rewrites the same output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewcast.functions import text
from viewcast.operators import cleaning
from viewcast.operators.joins import join_group_stats
from viewcast.sources.tables import VIDEO_COLUMNS, VIDEOS_SCHEMA, stream_files
from viewcast.streaming import state

ROW_SCHEMA = T.StructType(
    [
        T.StructField("_row_key", T.StringType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("log_views", T.DoubleType()),
        T.StructField("comment_rate", T.DoubleType()),
        T.StructField("tags_count", T.IntegerType()),
    ]
)
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("_row_key", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("log_views", T.DoubleType()),
        T.StructField("channel_activity", T.LongType()),
        T.StructField("log_channel_avg_views", T.DoubleType()),
        T.StructField("channel_avg_comment_rate", T.DoubleType()),
        T.StructField("tags_count", T.IntegerType()),
    ]
)
OUTPUT_COLUMNS = ["video_id", "log_views", "channel_activity", "log_channel_avg_views", "channel_avg_comment_rate", "tags_count"]


def regression_row_features(raw: DataFrame, year: int = 2022) -> DataFrame:
    """Static per-row features of the regression rows in ``raw`` (one row per distinct raw row)."""
    rows = cleaning.with_typed(cleaning.distinct_rows(raw, VIDEO_COLUMNS))
    rows = rows.where((F.col("flag") == 1) & cleaning.in_year("published_at", year) & (F.col("view_count_n") > 0))
    return rows.select(
        "_row_key",
        "video_id",
        "channelTitle",
        F.col("view_count_n").alias("views"),
        F.log1p(F.col("view_count_n").cast("double")).alias("log_views"),
        (F.col("comment_count_n") / F.col("view_count_n")).alias("comment_rate"),
        F.size(text.raw_tags("tags")).cast("int").alias("tags_count"),
    )


def _features(rows: DataFrame, channels: DataFrame) -> DataFrame:
    j = join_group_stats(rows, channels, "channelTitle", F.xxhash64("_row_key"), count_col="n")
    return j.select(
        "_row_key",
        "channelTitle",
        "video_id",
        "log_views",
        F.col("n").alias("channel_activity"),
        F.log1p(F.col("views_sum") / F.col("n")).alias("log_channel_avg_views"),
        (F.col("rate_sum") / F.col("n")).alias("channel_avg_comment_rate"),
        "tags_count",
    )


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: str) -> None:
    rows_dir, feat_dir = f"{base}/rows", f"{base}/features"
    key = ["channelTitle"]
    part = regression_row_features(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = state.touched_buckets(part, key)
        if not touched:
            return
        known = state.read_state(spark, rows_dir, ROW_SCHEMA, before=batch_id, buckets=touched)
        new = part.join(known.select("_row_key"), "_row_key", "left_anti")
        state.write_state(known.unionByName(new), rows_dir, batch_id, key)
    finally:
        part.unpersist()
    rows = state.read_state(spark, rows_dir, ROW_SCHEMA, before=batch_id + 1, buckets=touched)
    channels = rows.where(F.col("channelTitle").isNotNull()).groupBy("channelTitle").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("views").cast("double")).alias("views_sum"), F.sum("comment_rate").alias("rate_sum")
    )
    state.write_state(_features(rows, channels), feat_dir, batch_id, key)


def start_feature_refresh(
    spark: SparkSession, source_dir: str, base: str, checkpoint: str, file_glob: str = "*.parquet",
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    stream = stream_files(spark, source_dir, file_glob, VIDEOS_SCHEMA, max_files)
    w = stream.writeStream.foreachBatch(lambda b, i: refresh_batch(spark, b, i, base)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def read_features(spark: SparkSession, base: str) -> DataFrame:
    return state.read_state(spark, f"{base}/features", FEATURE_SCHEMA).select(*OUTPUT_COLUMNS)
