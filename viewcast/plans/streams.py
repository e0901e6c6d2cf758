"""Streaming jobs run to completion over the feed files of a dataset folder.

Each call runs its stream with an ``availableNow`` trigger into a fresh folder
under the shared checkpoint folder and returns the resulting table; the same
``start_*`` functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewcast.session import work_dir
from viewcast.streaming import ingest, monitors, upsert


def snapshot_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "snapshot-ingest")
    q = ingest.start_ingest(spark, root, f"{base}/typed", f"{base}/quarantine", f"{base}/_checkpoint", "videos.parquet")
    q.awaitTermination()
    return ingest.read_batches(spark, f"{base}/typed")


def prediction_stream_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "prediction-daily")
    q = monitors.start_prediction_daily_metrics(spark, root, f"{base}/state", f"{base}/_checkpoint", "prediction_log.parquet")
    q.awaitTermination()
    return monitors.read_prediction_daily_metrics(spark, f"{base}/state")


def trending_stream_channel_daily(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "channel-daily")
    q = monitors.start_trending_channel_daily(spark, root, f"{base}/state", f"{base}/_checkpoint", "videos.parquet")
    q.awaitTermination()
    return monitors.read_trending_channel_daily(spark, f"{base}/state")


def trending_stream_top_tags_daily(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "top-tags-daily")
    q = monitors.start_trending_top_tags_daily(spark, root, f"{base}/state", f"{base}/_checkpoint", "videos.parquet")
    q.awaitTermination()
    return monitors.read_trending_top_tags_daily(spark, f"{base}/state")


def video_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "video-latest")
    q = upsert.start_latest_upsert(spark, root, f"{base}/state", f"{base}/_checkpoint", "videos.parquet")
    q.awaitTermination()
    return upsert.read_latest(spark, f"{base}/state")


def regression_feature_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    from viewcast.streaming import refresh

    base = work_dir(spark, "feature-refresh")
    q = refresh.start_feature_refresh(spark, root, base, f"{base}/_checkpoint", "videos.parquet")
    q.awaitTermination()
    return refresh.read_features(spark, base)
