"""Streaming monitors that keep exact results under late and repeated rows.

Each micro-batch is reduced to partial aggregates per result key and merged
into a bucketed, versioned state table (see :mod:`viewcast.streaming.state`),
bucketed by day so a batch rewrites only the days it touches; the merge
functions (sums, maxima) are associative, so the final table equals one batch
job over all rows whatever the arrival order, and late rows land in their own
day.  Repeated deliveries are removed before the merge by the streaming
state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewcast.functions import text
from viewcast.sources.tables import PREDICTION_LOG_SCHEMA, stream_files
from viewcast.streaming import state
from viewcast.streaming.ingest import typed_stream

DAILY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("day", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in ["scored", "labelled", "predicted_positive", "tp", "fp", "fn", "tn"]],
        T.StructField("score_sum", T.DoubleType()),
    ]
)
_SUM_COLS = ["scored", "labelled", "predicted_positive", "tp", "fp", "fn", "tn", "score_sum"]


def _run(stream: DataFrame, merge, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_prediction_daily_metrics(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, file_glob: str = "*.parquet",
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    log = stream_files(spark, source_dir, file_glob, PREDICTION_LOG_SCHEMA, max_files).dropDuplicates(["prediction_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        pos = F.col("score") >= 0.5
        lab = F.col("label")
        part = batch.groupBy("model_version", F.to_date("scored_at").alias("day")).agg(
            F.count(F.lit(1)).alias("scored"),
            F.count("label").alias("labelled"),
            F.count_if(pos).alias("predicted_positive"),
            F.count_if((lab == 1) & pos).alias("tp"),
            F.count_if((lab == 0) & pos).alias("fp"),
            F.count_if((lab == 1) & ~pos).alias("fn"),
            F.count_if((lab == 0) & ~pos).alias("tn"),
            F.sum("score").alias("score_sum"),
        )
        state.merge_state(
            spark, state_dir, DAILY_METRICS_SCHEMA, part, ["day"],
            lambda rows: rows.groupBy("model_version", "day").agg(*[F.sum(c).alias(c) for c in _SUM_COLS]),
            batch_id,
        )

    return _run(log, merge, checkpoint, available_now)


def read_prediction_daily_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    s = state.read_state(spark, state_dir, DAILY_METRICS_SCHEMA)
    return s.select(
        "model_version", "day", "scored", "labelled", (F.col("score_sum") / F.col("scored")).alias("mean_score"),
        "predicted_positive", "tp", "fp", "fn", "tn",
    )


CHANNEL_DAY_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("trending_day", T.DateType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("snapshots", T.LongType()),
        T.StructField("max_views", T.LongType()),
    ]
)


def start_trending_channel_daily(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, file_glob: str = "*.parquet",
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """State at (channel, day, video) grain, so distinct videos per day stay exact."""
    rows = typed_stream(spark, source_dir, file_glob, max_files).where(
        F.col("is_trending") & F.col("trending_day").isNotNull()
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("channel_id", "trending_day", "video_id").agg(
            F.count(F.lit(1)).alias("snapshots"), F.max("view_count").alias("max_views")
        )
        state.merge_state(
            spark, state_dir, CHANNEL_DAY_SCHEMA, part, ["trending_day"],
            lambda rows: rows.groupBy("channel_id", "trending_day", "video_id").agg(
                F.sum("snapshots").alias("snapshots"), F.max("max_views").alias("max_views")
            ),
            batch_id,
        )

    return _run(rows, merge, checkpoint, available_now)


def read_trending_channel_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    s = state.read_state(spark, state_dir, CHANNEL_DAY_SCHEMA)
    return s.groupBy("channel_id", "trending_day").agg(
        F.count("video_id").alias("videos"), F.sum("snapshots").alias("snapshots"), F.max("max_views").alias("max_views")
    )


TAG_DAY_SCHEMA = T.StructType(
    [
        T.StructField("trending_day", T.DateType()),
        T.StructField("tag", T.StringType()),
        T.StructField("occurrences", T.LongType()),
    ]
)


def start_trending_top_tags_daily(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, file_glob: str = "*.parquet",
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    rows = typed_stream(spark, source_dir, file_glob, max_files).where(
        F.col("is_trending") & F.col("trending_day").isNotNull()
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        part = batch.select("trending_day", F.explode(text.trimmed_tags("tags", r"\|", nan_is_missing=False)).alias("tag")).groupBy(
            "trending_day", "tag"
        ).agg(F.count(F.lit(1)).alias("occurrences"))
        state.merge_state(
            spark, state_dir, TAG_DAY_SCHEMA, part, ["trending_day"],
            lambda rows: rows.groupBy("trending_day", "tag").agg(F.sum("occurrences").alias("occurrences")),
            batch_id,
        )

    return _run(rows, merge, checkpoint, available_now)


def read_trending_top_tags_daily(spark: SparkSession, state_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` tags per day; the rank filter is applied per partition before the
    shuffle (window group limit), so a day never gathers all its tags in one task."""
    s = state.read_state(spark, state_dir, TAG_DAY_SCHEMA)
    w = Window.partitionBy("trending_day").orderBy(F.desc("occurrences"), F.asc("tag"))
    return s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "trending_day", F.col("rank").cast("int").alias("rank"), "tag", "occurrences"
    )
