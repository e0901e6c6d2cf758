"""Typed ingest of the raw snapshot feed with quarantine of invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewcast.operators import cleaning
from viewcast.sources.tables import VIDEOS_SCHEMA, stream_files

QUARANTINE_COLUMNS = ["video_id", "channelId", "publishedAt", "view_count", "likes", "comment_count", "is_trending"]


def snapshot_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """The raw feed as a stream with an explicit schema, identical rows delivered once.

    De-duplication keeps one 256-bit row hash per distinct raw row in the
    streaming state store, so a repeat delivered in any later batch is dropped.
    """
    raw = stream_files(spark, source_dir, file_glob, VIDEOS_SCHEMA, max_files)
    return raw.withColumn("_row_key", cleaning.row_key()).dropDuplicates(["_row_key"])


def typed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Valid typed snapshot rows as a stream."""
    s = cleaning.with_parsed(snapshot_stream(spark, source_dir, file_glob, max_files))
    return s.where(cleaning.quarantine_reason().isNull()).select(*cleaning.typed_snapshot_columns())


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append valid typed rows to ``table_dir`` and invalid rows (with the first
    failed rule) to ``quarantine_dir``; each micro-batch writes its own
    ``batch=<id>`` folder, so a replayed batch overwrites itself."""
    stream = cleaning.with_parsed(snapshot_stream(spark, source_dir, file_glob, max_files)).withColumn(
        "reason", cleaning.quarantine_reason()
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("reason").isNull()).select(*cleaning.typed_snapshot_columns()).write.mode("overwrite").parquet(
            f"{table_dir}/batch={batch_id}"
        )
        batch.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "reason").write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch={batch_id}"
        )
        batch.unpersist()

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All committed batch folders of an ingest output, without the batch column."""
    return spark.read.parquet(path).drop("batch")
