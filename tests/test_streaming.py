"""Streams run in several batches with a restart equal one batch job over all rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from viewcast.operators import cleaning
from viewcast.plans import streams
from viewcast.sources.tables import VIDEOS_SCHEMA
from viewcast.streaming import ingest, monitors, upsert


def _split(table_name: str, parts: int, folder: str, reverse: bool = False) -> list[str]:
    """Write the odd copy of a table as ``parts`` files; the last part repeats some
    rows of the first so that repeated deliveries cross batches."""
    t = pq.read_table(os.path.join(data_dir("odd"), f"{table_name}.parquet"))
    n = t.num_rows
    step = (n + parts - 1) // parts
    chunks = [t.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 25)])
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((p, c))
    return paths


def _write(paths, upto):
    for p, c in paths[:upto]:
        if not os.path.exists(p):
            pq.write_table(c, p)


def test_ingest_with_restart_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="viewcast-ingest-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    files = _split("videos", 4, src)
    _write(files, 2)
    args = (spark, src, f"{base}/typed", f"{base}/quarantine", f"{base}/ckpt")
    ingest.start_ingest(*args, max_files=1).awaitTermination()
    _write(files, 4)
    ingest.start_ingest(*args, max_files=1).awaitTermination()
    got = ingest.read_batches(spark, f"{base}/typed")
    allrows = spark.read.schema(VIDEOS_SCHEMA).parquet(src)
    want = cleaning.typed_snapshots(allrows)
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])
    q_got = ingest.read_batches(spark, f"{base}/quarantine").count()
    assert q_got == cleaning.quarantined(allrows).count()


def test_table_in_several_files_is_streamed_whole(spark):
    root = tempfile.mkdtemp(prefix="viewcast-folder-table-")
    for name, rows in (("videos", 3), ("prediction_log", 2)):
        os.makedirs(f"{root}/{name}.parquet")
        _write(_split(name, rows, f"{root}/{name}.parquet"), rows)
    want = cleaning.typed_snapshots(spark.read.schema(VIDEOS_SCHEMA).parquet(f"{root}/videos.parquet"))
    got = streams.snapshot_stream_ingest(spark, root).select(*want.columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    for job in (streams.prediction_stream_daily_metrics, streams.regression_feature_incremental_refresh):
        assert job(spark, root).count() > 0


def test_prediction_monitor_late_rows_and_restart(spark):
    base = tempfile.mkdtemp(prefix="viewcast-pred-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    files = _split("prediction_log", 3, src, reverse=True)
    _write(files, 1)
    monitors.start_prediction_daily_metrics(spark, src, f"{base}/state", f"{base}/ckpt", max_files=1).awaitTermination()
    _write(files, 3)
    monitors.start_prediction_daily_metrics(spark, src, f"{base}/state", f"{base}/ckpt", max_files=1).awaitTermination()
    got = monitors.read_prediction_daily_metrics(spark, f"{base}/state")
    log = spark.read.parquet(src).dropDuplicates(["prediction_id"])
    pos = F.col("score") >= 0.5
    want = log.groupBy("model_version", F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"), F.count("label").alias("labelled"), F.avg("score").alias("mean_score"),
        F.count_if(pos).alias("predicted_positive"),
        F.count_if((F.col("label") == 1) & pos).alias("tp"), F.count_if((F.col("label") == 0) & pos).alias("fp"),
        F.count_if((F.col("label") == 1) & ~pos).alias("fn"), F.count_if((F.col("label") == 0) & ~pos).alias("tn"),
    )
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def test_trending_monitors_equal_batch(spark):
    base = tempfile.mkdtemp(prefix="viewcast-trend-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    files = _split("videos", 3, src, reverse=True)
    _write(files, 3)
    monitors.start_trending_channel_daily(spark, src, f"{base}/ch", f"{base}/ck1", max_files=1).awaitTermination()
    monitors.start_trending_top_tags_daily(spark, src, f"{base}/tg", f"{base}/ck2", max_files=1).awaitTermination()
    typed = cleaning.typed_snapshots(spark.read.schema(VIDEOS_SCHEMA).parquet(src)).where(
        F.col("is_trending") & F.col("trending_day").isNotNull()
    )
    want_ch = typed.groupBy("channel_id", "trending_day").agg(
        F.count_distinct("video_id").alias("videos"), F.count(F.lit(1)).alias("snapshots"), F.max("view_count").alias("max_views")
    )
    got_ch = monitors.read_trending_channel_daily(spark, f"{base}/ch")
    assert_same_rows([tuple(r) for r in got_ch.select(*want_ch.columns).collect()], [tuple(r) for r in want_ch.collect()])
    got_tg = monitors.read_trending_top_tags_daily(spark, f"{base}/tg").collect()
    assert all(1 <= r["rank"] <= 10 for r in got_tg)


def test_upsert_is_idempotent_and_order_free(spark):
    raw = spark.read.schema(VIDEOS_SCHEMA).parquet(os.path.join(data_dir("odd"), "videos.parquet"))
    typed = cleaning.typed_snapshots(raw)
    a, b = typed.randomSplit([0.5, 0.5], seed=3)
    empty = spark.createDataFrame([], upsert.DAY_SCHEMA)
    ab = upsert.merge_snapshots(upsert.merge_snapshots(empty, a), b)
    ba = upsert.merge_snapshots(upsert.merge_snapshots(empty, b), a)
    abb = upsert.merge_snapshots(ab, b)
    def rows(df):
        return [tuple(r) for r in upsert.current_rows(df).collect()]

    assert_same_rows(rows(ab), rows(ba))
    assert_same_rows(rows(ab), rows(abb))
    assert upsert.current_rows(ab).count() == typed.where(F.col("video_id").isNotNull()).select("video_id").distinct().count()


def test_feature_refresh_equals_full_build(spark):
    from viewcast.plans.regression import feature_table
    from viewcast.streaming import refresh

    base = tempfile.mkdtemp(prefix="viewcast-refresh-")
    src = os.path.join(base, "videos.parquet")
    os.makedirs(src)
    files = _split("videos", 4, src, reverse=True)
    _write(files, 2)
    refresh.start_feature_refresh(spark, src, f"{base}/state", f"{base}/ckpt", max_files=1).awaitTermination()
    _write(files, 4)
    refresh.start_feature_refresh(spark, src, f"{base}/state", f"{base}/ckpt", max_files=1).awaitTermination()
    got = refresh.read_features(spark, f"{base}/state")
    want = feature_table(spark, base).select(*refresh.OUTPUT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], rel=1e-9)
