"""Evaluation of logged classifier scores (the deployed model's prediction log)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.functions import parse
from viewcast.operators import metrics
from viewcast.operators.calibration import isotonic
from viewcast.session import work_dir
from viewcast.sources import tables

SWEEP_METRICS = ["f1", "precision", "recall", "accuracy", "balanced_accuracy", "youden"]


def labelled_scores(spark: SparkSession, root: str, extra: tuple[str, ...] = ("model_version",)) -> DataFrame:
    """Scores with a known label; a repeated prediction id counts once.

    Rows sharing a prediction id are identical copies, so a hash ``distinct``
    over the id and the needed columns removes them while the scan reads only
    those columns (copies in the same input split collapse before the shuffle).
    """
    log = tables.prediction_log(spark, root)
    cols = ["prediction_id", *extra, "score", "label"]
    return log.select(*cols).where(F.col("label").isNotNull()).distinct()


def confusion_at_threshold(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rates per model version at ``threshold`` (score >= t is positive)."""
    rows = labelled_scores(spark, root)
    counts = rows.groupBy("model_version").agg(*metrics.confusion_aggs(F.col("label"), F.col("score") >= threshold))
    return metrics.confusion_metrics(counts)


def classification_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision/recall/F1/support with macro and weighted averages and accuracy."""
    rows = labelled_scores(spark, root, ())
    c = rows.agg(*metrics.confusion_aggs(F.col("label"), F.col("score") >= threshold))
    tn, fp, fn, tp = (F.col(x) for x in ["tn", "fp", "fn", "tp"])
    p1, r1 = metrics.ratio(tp, tp + fp), metrics.ratio(tp, tp + fn)
    p0, r0 = metrics.ratio(tn, tn + fn), metrics.ratio(tn, tn + fp)
    f1_1, f1_0 = metrics.f1(p1, r1), metrics.f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1

    def w(a, b):
        return metrics.ratio(a * s0 + b * s1, n)

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("row_label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    acc = metrics.ratio(tp + tn, n)
    return c.select(
        F.explode(
            F.array(
                row("0", p0, r0, f1_0, s0),
                row("1", p1, r1, f1_1, s1),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
                row("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
                row("accuracy", F.lit(None), F.lit(None), acc, n),
            )
        ).alias("r")
    ).select("r.*")


def roc_auc_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """AUC per model version (ties count one half), with class sizes."""
    return metrics.auc_by_group(labelled_scores(spark, root), ["model_version"])


def roc_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """(fpr, tpr) at every distinct score, starting at threshold +infinity."""
    return metrics.roc_points(labelled_scores(spark, root, ()))


def precision_recall_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """(precision, recall) at every distinct score plus the end point (recall 0, precision 1)."""
    return metrics.pr_points(labelled_scores(spark, root, ()))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_sweep(spark, labelled_scores(spark, root, ()))


def best_threshold_by_metric(spark: SparkSession, root: str) -> DataFrame:
    """Best sweep threshold per metric (smallest on ties) against the default 0.5."""
    sweep = threshold_sweep(spark, root)
    long = sweep.select(
        "i",
        "threshold",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in SWEEP_METRICS])
        ).alias("m"),
    ).select("i", "threshold", "m.*")
    w = Window.partitionBy("metric").orderBy(F.desc("value"), F.asc("threshold"))
    best = long.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    default = long.where(F.col("i") == 50).select("metric", F.col("value").alias("default_value"))
    return best.join(default, "metric").select(
        "metric",
        F.col("threshold").alias("best_threshold"),
        F.col("value").alias("best_value"),
        "default_value",
        (F.col("value") - F.col("default_value")).alias("gain"),
    )


def threshold_optimization_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sweep 101 thresholds; write the sweep table and a JSON report of the best
    threshold against 0.5; return the sweep as written."""
    out_dir = out_dir or work_dir(spark, "threshold-report")
    sweep = threshold_sweep(spark, root)
    sweep.drop("i").write.mode("overwrite").parquet(f"{out_dir}/sweep")
    written = spark.read.parquet(f"{out_dir}/sweep")
    best = written.where("is_best").first()
    default = written.where(F.col("threshold") == F.lit(50) * F.lit(0.01)).first()
    keys = ["precision", "recall", "f1", "accuracy", "balanced_accuracy", "youden"]
    report = {
        "best_threshold": best["threshold"],
        "best": {k: best[k] for k in keys},
        "default_threshold": 0.5,
        "default": {k: default[k] for k in keys},
        "difference": {k: best[k] - default[k] for k in keys},
    }
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/report"
    )
    return written


def score_recalibration(spark: SparkSession, root: str) -> DataFrame:
    """Per model version, the monotone map from logged scores to true chances of trending.

    One row for each distinct score; ``calibrated`` never falls as the score rises, and keeps the version's
    number of positives.
    """
    points = labelled_scores(spark, root).groupBy("model_version", "score").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives")
    )
    return isotonic(points, "model_version", "score")


def complete_labels(log: DataFrame, videos: DataFrame) -> DataFrame:
    """``log`` with missing labels filled from the video feed.

    A video's feed label is 1 if any of its rows has flag 1, else 0 if any has flag 0.  Adds
    ``label_source`` (``logged``, ``feed`` or ``unknown``) and ``conflict``: the logged label differs
    from the feed's.  A table that was completed before keeps its logged labels and can be
    completed again when the feed has grown.
    """
    logged = F.col("label")
    if "label_source" in log.columns:
        logged = F.when(F.col("label_source") == "logged", logged)
    feed = (
        videos.select("video_id", parse.flag("is_trending").alias("feed"))
        .where(F.col("video_id").isNotNull() & F.col("feed").isNotNull())
        .groupBy("video_id")
        .agg(F.max("feed").alias("feed"))
    )
    rows = log.select("prediction_id", "video_id", "model_version", "scored_at", "score", logged.alias("logged")).distinct()
    return rows.join(feed, "video_id", "left").select(
        "prediction_id",
        "video_id",
        "model_version",
        "scored_at",
        "score",
        F.coalesce("logged", "feed").alias("label"),
        F.when(F.col("logged").isNotNull(), "logged").when(F.col("feed").isNotNull(), "feed").otherwise("unknown").alias("label_source"),
        F.coalesce(F.col("logged") != F.col("feed"), F.lit(False)).alias("conflict"),
    )


def prediction_label_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Complete the prediction log's labels from the video feed; write the table and return it as written."""
    out_dir = out_dir or work_dir(spark, "completed-predictions")
    complete_labels(tables.prediction_log(spark, root), tables.videos(spark, root)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
