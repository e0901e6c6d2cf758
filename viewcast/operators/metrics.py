"""Classification metrics over (label, score) rows, fully distributed.

Curves and AUC first aggregate rows to one row per distinct score, then use
range-partitioned running sums; the threshold sweep bins each row once into
one of 101 threshold cells and accumulates 101 cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.operators.ranking import running_sums

N_THRESHOLDS = 101


def ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def f1(p: Column, r: Column) -> Column:
    return F.when((p + r) != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def confusion_aggs(label: Column, predicted: Column) -> list[Column]:
    return [
        F.count_if((label == 0) & ~predicted).alias("tn"),
        F.count_if((label == 0) & predicted).alias("fp"),
        F.count_if((label == 1) & ~predicted).alias("fn"),
        F.count_if((label == 1) & predicted).alias("tp"),
    ]


def confusion_metrics(df: DataFrame) -> DataFrame:
    """Derived metrics from tn, fp, fn, tp columns."""
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return df.select(
        "*",
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1(precision, recall).alias("f1"),
        ratio(tn, tn + fp).alias("specificity"),
        ratio(fp, fp + tn).alias("fpr"),
    )


def score_counts(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct score (within groups)."""
    group_cols = group_cols or []
    return df.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def auc_by_group(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mann-Whitney AUC per group, ties counted as one half; null when a class is empty."""
    counts = score_counts(df, group_cols)
    cum = running_sums(counts, [*[F.col(g) for g in group_cols], F.col("score")], ["neg"], group_cols)
    parts = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_cum") - F.col("neg") + 0.5 * F.col("neg"))).alias("_u"),
    )
    return parts.select(
        *group_cols,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def cumulative_from_top(df: DataFrame) -> DataFrame:
    """tp and fp at every distinct score s (positive when score >= s)."""
    counts = score_counts(df)
    return running_sums(counts, [F.desc("score")], ["pos", "neg"]).select(
        "score", F.col("pos_cum").alias("tp"), F.col("neg_cum").alias("fp")
    )


def roc_points(df: DataFrame) -> DataFrame:
    cum = cumulative_from_top(df)
    totals = df.agg(F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N"))
    p = totals.select("P").scalar()
    n = totals.select("N").scalar()
    pts = cum.select(
        F.col("score").alias("threshold"), ratio(F.col("fp"), n).alias("fpr"), ratio(F.col("tp"), p).alias("tpr")
    )
    start = df.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def pr_points(df: DataFrame) -> DataFrame:
    cum = cumulative_from_top(df)
    p = df.agg(F.count_if(F.col("label") == 1)).scalar()
    pts = cum.select(
        F.col("score").alias("threshold"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), p).alias("recall"),
    )
    end = df.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(end)


def threshold_bin(score: Column) -> Column:
    """Largest i in 0..100 with i * 0.01 <= score (floating-point product), -1 if none."""
    b0 = F.least(F.greatest(F.floor(score * 100), F.lit(-1)), F.lit(N_THRESHOLDS - 1)).cast("int")
    up = (b0 + 1 <= N_THRESHOLDS - 1) & ((b0 + 1).cast("double") * F.lit(0.01) <= score)
    down = (b0 >= 0) & (b0.cast("double") * F.lit(0.01) > score)
    return F.when(up, b0 + 1).when(down, b0 - 1).otherwise(b0)


def threshold_sweep(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Metrics at thresholds i x 0.01, i = 0..100, from one pass over the rows."""
    bins = df.groupBy(threshold_bin(F.col("score")).alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    grid = spark.range(N_THRESHOLDS).select(F.col("id").cast("int").alias("bin"))
    # ``bins`` has at most 102 rows and the grid 101, so the window below is tiny.
    cells = grid.join(bins, "bin", "left").select(
        "bin", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg")
    )
    from_top = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    totals = bins.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    t = cells.select(
        F.col("bin").alias("i"), F.sum("pos").over(from_top).alias("tp"), F.sum("neg").over(from_top).alias("fp")
    ).withColumn("_k", F.lit(1)).join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k")
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("P") - tp
    tn = F.col("N") - fp
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    specificity = ratio(tn, tn + fp)
    out = t.select(
        "i",
        (F.col("i").cast("double") * F.lit(0.01)).alias("threshold"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1(precision, recall).alias("f1"),
        ratio(tp + tn, F.col("P") + F.col("N")).alias("accuracy"),
        ((recall + specificity) / 2).alias("balanced_accuracy"),
        (recall + specificity - 1).alias("youden"),
    )
    best = Window.orderBy(F.desc("f1"), F.asc("threshold"))
    return out.withColumn("is_best", F.row_number().over(best) == 1)
