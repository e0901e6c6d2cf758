"""Log-views regression for trending videos: features, OLS fit, diagnostics, predictions.

The feature table is built with DataFrame expressions; the fit runs as two
distributed passes (see :mod:`viewcast.operators.linear`); per-row outputs are
computed on the executors with the fitted coefficients shipped to each task.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import normal, parse, special, text
from viewcast.operators import cleaning, linear
from viewcast.operators.joins import join_group_stats
from viewcast.operators.ranking import exact_quantiles, global_rank
from viewcast.operators.sampling import sample_per_group
from viewcast.operators.smoothing import savgol_smooth
from viewcast.session import cut_lineage, ship_package, work_dir
from viewcast.sources import reports, tables

REFERENCE_CATEGORY = 24
PERIOD_LEVELS = ["Dawn", "Evening", "Morning"]  # Afternoon is the reference level


def fitted_order() -> list[Column]:
    """Rows along the fitted values, ties by video, then residual.  Equal rows can get fitted
    values that differ in the last digits, by the batch they are computed in."""
    return [F.round("fitted", 9), F.asc_nulls_first("video_id"), F.asc("residual")]


def regression_rows(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Trending rows published in ``year`` with positive views.  Identical raw rows share their
    ``_row_key``; remove repeats after projecting to the columns a job needs."""
    typed = cleaning.with_typed(tables.videos(spark, root).withColumn("_row_key", cleaning.row_key()))
    return typed.where((F.col("flag") == 1) & cleaning.in_year("published_at", year) & (F.col("view_count_n") > 0))


def feature_table(spark: SparkSession, root: str, year: int = 2022, link_pattern: str = text.LINK_PATTERN) -> DataFrame:
    """The regression feature table (one row per regression row), with ``_row_key``."""
    rows = regression_rows(spark, root, year)
    views = F.col("view_count_n")
    base = rows.select(
        "_row_key",
        "video_id",
        "channelTitle",
        views.alias("views"),
        F.log1p(views.cast("double")).alias("log_views"),
        F.col("categoryId").alias("category_id"),
        parse.time_period(F.hour("published_at"), ("Dawn", "Morning", "Afternoon", "Evening")).alias("period"),
        parse.is_weekend("published_at").alias("is_weekend"),
        text.title_length("title").alias("title_length"),
        text.upper_ratio("title").alias("title_upper_ratio"),
        text.has_punct("title").alias("title_has_punct"),
        (F.col("comment_count_n") / views).alias("_comment_rate"),
        F.col("likes_n"),
        F.col("comment_count_n").alias("comments_n"),
        F.size(text.raw_tags("tags")).cast("int").alias("tags_count"),
        text.desc_length("description").alias("desc_length"),
        text.desc_has_link("description", link_pattern).alias("desc_has_link"),
        text.desc_has_timestamp("description").alias("desc_has_timestamp"),
        text.desc_keyword_count("description").alias("desc_keyword_count"),
    )
    base = cut_lineage(base.distinct())
    stats = (
        base.where(F.col("channelTitle").isNotNull())
        .groupBy("channelTitle")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(F.col("views").cast("double")).alias("_avg_views"),
            F.avg("_comment_rate").alias("_avg_rate"),
        )
    )
    joined = join_group_stats(base, stats, "channelTitle", F.xxhash64("_row_key"))
    return joined.select(
        "_row_key",
        "video_id",
        "channelTitle",
        "views",
        "log_views",
        "category_id",
        "period",
        "is_weekend",
        "title_length",
        "title_upper_ratio",
        "title_has_punct",
        F.col("_n").alias("channel_activity"),
        F.log1p("_avg_views").alias("log_channel_avg_views"),
        F.col("_avg_rate").alias("channel_avg_comment_rate"),
        text.channel_name_len("channelTitle").alias("channel_name_len"),
        "tags_count",
        F.when(F.col("title_length") > 0, F.col("tags_count") / F.col("title_length")).otherwise(F.lit(0.0)).alias("tag_density"),
        "desc_length",
        "desc_has_link",
        "desc_has_timestamp",
        "desc_keyword_count",
        "likes_n",
        "comments_n",
    )


FEATURE_COLUMNS = [
    "video_id", "log_views", "category_id", "period", "is_weekend", "title_length", "title_upper_ratio",
    "title_has_punct", "channel_activity", "log_channel_avg_views", "channel_avg_comment_rate", "channel_name_len",
    "tags_count", "tag_density", "desc_length", "desc_has_link", "desc_has_timestamp", "desc_keyword_count",
]


def regression_feature_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the regression feature table; return it as written."""
    out_dir = out_dir or work_dir(spark, "regression-features")
    feature_table(spark, root).select(*FEATURE_COLUMNS).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------------------
# Design matrix

def design_spec(features: DataFrame) -> tuple[list[str], list[Column]]:
    """Design column names and expressions.  Category dummies are one per id
    present in the rows (except the reference id); that id list is the only
    data-dependent part and is bounded by the category domain."""
    ids = sorted(
        r[0] for r in features.select("category_id").where(F.col("category_id").isNotNull()).distinct().collect()
    )
    if len(ids) > 10_000:
        raise ValueError("too many category ids for a dummy-coded design")
    names: list[str] = ["Intercept"]
    exprs: list[Column] = [F.lit(1.0)]
    cat = F.col("category_id")
    for i in ids:
        if i == REFERENCE_CATEGORY:
            continue
        names.append(f"category_{i}[T.True]")
        exprs.append(F.when(cat.isNotNull(), (cat == i).cast("double")))
    for level in PERIOD_LEVELS:
        names.append(f"period_{level}[T.True]")
        exprs.append((F.col("period") == level).cast("double"))
    spec = [
        ("is_weekend[T.True]", F.col("is_weekend")),
        ("title_length", F.col("title_length")),
        ("title_upper_ratio", F.col("title_upper_ratio")),
        ("title_has_punct[T.True]", F.col("title_has_punct")),
        ("log_channel_activity", F.log1p(F.col("channel_activity").cast("double"))),
        ("log_channel_avg_views", F.col("log_channel_avg_views")),
        ("log_channel_avg_comment_count", F.log1p(F.col("channel_avg_comment_rate"))),
        ("channel_name_len", F.col("channel_name_len")),
        ("log_tags_count", F.log1p(F.col("tags_count").cast("double"))),
        ("tag_density", F.col("tag_density")),
        ("log_desc_length", F.log1p(F.col("desc_length").cast("double"))),
        ("desc_has_timestamp", F.col("desc_has_timestamp")),
        ("desc_keyword_count", F.col("desc_keyword_count")),
    ]
    for name, e in spec:
        names.append(name)
        exprs.append(e.cast("double"))
    return names, exprs


DESIGN_INPUTS = [
    "log_views", "category_id", "period", "is_weekend", "title_length", "title_upper_ratio", "title_has_punct",
    "channel_activity", "log_channel_avg_views", "channel_avg_comment_rate", "channel_name_len", "tags_count",
    "tag_density", "desc_length", "desc_has_timestamp", "desc_keyword_count",
]


def design_table(features: DataFrame, keep: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Materialised design rows: ``keep`` columns, x0..x{k-1}, and y.

    Rows with a null or non-finite input are dropped before the design is
    expanded; every design column is a finite function of finite inputs, so
    this equals dropping incomplete design rows, with a far smaller filter.
    """
    numeric_inputs = [c for c in DESIGN_INPUTS if c != "period"]
    complete = linear.finite_rows(features, numeric_inputs).where(F.col("period").isNotNull())
    complete = cut_lineage(complete.select(*list(dict.fromkeys(keep + DESIGN_INPUTS))))
    names, exprs = design_spec(complete)
    x_cols = [f"x{i}" for i in range(len(names))]
    d = complete.select(*keep, *[e.alias(c) for e, c in zip(exprs, x_cols)], F.col("log_views").alias("y"))
    return d, names, x_cols


def fitted_model(spark: SparkSession, root: str, keep: list[str] | None = None):
    """Feature table -> design -> OLS fit.  Returns (design rows, fit)."""
    keep = keep or ["video_id", "_row_key", "views"]
    features = feature_table(spark, root)
    d, names, x_cols = design_table(features, keep)
    fit = linear.fit_ols(d, x_cols, "y", names)
    return d, fit


def _coefficient_rows(fit: linear.OlsFit, robust: bool) -> list[tuple]:
    se = fit.robust_se if robust else fit.plain_se
    ps = fit.p_values(se)
    return [
        (name, float(b), None if math.isnan(s) else float(s), p, (p is not None and p < 0.05))
        for name, b, s, p in zip(fit.names, fit.beta, se, ps)
    ]


COEF_SCHEMA = "variable string, coefficient double, std_err double, p_value double, is_significant boolean"


def hurdle_regression_fit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the log-views OLS; use HC3 errors when Breusch-Pagan rejects at 0.05;
    write the coefficient table and a JSON report; return the table as written."""
    out_dir = out_dir or work_dir(spark, "regression-fit")
    _, fit = fitted_model(spark, root)
    robust = fit.heteroskedastic
    table = spark.createDataFrame(_coefficient_rows(fit, robust), COEF_SCHEMA)
    table.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    written = spark.read.parquet(f"{out_dir}/coefficients")
    reports.write_coefficient_report(
        written,
        f"{out_dir}/report.json",
        extra={
            "r_squared": fit.r2,
            "adj_r_squared": fit.adj_r2,
            "f_statistic": fit.wald_f(fit.hc3_cov) if robust else fit.f_stat,
            "f_p_value": special.f_sf(fit.wald_f(fit.hc3_cov), fit.k - 1, fit.df_resid) if robust
            else special.f_sf(fit.f_stat, fit.k - 1, fit.df_resid),
            "n_observations": float(fit.n),
            "k": float(fit.k),
            "n_features": float(fit.k - 1),
            "bp_lm": fit.bp_lm,
            "bp_lm_p_value": fit.bp_lm_p,
            "robust_errors": 1.0 if robust else 0.0,
        },
    )
    return written


def regression_coefficient_drift(spark: SparkSession, root: str, level: float = 0.95) -> DataFrame:
    """A fresh fit of the log-views regression against the stored coefficient table
    (``model_terms``), to tell when the served coefficients need refitting.

    One row per design term found in either table: both estimates, their
    difference and its z score (difference over the root of the summed
    variances, the two fits taken as independent), both confidence intervals at
    ``level`` (Student t with the fresh fit's residual degrees of freedom),
    whether the intervals overlap, and whether the term's significance changed.
    A term missing from one side has nulls there and counts as drifted.
    ``drifted`` marks terms whose intervals do not overlap, whose significance
    flipped, or that exist on one side only.  Identical repeated stored rows
    count once.
    """
    _, fit = fitted_model(spark, root)
    fresh = spark.createDataFrame(_coefficient_rows(fit, fit.heteroskedastic), COEF_SCHEMA)
    crit = F.lit(special.t_ppf(0.5 + level / 2, fit.df_resid))
    stored = tables.model_terms(spark, root).dropDuplicates()

    def side(df: DataFrame, prefix: str) -> DataFrame:
        b, se = F.col("coefficient"), F.col("std_err")
        return df.select(
            "variable",
            b.alias(f"{prefix}_coefficient"),
            se.alias(f"{prefix}_std_err"),
            (b - crit * se).alias(f"{prefix}_ci_low"),
            (b + crit * se).alias(f"{prefix}_ci_high"),
            F.col("is_significant").alias(f"{prefix}_significant"),
        )

    j = side(stored, "stored").join(side(fresh, "fresh"), "variable", "full")
    diff = F.col("fresh_coefficient") - F.col("stored_coefficient")
    pooled = F.sqrt(F.col("fresh_std_err") ** 2 + F.col("stored_std_err") ** 2)
    overlap = (F.col("fresh_ci_low") <= F.col("stored_ci_high")) & (F.col("stored_ci_low") <= F.col("fresh_ci_high"))
    changed = F.col("fresh_significant") != F.col("stored_significant")
    one_sided = F.col("fresh_coefficient").isNull() | F.col("stored_coefficient").isNull()
    return j.select(
        "variable",
        "stored_coefficient",
        "fresh_coefficient",
        diff.alias("difference"),
        F.when(pooled > 0, diff / pooled).alias("z_difference"),
        "stored_ci_low",
        "stored_ci_high",
        "fresh_ci_low",
        "fresh_ci_high",
        overlap.alias("intervals_overlap"),
        "stored_significant",
        "fresh_significant",
        changed.alias("significance_changed"),
        (one_sided | ~F.coalesce(overlap, F.lit(False)) | F.coalesce(changed, F.lit(False))).alias("drifted"),
    )


def regression_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    _, fit = fitted_model(spark, root)
    robust = fit.heteroskedastic
    final = _coefficient_rows(fit, robust)
    significant = sum(1 for r in final if r[0] != "Intercept" and r[3] is not None and r[3] < 0.05)
    row = (
        fit.n,
        fit.k,
        fit.r2,
        fit.adj_r2,
        fit.f_stat,
        special.f_sf(fit.f_stat, fit.k - 1, fit.df_resid),
        fit.wald_f(fit.hc3_cov),
        significant,
        fit.mse,
    )
    return spark.createDataFrame(
        [row],
        "n bigint, k int, r2 double, adj_r2 double, f_stat double, f_p_value double, robust_f_stat double, "
        "significant_terms int, mse double",
    )


def breusch_pagan_test(spark: SparkSession, root: str) -> DataFrame:
    _, fit = fitted_model(spark, root)
    return spark.createDataFrame(
        [(fit.bp_lm, fit.bp_lm_p, fit.bp_f, fit.bp_f_p, bool(fit.bp_lm_p < 0.05))],
        "lm double, lm_p_value double, f_stat double, f_p_value double, heteroskedastic boolean",
    )


def robust_vs_plain_se(spark: SparkSession, root: str) -> DataFrame:
    _, fit = fitted_model(spark, root)
    plain, robust = fit.plain_se, fit.robust_se
    pp, rp = fit.p_values(plain), fit.p_values(robust)
    rows = []
    for name, b, s0, s1, p0, p1 in zip(fit.names, fit.beta, plain, robust, pp, rp):
        changed = None if p0 is None or p1 is None else (p0 < 0.05) != (p1 < 0.05)
        known = None if math.isnan(s1) else float(s1)
        rows.append((name, float(b), float(s0), known, known / float(s0) if known is not None and s0 > 0 else None, p0, p1, changed))
    return spark.createDataFrame(
        rows,
        "variable string, coefficient double, plain_se double, robust_se double, ratio double, plain_p double, "
        "robust_p double, changed boolean",
    )


def regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    d, fit = fitted_model(spark, root)
    diag = linear.row_diagnostics(d, fit, ["video_id"])
    return diag.select(
        "video_id", F.col("y").alias("log_views"), "fitted", "residual", "standardized", "leverage", "cooks_distance"
    )


def _interval_columns(log_pred: Column, half: Column) -> list[Column]:
    return [
        log_pred.alias("log_pred"),
        F.greatest(F.lit(0.0), F.expm1(log_pred)).alias("views_pred"),
        F.greatest(F.lit(0.0), F.expm1(log_pred - half)).alias("lower"),
        F.greatest(F.lit(0.0), F.expm1(log_pred + half)).alias("upper"),
    ]


def regression_prediction_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95 % prediction interval of views for every regression row."""
    d, fit = fitted_model(spark, root)
    tq = special.t_ppf(0.975, fit.df_resid)
    diag = linear.row_diagnostics(d, fit, ["video_id", "views"])
    half = F.lit(tq) * F.sqrt(F.lit(fit.mse) + F.col("pred_var"))
    out = diag.select("video_id", "views", *_interval_columns(F.col("fitted"), half))
    return out.select(
        "video_id", "log_pred", "views_pred", "lower", "upper",
        ((F.col("views") >= F.col("lower")) & (F.col("views") <= F.col("upper"))).alias("inside"),
    )


def regression_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """High / typical / low scenario predictions with 95 % intervals.

    Indicator columns are set to 0; every other design column takes its
    75th or 25th percentile by the sign of its coefficient (median for
    'typical').  Percentiles of all columns come from one aggregation.
    """
    d, fit = fitted_model(spark, root)
    indicator = [i for i, n in enumerate(fit.names) if n.endswith("[T.True]") or n == "desc_has_timestamp"]
    numeric = [i for i, n in enumerate(fit.names) if i not in indicator and n != "Intercept"]
    long = d.select(
        F.explode(F.array(*[F.struct(F.lit(fit.x_cols[i]).alias("col"), F.col(fit.x_cols[i]).alias("value")) for i in numeric])).alias("r")
    ).select("r.*")
    # One row per design column: bounded by the design width.
    q = {r["col"]: r["q"] for r in exact_quantiles(long, "value", ["col"], [0.25, 0.5, 0.75]).collect()}
    tq = special.t_ppf(0.975, fit.df_resid)
    rows = []
    for scenario in ["high", "typical", "low"]:
        x = np.zeros(fit.k)
        x[0] = 1.0
        for i in numeric:
            q25, q50, q75 = q[fit.x_cols[i]]
            b = fit.beta[i]
            if scenario == "typical" or b == 0:
                x[i] = q50
            elif (scenario == "high") == (b > 0):
                x[i] = q75
            else:
                x[i] = q25
        log_pred = float(x @ fit.beta)
        half = tq * math.sqrt(fit.mse + float(x @ fit.plain_cov @ x))
        pred = max(0.0, math.expm1(log_pred))
        lower = max(0.0, math.expm1(log_pred - half))
        upper = max(0.0, math.expm1(log_pred + half))
        rows.append((scenario, log_pred, pred, lower, upper, upper - lower))
    return spark.createDataFrame(
        rows, "scenario string, log_pred double, views_pred double, lower double, upper double, width double"
    )


def residual_histogram_with_normal(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    d, fit = fitted_model(spark, root)
    res = cut_lineage(linear.row_diagnostics(d, fit, []).select("residual"))
    s = res.agg(
        F.min("residual").alias("lo"), F.max("residual").alias("hi"), F.avg("residual").alias("mu"),
        F.stddev_samp("residual").alias("sd"), F.count(F.lit(1)).alias("n"),
    ).first()
    lo, hi, mu, sd, n = s["lo"], s["hi"], s["mu"], s["sd"], s["n"]
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col("residual") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int") + 1
    counts = res.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )
    return out.select(
        "*",
        (F.col("rows") / F.lit(n * width)).alias("density"),
        normal.density((F.col("lower") + F.col("upper")) / 2, mu, sd).alias("normal_density"),
    )


def residual_trend_by_fitted_bucket(spark: SparkSession, root: str, buckets: int = 20) -> DataFrame:
    """Mean residual in each of ``buckets`` equal-count slices ordered by fitted value."""
    d, fit = fitted_model(spark, root)
    diag = linear.row_diagnostics(d, fit, ["video_id"]).select("video_id", "fitted", "residual")
    ranked = global_rank(diag, fitted_order(), "r")
    n = fit.n
    b = F.floor((F.col("r") * buckets + (n - 1)) / n).cast("int")
    return ranked.groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("fitted").alias("mean_fitted"),
        F.avg("residual").alias("mean_residual"),
        F.avg(F.abs("residual")).alias("mean_abs_residual"),
    )


def smooth_window(n: int) -> int:
    """Odd smoother length of about a twentieth of the rows, at least 51 if there are as many."""
    w = min(max(51, n // 20), n)
    return w if w % 2 else w + 1 if w < n else w - 1


def residual_smooth_curve(spark: SparkSession, root: str) -> DataFrame:
    """Residuals along the fitted values with a cubic Savitzky-Golay smooth.

    Rows are ranked by fitted value (ties by video_id, then residual); the
    smoother's length follows :func:`smooth_window`.  A cubic needs five rows;
    with fewer there is no curve and ``smooth_residual`` is null.
    """
    d, fit = fitted_model(spark, root)
    diag = linear.row_diagnostics(d, fit, ["video_id"]).select("video_id", "fitted", "residual")
    order = fitted_order()
    w = smooth_window(fit.n)
    if w < 5:
        out = global_rank(diag, order, "rank").withColumn("smooth_residual", F.lit(None).cast("double"))
    else:
        out = savgol_smooth(diag, order, "residual", w, 3, "rank", "smooth_residual")
    return out.select(
        F.col("rank").cast("long"), "video_id", "fitted", "residual", "smooth_residual", F.lit(w).alias("window")
    )


def residual_normality_ks(spark: SparkSession, root: str) -> DataFrame:
    """One-sample Kolmogorov-Smirnov test of the residuals against N(mean, sd)."""
    from pyspark.ml.stat import KolmogorovSmirnovTest

    d, fit = fitted_model(spark, root)
    res = cut_lineage(linear.row_diagnostics(d, fit, []).select("residual"))
    s = res.agg(F.avg("residual").alias("mu"), F.stddev_samp("residual").alias("sd"), F.count(F.lit(1)).alias("n")).first()
    stat = KolmogorovSmirnovTest.test(res, "residual", "norm", float(s["mu"]), float(s["sd"])).first()["statistic"]
    p = special.kolmogorov_sf(math.sqrt(s["n"]) * stat)
    return spark.createDataFrame(
        [(int(s["n"]), float(s["mu"]), float(s["sd"]), float(stat), p, bool(p >= 0.05))],
        "n bigint, mean double, std double, d double, p_value double, normal boolean",
    )


def residual_qq_points(spark: SparkSession, root: str) -> DataFrame:
    """Normal Q-Q points of the standardized residuals with the least-squares reference line."""
    d, fit = fitted_model(spark, root)
    diag = linear.row_diagnostics(d, fit, []).select(F.col("standardized").alias("sample"))
    ranked = global_rank(diag, [F.asc("sample")], "i")
    n = fit.n
    a = 0.375 if n <= 10 else 0.5
    pts = ranked.select("i", normal.quantile((F.col("i") - a) / (n + 1 - 2 * a)).alias("theoretical"), "sample")
    pts = cut_lineage(pts)
    line = pts.agg(F.regr_slope("sample", "theoretical").alias("s"), F.regr_intercept("sample", "theoretical").alias("c")).first()
    return pts.select("i", "theoretical", "sample", F.lit(line["s"]).alias("slope"), F.lit(line["c"]).alias("intercept"))


def r2_log_and_original_scale(spark: SparkSession, root: str) -> DataFrame:
    """R² and MAE on the log scale, the view scale, and the view scale without the top 5 %."""
    d, fit = fitted_model(spark, root)
    diag = linear.row_diagnostics(d, fit, []).select(
        F.col("y"), F.col("fitted"), F.expm1("y").alias("actual"), F.expm1("fitted").alias("pred")
    )
    diag = cut_lineage(diag)
    stacked = diag.select(
        F.explode(F.array(F.struct(F.lit("a").alias("col"), F.col("actual").alias("value")),
                          F.struct(F.lit("p").alias("col"), F.col("pred").alias("value")))).alias("r")
    ).select("r.*")
    p95 = {r["col"]: r["q"][0] for r in exact_quantiles(stacked, "value", ["col"], [0.95]).collect()}

    def score(df: DataFrame, y: str, p: str, scope: str) -> DataFrame:
        mean_y = df.agg(F.avg(y)).scalar()
        return df.agg(
            F.lit(scope).alias("scope"),
            F.count(F.lit(1)).alias("n"),
            (1 - F.sum((F.col(y) - F.col(p)) ** 2) / F.sum((F.col(y) - mean_y) ** 2)).alias("r2"),
            F.avg(F.abs(F.col(y) - F.col(p))).alias("mae"),
        )

    trimmed = diag.where((F.col("actual") <= p95["a"]) & (F.col("pred") <= p95["p"]))
    return (
        score(diag, "y", "fitted", "log")
        .unionByName(score(diag, "actual", "pred", "original"))
        .unionByName(score(trimmed, "actual", "pred", "original_p95"))
    )


def vif_report(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation factor of every non-intercept design column, with bands."""
    features = feature_table(spark, root)
    d, names, x_cols = design_table(features, [])
    g = linear.gram_matrix(d, x_cols)
    vifs = linear.vif_from_gram(g, list(range(len(x_cols))))[1:]
    # A constant column has no defined VIF (null); an exact linear combination is +inf.
    rows = [(n, None if math.isnan(v) else v) for n, v in zip(names[1:], vifs)]
    df = spark.createDataFrame(rows, "variable string, vif double")
    band = F.when(F.col("vif") < 5, "low").when(F.col("vif") < 10, "moderate").when(F.col("vif").isNotNull(), "high")
    from pyspark.sql import Window

    w = Window.orderBy(F.desc_nulls_last("vif"), F.asc("variable"))
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "variable", "vif", band.alias("band"))


def log_views_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact log-view quantiles (linear interpolation) per category."""
    f = feature_table(spark, root)
    q = exact_quantiles(f, "log_views", ["category_id"], [0.25, 0.5, 0.75, 0.95])
    return q.select("category_id", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q95"])])


CONTINUOUS_NAMES = [
    "views", "likes", "comment_count", "channel_activity", "channel_avg_views",
    "channel_avg_comment_rate", "tags_count", "desc_length", "title_length",
]


def _continuous_columns() -> list[Column]:
    return [
        F.col("views"),
        F.col("likes_n"),
        F.col("comments_n"),
        F.col("channel_activity"),
        F.expm1("log_channel_avg_views"),
        F.col("channel_avg_comment_rate"),
        F.col("tags_count"),
        F.col("desc_length"),
        F.col("title_length"),
    ]


def _continuous_frame_with_key(spark: SparkSession, root: str) -> DataFrame:
    both = feature_table(spark, root)
    return both.select("_row_key", *[e.cast("double").alias(n) for n, e in zip(CONTINUOUS_NAMES, _continuous_columns())])


def _continuous_frame(spark: SparkSession, root: str) -> DataFrame:
    return _continuous_frame_with_key(spark, root).drop("_row_key")


def _bias_adjusted(n: Column, g1: Column, g2: Column) -> tuple[Column, Column]:
    skew = F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n > 3, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6))
    return skew, kurt


def continuous_variable_report(spark: SparkSession, root: str) -> DataFrame:
    """Moments and median of each continuous variable before and after ln(1+x).

    The variables are stacked into (variable, stage, value) rows so that one
    grouped aggregation computes every moment, and the medians come from the
    distributed exact quantile operator.
    """
    frame = cut_lineage(_continuous_frame(spark, root))
    mins = frame.agg(*[F.min(n).alias(n) for n in CONTINUOUS_NAMES]).first()
    structs = []
    for name in CONTINUOUS_NAMES:
        shift = abs(mins[name]) + 1 if mins[name] is not None and mins[name] < 0 else 0.0
        for stage, col in [("original", F.col(name)), ("log", F.log1p(F.col(name) + F.lit(shift)))]:
            structs.append(F.struct(F.lit(name).alias("variable"), F.lit(stage).alias("stage"), col.alias("value")))
    long = frame.select(F.explode(F.array(*structs)).alias("r")).select("r.*").where(F.col("value").isNotNull())
    mom = long.groupBy("variable", "stage").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
    )
    med = exact_quantiles(long, "value", ["variable", "stage"], [0.5]).select(
        "variable", "stage", F.col("q")[0].alias("median")
    )
    n = F.col("n").cast("double")
    skew, kurt = _bias_adjusted(n, F.col("g1"), F.col("g2"))
    skewed = (F.abs(skew) > 1) | ((F.col("stage") == "original") & (F.abs(kurt) > 3))
    return mom.join(med, ["variable", "stage"], "left").select(
        "variable",
        "stage",
        F.col("n").cast("long").alias("n"),
        "mean",
        "std",
        "median",
        skew.alias("skew"),
        kurt.alias("kurtosis"),
        F.when(F.coalesce(skewed, F.lit(False)), "skewed").otherwise("ok").alias("remark"),
    )


def distribution_improvement(spark: SparkSession, root: str, pick: int = 4, forced: str = "views") -> DataFrame:
    """Skew and kurtosis before and after the log transform; the ``pick`` most improved selected."""
    rep = continuous_variable_report(spark, root)
    o = rep.where(F.col("stage") == "original").select("variable", F.col("skew").alias("skew_before"), F.col("kurtosis").alias("kurt_before"))
    lg = rep.where(F.col("stage") == "log").select("variable", F.col("skew").alias("skew_after"), F.col("kurtosis").alias("kurt_after"))

    def pct(before: str, after: str) -> Column:
        return F.when(F.col(before) != 0, (F.abs(F.col(before)) - F.abs(F.col(after))) / F.abs(F.col(before)) * 100)

    t = o.join(lg, "variable").select(
        "variable", "skew_before", "skew_after", "kurt_before", "kurt_after",
        pct("skew_before", "skew_after").alias("skew_improvement_pct"),
        pct("kurt_before", "kurt_after").alias("kurt_improvement_pct"),
    )
    rows = t.collect()  # one row per variable (nine)
    order = sorted(rows, key=lambda r: (-(r["skew_improvement_pct"] if r["skew_improvement_pct"] is not None else -math.inf), r["variable"]))
    chosen = [r["variable"] for r in order[:pick]]
    if forced not in chosen and any(r["variable"] == forced for r in rows):
        chosen = chosen[: pick - 1] + [forced]
    return t.withColumn("selected", F.col("variable").isin(chosen))


def simple_trend_fits(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares lines of log views on title_upper_ratio, popular_tag_ratio and tags_count."""
    from viewcast.plans.channels import trending_distinct
    from viewcast.plans.tags import popular_ratio_rows

    f = feature_table(spark, root)
    trending = trending_distinct(spark, root, ["tags"]).select("_row_key", "tags")
    ratios = popular_ratio_rows(trending).select("_row_key", "popular_tag_ratio")
    both = f.join(ratios, "_row_key", "left").select(
        "log_views", "title_upper_ratio", F.coalesce("popular_tag_ratio", F.lit(0.0)).alias("popular_tag_ratio"),
        F.col("tags_count").cast("double").alias("tags_count"),
    )
    aggs = []
    xs = ["title_upper_ratio", "popular_tag_ratio", "tags_count"]
    for x in xs:
        aggs += [
            F.regr_count("log_views", x).alias(f"{x}__n"),
            F.regr_slope("log_views", x).alias(f"{x}__s"),
            F.regr_intercept("log_views", x).alias(f"{x}__c"),
            F.regr_r2("log_views", x).alias(f"{x}__r2"),
        ]
    one = both.agg(*aggs)
    structs = [
        F.struct(
            F.lit(x).alias("x"),
            F.col(f"{x}__n").cast("long").alias("n"),
            F.col(f"{x}__s").alias("slope"),
            F.col(f"{x}__c").alias("intercept"),
            F.when(F.col(f"{x}__s").isNotNull(), F.col(f"{x}__r2")).alias("r2"),
        )
        for x in xs
    ]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def regression_sample_build(
    spark: SparkSession, root: str, n: int = 5000, seed: int = 42, year: int = 2022, out_dir: str | None = None
) -> DataFrame:
    """Seeded sample of ``n`` distinct trending rows published in ``year``; writes the
    sample and a count report; returns the sample as written (raw columns)."""
    out_dir = out_dir or work_dir(spark, "regression-sample")
    raw = tables.videos(spark, root)
    keyed = raw.withColumn("_row_key", cleaning.row_key())
    cand = cleaning.with_typed(keyed).where((F.col("flag") == 1) & cleaning.in_year("published_at", year))
    # Keys are sampled first; only the sampled rows, at most ``n``, are fetched with their texts.
    cand = cut_lineage(cand.select("_row_key", F.lit(0).alias("_g")).distinct())
    keys = sample_per_group(cand, "_g", n, seed, ["_row_key"]).select("_row_key")
    sample = keyed.join(F.broadcast(keys), "_row_key").dropDuplicates(["_row_key"]).select(*tables.VIDEO_COLUMNS)
    sample.write.mode("overwrite").parquet(f"{out_dir}/sample")
    written = spark.read.parquet(f"{out_dir}/sample")
    counts = {"candidates": cand.count(), "sampled": written.count()}
    spark.createDataFrame([(json.dumps(counts),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/counts"
    )
    return written


def shapiro_wilk_by_variable(spark: SparkSession, root: str, max_rows: int = 5000, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk W and p per continuous variable, before and after ln(1+x),
    each on at most ``max_rows`` rows chosen by a seeded hash."""
    from viewcast.operators.normality import shapiro_wilk

    frame = _continuous_frame_with_key(spark, root)
    long = frame.select(
        "_row_key",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("variable"), F.lit(stage).alias("stage"), e.alias("value"))
                    for n in CONTINUOUS_NAMES
                    for stage, e in [("original", F.col(n)), ("log", F.log1p(F.col(n)))]
                ]
            )
        ).alias("r"),
    ).select("_row_key", "r.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
    long = long.withColumn("_g", F.concat_ws("/", "variable", "stage"))
    sample = sample_per_group(long, "_g", max_rows, seed, ["_row_key"])

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(pdf["value"].to_numpy())
        return pd.DataFrame(
            {"variable": [pdf["variable"].iloc[0]], "stage": [pdf["stage"].iloc[0]], "n": [len(pdf)], "w": [w], "p_value": [p]}
        )

    ship_package(spark)
    return sample.groupBy("_g").applyInPandas(
        test, "variable string, stage string, n bigint, w double, p_value double"
    )
