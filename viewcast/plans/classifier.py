"""The trend classifier: training table, feature statistics and tests, model fit.

The eligible-row statistics run over all eligible rows as single aggregation
passes.  The model itself is trained on a class-balanced sample whose size is
fixed (2,500 per class), so its cost does not grow with the feed.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.functions import parse, special, text
from viewcast.operators import cleaning, metrics, tests_stat, trend_model
from viewcast.operators.sampling import kfold, sample_per_group, seeded_hash, stratified_parts
from viewcast.operators.text_svd import TermSvd, word_terms
from viewcast.plans.categories import category_lookup, with_category_name
from viewcast.session import cut_lineage, ship_package, work_dir
from viewcast.sources import tables

NUMERIC_FEATURES = ["title_length", "question_exclamation_count", "tag_count", "hour", "tags_in_title", "is_weekend"]
CATEGORICAL_FEATURES = ["time_period", "category"]
FEATURE_COLUMNS = ["video_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "is_trending"]
SEED = 42
PER_CLASS = 2500


def classifier_feature_columns(title: Column, tags: Column, ts: Column) -> list[Column]:
    """The six numeric features and the time period from raw title, tags and publish time."""
    tag_arr = text.trimmed_tags(tags, ",")
    return [
        text.title_length(title).alias("title_length"),
        text.question_exclamation_count(title).alias("question_exclamation_count"),
        F.size(tag_arr).cast("int").alias("tag_count"),
        F.hour(ts).cast("int").alias("hour"),
        text.tags_in_title(tag_arr, title).alias("tags_in_title"),
        parse.is_weekend(ts).alias("is_weekend"),
        parse.time_period(F.hour(ts)).alias("time_period"),
    ]


def eligible_features(
    spark: SparkSession, root: str, year: int | None = 2022, keep: list[str] | None = None
) -> DataFrame:
    """Classifier features of every eligible row (before sampling); keeps ``_row_key`` and the columns in ``keep``."""
    raw = tables.videos(spark, root)
    elig = cleaning.classifier_eligible(raw, year).withColumn("_row_key", cleaning.row_key())
    feats = elig.select(
        "_row_key",
        "video_id",
        "title",
        "categoryId",
        *classifier_feature_columns(F.col("title"), F.col("tags"), F.col("published_at")),
        F.col("flag").alias("is_trending"),
        *(keep or []),
    )
    named = with_category_name(feats, category_lookup(spark, root), "categoryId", F.lit("Unknown"))
    return named.drop("categoryId")


def classifier_dataset_build(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Entry job: eligible rows -> balanced seeded sample -> features -> training table.

    Writes the table (shuffled by a seeded hash) and a JSON note with the
    number of rows dropped for missing key columns; returns the table.
    """
    out_dir = out_dir or work_dir(spark, "classifier-dataset")
    raw = tables.videos(spark, root)
    feats = eligible_features(spark, root)
    sample = sample_per_group(feats, "is_trending", PER_CLASS, seed, ["_row_key"])
    shuffled = sample.orderBy(seeded_hash(seed + 1, "_row_key"), "_row_key").select(*FEATURE_COLUMNS)
    shuffled.write.mode("overwrite").parquet(f"{out_dir}/table")
    any_missing = F.lit(False)
    for c in ["video_id", "title", "channelId", "channelTitle", "categoryId", "view_count", "likes", "comment_count"]:
        any_missing = any_missing | F.col(c).isNull()
    any_missing = any_missing | parse.parse_time("publishedAt").isNull() | parse.flag("is_trending").isNull()
    dropped = raw.agg(F.count_if(any_missing)).first()[0]
    spark.createDataFrame([(json.dumps({"dropped_missing_key": dropped}),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/table")


def class_group_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each numeric feature per class and the difference, in one pass."""
    f = eligible_features(spark, root)
    aggs = [F.count_if(F.col("is_trending") == 1).alias("n1"), F.count_if(F.col("is_trending") == 0).alias("n0")]
    for c in NUMERIC_FEATURES:
        aggs += [
            F.avg(F.when(F.col("is_trending") == 1, F.col(c))).alias(f"{c}__1"),
            F.avg(F.when(F.col("is_trending") == 0, F.col(c))).alias(f"{c}__0"),
        ]
    one = f.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"{c}__1").alias("mean_trending"),
            F.col(f"{c}__0").alias("mean_ordinary"),
            (F.col(f"{c}__1") - F.col(f"{c}__0")).alias("diff"),
            F.col("n1").cast("long").alias("n_trending"),
            F.col("n0").cast("long").alias("n_ordinary"),
        )
        for c in NUMERIC_FEATURES
    ]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _long(f: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, value as text, value as double, is_trending) rows."""
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(c).cast("string").alias("text"),
            (F.col(c).cast("double") if c in NUMERIC_FEATURES else F.lit(None).cast("double")).alias("num"),
        )
        for c in cols
    ]
    return f.select("is_trending", F.explode(F.array(*structs)).alias("r")).select("is_trending", "r.*")


def describe_summary(spark: SparkSession, root: str) -> DataFrame:
    """count, distinct, most frequent value, and numeric moments and quartiles per feature."""
    f = eligible_features(spark, root)
    long = _long(f, [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES])
    # One row per (feature, distinct value): bounded by the features' cardinality.
    values = long.where(F.col("text").isNotNull()).groupBy("feature", "text").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("feature").orderBy(F.desc("cnt"), F.asc("text"))
    tops = values.withColumn("_rn", F.row_number().over(w)).groupBy("feature").agg(
        F.sum("cnt").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.max(F.when(F.col("_rn") == 1, F.col("text"))).alias("top"),
        F.max(F.when(F.col("_rn") == 1, F.col("cnt"))).alias("freq"),
    )
    nums = long.where(F.col("num").isNotNull()).groupBy("feature").agg(
        F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("std"),
        F.min("num").alias("min"),
        F.percentile("num", [0.25, 0.5, 0.75]).alias("q"),
        F.max("num").alias("max"),
    )
    return tops.join(nums, "feature", "left").select(
        "feature",
        F.col("count").cast("long").alias("count"),
        F.col("unique").cast("long").alias("unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "max",
    )


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per feature and class."""
    f = eligible_features(spark, root)
    long = cut_lineage(_long(f, ["title_length", "question_exclamation_count", "tag_count"]).drop("text"))
    q = long.groupBy("feature", "is_trending").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("num", [0.25, 0.5, 0.75]).alias("q")
    ).select(
        "feature", "is_trending", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    # ``q`` has one row per (feature, class): six rows.
    joined = long.join(F.broadcast(q), ["feature", "is_trending"])
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = joined.groupBy("feature", "is_trending").agg(
        F.min(F.when(F.col("num") >= lo, F.col("num"))).alias("lower_whisker"),
        F.max(F.when(F.col("num") <= hi, F.col("num"))).alias("upper_whisker"),
    )
    with_w = long.join(F.broadcast(whiskers), ["feature", "is_trending"])
    outliers = with_w.groupBy("feature", "is_trending").agg(
        F.count_if((F.col("num") < F.col("lower_whisker")) | (F.col("num") > F.col("upper_whisker"))).alias("outliers")
    )
    return q.join(whiskers, ["feature", "is_trending"]).join(outliers, ["feature", "is_trending"]).select(
        "feature", "is_trending", F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("long").alias("outliers"),
    )


def scaling_stats(f: DataFrame) -> DataFrame:
    """Median fill value and population mean/deviation after filling, per numeric feature."""
    med = f.agg(*[F.percentile(c, 0.5).alias(c) for c in NUMERIC_FEATURES]).first()
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(med[c])) for c in NUMERIC_FEATURES]
    one = f.agg(
        *[F.avg(e).alias(f"{c}__m") for c, e in zip(NUMERIC_FEATURES, filled)],
        *[F.stddev_pop(e).alias(f"{c}__s") for c, e in zip(NUMERIC_FEATURES, filled)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(med[c]).cast("double").alias("median"),
            F.col(f"{c}__m").alias("mean"),
            F.col(f"{c}__s").alias("std_pop"),
            F.when(F.col(f"{c}__s") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__s")).alias("scale"),
        )
        for c in NUMERIC_FEATURES
    ]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def classifier_feature_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    return scaling_stats(eligible_features(spark, root))


EFFECT_VARIABLES = ["title_length", "question_exclamation_count", "tag_count"]


def effects_by_group(rows: DataFrame, group: str, variables: list[str] = EFFECT_VARIABLES, level: float = 0.05) -> DataFrame:
    """Welch's t test between trending and ordinary rows for every group and variable, with a conclusion.

    All groups are reduced in one aggregation, and their p-values are computed on the executors, one row
    for each group and variable.  A variable that is constant within both classes has no p-value, nor has
    a group with fewer than two rows of a class.
    """
    side = lambda fold, c, flag: fold(F.when(F.col("is_trending") == flag, F.col(c)))
    of = lambda c: F.struct(
        F.lit(c).alias("variable"),
        *[side(fold, c, k).alias(f"{name}{k}") for k in (1, 0) for name, fold in (("m", F.avg), ("v", F.var_samp), ("n", F.count))],
    )
    tests = rows.groupBy(group).agg(F.array(*[of(c) for c in variables]).alias("tests")).select(group, F.inline("tests"))
    a, b = F.col("v1") / F.col("n1"), F.col("v0") / F.col("n0")
    testable = (F.col("n1") > 1) & (F.col("n0") > 1) & (a + b > 0)
    t = F.when(testable, (F.col("m1") - F.col("m0")) / F.sqrt(a + b))
    df = F.when(testable, (a + b) ** 2 / (a**2 / (F.col("n1") - 1) + b**2 / (F.col("n0") - 1)))
    ship_package(rows.sparkSession)
    tested = tests.withColumn("p_value", special.t_two_sided_p_column()(t, df))
    verdict = lambda yes, no: F.when(F.col("p_value") < level, yes).when(F.col("p_value").isNotNull(), no)
    return tested.select(
        group,
        "variable",
        F.col("m1").alias("trending_mean"),
        F.col("m0").alias("ordinary_mean"),
        (F.col("m1") - F.col("m0")).alias("difference"),
        "p_value",
        verdict("yes", "no").alias("significant"),
        verdict("significant difference", "no significant difference").alias("conclusion"),
    )


def feature_effects_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Which title and tag features differ between trending and ordinary videos within each category."""
    return effects_by_group(eligible_features(spark, root), "category")


CHI_SQUARE_VARIABLES = ["tags_in_title", "is_weekend", "time_period", "category"]


def _levels_long(f: DataFrame, variables: list[str]) -> DataFrame:
    """(is_trending, variable, level as text) rows, one per row and variable."""
    structs = [F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level")) for c in variables]
    return f.select("is_trending", F.explode(F.array(*structs)).alias("r")).select("is_trending", "r.*")


def classifier_feature_tests(spark: SparkSession, root: str) -> DataFrame:
    """Welch t tests (3) and chi-square tests of independence (4) against the class."""
    f = cut_lineage(eligible_features(spark, root))
    rows = []
    mom = f.groupBy("is_trending").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"{c}__m") for c in ["title_length", "question_exclamation_count", "tag_count"]],
        *[F.var_samp(c).alias(f"{c}__v") for c in ["title_length", "question_exclamation_count", "tag_count"]],
    ).collect()
    by = {r["is_trending"]: r for r in mom}
    for c in ["title_length", "question_exclamation_count", "tag_count"]:
        r1, r0 = by.get(1), by.get(0)
        if r1 is None or r0 is None:
            t, df, p = None, None, None
        else:
            t, df, p = tests_stat.welch_t(r1[f"{c}__m"], r1[f"{c}__v"], r1["n"], r0[f"{c}__m"], r0[f"{c}__v"], r0["n"])
        rows.append(("welch_t", c, t, df, p, (p is not None and p < 0.05)))
    cat_vars = CHI_SQUARE_VARIABLES
    long = _levels_long(f, cat_vars)
    # Contingency cells: one per (variable, level, class), bounded by the levels.
    cells = long.groupBy("variable", "level", "is_trending").agg(F.count(F.lit(1)).alias("n")).collect()
    n_class = {k: v["n"] for k, v in by.items()}
    for c in cat_vars:
        levels = sorted({r["level"] for r in cells if r["variable"] == c}, key=lambda x: (x is None, x))
        classes = sorted({r["is_trending"] for r in cells if r["variable"] == c})
        table = [[sum(r["n"] for r in cells if r["variable"] == c and r["level"] == lv and r["is_trending"] == k) for k in classes] for lv in levels]
        res = tests_stat.chi2_independence(table)
        if res is None:
            continue
        chi2, dof, p = res
        if any(n_class.get(k, 0) < 2 for k in (0, 1)):
            p = None
        rows.append(("chi_square", c, chi2, float(dof), p, (p is not None and p < 0.05)))
    return spark.createDataFrame(
        rows, "test string, variable string, statistic double, df double, p_value double, significant boolean"
    )


def feature_contingency_cells(spark: SparkSession, root: str, text_levels: int = 5) -> DataFrame:
    """Cells of the level x class tables behind the chi-square feature tests.

    One row per (variable, level) of tags_in_title, is_weekend, time_period and
    category over all eligible rows: rows of ordinary and trending videos, the
    level's share of each class, and its rank by rows (ties by level text).
    ``table_text`` repeats on every row of a variable the one-line summary of
    its table, ``level: ordinary=n0, trending=n1`` for the ``text_levels``
    largest levels in rank order, joined by ``; ``.  Cell counts are summed
    map-side; only the few level rows of each variable are ranked.
    """
    f = eligible_features(spark, root)
    cells = _levels_long(f, CHI_SQUARE_VARIABLES).groupBy("variable", "level").agg(
        F.count_if(F.col("is_trending") == 0).alias("ordinary"),
        F.count_if(F.col("is_trending") == 1).alias("trending"),
    )
    per_var = Window.partitionBy("variable")
    rank_w = per_var.orderBy(F.desc(F.col("ordinary") + F.col("trending")), F.asc_nulls_last("level"))
    ranked = cells.select(
        "variable",
        "level",
        F.row_number().over(rank_w).cast("int").alias("level_rank"),
        "ordinary",
        "trending",
        (F.col("ordinary") / F.sum("ordinary").over(per_var)).alias("share_of_ordinary"),
        (F.col("trending") / F.sum("trending").over(per_var)).alias("share_of_trending"),
    )
    piece = F.format_string("%s: ordinary=%d, trending=%d", F.coalesce("level", F.lit("null")), "ordinary", "trending")
    texts = ranked.where(F.col("level_rank") <= text_levels).groupBy("variable").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("level_rank", piece.alias("t")))), lambda x: x["t"]), "; ")
        .alias("table_text")
    )
    return ranked.join(texts, "variable")


# ---------------------------------------------------------------------------
# Model training and use


GRID = [0.01, 0.1, 1.0, 10.0]
FOLDS = 5
TEST_SHARE = 0.2

_TRAINED: dict[tuple, dict] = {}


def training_table(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The class-balanced training table (not written; see classifier_dataset_build)."""
    feats = eligible_features(spark, root)
    sample = sample_per_group(feats, "is_trending", PER_CLASS, seed, ["_row_key"])
    return sample.select("_row_key", *FEATURE_COLUMNS, "title")


def split_table(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training table with ``part`` (train/test) and, for training rows, ``fold``."""
    t = training_table(spark, root, seed)
    parts = stratified_parts(t, "is_trending", TEST_SHARE, seed, ["_row_key"])
    train = kfold(parts.where(F.col("part") == "train"), "is_trending", FOLDS, seed + 7, ["_row_key"])
    test = parts.where(F.col("part") == "test").withColumn("fold", F.lit(None).cast("int"))
    return cut_lineage(train.unionByName(test))


def stratified_train_test_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rows per (class, part); writes the row-to-part assignment."""
    out_dir = out_dir or work_dir(spark, "train-test-split")
    s = split_table(spark, root)
    s.select("video_id", "_row_key", "is_trending", "part").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).groupBy("is_trending", "part").agg(F.count(F.lit(1)).alias("rows"))


def stratified_kfold_assignment(spark: SparkSession, root: str) -> DataFrame:
    s = split_table(spark, root).where(F.col("part") == "train")
    return s.groupBy("is_trending", "fold").agg(F.count(F.lit(1)).alias("rows"))


def _auc(df: DataFrame) -> float | None:
    scored = df.select(F.col("is_trending").alias("label"), F.col("probability_1").alias("score"))
    r = metrics.auc_by_group(scored.withColumn("_g", F.lit(0)), ["_g"]).first()
    return r["auc"]


def cross_validate(split: DataFrame, grid: list[float] = GRID, parallelism: int = 8) -> list[tuple[float, float, float]]:
    """(c, mean AUC, sample std of AUC) over the folds; preprocessing refitted per fold."""
    train = split.where(F.col("part") == "train")

    def one(args):
        c, k = args
        tr = train.where(F.col("fold") != k)
        va = train.where(F.col("fold") == k)
        model = trend_model.fit(tr, NUMERIC_FEATURES, CATEGORICAL_FEATURES, c)
        return c, _auc(trend_model.score(model, va))

    jobs = [(c, k) for c in grid for k in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, jobs))
    out = []
    for c in grid:
        vals = [a for cc, a in results if cc == c and a is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = (sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) ** 0.5 if len(vals) > 1 else None
        out.append((c, mean, std))
    return out


def train_model(spark: SparkSession, root: str, model_dir: str | None = None, seed: int = SEED) -> dict:
    """Split, grid-search C by 5-fold AUC, refit on the training part, evaluate on
    the hold-out, save the model.  Memoised per (root, seed) within a Spark application,
    with the ``split``, as sampling it again would read and hash the whole feed again."""
    # New files or rows in the folder give a new model.
    state = tables.videos(spark, root).agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
    key = (spark.sparkContext.applicationId, root, seed, *state)
    if key in _TRAINED and model_dir is None:
        return _TRAINED[key]
    model_dir = model_dir or work_dir(spark, "trend-model")
    split = split_table(spark, root, seed)
    cleaning.assert_complete(split, ["is_trending"])
    cv = cross_validate(split)
    best_c = sorted(cv, key=lambda r: (-(r[1] if r[1] is not None else -1.0), r[0]))[0][0]
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    model = trend_model.fit(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, best_c)
    model.write().overwrite().save(model_dir)
    scored = cut_lineage(trend_model.score(model, test).select("video_id", "_row_key", "is_trending", "probability_1"))
    m = metrics.confusion_metrics(
        scored.agg(*metrics.confusion_aggs(F.col("is_trending"), F.col("probability_1") >= 0.5))
    ).first()
    result = {
        "model_dir": model_dir,
        "split": split,
        "c": best_c,
        "cv": cv,
        "n_train": train.count(),
        "n_test": test.count(),
        "accuracy": m["accuracy"],
        "precision": m["precision"],
        "recall": m["recall"],
        "f1": m["f1"],
        "auc": _auc(scored),
    }
    _TRAINED[key] = result
    return result


def classifier_training(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: train, save the model, write and return the hold-out metrics."""
    r = train_model(spark, root)
    row = (r["c"], r["n_train"], r["n_test"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["auc"])
    df = spark.createDataFrame(
        [row],
        "c double, n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double, auc double",
    )
    out_dir = out_dir or work_dir(spark, "trend-metrics")
    df.coalesce(1).write.mode("overwrite").json(out_dir)
    return df


def trend_model_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    r = train_model(spark, root)
    rows = [(c, m, s, c == r["c"]) for c, m, s in r["cv"]]
    return spark.createDataFrame(rows, "c double, mean_auc double, std_auc double, chosen boolean")


def trend_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the saved model by feature name, ranked by absolute size."""
    from pyspark.ml import PipelineModel

    r = train_model(spark, root)
    model = PipelineModel.load(r["model_dir"])
    names = trend_model.feature_names(model, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    coefs, intercept = trend_model.coefficients(model)
    if len(names) != len(coefs):
        raise ValueError(f"{len(names)} feature names for {len(coefs)} coefficients")
    df = spark.createDataFrame(list(zip(names, coefs)), "feature string, coefficient double")
    df = df.withColumn("abs_coefficient", F.abs("coefficient"))
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("abs_coefficient"), F.asc("feature"))).cast("int"))
    icpt = spark.createDataFrame([(None, "intercept", intercept, abs(intercept))], "rank int, feature string, coefficient double, abs_coefficient double")
    return ranked.select("rank", "feature", "coefficient", "abs_coefficient").unionByName(icpt)


def trend_top_feature_labels(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """The ``k`` largest coefficients of the saved trend model (intercept excluded)
    with a display label (feature name without its 'num_', 'cat_', 'category_',
    'time_period_' prefixes) and the direction of the effect."""
    ranked = trend_feature_importance(spark, root).where(F.col("rank") <= k)
    return ranked.select(
        "rank",
        "feature",
        text.strip_feature_prefix("feature").alias("label"),
        "coefficient",
        F.when(F.col("coefficient") > 0, "raises").when(F.col("coefficient") < 0, "lowers").otherwise("none").alias("direction"),
    )


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Score the rebuilt hold-out part with the saved (reloaded) model."""
    from pyspark.ml import PipelineModel

    r = train_model(spark, root)
    model = PipelineModel.load(r["model_dir"])
    test = split_table(spark, root).where(F.col("part") == "test")
    scored = trend_model.score(model, test)
    return scored.select(
        "video_id",
        "is_trending",
        F.col("probability_1").alias("probability"),
        (F.col("probability_1") >= 0.5).cast("int").alias("predicted"),
    )


TEXT_VOCABULARY = 2000
TEXT_DIMENSIONS = 50


def title_text_trend_model(spark: SparkSession, root: str) -> DataFrame:
    """The trend classifier extended with title text: TF-IDF over word 1- and
    2-grams (vocabulary of 2,000 terms, fitted on the training part) reduced
    to 50 dimensions by a truncated singular value decomposition, assembled with the base
    features.  Trained with the C chosen for the base model on the same split; returns
    hold-out metrics beside those of the base model."""
    base = train_model(spark, root)
    split = base["split"].withColumn("_terms", word_terms("title"))
    svd = TermSvd.fit(split.where(F.col("part") == "train"), "_terms", TEXT_VOCABULARY, TEXT_DIMENSIONS)
    split = cut_lineage(split.withColumn("_title", array_to_vector(svd.project(split, "_terms"))).drop("_terms"))
    train, test = split.where(F.col("part") == "train"), split.where(F.col("part") == "test")
    *prepared, assembler, regression = trend_model.build_pipeline(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, base["c"]).getStages()
    assembler.setInputCols([*assembler.getInputCols(), "_title"])
    model = Pipeline(stages=[*prepared, assembler, regression]).fit(train)
    scored = cut_lineage(trend_model.score(model, test).select("is_trending", "probability_1"))
    m = metrics.confusion_metrics(
        scored.agg(*metrics.confusion_aggs(F.col("is_trending"), F.col("probability_1") >= 0.5))
    ).first()
    rows = [
        ("base", base["c"], base["n_train"], base["n_test"], base["accuracy"], base["precision"], base["recall"], base["f1"], base["auc"]),
        ("with_title_text", base["c"], base["n_train"], base["n_test"], m["accuracy"], m["precision"], m["recall"], m["f1"], _auc(scored)),
    ]
    return spark.createDataFrame(
        rows,
        "model string, c double, n_train bigint, n_test bigint, accuracy double, precision double, recall double, "
        "f1 double, auc double",
    )
