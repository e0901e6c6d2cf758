"""Batch scoring of web-form requests with the stored regression coefficients
and with the trained trend classifier."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import text
from viewcast.operators import metrics
from viewcast.operators.joins import broadcast_if_small
from viewcast.sources import tables

_CATEGORY = re.compile(r"^category_(-?\d+)\[T\.True\]$")
_PERIOD = re.compile(r"^period_(.+)\[T\.True\]$")


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """Requests with the category id of their category name (largest id of a shared name)."""
    req = tables.score_requests(spark, root)
    ids = tables.video_categories(spark, root).groupBy("category_name").agg(F.max("category_id").alias("_cat_id"))
    return req.join(broadcast_if_small(ids), "category_name", "left")


NUMERIC_TERMS = [
    "title_length", "title_upper_ratio", "log_channel_activity", "log_channel_avg_views",
    "log_channel_avg_comment_count", "channel_name_len", "log_tags_count", "tag_density", "log_desc_length",
    "desc_has_timestamp", "desc_keyword_count", "is_weekend[T.True]", "title_has_punct[T.True]",
]


def _feature_frame(req: DataFrame) -> DataFrame:
    """Each numeric term's value computed once per request, as ``f<i>`` columns."""
    tags_count = F.size(text.raw_tags("tags")).cast("double")
    tl = text.title_length("title").cast("double")
    base = req.select(
        "request_id", "_cat_id", F.lower("time_period").alias("_period"),
        tl.alias("_tl"), tags_count.alias("_tc"), "title", "description", "channel_title",
        "channel_activity", "channel_avg_views", "channel_avg_comment_count", "is_weekend",
    )
    exprs = {
        "title_length": F.col("_tl"),
        "title_upper_ratio": text.upper_ratio("title"),
        "log_channel_activity": F.log1p(F.col("channel_activity").cast("double")),
        "log_channel_avg_views": F.log1p(F.col("channel_avg_views").cast("double")),
        "log_channel_avg_comment_count": F.log1p(F.col("channel_avg_comment_count").cast("double")),
        "channel_name_len": text.channel_name_len("channel_title").cast("double"),
        "log_tags_count": F.log1p(F.col("_tc")),
        "tag_density": F.when(F.col("_tl") > 0, F.col("_tc") / F.col("_tl")).otherwise(F.lit(0.0)),
        "log_desc_length": F.log1p(text.desc_length("description").cast("double")),
        "desc_has_timestamp": text.desc_has_timestamp("description").cast("double"),
        "desc_keyword_count": text.desc_keyword_count("description").cast("double"),
        "is_weekend[T.True]": F.col("is_weekend").cast("double"),
        "title_has_punct[T.True]": text.has_punct("title").cast("double"),
    }
    return base.select(
        "request_id", "_cat_id", "_period",
        *[F.coalesce(exprs[n].cast("double"), F.lit(0.0)).alias(f"f{i}") for i, n in enumerate(NUMERIC_TERMS)],
    )


def term_value(variable: str) -> Column:
    """Value of one regression term over :func:`_feature_frame`; unknown terms are 0."""
    if variable == "Intercept":
        return F.lit(1.0)
    if variable in NUMERIC_TERMS:
        return F.col(f"f{NUMERIC_TERMS.index(variable)}")
    m = _CATEGORY.match(variable)
    if m:
        return F.coalesce((F.col("_cat_id") == int(m.group(1))).cast("double"), F.lit(0.0))
    m = _PERIOD.match(variable)
    if m:
        return F.coalesce((F.col("_period") == m.group(1).lower()).cast("double"), F.lit(0.0))
    return F.lit(0.0)


def _terms(spark: SparkSession, root: str) -> list[tuple[str, float]]:
    """(variable, coefficient) of the stored model; the table is one row per design column."""
    terms = tables.model_terms(spark, root)
    if terms.count() > 10_000:
        raise ValueError("coefficient table unexpectedly large")
    return [(r["variable"], float(r["coefficient"])) for r in terms.select("variable", "coefficient").collect()]


def request_term_contributions(spark: SparkSession, root: str) -> DataFrame:
    """One row per (request, model term): value, coefficient x value, sign."""
    feats = _feature_frame(request_features(spark, root))
    terms = _terms(spark, root)
    arr = F.array(
        *[
            F.struct(F.lit(v).alias("variable"), term_value(v).alias("value"), F.lit(b).alias("b"))
            for v, b in terms
        ]
    )
    long = feats.select("request_id", F.explode(arr).alias("t")).select(
        "request_id", "t.variable", "t.value", (F.col("t.b") * F.col("t.value")).alias("contribution")
    )
    return long.withColumn(
        "sign",
        F.when(F.col("contribution") > 0, "positive").when(F.col("contribution") < 0, "negative").otherwise("none"),
    )


def request_view_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Predicted views per request from the stored coefficients, with term sums and a rough range."""
    feats = _feature_frame(request_features(spark, root))
    terms = _terms(spark, root)
    parts = [F.lit(b) * term_value(v) for v, b in terms]
    log_pred = F.lit(0.0)
    pos = F.lit(0.0)
    neg = F.lit(0.0)
    for p in parts:
        log_pred = log_pred + p
        pos = pos + F.greatest(p, F.lit(0.0))
        neg = neg + F.least(p, F.lit(0.0))
    scored = feats.select("request_id", log_pred.alias("log_pred"), pos.alias("positive_sum"), neg.alias("negative_sum"))
    views = F.greatest(F.lit(0.0), F.expm1("log_pred"))
    return scored.select(
        "request_id",
        "log_pred",
        views.alias("views_pred"),
        "positive_sum",
        "negative_sum",
        (views * 0.5).alias("low"),
        (views * 2.0).alias("high"),
    )


def classifier_request_features(req: DataFrame) -> DataFrame:
    """The trend classifier's features of form requests; a missing hour stays null and is filled by the model."""
    from viewcast.plans import classifier

    ts_free = req.select(
        "request_id",
        *[
            c
            for c in classifier.classifier_feature_columns(F.col("title"), F.col("tags"), F.lit(None).cast("timestamp"))
        ],
        F.col("category_name").alias("category"),
        "publish_hour",
        F.col("is_weekend").alias("_wk"),
        F.lower("time_period").alias("_period"),
    )
    return ts_free.select(
        "request_id",
        "title_length",
        "question_exclamation_count",
        "tag_count",
        F.col("publish_hour").alias("hour"),
        "tags_in_title",
        F.col("_wk").alias("is_weekend"),
        F.col("_period").alias("time_period"),
        "category",
    )


def request_trend_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Probability of trending per request from the trained classifier, and the
    label at the threshold that maximises F1 on the model's hold-out rows."""
    from pyspark.ml import PipelineModel

    from viewcast.operators import trend_model
    from viewcast.plans import classifier

    trained = classifier.train_model(spark, root)
    model = PipelineModel.load(trained["model_dir"])
    hold = classifier.holdout_predictions(spark, root).select(
        F.col("is_trending").alias("label"), F.col("probability").alias("score")
    )
    best = metrics.threshold_sweep(spark, hold).where("is_best").first()
    threshold = float(best["threshold"]) if best is not None else 0.5
    scored = trend_model.score(model, classifier_request_features(tables.score_requests(spark, root)))
    return scored.select(
        "request_id",
        F.col("probability_1").alias("probability"),
        (1.0 - F.col("probability_1")).alias("probability_not_trending"),
        F.lit(threshold).alias("threshold"),
        (F.col("probability_1") >= threshold).cast("int").alias("predicted"),
    )


def request_hurdle_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Both stages of the hurdle model for every form request: the chance of trending by the saved
    classifier, the views if it does by the stored coefficients, and their product."""
    from pyspark.ml import PipelineModel

    from viewcast.operators import trend_model
    from viewcast.plans import classifier

    model = PipelineModel.load(classifier.train_model(spark, root)["model_dir"])
    chance = trend_model.score(model, classifier_request_features(tables.score_requests(spark, root)))
    chance = chance.select("request_id", F.col("probability_1").alias("trend_probability"))
    views = request_view_scoring(spark, root).select("request_id", F.col("views_pred").alias("views_if_trending"))
    product = F.col("trend_probability") * F.col("views_if_trending")
    return chance.join(views, "request_id").withColumn("expected_trending_views", product)
