"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from viewcast.plans import channels, predictions, regression, tags

JOBS = {
    "channel_leave_one_out_views": channels.channel_leave_one_out_views,
    "top_percent_tags": tags.top_percent_tags,
    "popular_tag_ratio": tags.popular_tag_ratio,
    "roc_curve_points": predictions.roc_curve_points,
    "roc_auc_by_model_version": predictions.roc_auc_by_model_version,
    "residual_trend_by_fitted_bucket": regression.residual_trend_by_fitted_bucket,
    "residual_smooth_curve": regression.residual_smooth_curve,
    "log_views_quantiles": regression.log_views_quantiles,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_with_one_and_sixteen_partitions(spark, name):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in JOBS[name](spark, root).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        many = [tuple(r) for r in JOBS[name](spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many, rel=1e-9, label=name)
