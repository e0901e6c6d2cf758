"""Walk-forward tests, the comparison of models, and tests by category, on made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from statistics import fmean, variance

import pytest

from tests.conftest import data_dir
from viewcast.functions import special
from viewcast.plans.classifier import effects_by_group, eligible_features
from viewcast.session import even_parts

SCHEMA = (
    "video_id string, title_length int, question_exclamation_count int, tag_count int, hour int, tags_in_title int, "
    "is_weekend int, time_period string, category string, is_trending int, quarter date"
)


def made_up(rng, quarters):
    """Long titles trend until the middle quarter, short ones after it."""
    rows = []
    for q, day in enumerate(quarters):
        for i in range(240):
            length, sign = rng.randint(1, 60), 1 if q < 3 else -1
            label = int(rng.random() < (0.9 if sign * (length - 30) > 0 else 0.1)) if q else 1
            rows.append((f"v{q}-{i // 2}", length, 0, 3, i % 24, 0, 0, f"p{q}", "c", label, day))
    return rows


def auc(rows, score):
    pos = [score(r) for r in rows if r[9] == 1]
    neg = [score(r) for r in rows if r[9] == 0]
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))


def test_training_partitions_do_not_grow_with_the_rows(spark):
    sizes = lambda df: [n for n in df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    for rows in (1000, 4000):
        table = spark.range(0, rows, 1, 2)
        even = even_parts(table, 100)
        assert max(sizes(even)) <= 110 and even.exceptAll(table).isEmpty() and even.count() == rows
    assert sizes(even_parts(table, 2000)) == [2000, 2000]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_effects_by_category(spark, scale):
    features = eligible_features(spark, data_dir(scale)).cache()
    groups = defaultdict(lambda: ([], []))
    names = ["title_length", "question_exclamation_count", "tag_count"]
    for r in features.collect():
        for c in names:
            groups[r.category, c][r.is_trending].append(r[c])
    got = {(r.category, r.variable): r for r in effects_by_group(features, "category").collect()}
    assert got.keys() == groups.keys() and got
    for key, (no, yes) in groups.items():
        r, p = got[key], None
        if len(no) > 1 and len(yes) > 1 and variance(no) + variance(yes) > 0:
            a, b = variance(yes) / len(yes), variance(no) / len(no)
            df = (a + b) ** 2 / (a * a / (len(yes) - 1) + b * b / (len(no) - 1))
            p = special.t_two_sided_p((fmean(yes) - fmean(no)) / (a + b) ** 0.5, df)
        assert r.p_value == (None if p is None else pytest.approx(p, rel=1e-6))
        assert r.trending_mean == (pytest.approx(fmean(yes)) if yes else None)
        assert (r.significant, r.conclusion) == (
            (None, None) if p is None else ("yes", "significant difference") if p < 0.05 else ("no", "no significant difference")
        )
