"""Isotonic regression against its definition: the best level at a point is a max of min means."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.conftest import data_dir
from viewcast.operators.calibration import isotonic
from viewcast.plans.predictions import score_recalibration
from viewcast.sources import tables


def expected(points):
    """For each point the largest, over all starts, of the smallest mean of a stretch up to any end."""
    groups = defaultdict(list)
    for g, v, n, p in sorted(points):
        groups[g].append((v, n, p))
    out = {}
    for g, own in groups.items():
        for i, (v, _, _) in enumerate(own):
            levels = []
            for a in range(i + 1):
                n = p = 0
                means = []
                for b in range(a, len(own)):
                    n, p = n + own[b][1], p + own[b][2]
                    means += [Fraction(p, n)] if b >= i else []
                levels.append(min(means))
            out[g, v] = float(max(levels))
    return out


def test_matches_the_definition(spark):
    rng = random.Random(9)
    points = []
    for g, n in (("a", 120), ("b", 1), ("c", 30)):
        for i in range(n):
            rows = rng.randint(1, 6)
            points.append((g, i / 128, rows, sum(rng.random() < i / n for _ in range(rows))))
    df = spark.createDataFrame(points, "g string, v double, rows long, positives long")
    got = {(r.g, r.v): r.calibrated for r in isotonic(df, "g", "v").collect()}
    assert got == pytest.approx(expected(points), abs=1e-12) and len(got) == len(points)
    assert isotonic(df.limit(0), "g", "v").count() == 0


def test_recalibrated_scores_of_the_log(spark):
    root = data_dir("odd")
    log = tables.prediction_log(spark, root).where("label IS NOT NULL").collect()
    once = {r.prediction_id: r for r in log}
    counts = defaultdict(lambda: [0, 0])
    for r in once.values():
        counts[r.model_version, r.score][0] += 1
        counts[r.model_version, r.score][1] += r.label
    got = {(r.model_version, r.score): (r.rows, r.positives, r.calibrated) for r in score_recalibration(spark, root).collect()}
    levels = expected([(*k, *v) for k, v in counts.items()])
    assert {k: [*v[:2]] for k, v in got.items()} == dict(counts)
    assert {k: v[2] for k, v in got.items()} == pytest.approx(levels, abs=1e-12)
