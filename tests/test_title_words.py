"""Effects of title words against a direct computation."""

import math
from collections import defaultdict

import pytest
import regex

from tests.conftest import data_dir
from viewcast.operators import cleaning
from viewcast.plans.title_words import title_word_effects, word_effects
from viewcast.sources import tables


def expected(rows, least):
    words, label = defaultdict(set), defaultdict(int)
    for video, title, flag in rows:
        words[video] |= set(regex.findall(r"[\p{L}\p{Nd}]+", title.lower()))
        label[video] = max(label[video], flag)
    n = [sum(v == k for v in label.values()) for k in (0, 1)]
    seen = defaultdict(lambda: [0, 0])
    for video, own in words.items():
        for w in own:
            seen[w][label[video]] += 1
    out = {}
    for w, have in seen.items():
        if sum(have) >= least:
            cells = [(have[k], sum(have) * n[k] / sum(n)) for k in (0, 1)]
            cells += [(n[k] - have[k], (sum(n) - sum(have)) * n[k] / sum(n)) for k in (0, 1)]
            p = None
            if all(e > 0 for _, e in cells):
                p = math.erfc(math.sqrt(sum(max(abs(o - e) - 0.5, 0) ** 2 / e for o, e in cells) / 2))
            out[w] = have, p
    order = sorted((p, w) for w, (_, p) in out.items() if p is not None)
    q, low = {}, 1.0
    for i in range(len(order), 0, -1):
        low = min(low, order[i - 1][0] * len(order) / i)
        q[order[i - 1][1]] = low
    return {w: (have[1], have[0], p, q.get(w)) for w, (have, p) in out.items()}, n


def compare(got, rows, least):
    want, n = expected(rows, least)
    assert {r.word for r in got} == set(want) and len(got) == len(want)
    for r in got:
        trending, ordinary, p, q = want[r.word]
        assert (r.trending_videos, r.ordinary_videos) == (trending, ordinary)
        assert r.trending_share == (pytest.approx(trending / n[1]) if n[1] else None)
        assert r.ordinary_share == (pytest.approx(ordinary / n[0]) if n[0] else None)
        if p is None:
            assert (r.p_value, r.q_value, r.significant) == (None,) * 3
        else:
            assert r.p_value == pytest.approx(p, rel=1e-6, abs=1e-12) and r.q_value == pytest.approx(q, rel=1e-6, abs=1e-12)
            assert r.significant == (q < 0.05)


def test_made_up_titles(spark):
    # Made-up titles: "new" trends, "old" does not, all have "video"; one video has two titles, one row comes twice.
    rows = [(f"v{i}", f"Video {'NEW!' if i % 3 else 'old, old'} {i % 7}", int(i % 3 > 0 and i % 5 > 0)) for i in range(200)]
    rows += [("v0", "another video title", 1), rows[1], ("empty", "", 0)]
    schema = "video_id string, title string, flag int"
    compare(word_effects(spark.createDataFrame(rows, schema), 3).collect(), rows, 3)
    one_class = [r[:2] + (1,) for r in rows]
    compare(word_effects(spark.createDataFrame(one_class, schema), 3).collect(), one_class, 3)
    assert word_effects(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_titles(spark, scale):
    rows = cleaning.classifier_eligible(tables.videos(spark, data_dir(scale))).select("video_id", "title", "flag").collect()
    compare(title_word_effects(spark, data_dir(scale)).collect(), list(map(tuple, rows)), 5)
