"""Similar titles, tag pairs and tag suggestions against loops over all rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import regex

from tests.conftest import assert_same_rows, data_dir
from viewcast.plans import tags
from viewcast.sources import tables

TRUE = {"1", "1.0", "true"}


def flag(text):
    return (text or "").strip(" ").lower() in TRUE


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_tag_pairs_and_suggestions(spark, scale):
    root, least = data_dir(scale), 2
    split = lambda t: {p.strip(" ") for p in (t or "").split("|")} - {""} if (t or "").strip(" ").lower() != "nan" else set()
    own = defaultdict(set)
    for r in tables.videos(spark, root).select("video_id", "tags", "is_trending").collect():
        if r.video_id is not None and flag(r.is_trending):
            own[r.video_id] |= split(r.tags)
    own = {v: t for v, t in own.items() if t}
    single = Counter(t for s in own.values() for t in s)
    both = Counter(p for s in own.values() for p in combinations(sorted(s), 2))
    lift = {p: n * len(own) / (single[p[0]] * single[p[1]]) for p, n in both.items() if n >= least}
    pairs = tags.tag_pairs(tags.video_tags(spark, root), least)
    expected = [(*p, single[p[0]], single[p[1]], both[p], x) for p, x in lift.items()]
    assert_same_rows([tuple(r) for r in pairs.collect()], expected)
    assert expected
    suggestions = []
    for r in tables.score_requests(spark, root).select("request_id", "tags").collect():
        mine, best = split(r.tags), {}
        for pair, x in lift.items():
            for a, b in (pair, pair[::-1]):
                if x > 1 and a in mine and b not in mine:
                    best[b] = min(best.get(b, (0, "", 0, 0)), (-round(x, 9), a, x, both[pair]))
        for rank, (tag, (_, because, x, n)) in enumerate(sorted(best.items(), key=lambda e: (e[1][0], e[0]))[:10], 1):
            suggestions.append((r.request_id, rank, tag, because, x, n))
    got = tags.suggest_tags(tables.score_requests(spark, root), pairs).collect()
    assert_same_rows([tuple(r) for r in got], suggestions)


def test_suggestions_need_few_partners_of_a_common_tag(spark):
    pairs = spark.createDataFrame(
        [("a", f"t{i:03d}", 5, 5, 5, 200.0 - i // 2) for i in range(150)], "tag_a string, tag_b string, videos_a long, videos_b long, videos_both long, lift double"
    )
    assert tags.best_partners(pairs, 12).where("own = 'a'").count() == 12
    # The request has the strongest partners itself: the suggestions are those after them.
    requests = spark.createDataFrame([(1, "|".join(["a", *(f"t{i:03d}" for i in range(20))]))], "request_id long, tags string")
    got = tags.suggest_tags(requests, pairs, 3).orderBy("rank").collect()
    assert [(r.tag, r.because_of, r.lift) for r in got] == [("t020", "a", 190.0), ("t021", "a", 190.0), ("t022", "a", 189.0)]
