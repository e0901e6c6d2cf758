import math

from tests.llm.rows import documents, texts
from viewcast.llm.mixing import apply_mix, mix_sources

CLASH = ("size", "key", "bucket", "target", "taken", "rank", "cut", "_copy")


def expected_targets(sizes: dict) -> dict:
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    left, open_ = 1.5 * sum(sizes.values()), set(sizes)
    out = {}
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share >= 2 * sizes[s]}
        if not full:
            return out | {s: weights[s] * share for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def test_budgets_are_met_and_reruns_agree(spark):
    rows = [(i, t, [None, "b", "a", "Z", "é", "a"][i % 6]) for i, t in enumerate(texts(90))]
    rows += [(1000, "few words here", "tiny"), (1001, None, "empty")]
    docs = documents(spark, rows, CLASH)
    mix = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in mix) == sorted(r[0] for r in rows)
    sizes, taken = {}, {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = expected_targets(sizes)
    for r in mix:
        assert r.source_size == sizes[r.source]
        assert math.isclose(r.target, targets[r.source], rel_tol=1e-9, abs_tol=1e-9)
    assert all(abs(taken[s] - targets[s]) <= 0.5 + 1e-9 for s in targets)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(tuple, mix), key=str) == sorted(map(tuple, again), key=str)


def test_mixed_documents_have_the_words_taken(spark):
    docs = documents(spark, [(i, t, "ab"[i % 2]) for i, t in enumerate(texts(40))], ("_copy2",))
    mix = mix_sources(docs)
    words = {}
    for r in apply_mix(docs, mix).collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.encode().split())
    assert words == {r.doc_id: r.taken for r in mix.collect() if r.taken}


def test_repeated_rows_and_empty_table(spark):
    twice = mix_sources(documents(spark, [(1, "a b c", "s"), (1, "a b c", "s"), (None, "d e", None)])).collect()
    assert len(twice) == 3 and {r.source_size for r in twice} == {6, 2}
    assert mix_sources(documents(spark, [])).count() == 0
