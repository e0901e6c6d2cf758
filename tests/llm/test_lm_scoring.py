import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.llm.rows import documents, texts
from viewcast.llm.lm_scoring import group_mass, score_documents
from viewcast.llm.recurrent_lm import GatedLM


def small_model() -> GatedLM:
    return GatedLM(hidden=5, classes=3, class_words=2, groups=2, seed=3)


def test_gradients_match_differences():
    rng, model = np.random.default_rng(0), small_model()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    before, after = rng.integers(0, 8, (4, 3)), rng.integers(0, 8, (4, 3))

    def loss() -> float:
        h, total = np.zeros((3, 5)), 0.0
        for t in range(4):
            h = model._step(model.weights["x"][:, before[t]] + model.weights["b"], h * (before[t] != 0)[:, None])[0]
            total -= model._output(h, after[t])[0].sum()
        return total / after.size

    _, grads = model._gradients(before, after, np.zeros((3, 5)))
    for name, weight in model.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape)
        old = weight[at]
        weight[at] = old + 1e-5
        up = loss()
        weight[at] = old - 1e-5
        slope = (up - loss()) / 2e-5
        weight[at] = old
        assert math.isclose(slope, grads[name][at], rel_tol=1e-3, abs_tol=1e-6), name


def test_word_probabilities_sum_to_one_and_windows_carry_state():
    model = small_model()
    first = np.array([model.score(np.array([w]), np.array([1]))[0] for w in range(8)])
    assert math.isclose(np.exp(first).sum(), 1, rel_tol=1e-5)
    words, sizes = np.array([3, 1, 7, 5, 0, 0, 2, 6, 2, 0]), np.array([5, 1, 4])
    assert np.allclose(model.score(words, sizes), model.score(words, sizes, window_rows=3), rtol=1e-5)


def test_scores_of_whole_documents(spark):
    own = texts(80)
    clash = ("held_out", "row", "word", "count", "score")
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(own)], clash)
    held_out = F.col("doc_id") % 5 == 1
    got = {r.doc_id: r for r in score_documents(docs, held_out, known_words=12).collect()}
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = [(t or "").encode().translate(lower).split() + [b""] for t in own]
    seen = Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    for i, ws in enumerate(words):
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 1, len(ws), sum(w in seen for w in ws), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-6) and math.isfinite(r.score) and r.score < 0


def test_model_beats_word_frequencies_on_held_out_text(spark):
    # Made-up text in which every word tells the next one.
    cycle = ["one", "two", "three", "four", "five", "six"]
    rows = [(i, " ".join(cycle[(i + j) % 6] for j in range(40)), "s") for i in range(300)]
    scores = score_documents(documents(spark, rows), F.col("doc_id") % 5 == 1, epochs=20).where("held_out")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.7 * base


def test_model_learns_from_all_training_text(spark):
    # Made-up text in which every word tells the next one; the first sample is a single text.
    cycle = ["one", "two", "three", "four", "five", "six"]
    rows = [(i, " ".join(cycle[(i + j) % 6] for j in range(400)), "s") for i in range(3000)]
    scores = score_documents(documents(spark, rows), F.col("doc_id") % 5 == 1, train_rows=1).where("held_out")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base  # word frequencies alone cannot tell the next word


def test_empty_table(spark):
    assert score_documents(documents(spark, []), F.lit(False)).count() == 0
    only = score_documents(documents(spark, [(1, "a b", "s"), (1, "a b", "s")]), F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens) for r in only] == [(0, 0)] * 2


def test_shares_of_a_group_add_up_to_one():
    words = pd.DataFrame({"group": [0, 0, 0, 3, 3], "count": [40, 3, 1, 9, 2]})
    head, rare, ends = words.iloc[[0, 3]], words.iloc[[1, 2, 4]], 1000
    totals = words.groupby("group")["count"].agg(tokens="sum", words="count").reset_index()
    totals.loc[0, ["tokens", "words"]] += [ends, 1]  # the ends are counted in group 0
    mass = group_mass(totals, head, ends)
    for group in (0, 3):
        shares = (rare[rare["group"] == group]["count"] + 0.5) / mass[group]
        assert np.isclose(shares.sum() + 0.5 / mass[group], 1)
