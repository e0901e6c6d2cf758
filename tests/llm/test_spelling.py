"""Spelling variants against a comparison of every two words."""

import random

import pytest

from viewcast.llm.spelling import variant_forms


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    form, out = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
        out[w] = (n, len(others), form[w], counts.get(form[w]))
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] += (root,)
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "aß𝔘"])
def test_matches_a_comparison_of_every_two_words(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(400)}
    counts = {w: rng.choice([1, 1, 2, 3, 4, 8, 20, 50]) for w in words}
    got = variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == expected(counts)
    assert len(got) == len(counts)


def test_odd_rows(spark):
    # Repeated and missing words, and a column with a name used inside.
    rows = [("river", 3, 1), ("river", 2, 1), ("rivr", 1, 1), (None, 9, 1), ("stone", None, 1), ("", 1, 1), ("x", 5, 1)]
    got = variant_forms(spark.createDataFrame(rows, "word string, n long, rest int")).collect()
    assert {(r.word, r.n, r.n_near, r.form, r.root) for r in got} == {
        ("river", 5, 1, None, "river"), ("rivr", 1, 1, "river", "river"), ("", 1, 1, "x", "x"), ("x", 5, 1, None, "x")
    }
    assert variant_forms(spark.createDataFrame([], "word string, n int")).count() == 0
    with pytest.raises(ValueError):
        variant_forms(spark.createDataFrame([], "word string, n int"), ratio=1)
