"""Token alignment against plain loops over all tokens."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.rows import documents, texts
from viewcast.llm import token_alignment
from viewcast.llm.token_alignment import Incidence, TokenizerPair, align_tokens, read_tokenizers


@pytest.fixture(scope="module")
def files():
    return read_tokenizers()


def test_products_match_dense_matrices():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (rng.random(shape) < 0.3 for shape in ((5, 7), (7, 4)))
        sparse = lambda m: Incidence(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1])
        dense = lambda s: np.array([np.isin(np.arange(s.width), s.columns[i:j]) for i, j in zip(s.starts, s.starts[1:])])
        assert (dense(sparse(a).times(sparse(b))) == (a.astype(int) @ b > 0)).all()
        assert (dense(sparse(a).transposed()) == a.T).all()


def spans(ids, sizes):
    ends = np.cumsum([sizes[i] for i in ids]).tolist()
    return list(zip([0, *ends], ends))


def test_matches_loops_over_all_tokens(spark, files):
    pair = TokenizerPair(*files)
    own = [t for t in texts(40) if t is None or len(t) < 4000]
    own += ["a▁b", "<|endoftext|> <s>", "日本語の文章です。", "\x00 ​", own[-1], own[-1], "ﬁne  two\n\n three "]
    encoded = []
    for t in own:
        a, b = pair.a.encode(" " + (t or ""), add_special_tokens=False).ids, pair.b.encode(t or "")
        spelled = [b"".join(map(v.get, ids)) for v, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
        encoded.append((a, b) if t and spelled == [(" " + t).encode()] * 2 else ([], []))
    assert sum(not a for a, _ in encoded) >= 3
    links, seen = [], Counter()
    for a, b in encoded:
        at_a, at_b = spans(a, pair.a_size), spans(b, pair.b_size)
        found = [(i, j) for i, (s, e) in enumerate(at_a) for j, (t, u) in enumerate(at_b) if s < u and t < e]
        links.append([(a[i], b[j]) for i, j in found])
        seen.update(set(links[-1]))
    highest = defaultdict(int)
    for (i, _), n in seen.items():
        highest[i] = max(highest[i], n)
    expected = {}
    for k, ((a, b), linked) in enumerate(zip(encoded, links)):
        at_a, at_b = spans(a, pair.a_size), spans(b, pair.b_size)
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            p, q = i, j
            while i < len(a) and at_a[i][1] <= end:
                i += 1
            while j < len(b) and at_b[j][1] <= end:
                j += 1
            groups.append((a[p:i], b[q:j]))
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(seen[x] == highest[x[0]] for x in linked)
        crossed = sum(len(x) * len(y) for x, y in groups)
        expected[k] = (len(a), len(b), len(groups), len(linked), crossed, best, sum(seen[x] for x in linked), written)
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(own)], ("pack", "a", "n_a")).repartition(3)
    for pack in (100, 1 << 20):
        got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, files, pack).collect()}
        assert got == expected


def test_words_are_encoded_as_in_the_whole_text(files, monkeypatch):
    pair = TokenizerPair(*files)
    monkeypatch.setattr(token_alignment, "SLICE", 50)
    for text in texts(60) + ["a 1 b  c. D", " x", "x ", "don't 'll go - 3rd"]:
        words = [w for part in pair.words(text or "") for w in part]
        place, *counts, a, b = pair.encode(words)
        parts = [np.split(ids, np.cumsum(n)) for n, ids in zip(counts, (a, b))]
        a, b = ([x for p in place for x in own[p].tolist()] for own in parts)
        assert a == (pair.a.encode(" " + text, add_special_tokens=False).ids if text else [])
        assert b == pair.b.encode(text or "")


def test_missing_ids_and_no_rows(spark, files):
    rows = [(None, "one text", "s"), (None, "one text", "s"), (3, None, "s")]
    got = align_tokens(documents(spark, rows), files).collect()
    assert sorted(r.n_a for r in got) == [0, 2, 2] and {r.count_sum for r in got if r.n_a} == {2 * r.n_links for r in got if r.n_a}
    assert align_tokens(documents(spark, []), files).count() == 0
