import numpy as np
import pytest

from tests.llm.rows import documents, texts
from viewcast.llm.suffix_array import suffix_array
from viewcast.llm.suffix_dedup import remove_repeats, runs


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(0, 50))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    wide = rng.integers(1, 2**40, 300)
    assert suffix_array(wide).tolist() == sorted(range(300), key=lambda i: wide[i:].tolist())


def test_long_texts_are_hashed_in_windows():
    data = np.random.default_rng(3).integers(0, 4, 5000).astype(np.uint8)
    sizes = np.array([10, 0, 3000, 1200, 60, 730])
    begins = lambda found: [(i, t) for a, b, t in zip(found["first"], found["last"], found["text"]) for i in range(a, b + 1)]
    whole, parts = runs(data, sizes, 50), runs(data, sizes, 50, window=128)
    assert begins(whole) == begins(parts)
    anchors = lambda found: np.repeat(found["anchor"], found["last"] - found["first"] + 1).tolist()
    assert anchors(whole) == anchors(parts)


def expected(rows, length):
    """(bytes, removed, spans, kept) of each row, by looking every string up."""
    first: dict[bytes, int] = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for j in range(len(b) - length + 1):
            s = b[j : j + length]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, b in data:
        gone = np.zeros(len(b), dtype=bool)
        for j in range(len(b) - length + 1):
            if first[b[j : j + length]] < i:
                gone[j : j + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((i, len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone])))
    return sorted(out)


@pytest.mark.parametrize("hot_packs", [5000, 0])
def test_matches_a_lookup_of_every_string(spark, hot_packs):
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts(70))]
    rows += [(2, rows[20][1]), (10_001, rows[4][1][:5000]), (10_001, rows[4][1][:5000])]
    docs = documents(spark, [(*r, "s") for r in rows], ("pack", "shard", "anchors", "found")).repartition(6)
    got = remove_repeats(docs, hot_packs=hot_packs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected(rows, 50)


def test_whole_characters_null_ids_and_empty_table(spark):
    rows = [(1, "x" + "é" * 60), (2, "é" * 60 + "y"), (None, "é" * 60)]
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(documents(spark, [(*r, "s") for r in rows]), whole_characters=True).collect()}
    assert got == {1: "x" + "é" * 60, 2: "y", None: ""}
    assert remove_repeats(documents(spark, [])).count() == 0
