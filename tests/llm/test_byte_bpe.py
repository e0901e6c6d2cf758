import random

import pytest

from tests.llm.rows import documents, texts
from viewcast.llm.byte_bpe import TreeEncoder, decode_ids, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_joined_halves_are_the_encoding_of_the_whole(ranks):
    small, rng = TreeEncoder(ranks, leaf_chars=7, leaf_bytes=3), random.Random(1)
    parts = ["a", "the", "'s", "'", "l", "re", " ", "  ", "\n", "1", "23", "é", "!", "$$", "𝔘", "\t", "ing", "　"]
    for i in range(4000):
        text = "".join(rng.choice(parts if i % 3 else "theandioné") for _ in range(rng.randint(0, 120)))
        ids = small.encode(text)
        assert ids == small.bpe.encode_ordinary(text), repr(text)
        assert small.decode(ids) == text.encode()


def test_tables_round_trip(spark, ranks):
    own = texts(40) + ["the" * 50_000, "<|endoftext|>"]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(own)] + [(None, "x", "s")] * 2, ("ids", "bytes"))
    plain = TreeEncoder(ranks).bpe
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(own) + 2
    for r in rows:
        text = "x" if r.doc_id is None else own[r.doc_id] or ""
        assert bytes(r.bytes) == text.encode() and r.ids == plain.encode_ordinary(text)
    assert encode_texts(documents(spark, []), ranks).count() == 0
