import random

import numpy as np

from viewcast.llm.language_id import SuffixAutomaton, identify

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ra", "ton", "li", "se"], "bb": ["schö", "gen", "ton", "ur"], "cc": ["при", "вет", "но", "мир"]}


def prose(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_phrases_match_a_search_in_the_sample():
    rng = random.Random(2)
    for letters in ("ab", "abcdefgh", "aé日"):
        sample = "".join(rng.choice(letters) for _ in range(200)).encode()
        texts = ["".join(rng.choice(letters + "x") for _ in range(rng.randint(0, 60))).encode() for _ in range(50)]
        expected = []
        for text in texts:
            at = count = 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at : at + size + 1] in sample:
                    size += 1
                at, count = at + size, count + 1
            expected.append(count)
        ends = np.cumsum([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
        got = SuffixAutomaton.build(sample).phrases(data, np.concatenate([[0], ends[:-1]]), ends)
        assert got.tolist() == expected


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, prose(lang, rng.randint(3, 80), rng), lang, "x") for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=600))]
    odd = [(1000, None, "aa", ""), (1001, "", None, ""), (1002, "12 #!", "aa", ""), (None, "ra", None, ""), (1003, "ra li ton " * 100_000, None, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = identify(docs, docs.where("doc_id % 3 <> 1 OR doc_id > 999")).collect()
    assert len(got) == len(rows) + len(odd)
    langs = {r[0]: r[2] for r in rows}
    unseen = [r for r in got if r.doc_id in langs and r.doc_id % 3 == 1]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in unseen]) > 0.97
    assert {r.lang_pred for r in got if r.doc_id in (1000, 1001, 1002)} == {"und"}
    assert {r.lang_pred for r in got if r.doc_id in (None, 1003)} == {"aa"}
    assert all(0 <= r.score <= 1 for r in got)


def test_no_labels_one_language_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ra li", "aa")], "doc_id long, text string, lang string")
    assert identify(docs, docs.where("lang IS NULL")).first().lang_pred == "und"
    one = identify(docs, docs).first()
    assert one.lang_pred == "aa" and 0 < one.score <= 1
    assert identify(docs.limit(0), docs).count() == 0
