import random

import numpy as np

from viewcast.llm.kneser_ney import KneserNey, _grams, judge_quality, trusted_sample

SCHEMA = "doc_id long, text string, lang string, keep string"


def test_probabilities_sum_to_one():
    gram, count = np.unique(_grams(b"abracadabra, abracadabra and a bar", 3), return_counts=True)
    model = KneserNey.fit(gram, count, 3)
    for before in (b"ab", b"ra", b"zz", b"bz"):
        codes = np.array([(before[0] << 16) | (before[1] << 8) | last for last in range(256)])
        assert abs((2.0 ** model._backed_off(codes, 3)).sum() - 1) < 1e-6


def test_texts_scored_together_or_alone():
    gram, count = np.unique(_grams(b"the cat sat on the mat " * 5, 4), return_counts=True)
    model, texts = KneserNey.fit(gram, count, 4), [b"the mat", b"", b"qqq", b"the cat sat"]
    assert np.allclose(model.bits(texts), [model.bits([t])[0] for t in texts])


def test_held_out_junk_goes_and_clean_text_stays(spark):
    # Made-up prose in two languages, and junk made of symbols.
    rng = random.Random(5)
    words = {"en": ["the", "river", "runs", "past", "old", "stones"], "fr": ["la", "rivière", "coule", "près", "des", "pierres"]}
    rows, good = [], []
    for i in range(600):
        lang = ["en", "fr"][i % 2]
        text = " ".join(rng.choice(words[lang]) for _ in range(rng.randint(3, 60)))
        if i % 10 == 9:
            text = "".join(rng.choice("#$%&@!|{}") for _ in range(len(text)))
        rows.append((i, text, lang, "clash"))
        good.append((i, int(i % 10 != 9), 0))
    rows += [(1000, None, None, ""), (1001, "", "xx", ""), (1002, "the river " * 50_000, None, ""), (1002, "the river", "en", "")]
    labels = spark.createDataFrame([g for g in good if g[0] < 400], "doc_id long, quality int, toxic int")
    got = judge_quality(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert len(got) == len(rows)
    unseen = [r for r in got if 400 <= r.doc_id < 600]
    assert all(r.keep != (r.doc_id % 10 == 9) for r in unseen if r.doc_id % 10 == 9)
    assert np.mean([r.keep for r in unseen if r.doc_id % 10 != 9]) > 0.97
    assert all(r.keep and r.bits_per_byte is None for r in got if r.doc_id in (1000, 1001))


def test_thresholds_come_from_all_trusted_texts(spark):
    # Made-up prose; one language has three trusted texts, and the model learns from few rows.
    rng = random.Random(6)
    words, langs = ["the", "river", "runs", "past", "old", "stones"], ["en"] * 1500 + ["sco"] * 300
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(3, 60))), x, "") for i, x in enumerate(langs)]
    good = [(i, 1, 0) for i in [*range(1200), 1500, 1501, 1502]]
    labels = spark.createDataFrame(good, "doc_id long, quality int, toxic int")
    got = judge_quality(spark.createDataFrame(rows, SCHEMA), labels, train_rows=40).collect()
    for lang in ("en", "sco"):
        assert np.mean([r.keep for r in got if r.lang == lang]) > 0.98, lang


def test_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert judge_quality(spark.createDataFrame([(1, "a", "en", "")], SCHEMA), labels).collect()[0].keep is True
    some = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert judge_quality(spark.createDataFrame([], SCHEMA), some).count() == 0
    assert judge_quality(spark.createDataFrame([(1, "one text", "en", "")], SCHEMA), some).count() == 1


def test_one_very_long_text_leaves_room_for_others(spark):
    rows = [(i, "some ordinary text about rivers " * (10_000 if i == 7 else 1), "en", "") for i in range(300)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    sample = trusted_sample(spark.createDataFrame(rows, SCHEMA), labels, 300, 1 << 14).collect()
    assert len(sample) > 250 and sum(len(r.text) for r in sample) <= 1 << 14
