import hashlib

from pyspark.sql import functions as F

from tests.llm.rows import documents, texts
from viewcast.llm.order_minhash import edit_sensitivity, fingerprint, likeness


def test_edited_texts_and_likeness(spark):
    own = texts(60)
    docs = documents(spark, [(i * 7, t, "s") for i, t in enumerate(own)], ("third", "next_id", "rank", "p", "head"))
    got = {r.doc_id: r for r in edit_sensitivity(docs).collect()}
    assert len(got) == len(own)
    same = {}
    for i, t in enumerate(own):
        text, after, r = t or "", own[i - 1] or "", got[i * 7]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (r.n_chars, r.edited) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert same.setdefault(text, r.print) == r.print
        if edited == text:
            assert r.near_edited == 1 and r.print == r.edited_print


def test_order_counts_and_repeats_are_numbered(spark):
    words = [f"w{i}" for i in range(400)]
    half = words[200:] + words[:200]
    shuffled = sorted(words, key=lambda w: hashlib.md5(w.encode()).digest())
    rows = [" ".join(words), " ".join(half), " ".join(shuffled), " ".join(words * 3), "a " * 50_000]
    prints = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string").select("i", fingerprint(F.col("t")).alias("f"))
    pairs = prints.crossJoin(prints.select(F.col("i").alias("j"), F.col("f").alias("g")))
    near = {(r.i, r.j): r.n for r in pairs.select("i", "j", likeness(F.col("f"), F.col("g")).alias("n")).collect()}
    assert all(near[i, i] == 1 for i in range(5))
    assert near[0, 2] < 0.1 < near[0, 1] < 0.9  # all k-mers but two are the same, in another order
    assert near[0, 3] < 1  # the same k-mers, but three times


def test_near_copies_of_any_length_are_alike(spark):
    words, letters = [f"w{i}" for i in range(400)], "".join(chr(0x4E00 + i) for i in range(400))
    pairs = [(" ".join(words[:n]), " ".join(words[: n + 1])) for n in (20, 62, 63, 64, 300)]
    pairs += [(letters[:n], letters[: n + 1]) for n in (63, 300)]
    near = spark.createDataFrame(pairs, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))
    assert all(r[0] > 0.6 for r in near.collect())


def test_single_row_repeats_and_empty_table(spark):
    assert edit_sensitivity(documents(spark, [])).count() == 0
    one = edit_sensitivity(documents(spark, [(5, "abcdef", "s"), (None, "x", "s")])).collect()
    assert [(r.doc_id, r.edited) for r in one] == [(5, hashlib.sha256(b"abcdab").hexdigest())]
    assert edit_sensitivity(documents(spark, [(1, "a", "s"), (1, "a", "s"), (2, "b", "s")])).count() >= 3
