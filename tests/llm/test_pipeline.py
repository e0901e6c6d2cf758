"""The corpus pipeline on made-up documents."""

import corpus_pipeline
from tests.llm.rows import documents, texts
from viewcast.llm.byte_bpe import TreeEncoder, read_ranks


def test_stages_pass_documents_on(spark, tmp_path):
    own = texts(80)
    rows = [(i, t, ["en", "fr"][i % 2], f"s{i % 3}", len(t or "")) for i, t in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 80, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    current, before = docs, {i for i in range(80)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path)).cache()
        assert current.columns == docs.columns, name
        kept = {r.doc_id for r in current.select("doc_id").collect()}
        assert kept <= before, name
        before = kept
    decode = TreeEncoder(read_ranks()).decode
    mixed = sorted((r.doc_id, r.text) for r in current.collect())
    tokens = sorted((r.doc_id, decode(r.ids).decode()) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert tokens == mixed and len(tokens) > 10


def test_missing_and_repeated_ids_in_all_stages(spark, tmp_path):
    own = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcde"]
    rows = [(1, own[0]), (1, own[0]), (2, own[1]), (2, own[2]), (None, own[3]), (None, own[3]), (None, own[4])]
    current = documents(spark, [(*r, "s") for r in rows])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        current = stage(spark, current, str(tmp_path)).cache()
        results.append(current.collect())
    assert len(results[0]) == len(rows)
    for kept in results[1:3]:
        assert sorted(r.text for r in kept) == own and len({r.doc_id for r in kept}) == 5
        assert {1, 2} < {r.doc_id for r in kept}
    assert sum(len(r.text.split()) for r in results[3]) == 300  # one and a half times all words
    assert len(results[4]) == len(results[3])


def test_empty_tables_and_clashing_columns_in_all_stages(spark, tmp_path):
    names = ("good_id", "keep", "copy", "own_id", "cut_id", "mix_id", "mix_size", "Keep_", "first_hash", "rows")
    own = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"] + [None, ""]
    spark.createDataFrame([(0, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows in ([], [(i, t, "s") for i, t in enumerate(own)]):
        current = documents(spark, rows, names)
        columns = current.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, str(tmp_path)).cache()
            assert current.columns == columns, name
            assert all(r[c] == "extra" for r in current.collect() for c in names), name
        assert corpus_pipeline.STAGES[-1][1](spark, current, str(tmp_path)).count() == current.count()
        assert current.isEmpty() == (not rows)
