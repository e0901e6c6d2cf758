import numpy as np
import pytest

from viewcast.llm.metric_search import hashed_sample, quantize, top_k_inner_product

SCHEMA = "vec_id long, embedding array<float>, id string, vector string, node int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "", "", 1) for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_matches_all_inner_products(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 12))
    vectors = [(i, (centres[i % 6] + spread * rng.standard_normal(12)).astype(np.float32).tolist()) for i in range(500)]
    vectors += [(600 + i, vectors[3][1]) for i in range(90)]  # many copies of one vector: ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (905, [2.0])]
    own = quantize(frame(spark, vectors + odd))
    got: dict = {}
    found = top_k_inner_product(own.where("id % 20 = 0"), own, node_rows=100, page_rows=16, block_rows=8, sample_rows=50)
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    ids = np.array([i for i, _ in vectors] + [904, 905])
    x = np.zeros((len(ids), 12))
    for row, (_, v) in enumerate(vectors + odd[4:]):
        x[row, : len(v)] = np.floor(256 * np.array(v, dtype=np.float64))
    for q in np.flatnonzero(ids % 20 == 0):
        score = x @ x[q]
        best = [j for j in np.lexsort((ids, -score)) if j != q][:5]
        assert got.pop(ids[q]) == [(ids[j], score[j]) for j in best]
    assert not got


def test_row_without_id_changes_no_other_id(spark):
    first = 1 << 60  # not exact as a float
    own = quantize(frame(spark, [(None, [9.0]), *((first + i, [float(i)]) for i in range(1, 5))]))
    found = top_k_inner_product(own, own, k=1).collect()
    assert {r.query_id - first: r.id - first for r in found} == {1: 4, 2: 4, 3: 4, 4: 3}


def test_few_rows_and_empty_table(spark):
    few = quantize(frame(spark, [(0, [1.0]), (20, [2.0])]))
    assert [tuple(r) for r in top_k_inner_product(few, few).orderBy("query_id").collect()] == [(0, 1, 20, 131072), (20, 1, 0, 131072)]
    none = quantize(frame(spark, []))
    assert top_k_inner_product(none, none).count() == 0


def test_repeated_rows_count_once(spark):
    own = quantize(frame(spark, [(i, [float(i)]) for i in (0, 1, 2, 3)] * 2 + [(3, [2.5])]))
    found = top_k_inner_product(own.where("id = 1"), own, k=5).orderBy("rank").collect()
    assert [(r.rank, r.id, r.score) for r in found] == [(1, 3, 196608), (2, 2, 131072), (3, 0, 0)]


def test_sample_takes_few_rows_of_each_partition(spark):
    own = quantize(spark.range(0, 20_000, 1, 40).selectExpr("id AS vec_id", "array(CAST(id AS FLOAT)) AS embedding"))
    sizes = hashed_sample(own, 20_000, 400).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert 300 < sum(sizes) < 500 and max(sizes) < 40
    assert hashed_sample(own.where("id < 30"), 30, 400).count() == 30
