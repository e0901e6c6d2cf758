"""Exact top-k search by inner product over metric-tree (M-tree) pages.

Vectors are lifted onto a sphere: one more coordinate makes all norms equal, so the largest
inner product is the smallest Euclidean distance, a metric for which triangle bounds hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.session import cut_lineage, ship_package

#: Distances are rounded floats: a page is skipped only if it is further away than this share.
SLACK = 1 + 1e-9


def quantize(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` (``floor(scale * x)``) of the rows whose vector is usable.

    Null vectors and vectors with a null or non-finite component are left out, as are rows without an id.
    """
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & v.isNotNull() & F.coalesce(finite, F.lit(False)))
        .select("id", F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _lift(x: np.ndarray, norm2: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(norm2 - (x * x).sum(1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(d2, 0))


def build_node(ids: np.ndarray, x: np.ndarray, norm2: float, page_rows: int) -> dict[str, np.ndarray]:
    """A metric node: pages of vectors around routing objects.

    Every page stores its covering radius and the distance of its routing object to the
    node's centre; every vector stores its distance to the page's routing object.
    """
    lifted = _lift(x, norm2)
    step = max(1, page_rows)
    order = np.argsort(ids, kind="stable")
    routes = lifted[order[step // 2 :: step]] if len(ids) > step // 2 else lifted[order[:1]]
    near = _distances(lifted, routes)
    page = near.argmin(1)
    to_route = near[np.arange(len(ids)), page]
    order = np.lexsort((to_route, page))
    starts = np.searchsorted(page[order], np.arange(len(routes) + 1))
    centre = lifted.mean(0)
    radius = np.array([to_route[order[a:b]].max(initial=0) for a, b in zip(starts[:-1], starts[1:])])
    return {
        "ids": ids[order], "x": x[order], "to_route": to_route[order], "starts": starts, "routes": routes,
        "radius": radius, "centre": centre, "to_centre": _distances(routes, centre[None, :])[:, 0],
    }


def search_node(
    node: dict[str, np.ndarray], qids: np.ndarray, q: np.ndarray, least: np.ndarray, norm2: float, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The node's best ``k`` (query, id, score) of each query that score at least ``least``.

    Pages are visited in the order of their lower bounds.  A query skips a page if the stored
    distances show that nothing in it can reach the query's k-th best score so far.
    """
    lifted = np.column_stack([q, np.zeros(len(q))])
    q2 = (q * q).sum(1)
    reach = lambda score: np.sqrt(np.maximum(q2 + norm2 - 2 * score, 0)) * SLACK + 1e-6
    to_centre = _distances(lifted, node["centre"][None, :])[:, 0]
    by_parent = np.abs(to_centre[:, None] - node["to_centre"][None, :]) - node["radius"][None, :]
    wanted = (by_parent <= reach(least)[:, None]).any(0) & (np.diff(node["starts"]) > 0)
    pages = np.flatnonzero(wanted)
    if not len(pages):
        return qids[:0], node["ids"][:0], least[:0]
    to_route = _distances(lifted, node["routes"][pages])
    bound = to_route - node["radius"][pages][None, :]
    best_score = np.full((len(q), k), -np.inf)
    best_id = np.zeros((len(q), k), dtype=np.int64)
    for j in np.argsort(bound.min(0), kind="stable"):
        far = reach(np.maximum(least, best_score[:, -1]))
        live = np.flatnonzero(bound[:, j] <= far)
        if not len(live):
            continue
        a, b = node["starts"][pages[j]], node["starts"][pages[j] + 1]
        # Vectors of a page are sorted by distance to its routing object: one slice can hold hits.
        lo = np.searchsorted(node["to_route"][a:b], (to_route[live, j] - far[live]).min())
        hi = np.searchsorted(node["to_route"][a:b], (to_route[live, j] + far[live]).max(), side="right")
        ids = node["ids"][a + lo : a + hi]
        score = q[live] @ node["x"][a + lo : a + hi].T
        score[qids[live][:, None] == ids[None, :]] = -np.inf
        score = np.concatenate([best_score[live], score], axis=1)
        ids = np.concatenate([best_id[live], np.broadcast_to(ids, (len(live), hi - lo))], axis=1)
        top = np.lexsort((ids, -score), axis=1)[:, :k]
        best_score[live] = np.take_along_axis(score, top, 1)
        best_id[live] = np.take_along_axis(ids, top, 1)
    row, col = np.nonzero(best_score >= np.maximum(least, -1e300)[:, None])
    return qids[row], best_id[row, col], best_score[row, col]


def hashed_sample(vectors: DataFrame, n: int, rows: int) -> DataFrame:
    """About ``rows`` of the ``n`` vectors, by a hash of the id.

    Each row is judged alone: a sorted limit would bring ``rows`` vectors of every partition to the Spark driver.
    """
    return vectors.where(F.pmod(F.xxhash64("id", F.lit(2)), F.lit(-(-n // rows))) == 0)


def top_k_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    node_rows: int = 8192,
    page_rows: int = 128,
    block_rows: int = 512,
    sample_rows: int = 1024,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Both inputs have ``id`` and ``vector`` (whole numbers as doubles, see ``quantize``).  Rows with the same
    id count once, with the largest of their vectors.
    Vectors are cut into nodes of about ``node_rows`` (up to 8 times as many in large tables) by a hash of the id, so copies of one
    vector spread out; each node is paged as an M-tree.  Queries meet the nodes in blocks of
    about ``block_rows``; a sample of about ``sample_rows`` vectors gives each query a first
    bound.  Vectors of different length are compared as if padded with zeros.  Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id, and a query
    has fewer rows only if there are fewer vectors.
    """
    ship_package(vectors.sparkSession)
    once = lambda df: df.groupBy("id").agg(F.max("vector").alias("vector"))
    vectors, queries = cut_lineage(once(vectors)), cut_lineage(once(queries))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, norm2, width = vectors.agg(F.count("id"), F.max(squares), F.max(F.size("vector"))).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = hashed_sample(vectors, n, sample_rows).toPandas()
    sample_ids, sample_x = sample["id"].to_numpy(), _matrix(sample["vector"], width)
    # Every node meets all queries, so from 64 nodes on they first become larger.
    nodes = max(-(-n // (8 * node_rows)), min(-(-n // node_rows), 64))

    def pack_node(pdf: pd.DataFrame) -> pd.DataFrame:
        node = build_node(pdf["id"].to_numpy(), _matrix(pdf["vector"], width), norm2, page_rows)
        return pd.DataFrame({"node": [pdf["node"].iloc[0]], **{c: [v.tobytes()] for c, v in node.items()}})

    def pack_block(pdf: pd.DataFrame) -> pd.DataFrame:
        qids, q = pdf["id"].to_numpy(), _matrix(pdf["vector"], width)
        scores = q @ sample_x.T
        scores[qids[:, None] == sample_ids[None, :]] = -np.inf
        least = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(q), -np.inf)
        return pd.DataFrame({"qids": [qids.tobytes()], "q": [q.tobytes()], "least": [least.tobytes()]})

    fields = ["ids", "x", "to_route", "starts", "routes", "radius", "centre", "to_centre"]
    trees = cut_lineage(
        vectors.withColumn("node", F.pmod(F.xxhash64("id"), F.lit(nodes)))
        .groupBy("node")
        .applyInPandas(pack_node, "node long, " + ", ".join(f"{c} binary" for c in fields))
    )
    blocks = -(-queries.count() // block_rows)
    packed = (
        queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(blocks, 1))))
        .groupBy("block")
        .applyInPandas(pack_block, "qids binary, q binary, least binary")
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ints = {"ids", "starts"}
        for pdf in frames:
            for row in pdf.itertuples():
                node = {c: np.frombuffer(getattr(row, c), np.int64 if c in ints else np.float64) for c in fields}
                node["x"] = node["x"].reshape(-1, width)
                node["routes"] = node["routes"].reshape(-1, width + 1)
                q, least = np.frombuffer(row.q).reshape(-1, width), np.frombuffer(row.least)
                qid, vid, score = search_node(node, np.frombuffer(row.qids, np.int64), q, least, norm2, k)
                yield pd.DataFrame({"query_id": qid, "id": vid, "score": score.astype(np.int64)})

    pairs = packed.withColumn("node", F.explode(F.sequence(F.lit(0), F.lit(nodes - 1)).cast("array<long>"))).join(
        trees, "node"
    )
    hits = pairs.mapInPandas(search, "query_id long, id long, score long")
    # Each query has at most k hits from every node.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
