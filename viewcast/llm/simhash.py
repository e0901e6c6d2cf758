"""SimHash near-duplicates: fingerprints of word shingles, linked by vantage-point trees."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.components import smallest_reachable
from viewcast.session import cut_lineage, ship_package

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text.

    Words are split at ASCII white space, A-Z lower-cased.  A bit is 1 if it is set in more
    than half of the XXH64 values (seed 42) of all word shingles, repeats included.  A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()[shingle_words - 1 :] or ends.tolist()[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text; null is empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint long"
    )


def _vantage(points: np.ndarray) -> tuple[np.uint64, int]:
    """The point with the widest spread of distances, out of a few, and its median distance."""
    some = points[:: max(1, len(points) // 512)]
    tried = some[:: max(1, len(some) // 16)]
    far = np.bitwise_count(tried[:, None] ^ some[None, :])
    best = far.std(axis=1).argmax()
    return tried[best], int(np.median(far[best]))


def shard_tree(sample: np.ndarray, levels: int) -> list[tuple[np.uint64, int]]:
    """The top of the vantage-point tree, level by level; node i has children 2i+1 (near) and 2i+2."""
    tree, parts = [], [sample]
    for _ in range(levels):
        below = []
        for points in parts:
            point, radius = _vantage(points if len(points) else sample[:1])
            near = np.bitwise_count(points ^ point) <= radius
            tree.append((point, radius))
            below += [points[near], points[~near]]
        parts = below
    return tree


def _routes(prints: np.ndarray, tree: list[tuple[np.uint64, int]], levels: int, bits: int) -> Iterator[tuple]:
    """(shard, indices, at home) of the shards in which each fingerprint can have a neighbour."""
    todo = [(0, np.arange(len(prints)), np.ones(len(prints), dtype=bool))]
    for _ in range(levels):
        below = []
        for node, rows, home in todo:
            point, radius = tree[node]
            far = np.bitwise_count(prints[rows] ^ point).astype(np.int64)
            near, out = far <= radius + bits, far > radius - bits
            below.append((2 * node + 1, rows[near], home[near] & (far[near] <= radius)))
            below.append((2 * node + 2, rows[out], home[out] & (far[out] > radius)))
        todo = below
    return ((node, rows, home) for node, rows, home in todo if len(rows))


class _Forest:
    """Union-find over array positions; every root is the smallest position of its group."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, at: np.ndarray) -> np.ndarray:
        r = self.parent[at]
        while (self.parent[r] != r).any():
            r = self.parent[r]
        self.parent[at] = r
        return r

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.roots(a), self.roots(b)
            apart = ra != rb
            a, b = np.minimum(ra, rb)[apart], np.maximum(ra, rb)[apart]
            np.minimum.at(self.parent, b, a)


def link_within(prints: np.ndarray, home: np.ndarray, bits: int, leaf: int = 256) -> np.ndarray:
    """Group all fingerprints that differ from a ``home`` one in at most ``bits`` bits.

    Walks a vantage-point tree over the home fingerprints with all others as queries; a branch
    is skipped by the triangle inequality.  Returns each position's group, its smallest member.
    """
    forest = _Forest(len(prints))
    todo = [(np.flatnonzero(home), np.arange(len(prints)))]
    while todo:
        points, queries = todo.pop()
        if not len(points) or not len(queries):
            continue
        if len(points) > leaf:
            point, radius = _vantage(prints[points])
            near = np.bitwise_count(prints[points] ^ point) <= radius
            if near.any() and not near.all():
                far = np.bitwise_count(prints[queries] ^ point).astype(np.int64)
                todo.append((points[near], queries[far <= radius + bits]))
                todo.append((points[~near], queries[far > radius - bits]))
                continue
        for p in range(0, len(points), 1024):
            for q in range(0, len(queries), 1024):
                some, asked = points[p : p + 1024], queries[q : q + 1024]
                row, col = np.nonzero(np.bitwise_count(prints[asked][:, None] ^ prints[some][None, :]) <= bits)
                forest.link(asked[row], some[col])
    return forest.roots(np.arange(len(prints)))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, bits: int = 3, shard_rows: int = 50_000, sample_rows: int = 20_000
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that
    can be reached.  Reads ``doc_id`` and ``text`` of ``docs``; null and empty texts have
    fingerprint 0 and are linked like any other.

    Equal fingerprints are one entry with its smallest id, so copies are never compared.  The
    top of the tree is built on at most ``sample_rows`` fingerprints; every fingerprint goes to
    its own shard and to those whose boundary is within ``bits``.  A shard returns a spanning
    forest of its links instead of all pairs.
    """
    spark = docs.sparkSession
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    count = distinct.count()
    levels = max(0, int(np.ceil(np.log2(max(count, 1) / shard_rows))))
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(sample_rows).select("fingerprint").toPandas()
    tree = shard_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), levels)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for shard, rows, home in _routes(own.view(np.uint64), tree, levels, bits):
                yield pa.record_batch([pa.array(np.full(len(rows), shard)), pa.array(own[rows]), pa.array(home)], ["shard", "fingerprint", "home"])

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        own = pdf["fingerprint"].to_numpy(np.int64)
        root = link_within(own.view(np.uint64), pdf["home"].to_numpy(bool), bits)
        linked = root != np.arange(len(own))
        return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    routed = distinct.select("fingerprint").mapInArrow(route, "shard long, fingerprint long, home boolean")
    links = routed.groupBy("shard").applyInPandas(link, "a long, b long")
    roots = smallest_reachable(links)
    groups = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = cut_lineage(groups.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
