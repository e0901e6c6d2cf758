"""Quality classifier: perplexity under a modified Kneser-Ney n-gram model of trusted text.

The n-grams are runs of UTF-8 bytes, so one small model serves every language, and a text is
judged by its own language's distribution of perplexities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.llm.memory import giving_back
from viewcast.session import cut_lineage, ship_package

#: Bytes of an n-gram are packed into a long: the newest in the low byte, the order fixed.
MAX_ORDER = 5


def _grams(text: bytes, order: int) -> np.ndarray:
    """Code of the ``order`` bytes that end at each position; a text is led in by zero bytes."""
    b = np.frombuffer(b"\0" * (order - 1) + text, dtype=np.uint8).astype(np.int64)
    n = len(text)
    out = b[:n].copy()
    for i in range(1, order):
        out = (out << 8) | b[i : i + n]
    return out


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``count`` over all rows of ``texts`` (one column), summed per batch before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_grams(t.as_py(), order) for t in batch.column(0)]
            gram, count = np.unique(np.concatenate(codes), return_counts=True) if codes else ([], [])
            yield pa.record_batch([pa.array(gram, pa.int64()), pa.array(count, pa.int64())], ["gram", "count"])

    return texts.mapInArrow(giving_back(run), "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


@dataclass
class KneserNey:
    """Interpolated modified Kneser-Ney probabilities, by order.

    ``grams[o]`` and ``log_p[o]``: the seen n-grams of order o + 1 and their log2 probability.
    ``contexts[o]`` and ``log_gamma[o]``: the seen contexts of that order and the log2 weight they
    leave to the next lower order.
    """

    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_gamma: list[np.ndarray]

    @classmethod
    def fit(cls, gram: np.ndarray, count: np.ndarray, order: int) -> KneserNey:
        """Estimate from the counts of the highest order.

        A lower order counts the different bytes seen before an n-gram, not its occurrences.
        """
        levels = [(gram, count)]
        for o in range(order - 1, 0, -1):
            levels.append(np.unique(levels[-1][0] & ((1 << (8 * o)) - 1), return_counts=True))
        out = cls([], [], [], [])
        for gram, count in reversed(levels):
            by = np.argsort(gram)
            gram, count = gram[by], count[by]
            context, start = np.unique(gram >> 8, return_index=True)
            total = np.add.reduceat(count, start)
            n1, n2, n3, n4 = (max((count == k).sum(), 1) for k in range(1, 5))
            y = n1 / (n1 + 2 * n2)
            discount = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])
            off = discount[np.minimum(count, 3)]
            gamma = np.add.reduceat(off, start) / total
            row = np.searchsorted(context, gram >> 8)
            lower = 2.0 ** out._backed_off(gram, len(out.grams)) if out.grams else np.full(len(gram), 1 / 256)
            out.grams.append(gram)
            out.log_p.append(np.log2((count - off) / total[row] + gamma[row] * lower))
            out.contexts.append(context)
            out.log_gamma.append(np.log2(gamma))
        return out

    def _backed_off(self, gram: np.ndarray, order: int) -> np.ndarray:
        """log2 probability of the last byte of each n-gram given its ``order - 1`` bytes before."""
        result, rest = np.zeros(len(gram)), np.arange(len(gram))
        for o in range(order - 1, -1, -1):
            code = gram[rest] & ((1 << (8 * (o + 1))) - 1)
            at = np.minimum(np.searchsorted(self.grams[o], code), len(self.grams[o]) - 1)
            seen = self.grams[o][at] == code
            result[rest[seen]] += self.log_p[o][at[seen]]
            rest, code = rest[~seen], code[~seen] >> 8
            at = np.minimum(np.searchsorted(self.contexts[o], code), len(self.contexts[o]) - 1)
            result[rest] += np.where(self.contexts[o][at] == code, self.log_gamma[o][at], 0)
        result[rest] -= 8  # a byte that was never seen: one of 256
        return result

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Information content of each text in bits: the n-grams of all texts are joined to the
        counts in sorted order, each distinct one once."""
        order = len(self.grams)
        sizes = np.array([len(t) for t in texts])
        codes = np.concatenate([_grams(t, order) for t in texts]) if sizes.sum() else np.zeros(0, np.int64)
        row = np.repeat(np.arange(len(texts)), sizes)
        room = max(len(texts) - 1, 1).bit_length()
        keyed = np.sort((codes << room) | row)
        codes, row = keyed >> room, keyed & ((1 << room) - 1)
        new = np.flatnonzero(np.diff(codes, prepend=-1))
        value = self._backed_off(codes[new], order)
        return -np.bincount(row, np.repeat(value, np.diff(new, append=len(codes))), len(texts))


def _groups(texts: list[bytes], most: int = 1 << 20) -> Iterator[list[bytes]]:
    """Neighbouring texts with up to ``most`` bytes together; a longer text stands alone."""
    group, size = [], 0
    for t in texts:
        if group and size + len(t) > most:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group


def trusted_ids(labels: DataFrame) -> DataFrame:
    """``good_id``: the ids labelled good and clean."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where(good).select(F.col("doc_id").alias("good_id")).distinct()


def trusted_sample(docs: DataFrame, labels: DataFrame, train_rows: int, train_bytes: int) -> DataFrame:
    """Up to ``train_rows`` texts labelled good and clean, and up to ``train_bytes`` of them.

    A text gives at most a 64th of the bytes, so that a very long one leaves room for others.
    """
    ids = trusted_ids(labels).orderBy(F.xxhash64("good_id"), "good_id").limit(train_rows)
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    texts = docs.where(F.length("text") > 0).select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
    picked = texts.join(F.broadcast(ids), F.col("doc_id") == F.col("good_id")).drop("good_id")
    return (
        picked.withColumn("text", F.substring("text", 1, train_bytes // 64))
        .withColumn("sum", F.sum(F.length("text")).over(order))
        .where(F.col("sum") <= train_bytes)
        .drop("sum")
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    order: int = MAX_ORDER,
    train_rows: int = 3000,
    train_bytes: int = 16 << 20,
    quantile: float = 0.999,
    slack: float = 1.05,
) -> DataFrame:
    """``docs`` with ``bits_per_byte`` (log2 of the perplexity) and ``keep``.

    The model is trained on half of a bounded sample of texts that ``labels`` (``doc_id``,
    ``quality``, ``toxic``) call good and clean: at most ``train_rows`` rows and ``train_bytes``
    bytes, which also bounds the model that every task holds.  All other good and clean texts set the
    thresholds, see ``_limits``.

    Null and empty texts have no perplexity and are kept, as are all rows if there is no trusted
    text to train on or none besides.  All columns stay; clashing names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = cut_lineage(trusted_sample(docs, labels, train_rows, train_bytes))
    learned = sample.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0)
    counts = count_grams(learned.select("text"), order).toPandas()
    if counts.empty:
        return _all_kept(docs)
    model = spark.sparkContext.broadcast(KneserNey.fit(counts["gram"].to_numpy(), counts["count"].to_numpy(), order))
    # Only ids and numbers are joined with the labels: the texts are never shuffled.
    held = (
        _rates(docs, model)
        .join(trusted_ids(labels), F.col("doc_id") == F.col("good_id"), "left_semi")
        .join(F.broadcast(learned.select("doc_id").distinct()), "doc_id", "left_anti")  # at most train_rows
    )
    limits = _limits(cut_lineage(held), quantile, slack)
    return _scored(docs, model, limits) if limits else _all_kept(docs)


def _all_kept(docs: DataFrame) -> DataFrame:
    return docs.withColumn("bits_per_byte", F.lit(None).cast("double")).withColumn("keep", F.lit(True))


def _rates(docs: DataFrame, model) -> DataFrame:
    """``doc_id``, ``lang``, ``rate`` (bits per byte) and ``size`` of every text that is not empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            texts = batch.column(2).to_pylist()
            size = np.array([len(t) for t in texts])
            rate = np.concatenate([model.value.bits(g) for g in _groups(texts)]) / size
            yield pa.record_batch([*batch.columns[:2], pa.array(rate), pa.array(size)], ["doc_id", "lang", "rate", "size"])

    texts = docs.where(F.length("text") > 0).select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(giving_back(run), f"doc_id {kind}, lang string, rate double, size long")


def _limits(held: DataFrame, quantile: float, slack: float) -> dict[str | None, tuple[float, float]]:
    """Median and largest excess of each language, and under None those for all others.

    The largest excess is ``slack`` times the ``quantile`` of the excesses over the median.  As short texts
    scatter more, an excess is multiplied by the root of the text's length.

    A language with too few texts to have any above its quantile takes the quantile of all
    texts' excesses over the median of their own language, and the median of all texts, unless its
    own values are higher.  Quantiles are exact up to a rank error of one in 100,000.
    """
    at = lambda value, share: F.percentile_approx(value, share, 100_000)
    excess = lambda middle: (F.col("rate") - middle) * F.sqrt(F.least("size", F.lit(1000)))
    middle = held.agg(at("rate", 0.5)).first()[0]
    if middle is None:
        return {}
    medians = held.groupBy("lang").agg(at("rate", 0.5).alias("middle"), F.count(F.lit(1)).alias("texts"))
    medians = cut_lineage(medians.where(F.col("lang").isNotNull()))  # one row for each language
    own = held.join(F.broadcast(medians), "lang", "left").withColumn("own", excess(F.coalesce("middle", F.lit(middle))))
    every, within = own.agg(at(excess(F.lit(middle)), quantile), at("own", quantile)).first()
    limits = {None: (middle, every * slack)}
    for r in own.groupBy("lang", "middle", "texts").agg(at("own", quantile).alias("most")).collect():
        if r.lang is not None:
            enough = r.texts * (1 - quantile) >= 1
            few = max(r.middle, middle), max(r.most, within) * slack
            limits[r.lang] = (r.middle, r.most * slack) if enough else few
    return limits


def _scored(docs: DataFrame, model, limits: dict) -> DataFrame:
    names = [c for c in docs.columns if c not in ("bits_per_byte", "keep")]
    schema = docs.select(names).schema.add("bits_per_byte", "double").add("keep", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            size = np.array([len(t) for t in texts])
            bits = np.concatenate([model.value.bits(g) for g in _groups(texts)])
            rate = bits / np.maximum(size, 1)
            limit = np.array([limits.get(x, limits[None]) for x in batch.column("lang").to_pylist()])
            keep = (size == 0) | ((rate - limit[:, 0]) * np.sqrt(np.minimum(size, 1000)) <= limit[:, 1])
            found = pa.array(rate, mask=size == 0)
            yield pa.record_batch([*batch.columns, found, pa.array(keep)], [*names, "bits_per_byte", "keep"])

    return docs.select(names).mapInArrow(giving_back(run), schema)
