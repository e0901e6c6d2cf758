"""Scores of whole documents under a recurrent language model, next to a word-frequency baseline."""

from __future__ import annotations

import copy
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.llm.recurrent_lm import GatedLM
from viewcast.session import cut_lineage, ship_package

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
#: Multiplier of the rolling word hash, its inverse modulo 2**64, and a random value for each byte.
STEP = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
END = 0
GROUPS = 32
CLASSES, CLASS_WORDS = 32, 32
CHUNK = 2 << 20
#: Words that a task trains on at a time, and those of each of the lanes that advance together.
STREAM, LANE_WORDS = 400_000, 1600
#: So many weights travel in a row when those of all tasks are added up.
WEIGHTS = 1024


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and group of every word of the texts, and the number of words of each text.

    Words are split at ASCII white space, A-Z lower-cased.  The 64-bit hash stands for the word;
    the group (from its last byte, and whether it has non-ASCII bytes) is what the model sees of a
    rare word.
    """
    data = np.frombuffer(b" " + b" ".join(texts).translate(LOWER) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data]))
    start, end = edges[::2] + 1, edges[1::2] + 1
    room = max(2 * CHUNK, 1 << len(data).bit_length())
    up, down = _powers(room, STEP), _powers(room, pow(STEP, -1, 2**64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * up[: len(data)], dtype=np.uint64)])
    h = (sums[end] - sums[start]) * down[start]
    h ^= h >> np.uint64(32)
    h = (h * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)
    h[h == END] = 1
    high = np.concatenate([[0], np.cumsum(data > 127)])
    group = (data[end - 1] & 15) + 16 * (high[end] > high[start])
    offsets = np.cumsum([1] + [len(t) + 1 for t in texts])
    return h, group, np.diff(np.searchsorted(start, offsets))


def _with_ends(values: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """``values`` of all texts with ``end`` after each text."""
    return np.insert(values, np.cumsum(sizes), end)


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    """Neighbouring texts with about ``CHUNK`` bytes together; a longer text stands alone."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK:
            yield slice(first, i)
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield slice(first, len(texts))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``group`` and ``count`` over all rows of ``texts`` (one binary column), ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            found = [word_hashes(own[part])[:2] for part in _chunks(own)]
            if found:
                words, groups = (np.concatenate(x) for x in zip(*found))
                word, first, count = np.unique(words, return_index=True, return_counts=True)
                columns = np.append(word, END), np.append(groups[first], 0), np.append(count, len(own))
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], ["word", "group", "count"])

    counted = texts.mapInArrow(run, "word long, group long, count long")
    return counted.groupBy("word").agg(F.first("group").alias("group"), F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest frequency level that leaves at most ``most`` of them."""
    level = lambda c: F.floor(F.log2(c) * 16)
    levels = counts.groupBy(level(F.col("count")).alias("level")).count().toPandas().sort_values("level", ascending=False)
    kept = levels["level"][levels["count"].cumsum() <= most]
    return counts.where(level(F.col("count")) >= F.lit(int(kept.min()) if len(kept) else 1 << 30))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each ``at``, with the sums of ``total`` (arrays of equal length) and ``words``."""
    sums: dict[int, tuple[np.ndarray, int]] = {}
    for batch in batches:
        for at, total, words in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            before = sums.get(at, (0.0, 0))
            sums[at] = before[0] + total.values.to_numpy(), before[1] + words
    if sums:
        totals, words = zip(*sums.values())
        yield pa.record_batch([pa.array(sums), pa.array(totals), pa.array(words)], ["at", "total", "words"])


def train_on_all(model: GatedLM, training: DataFrame, numbered: Callable[[list[bytes]], np.ndarray], rounds: int) -> None:
    """Train ``model`` further on every row of ``training`` (``doc_id``, ``text``).

    Each row has its turn in one of the rounds.  All tasks start a round from the same weights and train
    on their own rows; the mean of their weights, by number of words, starts the next round.
    """
    names, context = sorted(model.weights), training.sparkSession.sparkContext
    for turn in range(rounds):
        start = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, ready, words = copy.deepcopy(start.value), np.zeros(0, np.int64), 0
            for batch in batches:
                texts = batch.column(0).to_pylist()
                for part in _chunks(texts):
                    new = numbered(texts[part])
                    ready, words = np.concatenate([ready, new]), words + len(new)
                    while len(ready) >= 2 * STREAM:
                        own.fit(ready[:STREAM], 1, lanes=STREAM // LANE_WORDS, rate=0.003)
                        ready = ready[STREAM:]
            if words:
                own.fit(ready, 1, lanes=max(len(ready) // LANE_WORDS, 1), rate=0.003)
                flat = np.concatenate([own.weights[k].ravel() for k in names]).astype(np.float64)
                at = np.arange(0, len(flat), WEIGHTS)
                totals = pa.ListArray.from_arrays(pa.array(np.append(at, len(flat)), pa.int32()), pa.array(flat * words))
                yield pa.record_batch([pa.array(at), totals, pa.array(np.full(len(at), words))], ["at", "total", "words"])

        due = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        kind = "at long, total array<double>, words long"
        trained = due.mapInArrow(learn, kind).repartition("at").mapInArrow(_add_up, kind).collect()  # the model's weights
        if trained:
            mean = np.concatenate([np.divide(r["total"], r["words"]) for r in sorted(trained)])
            ends = np.cumsum([model.weights[k].size for k in names])
            for k, part in zip(names, np.split(mean.astype(np.float32), ends[:-1])):
                model.weights[k] = part.reshape(model.weights[k].shape)


def group_mass(totals: pd.DataFrame, head: pd.DataFrame, ends: int) -> np.ndarray:
    """What the shares of a group's rare words are taken of: their counts, each and the unseen ones with 0.5 more.

    ``totals`` (``group``, ``tokens``, ``words``) covers all tokens; the words in ``head`` (``group``, ``count``) and
    the end, counted ``ends`` times in group 0, have outputs of their own and are taken out.
    """
    mass = np.full(GROUPS, 0.5)
    mass[totals["group"]] += totals["tokens"] + 0.5 * totals["words"]
    np.subtract.at(mass, head["group"].to_numpy(int), head["count"].to_numpy() + 0.5)
    mass[0] -= ends + 0.5 if ends else 0
    return mass


def score_documents(
    docs: DataFrame,
    held_out: Column,
    hidden: int = 24,
    train_rows: int = 3000,
    train_words: int = 800_000,
    epochs: int = 2,
    known_words: int = 1 << 18,
    rounds: int = 4,
) -> DataFrame:
    """Log10 probability of every whole text under the model and under word frequencies.

    Reads ``doc_id`` and ``text``; ``held_out`` says which rows to learn nothing from.  Word counts
    come from all other rows.  The network starts on a bounded sample of them (``train_rows`` texts,
    ``train_words`` words) and then learns from all of them in ``rounds``, see ``train_on_all``.  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training rows), ``train_tokens``, ``base_score`` and ``score``.

    The 1,024 most frequent words have outputs of their own.  A rarer word's probability is that
    of its group under the model times its share of the group's count.  The counts of the
    ``known_words`` most frequent words travel with the tasks, those of all others are joined.
    Null texts are empty: their only token is the end.  Repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    training = texts.where(~F.col("held_out"))
    counts = cut_lineage(word_counts(training.select("text")))
    totals = counts.groupBy("group").agg(
        F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")
    ).toPandas()  # at most one row for each group
    tokens, words = int(totals["tokens"].sum()), int(totals["words"].sum())
    known = frequent_words(counts, known_words).toPandas().sort_values(["count", "word"], ascending=[False, True])
    # The end always has an output of its own, number 0.
    known = known[known["word"] != END]
    head = np.concatenate([[END], known["word"].to_numpy(np.int64)[: CLASSES * CLASS_WORDS - 1]])
    ends = int(counts.where(F.col("word") == END).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    mass = group_mass(totals, known[: len(head) - 1], ends)
    table = known.sort_values("word")
    hashes, numbers = table["word"].to_numpy(np.int64), table["count"].to_numpy(np.int64)
    place = np.full(len(table), -1)
    by_hash = np.argsort(head[1:])
    place[np.searchsorted(hashes, head[1:][by_hash])] = by_hash + 1

    def number(h: np.ndarray, group: np.ndarray, hashes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
        at = np.minimum(np.searchsorted(hashes, h), max(len(hashes) - 1, 0))
        found = hashes[at] == h if len(hashes) else np.zeros(len(h), bool)
        own = place[at] if len(hashes) else np.full(len(h), -1)
        return np.where(found & (own > 0), own, CLASSES * CLASS_WORDS + group), at, found

    sample = _sample(training, train_rows)
    model = GatedLM(hidden, CLASSES, CLASS_WORDS, GROUPS)
    stream, words_left = [np.zeros(0, np.int64)], train_words
    for part in _chunks(sample):
        h, group, sizes = word_hashes(sample[part])
        stream.append(_with_ends(number(h, group, hashes, place)[0], sizes, END)[: max(words_left, 0)])
        words_left -= len(stream[-1])
    stream = np.concatenate(stream)
    model.fit(stream, epochs)
    tables = spark.sparkContext.broadcast((hashes, numbers, place))

    def numbered_texts(own: list[bytes]) -> np.ndarray:
        h, group, sizes = word_hashes(own)
        hashes, _, place = tables.value
        return _with_ends(number(h, group, hashes, place)[0], sizes, END)

    if tokens > len(stream):
        train_on_all(model, training, numbered_texts, rounds)
    shared = spark.sparkContext.broadcast((model, np.log10(np.maximum(mass, 0.5))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, log_mass), (hashes, numbers, place) = shared.value, tables.value
        log_count = np.log10(numbers + 0.5)
        for batch in batches:
            everything = batch.column(2).to_pylist()
            found_parts, streams, lengths = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for part in _chunks(everything):
                own = everything[part]
                h, group, sizes = word_hashes(own)
                numbered, at, found = number(h, group, hashes, place)
                streams.append(_with_ends(numbered, sizes, END).astype(np.int32))
                lengths.append(sizes + 1)
                text = np.repeat(np.arange(len(own)), sizes)
                logs = np.where(found, log_count[at] if len(hashes) else 0.0, 0.0)
                grouped = numbered >= CLASSES * CLASS_WORDS
                shares = np.bincount(text, np.where(grouped, logs - log_mass[group], 0), len(own))
                rare = np.flatnonzero(~found)
                bounds = np.searchsorted(text[rare], np.arange(len(own) + 1)).astype(np.int32)
                columns = [
                    *(c.slice(part.start, len(own)) for c in batch.columns[:2]),
                    pa.array(sizes + 1),
                    pa.array(np.bincount(text, found, len(own)).astype(np.int64)),
                    pa.array(np.bincount(text, logs, len(own))),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(h[rare])),
                ]
                found_parts.append((part, shares, columns))
            # The texts of a batch go through the network together: the more advance at once, the less a step costs.
            scores = model.score(np.concatenate(streams), np.concatenate(lengths)) / np.log(10)
            for part, shares, columns in found_parts:
                columns.insert(5, pa.array(scores[part] + shares))
                yield pa.record_batch(columns, ["doc_id", "held_out", "n_tokens", "known", "logs", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = cut_lineage(
        texts.mapInArrow(
            run,
            f"doc_id {kind}, held_out boolean, n_tokens long, known long, logs double, score double, rare array<long>",
        )
    ).withColumn("row", F.monotonically_increasing_id())
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "count"), "word", "left")
        .groupBy("row")
        .agg(F.count("count").alias("rare_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_logs"))
    )
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (
            F.col("logs") + rare_logs + F.lit(float(np.log10(ends + 0.5)))
            - F.col("n_tokens") * F.lit(float(np.log10(tokens + 0.5 * (words + 1))))
        ).alias("base_score"),
        (F.col("score") + rare_logs).alias("score"),
    )


def _sample(training: DataFrame, rows: int) -> list[bytes]:
    """At most ``rows`` texts, chosen by a hash of their ids."""
    ids = training.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    picked = training.join(F.broadcast(ids), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return [bytes(r[0]) for r in picked.select("text").collect()]
