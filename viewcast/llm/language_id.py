"""Language identification by cross-parsing entropy.

A text is cut into phrases, each the longest stretch that also occurs in sample text of a language.
The language whose sample explains the text with the fewest phrases wins.  Suffix automata of the
samples give the longest matches in one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcast.llm.memory import giving_back
from viewcast.session import ship_package

UNKNOWN = "und"
SPACE = 0x20


def letters_only(text: Column) -> Column:
    """The text in lower case with one space for everything that is not a letter; empty without letters."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))


@dataclass
class SuffixAutomaton:
    """All substrings of a text: following its bytes from state 0 works for these and no others.

    The bytes that lead on from a state are bits in ``masks``, 64 to a word; ``before`` counts the edges of
    all earlier words, so an edge's place in ``to`` is ``before`` plus the bits below its own.
    """

    masks: np.ndarray
    before: np.ndarray
    to: np.ndarray
    size: int

    @classmethod
    def build(cls, text: bytes) -> SuffixAutomaton:
        edges: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for byte in text:
            new = len(edges)
            edges.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and byte not in edges[at]:
                edges[at][byte] = new
                at = link[at]
            if at >= 0:
                target = edges[at][byte]
                if length[target] == length[at] + 1:
                    link[new] = target
                else:  # the state stands for longer strings too: split it
                    copy = len(edges)
                    edges.append(dict(edges[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    link[target] = link[new] = copy
                    while at >= 0 and edges[at].get(byte) == target:
                        edges[at][byte] = copy
                        at = link[at]
            last = new
        state = np.repeat(np.arange(len(edges)), [len(e) for e in edges])
        byte = np.fromiter((b for e in edges for b in e), np.int64, len(state))
        to = np.fromiter((t for e in edges for t in e.values()), np.int32, len(state))
        order = np.lexsort((byte, state))
        word = state[order] * 4 + (byte[order] >> 6)
        masks = np.zeros(len(edges) * 4, dtype=np.uint64)
        np.bitwise_or.at(masks, word, np.uint64(1) << (byte[order] & 63).astype(np.uint64))
        before = np.cumsum(np.bincount(word, minlength=len(masks))) - np.bincount(word, minlength=len(masks))
        return cls(masks, before.astype(np.int32), to[order], len(text))

    def step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The states that ``byte`` leads to, -1 where the longer string does not occur."""
        word = state * 4 + (byte >> 6)
        mask, bit = self.masks[word], np.uint64(1) << (byte & 63).astype(np.uint64)
        place = self.before[word] + np.bitwise_count(mask & (bit - np.uint64(1)))
        return np.where(mask & bit, self.to[np.minimum(place, len(self.to) - 1)], -1)

    def phrases(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many phrases each stretch of ``data`` is cut into; all stretches are parsed side by side.

        A byte that the sample doesn't have is a phrase of its own.
        """
        count = np.zeros(len(start), dtype=np.int64)
        row = np.flatnonzero(start < end)
        at, stop, state = start[row].copy(), end[row], np.zeros(len(row), dtype=np.int64)
        while len(row):
            onward = self.step(state, data[at])
            fits = onward >= 0
            # A phrase ends before the byte that does not fit, unless that byte would begin it.
            count[row] += ~fits
            at += fits | (state == 0)
            state = np.where(fits, onward, 0)
            over = at >= stop
            if over.any():
                count[row[over]] += state[over] > 0
                left = ~over
                row, at, stop, state = row[left], at[left], stop[left], state[left]
        return count


def sample_texts(docs: DataFrame, texts: int, stretch: int, seed: int = 5) -> DataFrame:
    """``lang`` and ``sample``: the letters of ``texts`` documents for each language, ``stretch`` characters of each.

    Tasks only pass on their own first ``texts`` rows of a language, so a frequent one is never gathered.
    """
    known = docs.where("lang IS NOT NULL").select("lang", F.xxhash64(F.lit(seed), "text").alias("key"), "text")
    first = Window.partitionBy("lang").orderBy("key")
    picked = known.where(letters_only(F.substring("text", 1, stretch)) != "").withColumn("place", F.row_number().over(first))
    sample = letters_only(F.substring("text", 1, stretch))
    return picked.where(F.col("place") <= texts).groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list(sample)), "  ").alias("sample"))


def identify(
    docs: DataFrame, labelled: DataFrame, texts: int = 64, stretch: int = 1000, lane: int = 1024
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``lang_pred`` and ``score``; other columns are ignored.

    ``labelled`` (``text``, ``lang``) gives the samples: ``texts`` documents for each language with up to
    ``stretch`` characters of each, which bounds what the tasks hold for a language to about 8 MB.

    The measure is the number of phrases times the logarithm of the sample's size, which is what naming a
    place in the sample costs.  Whole texts are parsed, in stretches of ``lane`` bytes.
    ``score`` is the share of that cost that the best language saves over the next best (0 to 1; with
    a single language, over a cost of 8 bits a byte).  Equal costs go to the first language in
    code-point order.  Texts that are null or have no letter are ``und`` with score 0, as are all texts
    without labelled ones.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        own = SuffixAutomaton.build(pdf["sample"].iat[0].encode())
        parts = [own.masks.tobytes(), own.before.tobytes(), own.to.tobytes(), own.size]
        return pd.DataFrame([[pdf["lang"].iat[0], *parts]], columns=["lang", "masks", "before", "to", "size"])

    built = sample_texts(labelled, texts, stretch).groupBy("lang").applyInPandas(
        build, "lang string, masks binary, before binary, to binary, size long"
    )
    kinds = {"masks": np.uint64, "before": np.int32, "to": np.int32}
    automata = {
        r.lang: SuffixAutomaton(*(np.frombuffer(r[c], kind) for c, kind in kinds.items()), r["size"]) for r in built.collect()
    }
    known = spark.sparkContext.broadcast(dict(sorted(automata.items())))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
            group = np.cumsum(sizes) >> 22  # about 4 MB at a time
            for at in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(group)) + 1):
                if len(at):
                    part = batch.slice(at[0], len(at))
                    lang, score = best_languages(part.column(1).to_pylist(), known.value, lane)
                    yield pa.record_batch([part.column(0), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    letters = docs.select("doc_id", letters_only(F.col("text")).cast("binary").alias("letters"))
    return letters.mapInArrow(giving_back(run), f"doc_id {kind}, lang_pred string, score double")


def best_languages(texts: list[bytes], automata: dict[str, SuffixAutomaton], lane: int) -> tuple[list[str], np.ndarray]:
    """The language with the cheapest parse of each text, and how much it saves over the next."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    if not automata or not sizes.sum():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64)
    lanes = -(-sizes // lane)
    text = np.repeat(np.arange(len(texts)), lanes)
    begin = np.cumsum(sizes) - sizes
    start = begin[text] + (np.arange(len(text)) - (np.cumsum(lanes) - lanes)[text]) * lane
    end = np.minimum(start + lane, (begin + sizes)[text])
    costs = [8.0 * sizes] if len(automata) == 1 else []
    for own in automata.values():
        costs.append(np.bincount(text, own.phrases(data, start, end), len(texts)) * np.log2(own.size + 1))
    costs = np.array(costs)
    best = costs[-len(automata) :].argmin(0)
    lowest, next_best = np.partition(costs, 1, axis=0)[:2]
    saved = np.clip(1 - lowest / np.maximum(next_best, 1e-9), 0, 1)
    names = list(automata)
    return [names[b] if n else UNKNOWN for b, n in zip(best, sizes)], np.where(sizes > 0, saved, 0.0)
