"""Removing passages that an earlier document has too, exactly to the byte.

A passage is repeated if a string of ``length`` bytes in it also starts in a document with a
smaller id.  Such strings are found by suffix sorting, and distributed by content:

* Every string has an anchor, its k-mer with the smallest hash; equal strings have equal anchors.
  Anchors found in one document only are dropped, and most of a corpus with them.
* The strings around the same anchor meet in one task.  Their text is suffix-sorted by the
  difference-cover algorithm, and neighbours with equal prefixes share the smallest document id.
* The answers go back to the texts, and the covered bytes are removed.

Texts travel in compressed packs of neighbouring rows.  Each pack asks about an anchor or a string
once, however many copies it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.memory import give_back, giving_back
from viewcast.llm.suffix_array import suffix_array
from viewcast.session import cut_lineage, ship_package

STEP = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)
KMER = 20
PACK = 3 << 19
#: Hashes are made for so many bytes at a time.
WINDOW = 1_000_000
LAST_ID = np.iinfo(np.int64).max


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hasher:
    """Hashes of any stretch of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        room = 1 << len(data).bit_length()
        self.down = _powers(room, pow(STEP, -1, 2**64))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTES[data] * _powers(room, STEP)[: len(data)], out=self.sums[1:])

    def __call__(self, start, end) -> np.ndarray:
        h = self.sums[end] - self.sums[start]
        h *= self.down[start] if isinstance(start, np.ndarray) else self.down[: len(h)]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


def runs(
    data: np.ndarray,
    sizes: np.ndarray,
    length: int,
    hot: Callable[[np.ndarray], np.ndarray] | None = None,
    window: int = WINDOW,
) -> dict[str, np.ndarray]:
    """The strings of ``length`` bytes inside each text, as runs of neighbours with the same anchor.

    ``first`` and ``last``: where the run's strings start; ``anchor`` and ``whole``: hashes of the anchor
    and of the run's text; ``skip``: where in the run the anchor is; ``text``: the row.  Strings whose
    anchor is ``hot`` are runs of their own and their own anchors, with a ``skip`` of -1.

    Works through the strings that start in ``window`` bytes at a time, so that a very long text needs
    no more memory for its hashes than a short one; runs end where a window ends.
    """
    ends = np.cumsum(sizes)
    long = sizes >= length
    edge = np.zeros(max(len(data) - length + 1, 0) + 1, dtype=np.int8)
    edge[(ends - sizes)[long]] += 1
    edge[(ends - length + 1)[long]] -= 1
    inside = np.cumsum(edge, dtype=np.int8)[:-1].astype(bool)
    found = []
    for a in range(0, len(inside), window):
        part = _window_runs(data[a : a + window + length - 1], inside[a : a + window], length, hot)
        part["first"], part["last"] = part["first"] + a, part["last"] + a
        found.append(part)
    names = ("first", "last", "anchor", "whole", "skip")
    out = {c: np.concatenate([f[c] for f in found]) if found else np.zeros(0, np.int64) for c in names}
    return out | {"text": np.searchsorted(ends, out["first"], side="right")}


def _window_runs(
    data: np.ndarray, inside: np.ndarray, length: int, hot: Callable[[np.ndarray], np.ndarray] | None
) -> dict[str, np.ndarray]:
    """The runs of the strings that start where ``inside`` is true."""
    n, k = len(data), min(KMER, length)
    hashed = _Hasher(data)
    kmers = hashed(slice(0, n - k + 1), slice(k, n + 1))
    place = np.uint64((1 << n.bit_length()) - 1)
    low = (kmers & ~place) | np.arange(len(kmers), dtype=np.uint64)
    width, wide = 1, length - k + 1
    while 2 * width <= wide:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < wide:
        low = np.minimum(low[: len(low) - (wide - width)], low[wide - width :])
    new = np.concatenate([[True], low[1:] != low[:-1]])
    new[1:] |= ~inside[:-1]
    done = np.concatenate([new[1:], [True]])
    done[:-1] |= ~inside[1:]
    first, last = np.flatnonzero(new & inside), np.flatnonzero(done & inside)
    at = (low[first] & place).astype(np.int64)
    anchor, skip = kmers[at].view(np.int64), at - first
    whole = hashed(first, last + length).view(np.int64)
    common = hot(anchor) if hot else np.zeros(0, dtype=bool)
    if common.any():
        start, _ = _spread(first[common], (last - first + 1)[common])
        single = hashed(start, start + length).view(np.int64)
        join = lambda a, b: np.concatenate([a[~common], b])
        first, last, anchor, whole = join(first, start), join(last, start), join(anchor, single), join(whole, single)
        skip = join(skip, np.full(len(start), -1))
    return {"first": first, "last": last, "anchor": anchor, "whole": whole, "skip": skip}


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _spread(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``start[i], start[i] + 1, ...``, ``count[i]`` of them for each i; and the i of each."""
    row = np.repeat(np.arange(len(start)), count)
    return np.arange(len(row)) + (start - np.cumsum(count) + count)[row], row


def pack_texts(docs: DataFrame) -> DataFrame:
    """Neighbouring texts together in rows of about ``PACK`` bytes; a longer text stands alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            ids = batch.column(0).fill_null(LAST_ID).to_numpy(zero_copy_only=False)
            texts, first, size = batch.column(1).to_pylist(), 0, 0
            for i in range(len(texts) + 1):
                if i == len(texts) or (size and size + len(texts[i]) > PACK):
                    own = texts[first:i]
                    if own:
                        data = _zip(np.frombuffer(b"".join(own), np.uint8))
                        sizes = np.array([len(t) for t in own], dtype=np.int64)
                        row = [[ids[first:i].tobytes()], [sizes.tobytes()], [data]]
                        yield pa.record_batch([pa.array(c, pa.binary()) for c in row], ["ids", "sizes", "data"])
                    first, size = i, 0
                size += len(texts[i]) if i < len(texts) else 0

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "ids binary, sizes binary, data binary")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
    """One row at a time, so that a task unpacks no more than one pack."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield SimpleNamespace(**batch.slice(i, 1).to_pylist()[0])


def _unpack(row: SimpleNamespace) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, sizes = np.frombuffer(row.ids, np.int64), np.frombuffer(row.sizes, np.int64)
    return ids, sizes, _unzip(row.data, sizes.sum(), np.uint8)


def _zip(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unzip(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = int(n) * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True) if size else b"", kind)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes.view(np.uint64) % np.uint64(shards)).astype(np.int64)


def _short(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash, then 31 of its upper bits: all that is needed to tell anchors apart.

    Two anchors that are taken for one only cost a needless comparison.
    """
    return (_shard(hashes, shards) << 31) | ((hashes >> 33) & 0x7FFFFFFF)


def _told(answers, field: str, shards: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test for the anchors that the answers to a pack name."""
    known = [np.frombuffer(a[field], np.uint32).astype(np.int64) | (a["shard"] << 31) for a in answers or []]
    known = np.sort(np.concatenate(known)) if known else np.zeros(0, np.int64)
    return lambda anchors: _among(_short(anchors, shards), known)


def shared_anchors(packs: DataFrame, length: int, shards: int, hot_packs: int) -> DataFrame:
    """For each pack, its anchors that more than one text has, and those in over ``hot_packs`` packs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, sizes, data = _unpack(row)
            found = runs(data, sizes, length)
            short = _short(found["anchor"], shards)
            order = np.argsort(short, kind="stable")  # keeps the texts of an anchor in order
            short, text = short[order], found["text"][order]
            start = np.flatnonzero(np.diff(short, prepend=-1))
            if len(start):
                twice = np.maximum.reduceat(text, start) != text[start]
                code = (((short[start] & 0x7FFFFFFF) << 1) | twice).astype(np.uint32)
                shard, cuts = np.unique(short[start] >> 31, return_index=True)
                asked = [c.tobytes() for c in np.split(code, cuts[1:])]
                yield pa.RecordBatch.from_pydict({"pack": [row.pack] * len(shard), "shard": shard, "anchors": asked})

    def answer(pdf: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(a, np.uint32) for a in pdf["anchors"]]
        codes = np.sort(np.concatenate(own))
        anchor = codes >> 1
        start = np.flatnonzero(np.diff(anchor.astype(np.int64), prepend=-1))
        seen = np.diff(start, append=len(anchor))
        again = (seen > 1) | ((codes[start + seen - 1] & 1) == 1)
        shared, hot = anchor[start[again]], anchor[start[seen > hot_packs]]
        pick = lambda known: [a[_among(a, known)].tobytes() for a in (x >> 1 for x in own)]
        return pd.DataFrame({"pack": pdf["pack"], "shard": pdf["shard"], "shared": pick(shared), "hot": pick(hot)})

    asked = packs.mapInArrow(giving_back(ask), "pack long, shard long, anchors binary")
    answers = asked.groupBy("shard").applyInPandas(answer, "pack long, shard long, shared binary, hot binary")
    return answers.groupBy("pack").agg(F.collect_list(F.struct("shard", "shared", "hot")).alias("anchors"))


def first_owners(
    anchor: np.ndarray, size: np.ndarray, low: np.ndarray, text: np.ndarray, length: int, block: int = 400_000
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The smallest document id for each string of different runs (``text``: theirs, end to end).

    Runs are grouped by ``anchor`` and compared by suffix sorting, whole groups at a time, as many as fit
    into about ``block`` bytes.  Returns ``run``, ``skip`` (where in the run), ``count`` and ``low``:
    stretches of neighbouring strings with the same smallest id.
    """
    start = np.cumsum(size) - size
    order = np.argsort(anchor, kind="stable")
    key = anchor[order]
    group = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    several = np.repeat(np.diff(group, append=len(order)) > 1, np.diff(group, append=len(order)))
    alone = order[~several]  # nothing to compare with: the run's own id holds for all its strings
    found = [(alone, np.zeros(len(alone), np.int64), size[alone] - length + 1, low[alone])]
    todo, key = order[several], key[several]
    ends = np.cumsum(size[todo])
    done = 0
    while done < len(todo):
        most = max(int(np.searchsorted(ends, (ends[done - 1] if done else 0) + block)), done + 1)
        most = int(np.searchsorted(key, key[most - 1], side="right"))
        some, done = todo[done:most], most
        at, _ = _spread(start[some], size[some])
        found.append(_compare(text[at], some, size[some], low[some], length))
    return tuple(map(np.concatenate, zip(*found)))


def _compare(text: np.ndarray, run: np.ndarray, size: np.ndarray, low: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Suffix-sort the runs in ``text`` and give equal strings the smallest id among theirs."""
    begins = np.cumsum(size) - size
    string, mine = _spread(begins, size - length + 1)
    number = np.full(len(text), -1, dtype=np.int32)
    number[string] = np.arange(len(string))
    sorted_at = suffix_array(text.astype(np.int64) + 1)
    sorted_at = sorted_at[number[sorted_at] >= 0]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    new = np.ones(len(sorted_at), dtype=bool)
    for a in range(1, len(sorted_at), 50_000):
        b = min(a + 50_000, len(sorted_at))
        new[a:b] = (windows[sorted_at[a:b]] != windows[sorted_at[a - 1 : b - 1]]).any(1)
    members, heads, owner = number[sorted_at], np.flatnonzero(new), low[mine]
    owner[members] = np.repeat(np.minimum.reduceat(owner[members], heads), np.diff(heads, append=len(new)))
    cut = np.flatnonzero((np.diff(mine, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    return run[mine[cut]], string[cut] - begins[mine[cut]], np.diff(cut, append=len(mine)), owner[cut]


def repeated_strings(packs: DataFrame, length: int, shards: int) -> DataFrame:
    """For each pack, the stretches of its runs that a document with a smaller id has too."""
    parts = {"size": np.int32, "skip": np.int16, "low": np.int64, "high": np.int64}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, sizes, data = _unpack(row)
            found = runs(data, sizes, length, _told(row.anchors, "hot", shards))
            shared = _told(row.anchors, "shared", shards)
            order = np.flatnonzero(shared(found["anchor"]) | (found["skip"] < 0))
            order = order[np.argsort(found["whole"][order], kind="stable")]
            whole, doc = found["whole"][order], ids[found["text"][order]]
            start = np.flatnonzero(np.diff(whole, prepend=whole[:1] - 1))
            if not len(start):
                continue
            # In the order of the text, the columns of a shard compress well.
            by = np.argsort(order[start])
            one = order[start][by]
            size = found["last"][one] - found["first"][one] + length
            columns = [size, found["skip"][one], np.minimum.reduceat(doc, start)[by], np.maximum.reduceat(doc, start)[by]]
            shard = _shard(found["anchor"][one], shards)
            for s in np.unique(shard):
                own = np.flatnonzero(shard == s)
                text = data[_spread(found["first"][one[own]], size[own])[0]]
                sent = {c: [_zip(v[own].astype(kind))] for v, (c, kind) in zip(columns, parts.items())}
                head = {"pack": [row.pack], "shard": [int(s)], "text": [_zip(text)], "runs": [len(own)]}
                yield pa.RecordBatch.from_pydict(head | sent)

    def answer(pdf: pd.DataFrame) -> pd.DataFrame:
        own = pdf["runs"].to_numpy()
        unzip = lambda c: np.concatenate([_unzip(v, n, parts[c]) for v, n in zip(pdf[c], own)])
        size, skip, low, high = map(unzip, parts)
        ends = np.cumsum(own)
        text_of = lambda row, a, b: _unzip(pdf["text"].iat[row], int(size[a:b].sum()), np.uint8)
        anchor, whole = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
        for row, (a, b) in enumerate(zip(ends - own, ends)):
            hashed, start = _Hasher(text_of(row, a, b)), np.cumsum(size[a:b], dtype=np.int64) - size[a:b]
            hashes = hashed(start, start + size[a:b])
            at = start + np.maximum(skip[a:b], 0)
            anchor[a:b] = np.where(skip[a:b] < 0, hashes, hashed(at, at + min(KMER, length))).view(np.int64)
            whole[a:b] = hashes.view(np.int64)
            del hashed
        order = np.argsort(whole, kind="stable")
        start = np.flatnonzero(np.diff(whole[order], prepend=whole[order[:1]] - 1))
        lowest = np.empty(len(whole), dtype=np.int64)
        lowest[order[start]] = np.minimum.reduceat(low[order], start)
        taken = np.zeros(len(whole), dtype=bool)  # each run's text once
        taken[order[start]] = True
        texts = np.empty(int(size[taken].sum()), dtype=np.uint8)
        filled = 0
        for row, (a, b) in enumerate(zip(ends - own, ends)):
            part = text_of(row, a, b)[np.repeat(taken[a:b], size[a:b])]
            texts[filled : filled + len(part)] = part
            filled += len(part)
        run, skip, count, owner = first_owners(anchor[taken], size[taken], lowest[taken], texts, length)
        del texts
        key = whole[taken][run]
        by = np.argsort(key, kind="stable")
        key, skip, count, owner = key[by], skip[by], count[by], owner[by]
        out = []
        for a, b in zip(ends - own, ends):
            left = np.searchsorted(key, whole[a:b])
            at, row = _spread(left, np.searchsorted(key, whole[a:b], side="right") - left)
            at = at[owner[at] < high[a:b][row]]
            kinds = (key, np.int64), (skip, np.int32), (count, np.int32), (owner, np.int64)
            out.append([len(at), *(_zip(x[at].astype(kind)) for x, kind in kinds)])
        give_back()
        return pd.DataFrame(out, columns=["n", "whole", "skip", "count", "owner"]).assign(pack=pdf["pack"].to_numpy())

    asked = packs.mapInArrow(giving_back(ask), "pack long, shard long, text binary, runs long, " + ", ".join(f"{c} binary" for c in parts))
    answers = asked.groupBy("shard").applyInPandas(
        answer, "n long, whole binary, skip binary, count binary, owner binary, pack long"
    )
    return answers.groupBy("pack").agg(F.collect_list(F.struct("n", "whole", "skip", "count", "owner")).alias("found"))


def _covered(row: SimpleNamespace, length: int, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A pack's ids, sizes, bytes, and which bytes are to be removed."""
    ids, sizes, data = _unpack(row)
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    if row.found:
        kinds = {"whole": np.int64, "skip": np.int32, "count": np.int32, "owner": np.int64}
        unzip = lambda c, kind: np.concatenate([_unzip(f[c], f["n"], kind) for f in row.found])
        key, skip, count, owner = (unzip(*x) for x in kinds.items())
        order = np.argsort(key, kind="stable")
        key, skip, count, owner = key[order], skip[order], count[order], owner[order]
        own = runs(data, sizes, length, _told(row.anchors, "hot", shards))
        left = np.searchsorted(key, own["whole"])
        at, run = _spread(left, np.searchsorted(key, own["whole"], side="right") - left)
        earlier = owner[at] < ids[own["text"][run]]
        at, start = at[earlier], own["first"][run[earlier]] + skip[at[earlier]]
        np.add.at(edge, start, 1)
        np.add.at(edge, start + count[at] + length - 1, -1)
    return ids, sizes, data, np.cumsum(edge[:-1]) > 0


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = 12 << 20,
    hot_packs: int = 5000,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in an earlier document.

    Reads ``doc_id`` (whole numbers) and ``text``; "earlier" means a smaller id.  Strings never cross
    documents, and are judged on the texts as given.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the remaining bytes.  A stretch can begin
    or end inside a character; with ``whole_characters`` such a character goes as a whole.

    Null texts are empty.  A null id counts as the largest; rows with equal ids do not remove each
    other's text.  Strings whose anchor is in more than ``hot_packs`` packs are compared one by
    one, each where its own hash leads, so that no task gets all surroundings of a common line.
    """
    ship_package(docs.sparkSession)
    packs = cut_lineage(pack_texts(docs)).withColumn("pack", F.monotonically_increasing_id())
    total = packs.agg(F.sum(F.length("data"))).first()[0] or 0
    shards = 1 + 2 * int(total) // shard_bytes
    anchors = cut_lineage(shared_anchors(packs, length, shards, hot_packs))
    # Not written in between: both joins with the packs are in one plan and share one shuffle of them.
    found = repeated_strings(packs.join(anchors, "pack"), length, shards)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, sizes, data, gone = _covered(row, length, shards)
            if whole_characters:
                character = np.cumsum((data & 0xC0) != 0x80)
                gone = (np.bincount(character, gone) > 0)[character] if len(data) else gone
            ends = np.cumsum(sizes)
            removed = np.concatenate([[0], np.cumsum(gone)])
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            starts = (ends - sizes)[sizes > 0]
            opens[starts] = gone[starts]
            spans = np.concatenate([[0], np.cumsum(opens)])
            n_removed = removed[ends] - removed[ends - sizes]
            offsets = np.concatenate([[0], np.cumsum(sizes - n_removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(
                pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[~gone].tobytes())]
            )
            columns = [pa.array(ids, mask=ids == LAST_ID), *map(pa.array, (sizes, n_removed, spans[ends] - spans[ends - sizes])), kept]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    told = packs.join(anchors, "pack", "left").join(found, "pack", "left")
    return told.select("ids", "sizes", "data", "anchors", "found").mapInArrow(
        giving_back(apply), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
