"""Aligning the tokens of two tokenizers on the same text.

Both token sequences are written as 0/1 incidence matrices over the bytes of the text, in compressed
rows.  The product of one with the transpose of the other has an entry wherever two tokens share a
byte: these are the links.  Where tokens of both sequences end at the same byte the text is cut into
groups; the product of the group incidences links all tokens of the same group.

No token of either sequence reaches over a single space between a word and a letter.  So a text is a
row of words that are aligned on their own, and a pack of neighbouring texts aligns each distinct word
once.  How usual a link is, is counted over the whole corpus: each pack asks about a pair of token
ids once, however often it has it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.memory import giving_back
from viewcast.session import cut_lineage, ship_package

SPACE_MARK = "▁"
#: Texts are cut into words here, and words with such ends can be encoded in one go.
CUT = regex.compile(r"(?<=[\p{L}\p{N}\p{P}]) (?=\p{L})")
WORD = regex.compile(r"\p{L}(?:.*[\p{L}\p{N}\p{P}])?", regex.DOTALL)
#: So many words are encoded together; so many characters of a text are cut at a time.
TOGETHER, SLICE = 512, 1 << 20
PARTS = ("code", "n_a", "n_b", "a", "b")


@dataclass
class Incidence:
    """A 0/1 matrix in compressed rows: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def stretches(cls, sizes: np.ndarray) -> Incidence:
        """Rows that cover neighbouring stretches of columns, ``sizes`` long."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        sizes = np.bincount(self.columns, minlength=self.width)
        return Incidence(np.concatenate([[0], np.cumsum(sizes)]), self.rows[order], len(self.starts) - 1)

    def times(self, other: Incidence) -> Incidence:
        """Where the product is not zero, row by row (Gustavson): the rows of ``other`` that a row's
        ones select are put together, and equal columns become one."""
        sizes = np.diff(other.starts)[self.columns]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = other.columns[np.repeat(other.starts[self.columns], sizes) + place]
        key = np.repeat(self.rows, sizes) * other.width + found
        if (np.diff(key) < 0).any():
            key.sort()
        key = key[np.diff(key, prepend=-1) != 0]
        row, column = np.divmod(key, max(other.width, 1))
        sizes = np.bincount(row, minlength=len(self.starts) - 1)
        return Incidence(np.concatenate([[0], np.cumsum(sizes)]), column, other.width)

    def product_sizes(self, other: Incidence) -> np.ndarray:
        """Entries in each row of the product, for rows whose ones select rows without common columns.

        This is what a product needs to know first; a text without common ends is one group, whose
        product would grow with the square of its size.
        """
        ends = np.concatenate([[0], np.cumsum(np.diff(other.starts)[self.columns])])
        return ends[self.starts[1:]] - ends[self.starts[:-1]]


class TokenizerPair:
    """A byte-level BPE (JSON file) and a sentencepiece model with byte fallback, with the bytes of all tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for each core
        self.a = tokenizers.Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        # The byte-level alphabet writes a printable byte as itself and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        self.a_bytes = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        read = lambda i, p: bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
        self.b_bytes = {i: read(i, p) for i, p in enumerate(names)}
        self.b_bytes[self.b.unk_id()] = b""
        self.a_size, self.b_size = map(_sizes, (self.a_bytes, self.b_bytes))
        #: A model with a piece that reaches over a space needs whole texts.
        self.cuts = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in names)

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, without the space before each, a slice at a time."""
        while self.cuts and len(text) > SLICE and (cut := CUT.search(text, SLICE)):
            yield CUT.split(text[: cut.start()])
            text = text[cut.end() :]
        if text:
            yield CUT.split(text) if self.cuts else [text]

    def encode(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """The place of each word in the result, how many tokens each place has in both, and all their ids.

        Each word is encoded with a space before it.  One that the tokens of either do not spell exactly has none.
        """
        plain = [i for i, w in enumerate(words) if self.cuts and WORD.fullmatch(w)]
        others = sorted(set(range(len(words))).difference(plain))
        found = [self._together([words[i] for i in plain[at : at + TOGETHER]]) for at in range(0, len(plain), TOGETHER)]
        found.append(self._apart([words[i] for i in others]))
        place = np.empty(len(words), dtype=np.int32)
        place[plain + others] = np.arange(len(words))
        return place, *map(np.concatenate, zip(*found))

    def _spelled(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        # This form leaves out the offsets of the tokens.
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text)
        whole = (" " + text).encode()
        if b"".join(map(self.a_bytes.get, a)) == whole == b"".join(map(self.b_bytes.get, b)):
            return np.array(a, np.int64), np.array(b, np.int64)

    def _apart(self, words: list[str]) -> tuple[np.ndarray, ...]:
        none = np.zeros(0, np.int64)
        found = [self._spelled(w) or (none, none) for w in words]
        numbers = (np.array([len(f[k]) for f in found], np.int64) for k in (0, 1))
        return *numbers, *(np.concatenate([none, *(f[k] for f in found)]) for k in (0, 1))

    def _together(self, words: list[str]) -> tuple[np.ndarray, ...]:
        both = self._spelled(" ".join(words))
        if both is None:
            return self._apart(words)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        until = lambda ids, size: np.searchsorted(np.cumsum(size[ids]), ends, side="right")
        return *(np.diff(until(*x), prepend=0) for x in zip(both, (self.a_size, self.b_size))), *both


def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
    out = np.zeros(max(tokens) + 1, dtype=np.int64)
    out[list(tokens)] = [len(t) for t in tokens.values()]
    return out


@lru_cache(maxsize=1)
def _pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of a folder, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return tuple(open(path, "rb").read() for path in files)


def _zip(values: np.ndarray, kind: type) -> bytes:
    return pa.compress(values.astype(kind).tobytes(), codec="zstd", asbytes=True)


def _unzip(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = int(n) * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True) if size else b"", kind)


def encode_packs(docs: DataFrame, files: tuple[bytes, bytes], pack_bytes: int) -> DataFrame:
    """Neighbouring texts in rows of about ``pack_bytes``, with the tokens of their distinct words.

    ``doc_id`` and ``words`` (arrays: words of each text), ``code`` (which word), ``n_a`` and ``n_b`` (tokens of
    each distinct word), ``a`` and ``b`` (their ids); the last five are compressed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)  # two vocabulary files
    kind = docs.schema["doc_id"].dataType.simpleString()

    def row(pair: TokenizerPair, ids: list, sizes: list[int], codes: list[np.ndarray], known: dict[str, int]) -> pa.RecordBatch:
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        place, *tokens = pair.encode(list(known))
        numbers = place[np.concatenate([np.zeros(0, np.int32), *codes])], *tokens
        columns = [one(pa.concat_arrays(ids)), one(pa.array(sizes, pa.int64())), pa.array([len(known)])]
        columns += [pa.array([_zip(n, np.int32)]) for n in numbers]
        return pa.record_batch(columns, ["doc_id", "words", "distinct", *PARTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*shared.value)
        ids, sizes, codes, known, size = [], [], [], {}, 0
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py() or ""
                if ids and size + len(text) > pack_bytes:
                    yield row(pair, ids, sizes, codes, known)
                    ids, sizes, codes, known, size = [], [], [], {}, 0
                own = [np.array([known.setdefault(w, len(known)) for w in words], np.int32) for words in pair.words(text)]
                ids.append(batch.column(0).slice(i, 1))
                sizes.append(sum(map(len, own)))
                codes += own
                size += len(text)
        if ids:
            yield row(pair, ids, sizes, codes, known)

    packed = ", ".join(f"{c} binary" for c in PARTS)
    return docs.select("doc_id", "text").mapInArrow(
        giving_back(run), f"doc_id array<{kind}>, words array<long>, distinct long, {packed}"
    )


class Alignment:
    """The links and groups of all distinct words of a pack, put end to end, and the words of its texts."""

    def __init__(self, row: dict, pair: TokenizerPair):
        sizes = np.array(row["words"], np.int64)
        self.texts, self.distinct = len(sizes), row["distinct"]
        n_a, n_b = (_unzip(row[c], self.distinct, np.int32) for c in ("n_a", "n_b"))
        self.a, self.b = (_unzip(row[c], n.sum(), np.int32) for c, n in (("a", n_a), ("b", n_b)))
        code, text = _unzip(row["code"], sizes.sum(), np.int32), np.repeat(np.arange(self.texts), sizes)
        # A text with a word that has no tokens has none at all.
        spelled = np.bincount(text, n_a[code] == 0, self.texts) == 0
        self.code, self.text = code[spelled[text]], text[spelled[text]]
        self.n_a, self.n_b, a_word = n_a, n_b, np.repeat(np.arange(self.distinct), n_a)
        bytes_a, bytes_b = Incidence.stretches(pair.a_size[self.a]), Incidence.stretches(pair.b_size[self.b])
        self.links = bytes_a.times(bytes_b.transposed())
        self.link_word = np.repeat(a_word, np.diff(self.links.starts))
        shared = np.zeros(bytes_a.width + 1, dtype=bool)
        shared[bytes_b.starts[1:]] = True
        ends = bytes_a.starts[1:][shared[bytes_a.starts[1:]]]
        after = lambda starts: np.diff(np.searchsorted(starts[1:], ends, side="right"), prepend=0)
        self.groups_a, self.groups_b = Incidence.stretches(after(bytes_a.starts)), Incidence.stretches(after(bytes_b.starts))
        self.group_word = a_word[self.groups_a.starts[:-1]]
        linked = self.groups_a.transposed().product_sizes(self.groups_b)
        self.group_links = np.bincount(a_word, linked, self.distinct)

    def per_text(self, value: np.ndarray) -> np.ndarray:
        """Sums over the words of each text, from a value for each distinct word."""
        return np.bincount(self.text, value[self.code], self.texts).astype(np.int64)

    def per_word(self, word: np.ndarray, value: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(word, value, self.distinct)

    def pairs(self) -> np.ndarray:
        """The two token ids of each link in one number."""
        return (np.repeat(self.a, np.diff(self.links.starts)).astype(np.int64) << 32) | self.b[self.links.columns]

    def texts_with_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs and how many texts have each: texts by words times words by pairs."""
        pair, column = np.unique(self.pairs(), return_inverse=True)
        rows = lambda of, n: np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))])
        words = Incidence(rows(self.text, self.texts), self.code, self.distinct)
        found = words.times(Incidence(rows(self.link_word, self.distinct), column, len(pair)))
        seen = np.bincount(found.columns, minlength=len(pair))
        return pair[seen > 0], seen[seen > 0]

    def written(self) -> list[str]:
        """The groups of each text: ``1,2|3;4|5,6`` has ids 1 and 2 next to 3, then 4 next to 5 and 6."""
        a, b = list(map(str, self.a.tolist())), list(map(str, self.b.tolist()))
        at_a, at_b = self.groups_a.starts.tolist(), self.groups_b.starts.tolist()
        groups = [
            ",".join(a[i:j]) + "|" + ",".join(b[k:m]) for i, j, k, m in zip(at_a, at_a[1:], at_b, at_b[1:])
        ]
        ends = np.cumsum(self.per_word(self.group_word)).tolist()
        words = [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]
        ends = np.cumsum(np.bincount(self.text, minlength=self.texts)).tolist()
        code = self.code.tolist()
        return [";".join(map(words.__getitem__, code[i:j])) for i, j in zip([0, *ends], ends)]


def align_tokens(docs: DataFrame, files: tuple[bytes, bytes], pack_bytes: int = 4 << 20) -> DataFrame:
    """How the tokens of two tokenizers correspond in each text.

    Reads ``doc_id`` and ``text``; ``files`` are those of ``read_tokenizers``.  Returns ``doc_id``,

    * ``n_a``, ``n_b``: tokens of the byte-level BPE and of the sentencepiece model for a space and the text;
    * ``n_groups``, ``groups``: the parts between common token ends, and their ids (see ``Alignment.written``);
    * ``n_links``: pairs of tokens that share a byte, ``n_group_links``: pairs in the same group;
    * ``count_sum``: over the links, how many documents have that pair of ids linked; ``n_best``: links
      whose pair has the highest such count for its id ``a``.

    Null and empty texts, and those that the tokens of either do not spell exactly, have no tokens: all
    numbers are 0 and ``groups`` is empty.  Rows are documents, so repeated rows count repeatedly.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(files)
    packs = cut_lineage(encode_packs(docs, files, pack_bytes)).withColumn("pack", F.monotonically_increasing_id())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                pair, seen = Alignment(row, _pair(*shared.value)).texts_with_pairs()
                columns = [np.full(len(pair), row["pack"]), pair >> 32, pair & 0xFFFFFFFF, seen]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["pack", "a", "b", "docs"])

    needed = packs.select("pack", "words", "distinct", *PARTS)
    asked = cut_lineage(needed.mapInArrow(giving_back(ask), "pack long, a long, b long, docs long"))
    counts = cut_lineage(asked.groupBy("a", "b").agg(F.sum("docs").alias("count")))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # at most one row for each id
    told = asked.join(counts, ["a", "b"]).join(F.broadcast(highest), "a")
    # Counts that are the highest of their id get a minus sign.
    signed = F.when(F.col("count") == F.col("highest"), -F.col("count")).otherwise(F.col("count"))
    answer = F.struct(F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("pair"), signed.alias("count"))
    answers = told.groupBy("pack").agg(F.collect_list(answer).alias("answers"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                own = Alignment(one.select(["words", "distinct", *PARTS]).to_pylist()[0], _pair(*shared.value))
                told = one.column("answers").flatten()
                pair, count = (told.field(c).to_numpy() for c in ("pair", "count"))
                order, links = np.argsort(pair), own.pairs()
                pair, count = np.append(pair[order], -1), np.append(count[order], 0)
                at = np.searchsorted(pair[:-1], links)
                found = np.where(pair[at] == links, count[at], 0)  # words of texts without tokens are not asked for
                columns = {
                    "n_a": own.n_a,
                    "n_b": own.n_b,
                    "n_groups": own.per_word(own.group_word),
                    "n_links": own.per_word(own.link_word),
                    "n_group_links": own.group_links,
                    "n_best": own.per_word(own.link_word, found < 0),
                    "count_sum": own.per_word(own.link_word, np.abs(found)),
                }
                columns = {c: own.per_text(v) for c, v in columns.items()}
                yield pa.RecordBatch.from_pydict({"doc_id": one.column("doc_id").flatten()} | columns | {"groups": own.written()})

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum")
    return packs.join(answers, "pack", "left").drop("pack").mapInArrow(
        giving_back(finish), f"doc_id {kind}, {', '.join(f'{c} long' for c in numbers)}, groups string"
    )
