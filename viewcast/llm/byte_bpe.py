"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded in halves, down to short leaves, and neighbours are joined.  Only a window
around the seam is encoded again, and it grows until the tokens outside are proven to be those
of the whole text:

* between pieces of the split pattern, which scans from left to right and looks at most three
  characters ahead: once a new piece ends where an old one began, all later ones stay;
* inside one long piece, where a token sequence is the encoding of its bytes exactly if every
  two neighbouring tokens are the encoding of theirs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.session import ship_package

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKAHEAD = 3


@lru_cache(maxsize=1)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of every token, by rank."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in lines}


class _Known(dict):
    """The ids of pieces seen before; a new piece is encoded when it is asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]], most: int):
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> list[int]:
        ids = self.encode(piece.encode("utf-8", "surrogatepass"))
        if len(piece) <= 32:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


def decode(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    """The tokens' bytes put together; like encoding, it can be done in any grouping."""
    return b"".join(map(tokens.__getitem__, ids))


class TreeEncoder:
    """Encodes and decodes with the ranks of one vocabulary file.

    Texts are halved down to ``leaf_chars`` characters and long pieces down to ``leaf_bytes``
    bytes.  The ids of up to ``remembered`` pieces are kept for reuse.
    """

    def __init__(self, rank_file: bytes, leaf_chars: int = 2048, leaf_bytes: int = 64, remembered: int = 100_000):
        self.tokens = _tokens(rank_file)
        ranks = {token: rank for rank, token in self.tokens.items()}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.leaf_chars, self.leaf_bytes = leaf_chars, leaf_bytes
        self.known = _Known(self.encode_piece, remembered)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.known.__getitem__, self.pieces(text))))

    def decode(self, ids: list[int]) -> bytes:
        return decode(ids, self.tokens)

    def pieces(self, text: str) -> list[str]:
        """The matches of the split pattern, by halves."""
        if len(text) <= self.leaf_chars:
            return self.split.findall(text)
        middle = len(text) // 2
        return self._join_pieces(self.pieces(text[:middle]), self.pieces(text[middle:]))

    def _join_pieces(self, left: list[str], right: list[str]) -> list[str]:
        window = ""
        while left and len(window) < LOOKAHEAD:
            window = left.pop() + window
        taken, step = 0, 4
        while True:
            more = right[taken : taken + step]
            window, taken, step = window + "".join(more), taken + len(more), step * 2
            ends, at = set(), len(window)
            for piece in reversed(right[:taken]):
                ends.add(at)
                at -= len(piece)
            ends.add(at)
            settled = len(window) if taken == len(right) else len(window) - LOOKAHEAD
            again = []
            for match in self.split.finditer(window):
                if match.end() > settled:
                    break
                again.append(match.group())
                if match.end() in ends:
                    rest, end = taken, len(window)
                    while end > match.end():
                        rest -= 1
                        end -= len(right[rest])
                    left += again
                    left += right[rest:]
                    return left
            if taken == len(right):
                return left + again

    def encode_piece(self, piece: bytes) -> list[int]:
        """The BPE ids of one piece, by halves."""
        if len(piece) <= self.leaf_bytes:
            return self.bpe._encode_single_piece(piece)
        middle = len(piece) // 2
        return self._join_ids(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))

    def _join_ids(self, left: list[int], right: list[int]) -> list[int]:
        width = 1
        while True:
            a, b = max(len(left) - width, 0), min(width, len(right))
            window = self.bpe._encode_single_piece(self.decode(left[a:] + right[:b]))
            before, after = left[a - 1 : a] if a else [], right[b : b + 1]
            if self._stable(before + window[:1]) and self._stable(window[-1:] + after):
                return left[:a] + window + right[b:]
            width *= 2

    def _stable(self, pair: list[int]) -> bool:
        return len(pair) < 2 or self.bpe._encode_single_piece(self.decode(pair)) == pair


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> TreeEncoder:
    return TreeEncoder(rank_file)


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text of ``docs``; other columns are ignored.

    Null and empty texts have no ids.  Rows are independent: repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.array(encoder.encode(t), dtype=np.int32) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column(0), column], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids array<int>"
    )


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``bytes``: the tokens of ``ids`` put together."""
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [decode(i.values.to_numpy().tolist(), tokens) for i in part.column(1)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, bytes binary")
