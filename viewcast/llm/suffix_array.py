"""Suffix arrays by the difference-cover algorithm (DC3), in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` (positive integers) in the order of the suffixes that start there.

    The suffixes at positions not divisible by 3 are sorted by their first three symbols; if some
    are equal, by the suffix array of the names those triples get.  The others follow from
    their first symbol and the next suffix, and are merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    bits = int(text.max()).bit_length()
    if 3 * bits > 63:  # name the symbols, so that three fit into one key
        text = np.unique(text, return_inverse=True)[1] + 1
        bits = int(text.max()).bit_length()
    s = np.concatenate([text.astype(np.int64), [0, 0, 0]])
    # One more position keeps the two halves of the sample apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triple = (s[sample] << 2 * bits) | (s[sample + 1] << bits) | s[sample + 2]
    order = np.argsort(triple, kind="stable")
    name = np.cumsum(np.diff(triple[order], prepend=-1) != 0)
    if name[-1] < len(sample):
        names = np.empty(len(sample), dtype=np.int64)
        names[order] = name
        order = suffix_array(names)
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    room = len(sample).bit_length() + 1
    one = lambda i: (s[i] << room) | rank[i + 1]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(one(rest), kind="stable")]
    if 2 * bits + room > 63:
        pair = np.unique((s[:-1] << bits) | s[1:], return_inverse=True)[1]
    else:
        pair = (s[:-1] << bits) | s[1:]
    two = lambda i: (pair[i] << room) | rank[i + 2]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(one(first), one(rest)) + np.searchsorted(two(second), two(rest))
    out = np.empty(n, dtype=np.int64)
    place = before + np.arange(len(rest))
    out[place] = rest
    free = np.ones(n, dtype=bool)
    free[place] = False
    out[free] = sampled
    return out
