"""Vectorized word and shingle hashes over Arrow text columns.

A word hash is a polynomial in random 64-bit values of the word's bytes, read off one prefix sum
over the whole block, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are processed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


#: 0: white space and non-ASCII bytes, 1: ASCII letters, 2: apostrophe, 3: other ASCII characters.
_KINDS = np.array([0 if b > 127 or b in WHITE_SPACE else 1 if chr(b).isalpha() else 2 if b == 39 else 3 for b in range(256)], np.int8)
_CUTS = np.isin(np.arange(16), [1 * 4 + 2, 1 * 4 + 3, 3 * 4 + 1])


class Words(NamedTuple):
    """Words of a block of texts: their hashes, and for text ``t`` words ``first[t]:first[t + 1]``.

    ``begins`` and ``ends`` are the words' places in the block.
    """

    hashes: np.ndarray
    first: np.ndarray
    begins: np.ndarray | None = None
    ends: np.ndarray | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=8)
def _byte_values(separators: bytes, fold: bool = True) -> np.ndarray:
    """A random 64-bit value per byte; with ``fold``, equal for a letter in either ASCII case."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return values


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, spans: bool = False, fold: bool = True) -> Words:
    """Hash every word of a block; words are runs without separator bytes.

    With ``spans``, words are also cut where ASCII letters meet other ASCII characters, but not after
    an apostrophe.  Without ``fold``, words that differ in ASCII case differ.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.view(np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    word = inside[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    if spans:
        kind = _KINDS[data]
        cut = _CUTS[kind[:-1] * 4 + kind[1:]]
        begins[1:] |= cut
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = word[edges]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    if spans:
        ends[:-1] |= cut
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = word[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = max(BLOCK_BYTES * 2, 1 << (n + 1).bit_length())
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values(separators, fold)[data] * _powers(size, _BASE)[:n], out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[begins]) * _powers(size, _BASE_INVERSE)[begins])
    return Words(hashes, np.searchsorted(begins, offsets), begins, ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    new = np.empty(len(values), bool)
    new[0] = True
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_hashes(words: Words, size: int, short: bool = True) -> Words:
    """Hash every run of ``size`` words within a text.

    With ``short``, a text of fewer words gives its whole sequence as one shingle.
    """
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    n = len(hashes)
    rolled = hashes.copy()
    for j in range(1, size):
        rolled *= _STEP
        rolled[: max(0, n - j)] += hashes[j:]
    keep = np.ones(n, bool)
    ends = first[1:]
    for j in range(1, size):
        at = ends - j
        keep[at[at >= first[:-1]]] = False
    sizes = np.maximum(counts - size + 1, 0)
    if short:
        for t in np.flatnonzero((counts > 0) & (counts < size)):
            value = np.uint64(counts[t])
            for h in hashes[first[t] : first[t + 1]]:
                value = np.uint64((int(value) * int(_STEP) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            keep[first[t]], rolled[first[t]], sizes[t] = True, value, 1
    return Words(mix(rolled[keep]), np.concatenate([[0], np.cumsum(sizes)]))
