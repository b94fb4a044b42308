"""Words and word shingles of whole Arrow batches of text, as numpy arrays.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Texts lie one after another in one byte array, and every step works on that
array at once, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows with about SLICE_BYTES of text; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, end) of every word; no word spans two texts.  ``blank`` tells the bytes between words."""
    inside = ~blank[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, A-Z read as a-z if ``fold_case``."""
    values = _BYTE_VALUE[_FOLD[data] if fold_case else data]
    values *= _power_table(_ODD, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingles(text: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of ``size`` words; a shorter text gives one run of all its words."""
    if not len(words):
        return text, words
    n = np.bincount(text)
    first = np.concatenate(([0], np.cumsum(n)[:-1]))
    whole = np.flatnonzero(n >= size)
    starts = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else whole[:0]
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(size):
        hashes = mix(hashes + words[starts + k])
    short = np.flatnonzero((n > 0) & (n < size))
    rest = n[short].astype(np.uint64)
    for k in range(size - 1):
        more = n[short] > k
        rest[more] = mix(rest[more] + words[first[short[more]] + k])
    if len(short):
        at, hashes = np.concatenate((text[starts], short)), np.concatenate((hashes, rest))
        order = np.argsort(at, kind="stable")
        return at[order], hashes[order]
    return text[starts], hashes


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without a word."""
    for _, data, offsets in text_slices(column):
        text, starts, ends = word_spans(data, offsets)
        text, hashes = shingles(text, word_hashes(data, starts, ends), size)
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])
