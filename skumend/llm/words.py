"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python loop per word.

A word is a run of bytes other than the ASCII white space ``\\x20`` and
``\\x09``-``\\x0D``; the letters A-Z are lower-cased first.  All functions work
on one Arrow batch at a time and cut it into slices of a few MB, so memory
stays bounded whatever the number or length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# One random 64-bit value per (lower-cased) byte; white space counts as zero.
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BYTE[_SPACE] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 text boundaries; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), ends


def slices(ends: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the texts into runs ``[first, last)`` of about ``size`` bytes; a longer text is a run of its own."""
    first, n = 0, len(ends) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        yield first, last
        first = last


def hashed_words(data: np.ndarray, ends: np.ndarray, places: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and for each text the number of words before it (n + 1 entries).

    With ``places`` also where each word starts and stops, in bytes after ``ends[0]``.
    """
    none = np.zeros(0, np.int64)
    raw = data[ends[0] : ends[-1]]
    ends = ends - ends[0]
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64), *([none, none] if places else [])
    inside = ~_SPACE[raw]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[ends[:-1][ends[:-1] < len(raw)]] = False
    first = inside & ~before
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, *([none, none] if places else [])
    # Position of each byte within its word gives the power of the rolling hash.
    word = np.cumsum(first) - 1
    word[: starts[0]] = 0
    place = np.arange(len(raw)) - starts[word]
    place[: starts[0]] = 0
    powers = np.full(int(place[inside].max()) + 1, _ODD)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place[~inside] = 0
    words = mix(np.add.reduceat(_BYTE[raw] * powers[place], starts))
    return (words, bounds, starts, starts + np.add.reduceat(inside.astype(np.int64), starts)) if places else (words, bounds)


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    words, bounds = hashed_words(data, ends)
    n = len(words)
    rolled = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        rolled[: n - i] = rolled[: n - i] * _ODD + mix(words[i:] + np.uint64(i + 1))
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for i in range(a, b):
                whole = mix(whole * _ODD + words[i])
            yield whole
