"""Hashes of all words and word shingles of many texts at once, in numpy.

Words are runs of characters other than space and ASCII control white space
(tab to carriage return); A-Z count as a-z. All texts of a slice are hashed in
a few passes over their UTF-8 bytes. Hashes have 64 bits and are the same in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_random = np.random.Generator(np.random.PCG64(2024))
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` of about ``SLICE_BYTES`` each, a longer text on its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words start (one entry
    more than texts). A null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(bounds[0]), int(bounds[-1])
    if low == high:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    bounds = bounds - low
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a word can't cross into the next text
    edge[bounds] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``width`` words, and where each text's start.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none. Repeated shingles stay.
    """
    counts = np.diff(first)
    sums = np.zeros(len(words), np.uint64)
    for place in range(min(width, len(words))):
        sums[: len(words) - place] += words[place:] * _PLACES[place]
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    keep = np.arange(len(words)) - np.repeat(first[:-1], counts) < np.repeat(made, counts)
    for length in range(1, width):
        at = first[:-1][counts == length]
        sums[at] = sum((words[at + place] * _PLACES[place] for place in range(length)), np.uint64(length))
    return mix(sums[keep]), np.concatenate([[0], np.cumsum(made)])
