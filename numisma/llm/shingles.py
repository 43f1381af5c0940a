"""Sets of hashed word n-grams, computed on whole batches of text with numpy.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  A text with fewer than n
words has one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``size`` places."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES + 4096)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _block_words(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a block that cuts no word."""
    space = np.ones(len(block) + 2, bool)
    space[1:-1] = _IS_SPACE[block]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = _power_tables(len(block) + 1)
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[block] * power[: len(block)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and for each text the index of its first word (one more at the end)."""
    joined = b" ".join(texts)
    data = np.frombuffer(joined, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            ahead = np.flatnonzero(_IS_SPACE[data[end : end + 4096]])
            end = end + int(ahead[0]) if len(ahead) else min(end + 4096, len(data))
        s, h = _block_words(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each text its distinct shingles of ``words`` words as sorted signed 64-bit hashes."""
    h, first = word_hashes(texts)
    full = max(0, len(h) - words + 1)
    grams = np.zeros(full, np.uint64)
    for i in range(words):
        grams += h[i : i + full] * _PLACES[i]
    grams = mixed(grams).view(np.int64)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(grams[a : b - words + 1]))
        elif b > a:
            short = np.sum(h[a:b] * _PLACES[: b - a], dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([short])).view(np.int64))
        else:
            out.append(np.zeros(0, np.int64))
    return out


def text_slices(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of rows of a string column holding about ``most`` bytes each: first row and texts (NULL: empty)."""
    column = column.cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8))
    at = 0
    while at < len(column):
        filled = np.cumsum(sizes[at:])
        n = max(1, int(np.searchsorted(filled, most, "right")))
        yield at, [t or b"" for t in column.slice(at, n).to_pylist()]
        at += n
