"""Splitting whole columns of texts into words at once, on the bytes of their Arrow buffers.

Each function handles all texts of a batch together, so a short text costs no
more per character than a long one.  A distinct word is held once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BATCH_BYTES = 1 << 23


@dataclass
class Words:
    """The words of several texts: text i has codes[first[i]:first[i + 1]], which point into ``distinct``."""

    first: np.ndarray
    codes: np.ndarray
    distinct: pa.BinaryArray


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts; a NULL text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices whose texts hold few bytes; a longer text makes a slice by itself."""
    for batch in batches:
        _, offsets = column_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def coded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
    """A code for each stretch between neighbouring bounds, and the distinct stretches."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    stretches = pa.BinaryArray.from_buffers(pa.binary(), max(0, len(bounds) - 1), buffers).dictionary_encode()
    return stretches.indices.to_numpy(zero_copy_only=False), stretches.dictionary


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """The longest stretches of bytes that are ``inside``, none crossing from one text into the next."""
    steps = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    joints = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    joints = joints[inside[joints - 1] & inside[joints]]
    starts = np.sort(np.concatenate([np.flatnonzero(steps == 1), joints]))
    ends = np.sort(np.concatenate([np.flatnonzero(steps == -1), joints]))
    codes, distinct = coded(data, np.stack([starts, ends], axis=1).ravel())
    return Words(np.searchsorted(starts, offsets), codes[::2], distinct)


def split_words(texts: pa.Array) -> Words:
    """Words as in ``numisma.llm.words``: all but the six ASCII white-space characters."""
    data, offsets = column_bytes(texts)
    return words_of(data, offsets, ~SPACE[data])
