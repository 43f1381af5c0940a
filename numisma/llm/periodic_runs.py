"""Runs of words that repeat with a fixed period, and texts with each run collapsed to its first period.

A run repeats its period at least ``REPEATS`` times, so each of its words does,
too.  Words that occur less often cannot be in a run: they split the text.  Within
a part, words that were frequent in the whole may be rare, and split it again,
until nothing changes.  Little is left of ordinary text.  What survives is compared
with itself shifted by every lag that could be a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from numisma.llm.byte_runs import slices, split_words

REPEATS = 4
LEAST_WORDS = 6

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def frequent_segments(codes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches in which every word occurs at least ``REPEATS`` times."""
    place = np.arange(len(codes))
    part = np.repeat(np.arange(len(first) - 1), np.diff(first))
    while len(place):
        _, which, times = np.unique(part * (codes.max() + 1) + codes[place], return_inverse=True, return_counts=True)
        stay = times[which] >= REPEATS
        kept, parts = place[stay], part[stay]
        breaks = (np.diff(kept) != 1) | (np.diff(parts) != 0)
        part = np.concatenate([[0], np.cumsum(breaks)])[: len(kept)]
        long = np.bincount(part, minlength=1)[part] >= LEAST_WORDS
        if stay.all() and long.all():
            ends = np.flatnonzero(np.concatenate([breaks, [True]]))
            return list(zip(kept[np.concatenate([[0], ends[:-1] + 1])].tolist(), (kept[ends] + 1).tolist()))
        place, part = kept[long], part[long]
    return []


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = np.flatnonzero(a[at : at + step][: n - at] != b[at : at + step][: n - at])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return n


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in one segment.

    A run of period q is so long that one of the stretches of q words that start
    at a multiple of q is followed by the same q words.  Sums of the words, weighted by powers of
    an odd number, tell for all of them at once where that may be; then the words
    themselves are compared.
    """
    n = len(words)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    powers = np.full(n + 1, 0xD1342543DE82EF95, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers[:n])])
    found: list[tuple[int, int, int]] = []
    for q in range(1, n // REPEATS + 1):
        blocks = np.diff(sums[::q])
        likely = np.flatnonzero(blocks[:-1] * powers[q] == blocks[1:]) * q
        at = 0
        while at < len(likely):
            i = int(likely[at])
            known = next((s + m for s, m, p in found if q % p == 0 and s <= i and i + 2 * q <= s + m), None)
            if known is None:
                end = i + q + _agreeing(words[i:], words[i + q :])
                start = i - _agreeing(words[:i][::-1], words[: i + q][::-1])
                if end >= i + 2 * q and end - start >= max(LEAST_WORDS, REPEATS * q):
                    found.append((start, end - start, q))
            else:
                end = known
            at = max(at + 1, int(np.searchsorted(likely, end - 2 * q, "right")))
    return found


def text_runs(codes: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs of each text by start, then period; starts count words from 0 within the text."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in first[1:]]
    for start, end in frequent_segments(codes, first):
        text = int(np.searchsorted(first, start, "right")) - 1
        offset = start - int(first[text])
        runs[text] += [(offset + s, n, q) for s, n, q in segment_runs(codes[start:end])]
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    A run is a stretch of words with smallest period q (words q apart are equal),
    at least ``REPEATS`` * q and at least ``LEAST_WORDS`` words long, which no
    neighbouring word continues.  Returns for each row id_column, ``n_words``,
    ``runs`` (start, length, period) and ``collapsed``: the words, joined by one
    space, that no run contains after its first q words.

    A NULL or empty text has no runs and an empty collapsed text.  Rows with
    equal or NULL ids stay rows of their own; other columns are not read.
    """
    ids = docs.schema[id_column].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            words = split_words(batch.column("_text"))
            found = text_runs(words.codes, words.first)
            kept = np.ones(len(words.codes), bool)
            for offset, runs in zip(words.first.tolist(), found):
                for start, length, period in runs:
                    kept[offset + start + period : offset + start + length] = False
            ends = np.concatenate([[0], np.cumsum(kept)])[words.first]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.distinct.take(pa.array(words.codes[kept])))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in r] for r in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(np.diff(words.first)), pa.array(runs, RUNS), pc.binary_join(lists, b" ").cast(pa.string())],
                ["_id", "n_words", "runs", "collapsed"],
            )

    source = docs.select(docs[id_column].alias("_id"), docs[text_column].alias("_text"))
    schema = f"_id {ids}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return source.mapInArrow(read, schema).withColumnRenamed("_id", id_column)
