"""Packing token sequences of documents into as few training sequences of a fixed length as possible.

How many pieces have which length decides the packing, not which pieces they are.
So the plan is made from the histogram of lengths, which is small whatever the
number of documents.  Patterns of two or three lengths that fill a sequence exactly
are repeated as often as a non-negative least-squares fit to the histogram says;
what is left over is packed best fit first, longest pieces first.  Spark then
numbers the pieces by length and deals them to the planned places.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from numisma.llm.byte_runs import coded, column_bytes, slices
from numisma.operators.ordering import number_rows
from numisma.sources.tables import saved

CAPACITY = 2048
END_OF_DOCUMENT = 0
IDS = pa.list_(pa.uint32())
#: Stretches given to the tokenizer together; its results take far more memory than the ids.
ENCODED_AT_ONCE = 4096
REMEMBERED_BYTES = 1 << 26
FIT_STEPS = 200
LENGTH_WEIGHT = 1
#: Part of the fitted repeats that is used, so that pieces of all lengths are left to fill the other sequences.
FIT_SHARE = 0.5


# ---------------------------------------------------------------- tokens


_BYTES = np.arange(256)
_ALNUM = np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])
_SYMBOL = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_ALNUM
#: First bytes of the characters beyond ASCII among which there is white space.
_MAYBE_SPACE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def _safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where the tokenizer starts a token whatever stands further away, and where texts start.

    These are a space or line break between two visible characters, the
    character after such a line break, and a symbol after a letter or digit.
    Characters that might be white space beyond ASCII count as not visible.
    """
    gaps = np.flatnonzero((data == 0x20) | (data == 0x0A))
    gaps = gaps[(gaps > 2) & (gaps < len(data) - 1)]
    before, after = data[gaps - 1], data[gaps + 1]
    visible = (before > 0x20) & (after > 0x20) & ~_MAYBE_SPACE[after]
    visible &= (before < 0x80) | ~(_MAYBE_SPACE[data[gaps - 2]] | _MAYBE_SPACE[data[gaps - 3]])
    gaps = gaps[visible]
    symbols = np.flatnonzero(_ALNUM[data[:-1]] & _SYMBOL[data[1:]]) + 1
    cuts = np.sort(np.concatenate([offsets, gaps, gaps[data[gaps] == 0x0A] + 1, symbols]), kind="stable")
    return cuts[np.concatenate([[True], np.diff(cuts) > 0])]


class StretchEncoder:
    """A tokenizer that remembers the ids of stretches it has seen, up to ``REMEMBERED_BYTES``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.seen, self.ids = pa.array([], pa.binary()), pa.array([], IDS)

    def _tokens(self, stretches: pa.BinaryArray) -> list[pa.ListArray]:
        parts = []
        for at in range(0, len(stretches), ENCODED_AT_ONCE):
            texts = stretches.slice(at, ENCODED_AT_ONCE).cast(pa.string()).to_pylist()
            parts.append(pa.array([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], IDS))
        return parts

    def encode(self, distinct: pa.BinaryArray) -> np.ndarray:
        """Where each stretch's ids are in ``ids``."""
        if self.seen.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        place = pc.index_in(distinct, value_set=self.seen)
        new = distinct.filter(place.is_null())
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(self.seen) + np.arange(len(new))
        self.ids = pa.concat_arrays([self.ids, *self._tokens(new)])
        self.seen = pa.concat_arrays([self.seen, new])
        return place


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> StretchEncoder:
    return StretchEncoder(path)


def encode_texts(encoder: StretchEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, each text's followed by an end mark, and where each text's ids start."""
    data, offsets = column_bytes(texts)
    cuts = _safe_cuts(data, offsets)
    codes, distinct = coded(data, cuts)
    place = encoder.encode(distinct)
    ends = np.searchsorted(cuts, offsets[1:])
    codes = np.insert(place[codes], ends, len(encoder.ids))
    stretches = pa.concat_arrays([encoder.ids, pa.array([[END_OF_DOCUMENT]], IDS)])
    sizes = stretches.value_lengths().to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes[codes])])
    ids = stretches.take(pa.array(codes)).flatten().to_numpy()
    return ids, starts[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids, followed by an end mark, in pieces of at most ``capacity``.

    Only longer documents are cut; all their pieces but the first are full.
    Returns doc_id, piece (from 0), start (the document's ids before it) and ids,
    as little-endian unsigned 32-bit numbers.  A NULL or empty text is an end
    mark alone.  Strings of special tokens count as ordinary text.  Rows that
    share a doc_id, or have none, are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            ids, first = encode_texts(encoder(tokenizer_file), batch.column("_text"))
            lengths = np.diff(first)
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = lengths[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(0, end - capacity)
            bounds = 4 * (np.concatenate([[0], np.cumsum(end - start)])).astype(np.int32)
            parts = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), parts],
                ["_id", "piece", "start", "ids"],
            )

    source = docs.select(docs["doc_id"].alias("_id"), docs["text"].alias("_text"))
    schema = f"_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, ids binary"
    return source.mapInArrow(cut, schema).withColumnRenamed("_id", "doc_id")


# ---------------------------------------------------------------- the plan


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All rows of three ascending lengths that add up to ``capacity``; the first is 0 in patterns of two."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    low, middle = np.meshgrid(np.flatnonzero(present), np.flatnonzero(present[1:]) + 1, indexing="ij")
    high = capacity - low - middle
    fits = (low <= middle) & (middle <= high)
    fits[fits] = present[high[fits]]
    return np.stack([low[fits], middle[fits], high[fits]], axis=1)


def fitted_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern, so that the squared differences from the histogram become small.

    Differences weigh more the longer the pieces are, as short ones left over are
    easy to place.  Factors that are never negative move all repeats towards the
    fit at once.
    """
    weight = (np.arange(len(histogram)) / len(histogram)) ** LENGTH_WEIGHT

    def used(repeats):
        return sum(np.bincount(patterns[:, i], repeats, len(histogram)) for i in range(3))

    def over(values):
        return values[patterns].sum(axis=1)

    wanted = over(weight * histogram)
    repeats = wanted / max(1, len(patterns))
    for _ in range(FIT_STEPS):
        repeats = repeats * wanted / np.maximum(over(weight * used(repeats)), 1e-12)
    return repeats


def packing_plan(histogram: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) of sequences that together hold histogram[n] pieces of each length n.

    Of the fitted repeats, ``FIT_SHARE`` is used.  They are rounded so that their running sum stays within one of the fit's,
    and never beyond the pieces there are.
    """
    capacity, left = len(histogram) - 1, histogram.tolist()
    plan: list[tuple[int, tuple[int, ...]]] = []
    patterns = exact_patterns(np.flatnonzero(histogram[:-1]), capacity)
    whole = np.diff(np.floor(np.concatenate([[0], np.cumsum(FIT_SHARE * fitted_repeats(patterns, histogram))]) + 0.5)).astype(int)
    for i in np.flatnonzero(whole).tolist():
        lengths = tuple(n for n in patterns[i].tolist() if n)
        times = min([whole[i], *(left[n] // lengths.count(n) for n in lengths)])
        if times > 0:
            plan.append((int(times), lengths))
            for n in lengths:
                left[n] -= times
    return plan + best_fit(left)


def best_fit(left: list[int]) -> list[tuple[int, tuple[int, ...]]]:
    """Pack left[n] pieces of each length n, longest first, each where the least room stays; equal sequences at once."""
    capacity = len(left) - 1
    opened: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for n in range(capacity, 0, -1):
        rest = left[n]
        room = n
        while rest and room <= capacity:
            if not opened[room]:
                room += 1
                continue
            times, lengths = opened[room].pop()
            each = min(room // n, max(1, rest // times))
            taken = min(times, rest)
            if taken < times:
                opened[room].append((times - taken, lengths))
            opened[room - each * n].append((taken, lengths + (n,) * each))
            rest -= taken * each
        each = capacity // n
        if rest >= each:
            opened[capacity - each * n].append((rest // each, (n,) * each))
        if rest % each:
            opened[capacity - rest % each * n].append((1, (n,) * (rest % each)))
    return [group for groups in opened.values() for group in groups]


class Places:
    """For the pieces in order of length: which sequence, and where in it."""

    def __init__(self, histogram: np.ndarray, plan: list[tuple[int, tuple[int, ...]]]):
        following = (np.cumsum(histogram) - histogram).tolist()
        rows, sequence = [], 0
        for times, lengths in plan:
            offset = 0
            for n in lengths:
                rows.append((following[n], sequence, offset))
                following[n] += times
                offset += n
            sequence += times
        self.first, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T

    def find(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.first, place, "right") - 1
        return self.sequence[row] + place - self.first[row], self.offset[row]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Each sequence is filled from offset 0 without gaps.  All columns stay; they
    also break ties between pieces of equal length, so reruns agree.
    """
    pieces = saved(pieces, "token_pieces")
    counts = pieces.groupBy("length").agg(F.count("*").alias("n")).toPandas()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[counts["length"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    places = Places(histogram, packing_plan(histogram))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("_place").to_numpy() - 1)
            rest = batch.drop_columns(["_place"])
            yield rest.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    numbered = number_rows(pieces, ["length", *[c for c in pieces.columns if c != "length"]], "_place")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(deal, f"{columns}, sequence_id bigint, offset bigint")
