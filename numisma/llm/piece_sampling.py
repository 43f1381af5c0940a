"""Sampled SentencePiece segmentations without replacement, by perturbed A-star search over the lattice.

Pieces never run across the start of a word, so a text's lattice is a chain of
word lattices, which are built once per distinct word.  Every arc holds its
probability given its start, so a segmentation is drawn from left to right.

The search keeps sets of segmentations that share their first pieces.  Each set
has the largest Gumbel-perturbed log-probability of its members, drawn from the
set's whole mass below the value of the set that it was cut from.  Taking the
best set, drawing its best member and cutting the rest into sets again yields
distinct segmentations in the order of their perturbed values: an exact sample
without replacement.  The value of the best set left over gives the probability
with which each sampled segmentation is included.
"""

from __future__ import annotations

import collections
import functools
import heapq
import itertools
import math
import random
import re
import sys
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
STAND_IN = "\udfff"
UNIT = re.compile(f"{SPACE}?[^{SPACE}\n]+|{SPACE}|\n")
MOST_NODES = 200_000


class Lattices:
    """Word lattices of one model in flat arrays; the arcs of a node follow each other."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = {model.id_to_piece(i): i for i in pieces}
        rank = {p: i for i, p in enumerate(sorted(names, key=lambda p: -model.get_score(names[p])))}
        total = math.log(sum(1 / (r + 2) for r in rank.values()))
        self._plant({p: (i, -math.log(rank[p] + 2) - total) for p, i in names.items() if SPACE not in p[1:]})
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_score = -math.log(size) - 1
        self.clear()

    def _plant(self, pieces: dict[str, tuple[int, float]]) -> None:
        """Store the pieces as a tree of their beginnings.

        The branches of all beginnings share one table.  That of beginning b for
        a character stands at ``shift[b]`` plus the character's number, and
        ``parent`` tells whether what stands there is a branch of b.
        """
        branches: dict[str, list[str]] = {}
        for beginning in {p[:n] for p in pieces for n in range(1, len(p) + 1)}:
            branches.setdefault(beginning[:-1], []).append(beginning)
        number = {b: i for i, b in enumerate(["", *sorted(b for found in branches.values() for b in found)])}
        kinds = {c: i for i, c in enumerate(sorted({b[-1] for b in number if b}), 1)}
        room = 8 * len(number)
        branch, shift = [0] * (room + len(kinds) + 1), [0] * len(number)
        draw = random.Random(1)
        for b in sorted(branches, key=lambda b: (-len(branches[b]), b)):
            places = [kinds[child[-1]] for child in branches[b]]
            at = 0
            while any(branch[at + k] for k in places):
                at = draw.randrange(room)
            shift[number[b]] = at
            for k, child in zip(places, branches[b], strict=True):
                branch[at + k] = number[child]
        self.kind = np.zeros(sys.maxunicode + 1, np.int32)
        self.kind[[ord(c) for c in kinds]] = list(kinds.values())
        self.branch, self.shift = np.array(branch, np.int32), np.array(shift, np.int32)
        self.parent = np.array([-1, *(number[b[:-1]] for b in list(number)[1:])], np.int32)
        self.piece = np.array([pieces.get(b, (-1, 0.0))[0] for b in number], np.int32)
        self.score = np.array([pieces.get(b, (-1, 0.0))[1] for b in number])

    def clear(self) -> None:
        self.nodes = self.built = 0
        self.starts = collections.defaultdict(itertools.count().__next__)
        self.arrays = [np.zeros(0, t) for t in (float, float, np.int32, np.int32, np.int32)]
        self.heads = np.zeros(1, np.int64)

    def first_nodes(self, text: str) -> np.ndarray:
        """The first node of every unit of a text."""
        units = UNIT.findall(SPACE + text.replace(SPACE, STAND_IN).replace(" ", SPACE)) if text else []
        return np.fromiter(map(self.starts.__getitem__, units), np.int64, len(units))

    def flush(self) -> None:
        """Build the lattices of the units that are new since the last call."""
        count = len(self.starts) - self.built
        if count:
            units = list(itertools.islice(reversed(self.starts), count))[::-1]
            self.arrays = [np.concatenate(both) for both in zip(self.arrays, self._arcs(units), strict=True)]
            self.built += count
            self.starts.default_factory = itertools.count(self.nodes).__next__

    def _arcs(self, units: list[str]) -> list[np.ndarray]:
        """Reach, log-probability, end, piece and node of every arc of new units; ``heads`` gets the first arc of each node.

        The first nodes of all units come first.  The others follow by their
        distance from the end of their unit, so one step weighs all nodes of a
        distance, whatever the number of units.
        """
        length = np.fromiter(map(len, units), np.int64, len(units))
        place = np.empty(len(units), np.int64)
        place[np.argsort(-length, kind="stable")] = np.arange(len(units))
        # how many units have a node, other than their first, at distance 1, 2, ...
        width = len(units) - np.cumsum(np.bincount(length))[1:-1]
        edge = len(units) + np.concatenate([[0], np.cumsum(width)])
        total = int(edge[-1])
        distance = np.repeat(np.cumsum(length), length) - np.arange(total)
        unit = np.repeat(np.arange(len(units)), length)
        node = np.where(distance == length[unit], unit, edge[np.minimum(distance, len(edge) - 1) - 1] + place[unit])
        after = np.full(total, -1)
        inner = distance > 1
        after[node[inner]] = node[1:][inner[:-1]]
        code = np.empty(total, np.int64)
        code[node] = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)

        kind = self.kind[code]
        start = at = np.arange(total)
        state = np.zeros(total, np.int32)
        single = np.zeros(total, bool)
        found = []
        while len(start):
            branch = self.branch[self.shift[state] + kind[at]]
            on = np.flatnonzero(self.parent[branch] == state)
            start, state, at = start[on], branch[on], after[at[on]]
            whole = np.flatnonzero(self.piece[state] >= 0)
            if not found:
                single[start[whole]] = True
            found.append((start[whole], at[whole], self.piece[state[whole]], self.score[state[whole]]))
            on = np.flatnonzero(at >= 0)
            start, state, at = start[on], state[on], at[on]
        # a character that is no piece is spelled in bytes
        own = np.flatnonzero(~single)
        spelled = np.where(code[own] == ord(STAND_IN), ord(SPACE), code[own])
        n_bytes = 1 + (spelled > 0x7F) + (spelled > 0x7FF) + (spelled > 0xFFFF)
        byte = np.where(n_bytes == 1, self.bytes[spelled & 0x7F], -1 - spelled)
        found.append((own, after[own], byte, self.byte_score * n_bytes))
        start, end, piece, score = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(start, kind="stable")
        start, end, piece, score = start[order], end[order], piece[order], score[order]

        first = np.searchsorted(start, np.arange(total + 1))
        mass = np.zeros(total + 1)  # of all ways from a node to the end; the last is for the end itself
        for lo, hi in [*itertools.pairwise(edge.tolist()), (0, len(units))]:
            a, b = first[lo], first[hi]
            heads = first[lo:hi] - a
            ways = score[a:b] + mass[end[a:b]]
            top = np.maximum.reduceat(ways, heads)
            mass[lo:hi] = top + np.log(np.add.reduceat(np.exp(ways - top[start[a:b] - lo]), heads))
        log = score + mass[end] - mass[start]
        reach = np.cumsum(np.exp(log))
        reach -= np.concatenate([[0.0], reach])[first[start]]
        reach[first[1:] - 1] = 1.0
        self.heads = np.concatenate([self.heads, self.heads[-1] + first[1:]])
        arcs = [reach, log, np.where(end < 0, -1, end + self.nodes), piece, start + self.nodes]
        self.nodes += total
        return [c.astype(a.dtype, copy=False) for c, a in zip(arcs, self.arrays, strict=True)]

    def follow(self, starts: list[tuple]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Draw arcs from nodes to the ends of their units, for many texts in one go.

        A text gives its nodes, the ascending numbers of their units and its
        generator, and gets its arcs in text order and the unit of each.
        """
        reach, _, ends, _, _ = self.arrays
        every = np.arange(len(starts))
        node = np.concatenate([s[0] for s in starts])
        text = np.repeat(every, [len(s[0]) for s in starts])
        place = np.arange(len(node))
        arcs, places = [], []
        while len(node):
            sizes = np.bincount(text, minlength=len(starts)).tolist()
            chance = np.concatenate([draw.random(n) for (_, _, draw), n in zip(starts, sizes, strict=True)])
            arc = self.heads[node]
            on = np.flatnonzero(reach[arc] <= chance)
            while len(on):
                arc[on] += 1
                on = on[reach[arc[on]] <= chance[on]]
            arcs.append(arc)
            places.append(place)
            node = ends[arc]
            on = np.flatnonzero(node >= 0)
            node, text, place = node[on], text[on], place[on]
        if not arcs:
            return [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(starts)
        place = np.concatenate(places)
        order = np.argsort(place, kind="stable")
        arc, place = np.concatenate(arcs)[order], place[order]
        unit = np.concatenate([s[1] for s in starts])[place]
        cuts = np.searchsorted(place, np.cumsum([0, *(len(s[0]) for s in starts)])).tolist()
        return [(arc[a:b], unit[a:b]) for a, b in itertools.pairwise(cuts)]

    def ids(self, arcs: np.ndarray) -> np.ndarray:
        found = self.arrays[3][arcs]
        if len(found) and found.min() < 0:
            spelled = {p: self.bytes[list(chr(-1 - p).encode())] for p in set(found[found < 0].tolist())}
            cuts = np.flatnonzero(found < 0)
            parts = np.split(found, np.sort(np.concatenate([cuts, cuts + 1])))
            parts[1::2] = [spelled[int(p[0])] for p in parts[1::2]]
            found = np.concatenate(parts)
        return found


@functools.cache
def worker_lattices(model_file: str) -> Lattices:
    """The lattices that all tasks of a Python worker share, as reading a model takes long."""
    return Lattices(model_file)


def sample_segmentations(lattices: Lattices, first: np.ndarray, k: int, seed: int) -> list[tuple]:
    """Up to k distinct segmentations (piece ids, log-probability, inclusion probability), best perturbed value first."""
    return sample_texts(lattices, [first], k, [seed])[0]


def sample_texts(lattices: Lattices, firsts: list[np.ndarray], k: int, seeds: list[int]) -> list[list[tuple]]:
    """``sample_segmentations`` of many texts, whose searches draw their arcs together."""
    searches = [search(lattices, first, k, seed) for first, seed in zip(firsts, seeds, strict=True)]
    found: list = [None] * len(searches)
    waiting = {i: next(s) for i, s in enumerate(searches)}
    while waiting:
        drawn = lattices.follow(list(waiting.values()))
        for i, arcs in zip(list(waiting), drawn, strict=True):
            try:
                waiting[i] = searches[i].send(arcs)
            except StopIteration as end:
                found[i] = end.value
                del waiting[i]
    return found


def search(lattices: Lattices, first: np.ndarray, k: int, seed: int) -> Generator[tuple, tuple, list[tuple]]:
    """The search in one text; it yields what ``Lattices.follow`` takes for a text, and is sent what that returns."""
    draw = np.random.default_rng(seed & (2**64 - 1))
    _, logs, ends, _, nodes = lattices.arrays
    heads = lattices.heads
    every = np.arange(len(first))
    none = np.zeros(0, np.int64)
    # value, tie-break, path and its units, place of the cut, arcs already taken there
    queue = [(math.log(draw.standard_exponential()), 0, none, none, -1, ())]
    found, made = [], 0
    while queue and len(found) < k:
        value, _, path, units, cut, taken = heapq.heappop(queue)
        if cut < 0:
            path, units = yield first, every, draw
            cut, barred = 0, 0.0
        else:
            node = nodes[path[cut]]
            lo, hi = heads[node], heads[node + 1]
            chance = np.exp(logs[lo:hi])
            chance[np.array(taken) - lo] = 0
            arc = lo + int(np.searchsorted(np.cumsum(chance), draw.random() * chance.sum(), "right"))
            arc = min(arc, lo + int(np.flatnonzero(chance)[-1]))
            barred = float(np.exp(logs[list(taken)]).sum())
            later = every[units[cut] + 1 :]
            rest = (np.append(ends[arc], first[later]), np.append(units[cut], later)) if ends[arc] >= 0 else (first[later], later)
            tail, tail_units = yield *rest, draw
            path = np.concatenate([path[:cut], [arc], tail])
            units = np.concatenate([units[: cut + 1], tail_units])
        log = logs[path]
        found.append((path, float(log.sum()), -value))
        if len(path):
            left = -np.expm1(log[cut:])
            left[0] -= barred
            open_ = np.flatnonzero(left > 1e-12)
            mass = (np.cumsum(log) - log)[cut:][open_] + np.log(left[open_])
            below = mass - np.log(np.exp(np.minimum(mass + value, 700)) + draw.standard_exponential(len(mass)))
            most = k + 1 - len(found)
            best = np.argpartition(-below, most)[:most] if most < len(below) else np.arange(len(below))
            for i in best[np.argsort(-below[best])].tolist():
                made += 1
                place = cut + int(open_[i])
                barred_there = (*taken, int(path[place])) if place == cut else (int(path[place]),)
                heapq.heappush(queue, (-float(below[i]), made, path, units, place, barred_there))
    limit = -queue[0][0] if queue else -math.inf
    chance = [1.0 if limit == -math.inf else -math.expm1(-math.exp(min(700, p - limit))) for _, p, _ in found]
    return [(lattices.ids(path), p, c) for (path, p, _), c in zip(found, chance, strict=True)]


def decode(model_file: str, ids: list[int]) -> str:
    """The text that a segmentation stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    out = b"".join(
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
        for i in ids
    )
    return out.decode()[1:]


def sampled_pieces(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", samples: int = 2, seed: int = 3
) -> DataFrame:
    """Rows (id_col, sample, n_pieces, log_prob, inclusion, pieces), ``samples`` per document with as many segmentations.

    The draw depends on ``seed`` and the id alone, so a rerun gives the same
    pieces.  A NULL or empty text has one segmentation, without pieces.  The
    model file must be readable by every executor under the same path.
    """
    names = ["id", "sample", "n_pieces", "log_prob", "inclusion", "pieces"]
    types = [None, pa.int32(), pa.int64(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = worker_lattices(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                if lattices.nodes > MOST_NODES:
                    lattices.clear()
                first = [lattices.first_nodes(t.as_py() or "") for t in part.column(2)]
                lattices.flush()
                found = sample_texts(lattices, first, samples, part.column(1).to_pylist())
                rows = [
                    (own, n, len(ids), p, c, ids)
                    for own, sampled in zip(part.column(0).to_pylist(), found, strict=True)
                    for n, (ids, p, c) in enumerate(sampled, 1)
                ]
                *columns, pieces = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, pieces)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pieces), pa.int32()))
                plain = [pa.array(c, t) for c, t in zip(columns, [part.column(0).type, *types[1:]], strict=True)]
                yield pa.RecordBatch.from_arrays([*plain, lists], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, sample int, n_pieces bigint, log_prob double, inclusion double, pieces array<int>"
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), text_col)
    return keyed.mapInArrow(run, schema).withColumnRenamed("id", id_col)
