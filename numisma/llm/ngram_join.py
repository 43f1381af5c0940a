"""Join of near-equal texts on the Jaccard similarity of their word n-grams, through groups of similar sets.

Texts with equal shingle sets form one class, and all later work is on classes:

1. The shingles of every class are dealt to parts by their hash, to a few more
   parts than two similar sets have differing shingles.  So two similar sets have
   a part in common, and sets that are not similar rarely do.
2. Each class is compared with the one class that most of its parts name: the
   first that has the part.  Those that match form groups of similar sets.
3. The groups are the columns of a token-group matrix, whose rows are shingles
   hashed to ``MATRIX_ROWS``: each column marks the union of its members'
   shingles (in divisions of a bounded number of members).  The rows that a class
   marks and a column does not bound the class's overlap with every member.
4. Where a part is common to several groups, their classes are held against the
   columns.  Only groups whose bound reaches the threshold are opened.  Their
   members are compared by their own marks first, and whole sets are read for the
   pairs that this leaves.

The links found connect the same classes as all links would, because pairs that
are already in one group are the only ones left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numisma.llm.shingles import mixed, shingle_sets, text_slices
from numisma.llm.storage import key_bitmap
from numisma.operators.components import components
from numisma.sources.tables import WorkTables, saved

#: Number of classes from which on those with a common part are compared in several blocks.
FREQUENT = 4096
PART_MEMBERS = 64
#: Parts are shuffled in so many turns, each with a share of the keys, so that less disk is in use at once.
KEY_SLICES = 4
MATRIX_ROWS = 2048


def _size_levels(percent: int) -> np.ndarray:
    """Least set size of each level; two similar sets are of one level or of neighbouring ones."""
    levels = [1]
    while levels[-1] < 1 << 40:
        levels.append(levels[-1] * 100 // percent + 1)
    return np.array(levels)


def _fingerprint(tokens: np.ndarray) -> int:
    """One 64-bit value of a whole set, whatever its order."""
    total = np.sum(mixed(tokens.view(np.uint64)), dtype=np.uint64) + np.uint64(len(tokens))
    return int(mixed(np.array([total])).view(np.int64)[0])


def _marks(sets: list[np.ndarray]) -> pa.Array:
    """For each set the matrix rows of its shingles, one bit a row."""
    marked = np.zeros((len(sets), MATRIX_ROWS), bool)
    for row, tokens in zip(marked, sets, strict=True):
        row[tokens & (MATRIX_ROWS - 1)] = True
    return pa.array(list(np.packbits(marked, axis=1, bitorder="little").view(np.int64)), pa.list_(pa.int64()))


def _signed_documents(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per row: id, set size, class and marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                sets = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_fingerprint(s) for s in sets], pa.int64()),
                        _marks(sets),
                    ],
                    names=["id", "n", "class", "marks"],
                )

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id bigint, n bigint, class bigint, marks array<bigint>"
    )


def _set_parts(tokens: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a sorted set, of which it shares at least one with every other set similar enough.

    ``levels`` holds the least size of each level.  A set is dealt out once for
    its own level and once for the next, where it meets larger sets.  Equal parts
    outnumber the empty ones of most sets, which then need not show these.
    """
    place = (tokens.view(np.uint64) ^ np.uint64(1 << 63)) >> np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens.view(np.uint64), dtype=np.uint64)])
    own = int(np.searchsorted(levels, len(tokens), "right")) - 1
    found = [np.zeros(0, np.uint64)]
    for level in (own, own + 1):
        differing = 2 * (int(levels[level + 1]) - 1) * (100 - percent) // (100 + percent)
        if differing:  # else similar sets are equal
            spare = 1 + differing // 16
            number = np.arange(differing + spare + 2, dtype=np.uint64)
            edges = np.searchsorted(place, (number << np.uint64(32)) // number[-1])
            parts = mixed(sums[edges[1:]] - sums[edges[:-1]] + mixed(number[:-1] + np.uint64(level << 40)))
            filled = edges[1:] > edges[:-1]
            found.append(parts[filled] if len(parts) - np.count_nonzero(filled) <= spare else parts)
    return np.concatenate(found).view(np.int64)


def _class_parts(docs: DataFrame, text_col: str, words: int, percent: int) -> DataFrame:
    """Rows (key, class) of the parts of every text's set."""
    levels = _size_levels(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                sets = {_fingerprint(s): s for s in shingle_sets(texts, words) if len(s)}
                parts = [_set_parts(s, levels, percent) for s in sets.values()]
                classes = np.repeat(np.array(list(sets), np.int64), [len(p) for p in parts])
                keys = np.concatenate([np.zeros(0, np.int64), *parts])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(classes)], names=["key", "class"])

    return docs.select(text_col).mapInArrow(run, "key bigint, class bigint")


def _whole_sets(docs: DataFrame, text_col: str, words: int, wanted: np.ndarray) -> DataFrame:
    """Rows (class, tokens) of the texts whose class has its bit in ``wanted``."""
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(bits.value).view(bool)
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                found = {f: s for s in shingle_sets(texts, words) if marked[(f := _fingerprint(s)) & (len(marked) - 1)]}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))],
                    names=["class", "tokens"],
                )

    return docs.select(text_col).mapInArrow(run, "class bigint, tokens array<bigint>")


def _similar(a: str, b: str, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _marked_rows(a: str, b: str, combine: Callable[[Column, Column], Column]) -> Column:
    """Number of matrix rows left when the marks of two columns are combined."""
    counts = F.zip_with(a, b, lambda x, y: F.bit_count(combine(x, y)))
    return F.aggregate(counts, F.lit(0), lambda total, n: total + n)


def _similar_pairs(
    work: WorkTables, docs: DataFrame, pairs: DataFrame, classes: DataFrame, text_col: str, words: int, percent: int, label: str
) -> DataFrame:
    """Those pairs (a, b) of classes that are similar enough.

    Rows that only one of two sets marks are shingles that only one of them has,
    so most pairs are ruled out before whole sets are read.
    """
    own, other = (classes.select(*[F.col(c).alias(f"{x}_{c}") for c in ("class", "n", "marks")]) for x in "ab")
    differ = _marked_rows("a_marks", "b_marks", lambda x, y: x.bitwiseXOR(y))
    close = pairs.join(own, F.col("a") == F.col("a_class")).join(other, F.col("b") == F.col("b_class"))
    close = close.where(differ * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent))
    close = work.save(close.select("a", "b"), "close")
    wanted = key_bitmap(close.select("a").union(close.select("b")), "a")
    sets = work.save(_whole_sets(docs, text_col, words, wanted).dropDuplicates(["class"]), "sets")
    whole = close.join(sets.withColumnsRenamed({"class": "a", "tokens": "a_tokens"}), "a")
    whole = whole.join(sets.withColumnsRenamed({"class": "b", "tokens": "b_tokens"}), "b")
    similar = work.save(whole.where(_similar("a_tokens", "b_tokens", percent)).select("a", "b"), label)
    work.drop("close", "sets")
    return similar


def _matrix(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Columns (group, part, column) of the token-group matrix, for groups of several classes."""
    words = classes.join(groups, "class").select("group", "part", F.posexplode("marks").alias("place", "word"))
    words = words.groupBy("group", "part", "place").agg(F.bit_or("word").alias("word"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))
    return words.groupBy("group", "part").agg(in_order.getField("word").alias("column"))


def _opened_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Rows (class, group, part) of the classes and columns with a common key where the marks allow a similar member.

    A row of ``rows`` is a class, a column of the token-group matrix, or both
    where a group has one member.  A class only meets columns of lower groups.
    """

    def compared(r: dict[str, np.ndarray]) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, np.any([r[c][1:] != r[c][:-1] for c in ("key", "low", "high")], axis=0)])
        end = np.repeat(np.r_[starts[1:], len(r["key"])], np.diff(np.r_[starts, len(r["key"])]))
        at, step, found = np.arange(len(end)), 0, [np.zeros((2, 0), np.int64)]
        while len(at):
            step += 1
            at = at[at + step < end[at]]
            a, b = at, at + step
            apart = (r["tile"][a] != r["tile"][b]) | (r["low"][a] == r["high"][a])
            ok = apart & (r["is_column"][a] > 0) & (r["is_class"][b] > 0) & (r["group"][a] < r["group"][b])
            a, b = a[ok], b[ok]
            n, e_n = r["n"][b], r["n"][a]
            missing = np.bitwise_count(r["marks"][b] & ~r["marks"][a]).sum(axis=1, dtype=np.int64)
            more = np.bitwise_count(r["marks"][a] & ~r["marks"][b]).sum(axis=1, dtype=np.int64)
            one = (missing + more) * (100 + percent) <= (n + e_n) * (100 - percent)
            one &= 100 * np.minimum(n, e_n) >= percent * np.maximum(n, e_n)
            ok = np.where(r["is_class"][a] > 0, one, 100 * missing <= (100 - percent) * n)
            found.append(np.stack([a[ok], b[ok]]))
        a, b = np.concatenate(found, axis=1)
        columns = np.unique(np.stack([r["class"][b], r["group"][a], r["part"][a]]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["class", "group", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                new = {c: batch.column(c).to_numpy() for c in batch.schema.names if c != "marks"}
                new["marks"] = batch.column("marks").flatten().to_numpy().reshape(batch.num_rows, -1)
                rows = {c: np.concatenate([held[c], v]) for c, v in new.items()} if held else new
                last = np.all([rows[c] == rows[c][-1] for c in ("key", "low", "high")], axis=0)
                whole = len(last) - np.count_nonzero(last)
                held = {c: v[whole:] for c, v in rows.items()}
                if whole:
                    yield compared({c: v[:whole] for c, v in rows.items()})
        if held:
            yield compared(held)

    tiles = rows.withColumn("tile", F.pmod(F.xxhash64("class", "group", "part"), "blocks"))
    cells = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("blocks", "other")
    ordered = cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "group")
    return ordered.mapInArrow(run, "class bigint, group bigint, part bigint").distinct()


def similar_classes(
    work: WorkTables, docs: DataFrame, classes: DataFrame, text_col: str, words: int, percent: int
) -> DataFrame:
    """Links (a, b) between classes that connect every two classes similar enough, directly or through others."""
    parts = work.save(_class_parts(docs, text_col, words, percent), "parts")
    shared = None
    for i in range(KEY_SLICES):
        own = parts.where(F.pmod("key", F.lit(KEY_SLICES)) == i)
        hubs = own.groupBy("key").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub < last")
        own = work.save(own.join(hubs.select("key", "hub"), "key").distinct(), f"shared-{i}")
        shared = shared.union(own) if shared else own
    work.drop("parts")
    nearest = shared.where("class <> hub").groupBy("class", "hub").count().groupBy("class")
    nearest = nearest.agg(F.max(F.struct("count", "hub")).getField("hub").alias("b")).withColumnRenamed("class", "a")
    first = _similar_pairs(work, docs, nearest, classes, text_col, words, percent, "similar-nearest")

    groups = components(first).withColumnsRenamed({"node": "class", "root": "group"})
    divisions = groups.groupBy("group").agg(F.ceil(F.count("*") / PART_MEMBERS).alias("parts"))
    part = F.pmod(F.xxhash64("class"), "parts").alias("part")
    groups = work.save(groups.join(divisions, "group").select("class", "group", part), "groups")
    placed = shared.select("key", "class").join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    several = placed.groupBy("key").agg(
        F.min("group").alias("lowest"), F.max("group").alias("highest"), F.ceil(F.count("*") / FREQUENT).alias("blocks")
    )
    placed = work.save(placed.join(several.where("lowest < highest"), "key"), "placed")
    work.drop(*(f"shared-{i}" for i in range(KEY_SLICES)))

    alone = F.col("part").isNull()
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    members = placed.where(alone | (F.col("group") > F.col("lowest"))).join(classes, "class").select(
        "key", "blocks", "group", F.lit(-1).cast("bigint").alias("part"), "class", "n",
        one.alias("is_class"), alone.cast("bigint").alias("is_column"), "marks",
    )
    columns = placed.where(~alone & (F.col("group") < F.col("highest"))).select("key", "blocks", "group", "part").distinct()
    columns = columns.join(_matrix(classes, groups), ["group", "part"]).select(
        "key", "blocks", "group", "part", none.alias("class"), none.alias("n"),
        none.alias("is_class"), one.alias("is_column"), F.col("column").alias("marks"),
    )
    opened = work.save(_opened_groups(members.union(columns), percent), "opened")
    work.drop("placed")
    second = opened.withColumnRenamed("class", "a").join(groups.withColumnRenamed("class", "b"), ["group", "part"])
    second = second.select("a", "b").union(opened.where("part < 0").select("class", "group"))
    second = _similar_pairs(work, docs, second, classes, text_col, words, percent, "similar-opened")
    work.drop("groups", "opened")
    return first.union(second)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row (id_col, n_shingles, component_id) per row of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id reachable through links, the row's own included.  A NULL, empty
    or blank text has no shingles and is linked with nothing.  A NULL id is kept
    and never represents a group that has another id.  Rows that repeat an id
    are compared each by its own text.  An empty table gives an empty result.
    """
    work = WorkTables(docs.sparkSession)
    signed = work.save(_signed_documents(docs, id_col, text_col, words), "signed")
    classes = work.save(signed.where("n > 0").select("class", "n", "marks").dropDuplicates(["class"]), "classes")
    signed = work.save(signed.select("id", "n", "class"), "documents")
    work.drop("signed")
    links = similar_classes(work, docs, classes, text_col, words, percent)
    roots = components(links).withColumnsRenamed({"node": "class"})
    work.drop("classes", "similar-nearest", "similar-opened")
    rows = signed.join(roots, "class", "left")
    rows = rows.withColumn("root", F.coalesce("root", "class"))
    least = rows.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    return rows.join(least, "root", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"),
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the lowest id; columns stay as they are.

    Rows that share an id, or have none, are compared each by its own text; one
    without an id stays only if its whole group has none.  Rows that repeat both
    id and text count once.  Documents without words are kept.
    """
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    groups = near_duplicate_groups(keyed, "_row", text_col).distinct()
    rows = keyed.select("_row", F.col(id_col).alias("_id")).distinct().join(groups, "_row")
    lowest = F.min(F.struct(F.col("_id").isNull(), "_id", "_row"))
    first = rows.where("n_shingles > 0").groupBy("component_id").agg(lowest.alias("first")).select("first._row", "first._id")
    stay = saved(first.union(rows.where("n_shingles = 0").select("_row", "_id")), "one-per-group")
    same = (keyed["_row"] == stay["_row"]) & keyed[id_col].eqNullSafe(stay["_id"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["_row", id_col]).select(docs.columns)
