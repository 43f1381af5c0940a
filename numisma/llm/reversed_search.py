"""Ranked lexical search with many queries at once: documents stream past an index of the queries' terms.

Usually the documents are indexed and each query looks into that index.  Here the
queries, called items, are few and the documents many, so the items' terms are
indexed and every task holds that index.  A task counts in its documents only terms
that some item has, and keeps a bounded list of the best documents of each item.
In the end the lists of all tasks are merged.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numisma.llm.byte_runs import Words, column_bytes, slices, words_of

TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Items whose texts take more than this are searched for in several passes over the documents.
PASS_BYTES = 1 << 24
#: Items and documents that are scored in one step.
ITEMS, DOCUMENTS = 256, 512
#: Groups in which the lists of all tasks are merged before they meet, per item.
MERGE_GROUPS = 256


def split_terms(texts: pa.Array) -> Words:
    """Terms: stretches of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    data, offsets = column_bytes(texts)
    return words_of(LOWER[data], offsets, TERM_BYTES[data])


class ItemIndex:
    """The items' distinct terms, and for each group of items how often each item has which term."""

    def __init__(self, texts: pa.Array):
        words = split_terms(texts)
        codes, places = np.unique(words.codes, return_inverse=True)
        self.size, self.terms = len(texts), words.distinct.take(pa.array(codes))
        items = np.repeat(np.arange(self.size), np.diff(words.first))
        self.groups = []
        for start in range(0, self.size, ITEMS):
            inside = (items >= start) & (items < start + ITEMS)
            terms, row = np.unique(places[inside], return_inverse=True)
            self.groups.append((start, min(ITEMS, self.size - start), terms, row, items[inside] - start))

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of each text; then text, item term and occurrences, for all that occur."""
        words = split_terms(texts)
        known = pc.index_in(words.distinct, value_set=self.terms).fill_null(-1).to_numpy(zero_copy_only=False)
        terms = known[words.codes] if len(words.codes) else np.empty(0, np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))[terms >= 0]
        pairs, times = np.unique(text * (len(self.terms) + 1) + terms[terms >= 0], return_counts=True)
        return np.diff(words.first), *np.divmod(pairs, len(self.terms) + 1), times


class BestDocuments:
    """The k best documents of each item so far: highest score first, then lowest id."""

    def __init__(self, items: int, k: int):
        self.k, self.floor = k, np.ones(items, np.int64)
        self.item = self.score = self.doc = np.empty(0, np.int64)

    def add(self, first_item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in scores of all pairs of some items (rows) and documents (columns)."""
        row, column = np.nonzero(scores >= self.floor[first_item : first_item + len(scores), None])
        item = np.concatenate([self.item, row + first_item])
        score = np.concatenate([self.score, scores[row, column]])
        doc = np.concatenate([self.doc, docs[column]])
        order = np.lexsort([doc, -score, item])
        item, score, doc = item[order], score[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.floor[item[last]] = score[last]
        best = place < self.k
        self.item, self.score, self.doc = item[best], score[best], doc[best]


def _statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each item term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_terms, total, holding = 0, 0, np.zeros(len(index.terms), np.int64)
        for batch in slices(batches, "_text"):
            lengths, _, terms, _ = index.counts(batch.column("_text"))
            with_terms, total = with_terms + int(np.count_nonzero(lengths)), total + int(lengths.sum())
            holding += np.bincount(terms, minlength=len(holding))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *seen.tolist()], pa.int64()), pa.array([with_terms, total, *holding[seen].tolist()], pa.int64())],
            ["term", "n"],
        )

    # At most one row for each term of the items reaches the driver.
    sums = docs.select("_text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    holding = np.zeros(len(index.terms) + 2, np.int64)
    holding[sums["term"].to_numpy(np.int64) + 2] = sums["n"].to_numpy(np.int64)
    return int(holding[0]), int(holding[1]), holding[2:]


def _scorer(index: ItemIndex, n_docs: int, n_terms: int, holding: np.ndarray, k: int) -> Callable:
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(index.size, k)
        for batch in slices(batches, "_text"):
            lengths, text, term, times = index.counts(batch.column("_text"))
            ids = batch.column("_id").to_numpy(zero_copy_only=False)
            size = 75 + 25 * lengths * n_docs // max(1, n_terms)
            gain = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * size[text]))
            for start, n_items, terms, row, item in index.groups:
                have = np.zeros((n_items, len(terms)))
                np.add.at(have, (item, row), 1)
                column = np.full(len(index.terms), -1)
                column[terms] = np.arange(len(terms))
                # Sums of whole numbers below 2**53 are exact in doubles, whatever their order.
                exact = np.float64 if have.sum(axis=1).max(initial=0) * max(1, gain.max(initial=0)) < 2**53 else np.int64
                for at in range(0, len(batch), DOCUMENTS):
                    part = slice(*np.searchsorted(text, [at, at + DOCUMENTS]))
                    used = column[term[part]] >= 0
                    gains = np.zeros((len(terms), min(DOCUMENTS, len(batch) - at)), exact)
                    gains[column[term[part]][used], text[part][used] - at] = gain[part][used]
                    best.add(start, (have.astype(exact) @ gains).astype(np.int64), ids[at : at + DOCUMENTS])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (best.item, best.doc, best.score)], ["item", "doc_id", "score"])

    return score


def _search_pass(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    index = ItemIndex(items.column("_text").combine_chunks())
    n_docs, n_terms, holding = _statistics(docs, index)
    lists = docs.where("_id is not null").mapInArrow(
        _scorer(index, n_docs, n_terms, holding, k), "item bigint, doc_id bigint, score bigint"
    )
    order = [F.desc("score"), F.asc("doc_id")]
    some = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))).orderBy(*order)
    merged = lists.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(items.select(["_item"]).append_column("item", pa.array(range(len(items)), pa.int64())))
    return merged.join(names, "item").select(F.col("_item").alias("item_id"), "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) for each item (item_id, text), numbered from 1.

    The score adds up, over the item's terms with repeats, the weight of a term,
    which falls with the documents that hold it, times a share that rises with
    its occurrences in the document and falls with the document's length.  Ties
    go to the lower doc_id; documents that score 0 are left out.

    Equal item rows count once.  Items that share an id but not the text are
    ranked apart.  A NULL or empty text has no terms: such items have no rows,
    such documents only count as nothing.  Documents without a doc_id count in
    the statistics but are not returned.  Further columns are not read.
    """
    source = docs.select(docs["doc_id"].cast("bigint").alias("_id"), docs["text"].alias("_text"))
    wanted = items.select(items["item_id"].alias("_item"), F.coalesce(items["text"], F.lit("")).alias("_text")).distinct()
    size = wanted.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    parts = []
    for i in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(passes)) == i).orderBy("_item", "_text")
        parts.append(_search_pass(source, part.toArrow(), k))
    return functools.reduce(DataFrame.unionByName, parts)
