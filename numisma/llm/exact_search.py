"""Exact search for the rows with the highest inner product, by Fagin's threshold algorithm.

Vectors are cut into blocks by a hash of their id.  Within a block every
dimension has a list of the vectors sorted by their value there.  The lists are
read in step from the end that suits each query's sign; every vector met is
scored in full.  The values reached in the lists bound the score of all vectors
not met yet, so a query stops as soon as its kth score lies above that bound.
Every block of queries meets every block of vectors; each meeting returns k rows
a query at most, and a ranking per query joins them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS = 8192
QUERIES = 1024


def _threshold_search(queries: np.ndarray, vectors: np.ndarray, own: list[np.ndarray], ids: np.ndarray, k: int):
    """For each query the indices and scores of its k best vectors, ties to the smaller id."""
    order = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    n, step = len(vectors), max(k, 32)
    met = np.zeros(n, bool)
    scores = np.full((len(queries), n), -np.inf)
    active, depth = np.arange(len(queries)), 0
    while len(active) and depth < n:
        depth = min(n, max(step, depth * 2))
        new = np.unique(np.concatenate([order[:depth].ravel(), order[n - depth :].ravel()]))
        new = new[~met[new]]
        met[new] = True
        # every query still active has been scored against all vectors met before
        scores[np.ix_(active, new)] = queries[active] @ vectors[new].T
        for q in active:
            scores[q, own[q]] = -np.inf
        if depth >= n or met.all():
            break
        bound = np.maximum(queries[active] * ranked[depth - 1], queries[active] * ranked[n - depth]).sum(axis=1)
        kth = np.partition(scores[active], -k, axis=1)[:, -k] if n > k else np.full(len(active), -np.inf)
        active = active[kth <= bound]
    for q in range(len(queries)):
        best = np.flatnonzero(scores[q] > -np.inf)
        if len(best) > k:
            best = best[scores[q, best] >= np.partition(scores[q, best], -k)[-k]]
        best = best[np.lexsort((ids[best], -scores[q, best]))][:k]
        yield q, best, scores[q, best]


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Rows (query_id, rank, vec_id, score) of each query's k highest inner products, ties to the smaller vec_id.

    Both tables have the columns vec_id and vector (array of whole numbers held
    as double).  A vector meets only vectors of its own length, and none with its
    own id.  Rows with a NULL id, vector or component, or with a component that
    is not finite, take no part.  Repeated rows count once; of rows that repeat
    an id with other vectors each counts as a candidate, and the query keeps the
    best of all.  Fewer than k candidates are all returned.
    """
    usable = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    queries, vectors = (t.where(usable).select("vec_id", "vector").distinct() for t in (queries, vectors))
    parts = max(1, -(-vectors.count() // VECTORS))
    query_parts = max(1, -(-queries.count() // QUERIES))
    length = F.size("vector").alias("length")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("vec_id", "vector", length, query_block.alias("qb"), every(parts).alias("vb"))
    right = vectors.select("vec_id", "vector", length, block.alias("vb"), every(query_parts).alias("qb"))

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(block):
            ids, places = block["vec_id"].to_numpy(np.int64), block.groupby("vec_id").indices
            own = [places.get(i, np.zeros(0, np.int64)) for i in some["vec_id"]]
            names = some["vec_id"].to_numpy(np.int64)
            stacked = np.stack(some["vector"].to_list()), np.stack(block["vector"].to_list())
            for q, best, score in _threshold_search(*stacked, own, ids, k):
                found.append(pd.DataFrame({"query_id": names[q], "vec_id": ids[best], "score": score.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["length", "qb", "vb"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
