"""Mixing of sources to target weights, in exact block quotas dealt out by a splitting tree.

Each source is cut into blocks of documents by a seeded hash.  A source whose
target is larger than the source itself is taken whole as often as it fits, and
the rest of the target comes from whole blocks in permuted order.  How many
blocks of each source an output shard gets is decided from the top: the quotas
of all sources are split between the two halves of the shards by a multivariate
hypergeometric draw, and each half again.  Every shard then holds as many blocks
as the others, one at most, and the shards together hold exactly the quotas.
Each source's permuted blocks are cut at those counts, and rows are shuffled
within their shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numisma.sources.tables import saved


BLOCKS = 1024
MOST_PASSES = 3.0


def source_targets(sizes: list[int], weights: tuple[int, ...] = (5, 2, 1), most: float = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` among sources by repeating ``weights``, none above ``most`` times its size."""
    weight = np.resize(np.array(weights, float), len(sizes))
    size = np.array(sizes, float)
    target, open_ = np.zeros(len(size)), size > 0
    rest = float(size.sum())
    while open_.any() and rest > 0:
        share = rest * weight / weight[open_].sum()
        full = open_ & (share >= most * size)
        if not full.any():
            target[open_] = share[open_]
            break
        target[full] = most * size[full]
        rest -= float(target[full].sum())
        open_ &= ~full
    return target.tolist()


def shard_quotas(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) for each shard (row)."""
    draw = np.random.default_rng(seed)

    def split(quota: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1:
            return [quota]
        left = n // 2
        part = draw.multivariate_hypergeometric(quota, int(quota.sum()) * left // n, method="marginals")
        return split(part, left) + split(quota - part, n - left)

    return np.stack(split(np.array(blocks, np.int64), shards))


def mix_sources(
    docs: DataFrame,
    size_col: str = "size",
    id_col: str = "doc_id",
    source_col: str = "source",
    shards: int = 16,
    seed: int = 7,
) -> DataFrame:
    """One row per document and time it is taken: the columns of ``docs``, then source_size, target, shard, position.

    Documents that are not taken have one row with a NULL shard.  ``position`` is
    a random order within the shard.  A NULL source is a source of its own, the
    last; a NULL size counts as 0, and a source without any size is not taken,
    but keeps its place among the weights.  Columns of ``docs`` that are named like
    an added one are replaced.
    Rows that repeat an id are taken together.  The number of rows that reach the
    driver is the number of sources; everything per block stays distributed.
    """
    docs = docs.drop("source_size", "target", "shard", "position")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).alias("_block")
    size = F.coalesce(F.sum(size_col), F.lit(0)).cast("bigint")
    placed = docs.withColumns({"_block": block, "_source": F.col(source_col)})
    blocks = saved(placed.groupBy("_source", "_block").agg(size.alias("words")), "blocks")

    sources = blocks.groupBy("_source").agg(F.sum("words").alias("source_size")).toPandas()
    sources["key"] = sources["_source"].map(lambda s: (s is None, (s or "").encode("utf-8")))
    sources = sources.sort_values("key").reset_index(drop=True)
    sources["target"] = source_targets(sources["source_size"].tolist())
    schema = f"_source {docs.schema[source_col].dataType.simpleString()}, source_size bigint, target double"
    rows = list(sources[["_source", "source_size", "target"]].itertuples(index=False, name=None))
    targets = docs.sparkSession.createDataFrame(rows, schema)

    def same(a, b):
        return F.col(a).eqNullSafe(F.col(b))

    order = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed + 1), "_block"), "_block")
    below = F.sum("words").over(order) - F.col("words")
    named = targets.withColumnRenamed("_source", "_s")
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - passes * F.col("source_size")
    taken = (
        blocks.where("words > 0").join(named, same("_source", "_s"))
        .withColumn("times", (passes + F.when(below + F.col("words") / 2 <= rest, 1).otherwise(0)).cast("int"))
        .select("_source", "_block", "times")
        .where("times > 0")
    )
    copies = taken.select("_source", "_block", F.explode(F.sequence(F.lit(1), "times")).alias("_copy"))
    deal = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed + 2), "_block", "_copy"), "_block", "_copy")
    dealt = saved(copies.withColumn("place", F.row_number().over(deal)), "dealt")

    counts = {r["_source"]: r["count"] for r in dealt.groupBy("_source").count().collect()}
    quotas = shard_quotas([counts.get(s, 0) for s in sources["_source"]], shards, seed) if len(sources) else []
    ends = np.cumsum(quotas, axis=0) if len(sources) else np.zeros((shards, 0), np.int64)
    cuts = pd.DataFrame({"s": sources["_source"], "ends": list(ends.T.tolist())})
    cuts = docs.sparkSession.createDataFrame(
        list(cuts.itertuples(index=False, name=None)),
        f"_s {docs.schema[source_col].dataType.simpleString()}, ends array<bigint>",
    )
    shard = F.size(F.filter("ends", lambda e: e < F.col("place")))
    sharded = dealt.join(cuts, same("_source", "_s")).select(
        F.col("_source").alias("_s"), F.col("_block").alias("_b"), "_copy", shard.alias("shard")
    )
    return (
        placed.join(sharded, same("_source", "_s") & (F.col("_block") == F.col("_b")), "left")
        .drop("_s", "_b")
        .join(F.broadcast(named), same("_source", "_s"), "left")
        .withColumn("position", F.xxhash64(F.lit(seed + 3), F.col(id_col), "_copy"))
        .select(*docs.columns, "source_size", "target", "shard", "position")
    )
