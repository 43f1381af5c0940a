"""Bringing a stored catalogue back in line with its references and link key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numisma.operators.quality import row_ref
from numisma.sources.tables import Catalog


def _mark_parent(df: DataFrame, column: str, parents: DataFrame, mark: str) -> DataFrame:
    """Add ``mark``: whether ``column`` is NULL or names an id of ``parents``."""
    ids = parents.select(F.col("id").alias(column)).distinct().withColumn(mark, F.lit(True))
    found = df.join(ids, column, "left")
    return found.withColumn(mark, F.col(mark).isNotNull() | F.col(column).isNull()).select(*df.columns, mark)


def repair(cat: Catalog) -> tuple[Catalog, DataFrame]:
    """The catalogue without broken references and repeated links, and an account of each change.

    A coin whose issuer is missing stays, without issuer ('cleared').  Links and
    related-type edges that name a missing coin or mint go ('removed'), and so do
    surplus copies of a link.  The account has one row per coin, edge or pair
    of ids: table_name, row_ref, action, reason and row_count, the number of
    stored rows changed.
    """
    coins = _mark_parent(cat["coins"], "issuer_id", cat["issuers"], "_known")
    edges = _mark_parent(cat["related_types"], "coin_id", cat["coins"], "_known")
    pairs = cat["coin_mints"].groupBy("coin_id", "mint_id").agg(F.count("*").alias("copies"))
    pairs = _mark_parent(_mark_parent(pairs, "coin_id", cat["coins"], "_coin"), "mint_id", cat["mints"], "_mint")
    pairs = pairs.withColumn("_known", F.col("_coin") & F.col("_mint"))

    def account(df: DataFrame, table: str, action: str, reason, count):
        return df.select(
            F.lit(table).alias("table_name"), row_ref(table).alias("row_ref"), F.lit(action).alias("action"),
            reason.alias("reason"), count.cast("bigint").alias("row_count"),
        )

    lost, surplus = F.lit("missing_parent"), F.when(F.col("_known"), "duplicate_key").otherwise("missing_parent")
    changes = (
        account(coins.where("not _known"), "coins", "cleared", lost, F.lit(1))
        .union(account(edges.where("not _known"), "related_types", "removed", lost, F.lit(1)))
        .union(
            account(
                pairs.where("not _known or copies > 1"), "coin_mints", "removed", surplus,
                F.col("copies") - F.col("_known").cast("int"),
            )
        )
    )
    repaired = cat.replace(
        coins=coins.withColumn("issuer_id", F.when(F.col("_known"), F.col("issuer_id"))).select(cat["coins"].columns),
        related_types=edges.where("_known").drop("_known"),
        coin_mints=pairs.where("_known").select("coin_id", "mint_id"),
    )
    return repaired, changes
