"""Table maintenance as pure functions from old DataFrames to new ones.

Parquet tables cannot be updated in place, so an edit returns the whole new
table; the jobs in ``numisma.plans.edits`` write it to a new folder.  Every
update is a single ``when(condition, new).otherwise(old)`` projection, so it
runs in one narrow, codegen'd pass; deletes cascade through anti joins on the
child tables' reference columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numisma.functions.collation import ci_equals, ci_in, ci_startswith
from numisma.operators.ordering import number_rows
from numisma.sources.tables import Catalog


def update_where(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``where`` is true (NULL counts as false)."""
    hit = F.coalesce(where, F.lit(False))
    changes = {c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()}
    return df.withColumns(changes)


def set_title(coins: DataFrame, api_id: int, title: str) -> DataFrame:
    """Set ``title`` on the coins with type id ``api_id``."""
    return update_where(coins, F.col("api_id") == F.lit(api_id), {"title": F.lit(title)})


def append_suffix(df: DataFrame, where: Column, col: str, suffix: str) -> DataFrame:
    """Append ``suffix`` to ``col`` on matching rows; NULL stays NULL."""
    return update_where(df, where, {col: F.concat(F.col(col), F.lit(suffix))})


def flag_before_year(coins: DataFrame, year: int = 1900) -> DataFrame:
    """demonetized = 1 where max_year < year and the flag is 0 (idempotent)."""
    cond = (F.col("max_year") < F.lit(year)) & (F.col("demonetized") == 0)
    return update_where(coins, cond, {"demonetized": F.lit(1)})


def mark_demonetized(coins: DataFrame, year: int = 1900) -> DataFrame:
    """demonetized = 1 where max_year <= year, whatever the flag was."""
    return update_where(coins, F.col("max_year") <= F.lit(year), {"demonetized": F.lit(1)})


def append_tag(cat: Catalog, issuer_code: str = "gibraltar", tag: str = "Commemorative") -> DataFrame:
    """Append ``tag`` to the comma-joined tags of every coin of one issuer.

    The matching issuer ids are a filter of the small issuer table; coins are
    marked through a lookup and rewritten in one projection.
    """
    ids = cat["issuers"].where(ci_equals("api_code", F.lit(issuer_code))).select(
        F.col("id").alias("issuer_id"), F.lit(True).alias("_target")
    ).distinct()
    marked = cat["coins"].join(ids, "issuer_id", "left")
    new_tags = F.when(F.col("tags").isNull() | (F.col("tags") == ""), F.lit(tag)).otherwise(
        F.concat(F.col("tags"), F.lit(","), F.lit(tag))
    )
    out = update_where(marked, F.col("_target"), {"tags": new_tags})
    return out.select(*cat["coins"].columns)


def delete_mints(cat: Catalog, api_mint_id: str = "1319") -> Catalog:
    """Delete mints with this exact api_mint_id and their links; coins stay."""
    gone = F.coalesce(F.col("api_mint_id") == F.lit(api_mint_id), F.lit(False))
    mints = cat["mints"].where(~gone)
    gone_ids = cat["mints"].where(gone).select(F.col("id").alias("mint_id"))
    links = cat["coin_mints"].join(gone_ids, "mint_id", "left_anti").select("coin_id", "mint_id")
    return cat.replace(mints=mints, coin_mints=links)


def delete_coins(cat: Catalog, title_prefix: str = "TEST") -> Catalog:
    """Delete coins whose title starts with ``title_prefix`` (ignoring case and accents).

    Their links and related edges (by coin_id) go too; edges pointing at them by
    related_api_id and audit rows stay.  NULL titles never match.
    """
    gone = F.coalesce(ci_startswith("title", title_prefix), F.lit(False))
    coins = cat["coins"].where(~gone)
    gone_ids = cat["coins"].where(gone).select(F.col("id").alias("coin_id"))
    links = cat["coin_mints"].join(gone_ids, "coin_id", "left_anti").select("coin_id", "mint_id")
    related = cat["related_types"].join(gone_ids, "coin_id", "left_anti").select(*cat["related_types"].columns)
    return cat.replace(coins=coins, coin_mints=links, related_types=related)


def delete_issuers(cat: Catalog, where: Column) -> Catalog:
    """Delete issuers matching ``where`` and clear issuer_id of their coins."""
    hit = F.coalesce(where, F.lit(False))
    issuers = cat["issuers"].where(~hit)
    gone = cat["issuers"].where(hit).select(F.col("id").alias("issuer_id"), F.lit(True).alias("_gone")).distinct()
    coins = cat["coins"].join(gone, "issuer_id", "left")
    coins = update_where(coins, F.col("_gone"), {"issuer_id": F.lit(None)}).select(*cat["coins"].columns)
    return cat.replace(issuers=issuers, coins=coins)


def issuer_code_in(codes: list[str]) -> Column:
    return ci_in("api_code", codes)


def truncate(df: DataFrame) -> DataFrame:
    """The table emptied, schema kept."""
    return df.limit(0)


def add_column(df: DataFrame, name: str, dtype: T.DataType, after: str) -> DataFrame:
    """Add a nullable column right after ``after``; an existing column keeps its values."""
    value = F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)
    cols = [c for c in df.columns if c != name]
    out: list[Column] = []
    for c in cols:
        out.append(F.col(c))
        if c == after:
            out.append(value.alias(name))
    return df.select(*out)


def new_edges(cat: Catalog, where: Column, related_api_id: int, note: str | None) -> DataFrame:
    """One related_types edge per coin matching ``where``, ids above the stored maximum."""
    edges = cat["coins"].where(F.coalesce(where, F.lit(False))).select(
        F.col("id").alias("coin_id"),
        F.lit(related_api_id).cast("bigint").alias("related_api_id"),
        F.lit(note).cast("string").alias("note"),
    )
    numbered = number_rows(edges, ["coin_id"], "id", start=max_id(cat["related_types"]))
    return numbered.select("id", "coin_id", "related_api_id", "note")


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest stored id, 0 for an empty table (one scalar to the driver)."""
    return int(df.agg(F.max(col)).first()[0] or 0)
