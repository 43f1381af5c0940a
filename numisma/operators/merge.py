"""Merging landed documents into the stored catalogue.

Each upsert is a pure function of the old table and the staged documents.
Matched rows keep their surrogate id and created_at; unmatched keys are
inserted with new ids above the stored maximum, numbered in the order of their
first document (``number_rows``), so the same input always gives the same ids.
Natural keys that compare ignoring case and accents (issuer codes, mint names)
are resolved through small mappings of distinct spellings, never by shuffling
the document side on a collated key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numisma import schema as S
from numisma.functions.collation import ci, ci_lookup
from numisma.operators import documents as D
from numisma.operators.edits import max_id
from numisma.operators.ordering import first_by, number_rows


def _now(now: dt.datetime | None) -> dt.datetime:
    return (now or dt.datetime.now()).replace(microsecond=0, tzinfo=None)


# ---------------------------------------------------------------- key resolution


def resolve_issuer_ids(winners: DataFrame, issuers: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Attach issuer_id: the lowest stored issuer id whose api_code equals the document's code.

    NULL when the document does not name an issuer (empty or missing code or name).
    Given ``staged``, the code spellings are read from the staged documents, so
    the winners are not aggregated a second time just to list their codes.
    """
    named = winners.withColumn("_code", F.when(D.names_issuer(), F.col("issuer_code")))
    codes = None
    if staged is not None:
        codes = D.accepted(staged).select(F.when(D.names_issuer(), F.col("issuer_code")).alias("_code"))
    return ci_lookup(named, "_code", issuers, "api_code", "id", "issuer_id", spellings_from=codes).drop("_code")


def resolve_mint_refs(entries: DataFrame, mints: DataFrame) -> DataFrame:
    """Attach mint_id to mint entries: by exact api_mint_id, or by name when the entry has no id.

    Name matches ignore case and accents (trailing spaces count) and take the
    lowest id; an entry whose id is unknown does not fall back to its name.
    Both lookups are aggregated from the mint dimension.
    """
    by_id = mints.where(F.col("api_mint_id").isNotNull()).groupBy(F.col("api_mint_id").alias("mint_api_id")).agg(
        F.min("id").alias("_by_id")
    )
    with_id = entries.join(by_id, "mint_api_id", "left")
    named = with_id.withColumn("_name_key", F.when(F.col("mint_api_id").isNull(), F.col("mint_name")))
    resolved = ci_lookup(named, "_name_key", mints, "name", "id", "_by_name")
    return resolved.withColumn(
        "mint_id", F.when(F.col("mint_api_id").isNotNull(), F.col("_by_id")).otherwise(F.col("_by_name"))
    ).drop("_by_id", "_by_name", "_name_key")


# ---------------------------------------------------------------- issuers


def upsert_issuers(issuers: DataFrame, staged: DataFrame, now: dt.datetime | None = None, order=None) -> DataFrame:
    """Merge the issuers named by accepted documents; adds a ``status`` column.

    The last naming document sets name and wikidata_id (even to NULL); an
    unmatched code is inserted with its first spelling.  Stored issuers never
    disappear.
    """
    order = order or D.LOAD_ORDER
    named = D.issuers_named(staged, order).withColumn("_k", ci("api_code"))
    stored = issuers.withColumn("_k", ci("api_code"))
    updates = named.select("_k", F.col("name").alias("_name"), F.col("wikidata_id").alias("_wd"), F.lit(True).alias("_hit"))
    merged = stored.join(updates, "_k", "left")
    kept = merged.select(
        "id",
        "api_code",
        F.when(F.col("_hit"), F.col("_name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_hit"), F.col("_wd")).otherwise(F.col("wikidata_id")).alias("wikidata_id"),
        "created_at",
        F.when(F.col("_hit"), "matched").otherwise("untouched").alias("status"),
    )
    fresh = named.join(stored.select("_k"), "_k", "left_anti")
    numbered = number_rows(fresh, [F.col("first_" + c) for c in order], "id", start=max_id(issuers))
    inserted = numbered.select(
        "id", "api_code", "name", "wikidata_id",
        F.lit(_now(now)).cast("timestamp_ntz").alias("created_at"), F.lit("inserted").alias("status"),
    )
    return kept.unionByName(inserted)


# ---------------------------------------------------------------- coins


def first_documents(staged: DataFrame, order=None) -> DataFrame:
    """Per type id, the first accepted document in load order and its title."""
    order = order or D.LOAD_ORDER
    return first_by(D.accepted(staged), ["type_id"], order, ["title"], prefix="first_")


def new_type_ids(staged: DataFrame, coins: DataFrame, order=None) -> DataFrame:
    """Type ids of accepted documents that match no stored coin, with their first document."""
    known = coins.select(F.col("api_id").alias("type_id")).where(F.col("type_id").isNotNull()).distinct()
    return first_documents(staged, order).join(known, "type_id", "left_anti")


def assign_coin_ids(staged: DataFrame, coins: DataFrame, order=None) -> DataFrame:
    """(api_id, id) for each new type id: ids above the stored maximum, in first-document order."""
    order = order or D.LOAD_ORDER
    fresh = new_type_ids(staged, coins, order)
    numbered = number_rows(fresh, [F.col("first_" + c) for c in order] + ["type_id"], "id", start=max_id(coins))
    return numbered.select(F.col("type_id").alias("api_id"), "id", *["first_" + c for c in order], "first_title")


def upsert_coins(
    coins: DataFrame,
    staged: DataFrame,
    issuers: DataFrame,
    now: dt.datetime | None = None,
    order=None,
    new_ids: DataFrame | None = None,
    keep_edits: bool = False,
) -> DataFrame:
    """Merge each type id's winning document into coins; adds a ``status`` column.

    A matched coin takes all 24 data columns from its winner, NULLs included,
    and keeps id and created_at; new type ids are inserted with the ids of
    ``new_ids`` (from ``assign_coin_ids``, computed here when not given).
    issuer_id is the (merged) issuer whose code the winner names.

    With ``keep_edits``, a matched coin keeps every value that differed from its
    source document before the merge, even if the new document agrees with neither.
    """
    order = order or D.LOAD_ORDER
    won = resolve_issuer_ids(D.winners(staged, order), issuers, staged)
    data = S.COIN_DATA_COLUMNS
    ids = new_ids if new_ids is not None else assign_coin_ids(staged, coins, order)
    w = won.select(
        F.col("type_id").alias("api_id"), *[F.col(c).alias("_w_" + c) for c in data], F.lit(True).alias("_won")
    ).join(ids.select("api_id", F.col("id").alias("_new_id")), "api_id", "left")
    inserted = F.col("id").isNull()

    def takes(c: str) -> Column:
        if not keep_edits:
            return F.col("_won")
        return F.col("_won") & ~F.coalesce(F.array_contains("_edited", c), F.lit(False))

    stored = D.mark_edits(coins) if keep_edits else coins
    return stored.join(w, "api_id", "full").select(
        F.coalesce("id", "_new_id").alias("id"), "api_id",
        *[F.when(takes(c), F.col("_w_" + c)).otherwise(F.col(c)).cast(coins.schema[c].dataType).alias(c) for c in data],
        F.when(inserted, F.lit(_now(now)).cast("timestamp_ntz")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(inserted, "inserted").when(F.col("_won"), "replaced").otherwise("untouched").alias("status"),
    )


# ---------------------------------------------------------------- links and audit


def candidate_links(entries: DataFrame, coins: DataFrame, mints: DataFrame) -> DataFrame:
    """(coin_id, mint_id) pairs declared by document mint entries that resolve to a stored mint."""
    resolved = resolve_mint_refs(entries, mints).where(F.col("mint_id").isNotNull())
    coin_ids = coins.select(F.col("api_id").alias("type_id"), F.col("id").alias("coin_id"))
    return resolved.join(coin_ids, "type_id", "inner").select("coin_id", "mint_id")


def merge_links(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct pairs of the stored bridge and the candidates, with ``is_new`` for unseen candidates.

    One grouped aggregate (partial on every map task) collapses duplicates and
    tells stored from new pairs; a mint holding many links is combined map-side.
    """
    both = stored.select("coin_id", "mint_id", F.lit(1).alias("_stored")).unionByName(
        candidates.select("coin_id", "mint_id", F.lit(0).alias("_stored"))
    )
    return both.groupBy("coin_id", "mint_id").agg((F.max("_stored") == 0).alias("is_new"))


def add_links(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The stored bridge as it is, plus the candidate pairs it lacks (never removing any)."""
    new = merge_links(stored, candidates).where(F.col("is_new")).select("coin_id", "mint_id")
    return stored.select("coin_id", "mint_id").unionByName(new)


def audit_rows(new_coins: DataFrame, audit: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One INSERT audit row per new coin, ids above the stored maximum.

    ``new_coins`` has api_id, the new coin id and first_title (the title of the
    first document naming the type).
    """
    rows = new_coins.select(
        F.col("api_id").alias("coin_api_id"),
        F.lit("INSERT").alias("action"),
        F.lit(_now(now)).cast("timestamp_ntz").alias("action_time"),
        F.concat(F.lit("Inserted coin "), F.col("first_title")).alias("notes"),
        F.col("id").alias("_coin_id"),
    )
    numbered = number_rows(rows, ["_coin_id", "coin_api_id"], "id", start=max_id(audit))
    return numbered.select("id", "coin_api_id", "action", "action_time", "notes")
