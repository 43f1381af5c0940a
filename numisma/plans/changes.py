"""Change jobs driven by literal rows: seeding, validated inserts and an all-or-nothing change set.

Each job checks its constraints before anything is written, then writes all
tables it changes into one new folder and marks the folder complete last, so
a failed job leaves no partial catalogue behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numisma import schema as S
from numisma.functions.collation import ci_lookup
from numisma.operators import changes as Ch
from numisma.operators import edits as E
from numisma.operators import quality as Q
from numisma.operators.merge import _now, merge_links
from numisma.session import new_run_dir
from numisma.sources.tables import Catalog, from_values, read_catalog, reread, write_catalog, write_table

DEFAULT_NEW_COINS = [{"api_id": 999999, "title": "Test Coin TX"}]


def _validate_new_keys(coins: DataFrame, api_ids: list) -> None:
    if any(a is None for a in api_ids):
        raise ValueError("a coin row has no api_id")
    if len(set(api_ids)) != len(api_ids):
        raise ValueError("an api_id repeats among the new coin rows")
    if coins.where(F.col("api_id").isin(api_ids)).limit(1).count():
        raise ValueError("an api_id is already in coins")


def _coin_rows(rows: Sequence[Mapping], start: int, now: dt.datetime) -> list[dict]:
    out = []
    for i, r in enumerate(rows):
        full = {c: r.get(c, S.DEFAULTS["coins"].get(c)) for c in S.COIN_DATA_COLUMNS + ["api_id"]}
        full["id"] = start + i + 1
        full["created_at"] = now
        out.append(full)
    return out


def _audit_rows(coin_rows: list[dict], start: int, now: dt.datetime) -> list[dict]:
    return [
        {
            "id": start + i + 1,
            "coin_api_id": r["api_id"],
            "action": "INSERT",
            "action_time": now,
            "notes": None if r.get("title") is None else "Inserted coin " + r["title"],
        }
        for i, r in enumerate(coin_rows)
    ]


def _check_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    bad = Q.row_violations(Catalog(dict(tables))).limit(5).collect()
    if bad:
        raise ValueError("constraint violations: " + "; ".join(f"{r.table_name}.{r.column_name} {r.rule}" for r in bad))


def insert_coin_rows(
    spark: SparkSession,
    catalog_dir: str,
    rows: Sequence[Mapping] | None = None,
    now: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert literal coin rows with defaults and one audit row each; any bad key fails the whole batch."""
    rows = list(rows or DEFAULT_NEW_COINS)
    now = _now(now)
    cat = read_catalog(spark, catalog_dir, ["coins", "coin_audit"])
    _validate_new_keys(cat["coins"], [r.get("api_id") for r in rows])
    coin_rows = _coin_rows(rows, E.max_id(cat["coins"]), now)
    new_coins = from_values(spark, "coins", coin_rows)
    new_audit = from_values(spark, "coin_audit", _audit_rows(coin_rows, E.max_id(cat["coin_audit"]), now))
    _check_rows(spark, {"coins": new_coins, "coin_audit": new_audit})
    folder = out_dir or new_run_dir(spark, "insert_coin_rows")
    write_catalog(
        spark,
        Catalog({"coins": cat["coins"].unionByName(new_coins), "coin_audit": cat["coin_audit"].unionByName(new_audit)}),
        folder,
    )
    notes = new_audit.select(F.col("coin_api_id").alias("api_id"), F.col("notes").alias("audit_notes"))
    return (
        reread(spark, folder, "coins")
        .join(new_coins.select("api_id"), "api_id", "left_semi")
        .join(notes, "api_id")
        .select("api_id", "title", "demonetized", "created_at", "audit_notes")
    )


def seed_catalog(
    spark: SparkSession,
    catalog_dir: str,
    issuers: Sequence[Mapping] | None = None,
    mints: Sequence[Mapping] | None = None,
    coins: Sequence[Mapping] | None = None,
    links: Sequence[tuple[int, str]] | None = None,
    now: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Seed literal issuers, mints, coins (naming issuers by code) and links with partial upserts."""
    now = _now(now)
    cat = read_catalog(spark, catalog_dir, ["issuers", "mints", "coins", "coin_mints"])
    issuers_t, issuer_actions = Ch.upsert_partial(
        cat["issuers"], Ch.literal_rows(spark, "issuers", issuers or Ch.SEED_ISSUERS), "api_code",
        Ch.SEED_UPDATES["issuers"], now, collated=True,
    )
    folder = out_dir or new_run_dir(spark, "seed_catalog")
    write_table(issuers_t, f"{folder}/_work", "issuers")
    issuers_t = reread(spark, f"{folder}/_work", "issuers")
    mints_t, mint_actions = Ch.upsert_partial(
        cat["mints"], Ch.literal_rows(spark, "mints", mints or Ch.SEED_MINTS), "api_mint_id",
        Ch.SEED_UPDATES["mints"], now,
    )
    coin_src = Ch.literal_rows(spark, "coins", coins or Ch.SEED_COINS, extra=["issuer_code"]).drop("issuer_id")
    coin_src = ci_lookup(coin_src, "issuer_code", issuers_t, "api_code", "id", "issuer_id").drop("issuer_code")
    coins_t, coin_actions = Ch.upsert_partial(
        cat["coins"], coin_src, "api_id", Ch.SEED_UPDATES["coins"], now,
    )
    write_table(mints_t, f"{folder}/_work", "mints")
    write_table(coins_t, f"{folder}/_work", "coins")
    mints_t = reread(spark, f"{folder}/_work", "mints")
    coins_t = reread(spark, f"{folder}/_work", "coins")
    pairs = spark.createDataFrame(list(links or Ch.SEED_LINKS), "api_id bigint, api_mint_id string")
    resolved = (
        pairs.join(coins_t.select("api_id", F.col("id").alias("coin_id")), "api_id", "left")
        .join(mints_t.select("api_mint_id", F.col("id").alias("mint_id")), "api_mint_id", "left")
    )
    merged = merge_links(cat["coin_mints"], resolved.where(F.col("coin_id").isNotNull() & F.col("mint_id").isNotNull()))
    new_pairs = merged.where(F.col("is_new")).select("coin_id", "mint_id")
    links_t = cat["coin_mints"].unionByName(new_pairs)
    write_catalog(spark, Catalog({"issuers": issuers_t, "mints": mints_t, "coins": coins_t, "coin_mints": links_t}), folder)
    link_actions = resolved.join(new_pairs.withColumn("_new", F.lit(True)), ["coin_id", "mint_id"], "left").select(
        F.concat(F.col("api_id").cast("string"), F.lit(","), F.col("api_mint_id")).alias("natural_key"),
        F.when(F.col("_new"), "inserted").otherwise("ignored").alias("action"),
    ).distinct()
    return (
        issuer_actions.select(F.lit("issuers").alias("table_name"), "natural_key", "action")
        .unionByName(mint_actions.select(F.lit("mints").alias("table_name"), "natural_key", "action"))
        .unionByName(coin_actions.select(F.lit("coins").alias("table_name"), "natural_key", "action"))
        .unionByName(link_actions.select(F.lit("coin_mints").alias("table_name"), "natural_key", "action"))
    )


def apply_change_set(
    spark: SparkSession,
    catalog_dir: str,
    target_api_id: int = 66,
    suffix: str = " [TX]",
    new_api_id: int = 999999,
    new_title: str = "Test Coin TX",
    note: str | None = "test tx",
    now: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Retitle a coin, insert a coin with its audit row, add related edges: validated, then written together."""
    now = _now(now)
    cat = read_catalog(spark, catalog_dir, ["coins", "related_types", "coin_audit"])
    _validate_new_keys(cat["coins"], [new_api_id])
    target = F.col("api_id") == F.lit(target_api_id)
    retitled = E.append_suffix(cat["coins"], target, "title", suffix)
    coin_rows = _coin_rows([{"api_id": new_api_id, "title": new_title, "issuer_id": None}], E.max_id(cat["coins"]), now)
    new_coin = from_values(spark, "coins", coin_rows)
    new_audit = from_values(spark, "coin_audit", _audit_rows(coin_rows, E.max_id(cat["coin_audit"]), now))
    coins = retitled.unionByName(new_coin)
    edges = E.new_edges(Catalog({"coins": coins, "related_types": cat["related_types"]}), target, new_api_id, note)
    changed = coins.where(F.col("api_id").isin(target_api_id, new_api_id))
    _check_rows(spark, {"coins": changed, "related_types": edges, "coin_audit": new_audit})
    folder = out_dir or new_run_dir(spark, "apply_change_set")
    write_catalog(
        spark,
        Catalog(
            {
                "coins": coins,
                "related_types": cat["related_types"].unionByName(edges),
                "coin_audit": cat["coin_audit"].unionByName(new_audit),
            }
        ),
        folder,
    )
    return (
        reread(spark, folder, "coins")
        .where(F.col("api_id").isin(target_api_id, new_api_id))
        .select(
            "api_id", "title",
            F.when(F.col("api_id") == F.lit(new_api_id), "inserted").otherwise("updated").alias("change"),
        )
    )

