"""Edit jobs: read a catalogue folder, apply one change, write the changed tables.

A job never overwrites the folder it reads.  It writes the changed tables to a
new folder under the shared work root (``numisma.session``) and returns the
edited rows read back from what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numisma.operators import edits as E
from numisma.session import new_run_dir
from numisma.sources.tables import read_catalog, reread, write_table


def write_changed(spark: SparkSession, label: str, tables: dict[str, DataFrame], out_dir: str | None = None) -> str:
    """Write the changed tables of one edit to a new folder and return it."""
    folder = out_dir or new_run_dir(spark, label)
    for name, df in tables.items():
        write_table(df, folder, name)
    return folder


def update_coin_title(
    spark: SparkSession, catalog_dir: str, api_id: int = 66, title: str = "10 Cents (updated edition)",
    out_dir: str | None = None,
) -> DataFrame:
    coins = E.set_title(read_catalog(spark, catalog_dir, ["coins"])["coins"], api_id, title)
    folder = write_changed(spark, "update_coin_title", {"coins": coins}, out_dir)
    return reread(spark, folder, "coins").select("id", "api_id", "title")


def append_title_suffix(
    spark: SparkSession, catalog_dir: str, where: Column | None = None, suffix: str = " [TX]", api_id: int = 66,
    out_dir: str | None = None,
) -> DataFrame:
    cond = where if where is not None else F.col("api_id") == F.lit(api_id)
    coins = E.append_suffix(read_catalog(spark, catalog_dir, ["coins"])["coins"], cond, "title", suffix)
    folder = write_changed(spark, "append_title_suffix", {"coins": coins}, out_dir)
    return reread(spark, folder, "coins").select("id", "api_id", "title")


def flag_demonetized_before_year(
    spark: SparkSession, catalog_dir: str, year: int = 1900, out_dir: str | None = None
) -> DataFrame:
    coins = E.flag_before_year(read_catalog(spark, catalog_dir, ["coins"])["coins"], year)
    folder = write_changed(spark, "flag_demonetized_before_year", {"coins": coins}, out_dir)
    return reread(spark, folder, "coins").select("id", "max_year", "demonetized")


def mark_demonetized_up_to_year(
    spark: SparkSession, catalog_dir: str, year: int = 1900, out_dir: str | None = None
) -> DataFrame:
    coins = E.mark_demonetized(read_catalog(spark, catalog_dir, ["coins"])["coins"], year)
    folder = write_changed(spark, "mark_demonetized_up_to_year", {"coins": coins}, out_dir)
    return reread(spark, folder, "coins").select("id", "max_year", "demonetized")


def append_issuer_tag(
    spark: SparkSession, catalog_dir: str, issuer_code: str = "gibraltar", tag: str = "Commemorative",
    out_dir: str | None = None,
) -> DataFrame:
    coins = E.append_tag(read_catalog(spark, catalog_dir, ["coins", "issuers"]), issuer_code, tag)
    folder = write_changed(spark, "append_issuer_tag", {"coins": coins}, out_dir)
    return reread(spark, folder, "coins").select("id", "issuer_id", "tags")


def delete_mint_cascade(
    spark: SparkSession, catalog_dir: str, api_mint_id: str = "1319", out_dir: str | None = None
) -> DataFrame:
    cat = E.delete_mints(read_catalog(spark, catalog_dir, ["mints", "coin_mints"]), api_mint_id)
    folder = write_changed(spark, "delete_mint_cascade", {"mints": cat["mints"], "coin_mints": cat["coin_mints"]}, out_dir)
    return reread(spark, folder, "coin_mints").select("coin_id", "mint_id")


def delete_coins_by_title_prefix(
    spark: SparkSession, catalog_dir: str, title_prefix: str = "TEST", out_dir: str | None = None
) -> DataFrame:
    cat = E.delete_coins(read_catalog(spark, catalog_dir, ["coins", "coin_mints", "related_types"]), title_prefix)
    changed = {n: cat[n] for n in ("coins", "coin_mints", "related_types")}
    folder = write_changed(spark, "delete_coins_by_title_prefix", changed, out_dir)
    return reread(spark, folder, "coins").select("id", "api_id", "title")


def delete_issuers_set_null(
    spark: SparkSession, catalog_dir: str, codes: Sequence[str] = ("gibraltar",), where: Column | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    cond = where if where is not None else E.issuer_code_in(list(codes))
    cat = E.delete_issuers(read_catalog(spark, catalog_dir, ["issuers", "coins"]), cond)
    folder = write_changed(spark, "delete_issuers_set_null", {"issuers": cat["issuers"], "coins": cat["coins"]}, out_dir)
    return reread(spark, folder, "coins").select("id", "issuer_id")


def truncate_related_types(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    related = E.truncate(read_catalog(spark, catalog_dir, ["related_types"])["related_types"])
    folder = write_changed(spark, "truncate_related_types", {"related_types": related}, out_dir)
    return reread(spark, folder, "related_types").select("id", "coin_id", "related_api_id", "note")


def add_demonetization_year_column(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    coins = read_catalog(spark, catalog_dir, ["coins"])["coins"]
    evolved = E.add_column(coins, "demonetization_year", T.ShortType(), after="demonetization_date")
    folder = write_changed(spark, "add_demonetization_year_column", {"coins": evolved}, out_dir)
    return reread(spark, folder, "coins").select("id", "demonetization_date", "demonetization_year")


def insert_related_edges(
    spark: SparkSession, catalog_dir: str, where: Column | None = None, related_api_id: int = 999999,
    note: str | None = "test tx", api_id: int = 66, out_dir: str | None = None,
) -> DataFrame:
    cat = read_catalog(spark, catalog_dir, ["coins", "related_types"])
    cond = where if where is not None else F.col("api_id") == F.lit(api_id)
    edges = E.new_edges(cat, cond, related_api_id, note)
    folder = out_dir or new_run_dir(spark, "insert_related_edges")
    write_table(edges, folder, "new_edges")
    added = reread(spark, folder, "new_edges")
    write_table(cat["related_types"].unionByName(added), folder, "related_types")
    return added.select("coin_id", "related_api_id", "note")


UPDATE_COIN_TITLE_SQL = """
SELECT id, api_id, CASE WHEN api_id = 66 THEN '10 Cents (updated edition)' ELSE title END AS title FROM coins
"""

APPEND_TITLE_SUFFIX_SQL = """
SELECT id, api_id, CASE WHEN api_id = 66 THEN title || ' [TX]' ELSE title END AS title FROM coins
"""

FLAG_DEMONETIZED_BEFORE_YEAR_SQL = """
SELECT id, max_year,
       CAST(CASE WHEN max_year < 1900 AND demonetized = 0 THEN 1 ELSE demonetized END AS TINYINT) AS demonetized
FROM coins
"""

MARK_DEMONETIZED_UP_TO_YEAR_SQL = """
SELECT id, max_year, CAST(CASE WHEN max_year <= 1900 THEN 1 ELSE demonetized END AS TINYINT) AS demonetized
FROM coins
"""

APPEND_ISSUER_TAG_SQL = """
SELECT c.id, c.issuer_id,
       CASE WHEN c.issuer_id IN (SELECT id FROM issuers WHERE lower(strip_accents(api_code)) = 'gibraltar')
            THEN CASE WHEN c.tags IS NULL OR c.tags = '' THEN 'Commemorative' ELSE c.tags || ',Commemorative' END
            ELSE c.tags END AS tags
FROM coins c
"""

DELETE_MINT_CASCADE_SQL = """
SELECT coin_id, mint_id FROM coin_mints
WHERE mint_id NOT IN (SELECT id FROM mints WHERE api_mint_id = '1319')
"""

DELETE_COINS_BY_TITLE_PREFIX_SQL = """
SELECT id, api_id, title FROM coins
WHERE NOT coalesce(starts_with(lower(strip_accents(title)), 'test'), false)
"""

DELETE_ISSUERS_SET_NULL_SQL = """
SELECT c.id,
       CASE WHEN c.issuer_id IN (SELECT id FROM issuers WHERE lower(strip_accents(api_code)) IN ('gibraltar'))
            THEN NULL ELSE c.issuer_id END AS issuer_id
FROM coins c
"""

TRUNCATE_RELATED_TYPES_SQL = "SELECT id, coin_id, related_api_id, note FROM related_types WHERE false"

ADD_DEMONETIZATION_YEAR_COLUMN_SQL = "SELECT id, demonetization_date, demonetization_year FROM coins"

INSERT_RELATED_EDGES_SQL = """
SELECT id AS coin_id, CAST(999999 AS BIGINT) AS related_api_id, 'test tx' AS note FROM coins WHERE api_id = 66
"""
