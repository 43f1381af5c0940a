"""Upkeep of a stored catalogue: repairs, duplicate mints, groups of related types, and edits made by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numisma.operators import components, documents, mints, quality
from numisma.operators.edits import max_id
from numisma.operators.merge import candidate_links
from numisma.operators.ordering import number_rows
from numisma.operators.repairs import repair
from numisma.plans.documents import staged_once
from numisma.plans.edits import write_changed
from numisma.sources.tables import Catalog, read_catalog, read_table, reread, saved, write_table


def repair_catalog(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue without broken references and repeated links; returns each change made.

    The written tables are checked before the changes are returned.
    """
    cat = read_catalog(spark, catalog_dir, ["issuers", "mints", "coins", "coin_mints", "related_types"])
    repaired, changes = repair(cat)
    changed = ["coins", "coin_mints", "related_types"]
    folder = write_changed(spark, "repair_catalog", {t: repaired[t] for t in changed}, out_dir)
    write_table(changes, folder, "repairs")
    written = cat.replace(**{t: read_table(spark, folder, t) for t in changed})
    links = Catalog({"coin_mints": written["coin_mints"]})
    left = quality.missing_parents(written).select("row_ref").union(quality.duplicate_rows(links).select("row_ref")).first()
    if left is not None:
        raise RuntimeError(f"the repaired catalogue in {folder} still breaks a rule at row {left.row_ref}")
    return reread(spark, folder, "repairs")


REPAIR_CATALOG_SQL = """
WITH pairs AS (
    SELECT coin_id, mint_id, count(*) AS copies,
           coin_id IN (SELECT id FROM coins) AND mint_id IN (SELECT id FROM mints) AS known
    FROM coin_mints GROUP BY coin_id, mint_id)
SELECT 'coins' AS table_name, id::VARCHAR AS row_ref, 'cleared' AS action, 'missing_parent' AS reason, 1 AS row_count
FROM coins WHERE issuer_id IS NOT NULL AND issuer_id NOT IN (SELECT id FROM issuers)
UNION ALL
SELECT 'related_types', id::VARCHAR, 'removed', 'missing_parent', 1
FROM related_types WHERE coin_id NOT IN (SELECT id FROM coins)
UNION ALL
SELECT 'coin_mints', coin_id || ',' || mint_id, 'removed',
       CASE WHEN known THEN 'duplicate_key' ELSE 'missing_parent' END, CASE WHEN known THEN copies - 1 ELSE copies END
FROM pairs WHERE NOT known OR copies > 1
"""


def merge_duplicate_mints(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge mints stored without a mint id into their namesakes and move their links; what became of each mint."""
    cat = read_catalog(spark, catalog_dir, ["mints", "coin_mints"])
    moved = mints.namesake_targets(cat["mints"])
    folder = write_changed(spark, "merge_duplicate_mints", {"merged_mints": moved}, out_dir)
    moved = reread(spark, folder, "merged_mints")
    kept = cat["mints"].join(moved.select(F.col("mint_id").alias("id")), "id", "left_anti").select(cat["mints"].columns)
    write_table(kept, folder, "mints")
    write_table(mints.redirect_links(cat["coin_mints"], moved), folder, "coin_mints")
    coins = reread(spark, folder, "coin_mints").groupBy(F.col("mint_id").alias("id")).agg(F.count("coin_id").alias("coins"))
    return (
        cat["mints"].join(moved.withColumnRenamed("mint_id", "id"), "id", "left").join(coins, "id", "left")
        .select("id", "name", "merged_into", F.coalesce("coins", F.lit(0)).cast("bigint").alias("coin_count"))
    )


MERGE_DUPLICATE_MINTS_SQL = """
WITH targets AS (
    SELECT lower(strip_accents(name)) AS k,
           coalesce(min(id) FILTER (WHERE api_mint_id IS NOT NULL), min(id)) AS target
    FROM mints GROUP BY 1),
fate AS (
    SELECT m.id, m.name, CASE WHEN m.api_mint_id IS NULL AND t.target <> m.id THEN t.target END AS merged_into
    FROM mints m LEFT JOIN targets t ON t.k = lower(strip_accents(m.name))),
links AS (
    SELECT coalesce(f.merged_into, l.mint_id) AS mint_id, count(DISTINCT l.coin_id) AS coin_count
    FROM coin_mints l LEFT JOIN fate f ON f.id = l.mint_id GROUP BY 1)
SELECT f.id, f.name, f.merged_into, coalesce(l.coin_count, 0) AS coin_count
FROM fate f LEFT JOIN links l ON l.mint_id = f.id
"""


def related_type_groups(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The group of every type that related-type edges connect with others, directly or through other types."""
    cat = read_catalog(spark, catalog_dir, ["related_types", "coins"])
    return components.related_groups(cat["related_types"], cat["coins"])


def edits_against_source(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every stored coin value that a reload of the coin's source document would change."""
    return documents.edited_values(read_table(spark, catalog_dir, "coins"))


def load_related_types(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the related-type edges that landed documents declare and the catalogue lacks; the added pairs."""
    cat = read_catalog(spark, catalog_dir, ["coins", "related_types"])
    declared = saved(documents.declared_relations(read_table(spark, catalog_dir, "type_files")).distinct(), "declared_relations")
    coins = cat["coins"].select(F.col("id").alias("coin_id"), F.col("api_id").alias("type_id"))
    pairs = ["coin_id", "related_api_id"]
    new = declared.join(coins, "type_id").select(pairs).distinct().join(cat["related_types"], pairs, "left_anti")
    numbered = number_rows(new, pairs, "id", start=max_id(cat["related_types"])).withColumn("note", F.lit(None).cast("string"))
    folder = write_changed(spark, "load_related_types", {"new_edges": numbered}, out_dir)
    added = reread(spark, folder, "new_edges")
    write_table(cat["related_types"].unionByName(added), folder, "related_types")
    known = coins.select(F.col("type_id").alias("related_api_id"), F.lit(True).alias("known")).distinct()
    return added.join(known, "related_api_id", "left").select(*pairs, F.coalesce("known", F.lit(False)).alias("in_catalog"))


def sync_mint_links(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Make each coin's mint links those of its type's current document; the pairs added and removed.

    Coins whose type has no document keep their links.
    """
    cat = read_catalog(spark, catalog_dir, ["coins", "mints", "coin_mints"])
    staged = staged_once(spark, catalog_dir, "sync_mint_links")
    current = documents.latest_per_type(staged).drop("files")
    entries = documents.mint_entries(staged).join(current, ["type_id", "path", "landed_at"])
    declared = candidate_links(entries, cat["coins"], cat["mints"]).distinct().withColumn("declared", F.lit(True))
    described = cat["coins"].join(current.select(F.col("type_id").alias("api_id")), "api_id", "left_semi").select(F.col("id").alias("coin_id"))
    stored = cat["coin_mints"].join(described, "coin_id", "left_semi").groupBy("coin_id", "mint_id").agg(F.count("*").alias("copies"))
    changes = stored.join(declared, ["coin_id", "mint_id"], "full").where("copies is null or declared is null").select(
        "coin_id", "mint_id",
        F.when(F.col("declared"), "added").otherwise("removed").alias("action"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"),
    )
    folder = write_changed(spark, "sync_mint_links", {"changed_links": changes}, out_dir)
    changes = reread(spark, folder, "changed_links")
    kept = cat["coin_mints"].join(changes.where("action = 'removed'"), ["coin_id", "mint_id"], "left_anti")
    write_table(kept.unionByName(changes.where("action = 'added'").select("coin_id", "mint_id")), folder, "coin_mints")
    return changes


def reconcile_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each type id of the coins or of the log of inserts: whether both know it, and its last logged title."""
    cat = read_catalog(spark, catalog_dir, ["coins", "coin_audit"])
    newest = F.max(F.struct("action_time", "id", "notes"))
    entries = cat["coin_audit"].where("action = 'INSERT' and coin_api_id is not null").groupBy(
        F.col("coin_api_id").alias("type_id")
    ).agg(F.count("*").alias("entries"), newest.alias("newest"))
    coins = cat["coins"].groupBy(F.col("api_id").alias("type_id")).agg(F.min(F.struct("id", "title")).alias("coin"))
    prefix = "Inserted coin "
    notes = F.col("newest.notes")
    state = F.when(F.col("coin").isNull(), "deleted").when(F.col("newest").isNull(), "unlogged").otherwise("logged")
    return entries.join(coins, "type_id", "full").select(
        "type_id", state.alias("state"), F.coalesce("entries", F.lit(0)).alias("entries"),
        F.col("newest.action_time").alias("last_inserted"),
        F.when(notes.startswith(prefix), F.substring(notes, len(prefix) + 1, 2**31 - 1)).alias("logged_title"),
        F.col("coin.title").alias("title"),
    )


RECONCILE_AUDIT_SQL = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY coin_api_id) AS entries,
           row_number() OVER (PARTITION BY coin_api_id ORDER BY action_time DESC NULLS LAST, id DESC) AS age
    FROM coin_audit WHERE action = 'INSERT' AND coin_api_id IS NOT NULL),
newest AS (SELECT * FROM entries WHERE age = 1),
first_coins AS (SELECT * FROM coins QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY id) = 1)
SELECT coalesce(c.api_id, e.coin_api_id) AS type_id,
       CASE WHEN c.api_id IS NULL THEN 'deleted' WHEN e.id IS NULL THEN 'unlogged' ELSE 'logged' END AS state,
       coalesce(e.entries, 0) AS entries, e.action_time AS last_inserted,
       CASE WHEN starts_with(e.notes, 'Inserted coin ') THEN substr(e.notes, 15) END AS logged_title, c.title
FROM first_coins c FULL JOIN newest e ON e.coin_api_id = c.api_id
"""
