"""Constraint checks over a stored catalogue.

Parquet stores NULLs in NOT NULL columns and knows no keys, so the declared
constraints are checked as jobs that list every violation:

* row rules (NOT NULL, maximum length, unsigned range), one pass per table
  projecting an array of broken rules that is exploded;
* duplicate keys, counted by a grouped aggregate (partial on every map task);
* missing parents, by anti joins on the reference columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numisma import schema as S
from numisma.functions.collation import ci
from numisma.sources.tables import Catalog


def row_ref(table: str) -> Column:
    """The row's id as text, or 'coin_id,mint_id' for links."""
    if table == "coin_mints":
        return F.concat(F.col("coin_id").cast("string"), F.lit(","), F.col("mint_id").cast("string"))
    return F.col("id").cast("string")


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def row_violations(cat: Catalog) -> DataFrame:
    """One row per value breaking a NOT NULL, length or unsigned-range rule."""
    parts = []
    for table in S.CATALOG_TABLES:
        if table not in cat:
            continue
        rules: list[Column] = []
        for c in S.NOT_NULL.get(table, []):
            rules.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
        for c, n in S.MAX_LENGTH.get(table, {}).items():
            rules.append(
                F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("rule")))
            )
        for c in S.UNSIGNED.get(table, []):
            bad = (F.col(c) < 0) | (F.col(c) > F.lit(S.UINT_MAX))
            rules.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("out_of_range").alias("rule"))))
        broken = F.filter(F.array(*rules), lambda x: x.isNotNull())
        parts.append(
            cat[table]
            .select(row_ref(table).alias("row_ref"), broken.alias("_broken"))
            .where(F.size("_broken") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_broken").alias("_v"), "row_ref")
            .select("table_name", F.col("_v.column_name").alias("column_name"), "row_ref", F.col("_v.rule").alias("rule"))
        )
    return _union(parts)


# Unique keys: (table, label, key columns, compared ignoring case and accents).
UNIQUE_KEYS: list[tuple[str, str, list[str], bool]] = [
    ("issuers", "id", ["id"], False),
    ("issuers", "api_code", ["api_code"], True),
    ("mints", "id", ["id"], False),
    ("mints", "api_mint_id", ["api_mint_id"], False),
    ("coins", "id", ["id"], False),
    ("coins", "api_id", ["api_id"], False),
    ("coin_mints", "coin_id,mint_id", ["coin_id", "mint_id"], False),
    ("related_types", "id", ["id"], False),
    ("coin_audit", "id", ["id"], False),
]


def _key_text(cols: list[str]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _duplicate_spellings(df: DataFrame, cols: list[str], collated: bool) -> DataFrame:
    """Per stored key spelling that collides with another row: (key cols..., rows, occurrences)."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    per_spelling = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    if not collated:
        return per_spelling.where(F.col("rows") > 1).withColumn("occurrences", F.col("rows"))
    (c,) = cols
    totals = per_spelling.groupBy(ci(c).alias("_k")).agg(F.sum("rows").alias("occurrences"))
    keyed = per_spelling.withColumn("_k", ci(c))
    return keyed.join(totals.where(F.col("occurrences") > 1), "_k", "inner").drop("_k")


def duplicate_keys(cat: Catalog) -> DataFrame:
    """One row per row whose key value occurs more than once (every copy listed)."""
    parts = []
    for table, label, cols, collated in UNIQUE_KEYS:
        if table not in cat:
            continue
        dups = _duplicate_spellings(cat[table], cols, collated).select(*cols, "occurrences")
        parts.append(
            cat[table]
            .select(*cols)
            .join(dups, cols)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(label).alias("column_name"),
                _key_text(cols).alias("key_value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    return _union(parts)


def duplicate_rows(cat: Catalog) -> DataFrame:
    """(table_name, column_name, row_ref) for each row holding a duplicated key."""
    parts = []
    for table, label, cols, collated in UNIQUE_KEYS:
        if table not in cat:
            continue
        dups = _duplicate_spellings(cat[table], cols, collated).select(*cols)
        parts.append(
            cat[table]
            .join(dups, cols, "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(label).alias("column_name"), row_ref(table).alias("row_ref"))
        )
    return _union(parts)


def missing_parents(cat: Catalog) -> DataFrame:
    """One row per row whose non-NULL reference names no parent row."""
    parts = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        if child not in cat or parent not in cat:
            continue
        parents = cat[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull())
        parts.append(
            cat[child]
            .where(F.col(col).isNotNull())
            .join(parents, col, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                row_ref(child).alias("row_ref"),
                F.col(col).cast("bigint").alias("missing_value"),
            )
        )
    return _union(parts)


def integrity_violations(cat: Catalog) -> DataFrame:
    """Every violation of every declared constraint: row rules, keys and references."""
    rows = row_violations(cat).select("table_name", "rule", "column_name", "row_ref")
    dups = duplicate_rows(cat).select("table_name", F.lit("duplicate_key").alias("rule"), "column_name", "row_ref")
    refs = missing_parents(cat).select("table_name", F.lit("missing_parent").alias("rule"), "column_name", "row_ref")
    return rows.unionByName(dups).unionByName(refs)
