"""Constraint-check jobs over a stored catalogue folder, with DuckDB statements of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from numisma import schema as S
from numisma.operators import quality as Q
from numisma.sources.tables import read_catalog


def check_row_constraints(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return Q.row_violations(read_catalog(spark, catalog_dir)).select("table_name", "column_name", "row_ref", "rule")


def check_unique_keys(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return Q.duplicate_keys(read_catalog(spark, catalog_dir))


def check_foreign_keys(spark: SparkSession, catalog_dir: str) -> DataFrame:
    names = ["issuers", "mints", "coins", "coin_mints", "related_types"]
    return Q.missing_parents(read_catalog(spark, catalog_dir, names))


def check_catalog_integrity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return Q.integrity_violations(read_catalog(spark, catalog_dir))


def _ref_sql(table: str) -> str:
    if table == "coin_mints":
        return "CAST(coin_id AS VARCHAR) || ',' || CAST(mint_id AS VARCHAR)"
    return "CAST(id AS VARCHAR)"


def _row_rule_selects() -> list[tuple[str, str, str, str]]:
    """(table, column, rule, predicate) for every row rule, in DuckDB syntax."""
    out = []
    for t in S.CATALOG_TABLES:
        for c in S.NOT_NULL.get(t, []):
            out.append((t, c, "not_null", f"{c} IS NULL"))
        for c, n in S.MAX_LENGTH.get(t, {}).items():
            out.append((t, c, "too_long", f"length({c}) > {n}"))
        for c in S.UNSIGNED.get(t, []):
            out.append((t, c, "out_of_range", f"({c} < 0 OR {c} > {S.UINT_MAX})"))
    return out


CHECK_ROW_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_ref_sql(t)} AS row_ref, '{r}' AS rule FROM {t} WHERE {p}"
    for t, c, r, p in _row_rule_selects()
)


def _key_sql(table: str, label: str, cols: list[str], collated: bool) -> tuple[str, str, str]:
    """(partition expression, key text, non-NULL predicate) of one unique key."""
    if collated:
        return f"lower(strip_accents({cols[0]}))", cols[0], f"{cols[0]} IS NOT NULL"
    if len(cols) == 2:
        return ", ".join(cols), _ref_sql(table), " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return cols[0], f"CAST({cols[0]} AS VARCHAR)", f"{cols[0]} IS NOT NULL"


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{label}' AS column_name, {_key_sql(t, label, cols, ci)[1]} AS key_value, "
    f"count(*) OVER (PARTITION BY {_key_sql(t, label, cols, ci)[0]}) AS occurrences FROM {t} "
    f"WHERE {_key_sql(t, label, cols, ci)[2]}) WHERE occurrences > 1"
    for t, label, cols, ci in Q.UNIQUE_KEYS
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {_ref_sql(c)} AS row_ref, {col} AS missing_value "
    f"FROM {c} x WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{col})"
    for c, col, p, pc in S.FOREIGN_KEYS
)

CHECK_CATALOG_INTEGRITY_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{r}' AS rule, '{c}' AS column_name, {_ref_sql(t)} AS row_ref FROM {t} WHERE {p}"
        for t, c, r, p in _row_rule_selects()
    ]
    + [
        f"SELECT table_name, 'duplicate_key' AS rule, column_name, row_ref FROM (SELECT '{t}' AS table_name, "
        f"'{label}' AS column_name, {_ref_sql(t)} AS row_ref, count(*) OVER (PARTITION BY {_key_sql(t, label, cols, ci)[0]}) AS n "
        f"FROM {t} WHERE {_key_sql(t, label, cols, ci)[2]}) WHERE n > 1"
        for t, label, cols, ci in Q.UNIQUE_KEYS
    ]
    + [
        f"SELECT '{c}' AS table_name, 'missing_parent' AS rule, '{col}' AS column_name, {_ref_sql(c)} AS row_ref "
        f"FROM {c} x WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{col})"
        for c, col, p, pc in S.FOREIGN_KEYS
    ]
)
