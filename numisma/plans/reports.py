"""Report jobs: read a catalogue folder and return one report.

Each job takes ``(spark, catalog_dir)`` plus optional parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numisma.functions.spans import register_span_function
from numisma.operators import reports as R
from numisma.sources.tables import read_catalog


def issuer_summary(spark: SparkSession, catalog_dir: str, k: int = 50) -> DataFrame:
    return R.issuer_summary(read_catalog(spark, catalog_dir, ["coins", "issuers"]), k)


def coins_of_issuer(spark: SparkSession, catalog_dir: str, code: str = "barbade") -> DataFrame:
    return R.coins_of_issuer(read_catalog(spark, catalog_dir, ["coins", "issuers"]), code)


def coin_mint_details(spark: SparkSession, catalog_dir: str, api_ids: Sequence[int] = (66, 1066)) -> DataFrame:
    return R.coin_mint_details(read_catalog(spark, catalog_dir, ["coins", "issuers", "coin_mints", "mints"]), api_ids)


def mints_with_coins(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return R.mints_with_coins(read_catalog(spark, catalog_dir, ["mints", "coin_mints", "coins"]))


def overall_value_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return R.overall_value_stats(read_catalog(spark, catalog_dir, ["coins"]))


def year_buckets(spark: SparkSession, catalog_dir: str, width: int = 50) -> DataFrame:
    return R.year_buckets(read_catalog(spark, catalog_dir, ["coins"]), width)


def coin_overview(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return R.coin_overview(read_catalog(spark, catalog_dir, ["coins", "issuers", "coin_mints", "mints"]))


def list_by_year(
    spark: SparkSession, catalog_dir: str, limit: int | None = None, offset: int = 0
) -> DataFrame:
    return R.list_by_year(read_catalog(spark, catalog_dir, ["coins"]), limit, offset)


def recent_audit(spark: SparkSession, catalog_dir: str, k: int = 20) -> DataFrame:
    return R.recent_audit(read_catalog(spark, catalog_dir, ["coin_audit"]), k)


def top_year_spans(spark: SparkSession, catalog_dir: str, k: int = 10) -> DataFrame:
    return R.top_year_spans(read_catalog(spark, catalog_dir, ["coins"]), k)


def overview_for_issuer(
    spark: SparkSession, catalog_dir: str, issuer_name: str | None = "Barbados", k: int | None = None
) -> DataFrame:
    cat = read_catalog(spark, catalog_dir, ["coins", "issuers", "coin_mints", "mints"])
    return R.overview_for_issuer(cat, issuer_name, k)


def coin_span_lookup(
    spark: SparkSession, catalog_dir: str, api_ids: Sequence[int] = (66, 1066, 34815)
) -> DataFrame:
    return R.coin_span_lookup(read_catalog(spark, catalog_dir, ["coins"]), api_ids)


def register_catalog_views(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return R.register_views(read_catalog(spark, catalog_dir))


def list_by_year_page(spark: SparkSession, catalog_dir: str, page_size: int = 100) -> DataFrame:
    return R.list_by_year_page(read_catalog(spark, catalog_dir, ["coins"]), page_size)


def coins_of_issuer_present(spark: SparkSession, catalog_dir: str, codes: Sequence[str] | None = None) -> DataFrame:
    return R.coins_of_issuers(read_catalog(spark, catalog_dir, ["coins", "issuers"]), codes)


def coin_mint_details_present(spark: SparkSession, catalog_dir: str, api_ids: Sequence[int] | None = None) -> DataFrame:
    return R.coin_mint_details(read_catalog(spark, catalog_dir, ["coins", "issuers", "coin_mints", "mints"]), api_ids)


def related_type_spans(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The year span of each related-type edge's coin beside that of the type it points to, by the SQL function."""
    cat = read_catalog(spark, catalog_dir, ["coins", "related_types"])
    register_span_function(cat["coins"])
    edges = cat["related_types"].join(cat["coins"].select(F.col("id").alias("coin_id"), "api_id"), "coin_id", "left")
    return spark.sql(
        """
        SELECT id, api_id, related_api_id,
               fn_coin_span(api_id) AS year_span, fn_coin_span(related_api_id) AS related_year_span
        FROM {edges}
        """,
        edges=edges,
    )


RELATED_TYPE_SPANS_SQL = """
WITH spans AS (
    SELECT api_id, max_year::INT - min_year::INT AS year_span
    FROM coins QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY id) = 1)
SELECT r.id, c.api_id, r.related_api_id, a.year_span, b.year_span AS related_year_span
FROM related_types r
LEFT JOIN coins c ON c.id = r.coin_id
LEFT JOIN spans a ON a.api_id = c.api_id
LEFT JOIN spans b ON b.api_id = r.related_api_id
"""
