"""Jobs over the discovery crawl's responses (and the landed files it checks against)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from numisma.operators import crawl as C
from numisma.session import new_run_dir
from numisma.sources.tables import read_table, reread, write_table
from numisma.plans.documents import saved_ids


def _responses(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_table(spark, catalog_dir, "api_responses")


def unwrap_envelopes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return C.envelope_items(_responses(spark, catalog_dir))


def extract_type_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return C.type_ids(_responses(spark, catalog_dir))


def issuer_codes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return C.issuer_codes(_responses(spark, catalog_dir))


def build_id_pool(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return C.id_pool(_responses(spark, catalog_dir))


def approx_pool_size(spark: SparkSession, catalog_dir: str, rsd: float = 0.01) -> DataFrame:
    return C.approx_pool_size(_responses(spark, catalog_dir), rsd)


def plan_pages(spark: SparkSession, catalog_dir: str, seed: int = 0) -> DataFrame:
    return C.page_plans(_responses(spark, catalog_dir), seed)


def discovery_yield(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return C.discovery_yield(_responses(spark, catalog_dir))


def saturation_point(spark: SparkSession, catalog_dir: str, patience: int = 40) -> DataFrame:
    return C.saturation_point(_responses(spark, catalog_dir), patience)


def top_up_pool(spark: SparkSession, catalog_dir: str, low: int = 200, high: int = 1000) -> DataFrame:
    return C.top_up_pool(_responses(spark, catalog_dir), low, high)


def plan_search_calls(spark: SparkSession, catalog_dir: str, seed: int = 0) -> DataFrame:
    return C.search_plan(_responses(spark, catalog_dir), seed)


def pending_type_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return C.pending_ids(_responses(spark, catalog_dir), read_table(spark, catalog_dir, "type_files"))


def plan_detail_fetches(
    spark: SparkSession, catalog_dir: str, budget: int = 2000, target: int = 1800, seed: int = 0
) -> DataFrame:
    files = read_table(spark, catalog_dir, "type_files")
    return C.detail_plan(_responses(spark, catalog_dir), files, budget, target, seed)


def crawl_run_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return C.run_stats(_responses(spark, catalog_dir), read_table(spark, catalog_dir, "type_files"))


def land_type_documents(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed documents from the crawl's detail calls, written as a table in a new folder."""
    folder = out_dir or new_run_dir(spark, "land_type_documents")
    write_table(C.landed_documents(_responses(spark, catalog_dir)), folder, "landed_documents")
    return reread(spark, folder, "landed_documents").select("path", "type_id", "body", "run_id", "call_seq")


def sample_type_ids(spark: SparkSession, catalog_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    ids = saved_ids(read_table(spark, catalog_dir, "type_files")).select("type_id")
    return C.sample_ids(ids, n, seed)

