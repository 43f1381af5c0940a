"""Join, aggregate and top-k reports over a stored catalogue.

Each report takes a ``Catalog`` and parameters and returns a lazy DataFrame.
Fact tables (coins, coin_mints) are aggregated before they meet wide rows or
dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numisma.functions.collation import ci, ci_equals, plain
from numisma.operators.ordering import number_rows
from numisma.sources.tables import Catalog


def issuer_summary(cat: Catalog, k: int = 50) -> DataFrame:
    """Top ``k`` issuers by coin count, with mean weight and demonetized count.

    Coins are reduced to one row per issuer id first (map-side partial
    aggregation absorbs a hot issuer), then joined to the issuer dimension, so
    dangling or NULL issuer ids drop out and namesake issuers stay apart.
    """
    per_issuer = (
        cat["coins"]
        .where(F.col("issuer_id").isNotNull())
        .groupBy("issuer_id")
        .agg(
            F.count(F.lit(1)).alias("coin_count"),
            F.avg("weight").cast("double").alias("avg_weight"),
            F.sum(F.when(F.col("demonetized") == 1, 1).otherwise(0)).cast("bigint").alias("demonetized_count"),
        )
    )
    issuers = cat["issuers"].select(F.col("id").alias("issuer_id"), F.col("name").alias("issuer_name"))
    return (
        per_issuer.join(issuers, "issuer_id", "inner")
        .select("issuer_id", "issuer_name", "coin_count", "avg_weight", "demonetized_count")
        .orderBy(F.desc("coin_count"), F.asc("issuer_id"))
        .limit(k)
    )


def coins_of_issuer(cat: Catalog, code: str = "barbade") -> DataFrame:
    """Coins whose issuer has api_code ``code`` (ignoring case and accents)."""
    matching = cat["issuers"].where(ci_equals("api_code", F.lit(code))).select(
        F.col("id").alias("issuer_id"), F.col("name").alias("issuer_name")
    )
    return (
        cat["coins"]
        .select("api_id", "title", "issuer_id")
        .join(matching, "issuer_id", "inner")
        .select("api_id", "title", "issuer_name")
    )


def coin_mint_details(cat: Catalog, api_ids: Sequence[int] | None = (66, 1066)) -> DataFrame:
    """Chosen coins, or all for None, with their issuer and every mint that struck them (left joins)."""
    coins = cat["coins"].select("id", "api_id", "title", "issuer_id")
    if api_ids is not None:
        coins = coins.where(F.col("api_id").isin(list(api_ids)))
    issuers = cat["issuers"].select(F.col("id").alias("issuer_id"), F.col("name").alias("issuer"))
    mints = cat["mints"].select(F.col("id").alias("mint_id"), F.col("name").alias("mint_name"))
    links = cat["coin_mints"].select(F.col("coin_id").alias("id"), "mint_id")
    return (
        coins.join(issuers, "issuer_id", "left")
        .join(links, "id", "left")
        .join(mints, "mint_id", "left")
        .select("api_id", "title", "issuer", "mint_name")
    )


def mints_with_coins(cat: Catalog) -> DataFrame:
    """Every mint with the titles of the coins it struck, mints without coins kept.

    The bridge meets the mint dimension on its own side, so the mint
    that holds a large share of links never becomes one reduce partition; mints
    without links are found against the distinct linked mint ids.
    """
    mints = cat["mints"].select(F.col("id").alias("mint_id"), F.col("name").alias("mint_name"))
    coins = cat["coins"].select(F.col("id").alias("coin_id"), "title")
    linked = (
        cat["coin_mints"]
        .select("coin_id", "mint_id")
        .join(mints, "mint_id", "inner")
        .join(coins, "coin_id", "left")
        .select("mint_name", "title", "coin_id")
    )
    linked_ids = cat["coin_mints"].select("mint_id").distinct()
    unlinked = mints.join(linked_ids, "mint_id", "left_anti").select("mint_name", F.lit(None).cast("string").alias("title"))
    every = linked.unionByName(unlinked.withColumn("coin_id", F.lit(None).cast("bigint")))
    return every.orderBy(ci("mint_name"), "title", "coin_id").select("mint_name", "title")


def overall_value_stats(cat: Catalog) -> DataFrame:
    """Count, mean value and total weight over coins that have a face value."""
    valued = cat["coins"].where(F.col("value_numeric").isNotNull())
    return valued.agg(
        F.count(F.lit(1)).alias("total_coins"),
        F.avg("value_numeric").cast("double").alias("avg_value"),
        F.sum("weight").cast("decimal(20,4)").alias("total_weight"),
    )


def year_buckets(cat: Catalog, width: int = 50) -> DataFrame:
    """Coins grouped into ``width``-year buckets of min_year, newest bucket first."""
    y = F.col("min_year").cast("bigint")
    bucket = (F.floor(y / F.lit(width)) * F.lit(width)).cast("bigint")
    return (
        cat["coins"]
        .where(F.col("min_year").isNotNull())
        .groupBy(bucket.alias("decade_group"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg("weight").cast("double").alias("avg_wt"))
        .orderBy(F.desc("decade_group"))
    )


def mint_lists(cat: Catalog, coin_ids: DataFrame | None = None) -> DataFrame:
    """Per coin id, the '; '-joined distinct linked mint names, sorted ignoring case and accents.

    The bridge is aggregated on its own (one small set of names per coin)
    before it meets the wide coin rows.  ``coin_ids`` optionally restricts the
    work to some coins.
    """
    links = cat["coin_mints"].select("coin_id", "mint_id")
    if coin_ids is not None:
        links = links.join(coin_ids.select("coin_id").distinct(), "coin_id", "left_semi")
    mints = cat["mints"].select(F.col("id").alias("mint_id"), "name")
    distinct_names = (
        links.join(mints, "mint_id", "inner")
        .groupBy("coin_id", ci("name").alias("_k"))
        .agg(F.min("name").alias("name"))
    )
    return distinct_names.groupBy("coin_id").agg(
        plain(F.expr("listagg(name, '; ') WITHIN GROUP (ORDER BY _k)")).alias("mints")
    )


OVERVIEW_COLUMNS = [
    "coin_pk", "api_id", "title", "min_year", "max_year", "issuer_name", "mints", "value_text", "value_numeric",
]


def coin_overview(cat: Catalog, coins: DataFrame | None = None) -> DataFrame:
    """One row per coin with its issuer name and its sorted distinct mint names."""
    c = (coins if coins is not None else cat["coins"]).select(
        F.col("id").alias("coin_pk"), "api_id", "title", "min_year", "max_year", "issuer_id", "value_text", "value_numeric"
    )
    issuers = cat["issuers"].select(F.col("id").alias("issuer_id"), F.col("name").alias("issuer_name"))
    names = mint_lists(cat, c.select(F.col("coin_pk").alias("coin_id")) if coins is not None else None)
    return (
        c.join(issuers, "issuer_id", "left")
        .join(names.withColumnRenamed("coin_id", "coin_pk"), "coin_pk", "left")
        .select(*OVERVIEW_COLUMNS)
    )


def overview_for_issuer(cat: Catalog, issuer_name: str | None = "Barbados", k: int | None = None) -> DataFrame:
    """First ``k`` overview rows by api_id, optionally for one issuer name.

    The top ``k`` coins are chosen first; only those few coins then get their
    issuer and mint lists, so the preview never aggregates the whole bridge.
    """
    if k is None:
        k = 10 if issuer_name is not None else 50
    coins = cat["coins"]
    if issuer_name is not None:
        named = cat["issuers"].where(ci_equals("name", F.lit(issuer_name))).select(F.col("id").alias("issuer_id"))
        coins = coins.join(named, "issuer_id", "left_semi")
    top = coins.orderBy("api_id", "id").limit(k)
    return coin_overview(cat, top).orderBy("api_id", "coin_pk")


def list_by_year(cat: Catalog, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Coins with positive years in chronological order, numbered, optionally one page."""
    rows = cat["coins"].where((F.col("min_year") > 0) & (F.col("max_year") > 0)).select(
        "id", "api_id", "title", "min_year", "max_year"
    )
    order = [F.asc("min_year"), ci("title").asc_nulls_first(), F.asc("id")]
    numbered = number_rows(rows, order, "position").where(F.col("position") > offset)
    if limit is not None:
        numbered = numbered.where(F.col("position") <= offset + limit)
    return numbered.select("position", "api_id", "title", "min_year", "max_year")


def list_by_year_page(cat: Catalog, page_size: int = 100) -> DataFrame:
    """The whole chronological list with each coin's 1-based page of ``page_size`` coins."""
    page = (F.floor((F.col("position") - 1) / page_size) + 1).cast("bigint")
    return list_by_year(cat).select(page.alias("page"), "position", "api_id", "title", "min_year", "max_year")


def coins_of_issuers(cat: Catalog, codes: Sequence[str] | None = None) -> DataFrame:
    """The coins of the issuers with the given codes, ignoring case and accents; of every issuer by default."""
    issuers = cat["issuers"]
    if codes is not None:
        issuers = issuers.where(F.exists(F.array(*map(F.lit, codes)), lambda c: ci("api_code") == ci(c)))
    issuers = issuers.select(F.col("id").alias("issuer_id"), F.col("api_code").alias("issuer_code"), F.col("name").alias("issuer_name"))
    return cat["coins"].join(issuers, "issuer_id").select("issuer_code", "issuer_name", "api_id", "title")


def recent_audit(cat: Catalog, k: int = 20) -> DataFrame:
    """The newest ``k`` audit rows by action time (NULL times last), then id."""
    return cat["coin_audit"].orderBy(F.col("action_time").desc_nulls_last(), F.desc("id")).limit(k)


def year_span(min_year: Column | str = "min_year", max_year: Column | str = "max_year") -> Column:
    """max_year - min_year as an integer; NULL when either is NULL."""
    lo = F.col(min_year) if isinstance(min_year, str) else min_year
    hi = F.col(max_year) if isinstance(max_year, str) else max_year
    return (hi.cast("int") - lo.cast("int")).cast("int")


def top_year_spans(cat: Catalog, k: int = 10) -> DataFrame:
    """The ``k`` coins with the longest year span, NULL spans last, ties by id."""
    return (
        cat["coins"]
        .select("id", "api_id", "title", year_span().alias("year_span"))
        .orderBy(F.col("year_span").desc_nulls_last(), F.asc("id"))
        .limit(k)
    )


def coin_span_lookup(cat: Catalog, api_ids: Sequence[int] = (66, 1066, 34815)) -> DataFrame:
    """Year span of each listed type id (lowest coin id wins; NULL when unknown)."""
    spark = cat["coins"].sparkSession
    ids = spark.createDataFrame([(int(i),) for i in dict.fromkeys(api_ids)], "api_id bigint")
    spans = (
        cat["coins"]
        .where(F.col("api_id").isin([int(i) for i in api_ids]))
        .groupBy("api_id")
        .agg(F.min_by(year_span(), F.col("id")).alias("year_span"))
    )
    return ids.join(spans, "api_id", "left").select("api_id", F.col("year_span").cast("int").alias("year_span"))


CATALOG_VIEW_TABLES = ["issuers", "mints", "coins", "coin_mints", "related_types", "coin_audit"]
OVERVIEW_VIEW = "vw_coin_overview"


def register_views(cat: Catalog) -> DataFrame:
    """Register the six tables and ``vw_coin_overview`` as temporary views for SQL users."""
    spark = cat["coins"].sparkSession
    for name in CATALOG_VIEW_TABLES:
        cat[name].createOrReplaceTempView(name)
    coin_overview(cat).createOrReplaceTempView(OVERVIEW_VIEW)
    return spark.table(OVERVIEW_VIEW)
