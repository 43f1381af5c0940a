"""Literal-row changes: seeding with partial upserts, validated inserts, and ordered change sets.

Literal rows are small by nature (they come from the caller), so they are
turned into a DataFrame once; everything they are merged into stays a Spark
join against the stored tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numisma import schema as S
from numisma.functions.collation import ci
from numisma.operators.edits import max_id
from numisma.operators.ordering import first_by, last_by, number_rows

# The catalogue's seed rows: four issuers, five mints, three coins and their links.
SEED_ISSUERS = [
    {"api_code": "barbade", "name": "Barbados", "wikidata_id": "Q244"},
    {"api_code": "hong_kong", "name": "Hong Kong", "wikidata_id": "Q8646"},
    {"api_code": "equateur", "name": "Ecuador", "wikidata_id": "Q736"},
    {"api_code": "gibraltar", "name": "Gibraltar", "wikidata_id": "Q1481"},
]
SEED_MINTS = [
    {"api_mint_id": "19", "name": "Royal Canadian Mint of Ottawa"},
    {"api_mint_id": "20", "name": "Royal Canadian Mint of Winnipeg"},
    {"api_mint_id": "17", "name": "Royal Mint (Tower Hill)"},
    {"api_mint_id": "18", "name": "Heaton and Sons / The Mint Birmingham"},
    {"api_mint_id": "26", "name": "Pobjoy Mint"},
]
SEED_COINS = [
    {"api_id": 66, "title": "10 Cents", "category": "coin", "issuer_code": "barbade", "min_year": 1973,
     "max_year": 2005, "value_text": "10 Cents", "value_numeric": "0.1", "currency_name": "Dollar",
     "weight": "2.26", "size": "17.78", "shape": "Round", "composition": "Copper-nickel (75% Copper, 25% Nickel)",
     "technique": "Milled", "orientation": "medal", "comments": "Sample comments for 10 Cents",
     "tags": "Bird,Coat of Arms", "raw_json": '{"sample":"json"}'},
    {"api_id": 1066, "title": "1 Dollar - Elizabeth II", "category": "coin", "issuer_code": "hong_kong",
     "min_year": 1960, "max_year": 1970, "value_text": "1 Dollar", "value_numeric": "1.0", "currency_name": "Dollar",
     "weight": "11.6638", "size": "30", "shape": "Round", "composition": "Copper-nickel", "technique": "Milled",
     "orientation": "medal", "comments": "Sample comments for HK 1 Dollar", "tags": "Cat or feline",
     "raw_json": '{"sample":"json"}'},
    {"api_id": 34815, "title": "1 Centavo", "category": "coin", "issuer_code": "equateur", "min_year": 1872,
     "max_year": 1890, "value_text": "1 Centavo", "value_numeric": "0.01", "currency_name": "Peso",
     "weight": "5.9", "size": "26", "shape": "Round", "composition": "Copper", "technique": "Milled",
     "orientation": "variable", "comments": "Sample comments for 1 Centavo", "tags": "Laurel",
     "raw_json": '{"sample":"json"}'},
]
SEED_LINKS = [(66, "19"), (66, "17"), (1066, "18")]

# Columns an existing key updates when seeded again.
SEED_UPDATES = {"issuers": ["name"], "mints": ["name"], "coins": ["title", "min_year", "max_year"]}


def _value(v, dtype: T.DataType):
    if v is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(str(v))
    return v


def literal_rows(spark: SparkSession, table: str, rows: Sequence[Mapping], extra: Sequence[str] = ()) -> DataFrame:
    """Literal rows as a DataFrame of all columns of the table, ``extra`` ones and ``_seq`` (row order).

    A column that a row omits gets its declared default in that row, else NULL;
    a column given as NULL stays NULL.
    """
    own = S.ALL_TABLES[table].fields
    defaults = S.DEFAULTS.get(table, {})
    fields = own + [T.StructField(x, T.StringType()) for x in extra] + [T.StructField("_seq", T.LongType())]
    data = [
        tuple(_value(r.get(f.name, defaults.get(f.name)), f.dataType) for f in own) + tuple(r.get(x) for x in extra) + (i,)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, T.StructType(fields))


def upsert_partial(
    target: DataFrame,
    src: DataFrame,
    key: str,
    update_cols: Sequence[str],
    now: dt.datetime,
    collated: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Insert whole rows for new keys, update only ``update_cols`` for existing ones.

    The last literal row of a key supplies the update columns; a new key takes
    its other columns from its first literal row.  Returns (new table, actions)
    where actions has (natural_key, action).
    """
    kexpr = ci(key) if collated else F.col(key)
    s = src.withColumn("_k", kexpr)
    t = target.withColumn("_k", kexpr)
    src_cols = [c for c in src.columns if c != "_seq"]
    last = last_by(s, ["_k"], ["_seq"], list(update_cols), prefix="last_")
    first = first_by(s, ["_k"], ["_seq"], src_cols, prefix="first_")
    hits = last.select("_k", *[F.col("last_" + c).alias("_u_" + c) for c in update_cols], F.lit(True).alias("_hit"))
    updated = t.join(hits, "_k", "left").select(
        *[
            (F.when(F.col("_hit"), F.col("_u_" + c)).otherwise(F.col(c)) if c in update_cols else F.col(c))
            .cast(target.schema[c].dataType)
            .alias(c)
            for c in target.columns
        ]
    )
    fresh = first.join(last, "_k").join(t.select("_k").distinct(), "_k", "left_anti")
    numbered = number_rows(fresh, ["first__seq"], "id", start=max_id(target))

    def new_value(c: str):
        if c == "id":
            return F.col("id")
        if c in update_cols:
            return F.col("last_" + c)
        if c == "created_at":
            return F.coalesce("first_" + c, F.lit(now))
        return F.col("first_" + c)

    inserted = numbered.select(*[new_value(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    actions = first.join(t.select("_k", F.lit(True).alias("_known")).distinct(), "_k", "left").select(
        F.col("first_" + key).cast("string").alias("natural_key"),
        F.when(F.col("_known"), "updated").otherwise("inserted").alias("action"),
    )
    return updated.unionByName(inserted), actions
