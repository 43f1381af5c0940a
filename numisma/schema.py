"""Table schemas and declared constraints of the coin catalogue.

The catalogue has six stored tables (issuers, mints, coins, coin_mints,
related_types, coin_audit) and two landed inputs (type_files, the detail
documents, and api_responses, every call of the discovery crawl).  Schemas are
declared, never inferred, so a scan reads exactly the expected columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
SHORT = T.ShortType()
BYTE = T.ByteType()
NTZ = T.TimestampNTZType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ISSUERS = _struct(
    ("id", LONG), ("api_code", STR), ("name", STR), ("wikidata_id", STR), ("created_at", NTZ)
)

MINTS = _struct(("id", LONG), ("api_mint_id", STR), ("name", STR), ("created_at", NTZ))

COINS = _struct(
    ("id", LONG),
    ("api_id", LONG),
    ("url", STR),
    ("title", STR),
    ("category", STR),
    ("issuer_id", LONG),
    ("min_year", SHORT),
    ("max_year", SHORT),
    ("value_text", STR),
    ("value_numeric", T.DecimalType(14, 6)),
    ("currency_name", STR),
    ("weight", T.DecimalType(10, 4)),
    ("size", T.DecimalType(8, 2)),
    ("thickness", T.DecimalType(8, 2)),
    ("shape", STR),
    ("composition", STR),
    ("technique", STR),
    ("orientation", STR),
    ("demonetized", BYTE),
    ("demonetization_date", T.DateType()),
    ("demonetization_year", SHORT),
    ("obverse_picture", STR),
    ("reverse_picture", STR),
    ("comments", STR),
    ("tags", STR),
    ("raw_json", STR),
    ("created_at", NTZ),
)

COIN_MINTS = _struct(("coin_id", LONG), ("mint_id", LONG))

RELATED_TYPES = _struct(("id", LONG), ("coin_id", LONG), ("related_api_id", LONG), ("note", STR))

COIN_AUDIT = _struct(
    ("id", LONG), ("coin_api_id", LONG), ("action", STR), ("action_time", NTZ), ("notes", STR)
)

TYPE_FILES = _struct(("path", STR), ("body", STR), ("landed_at", TS))

API_RESPONSES = _struct(
    ("run_id", LONG),
    ("call_seq", LONG),
    ("kind", STR),
    ("request", STR),
    ("status", T.IntegerType()),
    ("body", STR),
    ("called_at", TS),
)

CATALOG_TABLES: dict[str, T.StructType] = {
    "issuers": ISSUERS,
    "mints": MINTS,
    "coins": COINS,
    "coin_mints": COIN_MINTS,
    "related_types": RELATED_TYPES,
    "coin_audit": COIN_AUDIT,
}

INPUT_TABLES: dict[str, T.StructType] = {
    "type_files": TYPE_FILES,
    "api_responses": API_RESPONSES,
}

ALL_TABLES: dict[str, T.StructType] = {**CATALOG_TABLES, **INPUT_TABLES}

# What a column takes in a row that does not mention it; all others take NULL.
DEFAULTS: dict[str, dict[str, int]] = {"coins": {"demonetized": 0}}

# Columns that take the time of the insert in a row that does not mention them.
STAMPED: dict[str, list[str]] = {
    "issuers": ["created_at"], "mints": ["created_at"], "coins": ["created_at"], "coin_audit": ["action_time"],
}

# The 24 coin data columns a document overwrites on upsert (all but the
# surrogate id, the natural key api_id and created_at).
COIN_DATA_COLUMNS: list[str] = [
    f.name for f in COINS.fields if f.name not in ("id", "api_id", "created_at")
]

# Upper bound of the catalogue's unsigned integer columns.
UINT_MAX = 4294967295

# Columns that must not be NULL, per table.
NOT_NULL: dict[str, list[str]] = {
    "issuers": ["api_code", "name"],
    "mints": ["name"],
    "coins": ["api_id"],
    "coin_mints": ["coin_id", "mint_id"],
    "related_types": ["coin_id", "related_api_id"],
}

# Maximum lengths in characters of bounded text columns, per table.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "issuers": {"api_code": 100, "name": 200, "wikidata_id": 64},
    "mints": {"api_mint_id": 64, "name": 255},
    "coins": {
        "url": 512,
        "title": 512,
        "category": 100,
        "value_text": 255,
        "currency_name": 200,
        "shape": 80,
        "composition": 255,
        "technique": 255,
        "orientation": 50,
        "obverse_picture": 512,
        "reverse_picture": 512,
    },
    "related_types": {"note": 255},
    "coin_audit": {"action": 20},
}

# Unsigned integer columns whose values must lie in 0..UINT_MAX, per table.
UNSIGNED: dict[str, list[str]] = {
    "issuers": ["id"],
    "mints": ["id"],
    "coins": ["id", "api_id", "issuer_id"],
    "coin_mints": ["coin_id", "mint_id"],
    "related_types": ["id", "coin_id", "related_api_id"],
    "coin_audit": ["id"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("coins", "issuer_id", "issuers", "id"),
    ("coin_mints", "coin_id", "coins", "id"),
    ("coin_mints", "mint_id", "mints", "id"),
    ("related_types", "coin_id", "coins", "id"),
]
