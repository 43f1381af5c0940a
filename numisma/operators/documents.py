"""Landed type documents: parse once, classify, flatten, and derive catalogue inputs.

``stage_documents`` is the single expensive step: it removes exact repeats,
parses every body once as VARIANT, assigns each document at most one reject
reason, and projects every field the catalogue needs as flat, typed columns
(the VARIANT itself never crosses a shuffle).  Everything else in this module
works on that staged frame, which a pipeline can write once and reread.

Load order is ascending binary path, then landed_at.  "Last wins" and "first
wins" are computed with partial aggregates (``last_by``/``first_by``), so a
type id or issuer that holds a large share of documents never lands in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numisma import schema as S
from numisma.functions import json_values as J
from numisma.functions.cleaning import bounded_value, partial_date, rounded
from numisma.functions.collation import ci

LOAD_ORDER = ["path", "landed_at"]

# Flat coin columns copied from same-named or nested text fields.
TEXT_FIELDS: list[tuple[str, str]] = [
    ("url", "$.url"),
    ("title", "$.title"),
    ("category", "$.category"),
    ("issuer_code", "$.issuer.code"),
    ("issuer_name", "$.issuer.name"),
    ("issuer_wikidata_id", "$.issuer.wikidata_id"),
    ("value_text", "$.value.text"),
    ("currency_name", "$.value.currency.name"),
    ("shape", "$.shape"),
    ("composition", "$.composition.text"),
    ("technique", "$.technique.text"),
    ("orientation", "$.orientation"),
    ("obverse_picture", "$.obverse.picture"),
    ("reverse_picture", "$.reverse.picture"),
    ("comments", "$.comments"),
]

# Numeric coin columns and the type each must fit once rounded.
NUMBER_FIELDS: list[tuple[str, str, str]] = [
    ("min_year", "$.min_year", "smallint"),
    ("max_year", "$.max_year", "smallint"),
    ("weight", "$.weight", "decimal(10,4)"),
    ("size", "$.size", "decimal(8,2)"),
    ("thickness", "$.thickness", "decimal(8,2)"),
]

FLAT_COLUMNS = [
    "path", "landed_at", "type_id", "url", "title", "category", "issuer_code", "issuer_name",
    "min_year", "max_year", "value_text", "value_numeric", "currency_name", "weight", "size", "thickness",
    "shape", "composition", "technique", "orientation", "demonetized", "demonetization_date",
    "demonetization_year", "obverse_picture", "reverse_picture", "comments", "tags", "raw_json",
]


def _mint_entries(v: Column) -> Column:
    """The mints list as array<struct<id, name>> (both as text); NULL, absent or not a list gives []."""
    entries = F.coalesce(J.get(v, "$.mints", "array<variant>"), F.array().cast("array<variant>"))
    return F.transform(
        entries,
        lambda e: F.struct(
            J.digits_text(J.get(e, "$.id")).alias("id"),
            J.text(J.get(e, "$.name")).alias("name"),
        ),
    )


# Text columns whose length is bounded, with their limits in characters.
TEXT_LIMITS: dict[str, int] = {
    "url": 512, "title": 512, "obverse_picture": 512, "reverse_picture": 512, "category": 100,
    "value_text": 255, "currency_name": 200, "shape": 80, "composition": 255, "technique": 255,
    "orientation": 50, "issuer_code": 100, "issuer_name": 200, "issuer_wikidata_id": 64,
}


def _any(conds: list[Column]) -> Column:
    """True when any condition is true; NULL conditions count as false."""
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _parsed_once(type_files: DataFrame) -> DataFrame:
    """Distinct landed rows with the body parsed as VARIANT in ``_v``.

    The parse is an output of the de-duplicating aggregate and wraps an
    aggregate function (``count(*) > 0`` always holds), so the optimizer cannot
    push filters on parsed fields below the aggregate into the scan, where the
    parse would be inlined into every predicate.  Each distinct body is parsed
    once, after the shuffle, and the VARIANT never crosses a shuffle.
    """
    return type_files.groupBy("path", "landed_at", "body").agg(
        F.when(F.count(F.lit(1)) > 0, J.parse("body")).alias("_v")
    )


def _fields(parsed: DataFrame) -> DataFrame:
    """Step 1: one VARIANT lookup per document field, each kept as its own column beside those of ``parsed``."""
    v = F.col("_v")
    return parsed.select(
        *[c for c in parsed.columns if c != "_v"],
        J.is_object(v).alias("_is_object"),
        J.get(v, "$.id").alias("_id"),
        *[J.get(v, path, "string").alias(name) for name, path in TEXT_FIELDS],
        *[J.get(v, path).alias("_raw_" + name) for name, path, _ in NUMBER_FIELDS],
        J.text(J.get(v, "$.value.numeric_value")).alias("value_raw"),
        J.text(J.get(v, "$.demonetization.demonetization_date")).alias("demonetization_raw"),
        J.get(v, "$.demonetization.is_demonetized").alias("_flag"),
        J.get(v, "$.tags", "array<string>").alias("_tags"),
        _mint_entries(v).alias("mints"),
        F.transform(J.get(v, "$.related_types", "array<variant>"), lambda e: J.strict_id(J.get(e, "$.id"))).alias("related"),
    )


def _readings(fields: DataFrame) -> DataFrame:
    """Step 2: typed readings of the looked-up fields (numbers rounded, id checked, flag read)."""
    keep = [c for c in fields.columns if not c.startswith("_raw_") and c not in ("_id", "_flag", "_tags")]
    return fields.select(
        *keep,
        J.strict_id(F.col("_id")).alias("type_id"),
        *[J.present(F.col("_raw_" + name)).alias("_has_" + name) for name, _, _ in NUMBER_FIELDS],
        *[rounded(J.number_text(F.col("_raw_" + name)), dtype).alias(name) for name, _, dtype in NUMBER_FIELDS],
        F.coalesce(J.kind(F.col("_flag")) == "BOOLEAN", F.lit(False)).alias("_flag_is_bool"),
        J.get(F.col("_flag"), "$", "boolean").alias("_flag_value"),
        F.coalesce(F.array_join("_tags", ","), F.lit("")).alias("tags"),
    )


def _reject_reason() -> Column:
    """The first failing rule of a document, from the columns of step 2."""
    unnamed = F.exists("mints", lambda m: m["id"].isNotNull() & m["name"].isNull())
    bad_values = [F.col("_has_" + name) & F.col(name).isNull() for name, _, _ in NUMBER_FIELDS]
    long_fields = [F.char_length(c) > n for c, n in TEXT_LIMITS.items()]
    long_mints = F.exists("mints", lambda m: (F.char_length(m["id"]) > 64) | (F.char_length(m["name"]) > 255))
    return (
        F.when(~F.col("_is_object"), "bad_json")
        .when(F.col("type_id").isNull(), "missing_id")
        .when(_any([unnamed]), "unnamed_mint")
        .when(_any(bad_values), "bad_value")
        .when(_any(long_fields + [long_mints]), "too_long")
    )


STAGED_COLUMNS = FLAT_COLUMNS + [
    "reason", "issuer_wikidata_id", "value_raw", "value_reason", "demonetization_raw", "mints",
]


def stage_documents(type_files: DataFrame) -> DataFrame:
    """Distinct landed rows, each parsed once, with its reject reason and flat coin columns.

    Columns: path, landed_at, reason (NULL when accepted), the flat coin
    columns of ``FLAT_COLUMNS`` (raw_json is the body), issuer_wikidata_id,
    value_raw and value_reason (the face value as text and why it was not
    stored), demonetization_raw, and mints (array of id/name text structs).

    The work is layered: one lookup per field, then typed readings, then the
    final columns.  The last layer is emitted through a one-row generator, a
    boundary that filters on its outputs (such as ``reason IS NULL``) cannot
    cross, so no filter re-inlines the lookups and no expression is
    evaluated more than once per document.
    """
    return _typed(_parsed_once(type_files), STAGED_COLUMNS)


def declared_relations(type_files: DataFrame) -> DataFrame:
    """(type_id, related_api_id) for each valid type id that an accepted document lists as related, repeats included."""
    staged = _typed(_parsed_once(type_files), ["reason", "type_id", "related"])
    return accepted(staged).select("type_id", F.explode("related").alias("related_api_id")).where("related_api_id is not null")


def read_sources(coins: DataFrame) -> DataFrame:
    """Each coin with a source document, beside what ``stage_documents`` reads in it.

    ``stored`` holds the coin's own columns; path and landed_at, which a stored
    document has no longer, are left out.
    """
    bodies = coins.where("raw_json is not null").select(
        F.struct(*[c for c in coins.columns if c != "raw_json"]).alias("stored"),
        F.col("raw_json").alias("body"),
        J.parse("raw_json").alias("_v"),
    )
    return _typed(bodies, ["stored", *[c for c in STAGED_COLUMNS if c not in LOAD_ORDER]])


def _typed(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The given staged columns of parsed documents (``body`` and its VARIANT ``_v``), and any of ``parsed``."""
    r = _readings(_fields(parsed))
    value, value_reason = bounded_value(F.col("value_raw"))
    date, year = partial_date(F.col("demonetization_raw"))
    final = {
        "reason": _reject_reason(),
        "value_numeric": value,
        "value_reason": value_reason,
        "demonetized": F.when(F.col("_flag_is_bool") & F.coalesce(F.col("_flag_value"), F.lit(False)), 1)
        .otherwise(0)
        .cast("tinyint"),
        "demonetization_date": date,
        "demonetization_year": year,
        "raw_json": F.col("body"),
    }
    cols = [final[c].alias(c) if c in final else F.col(c) for c in columns]
    return r.select(F.inline(F.array(F.struct(*cols))))


def rejects(staged: DataFrame) -> DataFrame:
    """Documents the catalogue cannot take, each with its first failing rule."""
    return staged.where(F.col("reason").isNotNull()).select("path", "landed_at", "reason", F.col("raw_json").alias("body"))


def accepted(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull())


def flatten(staged: DataFrame) -> DataFrame:
    """Accepted documents as flat, cleaned coin columns."""
    return accepted(staged).select(*FLAT_COLUMNS)


def latest_per_type(staged: DataFrame) -> DataFrame:
    """Per type id, the last accepted document in load order (path, landed_at) and the document count."""
    docs = accepted(staged)
    return (
        docs.groupBy("type_id")
        .agg(F.max(F.struct(*LOAD_ORDER)).alias("_last"), F.count(F.lit(1)).alias("files"))
        .select("type_id", "_last.path", "_last.landed_at", "files")
    )


def winners(staged: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The whole winning (last in load order) accepted document per type id, flat columns.

    The winner is found on the order columns and a hash of the body alone; its
    other columns are looked up once, so no aggregate carries whole documents.
    Give it staged documents that were written, as it reads them twice.
    """
    order = order or LOAD_ORDER
    docs = accepted(staged).withColumn("_body", F.xxhash64("raw_json"))
    last = docs.groupBy("type_id").agg(F.max(F.struct(*order, "_body")).alias("_last"))
    return docs.join(last.select("type_id", "_last.*"), ["type_id", *order, "_body"]).select(*FLAT_COLUMNS, "issuer_wikidata_id")


def names_issuer(code: Column | str = "issuer_code", name: Column | str = "issuer_name") -> Column:
    """A document names an issuer when its code and name are both non-empty."""
    c = F.col(code) if isinstance(code, str) else code
    n = F.col(name) if isinstance(name, str) else name
    return F.coalesce((c != "") & (n != ""), F.lit(False))


def issuers_named(staged: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Issuers named by accepted documents, one row per code ignoring case and accents.

    api_code keeps the first naming document's spelling; name and wikidata_id
    come from the last one; documents counts the naming documents.
    """
    order = order or LOAD_ORDER
    docs = accepted(staged).where(names_issuer())
    first = F.min(F.struct(*order, "issuer_code"))
    last = F.max(F.struct(*order, "issuer_name", "issuer_wikidata_id"))
    grouped = docs.groupBy(ci("issuer_code").alias("_k")).agg(
        first.alias("_first"), last.alias("_last"), F.count(F.lit(1)).alias("documents")
    )
    return grouped.select(
        F.col("_first.issuer_code").alias("api_code"),
        F.col("_last.issuer_name").alias("name"),
        F.col("_last.issuer_wikidata_id").alias("wikidata_id"),
        "documents",
        *[F.col("_first." + c).alias("first_" + c) for c in order],
        *[F.col("_last." + c).alias("last_" + c) for c in order],
    )


def mint_entries(staged: DataFrame) -> DataFrame:
    """One row per mint entry of an accepted document, skipping entries with neither id nor name."""
    return (
        accepted(staged)
        .select("path", "landed_at", "type_id", F.posexplode("mints").alias("position", "m"))
        .where(F.col("m.id").isNotNull() | (F.coalesce(F.col("m.name"), F.lit("")) != ""))
        .select(
            "path", "landed_at", F.col("position").cast("int").alias("position"), "type_id",
            F.col("m.id").alias("mint_api_id"), F.col("m.name").alias("mint_name"),
        )
    )


def value_warnings(staged: DataFrame) -> DataFrame:
    """Accepted documents whose face value was present but could not be stored."""
    return accepted(staged).where(F.col("value_reason").isNotNull()).select(
        "path", "landed_at", "type_id", F.col("value_raw").alias("raw_value"), F.col("value_reason").alias("reason")
    )


def demonetization_dates(staged: DataFrame) -> DataFrame:
    """Each accepted document's raw demonetization date split into date and year."""
    return accepted(staged).select(
        "path", "landed_at", "type_id", F.col("demonetization_raw").alias("raw"),
        F.col("demonetization_date").alias("date"), F.col("demonetization_year").alias("year"),
    )


# The columns that a stored coin and its source document share by name.
SHARED_COLUMNS = [c for c in S.COINS.names if c in FLAT_COLUMNS and c != "raw_json"]


def edited_values(coins: DataFrame) -> DataFrame:
    """Every stored coin value that differs from the one its source document gives, as text.

    Coins without a source document, or with one that a load would reject, give
    no rows.  Values compare by value and exactly: NULL differs from '', and
    case, accents and spaces count.
    """
    def pair(c: str) -> Column:
        stored, source = F.col("stored")[c], F.col(c)
        texts = F.struct(
            F.lit(c).alias("column_name"), stored.cast("string").alias("stored_value"), source.cast("string").alias("source_value")
        )
        return F.when(~stored.eqNullSafe(source), texts)

    return accepted(read_sources(coins)).select(
        "stored.id", "stored.api_id", F.inline(F.array_compact(F.array(*map(pair, SHARED_COLUMNS))))
    )


def mark_edits(coins: DataFrame) -> DataFrame:
    """Stored coins with ``_edited``, the names of the columns whose value differs from the coin's source document.

    It is read row by row, so the source documents are neither joined nor shuffled.
    """
    stored = F.struct(*coins.columns).alias("stored")
    bodies = coins.select(stored, F.col("raw_json").alias("body"), J.parse("raw_json").alias("_v"))
    read = _typed(bodies, ["stored", "reason", *SHARED_COLUMNS])
    edited = F.array_compact(F.array(*[F.when(~F.col("stored")[c].eqNullSafe(F.col(c)), c) for c in SHARED_COLUMNS]))
    has_source = F.col("stored.raw_json").isNotNull() & F.col("reason").isNull()
    return read.select("stored.*", F.when(has_source, edited).alias("_edited"))
