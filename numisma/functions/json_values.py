"""Reading loosely typed JSON values held as VARIANT.

Bodies are parsed once with ``try_parse_json`` (NULL when the text is not JSON)
and fields are read with ``try_variant_get``.  VARIANT keeps numbers exactly as
written (decimals stay decimals), which a string-typed ``from_json`` would not.
The helpers here give JSON's loose notions a SQL form: presence, truthiness,
integers read the way a lenient client reads them, and numeric text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

END = "~end~"
INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Exponents beyond this are read as this; no column holds numbers that large or small.
LONGEST_SHIFT = 400

# An optionally signed digit run, with surrounding spaces or underscores between digit groups.
LENIENT_INT_TEXT = r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$"


def parse(body: Column | str) -> Column:
    """The one JSON value that a text holds; NULL when it holds none, or anything after it.

    The parser stops after the first value, so the text is read as the first
    element of a list whose end is marked.  Of a repeated field the last value
    counts, given ``spark.sql.variant.allowDuplicateKeys``, which the table
    readers switch on.
    """
    body = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END}"]')))
    whole = (get(listed, "$[1]", "string") == END) & (F.size(as_array(listed)) == 2)
    return F.when(whole, get(listed, "$[0]"))


def get(v: Column, path: str, dtype: str = "variant") -> Column:
    return F.try_variant_get(v, path, dtype)


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: 'VOID' (null), 'BOOLEAN', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'STRING', 'ARRAY<..>', 'OBJECT<..>'."""
    return F.schema_of_variant(v)


def present(v: Column) -> Column:
    """The value exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_object(v: Column) -> Column:
    return F.coalesce(get(v, "$", "struct<_probe:variant>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """The elements of a JSON list as an array of VARIANT; NULL for anything else."""
    return get(v, "$", "array<variant>")


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(INT_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), F.lit(False))


def text(v: Column) -> Column:
    """Strings unchanged; other values as their JSON text; NULL for absent or JSON null."""
    return get(v, "$", "string")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def plain_digits(txt: Column) -> Column:
    """A decimal number given as text, written without an exponent: '1.5e3' gives '1500', '1E-3' gives '0.001'.

    The digits are moved as text, so none is lost, however many there are.
    Texts without an exponent stay as they are; NULL for texts that are not numbers.
    """

    def moved(number: Column) -> Column:
        whole = F.regexp_extract(number, r"^[+-]?([0-9]*)", 1)
        digits = F.concat(whole, F.regexp_extract(number, r"\.([0-9]*)", 1))
        shift = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
        point = F.length(whole) + F.greatest(F.lit(-LONGEST_SHIFT), F.least(F.lit(LONGEST_SHIFT), shift))
        return _bound(F.struct(number.startswith("-").alias("minus"), digits.alias("digits"), point.alias("point")), placed)

    def placed(n: Column) -> Column:
        point = F.greatest(F.lit(0), n["point"])
        digits = F.concat(F.repeat(F.lit("0"), F.greatest(F.lit(0), -n["point"])), n["digits"])
        before = F.regexp_replace(F.rpad(F.substring(digits, F.lit(1), point), point, "0"), "^0+(?=.)", "")
        after = F.regexp_replace(F.substring(digits, point + 1, F.length(digits)), "0+$", "")
        return F.regexp_replace(
            F.concat(F.when(n["minus"], "-").otherwise(""), F.when(point == 0, "0").otherwise(before), F.lit("."), after),
            r"\.$", "",
        )

    number = F.regexp_replace(txt, r"\s", "")
    return F.when(txt.rlike(NUMERIC_TEXT), F.when(txt.rlike("[eE]"), _bound(number, moved)).otherwise(number))


def digits_text(v: Column) -> Column:
    """Like ``text``, with a number written with an exponent in plain decimal digits."""
    plain = F.regexp_replace(plain_digits(text(v)), r"\.0$", "")
    return F.when(kind(v).isin("DOUBLE", "FLOAT"), plain).otherwise(text(v))


def truthy(v: Column) -> Column:
    """JSON truthiness: null, false, 0, '', [] and {} are false; absent is false."""
    k = kind(v)
    return (
        F.when(v.isNull(), False)
        .when(k == "VOID", False)
        .when(k == "BOOLEAN", get(v, "$", "boolean"))
        .when(k == "STRING", get(v, "$", "string") != "")
        .when(k.startswith("ARRAY"), F.size(as_array(v)) > 0)
        .when(k.startswith("OBJECT"), k != "OBJECT<>")
        .otherwise(F.coalesce(get(v, "$", "double") != 0, F.lit(True)))
    )


def lenient_int(v: Column) -> Column:
    """Read a value as an integer like a lenient client does.

    Integers as they are, true as 1, fractions truncated toward zero, strings
    only when they are an optionally signed digit run (surrounding spaces and
    digit-group underscores allowed).  Anything else gives NULL.
    """
    k = kind(v)
    s = get(v, "$", "string")
    return (
        F.when(k == "BOOLEAN", get(v, "$", "boolean").cast("bigint"))
        .when(is_number(v), get(v, "$", "bigint"))
        .when(
            (k == "STRING") & s.rlike(LENIENT_INT_TEXT),
            F.regexp_replace(s, r"[\s_]", "").try_cast("bigint"),
        )
    )


def strict_id(v: Column) -> Column:
    """A document id: a JSON integer or a string of ASCII digits, in 0..4294967295; else NULL."""
    k = kind(v)
    s = get(v, "$", "string")
    n = F.when(k.isin(INT_KINDS), get(v, "$", "bigint")).when(
        (k == "STRING") & s.rlike(r"^[0-9]+$"), s.try_cast("bigint")
    )
    return F.when((n >= 0) & (n <= F.lit(4294967295)), n)


def number_text(v: Column) -> Column:
    """Text of a JSON number or of a string; NULL for other kinds (booleans, lists, objects)."""
    k = kind(v)
    return F.when(is_number(v) | (k == "STRING"), get(v, "$", "string"))
