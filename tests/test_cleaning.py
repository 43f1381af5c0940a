"""Edge vectors for dates, face values, ids and envelopes, checked against plain-Python readings."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from numisma.functions import json_values as J
from numisma.operators.crawl import type_ids
from numisma.schema import ALL_TABLES
from numisma.functions.cleaning import bounded_value, partial_date

DATES = [
    ("1978-01-01", dt.date(1978, 1, 1), 1978),
    ("1978-01-01T00:00:00", dt.date(1978, 1, 1), 1978),
    ("  1978-01-01 ", dt.date(1978, 1, 1), 1978),
    ("1747-00-00", None, 1747),
    ("1900-05-00", None, 1900),
    ("2001-02-30", None, 2001),
    ("0476-09-04", dt.date(476, 9, 4), 476),
    ("476-09-04", None, 476),
    ("1582-10-10", dt.date(1582, 10, 10), 1582),
    ("0000-01-01", None, 0),
    ("-44-03-15", None, -44),
    ("c. 1850", None, 1850),
    ("19780101", None, 1978),
    ("1978-1-1", None, 1978),
    ("12/31/1999", None, 12),
    ("ref-12", None, -12),
    (None, None, None),
    ("", None, None),
    ("null", None, None),
    ("None", None, None),
    ("unknown", None, None),
]


def test_partial_dates(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in DATES], "raw string")
    d, y = partial_date(F.col("raw"))
    got = {r.raw: (r.d, r.y) for r in df.select("raw", d.alias("d"), y.alias("y")).collect()}
    for raw, date, year in DATES:
        assert got[raw] == (date, year), raw


VALUES = [
    ("99999999.999999", decimal.Decimal("99999999.999999"), None),
    ("99999999.9999994", None, "out_of_range"),
    ("1e8", None, "out_of_range"),
    ("1e30", None, "out_of_range"),
    ("1.0E30", None, "out_of_range"),
    ("0.0000005", decimal.Decimal("0.000001"), None),
    ("1e-7", decimal.Decimal("0.000000"), None),
    ("0.0000004999999999999999999", decimal.Decimal("0.000000"), None),
    ("99999999.9999990000000000000001", None, "out_of_range"),
    ("99999999.9999990000000000000000", decimal.Decimal("99999999.999999"), None),
    ("-12.5e-1", decimal.Decimal("-1.250000"), None),
    ("1/2", None, "unparsable"),
    ("NaN", None, "unparsable"),
    ("n/a", None, "unparsable"),
    ("1_000", None, "unparsable"),
    ("", None, "unparsable"),
    ("1d", None, "unparsable"),
    ("-12.5", decimal.Decimal("-12.500000"), None),
    (None, None, None),
]


def test_bounded_values(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in VALUES], "raw string")
    v, why = bounded_value(F.col("raw"))
    got = {r.raw: (r.v, r.why) for r in df.select("raw", v.alias("v"), why.alias("why")).collect()}
    for raw, value, reason in VALUES:
        assert got[raw] == (value, reason), raw


def python_int(raw):
    """How a lenient client reads an id: int() of the first truthy field value."""
    if isinstance(raw, bool):
        return int(raw)
    if isinstance(raw, (int, float)):
        return int(raw)
    if isinstance(raw, str) and re.fullmatch(r"\s*[+-]?[0-9]+(_[0-9]+)*\s*", raw):
        return int(raw)
    return None


# Made-up response bodies and the type id of each of their items.
RESPONSES = [
    ('[{"id":1},{"id":"2"},7]', [1, 2, None]),
    ('{"types":5,"data":[{"typeId":3}]}', [3]),
    ('{"types":[],"data":[{"id":3}]}', []),
    ('{"items":[{"id":0,"type_id":4}]}', [4]),
    ('{"items":[{"id":"0","type_id":4}]}', [None]),
    ('{"results":[{"id":"abc","type_id":4}]}', [None]),
    ('[{"id":12.7},{"id":"13.7"}]', [12, None]),
    ('[{"id":12.9999999},{"id":0.9999999}]', [12, None]),
    ('[{"id":" 15 "},{"id":"1_000"},{"id":true},{"id":[]},{"type_id":-3}]', [15, 1000, 1, None, -3]),
    ('[{"id":5,"a":1,"a":2},{"id":6}]', [5, 6]),
    ('[{"id":5}] and more', []),
]


def test_type_ids_of_made_up_responses(spark):
    rows = [(1, i, "page", "page=1", 200, body, None) for i, (body, _) in enumerate(RESPONSES)]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    calls = spark.createDataFrame(rows, ALL_TABLES["api_responses"])
    got = {}
    for r in type_ids(calls).collect():
        got.setdefault(r.call_seq, []).append((r.position, r.type_id))
    for i, (body, want) in enumerate(RESPONSES):
        assert [t for _, t in sorted(got.get(i, []))] == want, body


def test_only_one_json_value_is_read(spark):
    bodies = {'{"id":1} x': None, '{"id":1}{"id":2}': None, "": None, '{"id":1,"id":2}': "2", ' {"id":3}\n': "3"}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = {r.b: r.i for r in df.select("b", J.text(J.get(J.parse("b"), "$.id")).alias("i")).collect()}
    assert got == bodies


def test_numbers_as_plain_digits(spark):
    values = {"1e3": "1000", "12": "12", '"007"': "007", "null": None}
    df = spark.createDataFrame([(b,) for b in values], "b string")
    got = {r.b: r.t for r in df.select("b", J.digits_text(J.parse("b")).alias("t")).collect()}
    assert got == values


@pytest.mark.parametrize(
    "body,truthy",
    [("null", False), ("false", False), ("0", False), ('""', False), ("[]", False), ("{}", False),
     ("true", True), ("1", True), ('"0"', True), ("[0]", True), ('{"a":null}', True), ("0.0", False)],
)
def test_truthiness(spark, body, truthy):
    row = spark.createDataFrame([(body,)], "b string").select(J.truthy(J.parse(F.col("b"))).alias("t")).first()
    assert row.t is truthy


@pytest.mark.parametrize(
    "text,want",
    [
        ("1.0E30", "1" + "0" * 30), ("1.5e3", "1500"), ("-1E-3", "-0.001"), ("12.25E1", "122.5"), ("0E5", "0"),
        ("007", "007"), ("x", None), (None, None),
    ],
)
def test_plain_digits(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(J.plain_digits(F.col("t"))).first()[0] == want
