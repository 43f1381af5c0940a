"""Importing document files and coin records, and loading what the crawl fetched."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from numisma.plans import reports
from numisma.sources.tables import read_table

NOW = dt.datetime(2026, 6, 1, 12)

# Made-up documents; names sort as text, so type_10 comes before type_2.
FILES = {
    "type_10.json": {"id": 10, "title": "Old", "issuer": {"code": "ulm", "name": "Ulm"}, "mints": [{"id": 1, "name": "A"}, {"name": "B"}]},
    "type_2.json": {"id": 10, "title": "New\nline", "issuer": {"code": "ULM", "name": "Ulm (Danube)"},
                    "mints": [{"id": 1, "name": "A"}, {"id": "2", "name": "B"}], "tags": ["x", "y"]},
    "type_3.json": {"id": 3, "title": "Köln", "issuer": {"code": "koeln", "name": ""}, "min_year": 1900},
    "other_4.json": {"id": 4, "title": "not a document file"},
}


def test_span_function_in_sql(spark, sf0001):
    """It takes columns, literals and NULL; unknown type ids give NULL."""
    reports.related_type_spans(spark, sf0001).collect()
    known = read_table(spark, sf0001, "coins").where("min_year is not null and max_year is not null").first()
    row = spark.sql(f"SELECT fn_coin_span({known.api_id}), fn_coin_span(NULL), fn_coin_span(-5)").first()
    assert tuple(row) == (known.max_year - known.min_year, None, None)
