"""Reports and seeding on a small made-up catalogue, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from numisma.operators import reports as R
from numisma.plans import changes
from numisma.sources.tables import Catalog, from_values, write_catalog

ISSUERS = [{"id": 1, "api_code": "Velmor", "name": "Velmor"}, {"id": 2, "api_code": "tess", "name": "Tess"}]
MINTS = [{"id": 1, "api_mint_id": "7", "name": "North"}, {"id": 2, "name": "South"}]
COINS = [
    {"id": 1, "api_id": 10, "title": "A", "issuer_id": 1, "min_year": 1900, "max_year": 1950, "weight": "2", "demonetized": 1},
    {"id": 2, "api_id": 11, "title": "B", "issuer_id": 1, "min_year": 1890, "max_year": 1900, "value_numeric": "0.5"},
    {"id": 3, "api_id": 12, "title": "C", "issuer_id": 9, "min_year": -5, "max_year": 10, "weight": "4", "value_numeric": "1"},
]
LINKS = [{"coin_id": 1, "mint_id": 1}, {"coin_id": 2, "mint_id": 1}]


@pytest.fixture(scope="module")
def cat(spark):
    rows = {"issuers": ISSUERS, "mints": MINTS, "coins": COINS, "coin_mints": LINKS, "related_types": [], "coin_audit": []}
    return Catalog({name: from_values(spark, name, r) for name, r in rows.items()})


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_issuer_reports(cat):
    assert rows_of(R.issuer_summary(cat, 5)) == [(1, "Velmor", 2, 2.0, 1)]
    assert sorted(rows_of(R.coins_of_issuer(cat, "VELMOR"))) == [(10, "A", "Velmor"), (11, "B", "Velmor")]


def test_mint_reports(cat):
    assert sorted(rows_of(R.coin_mint_details(cat, [10, 12])), key=str) == [(10, "A", "Velmor", "North"), (12, "C", None, None)]
    assert rows_of(R.mints_with_coins(cat)) == [("North", "A"), ("North", "B"), ("South", None)]


def test_value_and_year_reports(cat):
    total, mean, weight = rows_of(R.overall_value_stats(cat))[0]
    assert (total, mean, float(weight)) == (2, 0.75, 4.0)
    assert [r[:2] for r in rows_of(R.year_buckets(cat, 50))] == [(1900, 1), (1850, 1), (-50, 1)]
    assert [r[1:] for r in rows_of(R.top_year_spans(cat, 2))] == [(10, "A", 50), (12, "C", 15)]
    assert sorted(rows_of(R.coin_span_lookup(cat, [11, 99]))) == [(11, 10), (99, None)]


def test_list_by_year_pages(cat):
    whole = sorted(rows_of(R.list_by_year(cat)))
    assert whole == [(1, 11, "B", 1890, 1900), (2, 10, "A", 1900, 1950)]
    assert rows_of(R.list_by_year(cat, limit=1, offset=1)) == whole[1:]


def test_whole_lists(cat):
    assert sorted(rows_of(R.list_by_year_page(cat, 1))) == [(1, 1, 11, "B", 1890, 1900), (2, 2, 10, "A", 1900, 1950)]
    of_one = [("Velmor", "Velmor", 10, "A"), ("Velmor", "Velmor", 11, "B")]
    assert sorted(rows_of(R.coins_of_issuers(cat))) == of_one == sorted(rows_of(R.coins_of_issuers(cat, ["vélmor", "VELMOR"])))
    assert rows_of(R.coins_of_issuers(cat, ["tess"])) == []
    assert len(rows_of(R.coin_mint_details(cat, None))) == 3


def test_seed_rows_may_each_omit_columns(spark, cat, tmp_path):
    write_catalog(spark, cat, str(tmp_path / "in"))
    coins = [{"api_id": 50, "title": "X", "demonetized": 1}, {"api_id": 51, "title": "Y"}, {"api_id": 52, "demonetized": None}]
    out = str(tmp_path / "out")
    changes.seed_catalog(spark, str(tmp_path / "in"), coins=coins, links=[(50, "7")], now=dt.datetime(2024, 1, 1), out_dir=out)
    got = spark.read.parquet(f"{out}/coins.parquet").where("api_id >= 50")
    assert sorted((r.api_id, r.demonetized, r.min_year) for r in got.collect()) == [(50, 1, None), (51, 0, None), (52, None, None)]
