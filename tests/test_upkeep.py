"""Repairs, duplicate mints, related groups and hand edits, each against a plain-Python reading."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from numisma.operators import components
from numisma.operators import documents as D
from numisma.plans import upkeep
from numisma.sources.tables import from_values, read_catalog, read_table


def groups(edges):
    """(node, lowest node of its group, group size) by union-find."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    roots = [root(x) for x in parent]
    return {(x, root(x), roots.count(root(x))) for x in list(parent)}


def test_long_chains_and_loops_form_one_group_each(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(1000)]
    draw.shuffle(chain)
    other = [(2000, 2000), (3000, 3001), (3001, 3000), (3001, 3002), (3001, 3002)]
    coins = spark.createDataFrame([(i + 10_000, i) for i in range(3003)], "id bigint, api_id bigint")
    edges = spark.createDataFrame([(a + 10_000, b) for a, b in chain + other] + [(7, 1)], "coin_id bigint, related_api_id bigint")
    got = {tuple(r) for r in components.related_groups(edges, coins).collect()}
    assert got == groups(chain + other)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_related_type_groups(spark, which, sf001, odd_dir):
    folder = sf001 if which == "sf0.01" else odd_dir
    types = {r.id: r.api_id for r in read_table(spark, folder, "coins").select("id", "api_id").collect()}
    edges = read_table(spark, folder, "related_types").collect()
    want = groups([(types[e.coin_id], e.related_api_id) for e in edges if e.coin_id in types])
    assert {tuple(r) for r in upkeep.related_type_groups(spark, folder).collect()} == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_repairing_twice_finds_nothing_more(spark, which, sf001, odd_dir, tmp_path):
    folder = sf001 if which == "sf0.01" else odd_dir
    cat = read_catalog(spark, folder)
    first = upkeep.repair_catalog(spark, folder, str(tmp_path / "repaired"))
    lost = sum(r.row_count for r in first.where("action = 'removed'").collect())
    repaired = {t: read_table(spark, str(tmp_path / "repaired"), t) for t in ("coins", "coin_mints", "related_types")}
    assert lost == sum(cat[t].count() - repaired[t].count() for t in repaired)
    assert upkeep.repair(cat.replace(**repaired))[1].count() == 0
    assert repaired["coins"].drop("issuer_id").exceptAll(cat["coins"].drop("issuer_id")).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merging_mints_again_changes_nothing(spark, which, sf001, odd_dir, tmp_path):
    folder = sf001 if which == "sf0.01" else odd_dir
    merged = upkeep.merge_duplicate_mints(spark, folder, str(tmp_path / "once"))
    gone = {r.id for r in merged.collect() if r.merged_into is not None}
    left = read_table(spark, str(tmp_path / "once"), "mints")
    assert not gone & {r.id for r in left.collect()}
    again = upkeep.merge_duplicate_mints(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert all(r.merged_into is None for r in again.collect())
    assert {(r.id, r.coin_count) for r in again.collect()} == {(r.id, r.coin_count) for r in merged.collect() if r.id not in gone}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_edits_against_source(spark, which, sf001, odd_dir):
    """Reading each source document as a landed file gives the same differing values."""
    folder = sf001 if which == "sf0.01" else odd_dir
    coins = read_table(spark, folder, "coins")
    landed = coins.where("raw_json is not null").select(
        F.col("id").cast("string").alias("path"), F.col("raw_json").alias("body"), F.lit(None).cast("timestamp").alias("landed_at"))
    source = {int(r.path): r for r in D.flatten(D.stage_documents(landed)).collect()}
    text = {"value_numeric": "{:.6f}", "weight": "{:.4f}", "size": "{:.2f}", "thickness": "{:.2f}"}

    def shown(column, value):
        return None if value is None else text.get(column, "{}").format(value)

    want = set()
    for coin in coins.collect():
        for c in D.SHARED_COLUMNS if coin.id in source else []:
            if coin[c] != source[coin.id][c]:
                want.add((coin.id, coin.api_id, c, shown(c, coin[c]), shown(c, source[coin.id][c])))
    assert want
    assert {tuple(r) for r in upkeep.edits_against_source(spark, folder).collect()} == want


def test_edits_compare_by_value(spark):
    """A made-up coin: numbers and dates equal in value do not differ; NULL and '' do."""
    document = '{"id": 5, "title": "", "weight": "2.50", "value": {"numeric_value": 0}, "min_year": "1973.0", "tags": ["a"]}'
    coin = {"id": 1, "api_id": 5, "weight": "2.5", "value_numeric": "0", "min_year": 1973, "tags": "A", "demonetized": 0,
            "raw_json": document}
    got = {tuple(r) for r in D.edited_values(from_values(spark, "coins", [coin, {"id": 2, "raw_json": "{"}, {"id": 3}])).collect()}
    assert got == {(1, 5, "title", None, ""), (1, 5, "tags", "A", "a")}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_declared_relations_are_added_once(spark, which, sf001, odd_dir, tmp_path):
    folder = sf001 if which == "sf0.01" else odd_dir
    coins = read_table(spark, folder, "coins").select("id", "api_id").collect()
    stored = {(r.coin_id, r.related_api_id) for r in read_table(spark, folder, "related_types").collect()}
    want = set()
    for document in D.flatten(D.stage_documents(read_table(spark, folder, "type_files"))).select("type_id", "raw_json").collect():
        for entry in json.loads(document.raw_json).get("related_types") or []:
            i = entry.get("id")
            if (isinstance(i, int) and not isinstance(i, bool)) or (isinstance(i, str) and i.isascii() and i.isdigit()):
                want |= {(c.id, int(i)) for c in coins if c.api_id == document.type_id and 0 <= int(i) < 2**32}
    types = {c.api_id for c in coins}
    got = [tuple(r) for r in upkeep.load_related_types(spark, folder, str(tmp_path / "new")).collect()]
    assert want - stored and sorted(got) == sorted((c, t, t in types) for c, t in want - stored)
    ids = [r.id for r in read_table(spark, str(tmp_path / "new"), "related_types").collect()]
    assert len(ids) == len(set(ids)) == len(got) + read_table(spark, folder, "related_types").count()
