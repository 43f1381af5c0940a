"""Edits with keys that exist in the tables, compared with DuckDB, and the failure paths of validated writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from numisma.plans import changes, edits, reports
from numisma.sources.tables import from_values, read_table, write_table
from oracle import assert_same_rows

NOW = dt.datetime(2026, 6, 1, 12, 0, 0)


def test_update_and_suffix_existing_coin(spark, sf001):
    df = edits.update_coin_title(spark, sf001, api_id=5504, title="New title")
    assert_same_rows(df, sf001, "SELECT id, api_id, CASE WHEN api_id = 5504 THEN 'New title' ELSE title END FROM coins")
    df = edits.append_title_suffix(spark, sf001, api_id=5504)
    assert_same_rows(df, sf001, "SELECT id, api_id, CASE WHEN api_id = 5504 THEN title || ' [TX]' ELSE title END FROM coins")


def test_append_tag_twice_appends_twice(spark, sf001, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    edits.append_issuer_tag(spark, sf001, issuer_code="LUBARLU_EL", tag="X", out_dir=once)
    read_table(spark, sf001, "issuers").write.parquet(f"{once}/issuers.parquet")
    edits.append_issuer_tag(spark, once, issuer_code="lubarlu_el", tag="X", out_dir=twice)
    before = {r.id: r.tags for r in read_table(spark, sf001, "coins").collect()}
    after = {r.id: (r.issuer_id, r.tags) for r in read_table(spark, twice, "coins").collect()}
    target = {r.id for r in read_table(spark, sf001, "issuers").where(F.col("api_code") == "lubarlu_el").collect()}
    assert any(i in target for i, _ in after.values())
    for cid, (issuer, tags) in after.items():
        old = before[cid]
        if issuer in target:
            assert tags == ("X,X" if not old else old + ",X,X")
        else:
            assert tags == old


def test_delete_mint_with_links(spark, sf001):
    df = edits.delete_mint_cascade(spark, sf001, api_mint_id="125")
    assert_same_rows(df, sf001, "SELECT coin_id, mint_id FROM coin_mints WHERE mint_id NOT IN "
                                "(SELECT id FROM mints WHERE api_mint_id = '125')")
    assert df.count() < read_table(spark, sf001, "coin_mints").count()


def test_delete_coins_leaves_no_orphans(spark, sf001, tmp_path):
    out = str(tmp_path / "del")
    kept = edits.delete_coins_by_title_prefix(spark, sf001, out_dir=out)
    gone = read_table(spark, sf001, "coins").join(kept.select("id"), "id", "left_anti")
    assert gone.count() > 0
    titles = [r.title for r in gone.collect()]
    assert all(t.lower().replace("é", "e").startswith("test") for t in titles)
    for name in ("coin_mints", "related_types"):
        child = read_table(spark, out, name)
        assert child.join(gone.select(F.col("id").alias("coin_id")), "coin_id", "left_semi").count() == 0


def test_delete_issuers_clears_coins(spark, sf001):
    df = edits.delete_issuers_set_null(spark, sf001, codes=["HARANQUI"])
    assert_same_rows(df, sf001, "SELECT c.id, CASE WHEN c.issuer_id IN (SELECT id FROM issuers WHERE "
                                "lower(api_code) = 'haranqui') THEN NULL ELSE c.issuer_id END FROM coins c")


def test_flag_boundary_differs(spark, odd_dir):
    before = {r.id: r for r in edits.flag_demonetized_before_year(spark, odd_dir).collect()}
    upto = {r.id: r for r in edits.mark_demonetized_up_to_year(spark, odd_dir).collect()}
    stored = {r.id: r for r in read_table(spark, odd_dir, "coins").collect()}
    for i, r in stored.items():
        if r.max_year == 1900:
            assert before[i].demonetized == r.demonetized and upto[i].demonetized == 1


def test_related_edges_for_existing_coin(spark, sf001):
    df = edits.insert_related_edges(spark, sf001, api_id=5504, related_api_id=42, note=None)
    rows = df.collect()
    assert [(r.related_api_id, r.note) for r in rows] == [(42, None)]


def test_insert_coin_rows_rejects_bad_keys(spark, sf001):
    with pytest.raises(ValueError):
        changes.insert_coin_rows(spark, sf001, rows=[{"api_id": 5504, "title": "dup"}], now=NOW)
    with pytest.raises(ValueError):
        changes.insert_coin_rows(spark, sf001, rows=[{"api_id": 7, "title": "a"}, {"api_id": 7}], now=NOW)
    with pytest.raises(ValueError):
        changes.insert_coin_rows(spark, sf001, rows=[{"title": "no key"}], now=NOW)


def test_insert_coin_rows_defaults(spark, sf001):
    rows = changes.insert_coin_rows(
        spark, sf001, rows=[{"api_id": 4000000001, "title": None}, {"api_id": 4000000002, "title": "T", "demonetized": None}],
        now=NOW,
    ).collect()
    got = {r.api_id: (r.title, r.demonetized, r.created_at, r.audit_notes) for r in rows}
    assert got == {4000000001: (None, 0, NOW, None), 4000000002: ("T", None, NOW, "Inserted coin T")}


def small_catalog(spark, folder, audit=()):
    """Two made-up coins, no edges, and the given audit rows."""
    coins = [{"id": 3, "api_id": 10, "title": "Ten"}, {"id": 5, "api_id": 11, "title": None}]
    for name, rows in {"coins": coins, "related_types": [], "coin_audit": audit}.items():
        write_table(from_values(spark, name, rows), str(folder), name)
    return str(folder)


def test_change_set_inserts_a_coin_with_defaults(spark, tmp_path):
    folder, out = small_catalog(spark, tmp_path / "in"), str(tmp_path / "out")
    res = changes.apply_change_set(spark, folder, target_api_id=10, new_api_id=12, new_title="New", now=NOW, out_dir=out)
    assert {tuple(r) for r in res.collect()} == {(10, "Ten [TX]", "updated"), (12, "New", "inserted")}
    new = read_table(spark, out, "coins").where("api_id = 12").first().asDict()
    given = {"id": 6, "api_id": 12, "title": "New", "demonetized": 0, "created_at": NOW}
    assert new == dict.fromkeys(new) | given
    assert [(r.coin_id, r.related_api_id) for r in read_table(spark, out, "related_types").collect()] == [(3, 12)]


def test_inserted_coins_are_numbered_and_logged(spark, tmp_path):
    folder, out = small_catalog(spark, tmp_path / "in", [{"id": 8, "coin_api_id": 10, "action": "INSERT"}]), str(tmp_path / "out")
    rows = [{"api_id": 20, "title": "A", "weight": "1.5"}, {"api_id": 21, "demonetized": 1}]
    changes.insert_coin_rows(spark, folder, rows=rows, now=NOW, out_dir=out)
    coins = {r.api_id: (r.id, r.title, r.demonetized, r.created_at) for r in read_table(spark, out, "coins").collect()}
    assert len(coins) == 4 and coins[20] == (6, "A", 0, NOW) and coins[21] == (7, None, 1, NOW)
    audit = {r.id: (r.coin_api_id, r.action, r.notes) for r in read_table(spark, out, "coin_audit").collect()}
    assert audit == {8: (10, "INSERT", None), 9: (20, "INSERT", "Inserted coin A"), 10: (21, "INSERT", None)}


def test_change_set_then_delete(spark, sf001, tmp_path):
    out = str(tmp_path / "tx")
    res = changes.apply_change_set(spark, sf001, target_api_id=5504, now=NOW, out_dir=out)
    assert {(r.api_id, r.change) for r in res.collect()} == {(5504, "updated"), (999999, "inserted")}
    for name in ("issuers", "mints", "coin_mints"):
        read_table(spark, sf001, name).write.parquet(f"{out}/{name}.parquet")
    kept = edits.delete_coins_by_title_prefix(spark, out, out_dir=str(tmp_path / "after"))
    assert kept.where(F.col("api_id") == 999999).count() == 0
    audit = read_table(spark, out, "coin_audit").where(F.col("coin_api_id") == 999999).count()
    assert audit == 1
    edge = read_table(spark, str(tmp_path / "after"), "related_types").where(F.col("related_api_id") == 999999)
    assert edge.count() == 1
    with pytest.raises(ValueError):
        changes.apply_change_set(spark, out, target_api_id=5504, now=NOW, out_dir=str(tmp_path / "again"))


def test_seed_twice(spark, sf001, tmp_path):
    first = str(tmp_path / "seed1")
    acts = {(r.table_name, r.natural_key): r.action for r in changes.seed_catalog(spark, sf001, now=NOW, out_dir=first).collect()}
    assert acts[("issuers", "barbade")] == "inserted" and acts[("coin_mints", "66,19")] == "inserted"
    for name in ("related_types", "coin_audit"):
        read_table(spark, sf001, name).write.parquet(f"{first}/{name}.parquet")
    again = {(r.table_name, r.natural_key): r.action
             for r in changes.seed_catalog(spark, first, now=NOW, out_dir=str(tmp_path / "seed2")).collect()}
    assert again[("issuers", "barbade")] == "updated" and again[("coin_mints", "66,19")] == "ignored"
    summary = {r.issuer_name: (r.coin_count, r.demonetized_count)
               for r in reports.issuer_summary(spark, str(tmp_path / "seed2"), k=1000).collect()}
    assert summary["Barbados"] == (1, 0)
    overview = {r.api_id: r.mints for r in reports.coin_overview(spark, str(tmp_path / "seed2")).collect()}
    assert overview[66] == "Royal Canadian Mint of Ottawa; Royal Mint (Tower Hill)"
    assert overview[34815] is None
