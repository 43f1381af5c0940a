"""The set-based load equals applying the accepted documents one at a time, in load order."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil
import unicodedata

import pyarrow.parquet as pq
import pytest

from numisma import schema as S
from numisma.operators import documents as D
from numisma.sources.tables import from_values, read_table

NOW = dt.datetime(2026, 6, 1, 12, 0, 0)


def ci(s):
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch)).casefold()


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def view_rows(df):
    return {r.api_id: (r.title, r.issuer_code, r.min_year, r.max_year, r.value_numeric, r.weight, r.demonetized,
                       r.tags, r.mint_count) for r in df.collect()}


def drops(spark, folder, target, n):
    """The landed documents of ``folder`` in load order, as ``n`` Parquet files that are not in the source yet."""
    files = spark.read.parquet(os.path.join(folder, "type_files.parquet")).orderBy("landed_at", "path")
    rows = files.collect()
    step = (len(rows) + n - 1) // n
    for k, i in enumerate(range(0, len(rows), step)):
        spark.createDataFrame(rows[i:i + step], files.schema).coalesce(1).write.parquet(str(target / f"d{k:03d}"))
    return sorted(glob.glob(str(target / "d*" / "*.parquet")))


def all_rows(cat):
    return {name: sorted(map(tuple, cat[name].collect()), key=repr) for name in S.CATALOG_TABLES}


def mints_one_by_one(stored, entries):
    """The merged mints, and the (type id, mint id) pairs of the entries, by applying each entry in turn."""
    mints = [{**m, "status": "untouched"} for m in stored]
    declared = set()
    for e in sorted(entries, key=lambda e: (e.path.encode(), e.landed_at, e.position)):
        if e.mint_api_id is not None:
            found = [m for m in mints if m["api_mint_id"] == e.mint_api_id]
            for m in found:
                m["name"] = e.mint_name
                m["status"] = "inserted" if m["status"] == "inserted" else "renamed"
        else:
            found = [m for m in mints if ci(m["name"]) == ci(e.mint_name)]
        if not found:
            found = [{"id": max([m["id"] for m in mints] + [0]) + 1, "api_mint_id": e.mint_api_id,
                      "name": e.mint_name, "status": "inserted"}]
            mints += found
        declared.add((e.type_id, min(m["id"] for m in found)))
    return mints, declared


def test_edited_columns_are_found_without_a_shuffle(spark):
    source = '{"id": 7, "title": "Seven", "min_year": 1900}'
    rows = [
        {"id": 1, "api_id": 7, "title": "Seven", "min_year": 1900, "demonetized": 0, "tags": "", "raw_json": source},
        {"id": 2, "api_id": 7, "title": "Changed", "min_year": None, "demonetized": 0, "tags": "", "raw_json": source},
        {"id": 3, "api_id": 8, "title": "No source"},
        {"id": 4, "api_id": 9, "title": "Bad source", "raw_json": "{"},
    ]
    marked = D.mark_edits(from_values(spark, "coins", rows))
    assert "Exchange" not in marked._jdf.queryExecution().executedPlan().toString()
    got = {r.id: r["_edited"] for r in marked.collect()}
    assert got[1] == [] and {"title", "min_year"} == set(got[2]) and got[3] is None and got[4] is None
