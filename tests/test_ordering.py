"""Distributed ordering helpers give the same answers whatever the partitioning, and match brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from numisma.operators.ordering import number_rows, rank_within, running_total


def _rows(n=500, seed=5):
    rnd = random.Random(seed)
    # Made-up rows for the test: a hot group holding most rows, repeated sort keys, NULL values.
    return [(i, "hot" if i % 3 else f"g{i % 7}", rnd.choice([None, "b", "a", "c"]), rnd.randint(0, 50)) for i in range(n)]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_number_rows_is_partition_independent(spark, parts):
    df = spark.createDataFrame(_rows(), "id long, grp string, name string, v int").repartition(parts)
    got = {r.id: r.position for r in number_rows(df, [F.col("name").asc_nulls_first(), "id"], start=100, partitions=parts).collect()}
    order = sorted(_rows(), key=lambda r: (r[2] is not None, r[2] or "", r[0]))
    assert got == {r[0]: 101 + i for i, r in enumerate(order)}


@pytest.mark.parametrize("parts", [1, 7])
def test_rank_within_matches_sort(spark, parts):
    df = spark.createDataFrame(_rows(), "id long, grp string, name string, v int").repartition(parts)
    df = df.withColumn("h", F.xxhash64(F.lit(3), "id").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))
    got = {(r.grp, r.id): r.rk for r in rank_within(df, ["grp"], "h", "id", "rk", bucket_bits=4).collect()}
    rows = df.select("grp", "id", "h").collect()
    want = {}
    for g in {r.grp for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r.grp == g), key=lambda r: (r.h, r.id))):
            want[(g, r.id)] = i + 1
    assert got == want


@pytest.mark.parametrize("how", ["sum", "max"])
def test_running_total_matches_brute_force(spark, how):
    df = spark.createDataFrame(_rows(), "id long, grp string, name string, v int").repartition(5)
    got = {(r.grp, r.id): r.t for r in running_total(df, ["grp"], "id", "v", "t", how=how, bucket=16).collect()}
    rows = _rows()
    want = {}
    for g in {r[1] for r in rows}:
        acc = None
        for r in sorted((r for r in rows if r[1] == g), key=lambda r: r[0]):
            acc = r[3] if acc is None else (acc + r[3] if how == "sum" else max(acc, r[3]))
            want[(g, r[0])] = acc
    assert got == want
