"""Order-dependent building blocks that stay distributed.

* ``number_rows`` numbers rows 1..n in a total order without a global,
  single-partition window: rows are range-partitioned and sorted, each partition
  counts its rows, and a broadcast table of per-partition offsets (one row per
  partition, so its size is bounded by the partition count) turns local
  positions into global ones.
* ``last_by`` / ``first_by`` keep, per key, the row that is last or first in an
  order, whole, through a partial (map-side) aggregate; a key holding a third
  of all rows is reduced on every map task before the shuffle.
* ``running_total`` computes a running sum or max within a group over an integer
  sequence column in two levels (coarse buckets, then rows within a bucket), so
  no single task has to sort a whole hot group.
* ``rank_within`` ranks rows within a group by a seeded hash in two levels
  (hash ranges, then rows within a range), for exact random draws per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numisma.session import work_root


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) so that the
    numbering does not depend on partitioning.  The sorted, tagged rows are
    checkpointed to the shared checkpoint folder, which fixes partition ids and
    positions even if executors are lost and tasks rerun.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    oc = _cols(order)
    tagged = (
        df.repartitionByRange(n, *oc)
        .sortWithinPartitions(*oc)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_before") + (F.col("_mono") - F.col("_first")) + 1).cast("bigint"))
        .drop("_part", "_mono", "_first", "_before")
    )


def last_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Per key, the values of ``carry`` from the row that is last in ``order``.

    The order columns come first in the compared struct, so ties are broken by
    the carried values and the result is deterministic.
    """
    return _extreme_by(df, keys, order, carry, F.max, prefix)


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Per key, the values of ``carry`` from the row that is first in ``order``."""
    return _extreme_by(df, keys, order, carry, F.min, prefix)


def _extreme_by(df, keys, order, carry, agg, prefix):
    fields = list(order) + [c for c in carry if c not in order]
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    out = df.groupBy(*keys).agg(agg(packed).alias("_x"))
    sel = [F.col(k) for k in keys] + [
        F.col(f"_x.f{fields.index(c)}").alias(prefix + c) for c in list(order) + [c for c in carry if c not in order]
    ]
    return out.select(*sel)


def running_total(
    df: DataFrame,
    group: Sequence[str],
    seq: str,
    value: str,
    out: str,
    how: str = "sum",
    bucket: int = 4096,
) -> DataFrame:
    """Add ``out`` = running sum (or max) of ``value`` within ``group`` ordered by ``seq``.

    ``seq`` must be an integer column that is unique within a group.  Rows are
    split into buckets of ``bucket`` consecutive sequence numbers: bucket totals
    are accumulated per group (few rows), and rows are accumulated only within
    their bucket, so the largest window a task sorts is one bucket.
    """
    agg = F.sum if how == "sum" else F.max
    b = F.floor(F.col(seq) / F.lit(bucket)).cast("bigint")
    with_b = df.withColumn("_bucket", b)
    per_bucket = with_b.groupBy(*group, "_bucket").agg(agg(value).alias("_bval"))
    prev = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*group, "_bucket", agg("_bval").over(prev).alias("_carry"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    local = with_b.withColumn("_local", agg(value).over(inside))
    joined = local.join(carried, [*group, "_bucket"], "left")
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_local")
    else:
        total = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, total).drop("_bucket", "_local", "_carry")


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    tiebreak: str,
    out: str,
    bucket_bits: int = 13,
) -> DataFrame:
    """Add ``out`` = 1-based rank of each row within ``group`` by (``key``, ``tiebreak``).

    ``key`` must be a non-negative 63-bit integer (a seeded hash).  Rows are
    split into 2**bucket_bits ranges of ``key``; each range is counted, ranges
    are accumulated per group (a bounded number of rows), and rows are ranked
    only within their range.  A group holding a large share of all rows is
    spread over many tasks instead of being sorted in one.
    """
    b = F.shiftright(F.col(key), 63 - bucket_bits)
    with_b = df.withColumn("_range", b)
    counts = with_b.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    prev = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_range", F.coalesce(F.sum("_n").over(prev), F.lit(0)).alias("_before"))
    local = Window.partitionBy(*group, "_range").orderBy(key, tiebreak)
    return (
        with_b.withColumn("_local", F.row_number().over(local))
        .join(offsets, [*group, "_range"])
        .withColumn(out, (F.col("_before") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_before")
    )
