"""Case- and accent-insensitive comparison of catalogue keys and names.

Catalogue keys (issuer codes, mint names, titles) compare ignoring case and
accents while trailing spaces still count, which is the UNICODE_CI_AI collation.
Values are stored as plain strings; the collation is applied only where they
are compared, grouped or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CI_AI = "UNICODE_CI_AI"


def ci(col: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, CI_AI)


def plain(col: Column | str) -> Column:
    """Back to ordinary binary strings (for output columns)."""
    return F.collate(F.col(col) if isinstance(col, str) else col, "UTF8_BINARY")


def ci_equals(a: Column | str, b: Column | str) -> Column:
    return ci(a) == ci(b)


def ci_startswith(col: Column | str, prefix: str) -> Column:
    return ci(col).startswith(F.lit(prefix))


def ci_in(col: Column | str, values: list[str]) -> Column:
    c = ci(col)
    out = F.lit(False)
    for v in values:
        out = out | (c == F.lit(v))
    return out


def ci_lookup(
    df: DataFrame,
    key: str,
    dim: DataFrame,
    dim_key: str,
    value_col: str,
    out_col: str,
    pick: str = "min",
    spellings_from: DataFrame | None = None,
) -> DataFrame:
    """Attach ``dim.value_col`` to ``df`` where ``df.key`` equals ``dim.dim_key`` ignoring case and accents.

    Collated join keys cannot be hashed for a broadcast join, so the work is split:
    the distinct spellings of ``key`` (a small, pre-aggregated set) are matched to
    the dimension under the collation, keeping the lowest (or highest) value per
    spelling, and the resulting mapping is joined back on the exact spelling.  The
    big side is never shuffled on a hot key.  NULL keys never match.
    ``spellings_from`` optionally supplies a cheaper frame whose ``key`` column
    holds (a superset of) the spellings, so ``df`` is not computed twice.
    """
    agg = F.min if pick == "min" else F.max
    source = spellings_from if spellings_from is not None else df
    spellings = source.select(F.col(key).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    d = dim.select(F.col(dim_key).alias("_dim_key"), F.col(value_col).alias("_dim_val"))
    mapping = (
        spellings.join(d, ci(spellings["_spelling"]) == ci(d["_dim_key"]), "inner")
        .groupBy("_spelling")
        .agg(agg("_dim_val").alias(out_col))
    )
    return df.join(mapping, F.col(key) == F.col("_spelling"), "left").drop("_spelling")
