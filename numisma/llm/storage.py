"""Bounded bitmaps over long keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 23


def key_bitmap(keys: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of ``bits`` bits that has the bit of every value of the long ``column`` set.

    What reaches the driver is bounded by ``bits``, whatever the number of keys.
    Other keys can share a bit, so it may only decide things that cost time, not results.
    """
    rows = (
        keys.select(F.col(column).bitwiseAND(F.lit(bits - 1)).alias("b"))
        .groupBy(F.shiftright("b", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(b & 63))")).alias("mask"))
        .toPandas()
    )
    words = np.zeros(bits // 64, np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64)
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
