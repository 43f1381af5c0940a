"""Document quality rules whose limits follow the corpus instead of being fixed.

Each document gets four measures.  Per language and source the measures are
summed up in quantile sketches: counts of values in buckets whose bounds grow by
a constant factor, so any two sketches merge by adding counts and a quantile is
known to about one percent of its value.  A document is rejected when a measure
lies outside the fences of its language and source.  Sketches are plain
aggregates, so a source with a third of all documents is reduced before any
shuffle, and a rerun gives the same limits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numisma.llm.words import HAS_WORD, words
from numisma.sources.tables import saved

NOT_SYMBOLS = r"[^#*$%&|<>]+"
GROWTH = 1.02
FENCE = 3.0
#: How far from the quartiles a value may always lie: a share of the median for word_length, else absolute.
ALLOWANCE = {"word_length": 0.25, "symbol_share": 0.1, "dup_line_share": 0.4, "repeat_share": 0.45}
MIN_WORDS = 50
MIN_GROUP = 200


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of every whole text.

    ``n_repeat_words`` counts the words in three-word windows that occur at least
    twice: window hashes are sorted with their positions in the low bits, so
    equal windows are neighbours.  A NULL text counts as empty.
    """
    text = F.coalesce(text_col, F.lit(""))
    own = docs.columns
    split = docs.select(
        *own,
        words(text_col).alias("_w"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD)).alias("_lines"),
        F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("bigint").alias("n_symbols"),
    )
    hashed = split.select(
        *own,
        "n_symbols",
        F.size("_w").cast("bigint").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("bigint").alias("word_chars"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr("cast(ceil(log2(size(_w) + 2)) as int)").alias("_bits"),
        F.expr("""sort_array(transform(slice(_w, 1, greatest(size(_w) - 2, 0)), (w, i) ->
                  shiftleft(xxhash64(w, get(_w, i + 1), get(_w, i + 2)), cast(ceil(log2(size(_w) + 2)) as int)) | i))
               """).alias("_windows"),
    )
    repeated = hashed.withColumn(
        "_at",
        F.expr("""sort_array(transform(filter(_windows, (x, i) ->
                    shiftright(x, _bits) = shiftright(get(_windows, i - 1), _bits)
                    or shiftright(x, _bits) = shiftright(get(_windows, i + 1), _bits)),
                  x -> x & (shiftleft(1L, _bits) - 1)))"""),
    )
    covered = "aggregate(transform(_at, (p, i) -> least(3L, coalesce(get(_at, i + 1) - p, 3L))), 0L, (a, b) -> a + b)"
    return repeated.withColumn("n_repeat_words", F.expr(covered)).drop("_bits", "_windows", "_at")


def _measures() -> Column:
    value = {
        "word_length": F.col("word_chars") / F.col("n_words"),
        "symbol_share": F.col("n_symbols") / F.col("n_words"),
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeat_share": F.col("n_repeat_words") / F.col("n_words"),
    }
    return F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in value.items()])


def quantile_sketches(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Rows (keys, bucket, count): one mergeable sketch of the non-negative ``value`` per key."""
    bucket = F.when(F.col(value) > 0, F.ceil(F.log(F.col(value)) / math.log(GROWTH))).cast("int")
    return values.where(F.col(value) >= 0).groupBy(*keys, bucket.alias("bucket")).agg(F.count("*").alias("count"))


def sketch_quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Rows (keys, total, q1, q2, q3) read from sketches."""
    up = Window.partitionBy(*keys).orderBy(F.col("bucket").asc_nulls_first())
    whole = Window.partitionBy(*keys)
    middle = F.coalesce(2 * F.pow(F.lit(GROWTH), F.col("bucket")) / (GROWTH + 1), F.lit(0.0))
    ranked = sketches.select(
        *keys, middle.alias("v"), F.sum("count").over(up).alias("below"), F.sum("count").over(whole).alias("total")
    )

    def quartile(i):
        return F.min(F.when(4 * F.col("below") >= i * F.col("total"), F.col("v")))

    return ranked.groupBy(*keys).agg(F.max("total").alias("total"), *[quartile(i).alias(f"q{i}") for i in (1, 2, 3)])


def adaptive_limits(judged: DataFrame) -> DataFrame:
    """Rows (lang, source, measure, low, high) for every language and source of ``judged``.

    A language and source with fewer than 200 documents takes the limits of its
    whole language, which come from the merged sketches.
    """
    values = judged.select("lang", "source", F.explode(_measures()).alias("m")).select("lang", "source", "m.*")
    own = saved(quantile_sketches(values, ["lang", "source", "measure"]), "sketches")
    merged = own.groupBy("lang", "measure", "bucket").agg(F.sum("count").alias("count"))
    fine = sketch_quartiles(own, ["lang", "source", "measure"])
    coarse = sketch_quartiles(merged, ["lang", "measure"]).select(
        F.col("lang").alias("l"), F.col("measure").alias("m"), *[F.col(f"q{i}").alias(f"c{i}") for i in (1, 2, 3)]
    )
    q = [F.when(F.col("total") >= MIN_GROUP, F.col(f"q{i}")).otherwise(F.col(f"c{i}")) for i in (1, 2, 3)]
    least = F.create_map(*[F.lit(x) for pair in ALLOWANCE.items() for x in pair])[F.col("measure")]
    least = F.when(F.col("measure") == "word_length", least * q[1]).otherwise(least)
    reach = F.greatest(FENCE * (q[2] - q[0]), least)
    return fine.join(coarse, F.col("lang").eqNullSafe(F.col("l")) & (F.col("measure") == F.col("m"))).select(
        "lang", "source", "measure", (q[0] - reach).alias("low"), (q[2] + reach).alias("high")
    )


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of
    their words in repeated three-word windows; they have no part in the limits.
    Documents need the columns ``lang`` and ``source``, where NULL is a value of
    its own.  NULL, empty and blank texts fail.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), "lang", "source", F.col(text_col).alias("_text"))
    measured = text_measures(rows, "_text").drop("_text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = saved(measured.withColumn("base_failed", failed), "measures")
    limits = adaptive_limits(measured.where("not base_failed"))
    bounds = limits.groupBy("lang", "source").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", F.struct("low", "high")))).alias("limits")
    ).select(F.col("lang").alias("_l"), F.col("source").alias("_s"), "limits")
    outside = F.exists(
        _measures(),
        lambda m: ~m["value"].between(F.col("limits")[m["measure"]]["low"], F.col("limits")[m["measure"]]["high"]),
    )
    same = F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s"))
    return measured.join(bounds, same, "left").select(
        F.col("_id").alias(id_col),
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
        F.when(F.col("base_failed"), False).otherwise(~F.coalesce(outside, F.lit(False))).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the rules keep, with their columns as they are.

    Rows that share an id, or have none, are judged each by its own text.
    """
    row = F.struct(F.col(id_col), F.xxhash64(text_col), F.col("lang"), F.col("source"))
    keyed = docs.withColumn("_row", row)
    rejected = judge_documents(keyed, "_row", text_col).where("not kept").select("_row")
    return keyed.join(rejected, "_row", "left_anti").select(docs.columns)
