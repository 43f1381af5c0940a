"""Removal of repeated lines by an exact set-similarity join, in DataFrame operations only.

The tokens of a line are its distinct five-word shingles (a shorter line is one
token).  Lines with equal token sets form one set, placed where it first occurs.
Then:

* order: tokens that many sets show come last, by rarity; the others stand in
  the order of their hashes before them;
* prefix filter: in that order, similar sets share one of the first few of each;
* length filter: sizes differ by no more than the threshold allows;
* positional filter: the tokens that both prefixes show without sharing them must
  not exceed the difference that the threshold allows;
* the remaining pairs are verified on their whole token sets.

A set that resembles an earlier one is removed wherever it occurs, and so is
every later copy of a set.  One earlier set is enough, so each set first meets
only the earliest set of each of its tokens, and of these the one that shares
most with it.  Only sets that this leaves in place meet all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numisma.llm.words import HAS_WORD, words
from numisma.sources.tables import WorkTables

SHINGLE = 5
PERCENT = 80
#: Number of sets from which on a token is ordered by rarity.
FREQUENT = 64


def with_tokens(lines: DataFrame) -> DataFrame:
    """Replace the line text ``t`` by ``tokens``, the sorted hashes of its distinct shingles; lines without words go."""
    split = lines.where(F.col("t").rlike(HAS_WORD)).withColumn("_w", words("t")).drop("t")
    hashed = split.withColumn("_h", F.transform("_w", lambda w: F.xxhash64(w))).drop("_w")
    following = ", ".join(f"get(_h, i + {k})" for k in range(1, SHINGLE))
    grams = f"transform(slice(_h, 1, greatest(size(_h) - {SHINGLE - 1}, 1)), (h, i) -> xxhash64(h, {following}))"
    return hashed.withColumn("tokens", F.expr(f"sort_array(array_distinct({grams}))")).drop("_h")


def _prefix_size(n: str | Column, percent: int) -> Column:
    """How many tokens of a set of ``n`` hold at least one of those it shares with any similar set."""
    n = F.col(n) if isinstance(n, str) else n
    return (n - F.ceil(n * percent / 100) + 1).cast("int")


def _whole_sets(work: WorkTables, texts: DataFrame, wanted: DataFrame, label: str) -> DataFrame:
    """Rows (set, tokens) of the wanted (set, at), read again from the line where each set first occurs."""
    own = wanted.distinct().select(
        F.col("at.id").alias("_id"), F.col("at.version").alias("_version"), F.struct("set", "at.line").alias("own")
    )
    own = own.groupBy("_id", "_version").agg(F.collect_list("own").alias("own"))
    lines = texts.join(own, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
    lines = lines.select(F.explode("own").alias("own"), F.split("text", "\n").alias("lines"))
    whole = with_tokens(lines.select("own.set", F.get("lines", F.col("own.line")).alias("t")))
    return work.save(whole.dropDuplicates(["set"]), label)


def _ordered_prefixes(work: WorkTables, texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Replace ``prefix``, the tokens with the lowest hashes, by one that puts frequent tokens last, as (count, token).

    A token counts as frequent when many of the sets show it whose prefixes hold
    frequent tokens.  Only prefixes that hold such a token change.
    """
    shown = sets.select("set", F.explode("prefix").alias("token"))
    places = sets.select("set", "at")

    def counted(tokens: DataFrame) -> DataFrame:
        return tokens.groupBy("token").count().where(F.col("count") >= FREQUENT)

    holders = work.save(shown.join(counted(shown), "token").select("set").distinct().join(places, "set"), "line-holders")
    whole = _whole_sets(work, texts, holders, "line-holder-sets")
    frequent = work.save(counted(whole.select(F.explode("tokens").alias("token"))), "line-frequent-tokens")
    others = shown.join(frequent, "token", "left_semi").join(holders, "set", "left_anti").select("set").distinct()
    whole = whole.union(_whole_sets(work, texts, others.join(places, "set"), "line-other-sets"))

    ordered = (
        whole.select("set", F.explode("tokens").alias("token"))
        .join(frequent, "token", "left")
        .groupBy("set")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token"))).alias("all"))
    )
    changed = ordered.select("set", F.slice("all", F.lit(1), _prefix_size(F.size("all"), percent)).alias("changed"))
    plain = F.transform("prefix", lambda token: F.struct(F.lit(0).cast("bigint").alias("count"), token.alias("token")))
    return sets.join(changed, "set", "left").select("set", "n", "at", F.coalesce("changed", plain).alias("prefix"))


def _candidates(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and an earlier one that pass the prefix, length and positional filters, and their shared tokens."""
    n, e_n, last, e_last = (F.first(c) for c in ("n", "e_n", "last", "e_last"))
    seen = F.when(last <= e_last, _prefix_size(n, percent)).otherwise(F.max("rank") + 1)
    e_seen = F.when(e_last <= last, _prefix_size(e_n, percent)).otherwise(F.max("e_rank") + 1)
    return (
        later.join(earlier, "token")
        .where((F.col("e_at") < F.col("at")) & (F.col("set") != F.col("e_set")))
        .where((100 * F.col("n") >= percent * F.col("e_n")) & (100 * F.col("e_n") >= percent * F.col("n")))
        .groupBy("set", "e_set", "n", "e_n", "at", "e_at")
        .agg(F.count("*").alias("shared"), (seen + e_seen - 2 * F.count("*")).alias("unmatched"))
        .where(F.col("unmatched") * (100 + percent) <= (F.col("n") + F.col("e_n")) * (100 - percent))
        .drop("unmatched")
    )


def _resembling(work: WorkTables, texts: DataFrame, pairs: DataFrame, percent: int, label: str) -> DataFrame:
    """The sets of those pairs whose whole token sets are similar."""
    whole = _whole_sets(work, texts, pairs.select("set", "at").union(pairs.select("e_set", "e_at")), "line-pair-sets")
    shared = F.size(F.array_intersect("tokens", "e_tokens"))
    similar = (
        pairs.join(whole, "set")
        .join(whole.select(F.col("set").alias("e_set"), F.col("tokens").alias("e_tokens")), "e_set")
        .where(100 * shared >= percent * (F.col("n") + F.col("e_n") - shared))
    )
    similar = work.save(similar.select("set").distinct(), label)
    work.drop("line-pair-sets")
    return similar


def _judged_lines(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Rows (at, repeated) of every line with a word; ``at`` is the id, the hash of the text (``version``) and the line.

    The hash tells rows apart that share an id, or have none.
    """
    work = WorkTables(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    lines = with_tokens(texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line", "t")))
    size = F.size("tokens")
    placed = work.save(
        lines.select(
            F.struct("id", "version", "line").alias("at"),
            F.xxhash64("tokens").alias("set"),
            size.alias("n"),
            F.slice("tokens", F.lit(1), _prefix_size(size, percent)).alias("prefix"),
        ),
        "lines",
    )
    sets = work.save(
        placed.groupBy("set", "n").agg(F.min("at").alias("at"), F.any_value("prefix").alias("prefix")), "line-sets"
    )

    sets = work.save(_ordered_prefixes(work, texts, sets, percent), "line-prefixes")
    work.drop("line-sets", "line-holders", "line-frequent-tokens", "line-holder-sets", "line-other-sets")

    # Most tokens stand in one prefix only, so the places and sizes of sets join once these are gone.
    tokens = sets.select("set", F.posexplode("prefix").alias("rank", "key")).select("set", "rank", "key.token")
    several = tokens.groupBy("token").count().where("count > 1").select("token")
    shared = work.save(tokens.join(several, "token"), "line-shared-tokens")
    owners = sets.select("set", "n", "at", F.element_at("prefix", -1).alias("last"))
    tokens = work.save(shared.join(owners, "set"), "line-tokens")
    others = [F.col(c).alias(f"e_{c}") for c in ("at", "set", "n", "rank", "last")]
    hubs = tokens.groupBy("token").agg(F.min(F.struct(*others)).alias("hub"))
    hubs = work.save(hubs.select("token", "hub.*"), "line-hubs")
    work.drop("line-shared-tokens")

    nearest = _candidates(tokens, hubs, percent).groupBy("set", "n", "at").agg(
        F.max(F.struct("shared", "e_set", "e_n", "e_at")).alias("hub")
    )
    nearest = work.save(nearest.select("set", "n", "at", "hub.*"), "line-nearest")
    found = _resembling(work, texts, nearest, percent, "line-found")
    left = tokens.join(found, "set", "left_anti")
    pairs = _candidates(left, tokens.select("token", *others), percent)
    pairs = work.save(pairs.join(nearest.select("set", "e_set"), ["set", "e_set"], "left_anti"), "line-pairs")
    work.drop("line-hubs", "line-tokens", "line-nearest")
    removed = found.union(_resembling(work, texts, pairs, percent, "line-found-later")).withColumn("resembles", F.lit(True))
    work.drop("line-pairs")

    verdicts = sets.select("set", F.col("at").alias("first_at")).join(removed, "set", "left")
    repeated = F.coalesce("resembles", F.lit(False)) | ~F.col("at").eqNullSafe(F.col("first_at"))
    return placed.join(verdicts, "set").select("at", repeated.alias("repeated"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Rows (id, line, repeated) of every line with a word; lines count from 0 in the text split at line feeds.

    ``repeated`` is true where an earlier line, by id and line number, has a
    Jaccard similarity of at least ``percent`` / 100.  A NULL text has no lines.
    A NULL id comes before all others.  Different texts under one id, or under
    NULL, follow each other by a hash of the text.  Rows that repeat both id and
    text have the same place, so they are kept or removed together.
    """
    return _judged_lines(docs, id_col, text_col, percent).select(F.col("at.id").alias(id_col), "at.line", "repeated")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated lines; documents of which no line with a word is left go."""
    judged = _judged_lines(docs, id_col, text_col, PERCENT)
    own = judged.groupBy(F.col("at.id").alias("_id"), F.col("at.version").alias("_version")).agg(
        F.array_agg(F.when(F.col("repeated"), F.col("at.line"))).alias("_removed"), F.every("repeated").alias("_all")
    )
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_removed", i))
    edited = F.when(F.size("_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_version"))
    return (
        docs.join(own.where(F.size("_removed") > 0), same, "left")
        .where(~F.coalesce("_all", F.lit(False)))
        .withColumn(text_col, edited)
        .select(docs.columns)
    )
