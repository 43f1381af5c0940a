"""Near duplicates, line dedup, quality rules and source mixing against brute-force readings of small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from numisma.llm import line_dedup, ngram_join, quality_rules, source_mix
from numisma.session import work_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, class string, n int"


def sentence(start: int, n: int = 40) -> str:
    return " ".join(f"w{(start * 7919 + i * i) % 997}" for i in range(n))


BASE = sentence(1)
TEXTS = [
    BASE,
    BASE,
    BASE.upper().replace("W", "w"),
    BASE + " more",
    BASE.replace(" ", "\n"),
    sentence(2),
    sentence(2, 39) + " other",
    "two words",
    "two  words",
    "word",
    "",
    "  \n\t",
    None,
    sentence(3, 5000),
    sentence(4) + "\n" + sentence(5) + "\n\n" + sentence(4),
    sentence(5) + " end\nown line here",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 else "a", 0, "x", "y", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, n):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def alike(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups(docs, words, percent):
    sets = [shingles(t, words) for t in TEXTS]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if alike(a, b, percent):
                    root[i] = root[j] = min(root[i], root[j])
    got = ngram_join.near_duplicate_groups(docs, words=words, percent=percent).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_large_groups_are_split_and_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_MEMBERS", 3)
    monkeypatch.setattr(ngram_join, "FREQUENT", 3)
    draw = random.Random(8)
    texts = []
    for _ in range(6):  # made-up texts that drift away from their first version, so that groups are chains
        text = [f"w{draw.randint(0, 400)}" for _ in range(60)]
        for _ in range(20):
            text = list(text)
            text[draw.randrange(60)] = f"x{draw.randint(0, 9)}"
            texts.append(" ".join(text))
    draw.shuffle(texts)
    sets = [{tuple(t.split()[i : i + 3]) for i in range(58)} for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(table, words=3, percent=90).collect()}
    assert [got[i] for i in range(len(texts))] == root
    assert len(set(root)) < len(texts) - 20


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part(percent):
    draw = np.random.default_rng(5)
    levels = ngram_join._size_levels(percent)
    for _ in range(2000):
        both, more, less = int(draw.integers(1, 300)), int(draw.integers(0, 40)), int(draw.integers(0, 40))
        tokens = draw.integers(-(1 << 63), (1 << 63) - 1, both + more + less)
        a, b = np.sort(tokens[: both + more]), np.sort(np.r_[tokens[:both], tokens[both + more :]])
        if more + less and 100 * both >= percent * len(tokens):
            assert np.intersect1d(ngram_join._set_parts(a, levels, percent), ngram_join._set_parts(b, levels, percent)).size


def test_texts_with_a_common_passage_are_not_paired(spark):
    """Made-up texts of their own words around one passage: every two of them share shingles, and none a part."""
    passage = " ".join(f"common{i}" for i in range(12))
    texts = [(" ".join(f"own{i}x{j}" for j in range(100)) + " " + passage,) for i in range(200)]
    parts = ngram_join._class_parts(spark.createDataFrame(texts, "text string"), "text", 3, 90)
    assert parts.count() > 200 and parts.groupBy("key").count().where("count > 1").count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = ngram_join.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 5, 9, 10, 11, 12} <= ids and not {1, 2, 3, 4} & ids


def test_repeated_lines(docs):
    lines = []
    for i, text in enumerate(TEXTS):
        for n, line in enumerate((text or "").split("\n")):
            words = WORD.findall(line)
            if words:
                grams = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))}
                lines.append((i, n, grams))
    want = [(i, n, any(alike(g, e, 80) for _, _, e in lines[:k])) for k, (i, n, g) in enumerate(lines)]
    assert sorted(tuple(r) for r in line_dedup.repeated_lines(docs).collect()) == want


def test_spent_tables_of_line_dedup_are_removed(spark, docs):
    root = work_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    judged = line_dedup.repeated_lines(docs)
    left = {name.rpartition("-")[0] for name in set(os.listdir(root)) - before}
    assert left <= {"lines", "line-prefixes", "line-found", "line-found-later"}
    assert judged.count() == sum(bool(WORD.search(line)) for text in TEXTS for line in (text or "").split("\n"))


def test_texts_without_repeated_lines(docs):
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert 1 not in kept and kept[0] == BASE
    assert kept[14] == f"{sentence(4)}\n{sentence(5)}\n"
    assert kept[15] == "own line here"
    assert kept[10] == "" and kept[12] is None


def test_lines_of_documents_that_share_an_id_or_have_none(spark):
    a, b, c, d = (sentence(i) for i in range(20, 24))
    rows = [(None, a), (None, f"{b}\n{a}"), (None, c), (7, f"{c} more\n{d}"), (7, "own line"), (7, f"{b} more\nlast line")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r.doc_id, line) for r in line_dedup.without_repeated_lines(docs).collect() for line in r.text.split("\n")]
    want = [(None, a), (None, b), (None, c), (7, d), (7, "own line"), (7, "last line")]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_quality_measures(spark):
    # made-up texts: ordinary ones, one of symbols, one that repeats itself, a short one
    good = [" ".join(f"word{(i * 31 + j * j) % 89}" for j in range(60)) for i in range(30)]
    texts = [*good, " ".join(f"{w}$$$" for w in good[0].split()), "one two three " * 30, "short", None]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert all(got[i].kept for i in range(30))
    assert not got[30].base_failed and not got[30].kept and got[30].n_symbols == 180
    assert got[31].base_failed and got[31].n_repeat_words == 90 == got[31].n_words
    assert got[32].base_failed and got[33].n_words == 0
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} == set(range(30))


def test_texts_that_share_an_id_are_judged_apart(spark):
    """Made-up rows: good and short texts, unique ones and near copies, under the same ids and under none."""
    a, b, c = (" ".join(f"{w}{(i * 31 + i * i) % 89}" for i in range(60)) for w in ("red", "blue", "green"))
    schema = "doc_id bigint, text string, lang string, source string"
    rows = [(1, a, "en", "s"), (1, "short", "en", "s"), (None, b, "en", None), (None, "tiny", "en", None), (2, None, None, None)]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, schema))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, a), (None, b)}
    rows = [(5, a), (3, a + " end"), (5, b), (None, c), (None, c + " end"), (None, b), (7, c), (7, c), (8, None), (9, " ")]
    kept = ngram_join.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a + " end"), (5, b), (7, c), (8, None), (9, " ")], key=str)


def test_a_source_without_words_keeps_its_weight(spark):
    rows = [(i, "abc"[i % 3], 0 if i % 3 == 0 else 10, 1, 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, target int, copy int")
    targets = {r.source: r.target for r in source_mix.mix_sources(docs).select("source", "target").distinct().collect()}
    assert targets["a"] == 0 and abs(targets["b"] - 2 * targets["c"]) < 1e-6


def test_source_targets():
    assert source_mix.source_targets([100, 100, 100]) == [187.5, 75.0, 37.5]
    assert source_mix.source_targets([10, 190]) == [30.0, 170.0]
    assert source_mix.source_targets([0, 0]) == [0.0, 0.0]


def test_shard_quotas_are_exact():
    quotas = source_mix.shard_quotas([100, 7, 0], 8, 1)
    assert quotas.sum(axis=0).tolist() == [100, 7, 0]
    assert max(quotas.sum(axis=1)) - min(quotas.sum(axis=1)) <= 1


def test_mix_comes_near_its_targets(spark):
    rows = [(i, ["a", "b", None][i % 3], 5 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = source_mix.mix_sources(docs).toPandas()
    again = source_mix.mix_sources(docs).toPandas()
    order = ["doc_id", "shard", "position"]
    assert mixed.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    taken = mixed[mixed.shard.notna()]
    assert taken.groupby("doc_id").size().max() <= 3
    for _, own in mixed.groupby("source", dropna=False):
        words = own[own.shard.notna()]["size"].sum()
        assert abs(words - own.target.iloc[0]) <= 0.02 * own.target.iloc[0] + 12


def test_empty_tables(docs):
    none = docs.limit(0)
    assert ngram_join.near_duplicate_groups(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0
    assert quality_rules.judge_documents(none).count() == 0
    assert source_mix.mix_sources(none.withColumn("size", none["n_chars"])).count() == 0
