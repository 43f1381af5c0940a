"""Archives, search, toxicity, token counts, quotes and sampled pieces: round trips and brute force on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest

from numisma.llm import exact_search, piece_sampling, queries, quote_threads, token_counts, toxicity, warc

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_archives_round_trip(spark, tmp_path):
    long = "é<p>" * 400
    pages = [(1, "http://a/ü x", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "u", None)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    manifest = warc.write_archives(table, str(tmp_path / "a"), file_bytes=200)
    assert manifest.count() == 5
    got = {r.page_id: r for r in warc.read_archives(manifest, str(tmp_path / "a")).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert [(got[i].record_type, got[i].refers_to) for i in range(1, 6)] == [("revisit", 2), *[("response", None)] * 4]
    warc.write_archives(table, str(tmp_path / "b"), file_bytes=200)
    for name in (r.file for r in manifest.collect()):
        assert (tmp_path / "a" / name).read_bytes() == (tmp_path / "b" / name).read_bytes()
    none = warc.write_archives(table.limit(0), str(tmp_path / "c"))
    assert warc.read_archives(none, str(tmp_path / "c")).count() == 0


def test_top_inner_products(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "VECTORS", 60)
    draw = np.random.default_rng(1)
    vectors = {i: draw.integers(-9, 9, 6).astype(float).tolist() for i in range(300)}
    rows = [*vectors.items(), (7, vectors[7]), (900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    got = collections.defaultdict(list)
    for r in exact_search.top_inner_products(table.where("vec_id % 20 = 0"), table, k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 300, 20):
        scores = [(i, int(np.dot(vectors[q], v))) for i, v in vectors.items() if i != q]
        assert got[q] == sorted(scores, key=lambda x: (-x[1], x[0]))[:5]


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(2)
    plain = ["river", "stone", "walks", "green", "letter", "window", "quiet", "morning", "paper", "garden"]

    def text(toxic):
        words = draw.choices(plain, k=30)
        return " ".join([*words, "grumbleworth" if toxic else "cloud", *words[:5]])  # a made-up insult

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    marks = table.withColumn("quality", table.toxic)
    docs = table.withColumn("toxic", table.text)  # an extra column whose name clashes
    model = toxicity.train(docs.union(docs), marks.where("doc_id < 300"))
    held_out = table.where("doc_id >= 300").select("doc_id", "text").union(spark.createDataFrame([(999, None)], "a long, b string"))
    got = {r.doc_id: r.score for r in toxicity.score(held_out, model).collect()}
    assert all((got[i] >= 0.3) == (toxic == 1) for i, _, toxic in rows[300:])
    assert 0 <= got[999] < 0.3
    unlabelled = toxicity.train(docs, marks.limit(0))
    assert toxicity.score(table, unlabelled).where("score > 0.01").count() == 0


def test_toxicity_does_not_depend_on_the_number_of_labels_used(spark):
    draw = random.Random(5)
    words = ["river", "stone", "walks", "green", "letter", "window"]
    rows = [(i, " ".join([*draw.choices(words, k=12), "grumbleworth" if i % 10 == 0 else "cloud"]), int(i % 10 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")  # made-up texts and labels
    undecided = spark.createDataFrame([(0, "river grumbleworth cloud")], "doc_id bigint, text string")
    scores = [toxicity.score(undecided, toxicity.train(table, table, n)).first().score for n in (100, 1000)]
    assert abs(scores[0] - scores[1]) < 0.1


@needs_tokenizers
def test_token_counts_follow_edits():
    encoding = token_counts.load_encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    draw = random.Random(3)
    for source in ("The cat's  mat,\n\n and 12 more… ", "añb", " \t x", ""):
        tree = token_counts.TokenTree(encoding, source * 120)
        for _ in range(25):
            start = draw.randint(0, len(tree.text) + 2)
            tree.edit(start, start + draw.choice([0, 1, 30, 900]), draw.choice(["", " ", "'s", "\n\n", " new words here" * 50]))
            assert tree.tokens == len(encoding.encode_ordinary(tree.text)) == int(tree.sums[tree.width :].sum())


@needs_tokenizers
def test_sampled_pieces_are_distinct_exact_and_follow_their_probability():
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    lattices = piece_sampling.Lattices(model)
    for text in ("the bathing", " two  spaces\n▁★é\t", "", "x" * 300):
        first = lattices.first_nodes(text)
        lattices.flush()
        found = piece_sampling.sample_segmentations(lattices, first, 4, 9)
        assert len({tuple(ids) for ids, _, _ in found}) == len(found)
        assert all(piece_sampling.decode(model, ids.tolist()) == text for ids, _, _ in found)
    first = lattices.first_nodes("the")
    lattices.flush()
    drawn, chance = collections.Counter(), {}
    for seed in range(4000):
        ids, log, _ = piece_sampling.sample_segmentations(lattices, first, 1, seed)[0]
        drawn[tuple(ids)] += 1
        chance[tuple(ids)] = math.exp(log)
    assert all(abs(n / 4000 - chance[ids]) < 0.03 for ids, n in drawn.items())


@needs_tokenizers
def test_texts_sampled_together_are_as_alone_and_all_segmentations_can_be_drawn():
    lattices = piece_sampling.Lattices(os.path.join(FOLDER, "piece_bpe_32k.model"))
    texts = ["the bathing", "", "añ★b\n\n▁ c", "the bath" * 40]
    firsts = [lattices.first_nodes(t) for t in texts]
    lattices.flush()
    together = piece_sampling.sample_texts(lattices, firsts, 3, [5, 6, 7, 8])
    for first, seed, found in zip(firsts, [5, 6, 7, 8], together, strict=True):
        alone = piece_sampling.sample_segmentations(lattices, first, 3, seed)
        assert [(ids.tolist(), *rest) for ids, *rest in found] == [(ids.tolist(), *rest) for ids, *rest in alone]
    first = lattices.first_nodes("bathing")
    lattices.flush()
    every = piece_sampling.sample_segmentations(lattices, first, 10_000, 1)
    assert 10 < len({tuple(ids) for ids, _, _ in every}) == len(every) < 10_000
    assert math.isclose(sum(math.exp(log) for _, log, _ in every), 1, abs_tol=1e-6)


@needs_tokenizers
def test_sampled_pieces_of_a_table_stand_for_its_texts(spark, tmp_path):
    texts = {1: "the bathing\n\n★", 2: "", 3: None}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.sampled_document_pieces(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r["sample"]) for r in got) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    assert all(piece_sampling.decode(model, r.pieces) == (texts[r.doc_id] or "") for r in got)


def test_quotes_link_messages(spark):
    # made-up messages
    messages = [
        (1, "Shall we meet\non Monday?"),
        (2, "> Shall we  meet on\n> monday?\nYes, at noon."),
        (3, ">> Shall we meet\n>> on Monday?\n> Yes, at noon.\nFine."),
        (4, "> never written\nHello"),
        (5, None),
        (6, ""),
    ]
    table = spark.createDataFrame(messages, "message_id bigint, text string")
    got = [tuple(r) for r in quote_threads.link_quotes(table).orderBy("message_id").collect()]
    assert got == [
        (1, None, 1, 1, "Shall we meet\non Monday?"),
        (2, 1, 1, 2, "Yes, at noon."),
        (3, 2, 1, 3, "Fine."),
        (4, None, 4, 1, "Hello"),
        (5, None, 5, 1, ""),
        (6, None, 6, 1, ""),
    ]
    assert quote_threads.link_quotes(table.limit(0)).count() == 0


def test_quotes_in_pieces_and_of_unknown_messages(spark):
    # made-up messages
    messages = [
        (1, "First point."),
        (2, "Second point."),
        (3, "First point.\n\nSecond point.\n\nThird point."),
        (4, "> First point.\nYes.\n> Second point.\nNo."),
        (5, "> never written\nWhat?\n> Third point.\nFine."),
        (6, ">> Third point."),
        (7, "> never written\n>> Yes.\n>> No.\nHello"),
        (8, "> First point.\n> \n> Fine.\nBoth."),
        (9, "> Second point.\n>> Third point.\nGood."),
    ]
    table = spark.createDataFrame(messages, "message_id bigint, text string")
    got = {r.message_id: r.parent_id for r in quote_threads.link_quotes(table).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3, 5: 3, 6: 3, 7: 4, 8: 1, 9: 2}


def test_parent_holds_most_of_the_quotes(spark):
    # made-up messages of a few common paragraphs
    draw = random.Random(5)
    own, quoted, messages = [], [], []
    for i in range(300):
        own.append({f"p{draw.randrange(12)}" for _ in range(draw.randint(1, 4))})
        quoted.append({f"p{draw.randrange(14)}" for _ in range(draw.randint(0, 5))})
        messages.append((i, "".join(f"> {q}\n\n" for q in sorted(quoted[-1])) + "\n\n".join(sorted(own[-1]))))
    want = {}
    for i, asked in enumerate(quoted):
        shared, before = max(((len(asked & own[j]), -j) for j in range(i)), default=(0, 0))
        want[i] = -before if shared else None
    table = spark.createDataFrame(messages, "message_id bigint, text string")
    assert {r.message_id: r.parent_id for r in quote_threads.link_quotes(table).collect()} == want
