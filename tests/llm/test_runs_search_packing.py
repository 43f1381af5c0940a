"""Periodic runs, reversed search and packing, against plain-Python versions on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from numisma.llm import byte_runs, pattern_packing, periodic_runs, queries, reversed_search

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


def every_run(words):
    """All runs, by comparing the words with themselves at every lag."""
    runs, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and (i, j + q) not in seen:
                seen.add((i, j + q))
                runs.append((i, j + q - i, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(byte_runs, "BATCH_BYTES", 500)
    draw = random.Random(4)
    texts = [None, "", " \n", "a", "é " * 6, "a\x85b " * 5, "x " * 5, "a b " * 4000]
    for _ in range(300):
        words = []
        for _ in range(draw.randrange(5)):
            unit = [draw.choice("abcdefg"[: draw.randrange(2, 8)]) for _ in range(draw.randrange(1, 9))]
            words += (unit * 8)[: draw.randrange(1, 60)]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    rows = [(i % 300, t, 7) for i, t in enumerate(texts)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    want = collections.Counter()
    for i, text, _ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = every_run(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        numbers = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        want[(i, len(runs), *numbers, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed)))] += 1
    assert collections.Counter(map(tuple, queries.document_runs(docs).collect())) == want
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def best_by_hand(docs, items, k):
    def terms(text):
        return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counted = [(i, collections.Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(n > 0 for _, _, n in counted), sum(n for _, _, n in counted)
    out = []
    for item, text in items:
        scored = []
        for doc, tf, n in counted:
            score = 0
            for t in terms(text):
                if tf[t]:
                    df = sum(t in c for _, c, _ in counted)
                    m = 75 + 25 * n * n_docs // n_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    for name, value in (("ITEMS", 3), ("DOCUMENTS", 4), ("MERGE_GROUPS", 3), ("PASS_BYTES", 300)):
        monkeypatch.setattr(reversed_search, name, value)
    draw = random.Random(6)
    vocabulary = ["Ulm", "ulm", "ÉTÉ", "Été", "x1", "coin", "the", "the", "the", "中文", "mint"]
    docs = [(i, draw.choice([" ", "-", "\x00"]).join(draw.choices(vocabulary, k=draw.randrange(30)))) for i in range(60)]
    docs += [(60 + i, docs[1][1]) for i in range(8)] + [(70, None), (71, ""), (72, "the " * 5000)]
    items = [(f"i{i}", " ".join(draw.choices(vocabulary + ["unseen"], k=12))) for i in range(10)] + [("none", None), ("empty", " ")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, item string").repartition(5)
    asked = spark.createDataFrame(items + items[:2], "item_id string, text string")
    got = reversed_search.best_documents(rows, asked, k=5)
    assert sorted(map(tuple, got.collect())) == best_by_hand(docs, items, 5)
    assert reversed_search.best_documents(rows.limit(0), asked).count() == 0
    assert reversed_search.best_documents(rows, asked.limit(0)).count() == 0


def test_plans_hold_every_piece_once():
    draw = np.random.default_rng(3)
    for counts in (draw.integers(0, 40, 65), draw.integers(0, 2, 65), np.zeros(65, np.int64), np.eye(1, 65, 64, dtype=np.int64)[0] * 9):
        counts[0] = 0
        plan, used = pattern_packing.packing_plan(counts), np.zeros(65, np.int64)
        for times, lengths in plan:
            assert times > 0 and sum(lengths) <= 64
            for n in lengths:
                used[n] += times
        assert (used == counts).all()
        simple = sum(times for times, _ in pattern_packing.best_fit(counts.tolist()))
        assert sum(times for times, _ in plan) <= simple * 1.01 + 1


@needs_tokenizer
def test_packed_tokens_are_the_documents(spark):
    """The ids read back from the packed sequences are those of the tokenizer on whole texts."""
    draw = random.Random(8)
    parts = ["coin", " mint", "  ", "\n", "é", " ", "　", "中", "'s", " 12", "!", "<|endoftext|>", " Б", "“", "\x85", " "]
    texts = [None, "", "word " * 300, *("".join(draw.choices(parts, k=draw.randrange(120))) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, offset int").repartition(3)
    pieces = pattern_packing.token_pieces(docs, TOKENIZER, capacity=64).withColumn("length", (F.octet_length("ids") / 4).cast("int"))
    sequences, documents = collections.defaultdict(list), collections.defaultdict(list)
    for r in pattern_packing.pack(pieces, capacity=64).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = []
        for k, (piece, start, part) in enumerate(sorted(documents[i])):
            assert (piece, start) == (k, len(ids)) and (k == 0 or len(part) == 64)
            ids += part
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    total = sum(len(part) for ps in documents.values() for _, _, part in ps)
    assert len(sequences) <= total / 64 * 1.03 + 1
    assert pattern_packing.pack(pieces.limit(0), 64).count() == 0
