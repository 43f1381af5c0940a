"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Each text becomes the set of its hashed character n-grams.  Over the labelled
texts, a gram's log-count ratio says how much likelier it is in toxic ones; grams
with a clear ratio stay, and logistic regression learns weights for them with
the ratios as feature values.  A score depends on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numisma.llm.shingles import mixed, text_slices
from numisma.sources.tables import saved

GRAMS = (4, 6)
BUCKETS = 1 << 20
SAMPLE_PER_LABEL = 3000
SAMPLE_PARTS = 32
LEAST_TEXTS = 5
LEAST_RATIO = 1.5
SLICE = 1 << 20


def character_grams(texts: list[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text in lower case, between two spaces: index of the text, and gram.

    With ``wanted``, a flag per hash bucket, only grams of marked buckets are returned.
    """
    padded = [f" {t.decode('utf-8', 'replace').lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(padded)), [len(t) for t in padded])
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(codes), SLICE):
        part = codes[at : at + SLICE + max(GRAMS) - 1].astype(np.uint64)
        for n in GRAMS:
            h = np.full(max(0, len(part) - n + 1), n, np.uint64)
            for i in range(n):
                h = h * np.uint64(0x100000001B3) + part[i : i + len(h)]
            gram = (mixed(h) & np.uint64(BUCKETS - 1)).astype(np.int64)
            first = row[at : at + len(h)]
            own = first == row[at + n - 1 : at + n - 1 + len(h)]
            own = own if wanted is None else own & wanted[gram]
            found.append(np.unique(first[own] * BUCKETS + gram[own]))
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def _log_count_ratios(grams: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """The ratio of every hash bucket, 0 for rare or undecided ones."""
    counts = (
        grams.select("toxic", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .toPandas()
    )
    p = (1 + counts["toxic"].to_numpy(float)) / (2 + toxic)
    q = (1 + (counts["texts"] - counts["toxic"]).to_numpy(float)) / (2 + clean)
    ratio = np.log(p / q)
    out = np.zeros(BUCKETS)
    out[counts["gram"].to_numpy(np.int64)] = np.where(np.abs(ratio) >= LEAST_RATIO, ratio, 0)
    return out


def _fit(grams: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression with a small quadratic penalty, by gradient steps with momentum."""
    row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    gram = np.concatenate(grams).astype(np.int64)
    used, own = np.unique(gram, return_inverse=True)
    value = ratio[gram] / np.sqrt(np.maximum(1, np.bincount(row, ratio[gram] ** 2, len(grams))))[row]
    weight, bias = np.zeros(len(used)), 0.0
    speed, bias_speed = np.zeros(len(used)), 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(row, value * weight[own], len(grams)) - bias))
        error = (p - toxic) / len(grams)
        speed = 0.9 * speed + np.bincount(own, value * error[row], len(used)) + 1e-6 * weight
        bias_speed = 0.9 * bias_speed + error.sum()
        weight, bias = weight - 5 * speed, bias - 5 * bias_speed
    whole = np.zeros(BUCKETS)
    whole[used] = weight
    return whole, float(bias)


def _grams_of(rows: DataFrame, ratio: np.ndarray | None = None) -> DataFrame:
    """Replace ``text`` of (toxic, text) by its grams, those with a ratio if ratios are given."""
    shared = None if ratio is None else rows.sparkSession.sparkContext.broadcast(ratio != 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                row, gram = character_grams(texts, None if shared is None else shared.value)
                ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(gram))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), grams], names=["toxic", "grams"])

    return rows.mapInArrow(run, "toxic int, grams array<bigint>")


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, seed: int = 11) -> dict:
    """Fit on the (doc_id, text) rows that the (doc_id, toxic) rows of ``labels`` name.

    At most ``per_label`` texts of each label are used, chosen by a hash of their
    id; only those are fetched.  The bias is then set back to the share of toxic
    texts among all labelled ones, so scores do not depend on how many were drawn.
    Rows with a NULL id or label are ignored, and repeated rows count once.
    Without texts of both labels every score is the share of toxic ones, 0 if
    there are none.
    """
    version = F.xxhash64("text").alias("version")
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    rows = saved(docs.select("doc_id", version).distinct().join(marked, "doc_id"), "labelled-ids")
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {"weight": np.zeros(BUCKETS), "bias": 0.0, "ratio": np.zeros(BUCKETS), "share": float(toxic > 0)}
    order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "version"]
    drawn = [rows.where(F.col("toxic") == label).orderBy(*order).limit(per_label) for label in (0, 1)]
    texts = docs.select("doc_id", "text", version).join(F.broadcast(drawn[0].union(drawn[1])), ["doc_id", "version"])
    texts = texts.dropDuplicates(["doc_id", "version", "toxic"]).repartition(SAMPLE_PARTS, "doc_id", "version")
    sample = saved(texts.select("toxic", "text"), "labelled")
    toxic_rows, clean_rows = min(toxic, per_label), min(clean, per_label)
    ratio = _log_count_ratios(saved(_grams_of(sample), "grams"), toxic_rows, clean_rows)
    fitted = _grams_of(sample, ratio).toPandas()
    weight, bias = _fit(fitted["grams"].to_list(), fitted["toxic"].to_numpy(float), ratio)
    bias += float(np.log(toxic / clean) - np.log(toxic_rows / clean_rows))
    return {"weight": weight, "bias": bias, "ratio": ratio, "share": toxic / (toxic + clean)}


def score(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, score) with a score from 0 to 1 for every row.

    A text without any gram that the model knows, such as a NULL or empty one,
    gets the share of toxic texts among the labelled.
    """
    ratio = model["ratio"]
    shared = docs.sparkSession.sparkContext.broadcast((ratio, ratio * model["weight"], model["bias"], model["share"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, weights, bias, share = shared.value
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                row, gram = character_grams(texts, ratios != 0)
                length = np.sqrt(np.maximum(1, np.bincount(row, ratios[gram] ** 2, len(texts))))
                sums = np.bincount(row, weights[gram], len(texts)) / length + bias
                known = np.bincount(row, minlength=len(texts)) > 0
                p = pa.array(np.where(known, 1 / (1 + np.exp(-np.clip(sums, -30, 30))), share))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), p], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(run, f"id {kind}, score double")
    return scored.withColumnRenamed("id", id_col)
