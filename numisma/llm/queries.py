"""Each operator applied to its whole table of a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numisma.llm import (
    exact_search,
    line_dedup,
    ngram_join,
    pattern_packing,
    periodic_runs,
    piece_sampling,
    quality_rules,
    reversed_search,
    source_mix,
    toxicity,
    warc,
)
from numisma.llm.words import word_count
from numisma.session import new_run_dir
from numisma.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return ngram_join.near_duplicate_groups(docs, words=3, percent=90)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_documents(spark.read.parquet(table_path(folder, "documents")))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with a word of every document, and whether it repeats an earlier one."""
    return line_dedup.repeated_lines(spark.read.parquet(table_path(folder, "documents")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    mix = source_mix.mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")))
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("size")).otherwise(0))
    return mix.groupBy("doc_id", "size").agg(
        F.coalesce(F.first("source_size"), F.lit(0)).alias("source_size"),
        F.coalesce(F.first("target"), F.lit(0.0)).alias("target"),
        taken.alias("taken"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared work folder and list the records read back."""
    out = new_run_dir(spark, "warc")
    manifest = warc.write_archives(spark.read.parquet(table_path(folder, "pages")), out)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_archives(manifest, out).select(columns)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding among all others, in steps of 1/64."""
    table = spark.read.parquet(table_path(folder, "embeddings"))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(finite).select("vec_id", steps.alias("vector"))
    return exact_search.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never sees the held-out quarter of the labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def sampled_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, with all pieces; TOKENIZER_DIR names the folder of the piece model."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    sampled = piece_sampling.sampled_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return sampled.withColumn("checksum", F.xxhash64("pieces"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs in short: their number, the one with most repeats, and digests of runs and rest."""

    def more_repeats(a: Column, b: Column) -> Column:
        repeats = b["length"] * a["period"] - a["length"] * b["period"]
        first = F.when(repeats != 0, repeats).when(a["start"] != b["start"], a["start"] - b["start"])
        return F.signum(first.otherwise(a["period"] - b["period"])).cast("int")

    found = periodic_runs.find_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = found.withColumn("best", F.get(F.array_sort("runs", more_repeats), F.lit(0)))
    return best.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return reversed_search.best_documents(docs, spark.read.parquet(table_path(folder, "benchmark")), k=20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048; TOKENIZER_DIR names the tokenizer's folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    pieces = pattern_packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    length = (F.octet_length("ids") / 4).cast("bigint")
    return pattern_packing.pack(pieces.select("doc_id", "piece", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32")))
