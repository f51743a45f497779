"""Each corpus operator applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.contamination import find_contamination
from adlytics.llm.lattice import score_texts
from adlytics.llm.mixing import mix_sources
from adlytics.llm.packing import pack_documents
from adlytics.llm.repeats import remove_repeats
from adlytics.llm.resampling import draw_like_target
from adlytics.llm.secret_scan import KINDS, find_secrets, spans_text
from adlytics.llm.simhash import group_near_duplicates
from adlytics.llm.sketches import fingerprint_edits
from adlytics.llm.token_counts import count_tokens
from adlytics.llm.toxicity import score_toxicity
from adlytics.llm.vector_search import nearest_vectors
from adlytics.llm.whitening import whiten

# Documents scored at least this high count as toxic.
TOXIC_FROM = 0.3


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of versions with a quarter of the text replaced."""
    return fingerprint_edits(documents(spark, source_dir))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 2048."""
    return count_tokens(documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits per step."""
    return group_near_duplicates(documents(spark, source_dir))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2 and 1 in turn, takes of each document."""
    return mix_sources(documents(spark, source_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of secrets in all documents, with counts of the known forms."""
    found = find_secrets(documents(spark, source_dir))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("long")
              .alias(f"n_{KINDS[k]}") for k in range(3)]
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(spans_text(known), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def _fold(id_col: str, folds: int):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labels."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = score_toxicity(documents(spark, source_dir), labels,
                            may_learn=_fold("doc_id", 4) != 2)
    return scored.select("doc_id", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    scored = score_texts(documents(spark, source_dir), tokenizer_file("piece_bpe_32k.model"),
                         learn_from=_fold("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    return remove_repeats(documents(spark, source_dir)).drop("kept")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on the eight axes of their largest variance; one row per vector and axis."""
    found = whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    axes = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.size("whitened")).alias("component"),
                                  "whitened", "explained")).alias("axis")
    return found.withColumn("axis", axes).select(
        "vec_id", "axis.component", "n", F.expr("try_cast(deviation as long)").alias("deviation"),
        "axis.whitened", "axis.explained", "identity_error")


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for words that are frequent in the benchmark."""
    return draw_like_target(documents(spark, source_dir),
                            spark.read.parquet(f"{source_dir}/benchmark.parquet"), longest=1)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and how many words that hits."""
    found = find_contamination(documents(spark, source_dir),
                               spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
