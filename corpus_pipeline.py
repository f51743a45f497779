"""A training corpus from raw documents: filtered, deduplicated, cleaned, mixed and packed.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; all but the last return
the columns of ``documents``.  Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.llm.common import stored
from adlytics.llm.jobs import TOXIC_FROM, documents, tokenizer_file
from adlytics.llm.mixing import mix_sources
from adlytics.llm.packing import pack_documents
from adlytics.llm.secret_scan import remove_secrets
from adlytics.llm.simhash import group_near_duplicates
from adlytics.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents whose text is scored as toxic; the labels teach the scorer."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scores = stored(score_toxicity(docs, labels).select("text_hash", "score"), "toxicity-scores")
    toxic = scores.where(F.col("score") >= TOXIC_FROM).select("text_hash")
    text_hash = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    return docs.join(toxic, text_hash == toxic["text_hash"], "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame,
                                source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows."""
    keyed = docs.select(F.struct(*docs.columns).alias("document"),
                        F.xxhash64("doc_id", "text").alias("key"))
    groups = stored(group_near_duplicates(keyed.select("key", "document.text"), id_col="key"),
                    "near-duplicates")
    kept = groups.where("key = component_id").select("key")
    equal = Window.partitionBy("key").orderBy("key")
    return keyed.join(kept, "key", "left_semi").withColumn("copy", F.row_number().over(equal)).where(
        "copy = 1").select("document.*")


def replace_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    cleaned = remove_secrets(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    Rows equal in id and text are repeated equally often.
    """
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id", "text_hash").agg(
        F.max("copies").alias("copies"))
    taken = copies.select(F.col("doc_id").alias("id"), "text_hash", "copies")
    same = docs["doc_id"].eqNullSafe(taken["id"]) & (F.xxhash64(docs["text"]) == taken["text_hash"])
    return docs.join(taken, same).select(
        *(docs[name] for name in docs.columns),
        F.explode(F.sequence(F.lit(1), taken["copies"])).alias("copy")).drop("copy")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", replace_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each returns is written first."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
