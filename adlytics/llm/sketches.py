"""Mergeable fingerprints of documents for containment between texts of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.common import arrow_schema, text_bytes
from adlytics.llm.shingles import shingle_hashes

# Range buckets per shuffle partition when documents are put in order.
BUCKETS_PER_PARTITION = 8
# Hashes that a sketch keeps at least, if the text has as many.
LEAST_HASHES = 100


def sketch(text: bytes, fraction: float = 0.25, width: int = 5) -> np.ndarray:
    """The distinct hashes of ``text``'s word shingles that lie below ``fraction`` of their range.

    At least the ``LEAST_HASHES`` smallest are kept, so short texts are held in full.  The hashes
    below ``fraction`` of several texts together are the union of theirs.
    """
    hashes = np.unique(shingle_hashes(text, width))
    return hashes[:max(LEAST_HASHES, int(np.searchsorted(hashes, np.uint64(fraction * 2.0**64))))]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the larger one holds as well.

    Sketches are compared as far as both are complete.  That makes the share exact between texts
    of fewer than ``LEAST_HASHES`` shingles; otherwise its standard error is at most
    ``0.5 / sqrt(n)`` for ``n`` compared hashes of the smaller text.  Of a short text beside a long
    one only about the long one's fraction is compared: with 20 shingles the error is up to 0.22,
    and a text with no hash in that range counts as not contained.

    Two texts without words are alike; one without words is unlike any other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    ends = [hashes[-1] for hashes in (a, b) if len(hashes) >= LEAST_HASHES]
    if ends:
        a, b = (hashes[:max(1, int(np.searchsorted(hashes, min(ends), side="right")))]
                for hashes in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def to_string(hashes: np.ndarray) -> str:
    """Hexadecimal form: the upper 32 bits of each hash, ascending, eight digits each."""
    return (hashes >> np.uint64(32)).astype(">u4").tobytes().hex()


def replace_tail(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in ascending order of id, cut into ranges; each range ends with a guest row.

    Rows are sorted inside partitions by ``bucket``, with the first document of the next range
    (after the last: of the first) as a ``guest`` at its end, so each document's successor is
    the row after it.  Null ids come first; equal ids are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(rows.select(
        F.percentile_approx("id", steps, 10 * buckets)).first()[0] or []))
    rows = rows.withColumn("tie", F.xxhash64("text")).withColumn("bucket", F.coalesce(
        F.size(F.filter(F.lit(bounds or [0]), lambda bound: bound < F.col("id"))), F.lit(0)))
    # One row per bucket: its first document, and the bucket before it.
    order = Window.orderBy("bucket")
    firsts = rows.groupBy("bucket").agg(F.min(F.struct("id", "tie")).alias("first"))
    firsts = firsts.select("bucket", "first", F.coalesce(
        F.lag("bucket").over(order), F.max("bucket").over(Window.partitionBy())).alias("before"))
    marked = rows.join(F.broadcast(firsts), "bucket").withColumn("place", F.explode(F.when(
        F.col("first").eqNullSafe(F.struct("id", "tie")),
        F.array(F.struct("bucket", F.lit(False).alias("guest")),
                F.struct(F.col("before").alias("bucket"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct("bucket", F.lit(False).alias("guest"))))))
    return (marked.select("place.bucket", "place.guest", "id", "tie", "text")
            .repartition("bucket").sortWithinPartitions("bucket", "guest", "id", "tie")
            .select("bucket", "guest", "id", "text"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      fraction: float = 0.25, width: int = 5) -> DataFrame:
    """Fingerprint each document and a version of it whose end comes from the next document.

    Returns one row per input row: the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and how much of the smaller text the other contains: ``near_edited``
    for the edited text, ``near_next`` for the next document.  A null text counts as empty and
    has an empty fingerprint; repeated rows are documents of their own; a single document
    follows itself.  Ids must be numbers or null.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # bucket, id, text and sketch of the row before
        for batch in batches:
            found = []
            for bucket, guest, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = None
                if last and last[0] == bucket:
                    own = sketch(text, fraction, width)
                    edited = replace_tail(last[2].decode(), text.decode()).encode()
                    changed = sketch(edited, fraction, width)
                    found.append((
                        last[1], len(last[2].decode()), hashlib.sha256(edited).hexdigest(),
                        to_string(last[3]), to_string(changed), containment(last[3], changed),
                        containment(last[3], own)))
                if guest:
                    last = None
                else:
                    last = bucket, key, text, sketch(text, fraction, width) if own is None else own
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=field.type) for column, field in
                 zip(zip(*found) if found else [[]] * len(target), target)], schema=target)

    return with_next_text(docs, id_col, text_col).mapInArrow(run, schema).withColumnRenamed(
        "id", id_col)
