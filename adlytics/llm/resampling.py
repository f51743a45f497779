"""Drawing documents that resemble a target text collection, by importance weights."""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.common import map_rows, stored, text_bytes
from adlytics.llm.words import word_list

# Spark numbers the rows of a partition in the low bits, and the partitions above them.
PLACE_BITS = 33


@lru_cache(maxsize=None)
def zeros_table(power: int) -> np.ndarray:
    """What ``2**power`` zero bytes make of a CRC: by its place (of four) and value, for each byte.

    Appending zeros is linear over GF(2), so the bytes of a CRC can be looked up one by one.
    """
    if power == 0:
        return np.array([[crc32(b"\0", value << 8 * place) ^ crc32(b"\0") for value in range(256)]
                         for place in range(4)], dtype=np.uint32)
    half = zeros_table(power - 1)
    return through(half, half)


def through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255]
            ^ table[3][crcs >> 24])


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC's part in that of a text which goes on for so many more bytes."""
    for power in range(int(lengths.max(initial=0)).bit_length()):
        crcs = np.where(lengths >> power & 1, through(zeros_table(power), crcs), crcs)
    return crcs


def ngram_crcs(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of every run of one to ``longest`` words, joined by single spaces.

    The text is read once, for the running CRC at the end of each word.  What precedes a run is
    then cancelled out of the CRC at the run's end.
    """
    if not words:
        return np.empty(0, dtype=np.uint32)
    pieces = [words[0], *map(b" ".__add__, words[1:])]
    at_end = np.fromiter(accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=0),
                         dtype=np.uint32, count=len(words) + 1)
    ends = np.fromiter(accumulate(map(len, pieces)), dtype=np.int64, count=len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])
    one = np.ones(len(words) - 1, dtype=np.int64)
    at_start = np.concatenate([at_end[:1], shifted(at_end[1:-1], one) ^ np.uint32(crc32(b" "))])
    at_end, n = at_end[1:], len(words)
    return np.concatenate([
        at_end[size - 1:] ^ shifted(at_start[:n - size + 1], ends[size - 1:] - starts[:n - size + 1])
        for size in range(1, min(longest, n) + 1)])


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of the one text column of ``texts`` fall into each bucket."""
    def rows(block):
        found = np.concatenate([ngram_crcs(word_list(text), longest) % buckets for text in block])
        yield from zip(*(part.tolist() for part in np.unique(found, return_counts=True)))

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in map_rows(texts, "bucket int, n long", rows).groupBy("bucket").agg(
            F.sum("n")).collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log odds that a run of each bucket belongs to the target, smoothed by one."""
    whole_source, whole_target = (float(counts.sum() + len(counts)) for counts in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * whole_source / ((s + 1.0) * whole_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                     longest: int = 2, buckets: int = 10_000, seed: int = 2024,
                     id_col: str = "doc_id", text_col: str = "text",
                     target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents, by how much more likely the target makes their words.

    Features are all runs of one to ``longest`` words.  A document's ``weight`` sums the log odds
    of its features' buckets, in thousandths; random noise that depends on ``seed`` and the id
    turns the highest scores into a draw without replacement in proportion to the odds.

    Returns one row per input row: the id, ``n_features``, ``weight``, ``score`` and ``rank`` (1
    for the highest score, ties to the smaller id; null if not drawn).  Only documents of
    ``least_words`` words can be drawn, and the share is one of theirs.  Null and empty texts have
    no features.  A null id counts as an empty one and comes after its equals.  Repeated rows are
    drawn one by one.  Without any target text the draw favours texts of rare words.
    """
    texts = docs.select(text_bytes(text_col))
    gains = bucket_gains(bucket_counts(texts, longest, buckets), bucket_counts(
        target.select(text_bytes(target_text_col)), longest, buckets))
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(ids, block):
        for key, text in zip(ids, block):
            words = word_list(text)
            found = ngram_crcs(words, longest) % buckets
            yield key, len(words), len(found), int(gains[found].sum())

    # Stored, as sorting by ranges reads its input twice.
    weighed = stored(map_rows(docs.select(F.col(id_col).alias("id"), text_bytes(text_col)),
                              f"id {id_type}, n_words long, n_features long, weight long", rows),
                     "weighed")
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # All rows in one order, those that can be drawn first; a row's rank is its place in its range
    # plus the sizes of the ranges before.
    order = [F.col("n_words") < least_words, F.col("score").desc(), F.col("id").asc_nulls_last(),
             F.col("weight"), F.col("n_features")]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("place", PLACE_BITS)
    sizes = dict(placed.groupBy(part).count().collect())  # one row per partition
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0))
    drawn = placed.where(F.col("n_words") >= least_words).count() * percent // 100
    rank = (F.element_at(F.lit(before), part.cast("int") + 1)
            + F.col("place").bitwiseAND(F.lit(2**PLACE_BITS - 1)) + 1)
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(rank <= drawn, rank).cast("long").alias("rank"))
