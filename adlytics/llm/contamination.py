"""Documents that hold passages of benchmark items, by a prefix-filtered set join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm.common import map_rows, stored, text_bytes
from adlytics.llm.shingles import shingle_hashes
from adlytics.llm.words import word_list

# Words of a shingle; windows of fewer words are shingles themselves.
SHINGLE = 5
# Bits that mark the hashes of benchmark shingles (8 MB, whatever the number of items).
FILTER_BITS = 2**26


def slices(words: Column, size: Column | int) -> Column:
    """Array of all runs of ``size`` words, joined by spaces."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                       lambda start: F.array_join(F.slice(words, start, size), " "))


def benchmark_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``item``, ``length`` and ``window``: every run of ``window`` words of each item.

    An item of fewer words is one window; one without words has none.
    """
    def rows(ids, texts):
        for key, text in zip(ids, texts):
            if words := word_list(text):
                yield key, [word.decode() for word in words]

    words = map_rows(items.select(F.col(id_col).cast("string"), text_bytes(text_col)),
                     "item string, words array<string>", rows)
    return words.withColumn("length", F.least(F.size("words"), F.lit(window))).select(
        "item", "length", F.explode(slices(F.col("words"), F.col("length"))).alias("window")).distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """Every shingle of each distinct window, with its ``place`` in it."""
    words = F.split("window", " ")
    return windows.select("window", "length").distinct().select(
        "window", "length", F.posexplode(
            slices(words, F.least("length", F.lit(SHINGLE)))).alias("place", "shingle"))


def marked_hashes(shingles: DataFrame) -> np.ndarray:
    """Bitmap of the hashes of all ``shingles``; its size is fixed."""
    bit = F.pmod(F.xxhash64("shingle"), F.lit(FILTER_BITS)) + 1  # Spark counts places from one
    marked = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for bucket, part in shingles.groupBy(F.bitmap_bucket_number(bit)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect():
        marked[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, dtype=np.uint8)
    return marked


def likely_runs(text: bytes, lengths: Sequence[int], marked: np.ndarray
                ) -> tuple[int, list[tuple[int, int]]]:
    """Number of words, and the stretches of words that windows of these ``lengths`` may cover.

    A window can only begin where all its shingles are marked.
    """
    hashes = shingle_hashes(text, SHINGLE)
    n = len(hashes) + SHINGLE - 1 if len(hashes) > 1 else len(text.split())
    change = None
    for length in lengths:
        if length > n:
            continue
        own = hashes if length >= SHINGLE else shingle_hashes(text, length)
        known = marked[own >> np.uint64(3) & np.uint64(len(marked) - 1)] >> (
            own & np.uint64(7)).astype(np.uint8) & 1
        if not known.any():
            continue
        upto = np.concatenate([[0], np.cumsum(known, dtype=np.int64)])
        needed = length - min(length, SHINGLE) + 1
        starts = np.flatnonzero(upto[needed:] - upto[:-needed] == needed)
        if len(starts):
            change = np.zeros(n + 1, dtype=np.int64) if change is None else change
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
    if change is None:
        return n, []
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    return n, list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def contained_windows(runs: DataFrame, windows: DataFrame, window: int, widths: Sequence[int]
                      ) -> DataFrame:
    """Exact occurrences of ``windows`` in ``runs``: ``run_id``, ``start``, ``length``, ``window``.

    All shingles of a window must occur, so its rarest one is prefix enough: runs and windows meet
    there only.  Where the shingle lies in both says where the window would begin; it must fit
    into the run, and its words are then compared.
    """
    words = F.split("run", " ")
    reach = window - min(SHINGLE, window)
    tokens = runs.select("run_id", "copies", words.alias("words"), F.explode(
        F.array(*map(F.lit, widths))).alias("width")).where(F.size("words") >= F.col("width"))
    tokens = tokens.select("run_id", "copies", "words", F.posexplode(
        slices(F.col("words"), F.col("width"))).alias("at", "shingle"))
    first = F.greatest(F.col("at") - reach, F.lit(0))
    tokens = stored(tokens.select(
        "run_id", "copies", "at", "shingle", first.alias("first"),
        F.slice("words", first + 1, window + reach).alias("around")), "shingles")
    counts = tokens.groupBy("shingle").agg(F.sum("copies").alias("n"))
    rarest = window_shingles(windows).join(counts, "shingle", "left").groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("token"))
    rarest = rarest.where("token.n > 0").select("window", "length", "token.shingle", "token.place")
    start = F.col("at") - F.col("place")
    return tokens.join(rarest, "shingle").where(start >= 0).where(
        F.array_join(F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("length")),
                     " ") == F.col("window")).select("run_id", start.alias("start"), "length", "window")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of ``window`` words of some benchmark item.

    Words are runs of letters and digits, whatever stands between them; A-Z count as a-z.  An
    item of fewer words is one passage.  Returns one row per input row: the id, ``n_words``,
    ``n_hit`` and ``items``, the ids (as text, sorted) of all items with a passage in it.

    Null and empty texts have no words.  Repeated rows are kept, and repeated item ids are one
    item.  Passages of an item without an id are hit, but not listed.

    Only runs of words that hold all shingles of a window are joined with the items, each distinct
    run once, so that a passage in many documents counts as one.  The number and size of items
    have no limit.
    """
    windows = stored(benchmark_windows(items, window, item_col, item_text_col), "windows")
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())
    marked = marked_hashes(window_shingles(windows))
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(ids, texts) -> Iterator[tuple]:
        for key, text in zip(ids, texts):
            words = word_list(text)
            n, runs = likely_runs(b" ".join(words), lengths, marked)
            yield key, n, [b" ".join(words[start:end]).decode() for start, end in runs]

    scanned = stored(map_rows(docs.select(F.col(id_col).alias("id"), text_bytes(text_col)),
                              f"id {id_type}, n_words long, runs array<string>", rows), "scanned")
    clean, likely = scanned.where(F.size("runs") == 0), scanned.where(F.size("runs") > 0)
    run_ids = F.transform("runs", F.md5)
    runs = likely.select(F.explode("runs").alias("run")).groupBy("run").agg(
        F.count("*").alias("copies")).withColumn("run_id", F.md5("run"))
    widths = sorted({min(length, SHINGLE) for length in lengths}) or [SHINGLE]
    found = stored(contained_windows(runs, windows, window, widths), "occurrences")
    hits = found.select("run_id", F.explode(F.sequence(
        F.col("start"), F.col("start") + F.col("length") - 1)).alias("word")).distinct().groupBy(
        "run_id").agg(F.count("*").alias("n_hit"))
    listed = found.select("run_id", "window").distinct().join(windows, "window").groupBy("run_id").agg(
        F.collect_set("item").alias("items"))
    # Documents with the same runs have the same result.
    per_content = likely.select(run_ids.alias("content")).distinct().select(
        "content", F.explode("content").alias("run_id")).join(hits, "run_id").join(
        listed, "run_id").groupBy("content").agg(
        F.sum("n_hit").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    marked_docs = likely.withColumn("content", run_ids).join(per_content, "content", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return clean.select("id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                        F.array().cast("array<string>").alias("items")).unionByName(
        marked_docs).withColumnRenamed("id", id_col)
