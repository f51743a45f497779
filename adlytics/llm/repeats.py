"""Removal of long passages that occur more than once in a corpus, by suffix sorting.

A passage of ``length`` bytes can only repeat if the anchor inside it does: of all short byte
strings in the passage, the one whose hash is smallest.  Consecutive passages mostly share
their anchor, so a text falls into stretches of passages with one anchor each.  Stretches with
the same anchor meet in one task, where all their suffixes are sorted; neighbours with a common
prefix of ``length`` bytes are repeats.  Where too many distinct stretches share an anchor to be
sorted in one task, they are divided by more of their smallest anchors until groups are small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adlytics.llm.common import arrow_schema, map_rows, stored, text_bytes
from adlytics.llm.suffixes import share_prefix, sort_suffixes, words_at

ANCHOR_BYTES = 32
# Anchors that make up more than this share of a corpus are avoided where a passage has others,
# so that a common phrase does not bring all its surroundings together.
COMMON_SHARE = 5e-5
BUCKET_BITS = 20
# Passages of a text that are looked at together, and bytes whose suffixes are sorted together.
SEGMENT = 1 << 19
SORTED_BYTES = 1 << 20
# Most bytes of distinct stretches with one anchor that are sorted in a task, whatever the corpus.
GROUP_BYTES = 4 << 20
# Each time groups are too large, passages are told apart by this many times as many anchors.
MORE_ANCHORS = 4
STRETCH = "anchor long, content long, copies long, doc long, size int, start int, passages int"


def anchor_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` bytes from each position on."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    n = len(text) - ANCHOR_BYTES + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(0, ANCHOR_BYTES, 8):
        mixed = (mixed ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def stretches(text: bytes, length: int, common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(anchor, start, number of passages) of every stretch of ``text``."""
    width, place = length - ANCHOR_BYTES + 1, np.uint64(SEGMENT * 2 - 1)
    for base in range(0, len(text) - length + 1, SEGMENT):
        hashes = anchor_hashes(text[base:base + SEGMENT + length - 1])
        n = len(hashes) - width + 1
        rank = (hashes >> np.uint64(1) & ~place) | np.arange(len(hashes), dtype=np.uint64)
        rank |= common[hashes >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64) << np.uint64(63)
        size = 1
        while 2 * size <= width:
            rank, size = np.minimum(rank[:-size], rank[size:]), 2 * size
        anchors = np.minimum(rank[:n], rank[width - size:width - size + n]) & place
        starts = np.flatnonzero(np.diff(anchors, prepend=place))
        yield from zip(hashes[anchors[starts]].view(np.int64).tolist(), (starts + base).tolist(),
                       np.diff(starts, append=n).tolist())


def finer_stretches(part: bytes, length: int, anchors: int) -> Iterator[tuple[int, int, int]]:
    """As ``stretches``, with a key made of the ``anchors`` smallest anchors of each passage."""
    windows = np.lib.stride_tricks.sliding_window_view(
        anchor_hashes(part), length - ANCHOR_BYTES + 1)
    least = np.sort(np.partition(windows, anchors - 1, axis=1)[:, :anchors], axis=1)
    keys = least @ np.cumprod(np.full(anchors, 0x9E3779B97F4A7C15, dtype=np.uint64))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    yield from zip(keys[starts].view(np.int64).tolist(), starts.tolist(),
                   np.diff(starts, append=len(keys)).tolist())


def common_anchors(texts: DataFrame) -> np.ndarray:
    """Marks hash ranges that hold more than ``COMMON_SHARE`` of all anchors in the corpus.

    A task reports the ranges that are common in its part; there are at most as many as the
    share allows, in the whole corpus as well.
    """
    schema = arrow_schema("bucket int, count long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                for base in range(0, len(text) - ANCHOR_BYTES + 1, SEGMENT):
                    found = anchor_hashes(text[base:base + SEGMENT + ANCHOR_BYTES - 1])
                    np.add.at(counts, found >> np.uint64(64 - BUCKET_BITS), 1)
        often = np.flatnonzero(counts >= max(8, COMMON_SHARE * counts.sum()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *often], pa.int32()), pa.array([counts.sum(), *counts[often]])],
            schema=schema)

    counts = texts.select("text").mapInArrow(run, "bucket int, count long").groupBy("bucket").agg(
        F.sum("count").alias("count"))
    total = counts.where("bucket < 0").agg(F.max("count")).first()[0] or 0
    common = np.zeros(1 << BUCKET_BITS, dtype=bool)
    common[[row[0] for row in counts.where("bucket >= 0").where(
        F.col("count") >= COMMON_SHARE * total).collect()]] = True
    return common


def find_stretches(texts: DataFrame, length: int,
                   divide: Callable[[bytes], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """All stretches into which ``divide`` cuts the texts, with a hash of their bytes as ``content``."""

    def rows(docs, sizes, copies, all_texts):
        for doc, size, n_copies, text in zip(docs, sizes, copies, all_texts):
            for anchor, start, n in divide(text):
                content = xxh64_intdigest(text[start:start + n + length - 1])
                yield anchor, content - (1 << 63), n_copies, doc, size, start, n

    return map_rows(texts.select("doc", "size", "copies", "text"), STRETCH, rows, block=128)


def repeated_passages(parts: list[bytes], copies: list[int], length: int
                      ) -> Iterator[tuple[int, int, int]]:
    """(part, first, end) of passages that occur elsewhere among ``parts``.

    A part that stands for several copies repeats throughout.
    """
    data = np.frombuffer(b"".join(parts) + bytes(length + 8), dtype=np.uint8)
    words, sizes = words_at(data), np.array([len(part) for part in parts])
    starts = np.cumsum(sizes) - sizes
    passages = sizes - length + 1
    marks = np.zeros(len(data) + 1, dtype=np.int64)
    marks[starts] += 1
    np.add.at(marks, starts + passages, -1)
    wanted = np.cumsum(marks[:-1]) > 0
    order = sort_suffixes(data, words, wanted, length)
    same = share_prefix(words, order, length)
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[same | np.append(False, same[:-1])]] = True
    for i, (start, n) in enumerate(zip(starts.tolist(), passages.tolist())):
        if copies[i] > 1:
            yield i, 0, n
        elif repeated[start:start + n].any():
            edges = np.flatnonzero(np.diff(repeated[start:start + n], prepend=False, append=False))
            yield from ((i, a, b) for a, b in edges.reshape(-1, 2).tolist())


def _sort_by_anchor(length: int):
    schema = arrow_schema("content long, first int, end int")

    def found(rows: list[tuple]) -> pa.RecordBatch:
        _, contents, copies, parts = zip(*rows)
        spans = [(contents[i], a, b) for i, a, b in repeated_passages(parts, copies, length)]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in
             zip(zip(*spans) if spans else [[]] * 3, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORTED_BYTES and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield found(rows)

    return run


def meeting_stretches(all_stretches: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """Distinct stretches whose anchor occurs again, with their ``copies`` and one place of each.

    ``large`` marks those whose anchor has more than ``group_bytes`` of them.
    """
    counted = all_stretches.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("doc", "size", "start", "passages")).alias("at"))
    group = Window.partitionBy("anchor")
    return counted.withColumns({
        "all": F.sum("copies").over(group),
        "large": F.sum(F.col("at.passages") + F.lit(length - 1)).over(group) > group_bytes,
    }).where("all > 1").select("anchor", "content", "copies", "at.*", "large")


def cut_stretches(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch in ``wanted`` as ``part``."""
    per_text = wanted.groupBy("doc", "size").agg(F.collect_list(
        F.struct("anchor", "content", "copies", "start", "passages")).alias("asked"))

    def cut(all_texts, requests):
        for text, asked in zip(all_texts, requests):
            for r in asked:
                yield (r["anchor"], r["content"], r["copies"],
                       text[r["start"]:r["start"] + r["passages"] + length - 1])

    return map_rows(texts.join(per_text, ["doc", "size"]).select("text", "asked"),
                    "anchor long, content long, copies long, part binary", cut, block=64)


def repeated_spans(texts: DataFrame, found: DataFrame, length: int, group_bytes: int,
                   anchors: int = 1) -> DataFrame:
    """Repeated passages in the stretches ``found`` in ``texts``: ``content``, ``first`` and ``end``.

    Groups of more than ``group_bytes`` are cut out and divided again by more anchors.  Equal
    passages have equal anchors and still meet.  Passages that agree in all their anchors are
    practically equal, so the last groups are small however common a line is.
    """
    meeting = stored(meeting_stretches(found, length, group_bytes), "repeated-anchors")
    most = length - ANCHOR_BYTES + 1
    small = F.lit(True) if anchors == most else ~F.col("large")
    spans = stored(cut_stretches(texts, meeting.where(small), length).repartition(
        "anchor").sortWithinPartitions("anchor", "content").mapInArrow(
        _sort_by_anchor(length), "content long, first int, end int"), "repeated-passages")
    large = meeting.where(~small)
    if large.isEmpty():
        return spans
    anchors = min(most, MORE_ANCHORS * anchors)
    parts = stored(cut_stretches(texts, large, length).select(
        F.col("content").alias("doc"), F.octet_length("part").alias("size"), "copies",
        F.col("part").alias("text")), "crowded-stretches")
    finer = stored(find_stretches(parts, length, partial(
        finer_stretches, length=length, anchors=anchors)), "finer-stretches")
    inner = repeated_spans(parts, finer, length, group_bytes, anchors)
    return spans.union(finer.select("content", "doc", "start").join(inner, "content").select(
        "doc", F.col("start") + F.col("first"), F.col("start") + F.col("end")))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                   text_col: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every byte that a repeated passage of ``length`` bytes covers.

    A passage repeats if it also starts anywhere else in the corpus, the same text included.
    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and ``kept`` (the remaining bytes).  A null text counts as
    empty; texts shorter than ``length`` stay whole; equal rows repeat each other.

    Equal stretches are counted before they meet, and one of them stands for all, so copies cost
    no more than one text.  Up to ``group_bytes`` of distinct stretches with the same anchor are
    sorted together; the result does not depend on it.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text")).select(
        "id", "text", F.xxhash64("id", "text").alias("doc"), F.octet_length("text").alias("size"),
        F.lit(1).cast("long").alias("copies"))
    all_stretches = find_stretches(texts, length, partial(
        stretches, length=length, common=common_anchors(texts)))
    spans = repeated_spans(texts, all_stretches, length, group_bytes)
    covered = all_stretches.select("content", "doc", "size", "start").join(
        spans, "content").groupBy("doc", "size").agg(F.collect_list(
            F.struct((F.col("start") + F.col("first")).alias("first"),
                     (F.col("start") + F.col("end") + length - 1).alias("end"))).alias("spans"))

    def remove(ids, all_texts, all_spans):
        for key, text, own in zip(ids, all_texts, all_spans):
            kept, at, runs = [], 0, 0
            for first, end in sorted((s["first"], s["end"]) for s in own or ()):
                if first > at or not runs:
                    kept.append(text[at:first])
                    runs += 1
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            yield (key, len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(),
                   kept)

    return map_rows(texts.join(covered, ["doc", "size"], "left").select("id", "text", "spans"),
                    f"id {id_type}, n_bytes long, n_removed long, n_spans long, "
                    "kept_sha256 string, kept binary", remove, block=64).withColumnRenamed(
        "id", id_col)
