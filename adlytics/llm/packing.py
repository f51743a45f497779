"""Packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.common import map_rows, stored
from adlytics.llm.configurations import Filling, fill_bins

# Memory that remembered chunks may take in a Python worker, about; beyond that it starts anew.
REMEMBERED_BYTES = 450_000_000
ENTRY_BYTES = 200
ID_BYTES = 4
# Where a text can be cut without changing its ids: at a space between other characters than white
# space of any kind.  The second finds texts where that is not every space.
CUT = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACE = re.compile(r" \s|\s ")


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit numbers, of text between two places where it can be cut.

    A key stands for the space before it and the chunk; a text's first chunk, which has none before
    it, has a space as a mark instead.
    """

    def __init__(self, spec_text: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer, self._bytes = Tokenizer.from_str(spec_text), 0

    def ids(self, text: str) -> bytes:
        """Ids of a text.

        A space starts a unit unless it is part of wider white space, so a text falls into chunks
        that can be encoded on their own, each chunk once.
        """
        chunks = CUT.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        chunks[0] = " " + chunks[0]
        known = list(map(self.get, chunks))
        if None in known:
            self._add({chunk for chunk, ids in zip(chunks, known) if ids is None})
            known = map(self.__getitem__, chunks)
        return b"".join(known)

    def _add(self, chunks: set[str]) -> None:
        encoded = self._tokenizer.encode_batch_fast(
            [chunk[1:] if chunk[:1] == " " else " " + chunk for chunk in chunks],
            add_special_tokens=False)
        for chunk, found in zip(chunks, encoded):
            self[chunk] = ids = array("I", found.ids).tobytes()
            self._bytes += ENTRY_BYTES + 2 * len(chunk) + len(ids)

    def forget_if_full(self) -> None:
        if self._bytes > REMEMBERED_BYTES:
            self.clear()
            self._bytes = 0


@lru_cache(maxsize=2)
def chunk_ids(spec_text: str) -> ChunkIds:
    # Spark runs a task on every core already; threads in each would only compete.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkIds(spec_text)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                 id_col: str, text_col: str) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens; ``end_id`` closes each document.

    Only documents longer than that are cut.  All their pieces are full but the first.
    """
    spec_text = Path(tokenizer_file).read_text(encoding="utf-8")
    end = array("I", [end_id]).tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(ids, texts):
        known = chunk_ids(spec_text)
        for key, text in zip(ids, texts):
            known.forget_if_full()
            tokens = known.ids(text) + end
            total = len(tokens) // ID_BYTES
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                yield (key, piece, start, stop - start,
                       zlib.crc32(tokens[start * ID_BYTES:stop * ID_BYTES]))

    read = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return map_rows(read, f"id {id_type}, piece int, start long, length long, ids_crc32 long",
                    rows)


def _places(fillings: list[Filling]) -> pd.DataFrame:
    """For each length and configuration: which of its items go there, and where.

    Items of a length are numbered; ``first`` is the first number that the configuration
    takes, ``copies`` how many one of its sequences holds, ``offset`` where they begin.
    """
    taken: Counter = Counter()
    found, sequence = [], 0
    for chosen, times in fillings:
        offset = 0
        for length, copies in sorted(Counter(chosen).items()):
            found.append((length, taken[length], sequence, copies, offset))
            taken[length] += copies * times
            offset += copies * length
        sequence += times
    return pd.DataFrame(found, columns=["length", "first", "sequence", "copies", "offset"]
                        ).sort_values(["length", "first"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all documents in as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Pieces of a sequence follow each other without gaps.  A
    null or empty text is a document of the end token alone; repeated rows and null ids are
    documents of their own; an empty table gives an empty result.

    Only the histogram of lengths reaches the driver.  Pieces are then numbered within their
    length, part of the table by part, and look up their place by that number.
    """
    pieces = stored(
        token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col)
        .withColumn("part", F.spark_partition_id()), "token-pieces")
    histogram = np.zeros(capacity, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length - 1] = count
    places = _places(fill_bins(histogram))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        order = (places["length"].to_numpy() << 42) + places["first"].to_numpy()
        row = places.iloc[np.searchsorted(order, (length.to_numpy() << 42) + number.to_numpy(),
                                          side="right") - 1]
        nth = number.to_numpy() - row["first"].to_numpy()
        copies = row["copies"].to_numpy()
        return pd.DataFrame({
            "sequence_id": row["sequence"].to_numpy() + nth // copies,
            "offset": row["offset"].to_numpy() + nth % copies * length.to_numpy()})

    parts = pieces.groupBy("part", "length").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select("part", "length",
                         F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part", "length").orderBy("id", "piece", "ids_crc32")
    numbered = pieces.join(parts, ["part", "length"]).withColumn(
        "number", F.col("before") + F.row_number().over(within) - 1)
    return numbered.withColumn("place", place("length", "number")).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        "place.sequence_id", "place.offset")
