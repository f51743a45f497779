"""Near-duplicate documents by similarity-preserving 64-bit fingerprints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.common import map_rows, stored, text_bytes
from adlytics.llm.components import connected_components
from adlytics.llm.hamming import fingerprint_links
from adlytics.llm.shingles import shingle_hashes

# Hashes whose bits are counted at once.
COUNTED_HASHES = 65_536


def simhash(text: bytes, width: int = 3) -> int:
    """64-bit fingerprint: a bit is set if more than half of the shingle hashes set it.

    Repeated shingles count each time.  A text without words has the fingerprint zero.
    """
    hashes = shingle_hashes(text, width).astype(">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), COUNTED_HASHES):
        part = hashes[start:start + COUNTED_HASHES]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group.  A null or empty text has the fingerprint
    zero and is linked like any other.  Rows with a null id belong to their group but never
    name it, unless all its ids are null.

    Equal fingerprints are merged before the search, so the size of a group of copies does not
    matter to it.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(ids, texts):
        for key, text in zip(ids, texts):
            yield key, simhash(text, width)

    prints = stored(map_rows(docs.select(F.col(id_col).alias("id"), text_bytes(text_col)),
                             f"id {id_type}, print long", rows), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("lowest")), "fingerprint-ids")
    parts = connected_components(fingerprint_links(distinct.select("print"), max_bits))
    named = distinct.join(parts.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    groups = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = named.join(groups, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
