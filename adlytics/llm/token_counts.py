"""Token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.common import map_rows
from adlytics.llm.tokenizer_files import TextSplitter, byte_symbols

# Chunks whose counts a Python worker remembers; beyond that it starts anew.
REMEMBERED_CHUNKS = 300_000


class ChunkCounts(dict):
    """Number of tokens of each text between two spaces, worked out on first use."""

    def __init__(self, spec: dict) -> None:
        super().__init__()
        self._splitter, self._units = TextSplitter(spec), {}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._end = spec["model"].get("end_of_word_suffix") or ""
        self._symbols = byte_symbols()

    def __missing__(self, chunk: str) -> int:
        self[chunk] = count = sum((name is not None) + sum(map(self._tokens, units))
                                  for name, units in self._splitter.segments(chunk))
        return count

    def clear(self) -> None:
        super().clear()
        self._units.clear()

    def _tokens(self, unit: str) -> int:
        if unit not in self._units:
            symbols = [self._symbols[b] for b in unit.encode()]
            symbols[-1] += self._end
            self._units[unit] = len(symbols) - self.merges(symbols)
        return self._units[unit]

    def merges(self, parts: list[str]) -> int:
        """Merges that apply to ``parts``, lowest rank first and leftmost among equals.

        The symbols form a linked list; a heap holds the adjacent pairs that can merge.  A
        popped pair counts only if both its neighbours are still what they were.
        """
        ranks, n, done = self._ranks, len(parts), 0
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or not parts[i] or ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = k = after[j]
            done += 1
            if k < n:
                before[k] = i
                if (new := ranks.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (new, i))
            h = before[i]
            if h >= 0 and (new := ranks.get((parts[h], parts[i]))) is not None:
                heapq.heappush(heap, (new, h))
        return done


@lru_cache(maxsize=2)
def chunk_counts(spec_text: str) -> ChunkCounts:
    return ChunkCounts(json.loads(spec_text))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text", max_tokens: int = 2048) -> DataFrame:
    """Tokens of each text under a byte-pair vocabulary in a ``tokenizers`` JSON file.

    The vocabulary must drop white space before merging, as those with word-end marks do.

    Returns one row per input row: the id, ``n_bytes``, ``n_tokens`` and ``over_limit``
    (more than ``max_tokens``).  A special string inside a text counts as one token.  A null
    or empty text has no tokens; repeated rows and null ids are kept as they come.  Other
    columns are not read.
    """
    spec_text = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(ids, texts):
        counts = chunk_counts(spec_text)
        if len(counts) > REMEMBERED_CHUNKS:
            counts.clear()
        for key, text in zip(ids, texts):
            # No unit of a vocabulary that drops white space reaches across a space.
            n = sum(map(counts.__getitem__, text.split(" ")))
            yield key, len(text.encode()), n, n > max_tokens

    read = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return map_rows(read, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean",
                    rows).withColumnRenamed("id", id_col)
