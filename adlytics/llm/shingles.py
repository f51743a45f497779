"""Hashes of word shingles."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from xxhash import xxh64_intdigest


def shingle_hashes(text: bytes, width: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``width`` words, joined by single spaces, in text order.

    Words are what ASCII white space separates; A-Z count as a-z.  A text with fewer words
    has one shingle, all of them; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    return np.array([xxh64_intdigest(line[a:b], seed)
                     for a, b in zip(starts, ends[width - 1:] or ends[-1:])], dtype=np.uint64)
