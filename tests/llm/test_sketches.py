"""Containment from fingerprints against whole shingle sets, for texts of any length."""

import random

import numpy as np
import pytest

from adlytics.llm.shingles import shingle_hashes
from adlytics.llm.sketches import containment, replace_tail, sketch


@pytest.mark.parametrize(("words", "error"), [(12, 0), (24, 0), (90, 0), (300, 0.2), (3000, 0.1)])
def test_containment_of_edited_texts(words, error):
    rng = random.Random(words)
    for _ in range(40):
        text, following = (" ".join(str(rng.randrange(10**6)) for _ in range(words)) for _ in "ab")
        edited = replace_tail(text, following)
        a, b = (np.unique(shingle_hashes(t.encode(), 5)) for t in (text, edited))
        true = len(np.intersect1d(a, b)) / min(len(a), len(b))
        assert abs(containment(sketch(text.encode()), sketch(edited.encode())) - true) <= error
