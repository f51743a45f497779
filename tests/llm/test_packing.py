"""Token ids of texts with unusual white space against the tokenizer library."""

import os
import random
import zlib
from array import array
from pathlib import Path

import numpy as np
import pytest

from adlytics.llm.configurations import fill_bins, solve_program
from adlytics.llm.packing import pack_documents

TOKENIZER = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def test_ids_equal_the_library_whatever_the_white_space(spark):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    # Made-up texts; the second holds white space as it is found in web pages.
    signs = [" ", " ", " ", "\xa0", "\u2009", "\u3000", "\n", "\t", "x", "word", "é", "7", "'s", ".",
             "<|endoftext|>"]
    texts = ["plain words only", "x \xa0 \xa0", " a  b ", "a \n b\n c", "a  <|endoftext|>  b"]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 20))) for _ in range(500)]
    library = Tokenizer.from_file(TOKENIZER)
    want = {i: array("I", [*library.encode(text, add_special_tokens=False).ids, 0])
            for i, text in enumerate(texts)}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.length, r.ids_crc32) for r in pack_documents(df, TOKENIZER).collect()}
    assert got == {i: (len(ids), zlib.crc32(ids.tobytes())) for i, ids in want.items()}


@pytest.mark.parametrize("copies", [1, 100])
def test_the_program_places_nearly_all_pieces(copies):
    rng = np.random.default_rng(copies)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 8000).astype(int) + 1, 1024)
    counts = np.bincount(lengths, minlength=1025)[1:] * copies
    bins, left = solve_program(counts, rounds=400)
    assert left[:-1].sum() < 0.03 * counts.sum()
    needed = -(-int(counts @ np.arange(1, 1025)) // 1024)
    assert needed <= sum(times for _, times in fill_bins(counts)) <= 1.001 * needed + 1


def test_long_sequences_have_no_gaps_or_overlaps(spark):
    rng = random.Random(8)
    rows = [(i, "word " * rng.randint(1, 9000)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    sequences = {}
    for r in pack_documents(df, TOKENIZER, capacity=8192).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 8192
