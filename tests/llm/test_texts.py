"""Corpus operators against brute force on small rows.  All texts and secrets are made up."""

import hashlib
import os
import random
import re
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlytics.llm.configurations import fill_bins
from adlytics.llm.lattice import Lattice, score_texts
from adlytics.llm.mixing import mix_sources
from adlytics.llm.packing import pack_documents
from adlytics.llm.repeats import (BUCKET_BITS, find_stretches, finer_stretches,
                                  meeting_stretches, remove_repeats, stretches)
from adlytics.llm.secret_scan import KINDS, find_secrets, remove_secrets
from adlytics.llm.simhash import group_near_duplicates
from adlytics.llm.sketches import fingerprint_edits
from adlytics.llm.token_counts import count_tokens
from adlytics.llm.toxicity import score_toxicity

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
FILES = {name: str(TOKENIZERS / name)
         for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")}
SCHEMA = "doc_id long, text string, source string, size string, part string, id string"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))


def _rows():
    """Copies, near copies, shared passages, odd characters, nulls and repeated rows."""
    rng = random.Random(5)
    base, passage = _words(rng, 300), _words(rng, 80)
    texts = [None, "", " \n\t ", "one", "two words", base, base, base + " end", "a" * 900,
             "X" + passage + "Y", passage + _words(rng, 20), _words(rng, 5) + passage[3:],
             "double  space \n <|endoftext|> it's ΟΔΟΣ", _words(rng, 6000)]
    rows = [(i, text, f"s{i % 3}") for i, text in enumerate(texts)]
    rows += [(5, base, "s2"), (None, "no id here", None), (None, base, None)]
    return [(*row, "clash", "clash", "clash") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


def _library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILES[name])


def test_token_counts_equal_the_library(docs):
    library = _library("word_bpe_49k.json")
    want = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t, *_ in _rows())
    got = count_tokens(docs, FILES["word_bpe_49k.json"]).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == want


def test_packing_keeps_every_token_without_gaps(docs):
    library = _library("byte_bpe_50k.json")
    rows = pack_documents(docs, FILES["byte_bpe_50k.json"], capacity=256).collect()
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1
                for _, t, *_ in _rows())
    assert sum(r.length for r in rows) == total
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(sequences) <= total / 256 + 2


def test_bins_hold_every_item():
    counts = np.random.default_rng(3).integers(0, 40, 64)
    fillings = fill_bins(counts, rounds=100)
    held = Counter()
    for chosen, times in fillings:
        assert sum(chosen) <= 64
        for length in chosen:
            held[length] += times
    assert held == {i + 1: n for i, n in enumerate(counts.tolist()) if n}


def _without_repeats(rows, length=200):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = Counter()
    for i, text in texts:
        covered = set()
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                covered.update(range(k, k + length))
        kept = bytes(b for k, b in enumerate(text) if k not in covered)
        runs = sum(k - 1 not in covered for k in covered)
        want[i, len(covered), runs, hashlib.sha256(kept).hexdigest()] += 1
    return want


def test_repeated_passages_equal_brute_force(docs):
    got = remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_removed, r.n_spans, r.kept_sha256) for r in got
                   ) == _without_repeats(_rows())


def test_a_common_line_is_not_sorted_in_one_task(spark):
    rng = random.Random(8)
    line = _words(rng, 30)[:150]
    texts = [_words(rng, 40) + line + _words(rng, 40) for _ in range(60)]
    texts += [texts[3][100:] + "x", "y" + texts[4][:-90], texts[5], "a" * 700]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    read = df.select(F.col("text").cast("binary").alias("text"), F.col("doc_id").alias("doc"),
                     F.octet_length("text").alias("size"), F.lit(1).cast("long").alias("copies"))
    # No anchor counts as common, as in a corpus so large that the line is a small share of it.
    found = find_stretches(read, 200, partial(
        stretches, length=200, common=np.zeros(1 << BUCKET_BITS, dtype=bool)))
    meeting = meeting_stretches(found, 200, 4000).collect()
    sizes = Counter()
    for r in meeting:
        sizes[r.anchor, r.large] += r.passages + 199
    assert max(n for (_, large), n in sizes.items() if not large) <= 4000
    assert any(large for _, large in sizes)
    # The same texts, divided by more anchors, fall into groups no larger than the limit.
    finer = find_stretches(read, 200, partial(finer_stretches, length=200, anchors=64))
    assert not any(r.large for r in meeting_stretches(finer, 200, 4000).collect())
    for most in (0, 2000):
        got = remove_repeats(df, group_bytes=most).collect()
        assert Counter((r.doc_id, r.n_removed, r.n_spans, r.kept_sha256) for r in got
                       ) == _without_repeats(rows)


def test_near_duplicates_equal_all_pairs(docs):
    rows = group_near_duplicates(docs).collect()
    assert len(rows) == len(_rows())
    prints = [int(r.fingerprint, 16) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group = [group[b] if g == group[a] else g for g in group]
    for g in set(group):
        members = [r for r, own in zip(rows, group) if own == g]
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert {r.component_id for r in members} == {min(ids, default=None)}


def test_fingerprints_follow_edits(docs):
    rows = fingerprint_edits(docs).collect()
    assert len(rows) == len(_rows())
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert by_id[5].fingerprint == by_id[6].fingerprint
    assert by_id[6].near_next > 0.9 and by_id[1].near_edited == 1.0
    long, first = _rows()[13][1], "no id here"  # after the last comes the first, without an id
    texts = {hashlib.sha256((long[:len(long) - len(long) // 4] + t[:len(long) // 4]).encode()
                            ).hexdigest() for t in (first, _rows()[5][1])}
    assert by_id[13].edited_sha256 in texts


def test_secrets_by_pattern_and_by_randomness(spark):
    rng = random.Random(1)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = {i: "".join(rng.choices(symbols, k=44)) for i in range(100, 200)}
    prose = [(i, "internationalisationsbestrebungen " * 3) for i in range(20, 60)]
    texts = [(0, 'é password = "hunter2hunter2" x'), (1, "secret=token:abcdefghij"), (2, "AKIA" + "B7" * 8),
             (3, "0f" * 16 + " g"), (5, None), (6, "")]
    texts += [(i, f"see {key} there") for i, key in keys.items()]
    df = spark.createDataFrame(texts + prose, "doc_id long, text string")
    found = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.secrets]
             for r in find_secrets(df).collect()}
    assert found[0] == [("assign", 2, 28)] and found[1] == [] and found[2] == [("access", 0, 20)]
    assert found[3] == [("hex", 0, 32)]
    # A few random keys look ordered by chance and are dismissed.
    assert sum(found[i] == [("random", 4, 48)] for i in keys) >= 85
    assert not any(found[i] for i in [5, 6, *range(20, 60)])
    cleaned = {r.doc_id: r.text for r in remove_secrets(df).collect()}
    assert Counter(cleaned[i] for i in keys)["see [secret] there"] >= 85
    assert cleaned[5] is None and cleaned[20] == prose[0][1]


def test_mix_comes_near_its_targets(spark, docs):
    assert mix_sources(docs).count() == len(_rows())
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"),
                                  F.when(F.col("id") < 2000, "x").when(F.col("id") < 2100, "y")
                                  .alias("source"))
    rows = mix_sources(df).groupBy("source_size").agg(
        F.max("target"), F.sum(F.col("size") * F.col("copies"))).collect()
    # x weighs 5, y 2 but has only 400 words, the null source 1.
    targets = {size: target for size, target, _ in rows}
    assert targets[400] == 1200 and targets[8000] == pytest.approx(5 * targets[3600])
    assert all(abs(taken - target) <= 8 for _, target, taken in rows)


def test_lattice_sums_over_all_segmentations():
    import math

    pieces = {"a": 0.3, "b": 0.2, "ab": 0.1, "ba": 0.05, "aba": 0.04}
    model = Lattice({piece: math.log(p) for piece, p in pieces.items()})

    def total(word):
        return 1.0 if not word else sum(
            p * total(word[len(piece):]) for piece, p in pieces.items() if word.startswith(piece))

    assert math.exp(model.log_probability("abababba")) == pytest.approx(total("abababba"))
    assert sum(t * len(p) for p, t in model.expected_pieces("abababba")) == pytest.approx(8)


def test_text_scores(docs):
    rows = score_texts(docs, FILES["piece_bpe_32k.model"], F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(_rows())
    learned = Counter()
    for i, text, *_ in _rows():
        if i is not None and i % 4:
            learned.update([*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None])
    assert {r.train_tokens for r in rows} == {sum(learned.values())}
    for r in rows:
        assert r.score < 0 and r.n_known <= r.n_tokens


def test_no_word_is_known_without_learned_texts(docs):
    rows = score_texts(docs, FILES["piece_bpe_32k.model"], F.lit(False)).collect()
    assert len(rows) == len(_rows())
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)}
    assert all(r.score < 0 for r in rows)


def test_toxicity_separates_held_out_texts(spark, docs):
    rng = random.Random(2)
    insults = ["zorkhead", "blarfer", "grumbo"]  # invented words stand for abuse
    texts = []
    for i in range(400):
        words = _words(rng, 40).split()
        if i % 4 == 0:
            words[3:3] = rng.sample(insults, 2)
        texts.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scores = score_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"),
                            may_learn=F.col("doc_id") < 200).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scores)
    unlabelled = score_toxicity(docs, df.select("doc_id", "toxic").limit(0)).collect()
    assert len(unlabelled) == len(_rows())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert count_tokens(none, FILES["word_bpe_49k.json"]).count() == 0
    assert pack_documents(none, FILES["byte_bpe_50k.json"]).count() == 0
    assert score_texts(none, FILES["piece_bpe_32k.model"], F.lit(True)).count() == 0
    for operator in (remove_repeats, group_near_duplicates, fingerprint_edits, mix_sources,
                     find_secrets):
        assert operator(none).count() == 0, operator
