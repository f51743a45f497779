"""Importance resampling against a plain calculation with the CRC of every word run."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from adlytics.llm.resampling import draw_like_target, ngram_crcs

SCHEMA = "doc_id long, text string, weight string, rank string, place string"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text, longest):
    words = WORD.findall((text or "").encode().lower())
    return len(words), [b" ".join(words[i:i + size]) for size in range(1, longest + 1)
                        for i in range(len(words) - size + 1)]


def test_crcs_of_all_runs_follow_from_the_running_ones():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 50):
        words = [bytes(rng.choices(range(97, 123), k=rng.choice([1, 2, 9, 300]))) for _ in range(n)]
        want = [crc32(b" ".join(words[i:i + size])) for size in (1, 2, 3) for i in range(n - size + 1)]
        assert ngram_crcs(words, 3).tolist() == want


def _brute_force(rows, target, longest, buckets, percent):
    def counts(texts):
        return Counter(crc32(run) % buckets for text in texts for run in _runs(text, longest)[1])

    have, want = counts(text for _, text, *_ in rows), counts(target)
    s_all, t_all = sum(have.values()), sum(want.values())
    gain = {b: math.floor(1000 * math.log((want[b] + 1) * (s_all + buckets)
                                          / ((have[b] + 1) * (t_all + buckets)))) for b in have}
    found = []
    for key, text, *_ in rows:
        n_words, runs = _runs(text, longest)
        weight = sum(gain[crc32(run) % buckets] for run in runs)
        digits = hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8]
        noise = math.floor(-1000 * math.log(-math.log((int(digits, 16) + 0.5) / 2**32)))
        found.append((key, len(runs), weight, weight + noise, n_words))
    able = sorted((r for r in found if r[4] >= 20),
                  key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[2], r[1]))
    ranks = [*range(1, len(able) * percent // 100 + 1)]
    ranked = [(*r[:4], rank) for r, rank in zip(able, ranks)]
    return Counter(ranked + [(*r[:4], None) for r in able[len(ranks):]]
                   + [(*r[:4], None) for r in found if r[4] < 20])


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_calculation(spark, longest):
    rng = random.Random(longest)
    letters = "abcdeÉ7"
    texts = [", ".join("".join(rng.choices(letters, k=rng.randint(1, 3)))
                       for _ in range(rng.randint(15, 60))) for _ in range(120)]
    texts += [None, "", " \n-", "ONE word", "x" * 5000 + " y", texts[0], "Straße ΟΔΟΣ\x00a_b " * 3000]
    rows = [(i, text, "clash", "clash", "clash") for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], "", "", "")]
    target = [" ".join("".join(rng.choices("abc", k=2)) for _ in range(30)) for _ in range(9)] + [None, ""]
    found = draw_like_target(spark.createDataFrame(rows, SCHEMA).repartition(5),
                             spark.createDataFrame([(t,) for t in target], "text string"),
                             percent=30, longest=longest, buckets=500).collect()
    assert Counter(map(tuple, found)) == _brute_force(rows, target, longest, 500, 30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert draw_like_target(none, none).count() == 0
    some = spark.createDataFrame([(1, "a " * 30, "", "", "")], SCHEMA)
    assert [r.rank for r in draw_like_target(some, none, percent=100).collect()] == [1]
