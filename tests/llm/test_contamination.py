"""Benchmark passages in documents against a direct search."""

import random
import re
from collections import Counter

import pytest

from adlytics.llm import contamination
from adlytics.llm.contamination import find_contamination

SCHEMA = "doc_id long, text string, items string, runs string, item_id string"


def _words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def _brute_force(rows, items, window):
    passages = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            passages.setdefault(tuple(words[i:i + window]), set()).add(item)
    found = []
    for key, text, *_ in rows:
        words, hit, named = _words(text), set(), set()
        for passage, own in passages.items():
            for i in range(len(words) - len(passage) + 1):
                if tuple(words[i:i + len(passage)]) == passage:
                    hit.update(range(i, i + len(passage)))
                    named |= own
        found.append((key, len(words), len(hit), tuple(sorted(str(i) for i in named if i is not None))))
    return Counter(found)


def _prose(rng, n):
    return [rng.choice(["a", "bb", "Él", "d4", "ee", "the"]) for _ in range(n)]


@pytest.mark.parametrize("window, bits", [(10, 2**26), (10, 2**15), (6, 2**26), (3, 2**26)])
def test_passages_equal_a_direct_search(spark, monkeypatch, window, bits):
    # With few bits many hashes are marked by chance, and the comparison of words must decide.
    monkeypatch.setattr(contamination, "FILTER_BITS", bits)
    rng = random.Random(window)
    item_words = {i: _prose(rng, rng.randint(8, 40)) for i in range(12)}
    item_words[12] = item_words[3][5:25] + _prose(rng, 4)  # shares passages with another
    item_words[13] = ["the", "Él"]
    item_words[14] = _prose(rng, 7)
    items = [(i, " ".join(words)) for i, words in item_words.items()]
    items += [(3, "item three, again"), (20, None), (21, " . "), (None, " ".join(_prose(rng, 15)))]
    texts = [None, "", "-", "The... ÉL", "the", items[2][1] + "\n" + items[2][1], items[3][1].upper()]
    for _ in range(60):
        words = _prose(rng, rng.randint(0, 60))
        for _ in range(rng.randint(0, 2)):
            part = rng.choice(list(item_words.values()))
            begin, at = rng.randrange(len(part)), rng.randint(0, len(words))
            words[at:at] = part[begin:begin + rng.choice([9, 10, 11, 30])]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    texts += ["word " * 20_000 + items[5][1], texts[-1], texts[-1]]
    rows = [(i, text, "clash", "clash", "clash") for i, text in enumerate(texts)]
    rows += [rows[5], rows[5], (None, items[4][1], "", "", "")]
    found = find_contamination(spark.createDataFrame(rows, SCHEMA).repartition(4),
                               spark.createDataFrame(items, "item_id long, text string"), window)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]))
                   for r in found.collect()) == _brute_force(rows, items, window)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", "", "", "x")], SCHEMA)
    assert find_contamination(none, some).count() == 0
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_contamination(some, none).collect()] == [
        (2, 0, [])]
