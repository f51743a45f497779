"""Toxicity scores by weak supervision.

Lexicons and patterns vote on every document.  A label model works out from all votes how far
each voter can be trusted and how much voters repeat each other, and gives each document a
probability of being toxic.  A linear classifier learns from these.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm.common import map_rows, stored

# Labelled documents from which the lexicon is taken, and documents from which the classifier
# learns, at most.
LABELLED_SAMPLE = 20_000
TRAINING_SAMPLE = 20_000
LEXICON_SIZE = 240
LEXICON_VOTERS = 10
# Besides whole words, their first letters count, which finds the forms of a stem.
STEM_LENGTHS = (5, 6, 7)
# Tone that can go with abuse: shouting, piled-up marks, attacks on the reader.
PATTERNS = [r"\b[A-Z]{4,} [A-Z]{4,}\b", r"[!?]{3,}", r"(?i)\byou(?:'re| are) (?:an?|such)\b"]
# Chunks whose lexicon entries a Python worker remembers; beyond that it starts anew.
REMEMBERED_CHUNKS = 300_000


def entries(chunk: str) -> set[str]:
    """The words of ``chunk`` in small letters, and their stems marked with ``*``."""
    words = re.findall(r"\w+", chunk.lower())
    return {*words, *(f"{w[:n]}*" for w in words for n in STEM_LENGTHS if len(w) > n)}


class Lexicon(dict):
    """Positions of the lexicon entries in each chunk of text, worked out on first use."""

    def __init__(self, words: tuple[str, ...]) -> None:
        super().__init__()
        self._positions = {word: i for i, word in enumerate(words)}

    def __missing__(self, chunk: str) -> list[int]:
        self[chunk] = found = [self._positions[e] for e in entries(chunk) if e in self._positions]
        return found


@lru_cache(maxsize=2)
def lexicon(words: tuple[str, ...]) -> Lexicon:
    return Lexicon(words)


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> tuple[str, ...]:
    """Entries that stand out in toxic documents, strongest first.

    ``docs`` has columns id and text; ``labels`` id and toxic, one row per id.
    """
    share = LABELLED_SAMPLE / max(1, labels.count())
    sample = labels.sample(min(1.0, share), seed=11).limit(LABELLED_SAMPLE)
    marked = stored(docs.join(F.broadcast(sample), "id").select("toxic", "text"), "labelled-texts")

    def rows(toxic, texts):
        for label, text in zip(toxic, texts):
            for entry in entries(text):
                yield entry, label, 1 - label

    totals = marked.agg(F.sum("toxic"), F.count("*")).first()
    ratio = (totals[0] or 0) / max(1, totals[1] - (totals[0] or 0))
    expected = F.col("clean") * ratio
    counted = map_rows(marked, "entry string, toxic long, clean long", rows, block=64).groupBy(
        "entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # An entry that is common in clean texts as well would make its voter useless.
    best = counted.where("toxic >= 5 and toxic >= 4 * clean").withColumn(
        "strength", (F.col("toxic") - expected) / F.sqrt(F.col("toxic") + expected + 1)).where(
        "strength > 2").orderBy(F.desc("strength"), "entry").limit(LEXICON_SIZE)
    return tuple(row["entry"] for row in best.collect())


def fit_label_model(votes: np.ndarray, counts: np.ndarray, labelled: np.ndarray,
                    rounds: int = 30) -> np.ndarray:
    """Probability of being toxic for each combination of votes.

    ``votes`` has a row per combination and a column per voter, ``counts`` how many documents
    cast it, ``labelled`` how many of those are labelled clean and toxic.  Expectation
    maximisation estimates each voter's rates in both classes, starting from the labels; known
    labels stay fixed.  A voter's say is divided by how much it repeats others in its class.
    """
    free = counts - labelled.sum(axis=1)
    weight = labelled + 0.0
    trust = np.ones(votes.shape[1])
    for _ in range(rounds):
        prior = (weight.sum(axis=0) + 1) / (weight.sum() + 2)
        rates = (weight.T @ votes + 0.5) / (weight.sum(axis=0)[:, None] + 1)
        spread = np.zeros((votes.shape[1],) * 2)
        for label in (0, 1):
            centred = votes - rates[label]
            spread += (centred * weight[:, [label]]).T @ centred
        scale = np.sqrt(np.diag(spread)) + 1e-9
        trust = 1 / np.maximum(1, np.abs(spread / scale / scale[:, None]).sum(axis=0))
        says = (votes * trust) @ np.log(rates).T + ((1 - votes) * trust) @ np.log(1 - rates).T
        odds = says[:, 1] - says[:, 0] + np.log(prior[1] / prior[0])
        toxic = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        weight = labelled + free[:, None] * np.stack([1 - toxic, toxic], axis=1)
    return toxic


def fit_linear(features: np.ndarray, targets: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression on probabilities; the last is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    step = 4 / max(1e-9, np.linalg.norm(x, 2) ** 2 / max(1, len(x)) + 1e-3)
    ahead, momentum = weights, 1.0
    for _ in range(rounds if len(x) else 0):
        error = 1 / (1 + np.exp(-(x @ ahead))) - targets
        new = ahead - step * (x.T @ error / len(x) + 1e-4 * np.append(ahead[:-1], 0))
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", may_learn: Column | None = None) -> DataFrame:
    """Probability that each document is toxic.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1; other values and null ids are
    ignored; of repeated ids the highest label counts).  Only labels for which ``may_learn``
    holds are used.  Returns one row per input row: the id, ``text_hash`` and ``score``.  A null or
    empty text gets the score of a text without any sign of abuse.  Without labels there is no
    lexicon, and scores are low throughout.

    The score depends on the text alone.  Votes of all documents are counted by combination,
    so the driver sees a table whose size the number of voters bounds.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.where(may_learn) if may_learn is not None else known
    known = known.groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    read = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = learn_lexicon(read, known)
    size, voters = len(words), LEXICON_VOTERS + len(PATTERNS)
    patterns = [re.compile(p) for p in PATTERNS]
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(ids, texts, hashes):
        found = lexicon(words)
        if len(found) > REMEMBERED_CHUNKS:
            found.clear()
        for key, text, text_hash in zip(ids, texts, hashes):
            hits = [i for e in map(found.__getitem__, text.split(" ")) if e for i in e]
            tone = [i for i, pattern in enumerate(patterns) if pattern.search(text)]
            votes = {i % LEXICON_VOTERS for i in hits} | {LEXICON_VOTERS + i for i in tone}
            yield (key, text_hash, sum(1 << i for i in votes),
                   hits + [size + i for i in tone])

    signs = stored(map_rows(read.withColumn("text_hash", F.xxhash64("text")),
                            f"id {id_type}, text_hash long, votes int, signs array<int>", rows),
                   "toxicity-signs")
    cast = signs.join(known, "id", "left").groupBy("votes").agg(
        F.count("*"), F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).collect()
    table = np.array(cast, dtype=np.int64).reshape(-1, 4)
    bits = (table[:, [0]] >> np.arange(voters) & 1).astype(float)
    toxic = dict(zip(table[:, 0].tolist(),
                     fit_label_model(bits, table[:, 1].astype(float), table[:, 2:].astype(float))))

    share = min(1.0, TRAINING_SAMPLE / max(1, int(table[:, 1].sum())))
    sample = signs.select("votes", "signs").sample(share, seed=13).limit(TRAINING_SAMPLE).collect()
    features = np.zeros((len(sample), size + len(PATTERNS)))
    for i, row in enumerate(sample):
        np.add.at(features[i], row["signs"], 1)
    weights = fit_linear(np.log1p(features), np.array([toxic[row["votes"]] for row in sample]))

    def scores(ids, hashes, all_signs):
        for key, text_hash, own in zip(ids, hashes, all_signs):
            kinds, times = np.unique(np.array(own, dtype=np.int64), return_counts=True)
            odds = weights[-1] + float(weights[kinds] @ np.log1p(times))
            yield key, text_hash, 1 / (1 + float(np.exp(-np.clip(odds, -50, 50))))

    return map_rows(signs.select("id", "text_hash", "signs"),
                    f"id {id_type}, text_hash long, score double", scores).withColumnRenamed(
        "id", id_col)
