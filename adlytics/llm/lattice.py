"""Probability of texts under a subword model that sums over every way to segment them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adlytics.llm.common import arrow_schema, map_rows, stored, text_bytes

# Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"
# Words with at least this share of all tokens travel to the executors as a table, which so has
# at most its inverse in rows; all other words are joined.
FREQUENT_SHARE = 4e-6
# Distinct words that a task counts before it passes them on, and documents it scores at once.
COUNTED_WORDS = 300_000
SCORED_DOCUMENTS = 256


def vocabulary_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of the pieces of a SentencePiece vocabulary, from its own scores.

    Merge vocabularies score pieces by rank; probabilities then follow from Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = sorted(usable, key=lambda i: (model.is_byte(i), -model.get_score(i), i))
    total = math.log(sum(1 / (rank + 3) for rank in range(len(ranked))))
    return {model.id_to_piece(i): -math.log(rank + 3) - total for rank, i in enumerate(ranked)}


class Lattice:
    """All segmentations of a word into pieces, weighted by the pieces' probabilities."""

    def __init__(self, pieces: dict[str, float]) -> None:
        # Beginnings of pieces are kept too, without a probability: a search that leaves them
        # can stop.
        self._pieces: dict[str, float | None] = {
            piece[:n]: None for piece in pieces for n in range(1, len(piece))}
        self._pieces.update(pieces)

    def arcs(self, word: str) -> list[list[tuple[int, str, float]]]:
        """For each end in ``word``: start, piece and log probability of what can end there.

        A character that no piece covers is spelled by its bytes.
        """
        get, size = self._pieces.get, len(word)
        found: list[list[tuple[int, str, float]]] = [[] for _ in word]
        for start in range(size):
            for end in range(start + 1, size + 1):
                piece = word[start:end]
                log = get(piece, 1.0)
                if log is not None:
                    if log > 0:
                        break
                    found[end - 1].append((start, piece, log))
            if not found[start] or found[start][-1][0] != start:
                spelled = sum(get(f"<0x{b:02X}>") or -20.0 for b in word[start].encode())
                found[start].append((start, "", spelled))
        return found

    @staticmethod
    def forward(arcs: list[list[tuple[int, str, float]]]) -> list[float]:
        """Log probability, summed over all segmentations, of the word up to each place."""
        reached = [0.0]
        for here in arcs:
            if len(here) == 1:
                reached.append(reached[here[0][0]] + here[0][2])
                continue
            logs = [reached[start] + log for start, _, log in here]
            top = max(logs)
            reached.append(top + math.log(sum([math.exp(x - top) for x in logs])))
        return reached

    def log_probability(self, word: str) -> float:
        return self.forward(self.arcs(word))[-1]

    def expected_pieces(self, word: str) -> Iterator[tuple[str, float]]:
        """How often each piece is expected in ``word``, over all its segmentations."""
        arcs = self.arcs(word)
        reached = self.forward(arcs)
        # How likely a segmentation has a boundary at each place; arcs share that of their end.
        boundary = [0.0] * len(arcs) + [1.0]
        for end in range(len(arcs), 0, -1):
            here, ends = arcs[end - 1], boundary[end]
            for start, piece, log in here:
                times = ends if len(here) == 1 else ends * math.exp(
                    reached[start] + log - reached[end])
                boundary[start] += times
                if piece:
                    yield piece, times


@lru_cache(maxsize=2)
def lattice(pieces: tuple[tuple[str, float], ...]) -> Lattice:
    return Lattice(dict(pieces))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word in the texts to learn from (0 for words of others only).

    ``docs`` has columns ``text`` (bytes) and ``learn``.
    """
    schema = arrow_schema("word binary, count long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def batch_of_counts() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                schema=schema)
            counts.clear()
            return found

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1)):
                words = text.as_py().lower().split()
                counts.update(words if learn.as_py() else dict.fromkeys(words, 0))
                if len(counts) > COUNTED_WORDS:
                    yield batch_of_counts()
        yield batch_of_counts()

    return docs.select("text", "learn").mapInArrow(run, "word binary, count long").groupBy(
        "word").agg(F.sum("count").alias("count"))


def learn_pieces(words: DataFrame, initial: dict[str, float]) -> dict[str, float]:
    """Piece probabilities from how often each is expected in the counted words.

    One step of expectation maximisation from the vocabulary's own scores, which also serve
    as one expected occurrence per piece, so none gets the probability zero.  Each distinct
    word counts once, since the pieces are there to spell new words, not frequent ones.
    """
    start = tuple(initial.items())

    def rows(texts):
        model, totals = lattice(start), defaultdict(float)
        for word in texts:
            for piece, times in model.expected_pieces(WORD_START + word.decode()):
                totals[piece] += times
        yield from totals.items()

    found = dict(map_rows(words.where("count > 0").select("word"),
                          "piece string, times double", rows, block=10_000)
                 .groupBy("piece").agg(F.sum("times")).collect())
    size = len(initial)
    total = math.log(sum(found.values()) + size)
    return {piece: math.log(found.get(piece, 0.0) + size * math.exp(log)) - total
            for piece, log in initial.items()}


def score_texts(docs: DataFrame, vocabulary_file: str, learn_from: Column,
                id_col: str = "doc_id", text_col: str = "text",
                smoothing: float = 0.1) -> DataFrame:
    """Log probability (base 10) of each text under a subword model and a plain word model.

    Returns one row per input row: the id, ``learned`` (whether the text was learned from),
    ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``, ``base_score`` and
    ``score``.  A null or empty text consists of its end; repeated rows and null ids are kept.
    Rows where ``learn_from`` is null are not learned from.

    White space bounds the pieces, so the sum over all segmentations of a text is the product
    of those of its words.  Each word's lattice holds its pieces and, if it was learned, the
    whole word; the share of new words among learned tokens divides the probability between
    both.  Each distinct word is scored once.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    read = docs.select(text_bytes(text_col).alias("text"), F.col(id_col).alias("id"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    words = stored(count_words(read), "word-counts")
    learned = read.where("learn").count()
    in_words, distinct, once = words.agg(F.sum("count"), F.count_if(F.col("count") > 0),
                                         F.count_if(F.col("count") == 1)).first()
    total = (in_words or 0) + learned
    new = (once + 1) / (total + 2)
    below = math.log10(total + smoothing * (distinct + (learned > 0) + 1))
    end_base = math.log10(learned + smoothing) - below
    end_score = math.log10((1 - new) * (learned + 0.5) / (total + 1))
    pieces = tuple(learn_pieces(words, vocabulary_scores(vocabulary_file)).items())

    def score_words(texts, counts):
        model = lattice(pieces)
        for word, count in zip(texts, counts):
            spelled = model.log_probability(WORD_START + word.decode()) + math.log(new)
            whole = math.log((1 - new) * count / total) if count else -math.inf
            top = max(spelled, whole)
            score = top + math.log(math.exp(spelled - top) + math.exp(whole - top))
            often = count > 0 and count >= FREQUENT_SHARE * total
            yield (_key(word), word if often else None, count > 0,
                   math.log10(count + smoothing) - below, score / math.log(10))

    scored = stored(map_rows(words, "key long, word binary, known boolean, base double, "
                                    "score double", score_words, block=10_000), "word-scores")
    frequent = {word: (base, score) for word, base, score in scored.where(
        "word is not null").select("word", "base", "score").collect()}
    table = docs.sparkSession.sparkContext.broadcast(frequent)
    partial = (f"id {id_type}, learn boolean, n_tokens long, n_known long, base double, "
               "score double, rare array<struct<key:long,times:int>>")
    schema = arrow_schema(partial)

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        for batch in batches:
            for start in range(0, batch.num_rows, SCORED_DOCUMENTS):
                part, sums, keys, times, ends = batch.slice(start, SCORED_DOCUMENTS), [], [], [], [0]
                for text in part.column(0):
                    found = text.as_py().lower().split()
                    counts = Counter(found)
                    common = [(*known[w], n) for w, n in counts.items() if w in known]
                    rare = [(w, n) for w, n in counts.items() if w not in known]
                    keys += [_key(w) for w, _ in rare]
                    times += [n for _, n in rare]
                    ends.append(len(keys))
                    sums.append((len(found) + 1, sum(n for *_, n in common) + (learned > 0),
                                 sum(b * n for b, _, n in common) + end_base,
                                 sum(s * n for _, s, n in common) + end_score))
                pairs = pa.StructArray.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(times, pa.int32())],
                    fields=list(schema.field("rare").type.value_type))
                rare_words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs).cast(
                    schema.field("rare").type)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), part.column(2), *(pa.array(c) for c in zip(*sums)),
                     rare_words], schema=schema)

    texts = read.mapInArrow(sum_frequent, partial).withColumn("row", F.monotonically_increasing_id())
    texts = stored(texts, "text-scores")
    rare = texts.select("row", F.inline("rare")).join(
        scored.where("word is null").select("key", "known", "base", "score"), "key")
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("known"), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.col("base")).alias("more_base"),
        F.sum(F.col("times") * F.col("score")).alias("more_score"))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))

    return texts.drop("rare").withColumnRenamed("n_known", "known").join(sums, "row", "left").select(
        F.col("id").alias(id_col), F.col("learn").alias("learned"), "n_tokens",
        both("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("score").alias("score"))


def _key(word: bytes) -> int:
    return int(np.uint64(xxh64_intdigest(word)).view(np.int64))
