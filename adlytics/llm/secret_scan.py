"""Search for passwords, keys and tokens in texts, in built-in Spark functions alone.

Known forms are found by pattern.  Other long strings count as secrets if they look random: a
battery of tests measures how unlike random symbols each is, and strings are dismissed as
ordinary text as far as a limit on false dismissals allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.common import stored

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# Shorter runs of the same symbols would be dropped, so the least lengths are part of these.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

# Encodings by their symbols, from the fewest: how many there are, and which begins the upper half
# in code order.  Strings that fit none count as base 64.
ENCODINGS = [("^[0-9a-fA-F]+$", 16, "8"), ("^[A-Z2-7]+$", 32, "K"), ("^[0-9a-z]+$", 36, "i"),
             ("^[0-9A-Z]+$", 36, "I")]
BASE_64 = 64, "a"
# Hexadecimal in groups, as in a UUID.  Digits alone are more likely a date or a phone number.
GROUPED_HEX = "^(?=.*[a-fA-F])[0-9a-fA-F]+(-[0-9a-fA-F]+)+$"

# Lengths from which strings form a class of their own: longer strings give the tests more to
# go by, so each class has its own threshold.
LENGTH_CLASSES = [20, 28, 40, 64]
# Evidence is kept in steps of a tenth of a power of ten, up to this many.
EVIDENCE_STEPS = 400

# Matches in a text that are gathered together.
BLOCK = 128

FOUND = "array<struct<start:int,kind:int,end:int,match:string>>"


def matches(text: Column, pattern: str, kind: int, keep=lambda match: F.lit(True)) -> Column:
    """Leftmost matches that do not overlap, with their places in code points.

    A match starts where the texts and matches before it end.
    """
    pairs = F.zip_with(
        F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                               pair["match"].alias("match")))
        kept = pair["match"].isNotNull() & keep(pair["match"])
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["found"], one))
                        .otherwise(state["found"]).alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), none.alias("found"))
        return F.aggregate(block, begin, add, lambda part: F.struct(
            part["at"].alias("at"), F.array_append(state["blocks"], part["found"]).alias("blocks")))

    none = F.array().cast(FOUND)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{FOUND}>").alias("blocks"))
    # Appending copies an array, so matches are gathered in blocks first.
    blocks = F.transform(F.array(pairs), lambda all_pairs: F.transform(
        F.sequence(F.lit(1), F.size(all_pairs), F.lit(BLOCK)),
        lambda first: F.slice(all_pairs, first, F.lit(BLOCK))))[0]
    return F.when(text.rlike(pattern), F.aggregate(
        blocks, start, add_block, lambda state: F.flatten(state["blocks"]))).otherwise(none)


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``; a logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(20.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def encoding(string: Column) -> Column:
    """The ``symbols`` of ``string``, the size of their ``alphabet`` and its ``middle``.

    Inferred are hexadecimal (hyphens between groups are left out), base 32, digits with letters
    of one case, and base 64.
    """
    grouped = string.rlike(GROUPED_HEX)
    size, middle = (F.lit(value) for value in (float(BASE_64[0]), ord(BASE_64[1])))
    for pattern, n, first in reversed(ENCODINGS):
        fits = string.rlike(pattern) | grouped if n == 16 else string.rlike(pattern)
        size = F.when(fits, float(n)).otherwise(size)
        middle = F.when(fits, ord(first)).otherwise(middle)
    return F.struct(
        F.when(grouped, F.replace(string, F.lit("-"), F.lit(""))).otherwise(string).alias("symbols"),
        size.alias("alphabet"), middle.alias("middle"))


def randomness(code: Column) -> Column:
    """Probability that random symbols would look as ordered as those of ``code`` do.

    ``code`` is an ``encoding``.  Three tests are combined: chi-squared for an even use of the
    alphabet, the number of runs above and below the middle, and the correlation of each symbol
    with the next.
    """
    string, alphabet = code["symbols"], code["alphabet"]
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c).cast("double"))
    n = F.length(string).cast("double")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    used = total(F.transform(F.array_distinct(F.split(string, "")), lambda c: F.pow(
        n - F.length(F.replace(string, c, F.lit(""))), F.lit(2.0))))
    free = alphabet - 1
    uneven = (used * alphabet / n - n - free) / F.sqrt(2 * free * (n - 1) / n)

    high = F.transform(codes, lambda c: (c >= code["middle"]).cast("double"))
    above = total(high)
    pairs = F.slice(high, F.lit(2), F.size(high) - 1)
    runs = 1 + total(F.zip_with(F.slice(high, F.lit(1), F.size(high) - 1), pairs,
                                lambda a, b: F.abs(a - b)))
    expected = 1 + 2 * above * (n - above) / n
    spread = F.sqrt(F.greatest(F.lit(0.0), (expected - 1) * (expected - 2) / (n - 1)))
    odd_runs = F.when(spread > 0, F.abs(runs - expected) / spread).otherwise(0.0)

    mean = total(codes) / n
    centred = F.transform(codes, lambda c: c - mean)
    variance = total(F.transform(centred, lambda c: c * c))
    serial = F.abs(total(F.zip_with(
        F.slice(centred, F.lit(1), F.size(codes) - 1), F.slice(centred, F.lit(2), F.size(codes) - 1),
        lambda a, b: a * b)))
    correlated = F.when(variance > 0, serial / variance * F.sqrt(n)).otherwise(0.0)
    return F.least(F.lit(1.0), 3 * F.least(upper_tail(uneven), 2 * upper_tail(odd_runs),
                                           2 * upper_tail(correlated)))


def _length_class(length: Column) -> Column:
    return F.size(F.filter(F.lit(LENGTH_CLASSES), lambda least: least <= length))


def _dismissal_steps(strings: DataFrame, false_dismissals: float) -> dict[int, int]:
    """For each length class, the evidence from which strings are dismissed as ordinary.

    The step-up rule of Benjamini and Hochberg over all strings of the class: of those
    dismissed, at most the share ``false_dismissals`` is expected to be random.
    """
    stronger = Window.partitionBy("class").orderBy(F.col("evidence").desc())
    counts = strings.groupBy("class", "evidence").count().select(
        "class", "evidence", F.sum("count").over(stronger).alias("rank"),
        F.sum("count").over(Window.partitionBy("class")).alias("all"))
    passed = counts.where(F.pow(F.lit(10.0), -F.col("evidence") / 10)
                          <= false_dismissals * F.col("rank") / F.col("all"))
    return dict(passed.groupBy("class").agg(F.min("evidence")).collect())


def _place(s: Column) -> Column:
    return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))


def _known(text: Column) -> Column:
    """Matches of the known forms."""
    return F.concat(
        matches(text, ASSIGN, 0, lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 8),
        matches(text, ACCESS, 1), matches(text, HEX, 2))


def _tested(known: Column, long: Column) -> Column:
    """Other long strings with their length class and the evidence that they are ordinary."""
    # Long strings hold hexadecimal and access keys whole, so these need no comparison of places.
    other = F.filter(long, lambda s: ~s["match"].rlike(f"{ACCESS}|{HEX}") & ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    # The encoding is a field of its own so that it is inferred once a string, not once a symbol.
    coded = F.transform(other, lambda s: s.withField("code", encoding(s["match"])))
    return F.transform(coded, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        _length_class(s["end"] - s["start"]).alias("class"),
        F.least(F.lit(EVIDENCE_STEPS), F.floor(-10 * F.log10(randomness(s["code"])))).cast("int")
        .alias("evidence")))


def _candidates(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(*keep, text.alias("text")).withColumns(
        {"known": _known(F.col("text")), "long": matches(F.col("text"), LONG_STRING, 3)}
    ).withColumn("tested", _tested(F.col("known"), F.col("long"))).drop("long")


def _secrets(limits: dict[int, int]) -> Column:
    """All secrets among ``known`` and ``tested``, in text order."""
    least = F.lit([limits.get(i + 1, EVIDENCE_STEPS + 1) for i in range(len(LENGTH_CLASSES))])
    random = F.filter("tested", lambda s: s["evidence"] < F.element_at(least, s["class"]))
    return F.array_sort(F.concat(F.transform("known", _place), F.transform(random, _place)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_dismissals: float = 0.05) -> DataFrame:
    """Places of secrets in each text.

    Returns one row per input row: the id and ``secrets``, an array of structs (``start``,
    ``kind``, ``end``) in text order.  Places count code points from 0; ``end`` is exclusive;
    ``kind`` is an index into ``KINDS``.  A null or empty text has none; repeated rows and null
    ids are kept as they come.
    """
    found = stored(_candidates(docs, text_col, F.col(id_col).alias("id")).drop("text"),
                   "secret-candidates")
    limits = _dismissal_steps(found.select(F.inline("tested")), false_dismissals)
    return found.select(F.col("id").alias(id_col), _secrets(limits).alias("secrets"))


def remove_secrets(docs: DataFrame, text_col: str = "text", false_dismissals: float = 0.05,
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; all else stays.

    The texts are read twice, once for the thresholds, and never shuffled.  Null texts stay null.
    """
    strings = stored(_candidates(docs, text_col).select(F.inline("tested")), "secret-candidates")
    limits = _dismissal_steps(strings, false_dismissals)
    row = F.struct(*docs.columns).alias("row")
    return _candidates(docs, text_col, row).withColumn("secrets", _secrets(limits)).select(*(
        F.when(F.size("secrets") > 0, redact(F.col("text"), F.col("secrets"), mark))
        .otherwise(F.col("row")[name]).alias(name) if name == text_col else F.col("row")[name]
        .alias(name) for name in docs.columns))


def spans_text(secrets: Column) -> Column:
    """The places as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.element_at(F.lit(KINDS), s["kind"] + 1), s["start"], s["end"])), ",")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping ones share one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    ends = F.aggregate(
        secrets, start, lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(
                F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))))
            .otherwise(state["parts"]).alias("parts")),
        lambda state: F.concat(F.array_join(state["parts"], ""),
                               F.substring(text, state["at"] + 1, F.length(text))))
    return ends
