"""Column expressions shared by the jobs: identity keys, title case, safe parsing.

All of them are built from Spark's built-in functions so they run inside
whole-stage code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions.names import col_of

# Written in place of a null field inside an identity key.  It cannot be confused
# with a present value, whose encoding always starts with its byte length.
NULL_FIELD = "~"

# Characters after which a title-cased word starts, besides whitespace.
TITLE_DELIMITERS = "[ ] ( ) { } / | \\ < > ! ? @ \" ^ # $ & ~ _ , . : ; * % + -"

# A decimal numeral with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An optionally signed integer numeral.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def identity_key(*cols: Column | str) -> Column:
    """An opaque text identity of a tuple of values.

    Equal exactly when every component is equal, a null matching only a null.
    Each component is written as ``<byte length>:<text>`` (or ``~`` for null), so
    separators inside values cannot make two different tuples collide before
    hashing; the MD5 digest keeps the key short.
    """
    parts = []
    for c in cols:
        text = col_of(c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                                F.lit(NULL_FIELD)))
    return F.md5(F.concat_ws("|", *parts))


def _title_split_pattern() -> str:
    delims = "".join("\\" + d for d in TITLE_DELIMITERS.split(" ") if d)
    return f"(?<=[\\s{delims}])"


_TITLE_SPLIT = _title_split_pattern()


def title_case(c: Column | str) -> Column:
    """Upper-case each letter at the start or after whitespace or punctuation; lower the rest.

    Spark's ``initcap`` starts words after spaces only, so the text is split after
    every delimiter, each piece is capitalised, and the pieces are joined again.
    Non-letters are left as they are.
    """
    pieces = F.split(col_of(c), _TITLE_SPLIT)
    capped = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(col_of(c).isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))


def parse_number(c: Column | str) -> Column:
    """Text read as a double, surrounding spaces ignored; null unless it is a numeral."""
    text = F.trim(col_of(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Text read as a bigint when it is an optionally signed integer numeral, else null."""
    text = F.trim(col_of(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def utc_wall_clock(c: Column | str) -> Column:
    """An instant as a UTC wall-clock time without zone (the session zone is UTC)."""
    return col_of(c).cast("timestamp_ntz")


def or_unknown(c: Column | str) -> Column:
    """Replace a missing identifier by the literal ``'Unknown'``."""
    return F.coalesce(col_of(c), F.lit("Unknown"))
