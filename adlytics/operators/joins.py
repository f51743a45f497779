"""Join helpers: size-checked broadcast and one-row-per-key dimension views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.operators.dedupe import keep_first

# Row bound under which a lookup table is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the table is
    returned unhinted, and adaptive execution picks a shuffle join from the
    runtime sizes instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key, the smallest under ``order`` (see :func:`keep_first`).

    Used to join a fact to a dimension whose key is not unique without
    multiplying fact rows.
    """
    return keep_first(df, keys, order)
