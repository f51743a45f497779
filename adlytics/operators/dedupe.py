"""Keep one row per key, chosen by an ordering.

Replays and repeated deliveries are resolved with an aggregate instead of a
``row_number`` window: ``max(struct(order..., payload...))`` per key.  The
aggregate combines rows map-side before the shuffle, so a key repeated millions
of times (a hot key) is reduced inside each input partition instead of being sent
whole to one task, as a window partition would be.  The struct carries every
other column, so ties on the ordering are broken deterministically by the
remaining values.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.operators.writes import write_and_read
from adlytics.session import scratch_path

_PICK = "__pick"

# Repeated hashes up to which they are sent to every task (about 30 bytes each).
BROADCAST_HASHES = 2_000_000


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], agg,
          columns: Collection[str] | None = None) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and (columns is None or c in columns)]
    ordered = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(f"`{c}`") for c in payload])
    picked = df.groupBy(*keys).agg(agg(packed).alias(_PICK))
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col(f"{_PICK}.`{c}`").alias(c)
                           for c in df.columns if c in keys or c in payload])


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                columns: Collection[str] | None = None) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (compared left to right).

    With ``columns``, the result has only these and the keys, and only they are shuffled; rows
    that tie on ``order`` are then told apart by these columns alone.
    """
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return _pick(df, keys, cols, F.max, columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order``; nulls sort first."""
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return _pick(df, keys, cols, F.min)


def newest_first(ts: Column | str) -> Column:
    """An ordering value that sorts later times first, and missing times last,
    under :func:`keep_first`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(-F.unix_micros(c.cast("timestamp")), F.lit(2**63 - 1))


def repeated_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame | None:
    """Hashes (``repeated_hash``) of the values of ``columns`` that several rows of ``df`` hold.

    Only hashes are shuffled to find them.  Two values may share a hash, so rows that have one need
    not be repeats, but all others hold their value alone.  ``None`` if there are too many hashes
    to send them to every task.
    """
    found = write_and_read(
        df.groupBy(F.xxhash64(*columns).alias("repeated_hash")).agg(F.count("*").alias("n"))
        .where("n > 1").select("repeated_hash"), scratch_path(df.sparkSession, "repeated-hashes"))
    return F.broadcast(found) if found.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES else None
