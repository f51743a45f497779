"""Slowly changing history (type 2) kept as an append-only change log.

Each run appends only what changed: the closing of versions whose checked
columns differ and the opening of new versions.  The log is partitioned by run.  A marker
beside the log tells that a run was written whole: readers ignore runs without one,
and a restarted job writes them again and skips all others.  The history itself is the latest record of each
version in the log; reading it is one aggregation per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.columns import identity_key
from adlytics.operators.dedupe import keep_latest
from adlytics.operators.writes import folder_names, read_table, write_text

RUN_COL = "run_id"


class ExtractConflict(ValueError):
    """One extract holds the same key with differing rows."""


def run_id(as_of) -> str:
    """Sortable text id of a run; the prefix keeps partition discovery from reading it as a number."""
    return "r" + as_of.strftime("%Y%m%d%H%M%S%f")


def history(log: DataFrame | None) -> DataFrame | None:
    """Latest record of every version in the change log."""
    if log is None:
        return None
    return keep_latest(log, ["version_id"], [RUN_COL]).drop(RUN_COL)


def changes(extract: DataFrame, current: DataFrame | None, key: str, checked: Sequence[str],
            carried: Sequence[str], as_of) -> DataFrame:
    """Version records to append for one extract taken at ``as_of``.

    A key without an open version opens one; a key whose open version differs in
    a ``checked`` column (null compared as a value) closes it and opens another.
    ``carried`` columns are copied into new versions but never trigger one.
    """
    cols = [key, *checked, *carried]
    ts = F.lit(as_of).cast("timestamp_ntz")
    fresh = extract.select(*cols)

    def opened(df):
        return df.select(
            identity_key(F.col(key), ts).alias("version_id"), *cols,
            ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))

    if current is None:
        return opened(fresh)
    open_versions = current.where(F.col("valid_to").isNull())
    o = open_versions.select(key, *[F.col(c).alias(f"__open_{c}") for c in checked],
                             F.col("version_id").alias("__open_version"))
    joined = fresh.join(o, key, "left")
    differs = None
    for c in checked:
        d = ~F.col(c).eqNullSafe(F.col(f"__open_{c}"))
        differs = d if differs is None else differs | d
    is_new = F.col("__open_version").isNull()
    to_open = joined.where(is_new | differs).select(*cols)
    changed_keys = joined.where(~is_new & differs).select(key)
    closed = (open_versions.join(changed_keys, key, "left_semi")
              .withColumn("valid_to", ts))
    return opened(to_open).unionByName(closed.select(opened(to_open).columns))


def applied_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The change log of all runs that were written whole."""
    log, runs = read_table(spark, log_path), folder_names(spark, f"{log_path}.runs")
    return log.where(F.col(RUN_COL).isin(runs)) if log is not None and runs else None


def apply_run(spark: SparkSession, log_path: str, extract: DataFrame, key: str,
              checked: Sequence[str], carried: Sequence[str], as_of) -> bool:
    """Append one run's changes to the log; False when the run was already applied."""
    rid = run_id(as_of)
    if any(run >= rid for run in folder_names(spark, f"{log_path}.runs")):
        return False
    log = applied_log(spark, log_path)
    distinct = extract.select(key, *checked, *carried).where(F.col(key).isNotNull()).distinct()
    if distinct.groupBy(key).count().where(F.col("count") > 1).limit(1).count():
        raise ExtractConflict(f"extract at {as_of} holds differing rows for one {key}")
    delta = changes(distinct, history(log), key, checked, carried, as_of)
    (delta.withColumn(RUN_COL, F.lit(rid)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(RUN_COL).parquet(log_path))
    write_text(spark, f"{log_path}.runs/{rid}", "")
    return True
