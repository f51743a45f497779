"""Campaign change history from the daily campaign extracts.

Each extract is applied in order with ``as_of`` set to its extract time.  A
campaign id without an open version opens one; a change of campaign name or
company name (to or from null included) closes the open version and opens a new
one.  A brand change alone, or an id missing from an extract, changes nothing.
Rows without an id cannot be keyed and are left out.  The history is persisted
after every run as an append-only change log, so a restarted job resumes after
the last run it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators import scd
from adlytics.sources.readers import read_campaign_dumps

HISTORY_COLUMNS = ["version_id", "campaign_id", "campaign_name", "company_name", "brand_id",
                   "valid_from", "valid_to"]
CHECKED = ["campaign_name", "company_name"]
CARRIED = ["brand_id"]


def extract_rows(dumps: DataFrame) -> DataFrame:
    return dumps.select("dumped_at", F.col("id").cast("string").alias("campaign_id"),
                        F.col("name").alias("campaign_name"), "company_name", "brand_id")


def run_snapshots(spark: SparkSession, dumps_path: str, log_path: str) -> list[dict]:
    """Apply every extract not yet in the log, oldest first."""
    dumps = extract_rows(read_campaign_dumps(spark, dumps_path))
    runs = [r[0] for r in dumps.select("dumped_at").distinct().orderBy("dumped_at").collect()]
    results = []
    for as_of in runs:
        extract = dumps.where(F.col("dumped_at") == F.lit(as_of))
        try:
            applied = scd.apply_run(spark, log_path, extract, "campaign_id", CHECKED, CARRIED, as_of)
            results.append({"as_of": as_of, "applied": applied})
        except scd.ExtractConflict as exc:
            results.append({"as_of": as_of, "rejected": str(exc)})
    return results


def read_history(spark: SparkSession, log_path: str) -> DataFrame:
    """The history stored at ``log_path``: one row per version."""
    hist = scd.history(scd.applied_log(spark, log_path))
    if hist is None:
        raise FileNotFoundError(log_path)
    return hist.select(*HISTORY_COLUMNS)
