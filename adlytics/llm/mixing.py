"""Mixing of document sources to target weights, by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.common import stored

# Words are what ASCII white space separates.
WORD = r"[^\x20\x09-\x0D]+"
# Parts into which a source's shuffled order, and one unit of virtual time, are cut for running
# totals; no part depends on the size of the others.
ORDER_BITS = 12
TIME_STEPS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int], max_copies: int) -> DataFrame:
    """Words to take from each source (columns ``source``, ``source_size``, ``target``).

    ``sizes`` has one row per source.  In the order of their names, null last, sources take the
    ``weights`` in turn and share the total size in that proportion.  No target exceeds
    ``max_copies`` times its source; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = sizes.withColumn("weight", F.element_at(
        F.lit(list(weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)).withColumn(
        "most", max_copies * F.col("source_size"))
    # Sources that reach their limit first come first.  If those before a row are at theirs and
    # the rest share what is left, this is the rest's share per unit of weight; the largest such
    # share is the one at which the targets add up.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(
        filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("share", (F.sum("source_size").over(everything) - before) / waiting)
    return rows.select("source", "source_size", F.least(
        F.col("weight") * F.max("share").over(everything), F.col("most").cast("double")
    ).alias("target"))


def with_running_total(rows: DataFrame, groups: Sequence[str], part: Column,
                       order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` up to each row, in ``order`` inside its group.

    ``part`` cuts the order into ranges.  Totals of earlier ranges come from a small table, so
    a group of any size is summed by many tasks.
    """
    rows = rows.withColumn("part", part)
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = rows.groupBy(*groups, "part").agg(F.sum("size").alias("total")).select(
        *(F.col(c).alias(f"of_{c}") for c in [*groups, "part"]),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*groups, "part"]]
    condition = same[0]
    for more in same[1:]:
        condition &= more
    within = Window.partitionBy(*groups, "part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    return rows.join(parts, condition).withColumn(
        name, F.col("before") + F.sum("size").over(within)).drop(
        "part", "before", *(f"of_{c}" for c in [*groups, "part"]))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_copies: int = 3,
                seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many times each document goes into a mix of all sources.

    Returns one row per input row: the id, ``text_hash``, ``size`` (words), ``source_size``,
    ``target`` (words to take from its source) and ``copies``.  The mix is as large as the input.

    Documents of a source are shuffled by a hash of the id and ``seed``, and queue up as often
    as ``max_copies``.  A copy's virtual finish time is the number of words its source has
    given by then, divided by the source's target.  The mix takes copies in the order of these
    times while the total size allows.  The same input gives the same mix.

    Null and empty texts have no words and are never taken.  A null source is a source of its
    own.  Repeated rows queue up one by one.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.xxhash64(text_col).alias("text_hash"), F.xxhash64(id_col, F.lit(seed)).alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_copies)
    order = ["key", "id", "text_hash"]
    queued = with_running_total(rows, ["source"], F.shiftright("key", 64 - ORDER_BITS), order,
                                "given").join(
        targets.withColumnRenamed("source", "of_source"),
        F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    queued = stored(queued.withColumn("times", F.transform(
        F.sequence(F.lit(0), F.lit(max_copies - 1)),
        lambda n: F.when(F.col("size") > 0, (n * F.col("source_size") + F.col("given"))
                         / F.col("target")))), "mix-queue")
    # The targets are met at time 1; what rounding to whole documents leaves comes soon after.
    copies = queued.withColumn("time", F.explode("times")).where("time < 2").select(
        "time", *order, "size")
    summed = with_running_total(copies, [], F.floor(F.col("time") * TIME_STEPS),
                                ["time", *order], "taken")
    budget = queued.agg(F.sum("size")).first()[0] or 0
    last = summed.where(F.col("taken") <= budget).agg(F.max("time")).first()[0]
    return queued.select(
        F.col("id").alias(id_col), "text_hash", "size", "source_size", "target",
        F.size(F.filter("times", lambda time: time <= F.lit(last).cast("double"))
               ).alias("copies"))
