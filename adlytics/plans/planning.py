"""Planning where campaigns should run."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.operators.writes import write_and_read
from adlytics.plans.warehouse import Warehouse
from adlytics.session import scratch_path

# Publishers that are compared with each other at a time; all devices are counted by which of
# them they have seen, which makes at most 2^12 groups.
COMPARED = 12


def best_first(groups: Counter[int], names: list[str], next_best: tuple[int, str] | None
               ) -> list[tuple[str, int]]:
    """Order in which ``names`` add the most devices, with the numbers added.

    ``groups`` counts devices by the bits of the names that reach them.  It ends before a name
    that ``next_best``, the best of all others, may beat.
    """
    chosen, left = [], dict(enumerate(names))
    while left:
        gains = {bit: sum(n for mask, n in groups.items() if mask >> bit & 1) for bit in left}
        bit = min(left, key=lambda bit: (-gains[bit], left[bit]))
        if next_best and (-gains[bit], left[bit]) > (-next_best[0], next_best[1]):
            break
        chosen.append((left.pop(bit), gains[bit]))
        groups = Counter({mask: n for mask, n in groups.items() if not mask >> bit & 1})
    return chosen


def reach_plan(wh: Warehouse) -> DataFrame:
    """Publishers in the order in which each adds the most devices not reached by those before.

    Returns ``position``, ``publisher_id``, ``new_devices`` and ``total_devices``.  Ties go to the
    smaller publisher id; publishers that add nothing come last.

    What publishers add can only fall as others are chosen, so those that add most now are
    compared among themselves until one outside could be better.  Then the devices reached are
    left out and the rest is counted anew.
    """
    def stored(rows: DataFrame) -> DataFrame:
        return write_and_read(rows, scratch_path(wh.spark, "reach-plan"))

    left = stored(wh.columns("fact_impressions", "publisher_id", "device_id").distinct())
    publishers = {row[0] for row in left.select("publisher_id").distinct().collect()}
    chosen: list[tuple[str, int]] = []
    while best := left.groupBy("publisher_id").count().orderBy(
            F.desc("count"), "publisher_id").limit(COMPARED + 1).collect():
        names = [row[0] for row in best[:COMPARED]]
        outside = (best[COMPARED][1], best[COMPARED][0]) if len(best) > COMPARED else None
        bit = F.element_at(F.lit([1 << i for i in range(len(names))]),
                           F.array_position(F.lit(names), F.col("publisher_id")).cast("int"))
        groups = left.where(F.col("publisher_id").isin(names)).groupBy("device_id").agg(
            F.bit_or(bit).alias("mask")).groupBy("mask").count()
        new = best_first(Counter(dict(groups.collect())), names, outside)
        chosen += new
        reached = left.where(F.col("publisher_id").isin([name for name, _ in new])).select("device_id")
        left = stored(left.join(reached.distinct(), "device_id", "left_anti").select(*left.columns))
    chosen += [(name, 0) for name in sorted(publishers - {name for name, _ in chosen})]
    rows, total = [], 0
    for position, (name, added) in enumerate(chosen, 1):
        total += added
        rows.append((position, name, added, total))
    return wh.spark.createDataFrame(
        rows, "position long, publisher_id string, new_devices long, total_devices long")
