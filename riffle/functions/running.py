"""Running totals within groups, in parts, so that a group of any size is spread over tasks.

A window over a whole group sorts it in one task. Here every group is cut into
parts that follow its order. What the earlier parts add up to enters each part
as one more row in front, so a part is complete in itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 1_000_000  # rows that a part should hold at most


def with_running(
    df: DataFrame,
    group: str,
    part: Column,
    order: list[Column | str],
    sums: dict[str, Column],
    latest: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running sums, and the latest values that are not null, up to and including each row.

    ``part`` never falls along ``order``, a total order of the group. ``sums`` names whole
    numbers without nulls. ``latest`` needs an ascending order. ``df`` is read twice and
    must give the same rows each time.
    """
    latest = latest or {}
    numbers = {name: value.cast("long") for name, value in sums.items()}
    rows = df.withColumns({"_part": part, "_carried": F.lit(False), **numbers, **latest})
    totals = rows.groupBy(group, "_part").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(name) for name in latest],
    )

    def running(frame):
        return {name: F.sum(name).over(frame) for name in sums} | {
            name: F.last(name, ignorenulls=True).over(frame) for name in latest
        }

    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # The first part of a group has nothing before it, so most groups get no extra row.
    carried = totals.withColumns(running(before)).where(F.col(next(iter(sums))).isNotNull())
    both = rows.unionByName(carried.withColumn("_carried", F.lit(True)), allowMissingColumns=True)
    upto = Window.partitionBy(group, "_part").orderBy(F.desc("_carried"), *order)
    upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumns(running(upto)).where(~F.col("_carried")).drop("_part", "_carried")
