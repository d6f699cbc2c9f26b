"""Dense 1..n numbering of a whole table, or of each of its groups, computed in parallel.

``row_number()`` over a window with no ``PARTITION BY`` moves every row into
one task. Instead the rows are range-partitioned on the order keys, sorted
inside each partition, and numbered as ``offset of the partition + index in
the partition``. The offsets come from per-partition counts, a table with one
row per partition, so broadcasting it is safe at any data size.

The range-partitioned rows are checkpointed (to the shared folder of
``spark.checkpoint.dir``) before they are counted: range boundaries come from
a sample, and both the counts and the numbered rows must see the same
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.sources.storage import ensure_checkpoint_dir

GROUP_BLOCK = 1_000_000  # rows of one group that a task handles at most
_INDEX_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_ordinal(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique key) so the numbering
    is reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _INDEX_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_idx") + F.lit(start))
        .drop("_mid", "_part", "_idx", "_off")
    )


def with_group_spans(df: DataFrame, group: str, order: list[Column | str], spans) -> DataFrame:
    """Number the rows of each group in parallel, however many rows one group holds.

    All rows are numbered in order of ``group`` and ``order`` (column ``_row``).
    ``spans`` gets them and returns one row per group, with ``group``, the first and
    last number of the group (``_first``, ``_last``) and what else the rows of the group
    need. Numbers are cut into blocks, and each span is joined block by block, so a
    group with very many rows is spread over as many tasks as it fills blocks.
    """
    rows = with_ordinal(df, [group, *order], "_row", start=0)
    block = lambda row: F.floor(F.col(row) / GROUP_BLOCK)
    per_block = spans(rows).withColumnRenamed(group, "_group")
    per_block = per_block.withColumn("_block", F.explode(F.sequence(block("_first"), block("_last"))))
    same = F.col(group).eqNullSafe(F.col("_group")) & (block("_row") == F.col("_block"))
    return rows.join(per_block, same).drop("_group", "_block")


def with_group_ordinal(df: DataFrame, group: str, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... in each group, following ``order`` (a total order within the group)."""
    numbered = with_group_spans(df, group, order, lambda rows: group_ends(rows, group))
    return numbered.withColumn(name, (F.col("_row") - F.col("_first") + 1).cast("int")).drop("_row", "_first", "_last")


def group_ends(rows: DataFrame, group: str, *others: Column) -> DataFrame:
    """First and last number of each group, with other aggregates."""
    return rows.groupBy(group).agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"), *others)
