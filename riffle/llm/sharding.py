"""Even distribution of documents over shards, with equal texts kept together.

Groups of equal texts go to the least loaded shard, largest group first. Groups
of about equal size are interchangeable, so the schedule is made on the number
of groups of each size, and handed to the groups by their rank.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.ordinal import with_ordinal
from riffle.llm.tables import stored

SIZE_BITS = 12  # leading bits of a group's size that count; with them there are at most some 200,000 sizes


def longest_first(sizes: list[tuple[float, int]], shards: int) -> list[list[int]]:
    """For each ``(size, groups)``, largest first, how many of the groups each shard takes.

    Every group goes to the shard with the least load at that time. Groups of one
    size that would only level the shards are given out together.
    """
    loads, plan = [0.0] * shards, []
    for size, groups in sizes:
        fits = lambda level: [max(0, int((level - load) // size)) for load in loads]
        low, high = min(loads), max(loads) + size * (groups + 1)
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(fits(middle)) <= groups else (low, middle)
        taken = fits(low)
        heap = [(load + size * n, i) for i, (load, n) in enumerate(zip(loads, taken))]
        heapq.heapify(heap)
        for _ in range(groups - sum(taken)):
            load, i = heap[0]
            taken[i] += 1
            heapq.heapreplace(heap, (load + size, i))
        loads = [load + size * n for load, n in zip(loads, taken)]
        plan.append(taken)
    return plan


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (its place there, without gaps from 0).

    Equal texts share a shard, so one very large group can outweigh the others. A
    null text counts as empty. Repeated rows get slots of their own, a null id
    stays null, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("group"),
    )
    rows = stored(rows, "sized-documents")
    spare = F.greatest(F.length(F.bin("bytes")) - SIZE_BITS, F.lit(0)).cast("int")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    groups = stored(groups.withColumn("about", F.call_function("shiftleft", F.call_function("shiftright", "bytes", spare), spare)), "text-groups")

    sizes = groups.groupBy("about").agg(F.count("*").alias("n"), F.avg("bytes").alias("bytes"))
    sizes = sizes.orderBy(F.desc("about")).collect()  # bounded by SIZE_BITS
    plan, before, schedule = longest_first([(r["bytes"], r["n"]) for r in sizes], shards), 0, []
    for r, taken in zip(sizes, plan):
        ends = [before + sum(taken[: i + 1]) for i in range(shards)]
        schedule.append((r["about"], ends))
        before += r["n"]
    schedule = docs.sparkSession.createDataFrame(schedule, "about long, ends array<long>")

    ranked = with_ordinal(groups.select("about", "group"), [F.desc("about"), F.asc("group")], "rank", 0)
    shard = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    placed = stored(ranked.join(schedule, "about").select("group", shard.alias("shard")), "placed-groups")
    rows = stored(rows.join(placed, "group").drop("group"), "placed-documents")

    counts = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    first = F.array(*[F.lit(sum(counts.get(j, 0) for j in range(i))).cast("long") for i in range(shards)])
    rows = with_ordinal(rows, [F.asc("shard"), F.asc("doc_id"), F.asc("text_crc32")], "slot", 0)
    return rows.withColumn("slot", F.col("slot") - F.get(first, F.col("shard"))).select("doc_id", "size", "text_crc32", "shard", "slot")
