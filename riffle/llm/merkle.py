"""A Merkle manifest of a data set: one digest that vouches for every row, and short proofs for single rows.

Rows are leaves. Leaves of one group (such as a language) stand in order of their key, and
every ``RUN`` consecutive digests are hashed into one, level by level, up to
the group's subroot; the subroots in order of their groups likewise give the root. A row's
proof holds the digests beside its path; with them anyone can recompute the root from the row.

Storing all levels or all proofs would take much more room than the leaves. Only every
``STRIDE``-th level is stored. The levels between are worked out again from
the stored nodes below, for one aligned subtree of ``RUN ** STRIDE`` nodes at a time, when
its proofs are wanted, and then dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.functions.ordinal import group_ends, with_group_spans, with_ordinal
from riffle.llm.tables import stored

RUN = 8
STRIDE = 3
SUBTREE = RUN**STRIDE

PATH = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """Stored levels, leaves first: of the groups' trees, and of the tree over their subroots."""

    groups: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> DataFrame:
        """The root in ``digest``: one row, or none for an empty table."""
        return self.top[-1].select("digest")


def manifest(leaves: DataFrame, group: str, order: list[str]) -> Manifest:
    """Build the trees over ``leaves``, which have a ``digest`` column.

    ``order`` sorts the leaves of a group and ends with enough columns to tell
    different rows apart; rows equal in all of them are leaves of their own. Null groups and
    keys come first. The leaves keep their other columns.
    """
    spans = with_group_spans(leaves, group, order, lambda rows: group_ends(rows, group))
    at = {"tree": F.col("_first"), "size": F.col("_last") - F.col("_first") + 1, "place": F.col("_row") - F.col("_first")}
    groups = _levels(stored(spans.withColumns(at).drop("_row", "_first", "_last"), "leaves"))
    subroots = with_ordinal(groups[-1].select("tree", "digest"), ["tree"], "place", start=0)
    count = subroots.agg(F.count("*").alias("size"))
    top = subroots.crossJoin(F.broadcast(count)).select(F.col("tree").alias("group"), F.lit(0).cast("long").alias("tree"), "size", "place", "digest")
    return Manifest(groups, _levels(stored(top, "subroots")))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and every ``STRIDE``-th level above, until each tree has one node left."""
    levels = [nodes]
    while not levels[-1].where("size > 1").isEmpty():
        grown = _regrown(_subtrees(levels[-1]))
        above = grown.select("tree", F.ceil(F.col("size") / SUBTREE).alias("size"), "place", F.col("top").alias("digest"))
        levels.append(stored(above, "level"))
    return levels


def _subtrees(nodes: DataFrame, *others: str) -> DataFrame:
    """One row per aligned subtree, with its nodes in order: ``SUBTREE`` of them at most."""
    place = F.expr(f"place div {SUBTREE}").alias("place")
    node = F.struct("place", "digest", *others)
    return nodes.groupBy("tree", place).agg(F.first("size").alias("size"), F.array_sort(F.collect_list(node)).alias("nodes"))


def _regrown(subtrees: DataFrame) -> DataFrame:
    """Subtrees with their ``top`` digest and, for each node, its siblings on the way there."""
    made = [T.StructField("top", T.StringType()), T.StructField("siblings", T.ArrayType(PATH))]
    return subtrees.mapInArrow(_regrow, T.StructType([*subtrees.schema, *made]))


def _regrow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    for batch in batches:
        for i in range(batch.num_rows):  # siblings take much more room than nodes
            row = batch.slice(i, 1)
            digests = row.column("nodes").flatten().field("digest").to_pylist()
            top, siblings = _climb(digests, row.column("size")[0].as_py())
            yield pa.RecordBatch.from_arrays(
                [*row.columns, pa.array([top], pa.string()), pa.array([siblings], kind)], [*row.schema.names, "top", "siblings"]
            )


def _climb(digests: list[str], size: int) -> tuple[str, list[list[dict[str, str]]]]:
    """Hash a subtree up to ``STRIDE`` levels, or to the top of its tree of ``size`` nodes."""
    siblings: list[list[dict[str, str]]] = [[] for _ in digests]
    width = 1  # lowest nodes under one digest
    for _ in range(STRIDE):
        if size == 1:
            break
        above = []
        for first in range(0, len(digests), RUN):
            run = digests[first : first + RUN]
            above.append(sha256("".join(run).encode()).hexdigest())
            for i in range(len(run)):
                beside = {"before": "".join(run[:i]), "after": "".join(run[i + 1 :])}
                for path in siblings[(first + i) * width : (first + i + 1) * width]:
                    path.append(beside)
        digests, size, width = above, -(-size // RUN), width * RUN
    return digests[0], siblings


def with_proofs(made: Manifest) -> DataFrame:
    """The leaves with ``subroot``, ``root`` and their proof.

    The proof is ``path``: for each level up to the root, from the leaf's on, the
    digests before and after the row's own in its run, each joined to one text.
    """
    start = made.top[-1].select("tree", "place", F.array().cast(PATH).alias("path"))
    subroots = _down(made.top, start)
    subroots = subroots.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    root = made.root().withColumnRenamed("digest", "root")
    return _down(made.groups, subroots).drop("tree", "size", "place").crossJoin(F.broadcast(root))


def _down(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with the paths of its nodes, given those of the highest level.

    Other columns of ``paths`` are handed down as well.
    """
    handed = [c for c in paths.columns if c not in ("tree", "place")]
    rows = levels[-1].join(paths, ["tree", "place"])
    for nodes in reversed(levels[:-1]):
        others = [c for c in nodes.columns if c not in ("tree", "size", "place", "digest")]
        subtrees = _subtrees(nodes, *others).join(rows.select("tree", "place", *handed), ["tree", "place"])
        each = _regrown(subtrees).withColumn("node", F.explode(F.arrays_zip("nodes", "siblings")))
        path = F.concat("node.siblings", "path").alias("path")
        rows = each.select("tree", "size", "node.nodes.*", path, *[c for c in handed if c != "path"])
    return rows


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of a whole proof."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)
