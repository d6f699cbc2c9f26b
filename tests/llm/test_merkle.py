"""Roots and proofs against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riffle.llm.merkle import folded, manifest, proof_digest, row_digest, with_proofs


def H(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The top digest, and for each node the digests before and after it on each level."""
    under, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for i, below in enumerate(under):
            first = i // 8 * 8
            for leaf in below:
                paths[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        nodes, under = [H(*nodes[r : r + 8]) for r in runs], [sum(under[r : r + 8], []) for r in runs]
    return nodes[0], paths


# Sizes around full runs and full subtrees of 512, a group without a name, and more groups than one run holds.
SIZES = {None: 3, "": 1, "a": 8, "b": 9, "c": 512, "d": 513, "é": 1100, **{f"g{i}": 1 for i in range(9)}}


@pytest.fixture(scope="module")
def rows(spark):
    data = [(g, i, f"text {i}") for g, n in SIZES.items() for i in range(n)] + [("a", None, None), ("b", 3, "text 3")]
    made = spark.createDataFrame(data, "lang string, key int, text string").repartition(7)
    leaves = made.withColumns({"digest": row_digest(*map(F.col, made.columns)), "size": F.lit("own")})
    return data, leaves.drop("text").withColumnRenamed("size", "note")


def test_proofs_equal_a_plain_tree(rows):
    data, leaves = rows
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in data:
        groups.setdefault(row[0], []).append((row[1] is not None, row[1] or 0, H(*map(text, row))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = tree([t[0] for t in trees])
    expected = []
    for g, (subroot, paths), upper in zip(order, trees, above):
        for (*_, leaf), path in zip(sorted(groups[g]), paths):
            expected.append((leaf, subroot, root, H(*[a + b for a, b in path + upper]), root))
    found = with_proofs(manifest(leaves, "lang", ["key", "digest"]))
    found = found.select("digest", "subroot", "root", proof_digest(F.col("path")), folded(F.col("digest"), F.col("path")), "note").collect()
    assert {r["note"] for r in found} == {"own"}
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)


def test_a_changed_row_leads_elsewhere(rows):
    proofs = with_proofs(manifest(rows[1], "lang", ["key", "digest"]))
    wrong = folded(F.sha2(F.col("digest"), 256), F.col("path"))
    assert proofs.where(wrong == F.col("root")).isEmpty()


def test_empty_table_has_no_root(rows):
    made = manifest(rows[1].limit(0), "lang", ["key", "digest"])
    assert made.root().isEmpty() and with_proofs(made).isEmpty()
