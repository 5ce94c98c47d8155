"""The tree of checksums against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from nutriscope.llm import merkle


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and each leaf's steps to it."""
    nodes, steps = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for low in range(0, len(nodes), 8):
            run = nodes[low : low + 8]
            for k, (_, below) in enumerate(run):
                for i in below:
                    steps[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            above.append((_sha(*(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], steps


def _expected(rows: list[tuple]) -> Counter:
    def leaf(row: tuple) -> str:
        return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees.append(_tree([leaf(row) for row in groups[name]]))
    root, above = _tree([top for top, _ in trees])
    return Counter(
        (row[0], row[1], leaf(row), top, root, tuple(steps + more))
        for name, (top, below), more in zip(names, trees, above, strict=True)
        for row, steps in zip(groups[name], below, strict=True)
    )


def test_every_record_has_its_proof(spark):
    # Made-up records: a large group, small ones, one of a single record, NULL values and repeats.
    rows = [(i, "large", f"text {i}") for i in range(150)] + [(i, f"é{i % 11}", None) for i in range(70)]
    rows += [(None, None, "no id"), (7, None, ""), (7, None, ""), (7, "Z", "alone"), (3, "large", "same id")]
    records = spark.createDataFrame(rows, "tree long, node string, root string").repartition(7)
    leaves = records.withColumn("leaf", merkle.record_digest("tree", "node", "root"))
    got = merkle.manifest(leaves, "node", "tree").cache()
    found = Counter(
        (r.tree, r.node, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in got.collect()
    )
    assert found == _expected(rows)
    whole = got.where(merkle.folded("leaf", "proof") == F.col("root"))
    assert whole.count() == len(rows)
    changed = merkle.folded(merkle.record_digest("tree", "node", F.lit("changed")), "proof")
    assert got.where(changed == F.col("root")).count() == 0


def test_a_lone_record_and_none(spark):
    one = spark.createDataFrame([(1, "a")], "doc_id long, lang string").withColumn("leaf", merkle.record_digest("doc_id"))
    row = merkle.manifest(one, "lang", "doc_id").withColumn("beside", merkle.siblings("proof")).first()
    assert row.leaf == row.subroot == row.root == _sha("1:1") and row.beside == "" and row.proof == []
    assert merkle.manifest(one.limit(0), "lang", "doc_id").count() == 0
