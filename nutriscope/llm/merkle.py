"""Manifest of a dataset as a tree of checksums, with a proof for every record.

The records of a group are the leaves of a tree. Conditional aggregates spread the children of
a parent into as many columns as it may have children. The columns joined together give the
parent's checksum; without a child's own column, they are what that child needs to prove that it
belongs there. The groups' roots are the leaves of one more tree. No level is collected anywhere,
and each holds an eighth of the nodes below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriscope.llm.storage import materialize

_FANOUT = 8
_SLOTS = [f"child{i}" for i in range(_FANOUT)]


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record's values, each with its length in bytes before it; NULL is a hyphen."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def siblings(proof: Column | str) -> Column:
    """The checksums beside the path from a leaf to the root, from left to right and level by level."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it equals the root if the record is unchanged."""
    return F.aggregate(
        proof,
        F.col(leaf) if isinstance(leaf, str) else leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to records with their checksum in ``leaf``.

    Each group's leaves are taken in ascending ``order`` (NULL first, ties by checksum). While a
    group has several nodes, every 8 in a row become one with the checksum of theirs; the last run
    may be shorter. A lone leaf is its group's ``subroot``. The subroots, in ascending order of
    ``group`` (NULL first), give the ``root`` in the same way. ``proof`` lists a step for each level
    with a parent: the checksums ``left`` and ``right`` of the node.

    Repeated records are leaves each. An empty table stays empty. Other columns are kept, but for
    existing ones of the three names.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(
        F.col(f"`{group}`").alias("tree"),
        F.col(f"`{order}`").alias("order"),
        F.col("leaf").alias("digest"),
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("record"),
    )
    inner = _levels(_numbered(rows))
    subroots = inner[-1].select(
        F.lit(0).alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "digest").alias("record")
    )
    outer = _levels(_numbered(subroots))
    top = outer[-1].select(
        "tree", "at", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof")
    )
    tops = _descend(outer, top).select(
        "record.tree", F.lit(0).cast("long").alias("at"), F.struct(F.col("record.digest").alias("subroot"), "root").alias("root"), "proof"
    )
    return _descend(inner, tops).select("record.*", "root.subroot", "root.root", "proof")


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``, a row's place in its tree, and ``nodes``, the number of rows of the tree.

    Rows are put in order over all tasks. A task's rows of a tree are then a run of consecutive
    places, so that counts per task and tree are all it takes to number them.
    """
    by = ["tree", "order", "digest"]
    ordered = materialize(
        materialize(rows, "records")
        .repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .withColumn("row", F.monotonically_increasing_id()),
        "ordered-records",
    ).withColumn("task", F.shiftright("row", 33))
    tree = Window.partitionBy("in_tree")
    earlier = tree.orderBy("in_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        ordered.groupBy(F.col("tree").alias("in_tree"), F.col("task").alias("in_task"))
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .select(
            "in_tree",
            "in_task",
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("nodes"),
        )
    )
    same = F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("task") == F.col("in_task"))
    return ordered.join(runs, same).select("tree", (F.col("row") + F.col("shift")).alias("at"), "nodes", "digest", "record")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Parents of the nodes, their parents and so on, up to one node per tree.

    Each row has a parent's children in its columns. A lone node goes up as it is.
    """
    out = []
    while True:
        child = F.struct("digest", *(["record"] if "record" in nodes.columns else []))
        slots = [
            F.first(F.when(F.col("at") % _FANOUT == i, child), ignorenulls=True).alias(name) for i, name in enumerate(_SLOTS)
        ]
        parents = nodes.groupBy("tree", "nodes", F.expr(f"at div {_FANOUT}").alias("parent")).agg(*slots)
        joined = F.sha2(F.concat_ws("", *(f"{name}.digest" for name in _SLOTS)), 256)
        parents = parents.select(
            "tree",
            F.col("parent").alias("at"),
            F.when(F.col("nodes") > 1, joined).otherwise(F.col("child0.digest")).alias("digest"),
            (F.col("nodes") == 1).alias("lone"),
            F.ceil(F.col("nodes") / _FANOUT).alias("nodes"),
            *_SLOTS,
        )
        out.append(materialize(parents, "parents"))
        if out[-1].where("nodes > 1").isEmpty():
            return out
        nodes = out[-1].select("tree", "at", "nodes", "digest")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, at, root, proof, record) of the leaves, from (tree, at, root, proof) of the trees' tops."""
    for level in reversed(levels):
        above = tops.select(F.col("tree").alias("in_tree"), F.col("at").alias("parent"), "root", "proof")
        children = []
        for i, name in enumerate(_SLOTS):
            left, right = (F.concat_ws("", *(f"{c}.digest" for c in cs)) for cs in (_SLOTS[:i], _SLOTS[i + 1 :]))
            step = F.struct(left.alias("left"), right.alias("right"))
            child = F.struct(F.lit(i).alias("slot"), F.col(name).alias("node"), step.alias("step"))
            children.append(F.when(F.col(name).isNotNull(), child))
        same = F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("at") == F.col("parent"))
        rows = (
            level.join(above, same)
            .select("tree", "at", "lone", "root", "proof", F.explode(F.array(*children)).alias("child"))
            .where("child IS NOT NULL")
        )
        proof = F.when(F.col("lone"), F.col("proof")).otherwise(F.concat(F.array("child.step"), "proof"))
        tops = rows.select(
            "tree",
            (F.col("at") * _FANOUT + F.col("child.slot")).alias("at"),
            "root",
            proof.alias("proof"),
            *(["child.node.record"] if "record" in level.schema["child0"].dataType.names else []),
        )
    return tops
