"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.llm.storage import materialize


_MOST_NODES = 500_000


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the same nodes as a task's own: each node and the smallest one it is tied to.

    A task starts anew after half a million nodes, so its memory does not follow its edges.
    """
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while (above := parent[node]) != top:
            parent[node], node = top, above
        return top

    def found() -> pa.RecordBatch:
        nodes = [node for node in parent if parent[node] != node]
        roots = [root(node) for node in nodes]
        parent.clear()
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], names=["a", "b"])

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > _MOST_NODES:
            yield found()
    yield found()


def _tied(edges: DataFrame) -> DataFrame:
    """Fewer edges (a > b) that connect the same nodes; a node's edges to smaller ones become one."""
    return edges.where("a > b").repartition("a").mapInArrow(_joined, "a long, b long")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node that is tied to a smaller one is in no other edge."""
    ups = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"))
    ends = ups.union(edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("all")).where("ups > 0 AND all > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b: long); the component is its smallest node.

    Tasks join what their own edges connect. All edges from a node to smaller ones are in one task,
    so a node with many of them is left with one. Between these steps, every node's larger
    neighbours are tied to the smallest node around it, by an aggregation and a join. Both
    alternate until only stars are left; the number of steps grows with the logarithm of the
    graph. Edges with a NULL end are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    edges = materialize(_tied(edges).distinct(), "components")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(_tied(large), "components")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
