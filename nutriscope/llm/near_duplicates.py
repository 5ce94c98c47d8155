"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from token-combination prefixes. The tokens are shingle hashes in one
global order: first the rare ones, found in no other document, then the others by hash, with
those found in many documents last. Two sets that are similar enough differ in few tokens, so
they agree on a token, or a combination of tokens, of their prefixes. Rare tokens count towards the prefix but need no
posting, as nothing can match them. For the others the prefix is extended, and pairs of
tokens are indexed, which tie far fewer unrelated documents together than single tokens
do. Only very short sets are indexed by single tokens.

Documents that share an index entry, directly or through others, form a family. A small
family is compared whole. Of a large one, a few blocks of documents are compared with all
others at a time. That links most copies to each other, and pairs that are linked already need no
comparison: index entries whose documents are all linked are dropped, and what the others
still tie together forms the families of the next turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriscope.llm.components import connected_components
from nutriscope.llm.repeats import SharedHashes, bucket_count, shared_hashes
from nutriscope.llm.storage import materialize
from nutriscope.llm.texts import chunks, gram_hashes, mix, texts_of, word_hashes

_SHORT = 16
_WHOLE_LEVEL = 8  # sets of up to 255 shingles
_BLOCK_WORDS = 500_000
_BLOCK_SETS = 512
_BROADCAST_ROWS = 500_000


class Similarity(NamedTuple):
    """Sets of ``shingle`` words link when 100 * intersection >= percent * union."""

    shingle: int = 5
    percent: int = 80


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case; a shorter text is one shingle."""
    words, starts = word_hashes([text.lower() for text in texts])
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        out.append(np.unique(gram_hashes(words[a:b], min(size, b - a))) if b > a else words[:0])
    return out


def set_key(tokens: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0].view(np.int64))


def _levels(size: int, percent: int) -> range:
    """Classes of size under which a set is indexed; two sets over the limit have at least one in common."""
    return range((percent * size // 100).bit_length(), (-(-100 * size // percent)).bit_length() + 1)


def _quarter(tokens: np.ndarray) -> np.ndarray:
    """Marks a quarter of all tokens, the same in every document."""
    return (tokens & np.uint64(3)) == 0


def _counted(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The tokens whose documents are counted: all of a small set, of others enough to tell documents apart."""
    return tokens if _levels(len(tokens), percent)[0] <= _WHOLE_LEVEL else tokens[_quarter(tokens)]


def index_entries(tokens: np.ndarray, shared: SharedHashes, percent: int) -> np.ndarray:
    """The index entries of one set; two sets over the limit have at least one in common."""
    size = len(tokens)
    spare = size - -(-percent * size // 100)  # so many tokens may be missing from a similar set
    alone, often = ~shared.has(tokens), shared.often(tokens)
    out = []
    for level in _levels(size, percent):
        rare = alone if level <= _WHOLE_LEVEL else alone & _quarter(tokens)
        missing = spare + 1 - int(rare.sum())
        if missing <= 0:
            continue
        # Tokens found in many documents come last, so that they seldom tie documents together.
        others = np.concatenate([tokens[~rare & ~often], tokens[~rare & often]])
        if 1 << level <= _SHORT:
            out.append(others[:missing])
            continue
        # Pairs are formed within groups of tokens: a group of n still has one after losing n - 2.
        group = (mix(others) % np.uint64(1 << (level - 4))).astype(np.int64)
        order = np.argsort(group, kind="stable")
        place = np.empty(len(group), dtype=np.int64)
        first = np.searchsorted(group[order], group[order])
        place[order] = np.arange(len(group)) - first
        stop = int(np.searchsorted(np.cumsum(place > 0), missing)) + 1
        used, groups = others[:stop], group[:stop]
        order = np.argsort(groups, kind="stable")
        used, groups = used[order], groups[order]
        for step in range(1, int(place[:stop].max(initial=0)) + 1):
            same = groups[step:] == groups[:-step]
            out.append(mix(used[:-step][same] * np.uint64(3) + used[step:][same] + np.uint64(level)))
    return np.unique(np.concatenate(out)) if out else tokens[:0]


def _links(sets: list[np.ndarray], percent: int, half: int | None = None) -> list[tuple[int, int]]:
    """Pairs of sets over the limit, without those that follow from others.

    With ``half``, only pairs of one of the first ``half`` sets and a later one are compared.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    if count == 2:
        common = np.array([[0, len(np.intersect1d(sets[0], sets[1], assume_unique=True))], [0, 0]])
    else:
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(count), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        new = np.append(True, tokens[1:] != tokens[:-1])
        column = np.cumsum(new) - 1
        often = np.bincount(column) > 1
        keep = often[column]
        column, owner = (np.cumsum(often) - 1)[column[keep]], owner[keep]
        common = np.zeros((count, count), dtype=np.float64)
        for low in range(0, int(often.sum()), 8192):
            a, b = np.searchsorted(column, (low, low + 8192))
            matrix = np.zeros((count, 8192), dtype=np.float32)
            matrix[owner[a:b], column[a:b] - low] = 1
            common += matrix @ matrix.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = np.triu(100 * common >= percent * union, 1)
    if half is not None:
        linked[half:] = False
        linked[:, :half] = False
    parent = list(range(count))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    out = []
    for i, j in zip(*(x.tolist() for x in np.nonzero(linked)), strict=True):
        if (a := root(i)) != (b := root(j)):
            parent[b] = a
            out.append((i, j))
    return out


def near_duplicates(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest doc_id that can be reached by links. Texts without words,
    NULL ones among them, have no shingles and link with nothing. Repeated rows come back as
    often as they are there. A document with a NULL id cannot be named: it links with nothing and
    its component is NULL. Other columns are ignored.
    """
    size, percent = similarity
    texts = texts_of(documents)
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(
        shared_hashes(texts, lambda found: (_counted(tokens, percent) for tokens in shingle_sets(found, size)), bucket_count(texts))
    )

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in chunks(batches):
            sets = shingle_sets(found, size)
            keys = [set_key(s) for s in sets]
            entries = [index_entries(s, shared.value, percent).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array([len(text.split()) for text in found], pa.int64()),
                    pa.array(entries, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "node", "n_words", "entries"],
            )

    # A node is a distinct set of shingles: exact copies are one node.
    sets = materialize(
        texts.mapInArrow(index, "doc_id long, n_shingles long, node long, n_words long, entries array<bigint>"),
        "shingle-sets",
    )
    shared.destroy()
    named = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    linked = _linked(texts, named, similarity)
    nodes = (
        named
        .groupBy("node")
        .agg(F.min("doc_id").alias("first"))
        .join(linked, "node", "left")
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    names = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(names, "component").select("node", "component_id")
    linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return sets.join(nodes, "node", "left").select(
        "doc_id", "n_shingles", F.when(linkable, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _families(postings: DataFrame) -> DataFrame:
    """(node, family): nodes tied by index entries, each entry being a star around its smallest node."""
    hubs = postings.groupBy("entry").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    edges = postings.join(hubs, "entry").where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges.distinct()).toDF("node", "family")  # each copy of a text repeats its edges


def _blocks(words: str, nodes: str) -> Column:
    """How many blocks of bounded size so many words and nodes make."""
    return F.greatest(F.ceil(F.col(words) / _BLOCK_WORDS), F.ceil(F.col(nodes) / _BLOCK_SETS), F.lit(1)).cast("int")


def _linked(texts: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """(node, component) of all nodes that are linked with others."""
    nodes = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"))
    nodes = nodes.withColumn("component", F.col("node"))
    postings = sets.select(F.explode("entries").alias("entry"), "node")
    edges, turn = None, 0
    while True:
        members = materialize(_with_pivots(nodes.join(_families(postings), "node"), turn), "families")
        found = materialize(_verified(texts, _placed(members), similarity), "links")
        edges = found if edges is None else edges.union(found)
        linked = connected_components(edges)
        # A pivot has been compared with its whole family.
        left = members.where("blocks > 1 AND pivot IS NULL")
        if left.isEmpty():
            return linked
        nodes = materialize(
            left.join(linked.withColumnRenamed("component", "linked"), "node", "left").select(
                "node", "doc_id", "n_words", F.coalesce("linked", "node").alias("component")
            ),
            "nodes",
        )
        postings = postings.join(nodes.select("node", "component"), "node").distinct()
        open_entries = (
            postings.groupBy("entry")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high")
            .select("entry")
        )
        postings = materialize(postings.join(open_entries, "entry").select("entry", "node"), "postings")
        if postings.isEmpty():
            return linked
        turn += 1


def _with_pivots(members: DataFrame, turn: int) -> DataFrame:
    """Add ``blocks``, the size of the family, and ``pivot``: the block of pivots that a node is in, or NULL.

    Only large families have pivots. The largest component of a family has none, as its nodes are
    linked to each other. Each turn takes four times as many blocks as the one before, in the end all.
    """
    parts = members.groupBy("family", "component").agg(F.sum("n_words").alias("words"), F.count("*").alias("nodes"))
    sizes = (
        parts.groupBy("family")
        .agg(
            F.sum("words").alias("words"),
            F.sum("nodes").alias("nodes"),
            F.max(F.struct("nodes", "words", "component")).alias("main"),
        )
        .withColumn("other_words", F.col("words") - F.col("main.words"))
        .withColumn("other_nodes", F.col("nodes") - F.col("main.nodes"))
        .select(
            "family",
            _blocks("words", "nodes").alias("blocks"),
            _blocks("other_words", "other_nodes").alias("others"),
            F.col("main.component").alias("main"),
        )
    )
    place = F.pmod(F.xxhash64("node", F.lit(turn)), F.col("others")).cast("int")
    chosen = (F.col("blocks") > 1) & (F.col("component") != F.col("main")) & (place < min(4**turn, 1 << 30))
    return (
        members.join(sizes, "family")
        .withColumn("pivot", F.when(chosen, place))
        .withColumn("pivots", F.when(F.col("blocks") > 1, F.least("others", F.lit(min(4**turn, 1 << 30)))))
        .select("node", "doc_id", "n_words", "family", "blocks", "pivot", "pivots")
    )


def _placed(members: DataFrame) -> DataFrame:
    """Where each node is compared: (doc_id, node, family, part, side, unit).

    The nodes of a small family are in one part, on side 0. In a large one, each block of
    pivots (side 0) meets each block of members (side 1).
    """
    units = int((members.agg(F.sum("n_words")).first()[0] or 0) // _BLOCK_WORDS) + 1
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    small = members.where("blocks = 1").withColumns({"part": F.lit(0).cast("long"), "side": F.lit(0)})
    large = members.where("blocks > 1")
    pivots = large.where("pivot IS NOT NULL").withColumns(
        {"each": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "side": F.lit(0)}
    )
    pivots = pivots.withColumn("part", F.col("each").cast("long") * F.col("pivots") + F.col("pivot")).drop("each")
    others = large.withColumns({"each": F.explode(F.sequence(F.lit(0), F.col("pivots") - 1)), "side": F.lit(1)})
    others = others.withColumn("part", block * F.col("pivots") + F.col("each")).drop("each")
    unit = F.when(F.col("blocks") == 1, F.pmod("family", F.lit(units))).otherwise(F.xxhash64("family", "part"))
    placed = small.unionByName(pivots).unionByName(others).withColumn("unit", unit)
    return placed.select("doc_id", "node", "family", "part", "side", "unit")


def _verified(texts: DataFrame, placed: DataFrame, similarity: Similarity) -> DataFrame:
    """Edges (a, b) between similar nodes that are placed in the same part."""
    if placed.count() <= _BROADCAST_ROWS:
        placed = F.broadcast(placed)
    # Documents may share an id: only a text with the node's own shingles stands for it.
    wanted = texts.join(placed, "doc_id")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("family", "ascending"), ("part", "ascending"), ("side", "ascending")])
        family, part, side, node = (np.asarray(rows.column(c)) for c in ("family", "part", "side", "node"))
        found = shingle_sets(rows.column("text").to_pylist(), similarity.shingle)
        own = [set_key(tokens) == name for tokens, name in zip(found, node.tolist(), strict=True)]
        found = [tokens for tokens, fits in zip(found, own, strict=True) if fits]
        family, part, side, node = (x[own] for x in (family, part, side, node))
        edges = np.flatnonzero((np.diff(family) != 0) | (np.diff(part) != 0)) + 1
        a, b = [], []
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(family)], strict=True):
            if stop - start > 1:
                half = int((side[start:stop] == 0).sum()) if side[stop - 1] else None
                for i, j in _links(found[start:stop], similarity.percent, half):
                    a.append(node[start + i])
                    b.append(node[start + j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return wanted.groupBy("unit").applyInArrow(compare, "a long, b long")
