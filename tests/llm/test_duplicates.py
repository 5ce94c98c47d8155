"""Duplicate detection against plain comparisons of all texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from nutriscope.llm import components, repeats
from nutriscope.llm import near_duplicates as module
from nutriscope.llm.components import connected_components
from nutriscope.llm.near_duplicates import Similarity, near_duplicates
from nutriscope.llm.passages import duplicate_spans, remove_duplicate_spans
from nutriscope.llm.repeats import shared_hashes
from nutriscope.llm.texts import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50)])
def test_groups_equal_those_of_all_pairs(documents, rows, no_documents, similarity):
    size, percent = similarity
    sets = {}
    for i, text in rows:
        words = [w.translate(CAPITALS) for w in WORD.findall(text or "")]
        sets[i, text] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i, _ in sets if i is not None}
    named = [(i, s) for (i, _), s in sets.items() if i is not None and s]
    changed = True
    while changed:
        changed = False
        for i, a in named:
            for j, b in named:
                if group[i] > group[j] and 100 * len(a & b) >= percent * len(a | b):
                    group[i], changed = group[j], True
    want = Counter((i, len(sets[i, t]), group.get(i)) for i, t in rows)
    assert Counter(map(tuple, near_duplicates(documents, similarity).collect())) == want
    assert near_duplicates(no_documents, similarity).count() == 0


def test_a_large_family_is_not_copied_for_each_of_its_blocks(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):  # near copies that all differ; every tenth differs too much to be linked
        copy = list(base)
        for k in rng.sample(range(300), 1) if i % 10 else range(i % 7, 300, 30):
            copy[k] = f"x{i}"
        rows.append((i, " ".join(copy)))
    sent = []
    verified = module._verified
    monkeypatch.setattr(module, "_BLOCK_SETS", 10)
    monkeypatch.setattr(module, "_verified", lambda t, placed, s: sent.append(placed.count()) or verified(t, placed, s))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(296)} for _, t in rows]
    group = list(range(400))
    for i in range(400):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))
    assert len(set(group)) > 10
    assert sum(sent) < 10 * len(rows)  # every two blocks would take 40 rows for each document


def test_short_texts_made_of_common_phrases_are_not_compared(spark, monkeypatch):
    rng = random.Random(4)
    phrases = [" ".join(f"p{i}w{k}" for k in range(5)) for i in range(40)]
    texts = [" ".join(rng.sample(phrases, 6)) for _ in range(400)]
    texts.append(texts[7] + " end")
    sent = []
    verified = module._verified
    monkeypatch.setattr(module, "_verified", lambda t, placed, s: sent.append(placed.count()) or verified(t, placed, s))
    got = near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), Similarity(3, 90))
    assert {r.doc_id: r.component_id for r in got.collect()} == {**{i: i for i in range(400)}, 400: 7}
    assert sum(sent) < 100  # with the phrases alone in common, most texts would be compared


def test_distinct_documents_without_an_id_or_with_a_shared_one(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, c), (None, d), (None, d)]
    got = corpus_pipeline.distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, got.collect())) == Counter([(1, a), (1, b), (3, c), (None, d)])


def test_passages_of_earlier_documents_go(documents, rows, no_documents):
    window, first = 13, {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    want = Counter()
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone) if gone else text
        want[i, kept, len(words), len(gone)] += 1
    got = remove_duplicate_spans(documents.drop("n_words"))
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == want
    assert got.columns == ["doc_id", "text", "ids", "node", "n_words", "n_removed"]
    assert duplicate_spans(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_a_node_in_many_edges_leaves_a_task_once(spark, monkeypatch):
    edges = spark.createDataFrame([(100 + i, k) for k in range(20) for i in range(100)], "a long, b long")
    sent, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: sent.append(df.count()) or write(df, name))
    got = connected_components(edges.repartition(20, "b")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in (*range(20), *range(100, 200))]
    assert sent[0] < 400  # one row for each node and task would be more than 1,000


def test_shared_hashes_send_rows_in_proportion_to_the_hashes(spark, monkeypatch):
    hashes = [np.unique(mix(np.array([i, i + 1, 5000 + i // 50], np.uint64))) for i in range(0, 400, 2)]
    texts = spark.createDataFrame([(i, str(i).encode()) for i in range(200)], "doc_id long, text binary").repartition(4)
    sent = []
    grouped = type(texts).groupBy
    monkeypatch.setattr(type(texts), "groupBy", lambda df, *keys: sent.append(df.count()) or grouped(df, *keys))
    found = shared_hashes(texts, lambda some: (hashes[int(text)] for text in some), 1 << 16)
    assert sum(sent) <= 600  # every bucket of every task would be 262,144
    every = np.concatenate(hashes)
    once, counts = np.unique(every, return_counts=True)
    assert found.has(once[counts > 1]).all()
    assert not found.has(once[counts == 1]).any()
    assert found.often(once[counts >= 8]).all()
    assert not found.often(once[counts < 8]).any()


def test_shared_hashes_take_four_bytes_each():
    hashes = np.unique(mix(np.arange(10_000, dtype=np.uint64)))
    lists = repeats._lists(hashes, 64)
    assert lists.values.nbytes == 4 * len(hashes)
    again = [repeats._whole(np.asarray(part.values), bucket, 64) for bucket, part in enumerate(lists)]
    kept = np.uint64(64 - 38)  # the bucket's 6 bits and 32 more
    assert (np.concatenate(again) == hashes >> kept << kept).all()
