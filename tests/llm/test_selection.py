"""Quality rules, toxicity, main text of pages and vector search."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from nutriscope.llm import html_text, jobs, quality_rules, toxicity, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text: str | None) -> tuple:
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for k, w in enumerate(windows) if often[w] > 1 for j in range(k, k + 8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered), failed


def test_measures_equal_a_plain_count(documents, rows, no_documents):
    got = quality_rules.judge(documents)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got.collect()) == Counter((i, *_measures(t)) for i, t in rows)
    assert got.where("base_failed AND kept").count() == 0
    assert quality_rules.judge(no_documents).count() == 0
    assert "Python" not in got._jdf.queryExecution().toString()


def test_rules_keep_prose_and_reject_junk(spark):
    prose = "The house on the hill was sold in the spring and the new owners of it are from the north. " * 1
    more = "They have a garden with old trees, and by the end of the year it is full of apples."
    rows = [(1, prose + more), (2, (prose + more).upper()), (3, " | ".join(more.split() * 2)), (4, "qwx zvy " * 3 + "pqr " * 20)]
    kept = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).where("kept")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_stop_words_are_not_asked_of_other_alphabets(spark):
    russian = "Дом на холме был продан весной, и его новые владельцы приехали с севера страны вместе с детьми. "
    rows = [(1, russian + "В саду растут старые яблони, а осенью там много яблок и груш."), (2, "qwx zvy prt " * 3 + " ".join(f"w{i}x" for i in range(30)))]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in judged} == {1: True, 2: False}


def test_a_short_line_said_twice_does_not_reject_a_long_text(spark):
    line = "The house on the hill was sold in the spring, and the new owners of it are from the north of the country."
    rows = [(1, f"On houses\n{line}\nOn houses"), (2, f"On houses\n{line}\n{line}\nThe end of it")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"))
    passed = judged.where(quality_rules.passes()).collect()
    assert [r.doc_id for r in passed] == [1]


def test_toxicity_on_texts_that_were_not_learned_from(spark):
    # Made-up texts: "vile" words mark the toxic ones.
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(1500):
        toxic = i % 5 == 0
        words = [rng.choice(plain) for _ in range(40)] + [f"vile{rng.randrange(9)}" for _ in range(4 * toxic)]
        texts.append((i, " ".join(words)))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*texts, (5000, None), (5001, "")], "doc_id long, text string")
    model = jobs.toxicity_classifier(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = toxicity.score(docs, model).where(jobs.held_out(F.col("doc_id")) | (F.col("doc_id") >= 5000)).collect()
    right = [r.predicted == int(r.doc_id % 5 == 0) for r in got if r.doc_id < 5000]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.predicted for r in got if r.doc_id >= 5000] in ([0, 0], [0])
    none = toxicity.learn(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, none).where("predicted = 1").count() == 0


def test_toxic_labels_alone_leave_clean_texts_alone(spark):
    # Made-up texts as above; a tenth is toxic, and no clean text has a label.
    rng = random.Random(8)
    plain = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join([*(rng.choice(plain) for _ in range(40)), *(f"vile{rng.randrange(9)}" for _ in range(4 * (i % 10 == 0)))])) for i in range(3000)]
    rows += rows[:50]  # repeated rows
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, ids string, score int")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 3000, 20)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.learn(docs, labels)).collect()
    assert len(got) == len(rows)
    clean = [r.predicted for r in got if r.doc_id % 10]
    toxic = [r.predicted for r in got if r.doc_id % 10 == 0]
    assert sum(clean) <= 0.05 * len(clean) and sum(toxic) >= 0.9 * len(toxic)


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>On apples &amp; pears</h1><p>The apple is the fruit of a tree, and it is eaten in <b>many</b> parts of the world.
<p>Short one.</p><div class="ad">Buy now the best of all!</div><p>It was grown for&nbsp;a long time in the gardens of the
north, and the trees are old.</p></article><aside>Related</aside><form><p>Your name</form>
<section id="comments"><p>I like the apples in this text, and the pears are good.</p></section><footer>&copy; X</footer></body>"""


def test_main_text_of_a_page(spark):
    want = (
        "On apples & pears The apple is the fruit of a tree, and it is eaten in many parts of the world. Short one. "
        "It was grown for a long time in the gardens of the north, and the trees are old."
    )
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>"), (5, "<nav>only a menu"), (6, "just text"), (7, "<a <b"), (1, PAGE)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert sorted((r.page_id, r.text) for r in got.collect())[:2] == [(1, want)] * 2
    assert {r.page_id: r.text for r in got.collect() if r.page_id in (2, 3, 4, 5, 6)} == {2: "", 3: "", 4: "", 5: "", 6: "just text"}


def test_names_of_layout_do_not_hide_the_text():
    text = "The apple is the fruit of a tree, and it is eaten in many parts of the world by all who like it."
    for name in ("content has-sidebar", "no-sidebar", "site-header", "widget"):
        page = f'<div class="{name}"><article><p>{text}</p><div class="ad">Buy it now!</div></article></div>'
        assert html_text.main_text(page) == text
    page = f'<p>{text}</p><p>{text}</p><h2 id="search">Search</h2><section id="discussion"><p>{text}</p></section>'
    assert html_text.main_text(page) == f"{text} {text} Search {text}"
    for name in ("sidebar", "site-footer", "related-posts", "cookie-notice", "comment-list"):
        assert html_text.main_text(f'<p>{text} {text}</p><div class="{name}"><p>{text}</p></div>') == f"{text} {text}"


def test_no_element_around_the_article_hides_it():
    story = "The apple is the fruit of a tree, and it is eaten in many parts of the world by all who like it."
    rest = '<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy it now, it is the best of all!</div>'
    comments = f'<section class="comments"><article class="comment"><p>{story} {story} {story}</p></article></section>'
    article = f"<article><h1>On apples</h1><p>{story}</p></article>"
    for around in ('<form action="/">{}</form>', '<div class="page comments">{}</div>', '<div class="subscribe-page">{}</div>'):
        page = "<html><head><meta charset=utf-8><body>" + around.format(rest + article) + "<footer>The end of it</footer>"
        assert html_text.main_text(page) == f"On apples {story}", around
    assert html_text.main_text(f"<form><div>{rest}<p>{story}</p></div></form>") == story
    assert html_text.main_text(f'<nav><a href="/">Home</a><a href="/x">More</a>{article}') == f"On apples {story}"
    assert html_text.main_text(f'<div><nav><a href="/">Home</a></div>{article}') == f"On apples {story}"
    assert html_text.main_text(article + comments) == f"On apples {story}"


def test_headings_and_links_of_the_article_stay():
    story = "The apple is the fruit of a tree, and it is eaten in many parts of the world by all who like it."
    page = (
        f'<header><a href="/">Site</a></header><article><header><h1>On apples</h1></header><p>{story}</p>'
        f'<h2><a href="#s">Sources</a></h2><ul><li><a href="/a">A book of apples</a><li><a href="/b">Trees</a></ul></article>'
    )
    assert html_text.main_text(page) == f"On apples {story} Sources A book of apples Trees"


def test_a_very_long_page_and_an_old_text_column(spark):
    story = "The apple is the fruit of a tree, and it is eaten in the world. "
    page = "<body>" + f"<div><p>{story}</p></div>" * 20_000
    rows = [(1, page, "old")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r.text for r in got] == [(story * 20_000).strip()]


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8))
    vectors[100:220] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [1.0] * 7 + [None]), (1040, [float("nan")] * 8), (1060, [float("inf")] * 8), (1080, []), (1100, [1.0] * 3)]
    df = vector_search.scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, e array<double>"), "vec_id", "e", 64)
    whole = np.floor(64 * vectors)
    want = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:15]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    got = vector_search.top_k(df, F.col("vec_id") % 20 == 0, 15, block=7)
    assert sorted(map(tuple, got.collect())) == want
    few = vector_search.top_k(df.where("vec_id < 4"), F.col("vec_id") == 0, 15)
    assert few.count() == 3
    assert vector_search.top_k(df.limit(0), F.lit(True), 3).count() == 0
