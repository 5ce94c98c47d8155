"""License phrases and notices against a plain search of each text."""

from __future__ import annotations

import re
import string
from collections import Counter

from nutriscope.llm import license_scan
from nutriscope.llm.license_scan import NOTICES, PHRASES, Notice

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MIT = next(notice.text for notice in NOTICES if notice.label == "mit" and len(notice.text) > 50)

# Made-up texts around license phrases.
TEXTS = [
    "CC BY cc-by, cc by\ncc  BY.",
    "General Public License; ALL RIGHTS RESERVED. All rights, reserved all rights",
    "general public licenseé is another word",
    "general public",
    "cc",
    "by cc",
    "word " * 300 + "all rights reserved " * 50,
]


def _places(text: str | None) -> tuple:
    words = WORD.findall((text or "").translate(SMALL))
    found = []
    for number, notice in enumerate(PHRASES):
        phrase = notice.text.split()
        found += [(i, number) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    return len(words), tuple(sorted(found))


def test_phrases_are_found_at_every_place(spark, documents, rows):
    more = [(1000 + i, text) for i, text in enumerate(TEXTS)] * 2
    both = documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    scanned = license_scan.scan_notices(both, PHRASES)
    got = Counter((r.doc_id, r.n_words, tuple((s.start, s.notice) for s in r.spans)) for r in scanned.collect())
    assert got == Counter((i, *_places(text)) for i, text in [*rows, *more])
    assert "Python" not in scanned._jdf.queryExecution().toString()


def test_a_notice_with_changed_words_is_one_span(spark):
    changed = MIT.replace("free of charge ", "").replace("copy of this", "new copy of this")
    rows = [(1, f"some code {MIT} more"), (2, f"{changed} {MIT}"), (3, " ".join(reversed(MIT.split()))), (4, MIT[: len(MIT) // 2])]
    scanned = license_scan.scan_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [(s.label, s.start, s.end) for s in r.spans] for r in scanned.collect()}
    length = len(MIT.split())
    assert spans[1] == [("mit", 2, 2 + length)]
    assert spans[2] == [("mit", 0, length - 2), ("mit", length - 2, 2 * length - 2)]
    assert spans[3] == spans[4] == []


def test_long_notices_and_no_documents(spark, no_documents):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text.upper()), (2, text[:-300])]
    scanned = license_scan.scan_notices(spark.createDataFrame(rows, "doc_id long, text string"), (Notice("long", text, 0.9),))
    assert {r.doc_id: [s.coverage for s in r.spans] for r in scanned.collect()} == {1: [1.0], 2: []}
    assert license_scan.scan_notices(no_documents).count() == 0
