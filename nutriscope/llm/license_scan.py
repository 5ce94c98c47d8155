"""License phrases and notices in documents, found by votes on diagonals.

Every run of a few words of a document is joined with the places that hold the same run in
known notices. All runs of a copied notice lie on one diagonal: their place in the document
minus their place in the notice is the same. Words left out or added move the rest to a diagonal
nearby. Diagonals are counted, neighbouring ones merged, and what they cover of the notice
decides whether it was found. All of it is built from Spark's own column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriscope.llm.texts import lower_letters

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END = "\0"  # stands after the last word; no word holds it
_RUN = 3
_MOST_WORDS = 100_000


class Notice(NamedTuple):
    """A text to look for: small letters and digits, one space between words.

    ``least`` is the share of its runs that a document must hold.
    """

    label: str
    text: str
    least: float = 0.7


# Phrases that are found word for word.
PHRASES = (
    Notice("cc-by", "cc by", 1.0),
    Notice("gpl", "general public license", 1.0),
    Notice("reserved", "all rights reserved", 1.0),
)

# Names of licenses, and the opening words of their usual notices.
NOTICES = (
    Notice("apache", "apache license", 1.0),
    Notice("bsd", "bsd license", 1.0),
    Notice("cc-by-nc", "cc by nc", 1.0),
    Notice("cc-by-nd", "cc by nd", 1.0),
    Notice("cc-by-sa", "cc by sa", 1.0),
    Notice("creative-commons", "creative commons attribution", 1.0),
    Notice("mit", "mit license", 1.0),
    Notice("mozilla", "mozilla public license", 1.0),
    Notice(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ),
    Notice("mozilla", "this source code form is subject to the terms of the mozilla public license"),
    Notice("public-domain", "this is free and unencumbered software released into the public domain"),
)


def _runs(df: DataFrame, words: str) -> DataFrame:
    """``df`` with one row per run of two and of three words: its hash as ``run``, its place as ``at``.

    The place after the last word has one run of three too, so that no row of ``df`` is lost.
    """
    shifted = [F.slice(words, i, F.size(words)) for i in range(1, _RUN + 1)]
    places = df.select(*(c for c in df.columns if c != words), F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    parts = [F.col(f"w.{i}") for i in range(_RUN)]
    hashes = [F.xxhash64(F.lit(size), *parts[:size]) for size in range(2, _RUN + 1)]
    return places.withColumn("run", F.explode(F.array(*hashes))).drop("w")


def _indexed(df: DataFrame, notices: tuple[Notice, ...]) -> DataFrame:
    """(run, notice, place): where each run lies in which notice; notice -1 is the end of a document."""
    if sum(len(n.text.split()) for n in notices) > _MOST_WORDS:
        raise ValueError(f"notices of more than {_MOST_WORDS} words in all")
    rows = F.array(*(F.struct(F.lit(i).alias("notice"), F.lit(n.text).alias("text")) for i, n in enumerate(notices)))
    one = df.sparkSession.range(1)
    words = one.select(F.inline(rows)).select(
        "notice", F.least(F.size(F.split("text", " ")), F.lit(_RUN)).alias("size"), F.split("text", " ").alias("words")
    )
    # A run is hashed with its size, so short phrases are indexed by runs of two, others by runs of three.
    sized = F.when(F.col("size") == 2, F.xxhash64(F.lit(2), F.get("words", F.col("i")), F.get("words", F.col("i") + 1)))
    sized = sized.otherwise(F.xxhash64(F.lit(3), *(F.get("words", F.col("i") + k) for k in range(_RUN))))
    found = words.withColumn("i", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size")))).select(
        sized.alias("run"), "notice", F.col("i").alias("place")
    )
    end = one.select(F.xxhash64(F.lit(_RUN), F.lit(_END)).alias("run"), F.lit(-1).alias("notice"), F.lit(0).alias("place"))
    return found.union(end)


def _by_notice(notices: tuple[Notice, ...], value: list) -> Column:
    """The value of the row's notice."""
    return F.get(F.array(*map(F.lit, value)), F.col("notice"))


def scan_notices(documents: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """(doc_id, n_words, spans) for every document.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as small letters.
    ``spans`` lists what was found as (start, end, notice, label, coverage), in this order: words
    [start, end), the notice's place in ``notices``, and the share of its runs that is there. Each place of a notice
    that must be there whole is a span of its own.

    A NULL or empty text has no words and no spans. Repeated rows come back as often as they are
    there, NULL ids too. Other columns are ignored.
    """
    if any(len(n.text.split()) < 2 for n in notices):
        raise ValueError("a notice has two words or more")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(lower_letters(text), _NO_WORD), "")
    # Rows with equal ids and texts give equal results, so they are counted together.
    rows = documents.select("doc_id", F.xxhash64(text).alias("content"), words.alias("words")).select(
        "doc_id", "content", F.size("words").alias("n_words"), F.array_append("words", _END).alias("words")
    )
    document = ["doc_id", "content", "n_words"]
    hits = _runs(rows, "words").join(F.broadcast(_indexed(documents, notices)), "run")

    lengths = [len(n.text.split()) for n in notices]
    runs = [length - min(length, _RUN) + 1 for length in lengths]
    masks = range(-(-max(runs) // 64))
    seen = [
        F.bit_or(
            F.when(F.expr("place div 64") == i, F.expr("shiftleft(1L, place % 64)")).otherwise(F.lit(0).cast("long"))
        ).alias(f"seen{i}")
        for i in masks
    ]
    diagonals = hits.groupBy(*document, "notice", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("copies"), F.min("at").alias("start"), F.max("at").alias("last"), *seen
    )
    # Neighbouring diagonals are one copy of a notice with a few words more or less.
    ordered = Window.partitionBy(*document, "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(ordered) > _by_notice(notices, [n // 8 for n in lengths])
    merged = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("copy", F.sum("new").over(ordered))
        .groupBy(*document, "notice", "copy")
        .agg(
            F.max("copies").alias("copies"),
            F.min("start").alias("start"),
            F.max("last").alias("last"),
            *(F.bit_or(f"seen{i}").alias(f"seen{i}") for i in masks),
        )
    )
    covered = sum((F.bit_count(f"seen{i}") for i in masks[1:]), F.bit_count("seen0")) / _by_notice(notices, runs)
    end = F.col("last") + _by_notice(notices, [min(length, _RUN) for length in lengths])
    found = (
        (covered >= _by_notice(notices, [float(n.least) for n in notices]))
        & (end - F.col("start") <= _by_notice(notices, [length + length // 2 for length in lengths]))
    )
    span = F.struct(
        F.col("start"),
        end.alias("end"),
        "notice",
        _by_notice(notices, [n.label for n in notices]).alias("label"),
        covered.alias("coverage"),
    )
    return (
        merged.groupBy(*document)
        .agg(
            F.max(F.when(F.col("notice") < 0, F.col("copies"))).alias("copies"),
            F.array_sort(F.collect_list(F.when((F.col("notice") >= 0) & found, span))).alias("spans"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "spans")
    )
