"""Stages of the corpus pipeline on rows whose columns have names that operators use too."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_of_any_name(spark):
    # Made-up texts: a good one, one that repeats it and goes on, a copy, an empty one and none.
    first = "The house on the hill was sold in the spring, and the new owners of it are from the north of the country."
    more = "They have a garden with old trees, and by the end of the year it is full of red and yellow apples for all."
    texts = [first, f"{first} {more}", first, "", None]
    rows = [(i, text, f"w{i}", f"s{i}", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, starts string, n_chars int")
    good = corpus_pipeline.quality(spark, docs, "")
    assert good.schema == docs.schema
    assert sorted(map(tuple, good.collect())) == rows[:3]
    left = corpus_pipeline.without_repeats(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [rows[0][:4] + (len(first),), (1, more, "w1", "s1", len(more))]
