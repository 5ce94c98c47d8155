"""Quality rules: a table of thresholds compiled into one Spark projection.

The measures of a text are lengths, symbols, stop words and line ratios. They are built
from Spark's own column functions only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "das den der die ein eine für ist mit nicht sich und von zu "
    "dans de des du elle en est et la le les pour que qui sur un une "
    "con del el los las no para por se su"
).split()


# A letter that none of these languages has, with the rest of its word.
_OTHER_LETTERS = r"[\p{L}&&[^A-Za-z\u00AA\u00BA\u00C0-\u00FF\u0152\u0153\u0178\u1E9E]][^\x20\x09-\x0D]*"


class Rule(NamedTuple):
    """Keeps texts whose measure lies within the limits; None leaves a side open."""

    name: str
    numerator: str
    denominator: str | None
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbol_ratio", "n_symbols", "n_words", None, 0.25),
    Rule("stop_word_ratio", "n_stop_words", "n_listed_words", 0.02, None),
    Rule("duplicate_line_ratio", "dup_line_chars", "line_chars", None, 0.3),
    Rule("capital_run_ratio", "n_capital_runs", "n_words", None, 0.4),
)


def measure(documents: DataFrame, text_column: str = "text", window: int = 8) -> DataFrame:
    """One row per document with the measures that rules refer to; other columns are kept.

    - n_words, word_chars: words and the code points in them
    - n_symbols: characters of ``#*$%&|<>``
    - n_lines, n_dup_lines: lines with a word, and those equal to an earlier line
    - line_chars, dup_line_chars: code points in these lines, so that a short line said twice
      weighs little beside a long paragraph
    - n_repeat_words: words in windows of ``window`` words found twice or more in the text
    - n_stop_words, n_capital_runs: function words, and runs of two or more capitals A-Z
    - n_listed_words: n_words, but 0 where most words have letters unknown to the languages whose
      function words are listed, such as Cyrillic ones

    A NULL or empty text has 0 in all of them. Existing columns of these names are replaced.
    """
    text, words, hashes, lines = "__text", "__words", "__hashes", "__lines"
    ordered, starts = "__ordered", "__starts"
    # Each array below is used more than once by the next step. Spark then computes it once per
    # row; it would put an array used once into the loop that reads it.
    last = F.size("__word_hashes") - window + 1
    out = (
        documents.withColumn(text, F.coalesce(F.col(text_column).cast("string"), F.lit("")))
        .withColumn(words, F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""))
        .withColumn(lines, F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("__word_hashes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(
            hashes,
            F.when(
                last > 1,
                F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("__word_hashes", i, window))),
            ).otherwise(F.array().cast("array<bigint>")),
        )
        # Texts without a repeated window skip the sort.
        .withColumn(
            ordered,
            F.when(
                F.size(F.array_distinct(hashes)) < F.size(hashes),
                F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
        )
        .withColumn(
            starts,
            F.array_sort(
                F.transform(
                    F.filter(
                        ordered,
                        lambda x, j: ((j > 0) & (F.get(ordered, F.greatest(j - 1, F.lit(0)))["h"] == x["h"]))
                        | F.coalesce(F.get(ordered, j + 1)["h"] == x["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
    )
    covered = F.transform(
        starts,
        lambda p, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - p, F.lit(window))).cast("long"),
    )
    # Spark copies a filter's columns down to the scan, and with them the loops above, once for
    # each use. It does not where a column is not deterministic; this one always adds 0.
    nothing = F.floor(F.rand()).cast("int")
    measures = {
        "n_words": F.size(words) + nothing,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "line_chars": F.length(F.array_join(lines, "")),
        "dup_line_chars": F.length(F.array_join(lines, "")) - F.length(F.array_join(F.array_distinct(lines), "")),
        "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_capital_runs": F.regexp_count(text, F.lit("[A-Z]{2,}")),
        # Few texts have a character beyond U+00FF, so few are searched for other letters.
        "n_listed_words": F.when(
            F.col(text).rlike(r"[^\x00-\xFF]") & (2 * F.regexp_count(text, F.lit(_OTHER_LETTERS)) > F.size(words)), 0
        ).otherwise(F.size(words)),
    }
    return out.withColumns({name: value.cast("long") for name, value in measures.items()}).drop(
        text, words, hashes, lines, ordered, starts, "__word_hashes"
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the measures of a row satisfy every rule; a ratio over 0 passes."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(rule.numerator)
        if rule.denominator:
            value = F.try_divide(value, F.col(rule.denominator))
        if rule.least is not None:
            verdict &= F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict &= F.coalesce(value <= rule.most, F.lit(True))
    return verdict


def judge(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows. Such
    texts, NULL and empty ones among them, are not kept; the others are if they pass the rules.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measure(documents, text_column)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & passes(rules))
    )
