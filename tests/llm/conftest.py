"""Rows made up for the tests of the corpus operators."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")])
)

SCHEMA = "doc_id long, text string, n_words string, ids int, node string"


def _random_texts() -> list[str]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    out = []
    for i in range(40):  # near copies of one text, some closer than others
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(" ".join(copy))
    passage = " ".join(base[20:60])
    for _ in range(20):
        out.append(" ".join(rng.choice(words) for _ in range(60)) + " " + passage)
    return out


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    texts = [
        None,
        "",
        "  \t\n ",
        "one",
        "one two",
        "One TWO",
        "a  b   c \n\n d",
        "it's we'll DON'T stop... 12 345 !?",
        "café café İI ß 日本語 \U0001f600",
        "no break   wide   x",
        "<|endoftext|> inside <|startoftext|>x",
        "<|ENDOFTEXT|> is no special string",
        "J\u030c T\u0308 capitals that join no mark",
        "a\0b \0 aaaaa \u0085 \u3000",
        "x" * 3000,
        "same line here\nsame line here\nother",
        "long " * 5000,
        *_random_texts(),
    ]
    out = [(i * 3, text) for i, text in enumerate(texts)]
    return [*out, out[3], out[20], out[20], (None, "without an id"), (None, None)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with other columns, whose names operators use too."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
