"""Small documents made up for the tests.

The rows hold NULL and empty texts, repeated rows, blanks of every kind, ties, and columns whose names the
operators use themselves.
"""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, key string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "ti", "Su") for b in ("ra", "n", "s.", "vo")]
    texts = ["".join(draw.choice(words) + draw.choice(" \n  \t") for _ in range(size)) for size in range(1, 240, 6)]
    passage = " ".join(draw.choices(words, k=60))
    texts += [f"{texts[9]} {passage}", f"{passage}\n{texts[12]}", texts[20], texts[20], texts[30] + "x"]
    texts += [None, "", " \n\t", "one", "no break", "same " * 300, "<|endoftext|> as plain text"]
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, "xx", [None, "b", "a", "ä"][i % 4], 1, 0.5, "k") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)  # one row stands twice


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
