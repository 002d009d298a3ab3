"""Small document tables with odd rows."""

from __future__ import annotations

import os
import random

import pytest


SCHEMA = "doc_id long, text string, lang string, n_lines string, words int, hash string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts: copies, near-copies, shared lines, odd white space, empty and long ones."""
    random.seed(7)
    word = lambda: "".join(random.choice("abcdeÉß漢") for _ in range(random.randint(1, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    long = line(6000)
    made = [line(40) for _ in range(30)] + [long, long.replace(" a ", " b ", 1), long + " end"]
    made += ["Shared LINE \t", " shared line", "x\nshared line\ny\n", "\n\n", "", "   ", "a\x0bb\x85c　d", "One word"] * 2
    return [*enumerate(made, 5), (1, None), (2, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "xx", "clash", 1, None) for i, t in texts]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
