"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def made_text(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


def edited(text: str, every: int) -> str:
    """The text with one word in ``every`` changed."""
    return " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(text.split(" ")))


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    base = [made_text(k, 60 + k) for k in range(12)]
    return [
        *enumerate(base),
        (20, base[0]),  # an exact copy
        (21, edited(base[1], 50)),  # near copies of different degrees
        (22, edited(base[1], 9)),
        (23, f"{base[2][:200]} {base[3]}\n\n{base[4]}"),  # passages of others
        (24, None), (25, ""), (26, " \t\n"), (27, "one"), (28, "two words"), (29, "Two  WORDS"),
        (30, made_text(99, 9000)),  # a long text
        (31, "same " * 300), (32, "  héllo wörld — 漢字 😀 <|endoftext|>  x"),
    ]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows in several partitions, with columns whose names the operators use inside."""
    made = spark.createDataFrame([(i, t, "xx" if i % 2 else None, i) for i, t in rows], "doc_id long, text string, lang string, n long")
    return made.selectExpr("*", "'a' spans", "'b' row", "1 component", "2 part", "3 ids", "4 node").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
