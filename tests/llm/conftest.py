"""Small documents that the tests make up, with nulls, repeats, ties and clashing extra columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, spans string, part int"
PASSAGE = "every good boat needs a patient crew and a dry place to sleep when the rain comes down hard"


def sentence(rng: random.Random, words: int) -> str:
    """Made-up prose over a few hundred different words."""
    return " ".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice("bdklmnrt") + rng.choice(["", "e", "ing", "er"]) for _ in range(words))


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    article = sentence(rng, 120)
    changed = article.replace(" ", " new ", 1)
    rows = [(i, f"{sentence(rng, 40)}\n{sentence(rng, 30)}") for i in range(20)]
    rows += [(30, article), (31, article), (32, changed), (33, f"{sentence(rng, 30)} {PASSAGE.upper()} {sentence(rng, 5)}")]
    rows += [(34, None), (35, ""), (36, " \n\t"), (37, "ab"), (38, "é " * 30), (39, sentence(rng, 9000))]
    rows += [(40, f"{PASSAGE}. {sentence(rng, 20)}"), (None, sentence(rng, 25)), (None, None), (41, "a" * 300), (41, "a" * 300)]
    return rows


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None, f"host{(i or 0) % 3}" if i != 5 else None, None, 1, "x", 2) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
