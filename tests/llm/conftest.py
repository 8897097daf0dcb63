"""Small documents, made up for these tests: nulls, blanks, long texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, key string, name string, hub long, words string, n long"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéstr") for _ in range(draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    long = sentence(1, 6000)
    base = sentence(2, 200)
    edited = base.split()
    edited[90] = "changed"
    return {
        0: None, 1: "", 2: "  \n\t ", 3: "one", 4: "It's  three words", 5: base, 6: base, 7: " ".join(edited), 8: base.upper(),
        9: long, 10: long, 11: long + " end", 12: "🙂 naïve ΑΣ 日本語 <|endoftext|> x", 13: sentence(3, 200), 14: "aaaa" * 500, 15: "",
        16: sentence(4, 80) + " " + sentence(5, 70), 17: sentence(6, 60) + " " + sentence(5, 70) + " " + sentence(7, 30),
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, None, "x", 1, "w", 2) for i, t in odd_texts.items()], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
