"""Small invented documents: near and exact copies, shared lines, odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    parts = ["tra", "lo", "mi", "ven", "és", "ka", "der", "un", "pi", "sol", "ñu", "ret"]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="session")
def rows():
    """Rows made up for the tests."""
    rng = random.Random(7)
    texts = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    for k in range(0, 30, 3):  # near copies: some words changed
        words = texts[k].split(" ")
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(["xx", "Ya!", "zz"])
        texts.append(" ".join(words))
    texts += texts[:5]
    texts += [None, "", " ", "\n\n", "a", "A b", "a b", "word " * 400, "é" * 300, "<|endoftext|> a  b\t\tc \n d ", "1 2 3 *** ###", "🎉 ▁x"]
    texts.append("\n".join(sentence(rng, 30) for _ in range(200)))
    out = [(k, t, rng.choice(["aa", "bb", None]), rng.choice(["h1", "h1", "h2", None]), len(t or "")) for k, t in enumerate(texts)]
    return rng.sample(out, len(out))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with further columns named like the operators' own."""
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "1 AS row", "2 AS id", "'x' AS kept", "3 AS n_words", "4 AS line_id", "5 AS gram").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
