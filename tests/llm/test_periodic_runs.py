"""Runs of repeated phrases against a plain search."""

from __future__ import annotations

import random

import pytest

from mobiflux.llm import jobs, periodic_runs


def plain_runs(words, min_length, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k + period - start >= max(min_length, min_periods * period):
                found.setdefault((start, k + period - start), period)
            k += 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test, most of them repeating something."""
    rng = random.Random(2)
    found = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "\u00a0 \u00a0 x", "w " * 3000, "a b " * 8 + "a a " * 5]
    for _ in range(300):
        words = rng.choices("abcé"[: rng.randint(2, 4)], k=rng.randint(0, 25))
        phrase = rng.choices("abcde", k=rng.randint(1, 6))
        words[len(words) // 2 : 0] = (phrase * 12)[: rng.randint(0, 60)]
        found.append(rng.choice([" ", "\n", " \t "]).join(words))
    return found


@pytest.mark.parametrize("least", [(6, 4), (2, 2)])
def test_runs_equal_a_plain_search(spark, texts, least):
    rows = [(k if k % 7 else None, t, 1, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string").coalesce(1)
    found = periodic_runs.find_runs(docs, min_length=least[0], min_periods=least[1]).collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    for text, row in zip(texts, found, strict=True):
        words = (text or "").encode().split()
        want = plain_runs(words, *least)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert sorted(tuple(r) for r in row["runs"]) == want, text
        assert row["collapsed"].encode().split(b" ") == ([w for k, w in enumerate(words) if k not in gone] or [b""])


def test_report(spark):
    docs = spark.createDataFrame([(1, "x y y y y y y y z a b a b a b a b a b a b a b"), (2, "a b c " * 4 + "c a b " * 4), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in jobs.repeated_phrases(docs).collect()}
    assert got == {1: (2, 1, 7, 1, 7000), 2: (2, 0, 12, 3, 4000), 3: (0, None, None, None, None)}
    assert jobs.repeated_phrases(docs.where("false")).count() == 0
