"""Near copies, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from mobiflux.llm import decontamination, line_dedup, ngram_join
from mobiflux.llm.components import components

from tests.llm.conftest import sentence


def grouped(ids, linked):
    """Smallest reachable id of each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    sets = {r[0]: plain_shingles(r[1]) for r in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {k: (len(sets[k]), c) for k, c in grouped(sets, links).items()}


def test_components(spark):
    rng = random.Random(0)
    links = [(k, k + 1) for k in range(40)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {x for pair in links for x in pair}
    want = grouped(ids, links)
    assert all(got.get(i, i) == want[i] for i in ids)


def test_similar_documents(docs, rows, no_docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(docs).collect()}
    assert got == brute_groups(rows)
    assert ngram_join.similar_groups(no_docs).count() == 0


def test_chains_and_groups_near_the_threshold(spark):
    rng = random.Random(9)
    rows = []
    for group in range(6):
        base = sentence(rng, 60).split()
        for k in range(25):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(60)] = f"w{rng.randrange(40)}"
            rows.append((1000 * group + k, " ".join(words)))
            base = words if group % 2 else base  # odd groups drift away from their start
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(df).collect()}
    assert got == brute_groups(rows)


def test_repeated_lines(spark, docs, no_docs):
    rng = random.Random(2)
    a, b, c = (sentence(rng, 30) for _ in range(3))
    near = a.replace(a.split()[10], "changed", 1)
    rows = [(1, f"{a}\n{b}"), (2, f"short\n{a}\n{c}\n{c}"), (3, near), (4, "short\nshort"), (5, None), (6, ""), (7, f"{b} "), (None, a)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(df).collect()}
    assert got == {2: [1, 3], 3: [0], 7: [0]}
    cut = df.join(line_dedup.repeated_lines(df), "doc_id", "left").where("doc_id = 2")
    assert cut.select(line_dedup.without_lines("text", "removed")).first()[0] == f"short\n{c}"
    assert line_dedup.repeated_lines(no_docs).count() == 0
    assert line_dedup.repeated_lines(docs).count() > 0


def test_recall_of_similar_lines(spark):
    """Lines made up for the test: one in two has a near copy, many of them close to the threshold."""
    rng = random.Random(11)
    lines = [sentence(rng, rng.randint(20, 50)) for _ in range(250)]
    for line in lines[:]:
        words = line.split(" ")
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(["kade", "un", "lomiven"])
        lines.append(" ".join(words))
    df = line_dedup.lines_of(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), "doc_id", "text").cache()
    found = {r["id"]: r["group"] for r in line_dedup.similar_lines(df, line_dedup.signatures(df)).collect()}
    name = {r["doc_id"]: r["line_id"] for r in df.collect()}
    sets = [{x[k : k + line_dedup.SHINGLE] for k in range(len(x) - line_dedup.SHINGLE + 1)} for x in lines]
    similar = [(a, b) for a in range(500) for b in range(a) if len(sets[a] & sets[b]) >= line_dedup.SIMILARITY * len(sets[a] | sets[b])]
    together = [found.get(name[a], a) == found.get(name[b], b) for a, b in similar]
    assert len(similar) > 100 and sum(together) >= 0.95 * len(similar)
    reached = grouped(range(500), similar)
    assert all(len({reached[k] for k in range(500) if found.get(name[k]) == g}) == 1 for g in set(found.values()))


def test_shingles_of_a_pair_are_computed_once(spark):
    texts = spark.range(9).selectExpr("id AS line_id", "repeat(string(id), 40) AS line")
    found = line_dedup._similar(spark.range(9).selectExpr("id AS a", "id AS b"), texts)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_distinct") == 2


def test_repeated_rows_keep_one_copy_of_their_lines(spark):
    rng = random.Random(3)
    a, b, c = (sentence(rng, 30) for _ in range(3))
    rows = [(1, f"{a}\n{b}"), (1, f"{a}\n{b}"), (2, c), (2, f"{b}\n{sentence(rng, 30)}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in line_dedup.repeated_lines(df).collect()] == [(2, [0])]
    keyed = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "doc_id long, text string, key long")
    got = {r["key"]: r["removed"] for r in line_dedup.repeated_lines(keyed, row="key").collect()}
    assert got == {1: [0, 1], 3: [0]}


def test_copied_passages_go_with_their_short_lines(spark):
    rng = random.Random(4)
    a, b, c, d = (sentence(rng, 30) for _ in range(4))
    rows = [(1, f"Title\n\n{a}\nNote\nEnd\n{b}"), (2, f"Title\n\n{a}\nNote\nEnd\n{b}")]
    rows += [(3, f"Note\n{c}\nEnd\n{a}\nNew\nTitle"), (4, f"{d}\nNote")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(df).collect()}
    assert got == {2: [0, 2, 3, 4, 5], 3: [2, 3]}


def plain_hits(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, body in items:
        code = split(body)
        for k in range(max(1, len(code) - window + 1) if code else 0):
            phrase = code[k : k + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark, docs, rows, no_docs):
    rng = random.Random(3)
    texts = [r[1] for r in rows if r[1] and len(r[1].split()) > 40]
    items = [(f"i{k}", " ".join(rng.choice(texts).split()[5 : 5 + rng.randint(3, 30)])) for k in range(25)]
    items += [("none", None), ("blank", " . "), ("one", "A"), items[0], ("same", items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    n_hit, _ = decontamination.share_hit()
    found = decontamination.find_passages(docs, benchmark, cut=True).select("row.doc_id", "n_words", n_hit, "items", "clean_text", "row.text")
    for r in found.collect():
        want = plain_hits(r["text"], items)
        assert (r["n_words"], r["n_hit"], r["items"]) == want
        assert plain_hits(r["clean_text"], [])[0] >= want[0] - want[1] - 1
        assert want[1] or r["clean_text"] == r["text"]
    assert decontamination.find_passages(no_docs, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.where("false")).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("n_symbols", [1, 3, 200])
def test_index_finds_every_occurrence(n_symbols):
    rng = np.random.default_rng(n_symbols)
    text = rng.integers(0, n_symbols + 1, 2000)
    text[-1] = 0
    index = decontamination.FMIndex(text, n_symbols)
    for n in (1, 2, 5):
        phrases = np.unique(rng.integers(1, n_symbols + 1, (20, n)), axis=0)
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high, strict=True):
            want = [k for k in range(len(text) - n + 1) if (text[k : k + n] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want
