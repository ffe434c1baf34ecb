"""Quality rules, sharding, languages and licences."""

from __future__ import annotations

import random
import re
import textwrap
import zlib

import numpy as np


from mobiflux.llm import language, licenses, quality, slots
from mobiflux.llm.common import tokenizer_path
from mobiflux.session import scratch_path

from tests.llm.conftest import sentence

PIECES = tokenizer_path("piece_bpe_32k.model")


def plain_facts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    again = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else None
    repeated = {j for k, w in enumerate(windows) if again and w in again for j in range(k, k + 3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, dup, None if again is None else len(repeated)


def test_document_counts(docs, rows, no_docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in quality.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    for r in rows:
        want = plain_facts(r[1])
        assert got[r[0]][: 4 if want[4] is None else 5] == want[: 4 if want[4] is None else 5], r
    assert quality.judge_documents(no_docs).count() == 0


def test_hosts_decide_on_soft_failures(spark):
    rng = random.Random(1)
    noisy = lambda: " ".join(w + "***" for w in sentence(rng, 80).split())
    rows = [(k, "bad", noisy() if k % 10 else sentence(rng, 80)) for k in range(100)]
    rows += [(k, f"good{k % 5}", sentence(rng, 80) if k % 50 else noisy()) for k in range(100, 600)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r["doc_id"] for r in quality.judge_documents(df).where("kept").collect()}
    assert kept == {k for k, host, _ in rows if (k % 10 == 0 if host == "bad" else k % 50)}


def test_clear_junk_goes_on_every_host(spark):
    rng = random.Random(2)

    def text(n_symbols):  # made up: 100 words, some with a symbol
        return " ".join(w + "#" * (k < n_symbols) for k, w in enumerate(sentence(rng, 100).split()))

    rows = [(k, f"h{k % 10}", text({0: 90, 1: 12}.get(k // 10 % 7, 0))) for k in range(700)]
    rows += [(k, "bad", text(12 if k % 10 else 0)) for k in range(700, 800)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r["doc_id"] for r in quality.judge_documents(df).where("kept").collect()}
    assert kept == {k for k, host, _ in rows if (k % 10 == 0 if host == "bad" else k // 10 % 7)}


def test_shards_are_near_equal_and_gapless(spark, docs, rows, no_docs):
    records = slots.with_slots(docs)
    found = slots.place(records, slots.SlotMap(spark, scratch_path(spark, "map")).store(1, records, 4)).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in found} == {(k, len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
    for shard in {r["shard"] for r in found}:
        at = sorted(r["position"] for r in found if r["shard"] == shard)
        assert at == list(range(len(at)))
    nothing = slots.with_slots(no_docs)
    assert slots.place(nothing, slots.SlotMap(spark, scratch_path(spark, "map")).store(1, nothing, 4)).count() == 0


def test_rebalancing_moves_little():
    rng = random.Random(2)
    size = {k: rng.randint(50, 150) for k in range(1000)}
    first = slots.assign(size, 8)
    more = slots.assign(size, 9, first)
    for placed, n in ((first, 8), (more, 9)):
        load = [sum(size[s] for s in size if placed[s] == k) for k in range(n)]
        assert max(load) < 1.02 * min(load)
    assert sum(first[s] != more[s] for s in size) < 1000 / 9 * 1.3


def test_forward_pass_sums_all_segmentations():
    pieces = language.load_pieces(PIECES)
    rng = random.Random(4)
    weights = np.array([[rng.random(), rng.random()] for _ in pieces] + [[0, 0]])
    number = {p: k for k, p in enumerate(pieces)}

    def total(word, lang):
        if not word:
            return 1.0
        chance = lambda p: max(weights[number[p], lang] if p in number else 0, language.UNSEEN if len(p) == 1 else 0)
        return sum(chance(word[:k]) * total(word[k:], lang) for k in range(1, len(word) + 1))

    words = ["a", "the", "there", "été", "ñandú", "日本x", "information"]
    got = np.exp(language.word_scores(words, language.PieceTable(pieces), weights))
    for w, row in zip(words, got, strict=True):
        for lang in (0, 1):
            assert abs(row[lang] / total("▁" + w, lang) - 1) < 1e-9


def test_languages_of_held_out_texts(spark, docs, no_docs):
    rng = random.Random(5)
    parts = {"xa": ["the", "ing", "wh", "er", "of"], "xb": ["que", "ción", "os", "el", "ñ"], "xc": ["sch", "ung", "ei", "der", "ü"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 30)))
    rows = [(k, text(lang), lang) for k in range(300) for lang in [rng.choice(list(parts))]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, weights = language.learn(df.where("doc_id < 200"), PIECES)
    found = language.identify(df.where("doc_id >= 200"), langs, weights, PIECES).join(df, "doc_id")
    assert found.where("lang_pred = lang").count() >= 98
    odd = {r["doc_id"]: r for r in language.identify(docs, langs, weights, PIECES).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all((odd[k]["lang_pred"] == "und") == (not any(c.isalpha() for c in t or "")) for k, t in texts.items())
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    signs = spark.createDataFrame([(1, "½ ² Ⅳ 12 _"), (2, "\u0301 \u093f"), (3, "² the"), (4, "हिन्दी")], "doc_id long, text string")
    known = {r["doc_id"]: r["lang_pred"] != "und" for r in language.identify(signs, langs, weights, PIECES).collect()}
    assert known == {1: False, 2: False, 3: True, 4: True}
    assert language.WORD.findall("हिन्दी e\u0301té²x") == ["हिन्दी", "e\u0301té", "x"]
    nothing = language.learn(no_docs, PIECES)
    assert {r["lang_pred"] for r in language.identify(docs, *nothing, PIECES).collect()} == {"und"}


def test_license_lines(spark, docs, no_docs):
    rows = [
        (1, "Some text.\nReleased under the MIT license\nmore"),
        (2, "licensed under the  APACHE license, version 2.0!"),
        (3, "We talked about the license of the museum for a long while."),
        (4, None),
        (5, ""),
        (6, "MIT"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in licenses.license_lines(df, licenses.notices(spark)).orderBy("doc_id").collect()]
    assert found == [(1, 1, "MIT", 1.0), (2, 0, "Apache-2.0", 1.0)]
    assert licenses.license_lines(docs, licenses.notices(spark)).count() == 0
    assert licenses.license_lines(no_docs, licenses.notices(spark)).count() == 0

    def dice(a, b):
        grams = [set(zip(w, w[1:])) for w in (re.findall(r"[^\W_]+", x.lower()) for x in (a, b))]
        return 2 * len(grams[0] & grams[1]) / (len(grams[0]) + len(grams[1]))

    near = "This work was licensed under the GNU General Public License, version 3."
    got = licenses.license_lines(spark.createDataFrame([(1, near)], "doc_id long, text string"), licenses.notices(spark)).first()
    assert got["license"] == "GPL-3.0-only" and abs(got["dice"] - dice(near, licenses.NOTICES[10][1])) < 1e-9


def test_license_texts_and_wrapped_notices(spark):
    texts = dict(licenses.TEXTS)
    wrapped = lambda t: "\n".join(f"# {x}" for x in textwrap.wrap(t, 70))
    bsd = licenses.NOTICES[2][1]
    rows = [(k, f"Some words\n\n{wrapped(t)}\n\nmore words") for k, t in enumerate(texts.values())]
    rows += [(100, f"x = 1\n{wrapped(bsd)}"), (101, f"We say here at length that {bsd} And then we go on about other things.")]
    rows += [(102, "Released under the MIT License.\n" * 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["line_no"], r["license"]) for r in licenses.license_lines(df, licenses.notices(spark)).collect()}
    want = {(k, 2, name) for k, name in enumerate(texts)} | {(100, 1, "BSD-3-Clause"), (101, 0, "BSD-3-Clause")}
    assert found == want | {(102, k, "MIT") for k in range(3)}


def test_headers_for_one_version_only(spark):
    later = dict(licenses.TEXTS)["GPL-2.0-or-later"]
    only = later.replace("; either version 2 of the License, or (at your option) any later version.", "; version 2 of the License.")
    short = only.replace("License as published by the Free Software Foundation; version 2 of the License.", "License version 2 as published by the Free Software Foundation.")
    assert len({later, only, short}) == 3
    df = spark.createDataFrame(list(enumerate((later, only, short))), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.license_lines(df, licenses.notices(spark)).collect()}
    assert found == {(0, "GPL-2.0-or-later"), (1, "GPL-2.0-only"), (2, "GPL-2.0-only")}


def test_a_passage_yields_only_to_chosen_ones(spark):
    words = [f"w{k}" for k in range(26)]
    parts = {"long": words[:12], "middle": words[9:20], "short": words[18:26]}  # each overlaps the next
    templates = spark.createDataFrame([(name, " ".join(part)) for name, part in parts.items()], "license string, text string")
    df = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert {r["license"] for r in licenses.license_lines(df, templates).collect()} == {"long", "short"}
