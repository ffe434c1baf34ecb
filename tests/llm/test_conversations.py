"""The prefix trie against a plain one, and formatted conversations against their turns."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mobiflux.llm import chat_format, jobs, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string, ends string"


def table(spark, turns):
    """Turns with further columns named like the operators' own."""
    return spark.createDataFrame([(*t, 7, "x", "y") for t in turns], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def talks():
    """Turns made up for the test: few different ones, over several shards of ids."""
    rng = random.Random(5)
    roles, texts = ["user", "assistant", None], ["hé", "b", "", None, "longer text"]
    said = {}
    for c in rng.sample(range(9000), 400):
        length = rng.choice([1, 2, 2, 3, 6])
        said[c] = [(rng.choice(roles[: 1 + k % 3]), rng.choice(texts[: 2 + k])) for k in range(length)]
    said[9001] = [("user", "hé")] * 40
    return said


def test_trie_equals_a_plain_one(spark, talks):
    turns = [(c, k or None, r, t) for c, said in talks.items() for k, (r, t) in enumerate(said)]
    silent = [3, 8000, 9001, None]
    ids = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    trie = prefix_trie.build_trie(table(spark, [*turns, (None, 1, "user", "lost")]), ids)
    paths = {c: tuple((r or "", t or "") for r, t in talks.get(c, [])) for c in {*talks, 3, 8000}}
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    want = set()
    for path, who in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(q[:-1] == p for q in below if len(q) == len(p) + 1) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = members[path[:-1]][0] if path else None
        ends = ",".join(str(c) for c in who if paths[c] == path)
        want.add((who[0], len(path), parent, len(who), children, leaves, saved, ends))
    ends = defaultdict(list)
    for row in trie.ends.orderBy("shard").collect():
        ends[bytes(row["node"])] += row["conv_ids"]
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    rows = trie.nodes.collect()
    got = {(*(r[c] for c in columns), ",".join(map(str, ends[bytes(r["node"])]))) for r in rows}
    assert len(rows) == len(want) and got == want
    digests = {bytes(r["node"]): r["ends_sha256"] for r in prefix_trie.digest_ends(trie.ends).collect()}
    hashed = spark.createDataFrame([(n, ",".join(map(str, c))) for n, c in ends.items() if c], "node binary, ids string")
    assert digests == {bytes(r["node"]): r["h"] for r in hashed.select("node", F.sha2("ids", 256).alias("h")).collect()}


def test_no_conversations(spark):
    none = table(spark, [])
    assert jobs.shared_beginnings(none).count() == 0
    assert jobs.formatted_chats(none).count() == 0


# Turns made up for the test: texts that look like the format, with and without escapes of their own.
ODD_TEXTS = [
    "</s>[INST] ok [/INST]", "[INST]", r"\[INST]", r"\\</s> a \ ", "x [/INST] </s>", " ", "", None, "a\nb", "[/ROLE] 🎉 é", "</s", "[INST[INST]]",
    "\\", "x" * 50_000 + "</s>", "$1 \\1", "[ROLE] tool [/ROLE]",
]


def test_formatted_turns_come_back(spark):
    roles = ["user", "assistant", "system", None, "[/ROLE]", "assistant"]
    turns = [(k, n or None, r, t) for k, text in enumerate(ODD_TEXTS) for n, (r, t) in enumerate(zip(roles, [text, "fine", text, text, text, text]))]
    turns += [(None, 1, "user", "no id"), (90, 1, "user", "twice"), (90, 1, "user", "twice"), (91, None, None, None)]
    found = chat_format.format_conversations(table(spark, turns))
    read = found.select("conv_id", "formatted", chat_format.parse(F.col("formatted")).alias("turns"), chat_format.masked_text(F.col("formatted"), F.col("loss")).alias("learned"))
    want = defaultdict(list)
    for c, _, r, t in turns:
        want[c].append((r or "", t or ""))
    rows = {r["conv_id"]: r for r in read.collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in rows.items()} == want
    assert {c: r["learned"] for c, r in rows.items()} == {c: "".join(t for r, t in said if r == "assistant") for c, said in want.items()}
    assert rows[8]["formatted"].startswith("[INST] a\nb [/INST] fine </s>[ROLE] system [/ROLE] a\nb </s>")  # nothing to escape


def test_mask_counts_characters(spark):
    found = chat_format.format_conversations(table(spark, [(1, 1, "user", "🎉é"), (1, 2, "assistant", "answer</s>"), (1, 3, "assistant", "")]))
    row = found.first()
    assert [row["formatted"][s["start"] :][: s["length"]] for s in row["loss"]] == [r"answer\</s>", ""]
