"""Exact similarity join of documents on word n-grams, and the groups it forms.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches the threshold. The join works on one representative per distinct
set, and in four steps:

1. Extended prefix filter. In any fixed order, the first ``n - overlap + k``
   shingles of a set share at least ``k`` with each partner. Only those are
   shuffled; a set in which too many of them occur nowhere else has no partner.
2. Rare-first prefixes. The remaining sets order their shingles by how many sets
   hold them, and only the prefix that must share one with any partner is indexed.
3. Groups of near copies first collapse by comparing each member with one other
   of its bucket, as long as that finds many links. Members of one group need no
   further comparison, so thousands of copies never form all their pairs.
4. Every pair left between different groups that shares a prefix shingle passes
   the length, positional and suffix filters and is verified once.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobiflux.llm.common import column_bytes, map_batches
from mobiflux.llm.components import Side, connect
from mobiflux.session import discard, stored

WORDS = 5
PERCENT = 75  # Jaccard similarity, in hundredths, from which two sets link
# Share of a set, besides the plain prefix, that the first filter looks at.
EXTENSION = 0.15
BINS = 64  # value ranges compared by the suffix filter
MAX_WORDS = 200_000  # word hashes remembered per Python worker


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return h


@lru_cache(maxsize=1)
def _hashes() -> _WordHashes:
    return _WordHashes()


def shingles(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, no words give none."""
    known = _hashes()
    if len(known) > MAX_WORDS:
        known.clear()
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.zeros(0, np.int64)
    h = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ h[k : len(h) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def overlap(n):
    """Least number of shingles that a set of ``n`` shares with any partner; for numbers and columns alike."""
    return F.ceil(n * PERCENT / 100) if isinstance(n, Column) else -(-n * PERCENT // 100)


def _sizes(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and the fingerprint of the set, NULL for an empty one."""

    def run(batches):
        for batch in batches:
            sets = [shingles(t, words) for t in column_bytes(batch, "text")]
            marks = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "fingerprint": marks}

    return map_batches(docs, run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, fingerprint binary")


def looked_at(n):
    """How many of a set's smallest shingles the first filter looks at; for numbers and columns alike."""
    extra = F.floor(n * EXTENSION) if isinstance(n, Column) else int(n * EXTENSION)
    return n - overlap(n) + 1 + extra


def _with_partners(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """Ids of the classes (id, copies, n) that may have a partner.

    Of two linked sets, the one whose looked-at shingles end first has
    ``1 + EXTENSION * n`` of them in common with those of the other. A shingle
    that occurs as often as its first document has copies occurs nowhere else, so
    one aggregation tells and the shingles are shuffled once.
    """

    def run(batches):
        for batch in batches:
            sets = [shingles(t, words) for t in column_bytes(batch, "text")]
            first = [s[: looked_at(len(s))] for s in sets if len(s)]
            owner = np.repeat(np.flatnonzero([len(s) for s in sets]), [len(s) for s in first])
            yield {"id": batch["doc_id"].take(pa.array(owner)), "gram": np.concatenate(first or [np.zeros(0, np.int64)])}

    held = map_batches(docs, run, f"id {dict(docs.dtypes)['doc_id']}, gram long")
    by_first = held.groupBy("gram").agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    alone = by_first.groupBy("id", "copies").agg(F.count("*").alias("alone"))
    n = F.col("n")
    needed = 1 + F.floor(overlap(n) * EXTENSION)
    shared = looked_at(n) - F.coalesce("alone", F.lit(0))
    return classes.join(alone, ["id", "copies"], "left").where(shared >= needed).select("id")


def _indexed(sets: DataFrame) -> DataFrame:
    """(gram, id, n, place): the rare-first prefix of every set, without shingles that no other set holds."""
    grams = sets.select("id", "n", F.explode("grams").alias("gram"))
    held = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    known = grams.join(held, "gram")
    order = Window.partitionBy("id").orderBy("df", "gram")  # one document's shingles
    whole = Window.partitionBy("id")
    place = F.col("n") - F.count("*").over(whole) + F.row_number().over(order)
    return known.withColumn("place", place).where(F.col("place") <= F.col("n") - overlap(F.col("n")) + 1).drop("df")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose similarity reaches the threshold."""
    side = lambda end: sets.select(F.col("id").alias(end), F.col("grams").alias(f"grams_{end}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - common
    return both.where(100 * common >= PERCENT * union).select("a", "b")


def _least_common(n_a: Column, n_b: Column) -> Column:
    return F.ceil((n_a + n_b) * PERCENT / (100 + PERCENT))


def _groups(sets: DataFrame) -> DataFrame:
    """(id, group) of the sets; a group holds all that are reachable from each other over links."""

    def lengths(a: Side, b: Side) -> Column:
        return F.least(a("n"), b("n")) * 100 >= F.greatest(a("n"), b("n")) * PERCENT

    def places(a: Side, b: Side) -> Column:
        return 1 + F.least(a("n") - a("place"), b("n") - b("place")) >= _least_common(a("n"), b("n"))

    index = stored(_indexed(sets).withColumnRenamed("gram", "bucket"), "prefixes")
    groups = connect(index, lambda pairs: _verified(_same_spread(pairs, sets), sets), lengths, places)
    discard(index, sets)
    return groups


def _same_spread(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Suffix filter: cut both sets at the same values; the parts' sizes may differ by the allowed distance at most."""
    side = lambda end: sets.select(F.col("id").alias(end), F.col("bins").alias(f"bins_{end}"), F.col("n").alias(f"n_{end}"))
    apart = F.aggregate(F.zip_with("bins_a", "bins_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    n_a, n_b = F.col("n_a"), F.col("n_b")
    found = pairs.join(side("a"), "a").join(side("b"), "b")
    return found.where(apart <= n_a + n_b - 2 * _least_common(n_a, n_b)).select("a", "b")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable over links, for every document row.

    NULL and wordless texts have no shingles and stand alone; equal texts link;
    repeated rows come back repeated. Ids name documents: a NULL id joins no
    group, and of rows with one id and different texts one text's links count.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    facts = stored(_sizes(rows, words), "shingle-sets")
    named = facts.where("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    classes = named.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.max("n_shingles").alias("n")
    )
    classes = stored(classes)
    partners = stored(_with_partners(rows.where("doc_id IS NOT NULL"), classes.drop("fingerprint"), words).distinct())

    def run(batches):
        for batch in batches:
            sets = [shingles(t, words) for t in column_bytes(batch, "text")]
            bins = [np.bincount((s >> 58) + BINS // 2, minlength=BINS) for s in sets]
            yield {"id": batch["doc_id"], "n": [len(s) for s in sets], "grams": sets, "bins": bins}

    kept = rows.join(partners, rows["doc_id"] == partners["id"], "left_semi")
    sets = map_batches(kept, run, f"id {dict(rows.dtypes)['doc_id']}, n long, grams array<long>, bins array<int>")
    groups = _groups(stored(sets.dropDuplicates(["id"]), "partner-sets"))
    groups = classes.join(groups, "id", "left").select("fingerprint", F.coalesce("group", "id").alias("component_id"))
    return facts.join(groups, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
