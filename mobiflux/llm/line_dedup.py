"""Removal of repeated lines across documents, exact and nearly equal ones.

Lines are compared by their character shingles: a MinHash signature per distinct
line, bands of it as buckets, exact Jaccard verification of the lines in a
bucket, and connected components of what was verified. One line of a component
stays: the first document's. Shorter lines go where they are exact repeats next
to a removed line, so that a copied passage goes whole. Everything is DataFrame
functions.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflux.llm.components import Side, connect
from mobiflux.session import discard, stored

SHINGLE = 10  # characters
MIN_CHARS = 30  # shorter lines carry too little to tell a repeat from a common phrase by themselves
SIMILARITY = 0.8
STRIDE = 4  # shingles hashed per row; one aggregation step then takes in all of them
BANDS, ROWS = 7, 4  # at the threshold, 97 of 100 pairs share a bucket; 99.8 at a similarity of 0.9
FINE, COARSE = 16, 4  # 64-bit words of a line's long and short sketch
FILTER_WORDS = 1 << 17  # 64-bit words of the line filter, 2 MB when broadcast

_numbers = random.Random(0)
_FLIPS = [_numbers.getrandbits(64) - (1 << 63) for _ in range(BANDS * ROWS)]


def lines_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, place, line, line_id) of every line long enough to compare."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n", -1)).alias("place", "line"))
    return rows.where(F.char_length("line") >= MIN_CHARS).withColumn("line_id", F.xxhash64("line"))


def places_of(docs: DataFrame, doc_id: str, text: str, version: Column) -> DataFrame:
    """(doc_id, version, nth, place, long, line_id) of every line that isn't blank; ``nth`` counts only those."""
    lines = F.transform(F.split(F.col(text), "\n", -1), lambda x, k: F.struct(k.alias("place"), x.alias("line")))
    filled = F.filter(lines, lambda x: x["line"].rlike(r"\S"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), version.alias("version"), F.posexplode(filled).alias("nth", "x"))
    long = (F.char_length("x.line") >= MIN_CHARS).alias("long")
    return rows.select("doc_id", "version", "nth", "x.place", long, F.xxhash64("x.line").alias("line_id"))


def signatures(lines: DataFrame) -> DataFrame:
    """Per distinct line: how often and where it first occurs, and its buckets, by bands of its smallest shingle hashes.

    Flipping fixed bits of one hash gives each signature place an order of its own.
    """
    # passing through a generator, a line is encoded once and not once per shingle
    encoded = F.struct("doc_id", "line_id", F.encode("line", "UTF-32").alias("chars"))
    chars = lines.select(F.inline(F.array(encoded)))
    last = (F.octet_length("chars") / 4).cast("int") - SHINGLE
    each = chars.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last, F.lit(STRIDE))).alias("at"))
    # the last row of a line may repeat its last shingle, which changes no minimum
    place = lambda k: F.least(F.col("at") + k, F.col("last")) * 4 + 1
    near = [F.xxhash64(F.substring("chars", place(k), F.lit(4 * SHINGLE))).alias(f"h{k}") for k in range(STRIDE)]
    hashed = each.select("doc_id", "line_id", (F.col("at") == 0).cast("int").alias("start"), *near)
    flipped = lambda flip: F.least(*(F.col(f"h{k}").bitwiseXOR(F.lit(flip)) for k in range(STRIDE)))
    least = [F.min(flipped(flip)).alias(f"s{k}") for k, flip in enumerate(_FLIPS)]
    signed = hashed.groupBy("line_id").agg(F.sum("start").alias("times"), F.min("doc_id").alias("first_doc"), *least)
    return signed.select("line_id", "times", "first_doc", *(_bucket(k).alias(f"bucket{k}") for k in range(BANDS)))


def _bucket(band: int) -> Column:
    return F.xxhash64(F.lit(band), *(f"s{k}" for k in range(band * ROWS, (band + 1) * ROWS)))


def _only(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Lines whose id may be among ``ids``: a bit table of fixed size, so that few other lines are shuffled."""
    word = lambda c: F.pmod(F.col(c), F.lit(FILTER_WORDS))
    one = lambda c: F.expr(f"shiftleft(1L, cast(shiftrightunsigned({c}, 58) as int))")
    table = ids.groupBy(word("line_id").alias("_word")).agg(F.bit_or(one("line_id")).alias("_bits"))
    found = lines.join(F.broadcast(table), word("line_id") == F.col("_word"))
    return found.where(F.col("_bits").bitwiseAND(one("line_id")) != 0).drop("_word", "_bits")


def _shingles(line: str) -> Column:
    """Distinct shingle hashes of a line."""
    at = lambda chars: F.sequence(F.lit(1), F.octet_length(chars) - 4 * SHINGLE + 1, F.lit(4))
    one = lambda chars: F.transform(at(chars), lambda k: F.xxhash64(F.substring(chars, k, F.lit(4 * SHINGLE))))
    # the outer transform encodes a line once, not once per shingle
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-32")), one)[0])


def _sketches(texts: DataFrame) -> DataFrame:
    """(id, n, fine0, ...): number of shingles, and for ranges of their hashes whether each holds an odd number.

    Two lines differ in at least as many shingles as in such bits.
    """
    each = texts.select(F.col("line_id").alias("id"), F.explode(_shingles("line")).alias("g"))
    word = F.shiftright("g", 6).bitwiseAND(F.lit(FINE - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("g").bitwiseAND(F.lit(63)).cast("int"))
    bits = each.select("id", word.alias("word"), bit.alias("bit"))
    odd = [F.coalesce(F.bit_xor(F.when(F.col("word") == k, F.col("bit"))), F.lit(0)).alias(f"fine{k}") for k in range(FINE)]
    return bits.groupBy("id").agg(F.count("*").alias("n"), *odd)


def _coarse(k: int) -> Column:
    """Word ``k`` of the short sketch: several words of the fine one folded together."""
    return reduce(Column.bitwiseXOR, (F.col(f"fine{j}") for j in range(k, FINE, COARSE))).alias(f"coarse{k}")


def _may_resemble(kind: str, words: int) -> Callable[[Side, Side], Column]:
    """Whether two lines' sketches allow the wanted similarity; never false for lines that have it."""

    def test(a: Side, b: Side) -> Column:
        apart = reduce(Column.__add__, (F.bit_count(a(f"{kind}{k}").bitwiseXOR(b(f"{kind}{k}"))) for k in range(words)))
        allowed = (a("n") + b("n")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 0.001
        return (F.abs(a("n") - b("n")) <= allowed) & (apart <= allowed)

    return test


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines with at least the wanted Jaccard similarity of their shingles."""
    side = lambda end: texts.select(F.col("line_id").alias(end), F.col("line").alias(f"line_{end}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    # passing through generators, shingles and their overlap are computed once and not wherever the condition names them
    sets = both.select(F.inline(F.array(F.struct("a", "b", _shingles("line_a").alias("x"), _shingles("line_b").alias("y")))))
    total, common = F.size("x") + F.size("y"), F.size(F.array_intersect("x", "y"))
    sizes = sets.select(F.inline(F.array(F.struct("a", "b", total.alias("total"), common.alias("common")))))
    return sizes.where(F.col("common") >= SIMILARITY * (F.col("total") - F.col("common"))).select("a", "b")


def similar_lines(lines: DataFrame, signed: DataFrame) -> DataFrame:
    """(id, group) of the distinct lines that share a bucket; similar ones are connected."""
    buckets = signed.select(F.col("line_id").alias("id"), F.explode(F.array(*(f"bucket{k}" for k in range(BANDS)))).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    # few buckets are shared: looking them up saves sorting all others
    together = stored(buckets.join(shared.hint("shuffle_hash"), "bucket"), "line-buckets")
    ids = together.select(F.col("id").alias("line_id")).distinct()
    texts = stored(_only(lines, ids).select("line_id", "line").dropDuplicates(["line_id"]), "lines")
    sketches = stored(_sketches(texts), "sketches")
    index = stored(together.join(sketches.select("id", "n", *map(_coarse, range(COARSE))), "id"), "sketched-lines")
    likely, sure = _may_resemble("coarse", COARSE), _may_resemble("fine", FINE)
    groups = connect(index, lambda pairs: _similar(pairs, texts), likely, sure, sketches.drop("n"))
    discard(together, texts, sketches, index)
    return groups


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """(doc_id, removed): places, from 0, of the lines of a document that repeat another one's or its own.

    Of each group of equal or similar lines, the first occurrence in the document
    with the smallest id stays. Short lines that an earlier place has go only
    together with a longer line beside them, blank lines aside. Documents without such lines have no row. NULL
    and empty texts have no lines. Equal rows count as one document, rows that
    share only their id are documents of their own, and rows without an id are
    left alone. Given a column ``row`` of unique keys, every row is a document,
    and the result has that key in place of the id.
    """
    docs = docs if row else docs.where(F.col(doc_id).isNotNull())
    lines = lines_of(docs, doc_id, text)
    signed = stored(signatures(lines))
    groups = similar_lines(lines, signed)
    joined = stored(groups.join(groups.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "group"))
    known = signed.select("line_id", "times", "first_doc").join(joined.withColumnRenamed("id", "line_id"), "line_id", "left")
    known = stored(known.where("times > 1 OR group IS NOT NULL").withColumn("group", F.coalesce("group", "line_id")))
    keepers = known.groupBy("group").agg(F.min(F.struct("first_doc", "line_id")).alias("keep"))
    verdicts = known.join(keepers, "group").select("line_id", "first_doc", (F.col("keep.line_id") == F.col("line_id")).alias("stays"))
    every = places_of(docs, doc_id, text, F.col(row) if row else F.xxhash64(text))
    short = docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.split(F.col(text), "\n", -1)).alias("line"))
    short = short.where((F.char_length("line") < MIN_CHARS) & F.col("line").rlike(r"\S"))
    short = short.groupBy(F.xxhash64("line").alias("line_id")).agg(F.count("*").alias("times"), F.min("doc_id").alias("first_doc"))
    verdicts = stored(verdicts.unionByName(short.where("times > 1").select("line_id", "first_doc", F.lit(True).alias("stays"))))
    discard(signed, groups, joined, known)
    places = _only(every, verdicts)
    # grouped before the join, so that the join of a very common line can be split
    at = F.sort_array(F.collect_set(F.struct("version", "nth", "place"))).alias("at")
    own = places.groupBy("doc_id", "line_id", "long").agg(at).join(verdicts, "line_id")
    stays = F.col("stays") & F.col("first_doc").eqNullSafe(F.col("doc_id"))
    again = F.when(stays, F.slice("at", 2, F.size("at"))).otherwise(F.col("at"))
    gone = own.select("doc_id", "long", F.explode(again).alias("at")).select("doc_id", "at.*", "long")
    runs = gone.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("nth", "place", "long"))).alias("lines"))
    # in a run of neighbours, the count less the index stays the same
    runs = runs.select("doc_id", "version", F.posexplode("lines").alias("k", "x")).withColumn("run", F.col("x.nth") - F.col("k"))
    runs = runs.groupBy("doc_id", "version", "run").agg(F.collect_list("x.place").alias("at"), F.bool_or("x.long").alias("long"))
    removed = F.sort_array(F.flatten(F.collect_list("at"))).alias("removed")
    found = runs.where("long").groupBy("doc_id", "version").agg(removed)
    return found.select(F.col("version").alias(row) if row else "doc_id", "removed")


def without_lines(text: str, removed: str) -> Column:
    """The text column without the lines at the places in the ``removed`` column."""
    lines = F.split(F.col(text), "\n", -1)
    kept = F.filter(lines, lambda x, k: ~F.array_contains(F.col(removed), k))
    return F.when(F.col(removed).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
