"""Licence notices and texts in documents, by comparing passages with licence templates.

Documents and templates are normalised to lower-case words, so a passage may run
over several lines or stand inside a longer one. Its similarity to a template is
the Dice coefficient of their word bigrams. Of each template's bigrams found in a
document, the stretch is taken in which they outweigh other bigrams the most.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflux.llm.license_texts import TEXTS

SIMILARITY = 0.8

# Short notices under which works are commonly released, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES + TEXTS, "license string, text string")


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(text: Column) -> Column:
    """Hashed word pairs of a normalised text, in order; fewer than two words give none."""
    # the outer transform splits a text once, not once per word
    return F.transform(
        F.array(_words(text)),
        lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.xxhash64(a, b)),
    )[0]


def _line_words(text: Column) -> Column:
    """The number of words in each line."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.size(F.filter(_words(line), lambda x: x != "")))


def _line_of(line_words: Column, word: Column) -> Column:
    """The line, from 0, that holds a word of the normalised text."""
    start = F.struct(F.lit(0).alias("line"), F.lit(0).alias("words"))

    def step(at: Column, n: Column) -> Column:
        words = at["words"] + n
        return F.struct((at["line"] + (words <= word).cast("int")).alias("line"), words.alias("words"))

    return F.aggregate(line_words, start, step)["line"]


def license_lines(
    docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """(doc_id, line_no, license, dice) of every passage that resembles a template; line_no, from 0, is where it starts.

    ``templates`` has columns license and text. Passages are chosen best first: those
    with the most bigrams of their template, then the most similar, then the first
    by name; what overlaps a chosen one is left out. NULL and empty texts have no passages; templates of a single
    word match nothing; repeated rows come back as one.
    """
    known = templates.select("license", bigrams(F.col("text")).alias("t")).where(F.size("t") > 0)
    known = known.select("license", F.xxhash64("license", "t").alias("template"), F.size("t").alias("n_t"), F.posexplode("t").alias("o", "gram"))
    known = known.groupBy("license", "template", "n_t", "gram").agg(F.min("o").alias("o"), F.count("*").alias("times"))
    kinds = F.count("*").over(Window.partitionBy("template")).alias("n_kinds")
    known = known.select("license", "template", "n_t", "gram", F.when(F.col("times") == 1, F.col("o")).alias("o"), kinds)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    grams = rows.select("doc_id", "version", F.posexplode(bigrams(F.col("text"))).alias("at", "gram"))
    hits = grams.join(F.broadcast(known), "gram").dropDuplicates(["doc_id", "version", "template", "at"])
    # a jump from a template's end back to its start begins another copy
    one = Window.partitionBy("doc_id", "version", "template").orderBy("at")
    before = F.last("o", ignorenulls=True).over(one.rowsBetween(Window.unboundedPreceding, -1))
    hits = hits.withColumn("again", F.coalesce((F.col("o") <= before - F.col("n_t") / 2).cast("int"), F.lit(0)))
    hits = hits.withColumn("copy", F.sum("again").over(one))
    copy = Window.partitionBy("doc_id", "version", "template", "copy").orderBy("at")
    hits = hits.withColumn("k", F.row_number().over(copy))
    # 2 * hits - similarity * length is at least similarity * n_t for some stretch if any is similar enough;
    # at half the price of other bigrams, the stretch reaches over small changes near its ends
    prices = {"wide": similarity / 2, "tight": similarity}
    for name, price in prices.items():
        opening = F.struct((2 * (F.col("k") - 1) - price * F.col("at")).alias("less"), "at", "k")
        hits = hits.withColumn(name, F.min(opening).over(copy))

    def best(name: str, price: float) -> Column:
        gain = 2 * F.col("k") - price * (F.col("at") + 1) - F.col(f"{name}.less")
        n = F.least(F.col("k") - F.col(f"{name}.k") + 1, F.col("n_t"))
        dice = F.least(2 * n / (F.col("at") - F.col(f"{name}.at") + 1 + F.col("n_t")), F.lit(1.0))
        found = F.struct(gain.alias("gain"), n.alias("n"), dice.alias("dice"), F.col(f"{name}.at").alias("start"), F.col("at").alias("end"))
        return F.max(found).alias(name)

    keys = ("doc_id", "version", "license", "template", "n_kinds", "copy")
    found = hits.groupBy(*keys).agg(*(best(*x) for x in prices.items()), F.size(F.collect_set("gram")).alias("kinds"))
    found = found.where(F.col("kinds") >= similarity / (2 - similarity) * F.col("n_kinds"))
    found = found.withColumn("best", F.when(F.col("wide.dice") >= similarity, F.col("wide")).otherwise(F.col("tight")))
    found = found.where(F.col("best.dice") >= similarity).select("doc_id", "version", "license", "best.*")
    passage = F.struct((-F.col("n")).alias("rank"), (-F.col("dice")).alias("far"), "license", "start", "end")
    every = found.groupBy("doc_id", "version").agg(F.collect_set(passage).alias("all"))
    meets = lambda x, y: (y["start"] <= x["end"]) & (x["start"] <= y["end"])
    # best first, each passage stays unless it overlaps one that stays
    choose = lambda kept, x: F.when(F.exists(kept, lambda y: meets(x, y)), kept).otherwise(F.concat(kept, F.array(x)))
    kept = F.aggregate(F.array_sort("all"), F.slice("all", 1, 0), choose)
    every = every.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), kept.alias("kept"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    # counts instead of texts keep what is shuffled small
    counted = rows.select("doc_id", "version", _line_words(F.col("text")).alias("line_words"))
    out = counted.join(every, same).select("doc_id", "line_words", F.explode("kept").alias("x"))
    line = _line_of(F.col("line_words"), F.col("x.start")).alias("line_no")
    return out.select("doc_id", line, "x.license", (-F.col("x.far")).alias("dice")).distinct()
