"""From raw documents to packed training sequences, stage by stage.

Every stage reads the documents that its predecessor kept, as stored Parquet, and
all but the last return them with the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflux.llm import decontamination, line_dedup, ngram_join, packing, quality
from mobiflux.llm.common import read_table, tokenizer_path
from mobiflux.llm.jobs import BYTE_BPE
from mobiflux.session import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with a unique key ``_row``; ids may repeat or be missing.

    A stage's documents are stored, and a scan of the same files deals out the same
    rows in the same order each time, so the keys need no copy of the documents.
    """
    return docs.withColumn("_row", F.monotonically_increasing_id())


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose key isn't among the ``doc_id`` of the rejected ones."""
    return keyed.join(rejected.select(F.col("doc_id").alias("_row")), "_row", "left_anti").drop("_row")


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Documents with another text, and the character count that goes with it."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the rules, by themselves or on a failing host; each row is judged by its own text."""
    keyed = _keyed(docs)
    return _without(keyed, quality.judge_documents(keyed, doc_id="_row").where("NOT kept")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document has; documents left without a line go."""
    keyed = _keyed(docs)
    repeats = line_dedup.repeated_lines(keyed, row="_row").withColumnRenamed("removed", "_removed")
    found = keyed.join(repeats, "_row", "left")
    kept = _with_text(found, line_dedup.without_lines("text", "_removed"))
    emptied = F.col("_removed").isNotNull() & ~F.col("text").rlike(r"\S")
    return kept.where(~emptied).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies, whatever their ids; texts without words all stay."""
    keyed = _keyed(docs)
    return _without(keyed, ngram_join.similar_groups(keyed, doc_id="_row").where("component_id <> doc_id")).select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop contaminated documents and cut single benchmark passages from the others."""
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"), cut=True)
    _, contaminated = decontamination.share_hit()
    clean = found.withColumn("contaminated", contaminated).where("NOT contaminated").select("row.*", F.col("clean_text").alias("_clean"))
    changed = ~F.col("text").eqNullSafe(F.col("_clean"))
    n_chars = F.when(changed, F.char_length("_clean")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", n_chars).withColumn("text", F.col("_clean")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, in small parts: the stages before have left executors less memory."""
    return packing.pack_documents(docs, tokenizer_path(BYTE_BPE), end_id=1, at_once=1_000_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram similarity join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
