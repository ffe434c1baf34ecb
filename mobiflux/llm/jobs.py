"""The text operators applied to a folder's ``documents`` (and ``benchmark``) tables.

Each job runs over the whole table with production settings and returns one row
per document, per piece or per finding, with checksums in place of long texts. The
last three take their rows as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflux.llm import (
    chat_format,
    decontamination,
    language,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    periodic_runs,
    piece_counts,
    prefix_trie,
    quality,
    slots,
    token_files,
)
from mobiflux.llm.common import read_table, tokenizer_path
from mobiflux.session import scratch_path, stored

SHARDS = 8
MAX_TOKENS = 4096
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines each document loses because another document, or it itself, has them already."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    n_hit, contaminated = decontamination.share_hit()
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit,
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contaminated,
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of each document and whether it is kept, its host's record considered."""
    judged = quality.judge_documents(read_table(spark, folder, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "soft_failed", "shrunk_rate")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with shards of near equal bytes."""
    records = stored(slots.with_slots(read_table(spark, folder, "documents")))
    slot_map = slots.SlotMap(spark, scratch_path(spark, "slot-map")).store(1, records, SHARDS)
    placed = slots.place(records, slot_map)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(docs, tokenizer_path(BYTE_BPE), end_id=1)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = tokenizer_path(PIECE_BPE)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    langs, weights = language.learn(docs.where(~held_out), model)
    found = language.identify(docs, langs, weights, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by three quarters or more."""
    return ngram_join.similar_groups(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    found = piece_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path(PIECE_BPE))
    return found.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents, line by line."""
    return licenses.license_lines(read_table(spark, folder, "documents"), licenses.notices(spark))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of token sequences and describe what is read back."""
    docs = read_table(spark, folder, "documents")
    files = scratch_path(spark, "token-files")
    manifest = token_files.write_documents(docs, files, tokenizer_path(BYTE_BPE), end_id=2)
    found = token_files.read_documents(manifest, files, dict(docs.dtypes)["doc_id"])
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the conversations' prefix trie, with a checksum of the conversations that end at each."""
    trie = prefix_trie.build_trie(turns, conversations)
    found = trie.nodes.join(prefix_trie.digest_ends(trie.ends), "node", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """How many runs of a repeated phrase each document has, its most repeated one, and checksums of all runs and of the collapsed text."""
    found = periodic_runs.find_runs(docs)

    def closer(best: Column, run: Column) -> Column:
        ahead = run["length"] * best["period"] - best["length"] * run["period"]
        return F.when(best.isNull() | (ahead > 0), run).otherwise(best)

    # runs are sorted by start and period, so the first of equally repeated ones stays
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = found.withColumn("best", F.aggregate("runs", none, closer))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back: number of turns, checksums of all turns and of the learned text."""
    found = chat_format.format_conversations(turns)
    read = found.select(
        "conv_id",
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        chat_format.parse(F.col("formatted")).alias("turns"),
        chat_format.masked_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
