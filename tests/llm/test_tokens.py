"""Encoding, packing, token files and token counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobiflux.llm import packing, piece_counts, token_files
from mobiflux.llm.common import tokenizer_path
from mobiflux.llm.encoding import TextEncoder
from mobiflux.session import scratch_path

BPE = tokenizer_path("byte_bpe_50k.json")
PIECES = tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def ids(rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(BPE).encode
    return {r[0]: encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_pieces_encode_like_whole_texts():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\r\n", "a", "the", "Thing", "'s", "'", "23", ".", "!!", "é", "日本", "\xa0", "\x0b", "\x1c", "\x00", "<|endoftext|>", "▁", "🎉", "​", "<s>"]
    encoder, counter = TextEncoder(BPE), piece_counts.TokenCounter(PIECES)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole, repr(text)
        assert counter.count(text) == len(counter.model.encode(text)), repr(text)


def test_known_words_are_not_encoded_again():
    encoder = TextEncoder(BPE)
    encoder.encode(["so many words, so (many) signs."])
    met, encode = [], encoder._encode
    encoder._encode = lambda texts: met.extend(texts) or encode(texts)
    again = encoder.encode(["so many words. so signs, many) words"])[0]
    assert "".join(met) == ""
    assert again == encode(["so many words. so signs, many) words"])[0].tobytes()


def test_counts(docs, rows, no_docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in piece_counts.count_tokens(docs, PIECES).collect()}
    assert got == {r[0]: (len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows}
    assert piece_counts.count_tokens(no_docs, PIECES).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(100, 3, 80)])
def test_packing_keeps_every_id_once_within_limits(docs, ids, limits):
    pieces = packing.pack_documents(docs, BPE, end_id=1, limits=limits).collect()
    texts, sequences = {}, {}
    for p in pieces:
        texts.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    for doc, found in texts.items():
        found.sort()
        assert sum((x for _, x in found), []) == [*ids[doc], 1]
        assert [s for s, _ in found] == np.cumsum([0, *(len(x) for _, x in found)])[:-1].tolist()
    assert texts.keys() == ids.keys()
    for found in sequences.values():
        found.sort()
        assert len(found) <= limits.segments
        assert [o for o, _ in found] == np.cumsum([0, *(n for _, n in found)])[:-1].tolist()
        assert sum(n for _, n in found) <= min(limits.tokens, limits.loss_tokens)
    filled = sum(n for f in sequences.values() for _, n in f) / (len(sequences) * limits.tokens)
    assert limits.loss_tokens < limits.tokens or filled > 0.85


def test_tiny_documents_leave_little_padding(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "if(id % 3 = 0, NULL, 'a') AS text").coalesce(1)
    packed = packing.pack_documents(docs, BPE, end_id=1)
    assert packed.agg(F.sum(F.octet_length("ids") / 4)).first()[0] == 15000
    assert packed.select("sequence_id").distinct().count() == 8  # 15000 tokens need 7.3


def test_prompts_bear_no_loss(spark):
    rows = [(k, "answer here", "a long question " * 10) for k in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(1)
    packed = packing.pack_documents(df, BPE, 1, packing.Limits(2048, 64, 6), prompt="prompt")
    per = packed.where("start + octet_length(ids) / 4 = doc_tokens").groupBy("sequence_id").count().agg(F.max("count")).first()[0]
    assert per == 2  # two answers of three loss tokens each


def test_files_give_back_every_document(spark, docs, ids, no_docs):
    folder = scratch_path(spark, "token-files")
    manifest = token_files.write_documents(docs, folder, BPE, end_id=2)
    found = token_files.read_documents(manifest, folder).collect()
    at = 0
    for row in sorted(found, key=lambda r: r["doc_id"]):
        want = np.array([*ids[row["doc_id"]], 2], "<u4").tobytes()
        assert (row["start"], zlib.crc32(row["ids"])) == (at, zlib.crc32(want))
        at += len(want) // 4
    assert len(found) == len(ids)
    empty = scratch_path(spark, "token-files")
    assert token_files.read_documents(token_files.write_documents(no_docs, empty, BPE, 2), empty).count() == 0


def test_sequences_are_read_in_place(tmp_path):
    import pyarrow as pa

    ids = np.arange(5000) % 60000
    with pa.OSFile(os.fspath(tmp_path / "x.arrow"), "wb") as sink:
        writer = token_files.SequenceWriter(sink, "<u2", sequence=8, batch=token_files.BATCH)
        for part in np.array_split(ids, 7):
            writer.add(part)
        writer.close()
    with pa.memory_map(os.fspath(tmp_path / "x.arrow")) as source:
        before = pa.total_allocated_bytes()
        reader = token_files.SequenceReader(source, writer.head, writer.stride)
        assert reader.batch(3)["ids"][2].as_py() == ids[3 * 512 + 16 :][:8].tolist()
        assert pa.total_allocated_bytes() - before < 4096
        assert reader.ids(500, 1500).tolist() == ids[500:2000].tolist()
        source.seek(0)
        batches = list(pa.ipc.open_stream(source))  # any Arrow library reads the same file
        assert sum(b["mask"].values.to_numpy(zero_copy_only=False).sum() for b in batches) == 5000
