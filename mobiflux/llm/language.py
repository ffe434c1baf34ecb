"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A
word's probability in a language is the sum over all ways to cut it into pieces,
which a forward pass gives; a text's is the product over its words.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.llm.common import map_batches

# Runs of letters with their combining marks, lower-cased; a longer run counts as several words.
MAX_LETTERS = 23
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,%d}" % (MAX_LETTERS - 1))
MAX_WORDS = 500_000  # word scores remembered per Python worker
UNSEEN = 1e-7  # probability of a single letter that is no piece
UNKNOWN = "und"

_MARK = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def load_pieces(model: str) -> list[str]:
    """The plain pieces of a SentencePiece vocabulary."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_file=model)
    return [m.id_to_piece(k) for k in range(m.get_piece_size()) if not (m.is_control(k) or m.is_unknown(k) or m.is_byte(k))]


def _codes(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


class PieceTable:
    """Finds pieces by a hash of their characters, for whole arrays at a time."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        self.powers = np.multiply.accumulate(np.full(max(self.longest, MAX_LETTERS + 1) + 1, _STEP))
        hashes = (_codes(pieces, self.longest) * self.powers[: self.longest]).sum(1, dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def find(self, hashes: np.ndarray, missing: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], missing)


def word_scores(words: list[str], table: PieceTable, weights: np.ndarray) -> np.ndarray:
    """Log probability of each word per language. ``weights`` has a row per piece and a last one of zeros."""
    out = np.empty((len(words), weights.shape[1]))
    by_length = sorted(range(len(words)), key=lambda k: -len(words[k]))
    step = max(1, 400_000 // weights.shape[1])
    for first in range(0, len(words), step):
        rows = by_length[first : first + step]
        marked = [_MARK + words[k] for k in rows]
        lengths = np.array([len(w) for w in marked])
        width = int(lengths[0])
        codes = _codes(marked, width)
        total = np.zeros((width + 1, len(rows), weights.shape[1]))
        total[0] = 1.0
        for start in range(width):
            live = int((lengths > start).sum())
            hashes = np.zeros(live, np.uint64)
            for size in range(1, min(table.longest, width - start) + 1):
                live = int((lengths >= start + size).sum())
                hashes = hashes[:live] + codes[:live, start + size - 1] * table.powers[size - 1]
                chance = weights[table.find(hashes, len(weights) - 1)]
                if size == 1:
                    chance = np.maximum(chance, UNSEEN)
                total[start + size, :live] += total[start, :live] * chance
        out[rows] = np.log(total[lengths, np.arange(len(rows))])
    return out


def learn(docs: DataFrame, model: str, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, in order, and the probability of each piece in them, from all rows with a language.

    Counts are summed per task and then over tasks; what reaches the driver has a
    row per language and piece of the fixed vocabulary at most.
    """
    import sentencepiece

    pieces = load_pieces(model)

    def run(batches):
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        number = np.full(library.get_piece_size(), len(pieces))
        number[[library.piece_to_id(p) for p in pieces]] = np.arange(len(pieces))
        known: dict[str, bytes] = {}
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            if len(known) > MAX_WORDS:
                known.clear()
            for tongue, body in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = WORD.findall(body.lower())
                new = [w for w in set(words) if w not in known]
                for w, ids in zip(new, library.encode(new, num_threads=1), strict=True):
                    known[w] = np.array(ids, np.int32).tobytes()
                ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
                held = sums.setdefault(tongue, np.zeros(len(pieces) + 1, np.int64))
                np.add.at(held, number[ids], 1)
        for tongue, held in sums.items():
            seen = np.flatnonzero(held[:-1])
            yield {"lang": [tongue] * len(seen), "piece": seen, "n": held[seen]}

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = map_batches(rows, run, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    langs = sorted(found["lang"].unique())
    weights = np.full((len(pieces), len(langs)), 0.1)
    weights[found["piece"], np.searchsorted(langs, found["lang"])] += found["n"]
    return langs, weights / weights.sum(0)


def identify(docs: DataFrame, langs: list[str], weights: np.ndarray, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (the language's share of the text's probability, 0 to 1) for every row.

    ``und`` with score 0 stands for a NULL text, one without letters, and for
    everything if no language was learned. Ties go to the first language by name.
    """
    pieces = load_pieces(model)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(np.vstack([weights, np.zeros(weights.shape[1])]))

    def run(batches):
        table, chances = PieceTable(pieces), shared.value
        known: dict[str, int] = {}
        scores = np.zeros((0, len(langs)))
        for batch in batches:
            texts = [WORD.findall(t.lower()) if t and langs else [] for t in batch["text"].to_pylist()]
            if len(known) > MAX_WORDS:
                known, scores = {}, scores[:0]
            new = [w for w in set().union(*texts) if w not in known]
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                scores = np.vstack([scores, word_scores(new, table, chances)])
            names, shares = [], []
            for words in texts:
                if not words:
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(0)
                best = int(total.argmax())
                names.append(langs[best])
                shares.append(float(1 / np.exp(total - total[best]).sum()))
            yield {"doc_id": batch["doc_id"], "lang_pred": names, "score": shares}

    return map_batches(rows, run, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")
