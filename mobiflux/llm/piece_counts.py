"""Token counts by a SentencePiece BPE model, with a shortcut for words that are one token.

No piece of such a vocabulary holds a word-start mark after another character, so
words never merge with each other and a text's count is the sum over its words.
Which vocabulary strings encode to a single token is settled once, by encoding
them; those words are then only looked up, and the rest are merged by the library.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.llm.common import map_batches

MAX_WORDS = 1_000_000  # counts remembered per Python worker
_MARK = "▁"


class TokenCounter(dict):
    """Tokens of a word, counted by the library when first met."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any(_MARK in p.lstrip(_MARK) for p in pieces):
            raise ValueError(f"{path}: its pieces cross word starts, so words can't be counted one by one")
        words = [p[1:] for p in pieces if p[:1] == _MARK and p[1:2] not in (_MARK, "")]
        self.single = {w: 1 for w, ids in zip(words, self.model.encode(words, num_threads=1), strict=True) if len(ids) == 1}
        super().__init__(self.single)

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self.model.encode(word))
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if "  " in text or text[0] == " " or _MARK in text:  # runs of spaces merge among themselves
            return len(self.model.encode(text))
        if len(self) > MAX_WORDS:
            self.clear()
            self.update(self.single)
        words = text.split(" ")
        trailing = not words[-1]  # a last single space is one token
        return sum(map(self.__getitem__, words[: len(words) - trailing])) + trailing


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row; a NULL text counts as empty, repeated rows count each."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        tokens = counter(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            n_bytes = [len(t.encode()) if t else 0 for t in texts]
            yield {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": [tokens.count(t) for t in texts]}

    return map_batches(rows, run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, n_tokens long")
