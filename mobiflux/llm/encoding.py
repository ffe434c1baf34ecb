"""Token ids of whole texts, remembering the ids of words already met.

Byte-level BPE never merges across the start of a white-space run, nor from an
ASCII letter to a following ASCII sign or digit, so a text's ids are those of
its pieces, cut at these places. Most pieces of a corpus repeat, and only new
ones go through the tokenizer; the cutting and joining is done on whole columns.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text encoded at once; a quarter of it saves 150 MB per Python worker and takes about a tenth more time.
PART = 4_000_000
# Pieces remembered per Python worker, about 150 bytes each.
MAX_PIECES = 1_000_000
# New pieces per call of the tokenizer, which needs much memory for a long text.
AT_ONCE = 20_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\r"))
_LETTER = np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1)) & (_BYTES < 128)
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER
# White space that libraries class differently: such texts are encoded whole.
_OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -​    　﻿]")


class TextEncoder:
    """Ids of texts by a ``tokenizers`` file, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        tokens = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(tokens.values()) + 1, bool)
        self.after_space[[k for token, k in tokens.items() if token.startswith("\u0120")]] = True  # stands for a space
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces, words after one space as running text: each starts at the next token with a space."""
        words = [p for p in pieces if p[0] == 32 and len(p) > 1 and not _SPACE[p[1]]]
        for at in range(0, len(words), AT_ONCE):
            some = words[at : at + AT_ONCE]
            ids = self._encode([b"".join(some).decode()])[0]
            starts = (4 * np.flatnonzero(self.after_space[ids])).tolist()
            raw = ids.tobytes()
            self.known.update((p, raw[a:b]) for p, a, b in zip(some, starts, [*starts[1:], len(raw)], strict=True))
        rest = [p for p in pieces if p not in self.known]
        self.known.update((p, ids.tobytes()) for p, ids in zip(rest, self._encode([p.decode() for p in rest]), strict=True))

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[: len(texts) + 1]
        if not ends[-1]:
            return [b""] * len(texts)
        chars = np.frombuffer(column.buffers()[2], np.uint8)[: ends[-1]]
        space = _SPACE[chars]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[1:] |= _LETTER[chars[:-1]] & _SIGN[chars[1:]]
        cut[ends[:-1][ends[:-1] < ends[-1]]] = True
        cuts = np.append(np.flatnonzero(cut), ends[-1])
        buffers = [None, pa.py_buffer(cuts), column.buffers()[2]]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([p for p in distinct if p not in self.known])
        ids = pa.array([self.known[p] for p in distinct], pa.large_binary()).take(pieces.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, ends)].tolist()
        raw = memoryview(ids.buffers()[2])
        return [bytes(raw[a:b]) for a, b in zip(places, places[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text without added special tokens; a missing text has none."""
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        whole = {k for k, t in enumerate(texts) if t and (_OTHER_SPACE.search(t) or any(a in t for a in self.added))}
        found = self._by_pieces(["" if k in whole else t or "" for k, t in enumerate(texts)])
        for k in whole:
            found[k] = self._encode([texts[k]])[0].tobytes()
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file, kept between tasks."""
    return TextEncoder(path)


def in_parts(values: list, sizes: list[int], limit: int = PART):
    """Slices of ``values`` of about ``limit`` bytes, one value at least, so memory follows the part and not the batch."""
    start, held = 0, 0
    for k, size in enumerate(sizes):
        if held and held + size > limit:
            yield slice(start, k)
            start, held = k, 0
        held += size
    if start < len(values):
        yield slice(start, len(values))
