"""Benchmark passages in training text, found through an FM-index per shard.

The words of a shard of documents form one sequence over the benchmark's
vocabulary, of which an FM-index is built: a wavelet matrix over the
Burrows-Wheeler transform, and suffix positions kept for every few words. All
benchmark phrases are then searched backwards at once, their occurrences located,
and overlapping ones merged into spans. Words that no benchmark item holds can't
be part of an occurrence; they only separate the runs that are indexed.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiflux.llm.common import column_bytes, map_batches

WINDOW = 13
SHARD_BYTES = 16_000_000  # text indexed together; bounds a task's memory
BLOCK_BYTES = 16_000_000  # benchmark text searched in one pass, and sent to every task
SAMPLE = 8  # every so many words keep their suffix position

_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_PLAIN).split()


class WaveletMatrix:
    """Counts a symbol's occurrences before any position, for arrays of queries."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels, self.bits = [], max(1, int(n_symbols).bit_length())
        for level in reversed(range(self.bits)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(ones) - int(before[-1])
            self.levels.append((packed, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs in front of ``end``."""
        start = np.zeros_like(end)
        for level, (packed, before, zeros) in zip(reversed(range(self.bits)), self.levels, strict=True):
            one = (symbol >> level & 1).astype(bool)
            start, end = (
                np.where(one, zeros + r, p - r)
                for p, r in ((p, before[p >> 6] + np.bitwise_count(packed[p >> 6] & _low_bits(p & 63))) for p in (start, end))
            )
        return end - start


def _low_bits(n: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << n.astype(np.uint64)) - np.uint64(1)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling; each 0 is a symbol of its own."""
    n = len(symbols)
    rank = symbols.astype(np.int64) + n
    rank[symbols == 0] = np.arange(int((symbols == 0).sum()))
    step = 1
    order = np.argsort(rank, kind="stable")
    while True:
        in_order = rank[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[0], in_order[1:] != in_order[:-1]]))
        if new[order[-1]] == n - 1:
            return order
        follows = np.zeros(n, np.int64)
        follows[: n - step] = new[step:] + 1
        rank = new * (n + 1) + follows
        order = np.argsort(rank, kind="stable")
        step *= 2


class FMIndex:
    """Full-text index of runs of symbols (1 and up) that each end with a 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        last = symbols[order - 1]  # what precedes each suffix
        self.wavelet = WaveletMatrix(last, n_symbols)
        self.last = last
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols + 1))])
        kept = (order % SAMPLE == 0) | (last == 0)  # run starts are kept, so no walk leaves its run
        self.slot = np.cumsum(kept) - 1
        self.positions = order[kept]
        self.kept = kept

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each of the equally long phrases."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            low = self.first[symbol] + self.wavelet.rank(symbol, low)
            high = self.first[symbol] + self.wavelet.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back until one that is kept."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walk := np.flatnonzero(~self.kept[rows])):
            symbol = self.last[rows[walk]]
            rows[walk] = self.first[symbol] + self.wavelet.rank(symbol, rows[walk])
            steps[walk] += 1
        return self.positions[self.slot[rows]] + steps


class Phrases:
    """Windows of the benchmark's items as word codes, with the items of each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.codes: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            code = [self.codes.setdefault(w, len(self.codes) + 1) for w in words_of((text or "").encode())]
            for k in range(max(1, len(code) - window + 1) if code else 0):
                owners.setdefault(tuple(code[k : k + window]), set()).add(item)
        self.groups = [
            (np.array(phrases, np.int64), [sorted(x for x in owners[p] if x is not None) for p in phrases])
            for n in sorted({len(p) for p in owners})
            for phrases in [[p for p in owners if len(p) == n]]
        ]
        self.shortest = min((g[0].shape[1] for g in self.groups), default=0)


def search_shard(texts: list[list[bytes]], phrases: Phrases) -> list[tuple[list[list[int]], set]]:
    """For each document (as words): merged [start, stop) word spans, and the items found."""
    found = [([], set()) for _ in texts]
    if not phrases.groups:
        return found
    code = phrases.codes.get
    codes = np.concatenate([np.array([*(code(w, 0) for w in words), 0], np.int64) for words in texts] or [np.zeros(0, np.int64)])
    first = np.concatenate([[0], np.cumsum([len(words) + 1 for words in texts])])
    ends = np.flatnonzero(codes == 0)
    lengths = np.diff(ends, prepend=-1) - 1
    long = lengths >= phrases.shortest
    keep = np.zeros(len(codes) + 1, np.int64)
    np.add.at(keep, ends[long] - lengths[long], 1)
    np.add.at(keep, ends[long] + 1, -1)
    where = np.flatnonzero(np.cumsum(keep[:-1]))
    if not len(where):
        return found
    index = FMIndex(codes[where], len(phrases.codes))
    for group, items in phrases.groups:
        low, high = index.search(group)
        times = high - low
        total = int(times.sum())
        if not total:
            continue
        phrase = np.repeat(np.arange(len(group)), times)
        rows = np.arange(total) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        at = where[index.locate(rows)]
        doc = np.searchsorted(first, at, side="right") - 1
        for d, start, p in zip(doc.tolist(), (at - first[doc]).tolist(), phrase.tolist(), strict=True):
            found[d][0].append([start, start + group.shape[1]])
            found[d][1].update(items[p])
    return [(merge(spans), items) for spans, items in found]


def merge(spans: list[list[int]]) -> list[list[int]]:
    """Union of [start, stop) spans; touching ones become one."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def without_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
    parts, at = [], 0
    for start, stop in spans:
        parts.append(text[at : words[start][0]])
        at = words[stop - 1][1]
    return b"".join([*parts, text[at:]])


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> list[Phrases]:
    """The benchmark's phrases in blocks of bounded size."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("text"), F.lit(n))
    return [Phrases([tuple(r) for r in items.where(block == k).collect()]) for k in range(n)]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", cut: bool = False
) -> DataFrame:
    """Every document row as ``row``, with n_words, merged word ``spans`` and the ``items`` found in it.

    With ``cut``, also ``clean_text``: the text without its spans. NULL texts have
    no words; NULL or wordless items match nothing; an item without an id marks
    words but isn't listed; equal items and repeated rows are each reported. The
    benchmark is searched block by block within one pass over the documents.
    """
    blocks = _blocks(benchmark, item_id, item_text)
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            texts, start = column_bytes(batch, "text"), 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (stop == start or size + len(texts[stop] or b"") <= SHARD_BYTES):
                    size += len(texts[stop] or b"")
                    stop += 1
                words = [words_of(t) for t in texts[start:stop]]
                found = [([], set()) for _ in words]
                for phrases in blocks:
                    found = [(a + b, x | y) for (a, x), (b, y) in zip(found, search_shard(words, phrases), strict=True)]
                spans = [merge(s) for s, _ in found]
                out = {"row": batch["row"][start:stop], "n_words": [len(w) for w in words], "spans": spans}
                out["items"] = [sorted(x) for _, x in found]
                if cut:
                    out["clean_text"] = [without_spans(t, s) if s else t for t, s in zip(texts[start:stop], spans, strict=True)]
                yield out
                start = stop

    spans = T.ArrayType(T.ArrayType(T.LongType()))
    schema = T.StructType([rows.schema["row"]]).add("n_words", "long").add("spans", spans).add("items", T.ArrayType(T.StringType()))
    return map_batches(rows, run, schema.add("clean_text", "string") if cut else schema)


def share_hit() -> tuple:
    """Columns n_hit and contaminated (at least a twentieth of the words lie in benchmark passages)."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return n_hit.alias("n_hit"), ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")
