"""Phrases that a text repeats back to back, and the text with each said once.

A run is a stretch of words with a period: words that far apart are the same. Runs
are found through the suffix array of a text's words. Each stretch of suffixes with
a common beginning of some length (an LCP interval) is looked at once, without
building the suffix tree: if a word later or earlier by that length starts a suffix
of the same interval but of another child, the beginning stands there twice in a
row and ends a run. Asking this for all children but the largest one finds every
such pair. Moving the pair to the left as long as the period holds gives the run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.llm.common import map_batches
from mobiflux.llm.encoding import in_parts

# Characters of text handled at once; a longer text is handled alone.
PART = 1_000_000

SPACE = r"[\x20\x09-\x0D]+"


def rankings(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes; the last ranking has no ties.

    Suffixes have equal ranks exactly if that many first codes are equal. No code
    may occur in two texts, and each text ends with a code of its own.
    """
    n = len(codes)
    levels, rank, live, following, size = [], np.zeros(n, np.int32), np.arange(n), codes, 1
    while len(live):
        key = rank[live].astype(np.int64) * n + following
        order = np.argsort(key, kind="stable")
        live, key = live[order], key[order]
        old = rank[live]
        part = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        group = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
        sizes = np.diff(np.append(part, len(live)))
        rank = rank.copy()
        rank[live] = old + np.repeat(part, sizes) - np.repeat(group, np.diff(np.append(group, len(live))))
        levels.append(rank)
        live = live[np.repeat(sizes > 1, sizes)]
        following = rank[live + size].astype(np.int64)
        size *= 2
    return levels


def common_beginnings(levels: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """How many first codes each suffix, in order, shares with the one before it."""
    shared = np.zeros(len(suffixes), np.int64)
    at = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    a, b = suffixes[at - 1].copy(), suffixes[at].copy()
    for k in reversed(range(len(levels))):
        step = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a += step
        b += step
    shared[at] = b - suffixes[at]
    return shared


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders inside LCP intervals, and the first and the last border (exclusive) of the interval each one splits."""
    borders = np.flatnonzero(shared)
    depth = shared[borders]
    least, width = [shared], 1
    while least[-1].any():
        last = least[-1]
        least.append(np.minimum(last, np.append(last[width:], np.zeros(min(width, len(last)), last.dtype))))
        width *= 2
    low, high = borders.copy(), borders + 1
    for k in reversed(range(len(least))):
        width = 1 << k
        low -= width * ((low >= width) & (least[k][np.maximum(low - width, 0)] >= depth))
        high += width * (least[k][np.minimum(high, len(shared) - 1)] >= depth) * (high < len(shared))
    return borders, low, high


def paired_beginnings(suffixes: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of every phrase that follows itself and is not followed by its own first word again."""
    borders, low, high = _intervals(shared)
    if not len(borders):
        return borders, borders
    order = np.argsort(low * (len(shared) + 1) + high, kind="stable")
    borders, low, high = borders[order], low[order], high[order]
    first = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
    interval = np.cumsum(first) - 1
    until = np.where(np.append(first[1:], True), high, np.append(borders[1:], 0))
    # children: what lies between the borders of an interval, and what lies before its first one
    child_low, child_high = np.append(borders, low[first] - 1), np.append(until, borders[first])
    of = np.append(interval, interval[first])
    sizes = child_high - child_low
    order = np.lexsort((sizes, of))
    small = order[np.append(of[order][1:] == of[order][:-1], False)]  # all but the largest of each
    sizes, heads = sizes[small], np.flatnonzero(first)[of[small]]
    member = np.repeat(np.arange(len(small)), sizes)
    at = np.arange(len(member)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + child_low[small][member]
    inside = (low[heads] - 1)[member], high[heads][member]
    own = child_low[small][member], child_high[small][member]
    length, start = shared[borders[heads]][member], suffixes[at]
    found = []
    for other, begin in ((start + length, start), (start - length, start - length)):
        rank = place[np.maximum(other, 0)]
        paired = (other >= 0) & (rank >= inside[0]) & (rank < inside[1]) & ((rank < own[0]) | (rank >= own[1]))
        found.append((begin[paired], length[paired]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def runs_of(codes: np.ndarray, min_length: int, min_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, by start and then period. For ``codes`` see :func:`rankings`."""
    levels = rankings(codes)
    place = levels[-1]
    suffixes = np.empty(len(codes), np.int64)
    suffixes[place] = np.arange(len(codes))
    start, period = paired_beginnings(suffixes, place, common_beginnings(levels, suffixes))
    end = start + 2 * period
    for k in reversed(range(len(levels))):
        before = np.maximum(start - (1 << k), 0)
        start = np.where((start >= 1 << k) & (levels[k][before] == levels[k][before + period]), before, start)
    long = end - start >= np.maximum(min_length, min_periods * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # multiples of a run's period give the same stretch again
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values)


def _collapse(texts: pa.Array, min_length: int, min_periods: int) -> dict:
    """The runs of each text, and its words without the repeats."""
    split = pc.split_pattern_regex(texts.fill_null(""), SPACE)
    words, text_of = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(words, "")
    words, text_of = words.filter(filled), text_of[filled.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    counts = np.bincount(text_of, minlength=len(texts))
    # a word's code is its text's own, and so is the code that ends the text
    at = np.arange(len(words)) + text_of
    codes = np.empty(len(words) + len(texts), np.int64)
    ends = np.cumsum(counts + 1) - 1
    codes[ends] = -1 - np.arange(len(texts))
    codes[at] = text_of.astype(np.int64) * max(len(coded.dictionary), 1) + coded.indices.to_numpy()
    start, end, period = runs_of(codes, min_length, min_periods)
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    stays = np.cumsum(change)[at] == 0
    owner = np.searchsorted(ends, start)
    first = ends[owner] - counts[owner]
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - first, end - start, period)], ["start", "length", "period"])
    kept = _lists(words.filter(pa.array(stays)), np.bincount(text_of[stays], minlength=len(texts)))
    return {"runs": _lists(runs, np.bincount(owner, minlength=len(texts))), "collapsed": pc.binary_join(kept, " ")}


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """doc_id, runs (start, length, period) and the collapsed text of every row.

    Words are what stands between ASCII white space, numbered from 0. A run has at
    least ``min_length`` words and ``min_periods`` of its smallest period, and no
    word beside it continues it. Runs are sorted by start, then period. The collapsed
    text has the words that no run repeats, with one space between them. NULL, empty and blank texts have no runs and
    collapse to an empty text; rows with equal or missing ids are judged each on their own. Tasks read
    rows where they lie, without a shuffle, and hold about 300 bytes per word of the longest text.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_pylist()
            for part in in_parts(sizes, sizes, PART):
                piece = batch.slice(part.start, part.stop - part.start)
                yield {"doc_id": piece["doc_id"], **_collapse(piece["text"], min_length, min_periods)}

    kind = dict(rows.dtypes)["doc_id"]
    return map_batches(rows, run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
