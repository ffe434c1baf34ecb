"""Packing of examples into training sequences as vector bin packing.

A sequence is a bin with several limits that all hold at once: its tokens, its
number of segments and its loss-bearing tokens. Bins are filled one after
another, always with the fitting piece whose needs point most in the direction
of the room left (the dot-product heuristic).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.llm.common import map_batches
from mobiflux.llm.encoding import PART, encoder, in_parts

# Pieces weighed against each other; bounds a task's memory and time, not the input.
POOL = 1024
# Room too small to be worth another cut.
MIN_CUT = 32


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 2048  # a lower limit leaves padding where documents are shorter than tokens / segments
    loss_tokens: int = 2048


def fill(sizes: np.ndarray, limits: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Place pieces of (tokens, segments, loss tokens) into bins: (piece, first token, tokens, bin).

    A piece that fits no bin as it is gets cut where the open bin ends, so only
    the last bin has much room left. The loss tokens of a piece are its last ones.
    """
    left = sizes.astype(np.int64).copy()
    taken = np.zeros(len(left), np.int64)
    weight = left.mean(0) / limits**2.0
    alive = np.ones(len(left), bool)
    out, bin_no, remaining = 0, 0, None
    placed = []
    remaining = limits.astype(np.int64).copy()
    while out < len(left):
        fits = alive & (left <= remaining).all(1)
        if fits.any():
            k = int(np.where(fits, left @ (weight * remaining), -1.0).argmax())
            placed.append((k, int(taken[k]), int(left[k, 0]), bin_no))
            remaining -= left[k]
            alive[k] = False
            out += 1
            continue
        room = int(min(remaining[0], remaining[2])) if remaining[1] > 0 else 0
        if room >= MIN_CUT:
            k = int(np.where(alive, left[:, 0], -1).argmax())
            free = int(left[k, 0] - left[k, 2])  # its head without loss
            cut = min(int(remaining[0]), free + int(remaining[2]), int(left[k, 0]) - 1)
            placed.append((k, int(taken[k]), cut, bin_no))
            taken[k] += cut
            left[k] -= (cut, 0, max(0, cut - free))
        bin_no += 1
        remaining = limits.astype(np.int64).copy()
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: Limits = Limits(),
    doc_id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    at_once: int = PART,
) -> DataFrame:
    """Encode every document, end it with ``end_id`` and pack all ids into sequences.

    One row per piece: doc_id, start (ids of the document before it), ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset in the sequence. Ids of
    ``prompt``, a column put before the text, bear no loss. NULL and empty texts
    consist of the end id; repeated rows are packed each; row order and ties
    only affect which sequence a piece lands in. Each task packs what it reads,
    so nothing is shuffled. It encodes about ``at_once`` characters at once.
    """
    body = [F.col(doc_id).alias("doc_id"), F.col(text).alias("text")]
    rows = docs.select(*body, (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    longest = min(limits.tokens, limits.loss_tokens)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        ids_of, task, sequences = encoder(tokenizer), TaskContext.get().partitionId() << 33, 0
        pool: list[tuple] = []  # (doc_id, start, ids, loss tokens, tokens of the document)
        enough = POOL

        def emit(last=False):
            """The filled sequences; pieces of the one still open go back to the pool until the last call."""
            nonlocal sequences, pool
            sizes = np.array([(len(p[2]) // 4, 1, p[3]) for p in pool], np.int64)
            at: dict[int, int] = {}
            out = {k: [] for k in ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")}
            placed, again = fill(sizes, most), []
            still_open = None if last else placed[-1][3]
            for k, first, n, bin_no in placed:
                name, start, ids, loss, total = pool[k]
                if bin_no == still_open:
                    again.append((name, start + first, ids[4 * first : 4 * (first + n)], min(loss, n), total))
                    continue
                offset = at.get(bin_no, 0)
                at[bin_no] = offset + n
                row = (name, start + first, ids[4 * first : 4 * (first + n)], total, task + sequences + bin_no, offset)
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
            sequences += len(at)
            pool = again
            return out

        for batch in batches:
            names, texts, prompts = (batch[c].to_pylist() for c in ("doc_id", "text", "prompt"))
            for part in in_parts(texts, [len(t or "") + len(p or "") for t, p in zip(texts, prompts, strict=True)], at_once):
                heads = ids_of.encode(prompts[part]) if prompt else [b""] * len(texts[part])
                for name, head, tail in zip(names[part], heads, ids_of.encode(texts[part]), strict=True):
                    ids, quiet = head + tail + end, len(head) // 4
                    total = len(ids) // 4
                    for start in range(0, total, longest):
                        stop = min(start + longest, total)
                        pool.append((name, start, ids[4 * start : 4 * stop], stop - max(start, min(stop, quiet)), total))
                        if len(pool) >= enough:
                            yield emit()
                            enough = len(pool) + POOL
        if pool:
            yield emit(last=True)

    kind = dict(rows.dtypes)["doc_id"]
    return map_batches(
        rows, run, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
