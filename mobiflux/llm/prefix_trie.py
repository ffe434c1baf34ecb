"""The trie of conversations that begin alike, with what could be saved by encoding shared turns once.

Conversations are dealt into shards by ranges of their ids. Each shard is indexed
vertically: for a place and a turn, a bitmap of the conversations that have the turn
there. A node's conversations are a bitmap too; its intersections with the bitmaps
of the next place are its children. The shards' tries are then joined node by node.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.session import stored

# A shard takes ids that agree but for so many last bits: at most 2048 conversations.
SHARD_BITS = 11

_LOCAL = (
    "shard long, row long, above long, node binary, parent binary, depth long, size long, conv_id long, n_convs long, ends array<long>"
)
_TOTALS = "node binary, parent_conv_id long, n_leaves long, saved_bytes long"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has a row per node: node (a digest of its turns), conv_id (the smallest of its
    conversations), depth, parent_conv_id, n_convs, n_children, and for the subtree
    from the node down n_leaves and saved_bytes. ``ends`` has the conversations that end at a
    node, in ascending lists: node, shard, conv_ids; lists of later shards have larger ids.
    """

    nodes: DataFrame
    ends: DataFrame


def _places(bits: int) -> list[int]:
    found = []
    while bits:
        low = bits & -bits
        found.append(low.bit_length() - 1)
        bits ^= low
    return found


def grow(paths: dict[int, list[tuple[bytes, int]]]) -> list[tuple]:
    """Nodes of one shard's trie, each followed by its subtree, from the turns (content, size) of each id, ids ascending.

    A node is (row of its parent, node, parent, depth, size of its last turn, smallest id, ids, ids that end there).
    """
    ids, turns = list(paths), list(paths.values())
    having: dict[tuple, int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for k, path in enumerate(turns):
        ending[len(path)] |= 1 << k
        for place, turn in enumerate(path):
            having[place, turn] |= 1 << k
    nodes: list[tuple] = []
    open_nodes = [(None, b"", None, 0, 0, (1 << len(ids)) - 1)]
    while open_nodes:
        above, node, parent, depth, size, members = open_nodes.pop()
        ends = members & ending.get(depth, 0)
        lowest = (members & -members).bit_length() - 1
        nodes.append((above, node, parent, depth, size, ids[lowest], members.bit_count(), [ids[k] for k in _places(ends)]))
        rest = members ^ ends
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & having[depth, turn]
            rest ^= child
            name = hashlib.sha256(node + turn[0]).digest()
            open_nodes.append((len(nodes) - 1, name, node, depth + 1, turn[1], child))
    return nodes


def _grow_shard(key: tuple, rows: pa.Table) -> pa.Table:
    ordered = rows.sort_by([(c, "ascending") for c in ("conv_id", "numbered", "turn", "content")])
    paths: dict[int, list] = {}
    for name, content, size in zip(*(ordered[c].to_pylist() for c in ("conv_id", "content", "size")), strict=True):
        path = paths.setdefault(name, [])
        if content is not None:
            path.append((content, size))
    above, node, parent, depth, size, first, n, ends = zip(*grow(paths), strict=True)
    columns = ([key[0].as_py()] * len(node), range(len(node)), above, node, parent, depth, size, first, n, ends)
    names = [c.split(" ")[0] for c in _LOCAL.split(", ")]
    types = [pa.int64()] * 3 + [pa.binary()] * 2 + [pa.int64()] * 4 + [pa.list_(pa.int64())]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _add_up(rows: pa.Table) -> pa.Table:
    """Sums over subtrees within a shard; a turn is saved each time but once, where the node's first conversation is."""
    rows = rows.sort_by("row")
    above, node, size, n, first, here, childless = (
        rows[c].to_pylist() for c in ("above", "node", "size", "n_here", "conv_id", "here", "childless")
    )
    saved = [(k - own) * s for k, own, s in zip(n, here, size, strict=True)]
    leaves = [int(own and ends) for own, ends in zip(here, childless, strict=True)]
    for k in range(len(node) - 1, 0, -1):
        saved[above[k]] += saved[k]
        leaves[above[k]] += leaves[k]
    parents = [None if k is None else first[k] for k in above]
    whole = [pa.int64()] * 3
    return pa.table(
        [pa.array(node, pa.binary()), *(pa.array(c, t) for c, t in zip((parents, leaves, saved), whole, strict=True))],
        ["node", "parent_conv_id", "n_leaves", "saved_bytes"],
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> PrefixTrie:
    """The trie of all conversations in ``turns``, and of those in ``conversations`` that may have no turn.

    Turns are equal if role and text are; NULL counts as empty. They are ordered by ``turn``,
    NULL first, turns with the same number by a digest of their content; repeated rows are turns of their own. Rows without a conversation id
    are left out. Without any conversation there is no node, not even the root.

    Only digests of the turns are shuffled. A task holds one shard: at most 2048 conversations.
    """
    name, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.char_length(name).cast("string"), F.lit(":"), name, said), 256))
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.col(turn).isNotNull().cast("int").alias("numbered"),
        F.col(turn).alias("turn"),
        content.alias("content"),
        F.octet_length(said).cast("long").alias("size"),
    )
    if conversations is not None:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[1:]]
        rows = rows.union(conversations.select(F.col(conv_id).cast("long").alias("conv_id"), *nothing).distinct())
    dealt = rows.where("conv_id IS NOT NULL").groupBy(F.shiftright("conv_id", SHARD_BITS).alias("shard"))
    local = stored(dealt.applyInArrow(_grow_shard, _LOCAL), "shard-tries")

    whole = local.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.min("shard").alias("home"),
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
    )
    whole = stored(whole, "trie-nodes")
    below = whole.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = whole.drop("parent").join(below, "node", "left").fillna(0, ["n_children"])
    facts = known.select("node", "conv_id", "home", (F.col("n_children") == 0).alias("childless"))
    here = local.select("shard", "row", "above", "node", "size", F.col("n_convs").alias("n_here"))
    here = here.join(facts, "node").withColumn("here", F.col("home") == F.col("shard"))
    parts = here.groupBy("shard").applyInArrow(_add_up, _TOTALS)
    totals = parts.groupBy("node").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")
    )
    ends = local.where(F.size("ends") > 0).select("node", "shard", F.col("ends").alias("conv_ids"))
    return PrefixTrie(known.drop("home").join(totals, "node"), ends)


def digest_ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids that end at each node, ascending, with commas between them.

    Lists are hashed one after another as they arrive in order, so a node where very many end needs no more memory.
    """

    def run(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"].to_pylist(), batch["conv_ids"].to_pylist(), strict=True):
                more = ",".join(map(str, ids)).encode()
                if name == node:
                    state.update(b"," + more)
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(more)
            yield _digests(done)
        if state:
            yield _digests([(node, state.hexdigest())])

    return ends.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(run, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, texts = pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())
    return pa.RecordBatch.from_arrays([nodes, texts], ["node", "ends_sha256"])
