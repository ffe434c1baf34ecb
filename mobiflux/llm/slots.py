"""Sharding through fixed virtual slots.

Every record hashes into one of a few thousand slots for good. What moves when
shards fill unevenly or their number changes is only the slot-to-shard map, kept
as one stored version after another.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int, slot_bytes long"


def with_slots(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes and one for the record's end), crc of the text, virtual slot; NULL text is empty.

    A NULL id hashes by its text's checksum, so that many such rows still spread.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    )
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32")).otherwise(F.xxhash64("doc_id"))
    return rows.withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))


def assign(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of every slot, with near equal bytes per shard.

    Without a current map the largest slots go first, each to the lightest shard.
    With one, slots leave only shards above the mean (or dropped ones), largest
    slots that fit the excess first, so that little data moves.
    """
    load = dict.fromkeys(range(shards), 0)
    placed, loose = {}, sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s))
    if current:
        mean = sum(slot_bytes.values()) / shards
        for slot in loose:
            if current.get(slot, shards) < shards:
                placed[slot] = current[slot]
                load[current[slot]] += slot_bytes[slot]
        for slot in loose:
            shard = placed.get(slot)
            if shard is not None and load[shard] - slot_bytes[slot] >= mean:
                del placed[slot]
                load[shard] -= slot_bytes[slot]
        loose = [s for s in loose if s not in placed]
    heap = [(b, s) for s, b in load.items()]
    heapq.heapify(heap)
    for slot in loose:
        b, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (b + slot_bytes[slot], shard))
    return placed


class SlotMap:
    """Versions of a slot-to-shard map in a folder; each version is written once and never changed."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = SLOTS):
        self.spark, self.folder, self.slots = spark, folder, slots

    def version(self, number: int) -> DataFrame:
        return self.spark.read.schema(MAP_SCHEMA).parquet(f"{self.folder}/map-{number:06d}")

    def store(self, number: int, records: DataFrame, shards: int, previous: int | None = None) -> DataFrame:
        """Write version ``number`` for the records' present sizes, edited from version ``previous`` if given.

        Only one row per slot reaches the driver, at most ``slots`` rows.
        """
        measured = records.groupBy("virtual_slot").agg(F.sum("size").alias("b")).collect()
        slot_bytes = dict.fromkeys(range(self.slots), 0) | {r["virtual_slot"]: r["b"] for r in measured}
        current = {r["virtual_slot"]: r["shard"] for r in self.version(previous).collect()} if previous is not None else None
        placed = assign(slot_bytes, shards, current)
        rows = [(number, slot, placed[slot], slot_bytes[slot]) for slot in sorted(placed)]
        self.spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{self.folder}/map-{number:06d}")
        return self.version(number)


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Records with their shard and their gapless position in it.

    Positions count slot by slot, so ranking runs within one virtual slot at a
    time. The map has one row per slot and is broadcast.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    ranked = records.withColumn("rank", rank)
    return ranked.join(F.broadcast(starts), "virtual_slot").withColumn("position", F.col("first") + F.col("rank") - 1)
