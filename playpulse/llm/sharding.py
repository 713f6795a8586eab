"""Sharding through fixed virtual slots.

A record's key is hashed into one of a few thousand slots, and that never changes. Which shard
holds a slot is written in a small versioned map. Rebalancing, or adding a shard, edits the map:
only the records of the slots that moved have to be copied.

The map and the bytes per slot have one row per slot whatever the size of the data, so both are
handled on the driver and broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.scratch import keep
from playpulse.plans.storage import list_dirs

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The fixed virtual slot of a key; a null key has one too."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str) -> dict[int, int]:
    """Total size per slot. At most one entry per slot."""
    return {r[0]: int(r[1] or 0) for r in records.groupBy(slot).agg(F.sum(size)).collect()}


def build_map(sizes: Mapping[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map: slots from the largest down, each to the shard with the fewest bytes so far."""
    loads = [(0, 0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, count, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), count + 1, shard))
    return placed


def rebalance(current: Mapping[int, int], sizes: Mapping[int, int], shards: int) -> dict[int, int]:
    """Edit a map for `shards` shards, moving slots only from shards above the mean to those below.

    Slots of shards that no longer exist move first. Each further move takes the largest slot of
    the fullest shard that still leaves the emptiest one no fuller than it was, and the edit ends
    when no such slot is left.
    """
    placed = dict(current)
    held: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards
    homeless = []
    for slot, shard in placed.items():
        if shard < shards:
            held[shard].add(slot)
            loads[shard] += sizes.get(slot, 0)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        placed[slot] = to
        held[to].add(slot)
        loads[to] += sizes.get(slot, 0)

    for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        move(slot, min(range(shards), key=lambda x: (loads[x], x)))
    while True:
        full = max(range(shards), key=lambda x: (loads[x], -x))
        empty = min(range(shards), key=lambda x: (loads[x], x))
        gap = loads[full] - loads[empty]
        fits = [s for s in held[full] if 0 < sizes.get(s, 0) * 2 <= gap]
        if not fits:
            return placed
        slot = max(fits, key=lambda s: (sizes[s], -s))
        held[full].remove(slot)
        loads[full] -= sizes[slot]
        move(slot, empty)


def save_map(spark: SparkSession, placed: Mapping[int, int], path: str) -> int:
    """Append the map to its table as the next version and return that version."""
    version = 1 + max((int(d.partition("=")[2]) for d in list_dirs(spark, path) if d.startswith("version=")), default=0)
    rows = spark.createDataFrame(sorted(placed.items()), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version}")
    return version


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of a stored map: slot, shard."""
    return spark.read.schema("slot int, shard int").parquet(f"{path.rstrip('/')}/version={version}")


def place_records(records: DataFrame, placed: DataFrame, slot: str, order: list[str]) -> DataFrame:
    """Add `shard` and `place`, each record's position in its shard, gapless from 0.

    Positions are counted within a slot and shifted by the slots before it in the shard, so no
    task ever holds a whole shard.
    """
    counts = records.groupBy(slot).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.join(counts.withColumnRenamed(slot, "slot"), "slot")
        .select(F.col("slot").alias(slot), "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    within = F.row_number().over(Window.partitionBy(slot).orderBy(*order)) - 1
    return (
        records.withColumn("_within", within)
        .join(F.broadcast(shifts), slot)
        .withColumn("place", F.col("_shift") + F.col("_within"))
        .drop("_shift", "_within")
    )


def shard_documents(documents: DataFrame, map_path: str, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """Put documents into shards of near equal bytes and store the map that says where.

    A document's size is its UTF-8 bytes plus one; a null text counts as empty. Returns doc_id,
    size, text_crc32 (unsigned; 0 for a null text), virtual_slot, shard and place. Repeated rows
    keep their count; an empty table gives an empty result and a map all the same.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    records = keep(
        documents.select(
            documents["doc_id"].alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            slot_of(documents["doc_id"], slots).alias("virtual_slot"),
        ),
        "shard-sizes",
    )
    spark = documents.sparkSession
    placed = build_map(slot_sizes(records, "virtual_slot", "size"), shards, slots)
    version = save_map(spark, placed, map_path)
    return place_records(records, load_map(spark, map_path, version), "virtual_slot", ["doc_id", "text_crc32"])
