"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand slots for good.  A small map
says which shard holds each slot; only this map changes when shards are
balanced or added, and each change is stored as a new version.  The map has
``slots`` entries whatever the size of the data, so it is edited on the
driver; all work on records stays in Spark SQL functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SLOTS = 4096


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: decided by its key alone (null keys share a slot)."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot: str = "vslot", size: str = "size") -> DataFrame:
    """Rows and bytes in each slot."""
    return records.groupBy(slot).agg(F.count("*").alias("n_rows"), F.sum(size).alias("n_bytes"))


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """Version 0: slots dealt to the shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(slot_map: list[int], loads: list[int], shards: int) -> list[int]:
    """Edit the map until no move of one slot, or swap of two, evens the fullest and emptiest shard.

    Each step takes the change that brings these two shards closest together,
    so few slots move.  A shard number without slots is a new, empty shard.
    """
    slot_map = list(slot_map)
    held = [[] for _ in range(shards)]
    for slot, shard in enumerate(slot_map):
        held[shard].append(slot)
    total = [sum(loads[s] for s in own) for own in held]
    for _ in range(4 * len(slot_map)):
        full, free = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[free]
        change = _best_change(held[full], held[free], loads, gap)
        if change is None:
            break
        out, back = change
        for slot, source, target in ((out, full, free), (back, free, full)):
            if slot is not None:
                held[source].remove(slot)
                held[target].append(slot)
                total[source] -= loads[slot]
                total[target] += loads[slot]
                slot_map[slot] = target
    return slot_map


def _best_change(full: list[int], free: list[int], loads: list[int], gap: int) -> tuple[int, int | None] | None:
    """The slot to move, and the one to take back if a swap does better; none if nothing shrinks the gap."""
    best, change = gap, None
    for slot in full:
        left = abs(gap - 2 * loads[slot])
        if left < best:
            best, change = left, (slot, None)
    if best <= gap // 8:
        return change
    back = sorted(free, key=loads.__getitem__)
    at = 0
    for slot in sorted(full, key=loads.__getitem__):
        while at < len(back) and 2 * (loads[slot] - loads[back[at]]) > gap:
            at += 1
        for k in (at - 1, at):
            if 0 <= k < len(back):
                left = abs(gap - 2 * (loads[slot] - loads[back[k]]))
                if left < best:
                    best, change = left, (slot, back[k])
    return change


def store_map(spark: SparkSession, folder: str, version: int, slot_map: list[int]) -> None:
    """Write one version of the map as a table (slot, shard) below ``folder``."""
    (spark.range(len(slot_map), numPartitions=1)
     .select(F.col("id").cast("int").alias("slot"), shard_column(F.col("id").cast("int"), slot_map).alias("shard"))
     .write.mode("errorifexists").parquet(f"{folder}/version={version}"))


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> list[int]:
    """A stored version of the map, by default the latest."""
    table = spark.read.parquet(folder)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return [r.shard for r in table.where(F.col("version") == version).orderBy("slot").collect()]


def shard_column(slot: Column, slot_map: list[int]) -> Column:
    """The shard of a slot by the map, as a constant array looked up in place."""
    return F.get(F.from_json(F.lit(json.dumps(slot_map)), "array<int>"), slot)


def place(records: DataFrame, slot_map: list[int], slot_rows: list[int], order: list[str],
          slot: str = "vslot") -> DataFrame:
    """Add ``shard`` and ``position``, which counts the records of each shard from 0 without gaps.

    A shard's slots follow each other, so a record's position is its slot's
    start plus its rank within the slot, and no task sorts a whole shard.
    """
    start, filled = [0] * len(slot_map), {}
    for k, shard in enumerate(slot_map):
        start[k] = filled.get(shard, 0)
        filled[shard] = start[k] + slot_rows[k]
    starts = F.get(F.from_json(F.lit(json.dumps(start)), "array<bigint>"), F.col(slot))
    rank = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    return (records.withColumn("shard", shard_column(F.col(slot), slot_map))
            .withColumn("position", starts + rank - 1))
