"""Sharding over fixed virtual slots.

Records are hashed into thousands of slots that never change. A small map assigns
slots to shards; balancing shards edits the map and moves whole slots, and every
edit is kept as a new version. Only per-slot totals, of which there is a fixed
number, ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.session import fresh_dir
from eventflow.sources.tables import read_table

SLOTS = 4096
MAP = "version int, virtual_slot int, shard int, slot_bytes long, first_position long"


def virtual_slot(slots: int) -> Column:
    """Slot of a record, from its id and the checksum of its text, so repeated ids spread too."""
    return F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")


def sized_records(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 1), checksum and virtual slot of each document."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (documents.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                             F.crc32(text).alias("text_crc32"))
            .withColumn("virtual_slot", virtual_slot(slots)))


def rebalanced(shard_of: list[int], weights: list[int], shards: int) -> list[int]:
    """Edit a slot map until no single move evens out the fullest and the emptiest shard.

    Each step moves the slot whose weight is nearest to half of their difference.
    """
    shard_of = list(shard_of)
    loads = [0] * shards
    members: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        loads[shard] += weights[slot]
        if weights[slot]:
            members[shard].add(slot)
    while True:
        full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        fitting = [slot for slot in members[full] if weights[slot] < gap]
        if not fitting:
            return shard_of
        slot = min(fitting, key=lambda s: (abs(2 * weights[s] - gap), s))
        members[full].remove(slot)
        members[empty].add(slot)
        loads[full] -= weights[slot]
        loads[empty] += weights[slot]
        shard_of[slot] = empty


def write_map(spark: SparkSession, path: str, version: int, shard_of: list[int],
              totals: dict[int, tuple[int, int]], shards: int) -> None:
    """Append one version of the slot map, with each slot's first position in its shard."""
    following = [0] * shards
    rows = []
    for slot, shard in enumerate(shard_of):
        size, count = totals.get(slot, (0, 0))
        rows.append((version, slot, shard, size, following[shard]))
        following[shard] += count
    spark.createDataFrame(rows, MAP).coalesce(1).write.mode("append").parquet(path)


def assign_shards(spark: SparkSession, documents: DataFrame, shards: int = 16, slots: int = SLOTS,
                  map_path: str | None = None) -> DataFrame:
    """Put every document into a shard so that shards hold nearly the same bytes.

    ``map_path`` names a new folder for the versioned map: version 0 deals the
    slots out in turn, version 1 is its edit for the measured bytes. Returns
    doc_id, size, text_crc32, shard, slot (position in the shard, from 0 without
    gaps), virtual_slot and map_version. Null texts count as empty; repeated rows
    each get a position.
    """
    records = sized_records(documents, slots)
    totals = {row.virtual_slot: (row.size, row.n) for row in records.groupBy("virtual_slot").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()}  # one row per slot
    path = map_path or fresh_dir(spark, "slot-map")
    first = [slot % shards for slot in range(slots)]
    write_map(spark, path, 0, first, totals, shards)
    weights = [totals.get(slot, (0, 0))[0] for slot in range(slots)]
    write_map(spark, path, 1, rebalanced(first, weights, shards), totals, shards)

    current = spark.read.schema(MAP).parquet(path).where("version = 1")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("within", within).join(F.broadcast(current), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_position") + F.col("within") - 1).alias("slot"),
                    "virtual_slot", F.col("version").alias("map_version")))


def shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 shards of nearly equal size."""
    placed = assign_shards(spark, read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
