"""Balanced shards by longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

PIECE_ROWS = 100_000


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Give each (size, item), largest first, to the shard with the least so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        placed[item] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def balanced_shards(docs: DataFrame, shards: int = 8, bundles: int = 4096) -> DataFrame:
    """Place every document in a shard; equal texts share one, and bytes are balanced.

    A group is all rows of one text (null counts as empty), its size their
    bytes plus one for each row.  Groups above 1/``bundles`` of the total are
    scheduled on their own, so there are fewer than ``bundles`` of them.  The
    others are hashed into ``bundles`` bundles, each scheduled as one item.
    The schedule thus has a fixed largest length at any input size, and the
    fullest shard exceeds the emptiest by one item at most.

    Returns doc_id, size, text_crc32, shard and slot (gapless from 0 in each
    shard, by hash block and then doc_id).  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("_group")),
                 "shard-sizes")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("_group").agg(F.sum("size").alias("_bytes"))
    large = [(r["_bytes"], r["_group"]) for r in groups.where(F.col("_bytes") * bundles > total).collect()]
    bundle = F.pmod(F.xxhash64("_group"), F.lit(bundles))
    names = {key: bundles + i for i, (_, key) in enumerate(sorted(large))}
    own = spark.createDataFrame([(k, v) for k, v in names.items()], "_group string, _own long")
    rows = rows.join(F.broadcast(own), "_group", "left").withColumn("_item", F.coalesce("_own", bundle))
    sizes = rows.groupBy("_item").agg(F.sum("size").alias("_bytes")).collect()
    placed = longest_first([(r["_bytes"], r["_item"]) for r in sizes], shards)
    where = spark.createDataFrame(list(placed.items()), "_item long, shard int")
    rows = rows.join(F.broadcast(where), "_item")
    # Slots: a shard is numbered in pieces, each starting where the one before ends.
    pieces = count // PIECE_ROWS + 1
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(pieces)))
    starts = (rows.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("_rows"))
                  .withColumn("_start", F.sum("_rows").over(Window.partitionBy("shard").orderBy("_piece")) - F.col("_rows"))
                  .drop("_rows"))
    place = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("_place", place).join(starts, ["shard", "_piece"])
                .select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_place") - 1).alias("slot")))
