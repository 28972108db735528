"""Cutting a table into contiguous shards of nearly equal size in bytes.

Rows are put in order by ranges, so each partition holds a stretch of the order. The sizes of the
partitions give the size of everything before each of them, a running sum inside a partition does
the rest, and shards end where the global sum passes equal targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aislewise.llm.staging import unused, written

SHARDS = 16


def byte_size(text: Column) -> Column:
    """Bytes a text takes in UTF-8 with a line end; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_positions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shards: int = SHARDS) -> DataFrame:
    """Give every row its shard and place: id, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Rows are ordered by id (null first), then checksum. A row belongs to the shard whose share of
    all bytes holds the row's middle, so each shard is at most one row away from its target. Slots
    count from 0 within a shard without gaps. Repeated rows have places of their own. A shard can
    stay empty if there are few rows or one outweighs its target.
    """
    rows = docs.select(F.col(id_col).alias("id"), byte_size(F.col(text_col)).alias("size"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"))
    # Written once, as every later step must see the same partitions.
    rows = written(rows.repartitionByRange("id", "text_crc32", "size")
                   .withColumn("part", F.spark_partition_id()), "shard-rows")
    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per partition
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                         F.sum("bytes").over(W.partitionBy(F.lit(0))).alias("total"))
    inside = W.partitionBy("part").orderBy("id", "text_crc32", "size").rowsBetween(W.unboundedPreceding, 0)
    placed = (rows.withColumn("upto", F.sum("size").over(inside)).withColumn("n", F.count("*").over(inside))
              .join(F.broadcast(parts), "part"))  # one row per partition
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    placed = written(placed.select(
        "id", "size", "text_crc32", (F.col("rows_before") + F.col("n")).alias("place"),
        F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard")),
        "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def with_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS,
                shard_col: str = "shard") -> DataFrame:
    """Add the shard of ``shard_positions`` to whole rows without moving them.

    Shards are contiguous in the order of id and checksum, so the first key of each shard is all
    that is needed to place a row. Rows equal in both stay together in the later shard. If ``docs`` has
    a column named like ``shard_col``, it stays, and the new one ends in an underscore.
    """
    starts = (shard_positions(docs, id_col, text_col, shards).groupBy("shard")
              .agg(F.min(F.struct(F.col(id_col).alias("id"), "text_crc32")).alias("start"))
              .where("shard > 0").orderBy("shard").collect())  # one row per shard
    id_type = docs.schema[id_col].dataType
    key = F.struct(F.col(id_col).alias("id"),
                   F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"))
    shard = F.lit(0)
    for row in starts:
        start = F.struct(F.lit(row.start.id).cast(id_type).alias("id"),
                         F.lit(row.start.text_crc32).cast("long").alias("text_crc32"))
        shard = F.when(key >= start, row.shard).otherwise(shard)
    return docs.withColumn(unused(docs, shard_col), shard)
