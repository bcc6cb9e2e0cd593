"""Byte-balanced shards: contiguous runs of documents with nearly equal numbers of bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared import saved

ROW_OVERHEAD = 8


def byte_balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut the documents, in id order, into ``shards`` contiguous runs of nearly equal bytes.

    Documents are dealt into ordered blocks. The total of each block gives the
    global start of the next, and a running sum inside the block gives every
    document its byte range. A document goes to the shard that holds the middle
    of its range, so a shard misses the equal target by at most one document.

    Returns the id column, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and
    ``slot`` (position in the shard, from 0). A null text has no bytes. Null ids
    come first; rows with the same id are ordered by size and checksum, so
    repeated rows are interchangeable. An empty table gives an empty result.
    """
    sized = saved(
        docs.select(
            F.col(id_column).alias("id"),
            (F.coalesce(F.octet_length(text_column), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text_column), F.lit("")).cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-sizes",
    )
    order = ["id", "size", "text_crc32", "row"]  # the row number splits an id that many rows share
    blocks = saved(sized.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "size-blocks")

    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.groupBy("block")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "block",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    inside = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        blocks.withColumns({"end": F.sum("size").over(inside), "nth": F.count("*").over(inside)})
        .join(F.broadcast(starts), "block")  # one row per block
        .withColumns({
            "twice_middle": 2 * (F.col("bytes_before") + F.col("end")) - F.col("size"),
            "position": F.col("rows_before") + F.col("nth") - 1,
        })
        .withColumn("shard", F.expr(f"cast(twice_middle * {int(shards)} div (2 * total) as int)"))
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
