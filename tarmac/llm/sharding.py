"""Contiguous shards of nearly equal size, cut from a global running sum.

The documents are put in the order of their ids, in range partitions.  Each
partition's total size and row count give the running sums at its start; a
window inside the partition does the rest.  No task sees more than its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import written


def shard(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Documents with ``size``, ``text_crc32``, ``shard`` and ``slot``, their place in the shard.

    ``size`` is the text's length in UTF-8 and ``overhead`` bytes; a null text
    has none but the overhead, and the checksum of an empty one.  A document
    belongs to the shard in which the middle of its bytes falls when all bytes
    are cut into equal parts, so a shard misses its target by one document at
    most.  Null ids come first.  Equal ids are ordered by checksum, and exact
    repeats may swap places.  Every row is kept.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    thin = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), (F.octet_length(body) + F.lit(overhead)).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("tie"),
    )
    order = ["doc_id", "text_crc32", "tie"]
    ranged = written(thin.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sizes")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    totals = ranged.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    starts = totals.select(
        "part", F.sum("part_size").over(Window.partitionBy()).alias("total"),
        *(F.coalesce(F.sum(f"part_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in ("size", "rows")),
    )

    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranged.select("*", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("size_inside"), F.count("*").over(inside).alias("rows_inside"))
        .join(F.broadcast(starts), "part")  # one row per partition
        .select(
            "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("rows_inside")).alias("row"),
            F.floor((F.col("size_before") + F.col("size_inside") + F.col("size") / 2) * shards / F.col("total")).cast("int").alias("shard"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))  # a row for each shard
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("doc_id").alias(doc_id), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
