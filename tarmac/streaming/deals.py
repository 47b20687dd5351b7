"""The deal table merged from the fetch stream, one table version per micro-batch.

Every fetch of the exchange's deal list lands as a file.  Each micro-batch is
merged into the table version left by the batch before it, with the batch
rules of ``operators.deals.merge_deals``: a deal's first row may insert it
only when the deal is at most ``insert_days`` old at fetch time, and later
rows may change only its status, only while it is at most ``status_days``
old.  The new version is written under the micro-batch's id, never over the
version being read, and only in the buckets of the deals it names; replaying a
batch after a restart rewrites the same version from the same inputs, so the
result does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tarmac.operators.deals import INSERT_DAYS, STATUS_DAYS, merge_deals
from tarmac.sources.buckets import BUCKETS, buckets_in, read_buckets, write_buckets
from tarmac.sources.sinks import versions_before
from tarmac.streaming.feeds import read_feed, run_until_idle

RAW_DEAL_SCHEMA = StructType([
    StructField("deal_no", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("deal_ts", TimestampType()),
    StructField("amount_text", StringType()),
    StructField("contract_no", LongType()),
    StructField("product", StringType()),
    StructField("qty", DoubleType()),
    StructField("unit", StringType()),
    StructField("contract_type", StringType()),
    StructField("status", StringType()),
])


def merge_batch(batch: DataFrame, current: DataFrame | None, status_days: int = STATUS_DAYS,
                insert_days: int = INSERT_DAYS) -> DataFrame:
    """The deal table after applying one batch of fetches to ``current``.

    Only deals named in the batch are re-merged; the rest of ``current``
    passes through unchanged, so the per-deal window sees just the batch's
    deals and their current rows.
    """
    if current is None:
        return merge_deals(batch, None, status_days, insert_days)
    touched = batch.select("deal_no").distinct()
    base = current.join(touched, "deal_no", "left_semi")
    merged = merge_deals(batch, base, status_days, insert_days)
    untouched = current.join(touched, "deal_no", "left_anti")
    return untouched.unionByName(merged)


def apply_batch(batch: DataFrame, batch_id: int, table: str, schema: StructType, status_days: int = STATUS_DAYS, insert_days: int = INSERT_DAYS, buckets: int = BUCKETS) -> None:
    """Merge a micro-batch into the version before it, as version ``batch_id``."""
    spark = batch.sparkSession
    before = max(versions_before(spark, table, batch_id), default=None)
    touched = buckets_in(batch, "deal_no", buckets)
    current = None if before is None else read_buckets(spark, table, schema, before, touched)
    write_buckets(merge_batch(batch, current, status_days, insert_days), table, "deal_no", touched, batch_id, before, buckets)


def run_deal_stream(spark: SparkSession, feed_path: str, table_path: str, checkpoint: str,
                    status_days: int = STATUS_DAYS, insert_days: int = INSERT_DAYS,
                    files_per_batch: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge every fetch file in ``feed_path`` into the versioned deal table
    at ``table_path`` and return its newest version."""
    table_schema = merge_deals(spark.createDataFrame([], RAW_DEAL_SCHEMA), None).schema
    stream = read_feed(spark, feed_path, RAW_DEAL_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, table_path, table_schema, status_days, insert_days, buckets)

    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply).queryName("deal_merge")
    )
    run_until_idle(writer)
    return read_buckets(spark, table_path, table_schema)
