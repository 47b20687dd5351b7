"""Repeated web events collapsed into bursts, from the event stream.

A tag that fires twice, or a user who double-clicks a form, sends the same
event seconds apart.  Per (session, event name, form id) the stream chains
events into one burst while each comes at most ``gap_seconds`` after the
previous one, which is exactly Spark's session window with that gap (an event
exactly ``gap_seconds`` later still joins).  Events received more than
``lateness`` after they happened are dropped; the watermark trails event time
by a little more than that, so a burst is written once no on-time event can
still join it, and its state is then released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tarmac.functions import first_param
from tarmac.streaming.feeds import read_feed, run_until_idle

GAP_SECONDS = 60
LATENESS_MINUTES = 60

RAW_EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("user_id", LongType()),
    StructField("session_id", StringType()),
    StructField("event_name", StringType()),
    StructField("experiment_id", StringType()),
    StructField("variant", StringType()),
    StructField("source", StringType()),
    StructField("medium", StringType()),
    StructField("device", StringType()),
    StructField("geography", StringType()),
    StructField("page_location", StringType()),
    StructField("page_referrer", StringType()),
    StructField("value", DoubleType()),
    StructField("params", ArrayType(StructType([
        StructField("key", StringType()), StructField("value", StringType()),
    ]))),
])

BURST_COLUMNS = ["session_id", "event_name", "form_id", "first_ts", "last_ts", "events", "duplicates", "first_event_id"]


def on_time_events(events: DataFrame, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Events received at most ``lateness_minutes`` after they happened, with
    their form id (the first ``form_id`` parameter, else null)."""
    ts, rec = F.col("ts").cast("timestamp"), F.col("received_at").cast("timestamp")
    return events.select(
        "event_id", "session_id", "event_name", first_param("params", "form_id").alias("form_id"),
        ts.alias("ts"), rec.alias("received_at"),
    ).where(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness_minutes} MINUTES"))


def event_bursts(events: DataFrame, gap_seconds: int = GAP_SECONDS,
                 lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """One row per burst; works on a stream (append mode) and on a table."""
    rows = on_time_events(events, lateness_minutes).withWatermark(
        "ts", f"{lateness_minutes * 60 + gap_seconds} seconds"
    )
    first = F.min(F.struct("ts", "event_id"))
    agg = rows.groupBy(
        "session_id", "event_name", "form_id", F.session_window("ts", f"{gap_seconds} seconds").alias("w")
    ).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), first["event_id"].alias("first_event_id"),
    )
    return agg.select(
        "session_id", "event_name", "form_id", "first_ts", "last_ts", "events",
        (F.col("events") - 1).alias("duplicates"), "first_event_id",
    )


def run_event_bursts(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str,
                     gap_seconds: int = GAP_SECONDS, lateness_minutes: int = LATENESS_MINUTES,
                     files_per_batch: int | None = None) -> DataFrame:
    """Collapse every event file in ``feed_path`` into bursts written to
    ``out_path`` (Spark's exactly-once file sink) and return the bursts
    written so far.  A burst is written when the watermark passes its end,
    that is once events more than ``lateness_minutes`` newer have arrived."""
    stream = read_feed(spark, feed_path, RAW_EVENT_SCHEMA, files_per_batch)
    writer = (
        event_bursts(stream, gap_seconds, lateness_minutes).writeStream.format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint)
        .outputMode("append").queryName("event_bursts")
    )
    run_until_idle(writer)
    return spark.read.parquet(out_path).select(*BURST_COLUMNS)
