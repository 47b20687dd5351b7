"""Stream jobs against their batch meaning, over feeds of a few files built
here: late rows, repeats across micro-batches, a restart and a replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tarmac.streaming import events

D = dt.date
T = dt.datetime


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def _trade(tid, day, producer, grade, price, volume, loaded, transport="rail"):
    return (tid, "ets", day, producer, transport, grade, price, price, price, volume, 1.0, "RUB", loaded)


def _fetch(no, fetched, deal_ts, status, amount="1,000.5", qty=10.0):
    return (no, fetched, deal_ts, amount, 7, "BND 70/100 refinery", qty, "t", "spot", status)


def _event(eid, second, received_delay=1.0, session="s1", name="form_submit", form="f1"):
    ts = T(2024, 6, 1, 12) + dt.timedelta(seconds=second)
    params = [("form_id", form)] if form else []
    return (eid, ts, ts + dt.timedelta(seconds=received_delay), 7, session, name, None, None, "google",
            "cpc", "desktop", "KZ", "https://example.test/form", None, None, params)


def test_event_bursts_chain_inclusive_gaps_and_drop_late_rows(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    schema = events.RAW_EVENT_SCHEMA
    _land(spark, [
        _event(1, 0), _event(2, 50), _event(3, 110), _event(4, 171),     # 0, 50, 110 chain; 171 starts anew
        _event(5, 171),                                                 # exact repeat time, larger id
        _event(6, 5, form=None), _event(7, 30, received_delay=3601.0),   # late: dropped
    ], schema, f"{feed}/slice=0")
    _land(spark, [_event(8, 200)], schema, f"{feed}/slice=1")          # joins the 171 burst in a later batch
    # Made-up closing event a day later moves the watermark past every burst above.
    _land(spark, [_event(9, 86400, session="closing")], schema, f"{feed}/slice=2")
    got = events.run_event_bursts(spark, feed, out, out + "-cp").collect()
    bursts = sorted((r.form_id or "", r.first_ts.second + 60 * r.first_ts.minute, r.events, r.duplicates, r.first_event_id)
                    for r in got)
    assert bursts == [
        ("", 5, 1, 0, 6),
        ("f1", 0, 3, 2, 1),
        ("f1", 171, 3, 2, 4),
    ]


def test_event_bursts_restart_from_whole_state_not_from_all_changes(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for i in range(3):
        # The last event of a load and the first of the next are one burst.
        _land(spark, [_event(2 * i, 86400 * i), _event(2 * i + 1, 86400 * (i + 1) - 30)], events.RAW_EVENT_SCHEMA, f"{feed}/slice={i}")
        got = events.run_event_bursts(spark, feed, out, out + "-cp")
    assert sorted((r.first_event_id, r.events) for r in got.collect()) == [(0, 1), (1, 2), (3, 2)]
    parts = [*(tmp_path / "out-cp" / "state" / "0").glob("[0-9]*")]
    assert parts
    for part in parts:
        last = max(int(f.stem) for f in part.glob("*.delta"))
        assert max((int(f.stem) for f in part.glob("*.snapshot")), default=0) >= last - 1


def test_event_bursts_batch_form_matches_gaps_and_islands(spark):
    rows = [_event(i, s) for i, s in enumerate([0, 60, 121, 150, 400, 460, 460], start=1)]
    df = spark.createDataFrame(rows, events.RAW_EVENT_SCHEMA)
    got = sorted((r.events, r.first_event_id) for r in events.event_bursts(df).collect())
    assert got == [(2, 1), (2, 3), (3, 5)]
    assert events.event_bursts(df).where(F.col("duplicates") != F.col("events") - 1).count() == 0
