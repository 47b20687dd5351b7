"""CSV exports, trade appends and JSON lots in the trade layout, on small
rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from tarmac.operators.trades import TRADE_COLUMNS, append_trades, conform_lots
from tarmac.sources import read_csv_table

D = dt.date(2025, 3, 11)


def test_csv_rows_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "leads.csv"), "w") as f:
        # A made-up lead export with one unreadable id and one short line.
        f.write("lead_id,created,channel,value\n1,2025-03-11,Paid Search,10.5\nx,2025-03-11,Email,1\n3,2025-03-12\n4,,Direct,\n")
    schema = T.StructType([
        T.StructField("lead_id", T.LongType()), T.StructField("created", T.DateType()),
        T.StructField("channel", T.StringType()), T.StructField("value", T.DoubleType()),
    ])
    rows, rejects = read_csv_table(spark, folder, schema)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, D, "Paid Search", 10.5), (4, None, "Direct", None)]
    assert sorted(r["raw_line"] for r in rejects.collect()) == ["3,2025-03-12", "x,2025-03-11,Email,1"]


def _trade(i, producer, grade, day=D, transport="rail"):
    return (i, "ets", day, producer, transport, grade, 1.0, 2.0, 1.5, 10.0, 1.0, "RUB")


SCHEMA = (
    "trade_id long, feed string, trade_date date, producer string, transport string, grade string, "
    "price_min double, price_max double, price_avg double, volume double, deal_count double, currency string"
)


def test_append_only_new_keys_first_in_batch_wins(spark):
    target = spark.createDataFrame([_trade(1, "Plant A", "BND 70/100")], SCHEMA)
    batch = spark.createDataFrame([
        _trade(5, "plant a", "BND 70/100", transport="truck"),
        _trade(7, "Plant B", "PMB 60", transport="truck"),
        _trade(6, "Plant B", "PMB 60"),
        _trade(8, "Plant A", "BND 70/100", day=D + dt.timedelta(days=1)),
    ], SCHEMA)
    appended, table = append_trades(target.select(*TRADE_COLUMNS), batch)
    assert sorted(r["trade_id"] for r in appended.collect()) == [6, 8]
    assert table.count() == 3


def test_conform_lots(spark):
    lots = spark.createDataFrame(
        [(D, " Plant  A ", "Road bitumen bnd 70/100", 1.0, 2.0, 1.5, 10.0, 2.0)],
        "trade_date date, producer string, lot_name string, price_min double, price_max double, price_avg double, "
        "volume double, deal_count double",
    )
    row = conform_lots(lots, "ccx", "KZT").first()
    assert (row["producer"], row["grade"], row["transport"], row["currency"]) == ("Plant A", "ROAD BITUMEN BND 70/100", "ccx", "KZT")


def test_lookback_and_keywords(spark):
    from tarmac.functions import mentions_any, on_or_after

    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 1), "Битум БНД"), (dt.datetime(2025, 2, 14), "diesel"), (dt.datetime(2025, 4, 1), "SBS binder")],
        "ts timestamp, product string",
    )
    kept = df.where(on_or_after("ts", dt.datetime(2025, 3, 1), 14) & mentions_any("product", ["битум", "sbs"]))
    assert sorted(r["product"] for r in kept.collect()) == ["SBS binder", "Битум БНД"]
