"""The publishing jobs' write rules: partition replacement, stable reruns,
versioned idempotent deal merges and the news URL state."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tarmac.plans import publish


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_trade_table_same_on_rerun(spark, root):
    out = tempfile.mkdtemp(prefix="trades-")
    first = _rows(publish.publish_trades(spark, root, out)[0])
    second_table, rejects = publish.publish_trades(spark, root, out)
    assert _rows(second_table) == first
    assert rejects.where(F.col("reject_reason").isNull()).count() == 0


SCHEMA = (
    "deal_no long, fetched_at timestamp, deal_ts timestamp, amount_text string, contract_no long, product string, "
    "qty double, unit string, contract_type string, status string"
)
T0 = dt.datetime(2025, 3, 10, 10)


def _fetch(no, hours, status):
    return (no, T0 + dt.timedelta(hours=hours), T0, "1,000.00", 7, "Bitumen", 10.0, "t", "spot", status)


def test_news_selection_reads_its_url_state(spark, root):
    out = tempfile.mkdtemp(prefix="news-")
    first = _rows(publish.publish_news_selection(spark, root, out))
    # The second run reads the URL lists the first one kept and selects the same items.
    assert _rows(publish.publish_news_selection(spark, root, out)) == first
    assert spark.read.parquet(f"{out}/report_urls").count() > 0


def test_deal_upsert_takes_second_pages_and_late_fetches(spark):
    first, second = [_fetch(1, 5, "registered")], [_fetch(2, 5, "registered")]  # two pages of one fetch
    late = [_fetch(1, 2, "concluded"), _fetch(3, 1, "registered")]
    table = tempfile.mkdtemp(prefix="deals-")
    for rows in (first, second, late, late):
        got, counts = publish.upsert_deal_table(spark, spark.createDataFrame(rows, SCHEMA), table)
    assert tuple(counts.select("added", "updated", "fetch_rows").first()) == (0, 0, 0)
    whole, _ = publish.upsert_deal_table(spark, spark.createDataFrame(first + second + late, SCHEMA), tempfile.mkdtemp(prefix="deals-"))
    assert _rows(got) == _rows(whole)
    assert {r["deal_no"] for r in got.collect()} == {1, 2, 3}


def test_trade_loads_in_one_run_or_many(spark, root):
    raw = spark.read.parquet(f"{root}/exchange_trades.parquet")
    whole, _ = publish.append_trade_loads(raw, tempfile.mkdtemp(prefix="loads-"))
    out = tempfile.mkdtemp(prefix="loads-")
    first = raw.where("loaded_at < '2023-06-01'")
    for part in (first, raw.where("loaded_at >= '2023-06-01'"), first, raw):
        table, loads = publish.append_trade_loads(part, out)
    rows = sorted(map(tuple, whole.collect()), key=repr)
    assert sorted(map(tuple, table.collect()), key=repr) == rows
    assert {r.appended for r in loads.collect()} == {0}  # all of it was there before
    assert {r.rejected for r in loads.collect()} == {0}
    assert spark.read.parquet(f"{out}/trade_rejects").count() == raw.where("trade_date is null or trim(coalesce(grade, '')) in ('', '-')").count() > 0
