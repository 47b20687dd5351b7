"""Jobs that write their tables.

The named queries return DataFrames; these jobs are what a scheduled run
calls to persist them, with the write rules each table needs:

* the trade table and its rejects are replaced whole, so a rerun over the
  same input leaves the same table;
* the weekly price board and the news selection are partitioned by week and
  by report, so a rerun replaces the weeks or reports it covers, also those
  that no longer have rows, and no others;
* the current flow table is partitioned by year;
* each load of exchange trades adds its new trades to a table that only grows,
  partitioned by month;
* the deal table is versioned: each run writes the buckets it touches next to
  those it read, never over them, and keeps the fetch rows it applied, so
  applying the same fetches again adds and changes nothing;
* the news selection also keeps each report's URL list, which the next
  run reads to drop what the previous report already carried.

Every job returns the written tables read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import deals as D
from tarmac.operators import flows as W
from tarmac.operators import funnel as U
from tarmac.operators import fx as X
from tarmac.operators import journeys as J
from tarmac.operators import news as N
from tarmac.operators import rail as R
from tarmac.operators import reports as P
from tarmac.operators import trades as TR
from tarmac.sources import Tables
from tarmac.sources import workbooks as B
from tarmac.sources.buckets import BUCKETS, bucket_of, buckets_in, read_buckets, write_buckets
from tarmac.sources.sinks import latest_version, read_appended, read_partitions, read_version, replace_partitions, write_version


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The table written at ``path``, in ``df``'s column order and types."""
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written over the table at ``path`` and read back."""
    df.write.mode("overwrite").parquet(path)
    return _read_back(df.sparkSession, df, path)


def publish_trades(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the conformed trade table and its rejects under ``out``."""
    trades, rejects = TR.ingest_trades(Tables(spark, root).exchange_trades)
    return written(trades, f"{out}/trades"), written(rejects, f"{out}/trade_rejects")


def publish_price_board(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the weekly price board partitioned by ``week_friday``."""
    t = Tables(spark, root)
    trades, _ = TR.ingest_trades(t.exchange_trades)
    board = TR.price_board(trades, t.producers)
    friday = F.next_day(F.date_sub("trade_date", 1), "Fri")
    ends = t.exchange_trades.agg(F.min(friday).alias("a"), F.max(friday).alias("b")).where("a is not null")
    weeks = ends.select(F.explode(F.sequence("a", "b", F.expr("interval 7 days"))).alias("week_friday"))
    path = f"{out}/price_board"
    replace_partitions(board, path, ["week_friday"], weeks)
    return read_partitions(spark, path, board.schema)


def publish_flows(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the current flow table partitioned by year, and its rejects."""
    flows, rejects = W.conform_flows(Tables(spark, root).trade_flows)
    path = f"{out}/flows"
    year = (F.col("month_key") / 100).cast("int")
    by_year = flows.withColumn("year", year)
    ends = Tables(spark, root).trade_flows.agg(F.min(year).alias("a"), F.max(year).alias("b")).where("a is not null")
    replace_partitions(by_year, path, ["year"], ends.select(F.explode(F.sequence("a", "b")).alias("year")))
    table = read_partitions(spark, path, by_year.schema).select(*flows.columns)
    return table, written(rejects, f"{out}/flow_rejects")


def publish_fx(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the daily rate table and the rows whose rate text did not read."""
    fx = Tables(spark, root).fx_rates
    _, rejects = X.parse_rates(fx)
    return written(X.daily_rates(fx), f"{out}/daily_rates"), written(rejects, f"{out}/fx_rejects")


def publish_attribution(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the attributed lead table."""
    t = Tables(spark, root)
    return written(U.priority_attribution(t.leads, t.signed_contracts), f"{out}/attributed_leads")


def publish_news_selection(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write each report date's news selection and URL list.

    URL lists kept by earlier runs under ``out`` are read first, so a report
    whose previous report is no longer among the items still drops what
    that report carried.
    """
    news = Tables(spark, root).text_docs.where(F.col("doc_kind") == "news")
    urls_path = f"{out}/report_urls"
    urls = news.select(*N.REPORT, "url").where(F.col("url").isNotNull()).distinct()
    seen = read_partitions(spark, urls_path, urls.schema) if _exists(spark, urls_path) else None
    selection = N.select_news(news, seen=seen)
    reports = news.select(*N.REPORT).distinct()
    # Materialise the selection before the URL lists it read are replaced.
    sel_path = f"{out}/selection"
    replace_partitions(selection, sel_path, N.REPORT, reports)
    replace_partitions(urls, urls_path, N.REPORT, reports)
    return read_partitions(spark, sel_path, selection.schema)


FETCHED = "fetched"


def upsert_deal_table(spark: SparkSession, fetches: DataFrame, table: str,
                      status_days: int = D.STATUS_DAYS, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Merge deal fetches into the versioned deal table at ``table``.

    Every fetch row ever applied is kept beside the table.  Rows that were
    applied before are dropped, whenever they were fetched; the deals that
    the others name are merged anew from all of their fetches.  So pages of
    one fetch may come one after the other, and a late fetch gives the same
    table as if it had come in time.  Both lie in buckets by deal number, and a
    run reads and writes only the buckets of the deals it is given.  Returns
    the new version and one row of counts: deals added, deals whose status
    changed, and fetch rows applied.
    """
    current_no = latest_version(spark, table)
    version = 0 if current_no is None else current_no + 1
    history = T.StructType([*fetches.schema.fields, T.StructField("v", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
    given, seen = fetches.distinct(), None
    if current_no is not None:
        # Rows of a run that broke off before its version was complete don't count as applied.
        kept = spark.read.schema(history).parquet(f"{table}/{FETCHED}").where(F.col("v") <= current_no)
        seen = kept.where(F.col("bucket").isin(buckets_in(fetches, "deal_no", buckets))).select(*fetches.columns)
        given = fetches.subtract(seen)
    path = f"{table}/{FETCHED}/v={version}"
    given.withColumn("bucket", bucket_of("deal_no", buckets)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    new = spark.read.schema(T.StructType([f for f in history if f.name != "v"])).parquet(path).drop("bucket")
    touched = buckets_in(new, "deal_no", buckets)
    if current_no is None:
        merged = D.merge_deals(new, None, status_days)
        before = merged.limit(0)
    else:
        named = new.select("deal_no").distinct()
        merged = D.merge_deals(new.unionByName(seen.join(named, "deal_no", "left_semi")), None, status_days)
        before = read_buckets(spark, table, merged.schema, current_no, touched)
        merged = merged.unionByName(before.join(named, "deal_no", "left_anti"))
    write_buckets(merged, table, "deal_no", touched, version, current_no, buckets)

    changed = read_buckets(spark, table, merged.schema, version, touched).join(before.select("deal_no", F.col("status").alias("_old"), F.lit(True).alias("_held")), "deal_no", "left")
    counts = changed.agg(
        F.count_if(F.col("_held").isNull()).alias("added"),
        F.count_if(F.col("_held") & ~F.col("status").eqNullSafe(F.col("_old"))).alias("updated"),
    ).withColumn("fetch_rows", F.lit(new.count()).cast("long")).withColumn("version", F.lit(version))
    return read_buckets(spark, table, merged.schema, version), counts


APPENDED = T.StructType([
    T.StructField("trade_id", T.LongType()), T.StructField("load_day", T.DateType()), T.StructField("feed", T.StringType()), T.StructField("trade_date", T.DateType()),
    *(T.StructField(c, T.StringType()) for c in ("producer", "transport", "grade")),
    *(T.StructField(c, T.DoubleType()) for c in ("price_min", "price_max", "price_avg", "volume", "deal_count")), T.StructField("currency", T.StringType()),
])
_MONTH = T.StructField("month", T.DateType())
LOADS = T.StructType([T.StructField("load_day", T.DateType()), T.StructField("appended", T.LongType()), T.StructField("rejected", T.LongType())])


def append_trade_loads(raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Append loads of exchange trades to the trade table under ``out``; returns the table and a row for each load applied.

    A load is what was loaded on one day (UTC).  Loads count in order of
    their days, so a trade that two of them hold stays as the first one had
    it.  Of the table only the months that the new trades name are read, and
    nothing in it is written again.  A run is complete once its list of loads
    is; what a broken-off run left behind doesn't count.
    """
    spark = raw.sparkSession
    last = latest_version(spark, f"{out}/loads")
    run = 0 if last is None else last + 1
    load_day = F.to_date("loaded_at").alias("load_day")
    valid, rejects = TR.split_valid_trades(raw)
    rejects = rejects.select("*", load_day)
    if last is not None:  # a load that is applied again has the same rejects
        rejects = rejects.join(read_appended(spark, f"{out}/loads", LOADS, last).select("load_day").distinct(), "load_day", "left_anti").select(*rejects.columns)
    write_version(rejects, f"{out}/trade_rejects", run)

    firsts = TR.first_per_key(valid.select("*", load_day), ("load_day", "trade_id"), APPENDED.names).withColumn("month", F.trunc("trade_date", "month"))
    table = T.StructType([*APPENDED.fields, T.StructField("month", T.DateType())])
    if last is not None:
        months = [r["month"] for r in firsts.select("month").distinct().collect()]
        held = read_appended(spark, f"{out}/trades", table, last).where(F.col("month").isin(months)).select(*(F.col(c).alias(f"_{c}") for c in ("month", "trade_date", "producer", "grade")))
        same = [F.col(c) == F.col(f"_{c}") for c in ("month", "trade_date", "grade")]
        firsts = firsts.join(held, [*same, F.lower("producer").eqNullSafe(F.lower("_producer"))], "left_anti")
    write_version(firsts.repartition("month"), f"{out}/trades", run, ["month"])

    added = spark.read.schema(table).parquet(f"{out}/trades/v={run}")
    counts = [
        frame.select(day, F.lit(appended).alias("appended"), F.lit(rejected).alias("rejected"))
        for frame, day, appended, rejected in ((raw, load_day, 0, 0), (rejects, F.col("load_day"), 0, 1), (added, F.col("load_day"), 1, 0))
    ]
    loads = counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy("load_day").agg(F.sum("appended").cast("bigint").alias("appended"), F.sum("rejected").cast("bigint").alias("rejected"))
    write_version(loads, f"{out}/loads", run)
    return read_appended(spark, f"{out}/trades", APPENDED, run), read_version(spark, f"{out}/loads", run)


PRICE_SHEET = {
    "trade_date": "Date", "producer": "Producer", "basis": "Basis", "transport": "Transport", "grade": "Grade", "price": "Price per tonne",
}
TARIFFS = T.StructType([T.StructField("plant", T.StringType()), T.StructField("destinations", T.StringType()), T.StructField("rate_rub", T.DoubleType())])


def publish_workbook_prices(workbooks: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the monitored prices of all workbooks, the rejects, and the rail tariffs of their summary sheets.

    A price needs a date and a price that are numbers in the workbook; other
    rows that hold anything are rejects.  So is a workbook that can't be read or
    lacks the price sheet, as one row without ``row_no``.
    """
    cells = written(B.cells_of(workbooks, "workbook_id"), f"{out}/cells")
    workbook = F.col("file").cast("bigint").alias("workbook_id")
    rows = B.sheet_rows(cells, "Producer prices", PRICE_SHEET)
    day = F.date_add(F.lit(B.SERIAL_EPOCH).cast("date"), F.floor("trade_date.number").cast("int"))
    texts = [F.col(c)["text"].alias(c) for c in ("basis", "transport", "grade")]
    typed = written(rows.select(workbook, F.col("row").alias("row_no"), day.alias("trade_date"), F.trim("producer.text").alias("producer"), *texts, F.col("price.number").alias("price")), f"{out}/price_rows")
    good = F.col("trade_date").isNotNull() & F.col("price").isNotNull()

    sheets = cells.groupBy("file").agg(F.max("error").alias("error"), F.count_if(F.col("sheet") == "Producer prices").alias("found"))
    unread = sheets.where("found = 0").select(workbook, F.lit(None).cast("int").alias("row_no"), F.coalesce("error", F.lit("no sheet with producer prices")).alias("reject_reason"))
    rejects = typed.where(~good).select("workbook_id", "row_no", F.lit("no date or price").alias("reject_reason")).unionByName(unread)
    tariffs = B.sheet_table(B.headed_block(cells, "Summary", "Rail tariffs"), "Summary", TARIFFS, headers={"destinations": "To", "rate_rub": "Roubles per tonne"})
    return (
        written(typed.where(good), f"{out}/monitored_prices"), written(rejects, f"{out}/price_rejects"),
        written(tariffs.select(workbook, "row", "plant", "destinations", "rate_rub"), f"{out}/workbook_tariffs"),
    )


def publish_conversion_history(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the conversion history, the lead events that belong to no lead, and the corrected conversions per site and day."""
    t = Tables(spark, root)
    owners = written(J.event_owners(t.leads, t.lead_visitors, t.web_events), f"{out}/event_owners")
    history = written(J.conversion_history(t.leads, t.lead_visitors, owners), f"{out}/conversion_history")
    return history, written(J.ownerless_events(t.web_events, owners), f"{out}/ownerless_events"), written(J.daily_conversions(history), f"{out}/daily_conversions")


def publish_mql_events(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Add the qualification events that earlier runs haven't written under ``out``; returns all of them.

    Each run is a folder of its own, which an upload can take as it is.
    """
    t = Tables(spark, root)
    events = J.mql_events(t.leads, t.lead_visitors, t.web_events)
    last = latest_version(spark, out)
    run = 0 if last is None else last + 1
    if last is not None:
        events = events.join(read_appended(spark, out, events.schema, last).select("lead_id"), "lead_id", "left_anti").select(*events.columns)
    write_version(events, out, run)
    return read_appended(spark, out, events.schema, run)


def publish_trader_offers(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write each report date's price offers; a rerun replaces the dates that it covers."""
    t = Tables(spark, root)
    offers = t.text_docs.where(F.col("doc_kind") == "offer")
    listed = N.trader_offers(offers, TR.ingest_trades(t.exchange_trades)[0])
    replace_partitions(listed, f"{out}/trader_offers", N.REPORT, offers.select(*N.REPORT).distinct())
    return read_partitions(spark, f"{out}/trader_offers", listed.schema)


def publish_fact_check(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the check of every figure in the written reports per report date, and the reports with figures that fail."""
    t = Tables(spark, root)
    claims = P.extract_claims(t.text_docs.where(F.col("doc_kind") == "report_section"))
    changes = TR.period_changes(TR.price_board(TR.ingest_trades(t.exchange_trades)[0], t.producers))
    dates = t.text_docs.where(F.col("doc_kind") == "report_section").select("as_of").distinct()
    checked = P.check_claims(claims, P.report_figures(X.daily_rates(t.fx_rates), changes, R.country_reports(t.rail_shipments, dates)))
    replace_partitions(checked, f"{out}/fact_checks", ["as_of"], dates)
    table = read_partitions(spark, f"{out}/fact_checks", checked.schema)
    failed = table.where(F.col("verdict") == "fails").groupBy(*P.REPORT).agg(F.count(F.lit(1)).alias("failed"))
    return table, written(failed, f"{out}/failed_reports")
