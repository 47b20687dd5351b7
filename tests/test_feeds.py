"""Payloads parsed into tables, on made-up payloads of every kind, and on the fetched ones against a plain parser."""

import datetime as dt
import json
import os
import re
import tempfile
import xml.etree.ElementTree as ET

import pytest

from tarmac.plans import ingest

DAY = dt.date(2024, 5, 6)
CELLS = "".join(f"<td>{c}</td>" for c in ["06/05/2024 10:00:00", "17", "1,000.5", "3", "BND", "2", "t", "spot", "ok"])
RATES = "".join(f"<Valute><CharCode>{c}</CharCode><Nominal>10</Nominal><Value>5,5</Value></Valute>" for c in ["USD", "KZT", "UZS", "KGS", "TJS"])


def _schema():
    return "payload_id long, feed string, request_date date, fetched_at timestamp, body string"


PAYLOADS = [
    ("deal_page", f"<table><tr><th>x</th></tr><TR>{CELLS}</TR><tr>{CELLS.replace('17', '-')}</tr><tr>{CELLS}</table>", "ok", 2, 1),
    ("deal_page", None, "failed", 0, 0),
    ("deal_page", " \n", "failed", 0, 0),
    ("deal_page", "<p>no deals</p>", "empty", 0, 0),
    ("trade_page", "<table><tr><td>bitumen</td></tr><tr><td>06.05.2024</td><td>P</td><td></td><td>БНД 70</td><td>1 000,5</td><td>2</td></tr></table>", "ok", 1, 1),
    ("lot_json", '{"success": true, "data": [{"lot_name": "Bitumen", "day_of_trade": "2024-05-06"}, {"lot_name": "BND", "day_of_trade": "6.5.24"}, {"lot_name": "coke"}]}', "ok", 2, 1),
    ("lot_json", '{"success": true, "data": [{"lot_name": "Bit', "failed", 0, 0),
    ("lot_json", '{"success": false, "message": "limit"}', "failed", 0, 0),
    ("lot_json", '{"success": true, "data": []}', "empty", 0, 0),
    ("rate_xml", f'<ValCurs Date="06.05.2024">{RATES}</ValCurs>', "ok", 5, 5),
    ("rate_xml", f'<ValCurs Date="06.05.2024">{RATES.replace("KGS", "EUR")}</ValCurs>', "empty", 5, 0),
    ("rate_xml", f'<ValCurs Date="06.05.2024">{RATES}<Val', "failed", 0, 0),
]


WORDS = ["битум", "бнд", "пмб", "sbs", "bitumen", "bnd", "pmb"]


def _cells(html):
    strip = lambda c: re.sub("<[^>]+>", "", c).strip()
    return [[strip(c) for c in re.findall(r"(?is)<td[^>]*>(.*?)</td>", row)] for row in re.findall(r"(?is)<tr[^>]*>(.*?)</tr>", html)]


def _time(text, pattern):
    try:
        return dt.datetime.strptime(text, pattern)
    except ValueError:
        return None


def _plain(feed, body):
    """Status, rows read and rows kept of one payload."""
    if not (body or "").strip():
        return "failed", 0, 0
    if feed == "deal_page":
        good = [_time(r[0][:16], "%d/%m/%Y %H:%M") is not None and re.fullmatch(r"[+-]?\d+", r[1]) is not None for r in _cells(body) if len(r) >= 9]
    elif feed == "trade_page":
        rows = [r for table in re.findall(r"(?is)<table[^>]*>(.*?)</table>", body) for r in _cells(table)[1:]]
        good = [bool(_time(r[0], "%d.%m.%Y") or _time(r[0][:10], "%Y-%m-%d")) for r in rows if len(r) >= 6 and any(w in r[3].lower() for w in WORDS)]
    elif feed == "lot_json":
        try:
            found = json.loads(body)
        except ValueError:
            found = {}
        if found.get("success") is not True:
            return "failed", 0, 0
        good = [_time(x["day_of_trade"] or "", "%Y-%m-%d") is not None for x in found["data"] if any(w in (x["lot_name"] or "").lower() for w in WORDS)]
    else:
        try:
            codes = [v.findtext("CharCode") for v in ET.fromstring(body).findall("Valute")]
        except ET.ParseError:
            return "failed", 0, 0
        good = [{"USD", "KZT", "UZS", "KGS", "TJS"} <= set(codes)] * len(codes)
    return "ok" if any(good) else "empty", len(good), sum(good)


def test_weather_pages_with_a_table_of_figures_give_temperatures(spark, root):
    rows = ingest.ingest_weather(spark, root).collect()
    assert len(rows) > 50 and all(r.t_min <= r.t_mean <= r.t_max for r in rows)
    pages = spark.read.parquet(f"{root}/feed_payloads.parquet").where("feed = 'weather_page'").collect()
    figures = {(r.country, r.city, r.date_from) for r in pages if r.body and any(len(row) >= 4 and all(re.match(r"[+-]?\d", c) for c in row[1:4]) for row in _cells(r.body))}
    assert {(r.country, r.city, r.date_from) for r in rows} == figures
