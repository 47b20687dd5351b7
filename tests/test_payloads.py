"""Payload parsers on small hand-made pages and documents, covering the
reject paths the rendered payloads never reach.  Every page and document
below is made up for the test."""

from __future__ import annotations

import datetime as dt
import json


def _valcurs(date, valutes):
    body = "".join(
        f"<Valute><CharCode>{c}</CharCode><Nominal>{n}</Nominal><Value>{v}</Value></Valute>" for c, n, v in valutes
    )
    return f'<?xml version="1.0"?><ValCurs Date="{date}" name="x">{body}</ValCurs>'


def test_unpivot_months_reads_text_and_drops_blanks(spark):
    from tarmac.operators.flows import MONTH_COLUMNS, unpivot_months

    # A made-up wide production sheet: months as numbers and as decimal-comma text.
    row = ["KZ", "Plant", 2024] + [None] * 12
    row[3], row[4], row[14] = "12,5", " 7 ", "n/a"
    schema = "reporter string, producer string, year int, " + ", ".join(f"{c} string" for c in MONTH_COLUMNS)
    got = unpivot_months(spark.createDataFrame([tuple(row)], schema), ["reporter", "producer"]).collect()
    assert sorted((r["month"], r["volume_kt"], r["month_key"]) for r in got) == [(1, 12.5, 202401), (2, 7.0, 202402)]
