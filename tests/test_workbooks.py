"""Workbook scan on a small workbook written here with the standard library.
Its sheets and figures are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import types as T

from tarmac.plans import market, market_sql, publish
from tests.oracle import mismatches

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref, v):
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def _sheet(rows):
    body = "".join(
        f'<row r="{r}">' + "".join(_cell(ref, v) for ref, v in cells) + "</row>" for r, cells in rows
    )
    return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def _write(path, sheets):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/s{i}.xml"/>'
                       for i in range(1, len(sheets) + 1)) + "</Relationships>")
        for i, (_, rows) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", _sheet(rows))


HEAD = ["", "Date", "Producer", "Basis", "Transport", "Grade", "Price per tonne"]


def _rows(*rows):
    return [(r, [(f"{chr(65 + c)}{r}", v) for c, v in enumerate(cells) if v != ""]) for r, cells in rows]


def _content(sheets):
    path = os.path.join(tempfile.mkdtemp(prefix="workbook-"), "book.xlsx")
    _write(path, sheets)
    with open(path, "rb") as f:
        return f.read()


def test_prices_from_good_and_damaged_workbooks(spark):
    prices = _rows((1, HEAD), (2, ["", 45658, " North  ", "plant", "", "BND", 10.5]), (3, ["", "soon", "North", "", "", "", 9]), (4, ["", 45659.75, "South", "", "rail", "BND", "n/a"]), (6, ["", 45659, "", "", "", "", 7]), (8, ["", "", "", "", "", "", "", "a note"]))
    summary = _rows((3, ["Rail tariffs"]), (4, ["Plant", "To", "Roubles per tonne"]), (5, ["Kite", "KG, TJ", 4282.5]), (6, ["Plover", "KZ", 1]), (8, ["Source: price list"]))
    good = _content([("Producer prices", prices), ("Summary", summary)])
    path = os.path.join(tempfile.mkdtemp(prefix="workbook-"), "shared.xlsx")
    _write(path, [("Producer prices", [])])
    with zipfile.ZipFile(path, "a") as z:  # a cell that names a shared string which doesn't exist
        z.writestr("xl/worksheets/s2.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="s"><v>5</v></c></row></sheetData></worksheet>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="Producer prices" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/s2.xml"/></Relationships>')
    with open(path, "rb") as f:
        missing_string = f.read()
    books = [(1, good), (2, good[:400]), (3, None), (4, b""), (5, missing_string), (6, _content([("Other", prices)])), (7, _content([("Producer prices", prices)]))]
    frame = spark.createDataFrame([(i, bytearray(c) if c is not None else None) for i, c in books], "workbook_id long, content binary")
    found, rejects, tariffs = publish.publish_workbook_prices(frame, tempfile.mkdtemp(prefix="prices-"))
    rows = [(2, dt.date(2025, 1, 1), "North", "plant", None, "BND", 10.5), (6, dt.date(2025, 1, 2), None, None, None, None, 7.0)]
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i in (1, 7) for row in rows]
    assert sorted((r.workbook_id, r.row_no or 0) for r in rejects.collect()) == [(1, 3), (1, 4), (1, 8), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (7, 3), (7, 4), (7, 8)]
    assert all(r.reject_reason for r in rejects.collect())
    assert sorted((r.workbook_id, r.plant, r.destinations, r.rate_rub) for r in tariffs.collect()) == [(1, "Kite", "KG, TJ", 4282.5), (1, "Plover", "KZ", 1.0)]


def test_board_has_three_feeds(spark, root):
    board = market.price_board_feeds(spark, root)
    assert not mismatches(board.where("source != 'monitoring'"), market_sql.EXCHANGE_BOARDS, root)
    plants = board.where("source = 'monitoring'").collect()
    assert len(plants) == market.price_workbooks(spark, root).count() > 100
    assert all(r.currency == "KZT" and r.week_friday.weekday() == 4 for r in plants)
