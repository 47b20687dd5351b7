"""Report text jobs on small texts built here, including Cyrillic labels,
repeated labels, preambles and lines that do not parse."""

from __future__ import annotations

import datetime as dt

import pytest
from tarmac.operators import reports as P


def test_split_sections_keeps_last_body_and_drops_preamble(spark):
    text = "\n".join([
        "Weekly report, draft",          # preamble: dropped
        "[SUMMARY]",
        "  first summary  ",
        "[ЦЕНЫ_2]  ",                    # Cyrillic label with a digit and trailing spaces
        "prices line one",
        "",
        "prices line two",
        "[SUMMARY]",
        "second summary",
        "[not a tag]",
        "tail",
    ])
    reports = spark.createDataFrame([(1, text), (2, "no tags at all")], "report_id long, text string")
    got = {(r.report_id, r.section): r.body for r in P.split_sections(reports).collect()}
    assert got == {
        (1, "SUMMARY"): "second summary\n[not a tag]\ntail",
        (1, "ЦЕНЫ_2"): "prices line one\n\nprices line two",
    }
    missing = P.missing_sections(P.split_sections(reports), reports, ["SUMMARY", "RAIL"])
    assert sorted(map(tuple, missing.collect())) == [(1, "RAIL"), (2, "RAIL"), (2, "SUMMARY")]


def test_both_layouts_give_the_same_sections(spark):
    # Made-up report: market overview (twice), refineries, an unknown heading and an empty block.
    parts = [("Обзор рынка", "ОБЗОР_РЫНКА", "old text"), ("Россия, НПЗ", "РФ_НПЗ", "line one\n\n--- not a break\nline two"), ("Обзор", "ОБЗОР_РЫНКА", "new text"), ("Казахстан", "КАЗАХСТАН", " ")]
    headed = "Weekly\nDate\n==========\n\n" + "\n\n---\n\n".join([f"{heading}\n-------\n{body}" for heading, _, body in parts] + ["Misc\nnothing", "Таджикистан\nno underline"])
    tagged = "Weekly\n" + "\n".join(f"[{label}]\n{body}" for _, label, body in parts[:3]) + "\n[ТАДЖИКИСТАН]\nno underline"
    reports = spark.createDataFrame([(1, tagged), (2, headed), (3, None), (4, "")], "report_id long, text string")
    got = {i: {(r.section, r.body) for r in P.split_sections(reports).collect() if r.report_id == i} for i in (1, 2, 3, 4)}
    assert got[1] == got[2] == {("ОБЗОР_РЫНКА", "new text"), ("РФ_НПЗ", "line one\n\n--- not a break\nline two"), ("ТАДЖИКИСТАН", "no underline")}
    assert not got[3] and not got[4]


def test_event_log_reads_iso_and_dotted_dates_and_quarters(spark):
    body = "\n".join([
        "2025-03-31 | KZ | Quota raised | again",
        "01.04.2025 | UZ/prices | New plant",
        "no date | KG | skipped",
        "2025-04-02 | only two parts",
        "Значимых событий нет",             # "no significant events"
    ])
    sections = spark.createDataFrame([(7, dt.date(2025, 4, 4), body)], "report_id long, as_of date, body string")
    log = P.event_log(sections)
    rows = sorted((r.event_date, r.topic, r.description, r.quarter) for r in log.collect())
    assert rows == [
        (dt.date(2025, 3, 31), "KZ", "Quota raised | again", dt.date(2025, 1, 1)),
        (dt.date(2025, 4, 1), "UZ/prices", "New plant", dt.date(2025, 4, 1)),
    ]
    assert P.quarter_events(log, dt.date(2025, 5, 15)).count() == 1
    latest = {r["quarter"] for r in P.quarter_events(log).collect()}
    assert latest == {max(r["quarter"] for r in log.collect())}


def test_verdict_rollup_needs_error_mark_at_line_start_and_high_mark(spark):
    rows = [
        (1, "a", "ВЕРНО | rub/usd 84.1\nОШИБКА | ВЫСОКАЯ | wrong rate"),
        (1, "b", "ОШИБКА | НИЗКАЯ | style"),
        (2, "a", " ОШИБКА | ВЫСОКАЯ | indented, so not counted"),
        (3, "a", "note: ОШИБКА | ВЫСОКАЯ"),
    ]
    verdicts = spark.createDataFrame(rows, "report_id long, checker string, text string")
    got = {r.report_id: (r.checkers, r.high_errors, r.failed) for r in P.verdict_rollup(verdicts).collect()}
    assert got == {1: (2, 1, True), 2: (1, 0, False), 3: (1, 0, False)}


def _broadcast_operators(node, inside=False):
    """Names of the operators whose rows a broadcast collects."""
    inside = inside or node.nodeName() == "BroadcastExchange"
    children = node.children()
    below = [name for i in range(children.size()) for name in _broadcast_operators(children.apply(i), inside)]
    return [node.nodeName()] * inside + below


def test_repeated_phrases_are_those_of_the_previous_report_and_are_never_broadcast(spark, tmp_path):
    first, second, third, fourth = (dt.date(2025, 1, day) for day in (3, 10, 17, 24))
    rows = [
        ("kz", first, "Prices rose again this week, then fell."),
        ("kz", second, "PRICES rose again this week"),
        ("kz", second, "In short: prices rose again this week. Rail was quiet."),  # the same report's other section
        ("kz", third, "Again this week then fell: a phrase the report before lacks"),
        ("kz", fourth, "Prices rose again this week"),  # last used two reports before
        ("uz", second, "Prices rose again this week"),  # the first report of its series
        ("uz", third, "too few words here"),
        ("uz", fourth, None),
    ]
    path = str(tmp_path / "sections")
    spark.createDataFrame(rows, "series string, as_of date, body string").write.parquet(path)
    found = P.repeated_phrases(spark.read.parquet(path))
    # Tables this small are broadcast wherever a join allows it.
    collected = _broadcast_operators(found._jdf.queryExecution().executedPlan().initialPlan())
    assert "Window" in collected and "Generate" not in collected
    assert [tuple(r) for r in found.collect()] == [("kz", second, "prices rose again this week", 2)]
