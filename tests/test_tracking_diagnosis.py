"""Drop diagnosis and session reconstruction on small logs built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tarmac.operators.tracking import anomaly_onset, diagnose_drop, reconstruct_sessions

W1 = dt.date(2025, 3, 3)  # a Monday


def _events(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.combine(d, dt.time(9)), s, n, url) for d, s, n, url in rows],
        "ts timestamp, session_id string, event_name string, page_location string",
    )


def test_diagnosis_per_week(spark):
    weeks = [W1 + dt.timedelta(days=7 * i) for i in range(4)]
    sessions = [100, 80, 80, 50]  # -20% in week 2, flat in week 3, -37.5% in week 4
    clicks = [200, 198, 198, 100]  # clicks hold in week 2, fall in week 4
    rows = [(w, f"{i}.{k}", "page_view", "https://a.example.com/") for i, (w, n) in enumerate(zip(weeks, sessions)) for k in range(n)]
    ads = spark.createDataFrame([(w, "Paid Search", c) for w, c in zip(weeks, clicks)] + [(weeks[1], "Display", 900)], "stat_date date, channel string, clicks long")
    got = {r["week"]: r["diagnosis"] for r in diagnose_drop(_events(spark, rows), ads).collect()}
    assert [got[w] for w in weeks] == ["no_baseline", "tracking_loss", "normal", "traffic_loss"]


def test_reconstruction_weights_untagged_sections(spark):
    d1, d2 = W1, W1 + dt.timedelta(days=1)
    site = "https://a.example.com"
    rows = [
        (d1, "s1", "page_view", f"{site}/pricing"), (d1, "s1", "page_view", f"{site}/docs/x"),
        (d1, "s2", "page_view", f"{site}/docs/y"), (d2, "s3", "page_view", f"{site}/docs/z"),
    ]
    coverage = spark.createDataFrame(
        [(f"{site}/docs/a", "no_container", d2), (f"{site}/pricing", None, d1)],
        "url string, issue string, as_of date",
    )
    got = {r["day"]: r for r in reconstruct_sessions(_events(spark, rows), coverage).collect()}
    # Three of four page views fall in the untagged docs section; it was found untagged on day 2.
    assert got[d1]["affected"] is False and got[d1]["estimated"] == 2.0
    assert got[d2]["affected"] is True and got[d2]["loss"] == pytest.approx(0.75)
    assert got[d2]["estimated"] == pytest.approx(1 / 0.25)


def test_reconstruction_weights_pages_within_a_section(spark):
    site = "https://a.example.com"
    views = ["docs/a?x=1", "docs/b", "docs/b/", "docs/b#top", "docs/new", "docs/new", "pricing", "pricing"]
    rows = [(W1, f"s{i}", "page_view", f"{site}/{v}") for i, v in enumerate(views)]
    coverage = spark.createDataFrame(
        [(f"{site}/docs/a", "no_container", W1), (f"{site}/docs/b", "ok", W1), (f"{site}/pricing", "ok", W1)],
        "url string, issue string, as_of date",
    )
    (got,) = reconstruct_sessions(_events(spark, rows), coverage).collect()
    # One view of the untagged page, and half of the two views of a page that no crawl has seen.
    assert got["loss"] == pytest.approx(2 / 8) and got["estimated"] == pytest.approx(8 / 0.75)


def test_planted_changes_are_dated_and_told_apart(spark):
    """A made-up year of daily figures: weekends at half, some noise, and one change each."""
    rng, cutover = random.Random(2), dt.date(2025, 7, 1)
    shares = {"sudden": lambda d: 0.65 if d >= 3 else 1, "gradual": lambda d: 1 - 0.4 * min(max((d + 6) / 21, 0), 1), "steady": lambda d: 1, "early": lambda d: 1 if d < -100 else 0.5}
    rows = []
    for name, share in shares.items():
        for i in range(365):
            day = dt.date(2025, 1, 1) + dt.timedelta(days=i)
            weekend = 0.5 if day.weekday() > 4 else 1.0
            rows.append((day, name, 1000 * weekend * share((day - cutover).days) * rng.uniform(0.95, 1.05)))
    rows.append((cutover, "unmeasured", None))
    got = {r.metric: r for r in anomaly_onset(spark.createDataFrame(rows, "day date, metric string, value double"), cutover).collect()}
    assert (got["sudden"].onset, got["sudden"].pace) == (dt.date(2025, 7, 4), "sudden")
    assert got["sudden"].change == pytest.approx(-0.35, abs=0.03)
    assert got["gradual"].pace == "gradual" and abs((got["gradual"].onset - dt.date(2025, 6, 25)).days) <= 4 and got["gradual"].days in (14, 21, 28)
    assert got["steady"].onset is got["early"].onset is got["unmeasured"].onset is None
