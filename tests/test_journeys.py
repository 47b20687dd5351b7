"""Leads and their visitors: which events belong to a lead, and how long its stages take."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import journeys as J
from tarmac.operators.quantiles import exact_quantiles
from tarmac.plans import publish

NOON = dt.datetime(2024, 5, 2, 12)


def _hours(n):
    return NOON + dt.timedelta(hours=n)


@pytest.mark.parametrize("width", [0.01, 1.0, 1000.0])
def test_quantiles_equal_the_whole_sort(spark, width):
    rng = np.random.default_rng(3)
    groups = {None: rng.exponential(20, 501), "a": np.repeat([3.0, 5.0], [7, 4]), "b": np.array([2.5])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("empty", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"mid": 0.5, "high": 0.9}, width).collect()
    assert {r["g"] for r in got} == set(groups)
    for r in got:
        assert (r["mid"], r["high"]) == pytest.approx(tuple(np.quantile(groups[r["g"]], [0.5, 0.9])))


def test_each_event_belongs_to_the_nearest_lead(spark):
    leads = spark.createDataFrame(
        [(1, "a.example", _hours(0), "Direct"), (2, "a.example", _hours(10), None), (3, "a.example", _hours(100), "call"), (4, None, _hours(300), "call")],
        "lead_id long, site string, created_at timestamp, channel string",
    )
    visitors = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "lead_id long, user_id long")
    # As near to lead 1 as to lead 2; twice at one moment; a day and an hour away from every lead.
    times = [_hours(5), _hours(9), _hours(9), _hours(125)]
    events = spark.createDataFrame([(7, t, "generate_lead") for t in times] + [(7, _hours(0), "click"), (8, _hours(0), "generate_lead")], "user_id long, ts timestamp, event_name string")
    owners = J.event_owners(leads, visitors, events)
    history = J.conversion_history(leads, visitors, owners)
    assert {r["lead_id"]: (r["tracked"], r["status"]) for r in history.collect()} == {1: (1, "counted"), 2: (2, "repeated"), 3: (0, "missing"), 4: (0, "no_visitor")}
    assert sorted((r["user_id"], r["ts"]) for r in J.ownerless_events(events, owners).collect()) == [(7, _hours(125)), (8, _hours(0))]
    assert {(r["site"], r["conversions"], r["tracked"]) for r in J.daily_conversions(history).collect()} == {("a.example", 2, 3), ("a.example", 1, 0), (None, 1, 0)}


def test_qualifications_are_written_once(spark, root, tmp_path):
    first = publish.publish_mql_events(spark, root, str(tmp_path / "events")).count()
    again = publish.publish_mql_events(spark, root, str(tmp_path / "events"))
    assert first > 0 and again.count() == first == again.select("lead_id").distinct().count()
    assert again.where(F.col("source").isNotNull()).count() > 0
