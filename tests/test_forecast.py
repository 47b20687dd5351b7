"""Scenario forecast against a hand computation on a few leads built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tarmac.operators.forecast import scenario_forecast

SCHEMA = (
    "lead_id long, created_at timestamp, channel string, product string, region string, country string, "
    "is_mql boolean, is_sal boolean, is_signed boolean, signed_value decimal(28,2)"
)


def _lead(i, year, product, region, channel, country, mql, sal, signed, value=None):
    return (i, dt.datetime(year, 1, 10), channel, product, region, country, mql, sal, signed, value)


def test_base_scenario_by_hand(spark):
    rows = [
        # Promoted product on paid search in LatAm: 4 leads, 2 MQL, 1 SAL, 1 signed worth 100.
        _lead(1, 2024, "P1", "LATAM", "Paid Search", "MX", True, True, True, Decimal("100.00")),
        _lead(2, 2024, "P1", "LATAM", "Paid Search", "MX", True, False, False),
        _lead(3, 2024, "P1", "LATAM", "Paid Search", "BR", False, False, False),
        _lead(4, 2024, "P1", "LATAM", "Paid Search", "BR", False, False, False),
        # German organic leads of another product.
        _lead(5, 2024, "P2", "EMEA", "Organic Search", "DE", True, False, False),
        _lead(6, 2024, "P2", "EMEA", "Organic Search", " de", False, False, False),
        # Actuals of the forecast year.
        _lead(7, 2025, "P1", "LATAM", "Paid Search", "MX", True, False, False),
        _lead(8, 2025, "P3", "NA", None, "US", False, False, False),
    ]
    attributed = spark.createDataFrame(rows, SCHEMA)
    out = scenario_forecast(attributed, forecast_year=2025, promoted="P1", digits=6)
    got = {(r["scenario"], r["product"]): r for r in out.collect()}

    p1 = got[("base", "P1")]
    leads = 4 * 1.28 * 1.15
    mqls = leads * 0.5 * 0.95
    sals = mqls * 0.5 * 0.97
    signed = sals * 1.0
    assert p1["leads_forecast"] == pytest.approx(leads, abs=1e-6)
    assert p1["mqls_forecast"] == pytest.approx(mqls, abs=1e-6)
    assert p1["sals_forecast"] == pytest.approx(sals, abs=1e-6)
    assert p1["value_forecast"] == pytest.approx(signed * 100 * 1.024, abs=1e-6)
    assert p1["actual_leads"] == 1 and p1["actual_mqls"] == 1

    p2 = got[("base", "P2")]
    assert p2["german"] is True and p2["leads_forecast"] == pytest.approx(0.8)
    assert got[("conservative", "P2")]["leads_forecast"] == pytest.approx(1.0)

    # A segment with actuals but no base year appears with a zero forecast.
    p3 = got[("aggressive", "P3")]
    assert p3["channel_type"] == "direct" and p3["leads_forecast"] == 0.0 and p3["actual_leads"] == 1
    assert len(out.where("scenario = 'base'").collect()) == 3
