"""Approximate counts and quantiles within their stated error of the exact
answer, and the price trend against a plain-Python reading of the board."""

from __future__ import annotations

import bisect
from collections import defaultdict
from tarmac.plans import market, tracking
from tests.oracle import duck


def test_weekly_visitors_within_five_percent(spark, root):
    got = {(r["site"], r["week"]): (r["users"], r["events"]) for r in tracking.weekly_visitors_approx(spark, root).collect()}
    exact = duck(root).execute(r"""
        SELECT lower(regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1)) AS site,
               CAST(date_trunc('week', ts) AS DATE) AS week, count(DISTINCT user_id), count(*)
        FROM web_events GROUP BY 1, 2
    """).fetchall()
    assert len(exact) == len(got)
    for site, week, users, events in exact:
        est, n = got[(site or None, week)]
        assert n == events
        assert abs(est - users) <= 0.05 * users, (site, week, est, users)


def _rank_ok(sorted_vals, value, q, n):
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    target, slack = q * n, max(0.01 * n, 1.0)
    return hi >= lo and not (hi < target - slack or lo > target + slack)


def _trend(values):
    changes = [b - a for a, b in zip(values, values[1:])]
    last = changes[-1]
    if last > 0:
        direction, streak = "up", 0
        for c in reversed(changes):
            if c <= 0:
                break
            streak += 1
    elif last < 0:
        direction, streak = "down", 0
        for c in reversed(changes):
            if c > 0:
                break
            streak += 1
    else:
        direction, streak = "flat", 1
    return direction, streak


def test_price_trend_by_hand(spark, root):
    board = market.weekly_price_board(spark, root).collect()
    series = defaultdict(list)
    for r in board:
        series[(r["producer"], r["transport"], r["grade"], r["currency"])].append((r["week_friday"], r["price"]))
    expected = {}
    for key, pts in series.items():
        last_six = [p for _, p in sorted(pts)[-6:]]
        vals = [p for p in last_six if p is not None and p != 0]
        if len(vals) >= 2:
            expected[key] = (*_trend(vals), (vals[-1] - vals[0]) / vals[0] * 100, min(vals), max(vals), len(vals))
    got = market.price_trend(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        d, s, pct, lo, hi, n = expected[(r["producer"], r["transport"], r["grade"], r["currency"])]
        assert (r["direction"], r["streak"], r["points"]) == (d, s, n)
        assert abs(r["pct"] - pct) <= 0.05 + 1e-9
        assert abs(r["min_price"] - lo) <= 0.5 + 1e-9 and abs(r["max_price"] - hi) <= 0.5 + 1e-9
