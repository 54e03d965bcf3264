"""Approximate counts stay within 5% of the exact ones; forecasts match a direct computation."""

from __future__ import annotations

import datetime as dt

from pacewise.operators import forecast, hits as hit_ops
from pacewise.operators.snapshot import MONITOR_7D, MONITOR_10H
from pacewise.plans import jobs
from pacewise.sources.tables import Tables
from tests.conftest import data_dir
from tests.tables import hit, snap, write_tables

UTC = dt.timezone.utc


def _within(exact: dict, approx: dict) -> None:
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_approx_sessions_within_five_percent(spark):
    root = data_dir("sf0.1")
    exact = {r.campaign: r.lifetime_sessions for r in jobs.lifetime_sessions(spark, root).collect()}
    approx = {r.campaign: r.approx_sessions for r in jobs.approx_lifetime_sessions(spark, root).collect()}
    _within(exact, approx)
    exact = {(r.campaign, r.hit_date): r.sessions for r in jobs.daily_sessions(spark, root).collect()}
    approx = {(r.campaign, r.hit_date): r.approx_sessions for r in jobs.approx_daily_sessions(spark, root).collect()}
    _within(exact, approx)


def _brute_force(rows, as_of):
    """Arrivals (first sighting per month) counted directly in Python."""
    first = {}
    for _, campaign, session, key, ts, _ in rows:
        day = dt.date(int(key[:4]), int(key[4:6]), int(key[6:]))
        k = (campaign, day.replace(day=1), session)
        if k not in first or (day, ts) < first[k]:
            first[k] = (day, ts)
    start = as_of - dt.timedelta(days=34)
    month_start = as_of.replace(day=1)
    mtd = sum(1 for (c, m, _), (d, _) in first.items() if m == month_start and d <= as_of)
    window = sum(1 for d, _ in first.values() if start <= d <= as_of)
    return mtd, window


def test_forecasts_match_a_direct_computation(spark, scratch):
    rows = []
    base = dt.datetime(2024, 1, 8, tzinfo=UTC)
    for i in range(400):
        ts = base + dt.timedelta(hours=7 * i)
        rows.append(hit(i, "A", f"s{i % 150}", ts.date(), ts, ts))
    snapshot = [snap("A", monitor=MONITOR_10H, target=200.0), snap("A", monitor=MONITOR_7D, target=200.0)]
    root = write_tables(spark, scratch, campaign_hits=rows, monitor_output=snapshot)
    t = Tables(spark, root)
    as_of = dt.date(2024, 2, 15)
    for monitor, business in ((MONITOR_7D, False), (MONITOR_10H, True)):
        got = forecast.monitor_forecast(hit_ops.prepare_hits(t.hits), t.snapshot, as_of, monitor).first()
        mtd, window = _brute_force(rows, as_of)
        assert got.mtd_sessions == mtd
        lookback = [as_of - dt.timedelta(days=d) for d in range(35)]
        units = sum(10 for d in lookback if d.weekday() < 5) if business else 35
        assert abs(got.rate - window / units) < 1e-12
        expected = mtd + got.rate * got.remaining_units
        assert abs(got.projected_engagements - expected) < 1e-9
        assert abs(got.projected_over_under_budget - expected / 200.0) < 1e-9
        days_left = (dt.date(2024, 2, 29) - as_of).days
        weekdays_left = sum(1 for d in range(1, days_left + 1) if (as_of + dt.timedelta(days=d)).weekday() < 5)
        assert got.remaining_units == (weekdays_left * 10 if business else days_left)


def test_forecasts_meet_the_month_end_of_steady_arrivals(spark, scratch):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # One new session every four hours, day and night: 174 by the end of February.
    stamps = [start + dt.timedelta(hours=4 * i) for i in range(46 * 6)]
    rows = [hit(i, "A", f"s{i}", ts.date(), ts, ts) for i, ts in enumerate(stamps)]
    snapshot = [snap("A", monitor=m) for m in (MONITOR_10H, MONITOR_7D)]
    t = Tables(spark, write_tables(spark, scratch, campaign_hits=rows, monitor_output=snapshot))
    for monitor in (MONITOR_10H, MONITOR_7D):
        got = forecast.monitor_forecast(hit_ops.prepare_hits(t.hits), t.snapshot, dt.date(2024, 2, 15), monitor).first()
        assert abs(got.projected_engagements - 174) < 0.05 * 174, monitor


def test_forecast_drift_compares_stored_and_recomputed(spark, scratch):
    ts = dt.datetime(2024, 2, 12, 9, tzinfo=UTC)
    rows = [hit(i, "A", f"s{i}", ts.date(), ts, ts) for i in range(10)]
    snapshot = [
        snap("A", monitor=MONITOR_7D, target=100.0, projection=40.0),
        snap("A", monitor=MONITOR_7D, target=100.0, projection=99.0, stream_name="Stream 1", stream=True),
        snap("B", monitor=MONITOR_10H, target=100.0, projection=0.0),
    ]
    root = write_tables(spark, scratch, campaign_hits=rows, monitor_output=snapshot)
    got = {(r.campaign, r.monitor_name): r for r in jobs.forecast_drift(spark, root).collect()}
    a = got["A", MONITOR_7D]
    assert a.stored_projection == 40.0
    assert a.drift_pct == round((a.recomputed_projection - 40.0) / 40.0 * 100, 2)
    b = got["B", MONITOR_10H]
    assert b.stored_projection == 0.0 and b.drift_pct is None


def test_business_hours_follow_the_market(spark, scratch):
    day = dt.date(2024, 2, 16)
    root = write_tables(
        spark, scratch,
        monitor_output=[snap("A"), snap("B"), snap("C")],
        campaign_hits=[hit(i, c, f"s{i}", dt.date(2024, 2, 14)) for i, c in enumerate("AABBC")],
        campaign_markets=[("A", "north"), ("B", None)],
        business_calendar=[("north", day, 0.0), ("north", day, None), ("north", dt.date(2024, 2, 17), 5.0), ("south", day, 1.0)],
    )
    got = {r.campaign: (r.remaining_units, r.rate) for r in jobs.monitor_forecast_10h(spark, root, as_of=dt.date(2024, 2, 15)).collect()}
    # Ten weekdays are left from the 16th to the 29th; the north has the first one off and works half a Saturday.
    assert got == {"A": (95.0, 2 / 250), "B": (100.0, 2 / 250), "C": (100.0, 1 / 250)}
