"""The quick guide and related lists on rows worked out by hand. All campaigns are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from pacewise.plans import jobs
from tests.tables import hit, snap, write_tables

CLAUSE = 'DateDiffDays(PatientAnswer("Required.DateOfBirth"), GetDate())%100'


def at(day, month=2):
    return dt.datetime(2024, month, day, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def root(spark, scratch):
    feb, jan = dt.date(2024, 2, 10), dt.date(2024, 1, 10)
    hits = [hit(i, "A", f"s{i}", feb) for i in range(10)] + [hit(10 + i, "A", f"old{i}", jan) for i in range(2)]
    hits += [hit(20, "A", "s0", feb), hit(20, "A", "s0", feb)]
    hits += [hit(30 + i, "B", f"s{i}", feb) for i in range(4)] + [hit(40, "C", "s", jan), hit(41, "E", "s", feb), hit(42, "a", "s", feb)]
    return write_tables(
        spark, scratch,
        campaign_hits=hits,
        monitor_output=[
            # A has two targets, so its totals and guide rows double.
            snap("A", target=40.0, contract=20.0, ratio=0.5, trigger=f"{CLAUSE} < 20", notes="auto"),
            snap("A", monitor="7d, 5w avg", target=20.0, contract=20.0),
            snap("B", target=50.0, contract=8.0, projection=10.0, category=None),
            snap("C", contract=10.0, ratio=1.03, trigger=f"{CLAUSE} < 5 OR {CLAUSE} < 6", category="Cardiology"),
            snap("D"), snap("E"),
        ],
        campaign_labels=[("A", "Manufacturer", "M1"), ("A", "Manufacturer", "M2"), ("A", "Manufacturer", "M1"), ("A", "Brand", "X"), ("B", "manufacturer", "M1")],
        custom_targets=[("B", 7.0, at(1)), ("B", 5.0, at(2)), ("B", None, at(3))],
        excluded_campaigns=[("E", None, at(1))],
        maxed_out_campaigns=[("C", at(1)), ("C", at(1)), ("a", at(1))],
        analyst_notes=[("B", "first", at(1)), ("B", "second", at(2))],
    )


def test_quick_guide_by_hand(spark, root):
    got = [tuple(r) for r in jobs.quick_guide(spark, root).collect()]
    a = [("A", maker, "Oncology", False, 60.0, "20", "On Pace", mtd, 50.0, 0.0, None, "auto") for maker in ("M1", "M2") for mtd in (25.0, 50.0)]
    c = ("C", None, "Cardiology", False, 10.0, "multiple datediffs", "On Pace", 0.0, 103.0, 0.0, None, None)
    b = ("B", None, None, False, 50.0, "0", "On Pace", 80.0, 200.0, 48.5, "second", None)
    assert got == [c, *a, b]


def test_lists_taken_from_the_guide_by_hand(spark, root):
    changes = [tuple(r) for r in jobs.threshold_change_list(spark, root).collect()]
    assert changes == [("A", "M1", "20", 0.0), ("A", "M2", "20", 0.0), ("B", None, "0", 48.5), ("C", None, "multiple datediffs", 0.0)]
    summary = {r.category: tuple(r)[1:] for r in jobs.category_pacing_summary(spark, root).collect()}
    assert summary == {"Oncology": (4, 1, 0, 4, 0), "Cardiology": (1, 1, 0, 1, 0), None: (1, 1, 0, 0, 0)}
    assert sorted(tuple(r) for r in jobs.target_disagreements(spark, root).collect()) == [("A", 2, 1)]
    top = [tuple(r) for r in jobs.top_contract_completion(spark, root).collect()]
    assert top == [("A", 60.0, 1), ("B", 50.0, 2), ("C", 10.0, 3)]


def test_names_and_curves_by_hand(spark, root):
    assert [tuple(r) for r in jobs.campaign_name_mismatches(spark, root).collect()] == [("a", "A", 1)]
    unmonitored = jobs.unmonitored_hit_campaigns(spark, root).collect()
    assert [(r.campaign, r.hits, r.sessions) for r in unmonitored] == [("a", 1, 1)]
    curve = {(r.campaign, r.day.day): r.mtd_sessions for r in jobs.mtd_session_curve(spark, root).collect()}
    assert curve["A", 9] == 0 and curve["A", 10] == 10 and curve["A", 15] == 10 and ("C", 1) not in curve
    backfill = {(r.month.month, r.campaign, r.monthly_target): (r.month_sessions, r.mtd_pct) for r in jobs.monthly_totals_backfill(spark, root).collect()}
    assert backfill[1, "A", 40.0] == (2, 5.0) and backfill[2, "A", 20.0] == (10, 50.0) and backfill[9, "B", 5.0] == (None, 0.0)
    assert len(backfill) == 6 * 4
    assert sorted(tuple(r) for r in jobs.stale_config_entries(spark, root).collect()) == [("maxed_out_campaigns", "a", 1)]
