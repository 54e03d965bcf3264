"""Campaign totals on hand-built cases: empty months, short months, custom targets, fan-out."""

from __future__ import annotations

import datetime as dt

from pacewise.plans import jobs
from pacewise.sources.tables import SCHEMAS
from tests.conftest import data_dir
from tests.tables import hit, snap, write_tables

D = dt.date


def test_campaign_totals_cases(spark, scratch):
    hits = [
        hit(1, "A", "s1", D(2024, 1, 31)), hit(2, "A", "s2", D(2024, 2, 1)), hit(3, "A", "s2", D(2024, 2, 2)),
        hit(4, "A", "s3", D(2024, 2, 29)), hit(5, "B", "s1", D(2024, 1, 10)), hit(6, "C", "s1", D(2024, 2, 5)),
        hit(7, "C", "s2", D(2024, 2, 6)), hit(8, "D", None, D(2024, 2, 5)), hit(9, "F", "s1", D(2024, 2, 5)),
        hit(9, "F", "s1", D(2024, 2, 5)),  # a replayed row
        hit(10, "A", "s9", "20240230"),  # impossible day key: counts for lifetime only
    ]
    snapshot = [
        snap("A", contract=8.0, target=4.0), snap("B", contract=3.0, target=5.0),
        snap("C", contract=10.0, target=10.0, projection=3.0, ratio=0.3),
        snap("D", contract=10.0, target=5.0), snap("E", contract=10.0, target=5.0),
        snap("F", contract=4.0, target=1.0), snap("F", monitor="7d, 5w avg", contract=4.0, target=2.0),
    ]
    targets = [("C", 2.0, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))]
    root = write_tables(spark, scratch, campaign_hits=hits, monitor_output=snapshot, custom_targets=targets)

    got = {(r.campaign, r.monthly_target): r for r in jobs.campaign_totals(spark, root).collect()}
    assert set(got) == {("A", 4.0), ("B", 5.0), ("C", 2.0), ("D", 5.0), ("F", 1.0), ("F", 2.0)}
    assert (got["A", 4.0].contract_pct, got["A", 4.0].month_sessions, got["A", 4.0].mtd_pct) == (50.0, 2, 50.0)
    assert (got["B", 5.0].contract_pct, got["B", 5.0].month_sessions, got["B", 5.0].mtd_pct) == (33.33, None, 0.0)
    assert (got["C", 2.0].contract_pct, got["C", 2.0].month_sessions, got["C", 2.0].mtd_pct) == (20.0, 2, 100.0)
    assert (got["D", 5.0].contract_pct, got["D", 5.0].month_sessions, got["D", 5.0].mtd_pct) == (0.0, 0, 0.0)
    assert (got["F", 1.0].contract_pct, got["F", 1.0].mtd_pct, got["F", 2.0].mtd_pct) == (25.0, 100.0, 50.0)

    monitoring = {r.campaign: r for r in jobs.monitoring_table(spark, root).collect() if r.campaign == "C"}
    assert monitoring["C"].projected_pct == 150.0 and monitoring["C"].monthly_target == 2.0

    # 15 of February's 29 days have gone: 51.72% of the month is expected.
    pace = {(r.campaign, r.monthly_target): r for r in jobs.month_pace(spark, root).collect()}
    assert pace["A", 4.0].expected_pct == 51.72
    assert (pace["A", 4.0].pace_index, pace["A", 4.0].pace_status) == (0.967, "On Pace")
    assert pace["B", 5.0].pace_status == "Behind" and pace["C", 2.0].pace_status == "Ahead"


def test_totals_order(spark, scratch):
    hits = [hit(i, c, f"s{i}", D(2024, 2, 3)) for i, c in enumerate(["A", "B", "B", "C", "C", "C"])]
    snapshot = [snap("A", contract=10.0), snap("B", contract=10.0), snap("C", contract=10.0), snap("N", contract=None)]
    hits.append(hit(99, "N", "x", D(2024, 2, 3)))
    root = write_tables(spark, scratch, campaign_hits=hits, monitor_output=snapshot)
    order = [(r.campaign, r.contract_pct) for r in jobs.campaign_totals(spark, root).collect()]
    assert order == [("C", 30.0), ("B", 20.0), ("A", 10.0), ("N", None)]


def test_report_orders(spark):
    root = data_dir("odd")
    rows = [(r.campaign,) for r in jobs.monitoring_table(spark, root).collect()]
    assert rows == sorted(rows)
    guide = [(r.category, r.campaign) for r in jobs.quick_guide(spark, root).collect()]
    keyed = [(c is None, c or "", n) for c, n in guide]
    assert keyed == sorted(keyed)


def test_contract_runout_counts_new_sessions_only(spark, scratch):
    hits = [
        hit(1, "A", "old", D(2024, 1, 11)), hit(2, "A", "old", D(2024, 2, 1)),  # returns, so it isn't new
        hit(3, "A", "s1", D(2024, 1, 12)), hit(4, "A", "s2", D(2024, 2, 15)), hit(5, "A", "s3", D(2024, 2, 16)),
        hit(6, "A", "s4", "20240230"), hit(7, "B", "s1", D(2023, 12, 1)), hit(8, "C", "s1", D(2024, 2, 1)),
    ]
    snapshot = [snap("A", contract=12.0), snap("B", contract=4.0), snap("C", contract=1.0), snap("C", contract=0.0)]
    root = write_tables(spark, scratch, campaign_hits=hits, monitor_output=snapshot)
    got = {r.campaign: tuple(r)[1:] for r in jobs.contract_runout(spark, root).collect()}
    assert got == {"A": (12.0, 7.0, 2 / 35, 7.0 / (2 / 35)), "B": (4.0, 3.0, 0.0, None), "C": (1.0, 0.0, 1 / 35, 0.0)}


def test_manufacturer_statement_totals_count_returning_sessions_once(spark, scratch):
    hits = [
        hit(1, "A", "s1", D(2024, 1, 5)), hit(2, "A", "s1", D(2024, 2, 5)), hit(3, "B", "s1", D(2024, 2, 6)),
        hit(4, "B", "", D(2024, 2, 6)), hit(5, "B", None, D(2024, 2, 7)), hit(6, "A", "s2", "20240230"),
    ]
    labels = [("A", "Manufacturer", "Acme"), ("B", "Manufacturer", "Acme"), ("B", "Manufacturer", "Bolt"), ("A", "Other", "Bolt")]
    names = SCHEMAS["campaign_labels"].fieldNames()
    order = [("group_name", "label_category", "label_name").index(n) for n in names]
    root = write_tables(spark, scratch, campaign_hits=hits, campaign_labels=[tuple(r[i] for i in order) for r in labels])
    got = {(r.manufacturer, r.month): tuple(r)[2:] for r in jobs.manufacturer_statement(spark, root).collect()}
    jan, feb = D(2024, 1, 1), D(2024, 2, 1)
    assert got == {
        ("Acme", jan): (1, 1, 1), ("Acme", feb): (2, 3, 2), ("Acme", None): (2, 3, 2),
        ("Bolt", feb): (1, 2, 2), ("Bolt", None): (1, 2, 2),
    }
