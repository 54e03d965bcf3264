"""Properties that must hold whatever the data, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pacewise.operators import hits as hit_ops
from pacewise.plans import jobs
from pacewise.plans.report import PacingReport
from pacewise.sources.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

AS_OF = dt.date(2024, 2, 15)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replayed_hits_change_no_count(spark):
    t = Tables(spark, data_dir("sf0.01"))
    hits = hit_ops.prepare_hits(t.hits)
    doubled = hit_ops.prepare_hits(t.hits.unionByName(t.hits))
    for op in (hit_ops.lifetime_sessions, lambda h, s: hit_ops.month_sessions(h, s, AS_OF)):
        assert_same_rows(rows_of_spark(op(doubled, t.snapshot)), rows_of_spark(op(hits, t.snapshot)))
    assert_same_rows(rows_of_spark(hit_ops.daily_sessions(doubled)), rows_of_spark(hit_ops.daily_sessions(hits)))


def test_rollup_matches_separate_counts_and_month_never_exceeds_lifetime(spark):
    t = Tables(spark, data_dir("odd"))
    hits = hit_ops.prepare_hits(t.hits)
    rollup = hit_ops.session_rollup(hits, t.snapshot, AS_OF)
    lifetime = hit_ops.lifetime_sessions(hits, t.snapshot)
    month = hit_ops.month_sessions(hits, t.snapshot, AS_OF)
    assert_same_rows(rows_of_spark(rollup.select("campaign", "lifetime_sessions")), rows_of_spark(lifetime))
    assert_same_rows(
        rows_of_spark(rollup.where("has_month_hit").select("campaign", "month_sessions")), rows_of_spark(month)
    )
    assert rollup.where(F.col("month_sessions") > F.col("lifetime_sessions")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    before = rows_of_spark(jobs.quick_guide(spark, root))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = rows_of_spark(jobs.quick_guide(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows(after, before)


def test_proposals_are_null_stop_or_within_range(spark):
    guide = jobs.proposals_all_monitors(spark, data_dir("sf0.01"))
    bad = guide.where(
        F.col("proposed_threshold").isNotNull()
        & (F.col("proposed_threshold") != 999)
        & ~F.col("proposed_threshold").between(0, 100)
    )
    assert bad.count() == 0


def test_report_plans_stay_in_the_jvm_and_never_pair_all_rows(spark):
    root = data_dir("sf0.01")
    for name in ("quick_guide", "campaign_totals", "geo_expressions", "daily_sessions", "monthly_totals_backfill"):
        plan = _plan(getattr(jobs, name)(spark, root))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, node)


def test_month_filter_reaches_the_scan_and_columns_are_pruned(spark):
    t = Tables(spark, data_dir("sf0.01"))
    df = hit_ops.month_sessions(hit_ops.prepare_hits(t.hits), t.snapshot, AS_OF)
    plan = _plan(df)
    assert "GreaterThanOrEqual(datekey,20240201)" in plan and "LessThanOrEqual(datekey,20240229)" in plan
    assert "ReadSchema: struct<group_name:string,portal_session_key:string,datekey:string>" in plan


def test_report_reads_the_hit_log_once(spark):
    report = PacingReport(Tables(spark, data_dir("sf0.01")), AS_OF)
    leaves = report.quick_guide._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = [leaves.apply(i).toString() for i in range(leaves.size())]
    # The guide reads the checkpointed rollup and monitoring rows, never the hit log itself.
    assert not [t for t in nodes if "campaign_hits" in t]
    assert any("ExistingRDD" in t for t in nodes)
