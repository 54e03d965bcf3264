"""Batch loads: reruns, restarts, slice groupings, schema checks and report writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pacewise.plans import jobs, loads
from pacewise.plans.report import PacingReport
from pacewise.sources.sinks import last_step, logged_steps
from pacewise.sources.tables import SchemaMismatch, Tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from tests.tables import hit, snap

UTC = dt.timezone.utc


def _arrivals():
    """Hits arriving over three days; a replay, a late arrival and bad rows included."""

    def t(d, h):
        return dt.datetime(2024, 2, d, h, tzinfo=UTC)

    return [
        hit(1, "A", "s1", dt.date(2024, 2, 1), t(1, 9), t(1, 9)),
        hit(1, "A", "s1", dt.date(2024, 2, 1), t(1, 9), t(1, 9)),
        hit(2, "A", "s2", dt.date(2024, 2, 1), t(1, 10), t(2, 8)),
        hit(3, "B", None, dt.date(2024, 2, 2), t(2, 9), t(2, 9)),
        hit(4, None, "s4", dt.date(2024, 2, 2), t(2, 9), t(2, 9)),
        hit(5, "B", "s5", "20240230", t(2, 9), t(3, 9)),
        hit(6, "A", "s1", dt.date(2024, 1, 20), t(1, 1), t(3, 23)),
        hit(7, "A", "", dt.date(2024, 2, 3), t(3, 9), t(3, 9)),
    ]


def test_hit_log_load_is_clean_and_rerun_safe(spark, scratch):
    raw = spark.createDataFrame(_arrivals(), Tables(spark, data_dir("sf0.001")).hits.schema)
    loads.load_hit_log(raw, f"{scratch}/hits", f"{scratch}/rejects")
    first = rows_of_spark(loads.read_clean(spark, f"{scratch}/hits"))
    loads.load_hit_log(raw, f"{scratch}/hits", f"{scratch}/rejects")
    assert_same_rows(rows_of_spark(loads.read_clean(spark, f"{scratch}/hits")), first)
    assert sorted(r[0] for r in first) == [1, 2, 3, 6, 7]
    rejects = sorted(tuple(r) for r in loads.read_rejects(spark, f"{scratch}/rejects").collect())
    assert rejects == [(4, None, "20240202", "missing_campaign"), (5, "B", "20240230", "bad_datekey")]


def test_load_rejects_a_changed_schema(spark, scratch):
    raw = Tables(spark, data_dir("sf0.001")).hits.withColumn("datekey", F.to_date("hit_ts"))
    with pytest.raises(SchemaMismatch):
        loads.load_hit_log(raw, f"{scratch}/hits", f"{scratch}/rejects")


def test_merge_resumes_and_reruns_change_nothing(spark, scratch):
    raw = spark.createDataFrame(_arrivals(), Tables(spark, data_dir("sf0.001")).hits.schema)
    table, rejects, log = f"{scratch}/hits", f"{scratch}/rejects", f"{scratch}/log"
    first_two = raw.where(F.to_date("loaded_at") <= F.lit(dt.date(2024, 2, 2)))
    assert loads.merge_hit_log(spark, first_two, table, rejects, log, max_slices=1) == [
        dt.date(2024, 2, 1), dt.date(2024, 2, 2)
    ]
    # More hits may still arrive on the latest day, so it is not finished.
    assert last_step(spark, log) == "2024-02-01"
    # A stop, then a restart over the full log: the open day is merged again with the new one.
    assert loads.merge_hit_log(spark, raw, table, rejects, log) == [dt.date(2024, 2, 2), dt.date(2024, 2, 3)]
    # Re-running an already merged slice replaces exactly what it wrote.
    loads.merge_hit_slices(spark, raw, [dt.date(2024, 2, 2)], table, rejects)
    assert sorted(r.step for r in logged_steps(spark, log).collect()) == ["2024-02-01", "2024-02-02"]
    expected = loads.clean_hits(raw)
    assert_same_rows(rows_of_spark(loads.read_merged(spark, table)), rows_of_spark(expected))
    assert_same_rows(rows_of_spark(loads.read_rejects(spark, rejects)), rows_of_spark(loads.rejected_hits(raw)))


def test_a_known_hit_stays_and_a_slice_may_hold_only_bad_rows(spark, scratch):
    day, (first, again, last) = dt.date(2024, 2, 1), (dt.datetime(2024, 2, d, 9, tzinfo=UTC) for d in (1, 2, 3))
    rows = [
        hit(1, "A", "s1", day, first, first),
        hit(1, "A", "s1", day, first, again),
        hit(2, "A", "s2", day, first, again),
        hit(3, None, "s3", day, first, last),
    ]
    raw = spark.createDataFrame(rows, Tables(spark, data_dir("sf0.001")).hits.schema)
    loads.merge_hit_log(spark, raw, f"{scratch}/hits", f"{scratch}/rejects", f"{scratch}/log", max_slices=1)
    merged = loads.read_merged(spark, f"{scratch}/hits").select("hit_id", F.dayofmonth("loaded_at")).collect()
    assert sorted(map(tuple, merged)) == [(1, 1), (2, 2)]
    assert [r.hit_id for r in loads.read_rejects(spark, f"{scratch}/rejects").collect()] == [3]


def test_hits_that_arrive_later_on_a_merged_day_are_loaded(spark, scratch):
    raw = spark.createDataFrame(_arrivals(), Tables(spark, data_dir("sf0.001")).hits.schema)
    midday = raw.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 2, 3, 12, tzinfo=UTC)))
    for arrived in (midday, raw):
        loads.merge_hit_log(spark, arrived, f"{scratch}/hits", f"{scratch}/rejects", f"{scratch}/log")
        loads.merge_session_state(spark, arrived, f"{scratch}/state", f"{scratch}/slog")
    assert sorted(r.hit_id for r in loads.read_merged(spark, f"{scratch}/hits").collect()) == [1, 2, 3, 6, 7]
    hits = {(r.campaign, r.session_key): r.hits for r in loads.read_session_state(spark, f"{scratch}/state").collect()}
    assert hits == {("A", "s1"): 2, ("A", "s2"): 1, ("A", ""): 1}


def test_a_catch_up_reads_the_hit_log_twice_however_many_slices_are_due(spark, scratch):
    start = dt.datetime(2024, 2, 1, 9, tzinfo=UTC)
    rows = [hit(i, "A", f"s{i}", dt.date(2024, 2, 1), start, start + dt.timedelta(days=i)) for i in range(8)]
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    schema = Tables(spark, data_dir("sf0.001")).hits.schema
    raw = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    loads.merge_hit_log(spark, raw, f"{scratch}/hits", f"{scratch}/rejects", f"{scratch}/log", max_slices=1)
    # Once for the arrival days and once to split the rows by day.
    assert seen.value == 2 * len(rows)
    assert sorted(r.hit_id for r in loads.read_merged(spark, f"{scratch}/hits").collect()) == list(range(8))


def test_merge_jobs_equal_the_full_load(spark):
    root = data_dir("odd")
    want = rows_of_spark(jobs.hit_log_load(spark, root))
    assert_same_rows(rows_of_spark(jobs.hit_log_merge(spark, root)), want)
    assert_same_rows(rows_of_spark(jobs.hit_stream_ingest(spark, root)), want)


def test_session_state_is_the_same_whatever_the_slice_grouping(spark, scratch):
    raw = Tables(spark, data_dir("odd")).hits
    loads.merge_session_state(spark, raw.where("loaded_at < timestamp'2023-10-05'"), f"{scratch}/a", f"{scratch}/alog", max_slices=9)
    loads.merge_session_state(spark, raw, f"{scratch}/a", f"{scratch}/alog", max_slices=400)
    want = (
        loads.clean_hits(raw).where("session_key is not null").groupBy("campaign", "session_key")
        .agg(F.min("hit_date"), F.max("hit_date"), F.count_distinct("hit_id"))
    )
    assert_same_rows(rows_of_spark(loads.read_session_state(spark, f"{scratch}/a")), rows_of_spark(want))
    # Nothing new has arrived, so only the open day is read and written again.
    before = last_step(spark, f"{scratch}/alog")
    assert loads.arrival_days(raw, dt.date.fromisoformat(before)) == loads.arrival_days(raw)[-1:]
    loads.merge_session_state(spark, raw, f"{scratch}/a", f"{scratch}/alog")
    assert_same_rows(rows_of_spark(loads.read_session_state(spark, f"{scratch}/a")), rows_of_spark(want))


def test_snapshot_upsert_ignores_older_refreshes(spark, scratch):
    new = dt.datetime(2024, 2, 15, 6, tzinfo=UTC)
    old = dt.datetime(2024, 2, 14, 6, tzinfo=UTC)
    schema = Tables(spark, data_dir("sf0.001")).snapshot.schema
    newer = spark.createDataFrame([snap("A", target=5.0, refreshed=new), snap("A", target=5.0, refreshed=new)], schema)
    older = spark.createDataFrame([snap("A", target=9.0, refreshed=old), snap("B", refreshed=old)], schema)
    loads.upsert_snapshot(spark, None, newer, f"{scratch}/v1")
    loads.upsert_snapshot(spark, f"{scratch}/v1", older, f"{scratch}/v2")
    got = sorted((r.campaign, r.delivery_target) for r in spark.read.parquet(f"{scratch}/v2").collect())
    assert got == [("A", 5.0), ("B", 10.0)]


def test_snapshot_upsert_keeps_forecasts_of_earlier_runs(spark, scratch):
    schema = Tables(spark, data_dir("sf0.001")).snapshot.schema
    first, second = (dt.datetime(2024, 2, d, 6, tzinfo=UTC) for d in (14, 15))
    runs = {"a": [snap("A", refreshed=first), snap("B", refreshed=first)], "b": [snap("A", target=5.0, refreshed=second)]}
    for name, rows in runs.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/monitor_output.parquet")
    for name, want in (("a", [("A", 10.0), ("B", 10.0)]), ("b", [("A", 5.0), ("B", 10.0)]), ("a", [("A", 5.0), ("B", 10.0)])):
        got = jobs.snapshot_upsert(spark, f"{scratch}/{name}", out=f"{scratch}/table")
        assert sorted((r.campaign, r.delivery_target) for r in got.collect()) == want


def test_snapshot_load_fails_without_campaign(spark, scratch):
    schema = Tables(spark, data_dir("sf0.001")).snapshot.schema
    bad = spark.createDataFrame([snap(None)], schema)
    with pytest.raises(loads.SnapshotInvalid):
        loads.load_snapshot(bad, f"{scratch}/snapshot")


def test_report_run_replaces_its_own_stamp_only(spark, scratch):
    root = data_dir("odd")
    t = Tables(spark, root)
    report = PacingReport(t, dt.date(2024, 2, 15), materialize=True)
    paths = jobs.write_report(report, scratch, "20240215_060000")
    jobs.write_report(report, scratch, "20240101_000000")
    again = jobs.write_report(PacingReport(t, dt.date(2024, 2, 15), materialize=True), scratch, "20240215_060000")
    assert paths == again
    for name, path in paths.items():
        written = spark.read.parquet(path)
        assert written.count() == report.outputs()[name].count(), name
    assert spark.read.parquet(f"{scratch}/20240101_000000/quick_guide").count() > 0
