"""Past and nightly runs: each run as it stood then, restarts, and what came of throttle changes and forecasts."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from pacewise.functions.thresholds import threshold_columns, with_threshold
from pacewise.operators.audience import audience_overlap
from pacewise.plans import history, jobs, loads
from pacewise.sources.tables import OPTIONAL, SCHEMAS, Tables, table_path
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir
from tests.tables import hit, snap, write_tables

UTC = dt.timezone.utc
ARRIVAL = {"campaign_hits": "loaded_at", "custom_targets": "set_at", "excluded_campaigns": "excluded_at", "maxed_out_campaigns": "listed_at", "analyst_notes": "noted_at"}


def run(month, day):
    return dt.datetime(2024, month, day, 6, tzinfo=UTC)


def as_it_stood(spark, root, at, folder):
    """A folder of input tables as the run at ``at`` found them."""
    t = Tables(spark, root)
    t.history.where(F.col("run_at") == F.lit(at)).drop("run_at").write.parquet(table_path(folder, "monitor_output"))
    for name, time in ARRIVAL.items():
        t._read(name).where(F.col(time) <= F.lit(at)).write.parquet(table_path(folder, name))
    t.labels.write.parquet(table_path(folder, "campaign_labels"))
    return folder


@pytest.mark.parametrize("folder,at", [("sf0.01", run(1, 4)), ("sf0.01", run(2, 1)), ("odd", run(2, 12))])
def test_past_runs_equal_reports_made_then(spark, scratch, folder, at):
    root, day = data_dir(folder), at.date()
    then = as_it_stood(spark, root, at, f"{scratch}/then")
    reports = history.PastReports(Tables(spark, root), [run(1, 8), at] if at > run(1, 8) else [at, run(1, 8)])
    mine = lambda df: rows_of_spark(df.where(F.col("run_at") == F.lit(at)).drop("run_at"))
    assert_same_rows(mine(reports.quick_guide), rows_of_spark(jobs.quick_guide(spark, then, as_of=day)))
    assert_same_rows(mine(reports.totals), rows_of_spark(jobs.campaign_totals(spark, then, as_of=day)))
    want = jobs._report(spark, then, day).proposals_10h.select("campaign", "threshold", "threshold_kind", "projected_pct", "mtd_pct", "final_proposal").distinct()
    assert_same_rows(mine(reports.pacing()), rows_of_spark(want))


def test_a_rerun_replaces_its_own_run_only(spark, scratch):
    root = data_dir("odd")
    whole = rows_of_spark(jobs.pacing_history(spark, root, out=f"{scratch}/all"))
    for at in (run(1, 4), run(2, 12), run(1, 4)):
        some = jobs.pacing_history(spark, root, out=f"{scratch}/some", runs=[at])
    want = [r for r in whole if r[0] in (run(1, 4).replace(tzinfo=None), run(2, 12).replace(tzinfo=None))]
    assert want
    assert_same_rows(rows_of_spark(some), want)
    # The forecasts of a run are withdrawn: its rows go, those of others stay.
    empty = write_tables(spark, f"{scratch}/tables")
    left = jobs.pacing_history(spark, empty, out=f"{scratch}/some", runs=[run(2, 12)])
    assert {r[0] for r in rows_of_spark(left)} == {run(1, 4).replace(tzinfo=None)}


def test_nights_at_once_one_by_one_and_with_stops_are_the_same(spark, scratch, monkeypatch):
    root = data_dir("odd")
    whole = rows_of_spark(jobs.nightly_cycle(spark, root, out=f"{scratch}/all"))
    nights = history.past_runs(Tables(spark, root).history)
    assert len(whole) == len(nights)
    out, real = f"{scratch}/steps", history.write_runs

    def stop_at(step):
        calls = itertools.count()

        def write(*args):
            if next(calls) == step:
                raise RuntimeError("stopped")
            real(*args)

        return write

    for step in range(3):
        monkeypatch.setattr(history, "write_runs", stop_at(step))
        with pytest.raises(RuntimeError):
            jobs.nightly_cycle(spark, root, out=out, nights=step + 1)
    monkeypatch.setattr(history, "write_runs", real)
    for _ in range(2):
        jobs.nightly_cycle(spark, root, out=out, nights=1)
    jobs.nightly_cycle(spark, root, out=out)
    assert_same_rows(rows_of_spark(jobs.nightly_cycle(spark, root, out=out)), whole)
    arrived = Tables(spark, root).hits.where(F.col("loaded_at") <= F.lit(nights[-1]))
    for folder in ("all", "steps"):
        assert_same_rows(rows_of_spark(history.read_night_hits(spark, f"{scratch}/{folder}")), rows_of_spark(loads.clean_hits(arrived)))


CLAUSE = 'DateDiffDays(PatientAnswer("Required.DateOfBirth"), GetDate())%100'


@pytest.mark.parametrize(
    "text,want",
    [
        (f"{CLAUSE} < 07", f"{CLAUSE} < 33"),
        (f'({CLAUSE}>=5 OR {CLAUSE} <=\t12abc) AND ContainsAny(x, "{"|".join(map(str, range(10000, 13000)))}", "|")',
         f'({CLAUSE}>=33 OR {CLAUSE} <=\t33abc) AND ContainsAny(x, "{"|".join(map(str, range(10000, 13000)))}", "|")'),
        (f"{CLAUSE} = 5", None),
        (f"{CLAUSE.replace('100', '')} < 5 $1 \\", None),
        (f"$1 \\ {CLAUSE}<5 é", f"$1 \\ {CLAUSE}<33 é"),
        ("", None),
        (None, None),
    ],
)
def test_a_new_throttle_changes_only_the_captured_digits(spark, text, want):
    df = spark.createDataFrame([(text, 33)], "text string, threshold bigint").withColumn("new", with_threshold(F.col("text"), F.col("threshold")))
    row = df.select("new", threshold_columns(F.col("new"))["threshold"].alias("read")).first()
    assert row.new == want and (want is None or row.read == 33)


def test_sessions_around_throttle_changes(spark, scratch):
    text = lambda n: f"{CLAUSE} < {n}"
    rows = [
        (run(1, 4), *snap("A", trigger=text(5))),
        # Two throttles at once: the run is skipped.
        (run(1, 8), *snap("A", trigger=text(7))), (run(1, 8), *snap("A", monitor="7d, 5w avg", trigger=text(8))),
        (run(1, 11), *snap("A", trigger=text(5))),
        (run(1, 15), *snap("A", trigger=text(9))), (run(1, 15), *snap("A", trigger=text(9))),
        (run(2, 12), *snap("A", trigger=None)), (run(1, 15), *snap("B", trigger=text(1))), (run(2, 12), *snap("B", trigger=text(2))),
    ]
    day = lambda d: dt.date(2024, 1, d)
    hits = [hit(1, "A", "s", day(7)), hit(2, "A", "s", day(8)), hit(3, "A", "s", day(14)), hit(4, "A", "t", day(15)), hit(5, "A", "s", day(21)), hit(6, "A", "u", day(22)), hit(7, "A", None, day(16)), hit(7, "A", None, day(16))]
    root = write_tables(spark, scratch, monitor_history=rows, campaign_hits=hits)
    got = sorted(tuple(r)[:1] + (r.run_at.astimezone(UTC),) + tuple(r)[2:] for r in jobs.throttle_effect(spark, root, as_of=dt.date(2024, 2, 17)).collect())
    assert got == [("A", run(1, 15), 5, 9, 1, 2), ("A", run(2, 12), 9, 0, 0, None), ("B", run(2, 12), 1, 2, 0, None)]
    assert [r.sessions_after for r in jobs.throttle_effect(spark, root, as_of=dt.date(2024, 2, 18)).collect()].count(0) == 2


def test_forecasts_are_compared_with_ended_months(spark, scratch):
    forecast = lambda at, campaign, n, **kw: (at, *snap(campaign, projection=n, **kw))
    rows = [forecast(run(1, 4), "A", 4.0), forecast(run(1, 4), "A", 4.0), forecast(run(1, 4), "B", 1.0), forecast(run(1, 4), "C", 9.0), forecast(run(1, 4), "A", float("nan")), forecast(run(1, 4), "A", 8.0, stream_name="x"), forecast(run(2, 1), "A", 5.0)]
    late = dt.datetime(2024, 2, 14, tzinfo=UTC)
    hits = [hit(1, "A", "s", dt.date(2024, 1, 5)), hit(2, "A", "t", dt.date(2024, 1, 31), loaded=late), hit(3, "B", "s", dt.date(2024, 1, 31)), hit(4, "B", "t", dt.date(2024, 1, 1)), hit(5, "C", None, dt.date(2024, 1, 1))]
    root = write_tables(spark, scratch, monitor_history=rows, campaign_hits=hits)
    got = [tuple(r)[1:] for r in jobs.forecast_accuracy(spark, root, as_of=dt.date(2024, 2, 15)).collect()]
    assert got == [("10 bizhr, 5w avg", 2, 25.0, 75.0)]
    assert jobs.forecast_accuracy(spark, root, as_of=dt.date(2024, 1, 31)).collect() == []


@pytest.mark.parametrize("slice_size", [3, 1000])
def test_audiences_with_a_session_that_every_campaign_reached(spark, slice_size):
    reach = {f"C{i:02}": {"everywhere", f"s{i % 4}", f"t{i % 7}"} for i in range(20)}
    rows = [(c, s) for c, sessions in reach.items() for s in sessions] * 2 + [("C00", ""), ("C01", ""), ("C00", None), ("other", "s1")]
    hits = spark.createDataFrame(rows, "campaign string, session_key string")
    got = {(r.campaign_a, r.campaign_b): (r.shared_sessions, round(r.overlap_pct, 6)) for r in audience_overlap(hits, spark.createDataFrame([(c,) for c in reach], "campaign string"), slice_size).collect()}
    want = {(a, b): (len(reach[a] & reach[b]), round(len(reach[a] & reach[b]) / 3 * 100, 6)) for a, b in itertools.combinations(sorted(reach), 2)}
    assert got == want


def test_a_report_reads_published_tables_by_name(spark, scratch):
    root = data_dir("odd")
    for _ in range(2):
        published = {r.table_name: r.row_count for r in jobs.publish_input_tables(spark, root, out=f"{scratch}/named").collect()}
    assert published == {n: Tables(spark, root)._read(n).count() for n in jobs.PUBLISHED}
    assert_same_rows(rows_of_spark(jobs.quick_guide(spark, "catalog:default")), rows_of_spark(jobs.quick_guide(spark, root)))


def test_a_missing_label_table_fails_and_missing_settings_are_empty(spark, scratch):
    for name in ("campaign_hits", "monitor_output", "campaign_labels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(f"{scratch}/a", name))
        if name != "campaign_labels":
            spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(f"{scratch}/b", name))
    counts = {r.table_name: r.row_count for r in jobs.publish_input_tables(spark, f"{scratch}/a", out=f"{scratch}/named").collect()}
    assert set(OPTIONAL) & set(jobs.PUBLISHED) < set(counts) and set(counts.values()) == {0}
    with pytest.raises(Exception, match="campaign_labels"):
        jobs.publish_input_tables(spark, f"{scratch}/b", out=f"{scratch}/named")
