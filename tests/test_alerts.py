"""Target alerts: hits in any pieces and order, with restarts, give the same times."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pacewise.plans import jobs
from pacewise.sources.tables import Tables, stream_table
from pacewise.streaming.alerts import first_arrival_changes, month_arrivals, sessions_needed
from tests.tables import hit, snap, write_tables


def test_sessions_needed_round_as_the_report_does(spark):
    targets = [0.2, 0.5, 1.0, 3.0, 7.5, 19_999.0, 20_000.0, 20_001.0, 123_456.0, 0.0, -5.0, None, float("nan")]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in targets], "t double").select(sessions_needed(F.col("t"))).collect()]

    def plain(t):
        if not t or t < 0 or math.isnan(t):
            return None
        return next(k for k in range(max(1, int(t * 0.99)), int(t) + 3) if round(k / t * 100 * 100) / 100 >= 100)

    assert got == [plain(t) for t in targets]


@pytest.mark.parametrize("pieces,shuffled", [(1, False), (4, False), (4, True)])
def test_alert_times_do_not_depend_on_the_pieces(spark, scratch, pieces, shuffled):
    rng = random.Random(1)
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        arrived = start + dt.timedelta(seconds=rng.choice([rng.randint(0, 100), rng.randint(0, 900_000)]))
        day = rng.choice([dt.date(2024, 2, 3), dt.date(2024, 2, 29), dt.date(2024, 1, 31), "20240230"])
        rows.append(hit(i, rng.choice(["A", "B", "Survey Control"]), rng.choice([None, "", *map(str, range(60))]), day, loaded=arrived))
    rows.sort(key=lambda r: r[5])
    snapshot = [snap("A", target=20.0), snap("A", target=35.0), snap("A", target=500.0), snap("B", target=3.0), snap("Survey Control", target=3.0)]
    root = write_tables(spark, f"{scratch}/in", monitor_output=snapshot)
    if shuffled:
        rng.shuffle(rows)
    schema = pa.schema([("hit_id", pa.int64()), ("group_name", pa.string()), ("portal_session_key", pa.string()), ("datekey", pa.string()), ("hit_ts", pa.timestamp("us", "UTC")), ("loaded_at", pa.timestamp("us", "UTC"))])
    for i in range(pieces):
        part = rows[i * len(rows) // pieces : (i + 1) * len(rows) // pieces]
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in part], schema=schema), os.path.join(root, f"campaign_hits-{i}.parquet"))
        got = jobs.target_reached_alerts(spark, root, out=f"{scratch}/out")
    want = []
    for campaign, target in (("A", 20), ("A", 35), ("B", 3)):
        first: dict[str, dt.datetime] = {}
        for r in sorted(rows, key=lambda r: r[5]):
            if r[1] == campaign and r[2] is not None and r[3] in ("20240203", "20240229"):
                first.setdefault(r[2], r[5])
        want.append((campaign, float(target), sorted(first.values())[target - 1]))
    assert sorted((r.campaign, r.monthly_target, r.reached_at.astimezone(dt.timezone.utc)) for r in got.collect()) == want


def test_only_new_sessions_and_earlier_arrivals_are_news(spark):
    schema = "campaign string, session_key string, arrived bigint"
    known = spark.createDataFrame([("A", "later", 5), ("A", "same", 5), ("A", "moved", 9), ("A", "moved", 7), ("B", "new", 1)], schema)
    firsts = spark.createDataFrame([("A", "later", 6), ("A", "same", 5), ("A", "moved", 3), ("A", "new", 4)], schema)
    columns = ["session_key", "arrived", "replaced"]
    assert sorted(map(tuple, first_arrival_changes(firsts, known).select(columns).collect())) == [("moved", 3, 7), ("new", 4, None)]
    assert first_arrival_changes(firsts, None).where("replaced is null").count() == 4


def test_sessions_are_not_handed_to_python_one_by_one(spark, scratch, capsys):
    root = write_tables(spark, f"{scratch}/in", monitor_output=[snap("A")], campaign_hits=[hit(1, "A", "s", dt.date(2024, 2, 3))])
    month_arrivals(stream_table(spark, root, "campaign_hits"), Tables(spark, root).snapshot, dt.date(2024, 2, 15)).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Python" not in plan and "Pandas" not in plan
