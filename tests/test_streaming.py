"""Streams over hits landing in several files, with stops and restarts between them.

Final tables must equal the batch results, and a restart must neither lose
nor double count anything.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pacewise.operators import hits as hit_ops
from pacewise.operators import config, snapshot as snap_ops, totals as tot
from pacewise.plans import jobs, loads
from pacewise.sources.tables import Tables, stream_table
from pacewise.streaming import ingest, live
from pacewise.streaming.tables import read_current, upsert_batch
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

AS_OF = dt.date(2024, 2, 15)


def _parts(parts: int = 3):
    """The odd hit table split by arrival time into consecutive pieces."""
    table = pq.read_table(os.path.join(data_dir("odd"), "campaign_hits.parquet")).sort_by("loaded_at")
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _arrive(piece, landing: str, i: int) -> None:
    pq.write_table(piece, os.path.join(landing, f"campaign_hits-{i:03d}.parquet"))


def test_ingest_and_live_counts_survive_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    pieces = _parts()
    t = Tables(spark, data_dir("odd"))
    out = os.path.join(scratch, "out")

    def run_once():
        hits = stream_table(spark, landing, "campaign_hits")
        queries = ingest.start_ingest(hits, f"{out}/hits", f"{out}/rejects", f"{out}/ck_ingest")
        queries.append(
            live.run_live(live.live_lifetime_sessions(hits, t.snapshot), ["campaign"], f"{out}/life", f"{out}/ck_life")
        )
        queries.append(
            live.run_live(live.live_daily_sessions(hits), ["campaign", "hit_date"], f"{out}/daily", f"{out}/ck_daily")
        )
        counts = live.live_session_counts(hits, t.snapshot, AS_OF)
        totals = live.LiveTotals(t.snapshot, t.custom_targets, t.excluded, f"{out}/totals")
        queries.append(live.run_live(counts, ["campaign"], f"{out}/counts", f"{out}/ck_counts", after_batch=totals))
        for q in queries:
            q.awaitTermination()

    for i, piece in enumerate(pieces):
        _arrive(piece, landing, i)
        run_once()  # each run stops after the files that have landed: a stop and restart
    run_once()  # a restart with nothing new changes nothing

    prepared = hit_ops.prepare_hits(t.hits)
    assert_same_rows(rows_of_spark(ingest.read_ingested(spark, f"{out}/hits")), rows_of_spark(loads.clean_hits(t.hits)))
    assert_same_rows(
        rows_of_spark(ingest.read_quarantine(spark, f"{out}/rejects")), rows_of_spark(loads.rejected_hits(t.hits))
    )
    assert_same_rows(
        rows_of_spark(live.read_live(spark, f"{out}/life", live.LIFETIME_SCHEMA)),
        rows_of_spark(hit_ops.lifetime_sessions(prepared, t.snapshot)),
    )
    assert_same_rows(
        rows_of_spark(live.read_live(spark, f"{out}/daily", live.DAILY_SCHEMA)),
        rows_of_spark(hit_ops.daily_sessions(prepared)),
    )
    rows = snap_ops.monitoring_table(
        t.snapshot, hit_ops.active_campaigns(prepared, t.snapshot), config.custom_targets_current(t.custom_targets), t.excluded
    )
    batch_totals = tot.campaign_totals(rows, hit_ops.session_rollup(prepared, t.snapshot, AS_OF))
    assert_same_rows(
        rows_of_spark(live.read_live_totals(spark, f"{out}/counts", f"{out}/totals")), rows_of_spark(batch_totals)
    )


def test_a_redelivered_batch_is_applied_once(spark, scratch):
    schema = "campaign string, n bigint"
    first = spark.createDataFrame([("A", 1), ("B", 2)], schema)
    second = spark.createDataFrame([("A", 5)], schema)
    upsert_batch(first, 0, scratch, ["campaign"])
    upsert_batch(second, 1, scratch, ["campaign"])
    assert upsert_batch(second.withColumn("n", F.lit(7).cast("bigint")), 1, scratch, ["campaign"]) is None
    got = sorted(tuple(r) for r in read_current(spark, scratch, first.schema).collect())
    assert got == [("A", 5), ("B", 2)]


def test_stream_jobs_read_a_hit_log_of_several_files(spark, scratch):
    pieces = os.path.join(scratch, "campaign_hits.parquet")
    os.makedirs(pieces)
    for i, piece in enumerate(_parts(4)):
        pq.write_table(piece, os.path.join(pieces, f"part-{i}.parquet"))
    pq.write_table(_parts(4)[0], os.path.join(scratch, "campaign_hits_old.parquet"))
    pq.write_table(pq.read_table(os.path.join(data_dir("odd"), "monitor_output.parquet")), os.path.join(scratch, "monitor_output.parquet"))
    lasting = os.path.join(scratch, "lasting")
    for _ in range(2):
        got = rows_of_spark(jobs.streaming_lifetime_sessions(spark, scratch, out=lasting))
        assert_same_rows(got, rows_of_spark(jobs.lifetime_sessions(spark, scratch)))
    assert_same_rows(rows_of_spark(jobs.hit_stream_ingest(spark, scratch)), rows_of_spark(jobs.hit_log_load(spark, scratch)))
