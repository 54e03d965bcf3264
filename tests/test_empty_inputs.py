"""Every job runs over empty input tables and returns an empty result (the report run: zero counts)."""

from __future__ import annotations

from pacewise.__main__ import available_jobs
from tests.tables import write_tables


def test_every_job_handles_empty_tables(spark, scratch):
    root = write_tables(spark, scratch)
    for name, job in sorted(available_jobs().items()):
        rows = job(spark, root).collect()
        if name == "campaign_report_run":
            assert sorted(r.output for r in rows) == ["campaign_totals", "projection_10h", "projection_7d", "quick_guide"]
            assert all(r.row_count == 0 for r in rows)
        elif name == "publish_input_tables":
            assert len(rows) == 8 and all(r.row_count == 0 for r in rows)
        else:
            assert rows == [], name
