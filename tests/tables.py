"""Build small input tables by hand and write them as a pacing input folder.

All names, keys and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pacewise.sources.tables import SCHEMAS, table_path

REFRESH = dt.datetime(2024, 2, 15, 6, 0, tzinfo=dt.timezone.utc)


def hit(hit_id, campaign, session, day, ts=None, loaded=None):
    """A hit on ``day`` (a date, or raw day-key text)."""
    key = day.strftime("%Y%m%d") if isinstance(day, dt.date) else day
    base = day if isinstance(day, dt.date) else dt.date(2024, 2, 1)
    ts = ts or dt.datetime.combine(base, dt.time(10), dt.timezone.utc)
    loaded = loaded or ts + dt.timedelta(minutes=5)
    return (hit_id, campaign, session, key, ts, loaded)


def snap(campaign, monitor="10 bizhr, 5w avg", target=10.0, contract=10.0, ratio=1.0, projection=10.0,
         trigger=None, category="Oncology", program="False", stream=False, rate=False, refreshed=REFRESH,
         stream_name=None, status="On Pace", notes=None):
    return (campaign, monitor, stream_name, status, target, 1, projection, ratio, trigger, category,
            contract, target, notes, program, stream, rate, refreshed)


def write_tables(spark, folder: str, **rows) -> str:
    """Write every input table under ``folder``; tables not given are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name)
        )
    return folder
