"""Session counts on random small hit logs against a direct Python count.

The generated hits are made up for the test: a few campaigns (with case and
white-space variants), sessions including NULL, empty and lower-case keys,
valid, impossible and malformed day keys, and replayed rows.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pacewise.operators import hits as hit_ops
from pacewise.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 2, 15)
CAMPAIGNS = ["A", "B", "A ", "a", None]
SESSIONS = ["S1", "s1", "S2", "", None, "S3"]
KEYS = ["20240201", "20240229", "20240131", "20240301", "20240230", "2024-02-05", "", None, "20240215"]
TS = dt.datetime(2024, 2, 1, 12, tzinfo=dt.timezone.utc)

hit_rows = st.lists(
    st.tuples(st.sampled_from(CAMPAIGNS), st.sampled_from(SESSIONS), st.sampled_from(KEYS), st.booleans()),
    min_size=0,
    max_size=25,
)


def _parse(key):
    if key is None or len(key) != 8 or not key.isdigit():
        return None
    try:
        return dt.date(int(key[:4]), int(key[4:6]), int(key[6:]))
    except ValueError:
        return None


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=hit_rows)
def test_counts_match_python(spark, rows):
    raw = []
    for i, (campaign, session, key, replay) in enumerate(rows):
        raw.append((i, campaign, session, key, TS, TS))
        if replay:
            raw.append((i, campaign, session, key, TS, TS))
    hits = hit_ops.prepare_hits(spark.createDataFrame(raw, SCHEMAS["campaign_hits"]))
    snapshot = spark.createDataFrame([("A",), ("B",), ("C",)], "campaign string")

    monitored = {"A", "B", "C"}
    life, month = {}, {}
    for _, campaign, session, key, _, _ in raw:
        if campaign not in monitored:
            continue
        life.setdefault(campaign, set())
        if session is not None:
            life[campaign].add(session)
        day = _parse(key)
        if day is not None and dt.date(2024, 2, 1) <= day <= dt.date(2024, 2, 29):
            month.setdefault(campaign, set())
            if session is not None:
                month[campaign].add(session)

    got_life = {r.campaign: r.lifetime_sessions for r in hit_ops.lifetime_sessions(hits, snapshot).collect()}
    got_month = {r.campaign: r.month_sessions for r in hit_ops.month_sessions(hits, snapshot, AS_OF).collect()}
    assert got_life == {c: len(s) for c, s in life.items()}
    assert got_month == {c: len(s) for c, s in month.items()}
    rollup = {r.campaign: (r.lifetime_sessions, r.month_sessions) for r in hit_ops.session_rollup(hits, snapshot, AS_OF).collect()}
    assert rollup == {c: (len(s), len(month[c]) if c in month else None) for c, s in life.items()}
