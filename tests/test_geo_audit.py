"""Live triggers against the campaigns' newest geo lists. Names and lists are made up."""

from __future__ import annotations

import datetime as dt

from pacewise.functions.geo import EXPRESSION_TEMPLATE, TOKEN_SEPARATOR
from pacewise.plans import jobs
from tests.tables import snap, write_tables


def test_triggers_are_compared_with_the_newest_valid_list(spark, scratch):
    day = lambda d: dt.datetime(2024, 2, d, tzinfo=dt.timezone.utc)
    lists = [
        (1, "A", "10001, ny", day(1)), (2, "A", "10002,ca ,10002", day(2)), (3, "A", "10002, ca", day(2)), (4, "A", "bad token", day(3)),
        (5, "B", "tx", day(1)), (6, None, "tx", day(1)), (7, "C", "", day(1)),
    ]
    own = EXPRESSION_TEMPLATE.replace("{tokens}", TOKEN_SEPARATOR.join(["10002", "ca"]))
    clause = 'ContainsAny ( PatientAnswer("Contact.CityStateZip" ) ,"%s", "|")'
    texts = {own: ("current", 0, 0), f"x AND {clause % '10002|CA'}": ("outdated", 1, 1), f"{clause % '10002'} OR {clause % ',ca,|'}": ("current", 0, 0), "ContainsAny(Contact)": ("absent", 2, 0), None: ("absent", 2, 0)}
    rows = [snap("A", trigger=t) for t in texts] * 2 + [snap("B", trigger=clause % "tx"), snap("C"), snap("D", trigger=own)]
    root = write_tables(spark, scratch, geo_lists=lists, monitor_output=rows)
    got = {(r.campaign, r.trigger_text): (r.list_id, r.status, r.missing_tokens, r.extra_tokens) for r in jobs.geo_trigger_audit(spark, root).collect()}
    assert got == {**{("A", t): (3, *w) for t, w in texts.items()}, ("B", clause % "tx"): (5, "current", 0, 0)}
