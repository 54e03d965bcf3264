"""Golden cases for the column expressions: thresholds, pacing rules, geo lists, rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pacewise.functions.geo import first_invalid_token, geo_tokens, render_expression
from pacewise.functions.numeric import half_even, half_up
from pacewise.functions.pacing import open_override, raw_proposal, restriction
from pacewise.functions.text import is_control, subscription_flag
from pacewise.functions.thresholds import threshold_columns

C = 'DateDiffDays(PatientAnswer("Required.DateOfBirth"), GetDate())'

THRESHOLD_CASES = [
    ("no throttle", "none", 0, "0"),
    (f"{C}%100 >= 20", "single", 20, "20"),
    (f"{C}%1000<007", "single", 7, "7"),
    (f"{C}%100 = 20", "none", 0, "0"),
    (f"{C} % 100 >= 20", "none", 0, "0"),
    (f"{C}%100 >= 20.5", "single", 20, "20"),
    (f"{C}%100 >= 20 OR {C}%100 < 20", "repeated", 20, "20"),
    (f"{C}%100 >= 20 OR {C}%100 >= 30", "conflict", None, "multiple datediffs"),
    (f"{C}%100 >= 05 OR {C}%100 >= 5", "conflict", None, "multiple datediffs"),
    (f"{C}%100 >= 05 OR {C}%100 >= 05", "repeated", 5, "05"),
    (f"{C}%100\t>=\t9", "single", 9, "9"),
    (C.replace("Required.", "RequiredX") + "%100 > 40", "single", 40, "40"),
    (C.replace("Required.", "Required\n") + "%100 > 40", "none", 0, "0"),
    (C.replace("DateDiffDays", "datediffdays") + "%100 > 40", "none", 0, "0"),
    ("", "none", 0, "0"),
    (None, "none", 0, "0"),
]


def test_threshold_extraction(spark):
    df = spark.createDataFrame([(t,) for t, *_ in THRESHOLD_CASES], "t string")
    cols = threshold_columns(F.col("t"))
    got = df.select(cols["threshold_kind"], cols["threshold"], cols["threshold_label"]).collect()
    want = [(k, v, lab) for _, k, v, lab in THRESHOLD_CASES]
    assert [tuple(r) for r in got] == want


# (kind, threshold, projected_pct, mtd_pct, control, open, raw, rule, restricted, final)
PACING_CASES = [
    ("single", 20, 120.0, 50.0, False, False, 31.3, 9, 31.3, 31.3),
    ("none", 0, 150.0, 50.0, False, False, 31.3, 9, 31.3, 31.3),
    ("single", 10, 50.0, 40.0, False, False, -85.4, 2, 0.0, 0.0),
    ("single", 150, 103.0, 50.0, False, False, 150.0, 1, 99.0, 99.0),
    ("single", 100, 120.0, 50.0, False, False, 100.0, 3, None, None),
    ("none", 0, 103.0, 50.0, False, False, 0.0, 4, None, None),
    ("none", 0, 104.0, 50.0, False, False, 1.0, 8, None, None),
    ("single", 98, 400.0, 50.0, False, False, 99.5, 9, 99.5, 99.5),
    ("single", 20, 120.0, 100.0, False, False, 31.3, 6, 999.0, 999.0),
    ("repeated", 20, 120.0, 100.0, False, False, 31.3, 9, 31.3, 31.3),
    ("single", 20, 120.0, 100.0, True, False, 31.3, 7, None, None),
    ("single", 99, 120.0, 100.0, False, False, None, 5, None, None),
    ("single", 999, 120.0, 50.0, False, False, None, 9, None, None),
    ("conflict", None, 120.0, 100.0, False, False, None, 9, None, None),
    ("none", 0, 101.0, 100.0, False, False, -2.0, 2, 0.0, 0.0),
    ("single", 20, None, 100.0, False, False, None, 6, 999.0, 999.0),
    ("single", 20, 0.0, 50.0, False, False, None, 9, None, None),
    ("single", 20, 120.0, 100.0, False, True, 31.3, 6, 999.0, 0.0),
    ("none", 0, 150.0, 50.0, False, True, 31.3, 9, 31.3, None),
    ("conflict", None, 120.0, 50.0, False, True, None, 9, None, 0.0),
    ("single", 20, 120.0, None, False, False, 31.3, 9, 31.3, 31.3),
]


def test_pacing_rules(spark):
    schema = "kind string, d bigint, p double, m double, control boolean, open boolean"
    df = spark.createDataFrame([c[:6] for c in PACING_CASES], schema)
    raw = raw_proposal(F.col("d"), F.col("p"))
    staged = df.withColumn("raw", raw)
    rule, restricted = restriction(F.col("raw"), F.col("d"), F.col("kind"), F.col("m"), F.col("control"))
    staged = staged.withColumn("rule", rule).withColumn("restricted", restricted)
    final = open_override(F.col("restricted"), F.col("d"), F.col("open"), F.lit(False))
    got = staged.select("raw", "rule", "restricted", final.alias("final")).collect()
    assert [tuple(r) for r in got] == [c[6:] for c in PACING_CASES]


def test_maxed_out_holds_open_like_subscription(spark):
    df = spark.createDataFrame([(20, 999.0), (0, 31.3), (None, None)], "d bigint, r double")
    got = df.select(open_override(F.col("r"), F.col("d"), F.lit(False), F.lit(True))).collect()
    assert [r[0] for r in got] == [0.0, None, 0.0]


EXPRESSION = """(
        (
               ContainsAny(
                       PatientAnswer("Contact.CityStateZip"),
                               ", 90210|
                               , 00501|
                               , MN|
                               , tx|
                               , 60614",
                       "|"
               )
        )
)"""

GEO_CASES = [
    ("90210,00501,MN,tx,60614", EXPRESSION, None),
    ("ny , ny,ZZ", None, None),
    ("12345,1234,XYZ", None, "1234"),
    ("12345-6789", None, "12345-6789"),
    ("A1", None, "A1"),
    ("12345,", None, ""),
    ("", None, ""),
    (None, None, ""),
    (" 12345 ,\tAB ", None, None),
    ("１２３４５", None, "１２３４５"),
]


def test_geo_lists(spark):
    df = spark.createDataFrame([(c[0],) for c in GEO_CASES], "raw string")
    t = geo_tokens(F.col("raw"))
    got = df.select(render_expression(t), first_invalid_token(t), t).collect()
    assert got[0][0] == EXPRESSION
    assert got[1][2] == ["ny", "ny", "ZZ"] and got[1][0] is not None
    assert got[8][2] == ["12345", "AB"] and got[8][0] is not None
    for (raw, _, bad), row in zip(GEO_CASES, got):
        assert row[1] == bad, raw
        if bad is not None:
            assert row[0] is None


@pytest.mark.parametrize(
    "x, up, even",
    [(0.125, 0.13, 0.12), (2.675, 2.68, 2.68), (-0.125, -0.13, -0.12), (63.33000000000001, 63.33, 63.33), (-0.0001, 0.0, 0.0)],
)
def test_rounding(spark, x, up, even):
    # Scaling comes first: 2.675 * 100 is exactly 267.5 in binary floating point.
    row = spark.createDataFrame([(x,)], "x double").select(half_up(F.col("x"), 2), half_even(F.col("x"), 2)).first()
    assert (row[0], row[1]) == (up, even)


def test_flags(spark):
    rows = [
        ("A", "True", True), ("A", " true", True), ("A", "1", True), ("A", "yes", False), ("A", "0", False),
        ("A", "", False), ("A", None, False), ("X Survey Control 1", "True", False), ("X survey control", "1", True),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "c string, p string")
    got = df.select(subscription_flag(F.col("c"), F.col("p"))).collect()
    assert [r[0] for r in got] == [r[2] for r in rows]
    assert df.select(is_control(F.col("c"))).collect()[-2][0] is True
