"""The pacing rules that turn a forecast into a proposed throttle.

Three steps, applied in order:

1. ``raw_proposal`` solves for the threshold ``P`` that would bring the month
   in at the goal: ``P = 100 - goal * (100 - d) / p`` for current threshold
   ``d`` and projected percentage ``p``.
2. ``restriction`` clamps, suppresses or stops ``P`` by an ordered rule list
   and records which rule decided.
3. ``open_override`` leaves subscription and maxed-out campaigns fully open,
   whatever the earlier rules said.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewise.functions.numeric import half_even
from pacewise.functions.thresholds import NONE, SINGLE

# Month-end delivery the proposal aims at, in percent of the monthly target.
GOAL_PCT = 103.0
# Threshold that stops a campaign; 99 and 999 both mean "already stopped".
STOP = 999.0
STOPPED = (99, 999)
# Highest threshold a proposal may set, and the fully open one.
CLAMP_HIGH = 99.0
OPEN = 0.0


def raw_proposal(threshold: Column, projected_pct: Column, goal: float = GOAL_PCT) -> Column:
    """Threshold that reaches ``goal``; rounded to 1 place, halves to even.

    NULL when the threshold is NULL or already a stop value, and when the
    projection is NULL or 0.
    """
    d = threshold.cast("double")
    p = projected_pct
    ok = d.isNotNull() & ~d.isin(*STOPPED) & p.isNotNull() & (p != 0)
    value = F.lit(100.0) - (F.lit(float(goal)) * (F.lit(100.0) - d)) / p
    return F.when(ok, half_even(value, 1))


def _rules(p: Column, d: Column, kind: Column, mtd: Column, control: Column):
    null = F.lit(None).cast("double")
    plain = kind.isin(NONE, SINGLE)
    met = mtd >= 100
    return [
        (p > 100, F.lit(CLAMP_HIGH)),
        (p < 0, F.lit(OPEN)),
        (p == 100, null),
        ((p < 1) & (d == 0), null),
        (met & ~control & plain & d.isin(*STOPPED), null),
        (met & ~control & plain, F.lit(STOP)),
        (met & control, null),
        ((d.isNull() | (d == 0)) & (p <= 1), null),
    ]


def restriction(
    proposal: Column, threshold: Column, kind: Column, mtd_pct: Column, control: Column
) -> tuple[Column, Column]:
    """``(rule, restricted_proposal)``: the first rule that holds decides.

    A comparison with NULL does not hold. Rules in order: 1 above 100 clamps
    to 99; 2 below 0 opens fully; 3 exactly 100 proposes nothing; 4 below 1
    on an open campaign proposes nothing; 5-6 a campaign at 100% of its month
    is stopped (999) unless it is a control, its threshold is conflicting or
    repeated, or it is already stopped; 7 a control at 100% proposes nothing;
    8 an open or unknown threshold with a proposal of at most 1 proposes
    nothing; 9 otherwise the proposal stands.
    """
    rules = _rules(proposal, threshold.cast("double"), kind, mtd_pct, control)
    rule_no = F.lit(len(rules) + 1)
    value = proposal
    for i, (cond, result) in reversed(list(enumerate(rules, start=1))):
        rule_no = F.when(cond, F.lit(i)).otherwise(rule_no)
        value = F.when(cond, result).otherwise(value)
    return rule_no.cast("int"), value.cast("double")


def open_override(
    restricted: Column, threshold: Column, is_subscription: Column, is_maxed_out: Column
) -> Column:
    """Subscription and maxed-out campaigns stay open: NULL if already open, else 0."""
    held_open = F.coalesce(is_subscription, F.lit(False)) | F.coalesce(is_maxed_out, F.lit(False))
    return (
        F.when(held_open & (threshold == 0), F.lit(None).cast("double"))
        .when(held_open, F.lit(OPEN))
        .otherwise(restricted)
    )
