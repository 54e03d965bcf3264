"""The current audience throttle, read out of trigger text.

A trigger clause compares the patient's age in days, modulo some number,
with a threshold. ``100 - threshold`` is the share of the audience still
eligible, so 0 is fully open and larger values throttle harder. The trigger
text may hold no clause, one, or several; several identical ones are a
repeat, and several different ones a conflict that blocks any proposal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The throttle clause, matched case-sensitively. The dot after "Required" is
# left unescaped, so it stands for any one character (flag d: any but newline);
# the modulus and the comparator are discarded and only the threshold digits
# are captured.
THRESHOLD_CLAUSE = (
    r"(?dU)"
    r'(?<comparison>DateDiffDays\(PatientAnswer\("Required.DateOfBirth"\), GetDate\(\)\)'
    r"%[0-9]+\s*[<>]=?\s*)(?<threshold>[0-9]+)"
)

NONE, SINGLE, REPEATED, CONFLICT = "none", "single", "repeated", "conflict"

# Label shown in place of a threshold when the clauses disagree.
CONFLICT_LABEL = "multiple datediffs"


def threshold_matches(text: Column) -> Column:
    """Every captured threshold, left to right, as text; empty for NULL text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(THRESHOLD_CLAUSE), 2)


def with_threshold(text: Column, threshold: Column) -> Column:
    """``text`` with ``threshold`` in place of every captured one, all else unchanged; NULL where there is none to replace."""
    replaced = F.regexp_replace(text, F.lit(THRESHOLD_CLAUSE), F.concat(F.lit("${comparison}"), threshold.cast("string")))
    return F.when(F.size(threshold_matches(text)) > 0, replaced)


def _no_leading_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, r"^0+(?=[0-9])", "")


def threshold_columns(text: Column) -> dict[str, Column]:
    """``threshold_kind``, ``threshold`` (BIGINT) and ``threshold_label`` of trigger text."""
    m = threshold_matches(text)
    n = F.size(m)
    first = F.get(m, 0)
    same = F.size(F.array_distinct(m)) == 1
    kind = (
        F.when(n == 0, F.lit(NONE))
        .when(n == 1, F.lit(SINGLE))
        .when(same, F.lit(REPEATED))
        .otherwise(F.lit(CONFLICT))
    )
    value = F.when(n == 0, F.lit(0).cast("bigint")).when(same, first.try_cast("bigint"))
    label = (
        F.when(n == 0, F.lit("0"))
        .when(n == 1, _no_leading_zeros(first))
        .when(same, first)
        .otherwise(F.lit(CONFLICT_LABEL))
    )
    return {"threshold_kind": kind, "threshold": value, "threshold_label": label}
