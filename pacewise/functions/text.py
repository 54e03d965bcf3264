"""Text helpers and campaign flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tab, no-break space, em space, ...).
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"

# Campaigns whose name contains this text are survey controls.
CONTROL_MARKER = "Survey Control"

# Flag texts that mean "this is a subscription program", after trimming and lower-casing.
TRUE_FLAGS = ("true", "1")


def ustrip(s: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def is_control(campaign: Column, marker: str = CONTROL_MARKER) -> Column:
    """The campaign is a survey control: its name contains the marker, case-sensitively."""
    return F.coalesce(campaign.contains(marker), F.lit(False))


def parse_flag(raw: Column) -> Column:
    """Lenient boolean from flag text: 'true' or '1' in any case and padding; else false."""
    return F.coalesce(F.lower(ustrip(raw)).isin(*TRUE_FLAGS), F.lit(False))


def subscription_flag(campaign: Column, program: Column) -> Column:
    """Subscription flag of a forecast row; controls are never subscriptions."""
    return F.when(is_control(campaign), F.lit(False)).otherwise(parse_flag(program))


def name_key(s: Column) -> Column:
    """Join key that forgives case and surrounding white space."""
    return F.lower(ustrip(s))
