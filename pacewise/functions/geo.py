"""ZIP and state lists as column expressions.

A list is comma-separated text. Each piece, stripped of surrounding Unicode
white space, is a token; order, repeats, case and empty pieces are kept. A
token is a ZIP when it is exactly five ASCII digits and a state when it is
exactly two ASCII letters; anything else makes the whole list invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewise.functions.text import ustrip

ZIP, STATE, INVALID = "zip", "state", "invalid"
ZIP_PATTERN = r"\A[0-9]{5}\z"
STATE_PATTERN = r"\A[A-Za-z]{2}\z"

# The targeting expression for a valid list. {tokens} is the tokens joined by
# TOKEN_SEPARATOR; there is no final newline.
EXPRESSION_TEMPLATE = """(
        (
               ContainsAny(
                       PatientAnswer("Contact.CityStateZip"),
                               ", {tokens}",
                       "|"
               )
        )
)"""
TOKEN_SEPARATOR = "|\n                               , "


def geo_tokens(raw_list: Column) -> Column:
    """Stripped tokens; a NULL list counts as empty text and gives one empty token."""
    pieces = F.split(F.coalesce(raw_list, F.lit("")), ",", -1)
    return F.transform(pieces, ustrip)


def token_kind(token: Column) -> Column:
    """``zip``, ``state`` or ``invalid``, by the shape of the token."""
    return (
        F.when(token.rlike(ZIP_PATTERN), F.lit(ZIP))
        .when(token.rlike(STATE_PATTERN), F.lit(STATE))
        .otherwise(F.lit(INVALID))
    )


def count_kind(tokens: Column, kind: str) -> Column:
    """Number of tokens of one kind in the list."""
    return F.size(F.filter(tokens, lambda t: token_kind(t) == kind))


def first_invalid_token(tokens: Column) -> Column:
    """The first token that is neither a ZIP nor a state, else NULL."""
    return F.get(F.filter(tokens, lambda t: token_kind(t) == INVALID), 0)


def render_expression(tokens: Column) -> Column:
    """The ContainsAny expression for the tokens, NULL if any token is invalid."""
    head, tail = EXPRESSION_TEMPLATE.split("{tokens}")
    body = F.concat(F.lit(head), F.array_join(tokens, TOKEN_SEPARATOR), F.lit(tail))
    return F.when(first_invalid_token(tokens).isNull(), body)
