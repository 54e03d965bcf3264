"""Secrets in texts: known forms by pattern, unknown ones by how random their characters follow each other.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Other secrets have no fixed form, but look random: two
Markov models of neighbouring characters, one learned from secrets and one from
ordinary words and identifiers, tell which of the two a string rather is. It is
reported if the log-likelihood ratio outweighs how much rarer secrets are.

Only built-in column expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 12
# These take whole runs, so asking for the least length at once finds what filtering all runs by it would.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"
# What the models judge, and the shortest words that they learn from.
CANDIDATE, WORD = r"[A-Za-z0-9+/_=-]{16,}", r"[A-Za-z0-9+/_=-]{4,}"
# The characters of candidates lie between these two.
FIRST, LAST = ord("+"), ord("z")
WIDTH = LAST - FIRST + 1
# The odds against a candidate being a secret before its characters are looked at.
PRIOR_ODDS = 10_000


def _spans(text: Column, pattern: str, kind: str, group: int = 0, shortest: int = 0) -> Column:
    """The matches of ``pattern`` whose ``group`` has at least ``shortest`` characters, as ``(start, kind, stop, text)``.

    Positions count characters. They add up from the lengths of the matches and
    of the pieces between them, so the text is read a fixed number of times.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), found.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")
    )
    none = F.array().cast("array<struct<start:int,kind:int,stop:int,text:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        stop = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"), piece["value"].alias("text"))
        kept = F.when(F.length(piece["value"]) >= shortest, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(stop.alias("at"), kept.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) == 0, none).otherwise(F.aggregate(between, start, step, lambda state: state["spans"]))


def known_secrets(text: Column) -> Column:
    """Spans of the three known forms."""
    return F.concat(_spans(text, ASSIGNED, ASSIGN, 2, SHORTEST_VALUE), _spans(text, ACCESS_KEY, ACCESS), _spans(text, HEX_STRING, HEX))


def labelled_strings(docs: DataFrame, max_docs: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(secret boolean, string)`` to learn from: the distinct known secrets and other words of about ``max_docs`` documents.

    Documents are chosen by a hash of their id.
    """
    share = min(1.0, max_docs / max(1, docs.count()))
    place = F.xxhash64(id_col).cast("double") / float(1 << 64) + 0.5
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull() & (place <= share)).select(F.col(text_col).alias("text"))
    secrets = texts.select(F.explode(known_secrets(F.col("text"))).alias("span")).select(F.lit(True).alias("secret"), F.col("span.text").alias("string"))
    rest = F.col("text")
    for pattern in (ASSIGNED, ACCESS_KEY, HEX_STRING):
        rest = F.regexp_replace(rest, pattern, " ")
    words = texts.select(F.lit(False).alias("secret"), F.explode(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0))).alias("string"))
    return secrets.union(words).distinct()


def _codes(string: Column) -> Column:
    """A number from 0 for each character that the models know."""
    return F.filter(F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST), lambda c: c.between(0, WIDTH - 1))


def fit(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of one character after another, secret against ordinary, from ``(secret, string)``.

    Each model starts from even chances, so without samples nothing is told apart.
    """
    codes = samples.select("secret", _codes(F.col("string")).alias("codes")).where(F.size("codes") > 1)
    n = F.size("codes") - 1
    pairs = codes.select("secret", F.explode(F.arrays_zip(F.slice("codes", 1, n).alias("a"), F.slice("codes", 2, n).alias("b"))).alias("pair"))
    # At most two counts for each pair of characters.
    counts = {(r.secret, r.a, r.b): r["count"] for r in pairs.groupBy("secret", "pair.a", "pair.b").count().collect()}
    totals: dict[tuple[bool, int], int] = {}
    for (secret, a, _), count in counts.items():
        totals[secret, a] = totals.get((secret, a), 0) + count
    chance = lambda secret, a, b: (counts.get((secret, a, b), 0) + 1) / (totals.get((secret, a), 0) + WIDTH)
    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(WIDTH) for b in range(WIDTH)]


def randomness(string: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a whole string: above zero it is rather a secret than a word."""
    ratios = F.split(F.lit(",".join(map(repr, model))), ",").cast("array<double>")

    def step(state: Column, code: Column) -> Column:
        ratio = F.when(state["last"] >= 0, F.get(ratios, state["last"] * WIDTH + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + ratio).alias("sum"))

    return F.aggregate(_codes(string), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), step, lambda state: state["sum"])


def find_secrets(docs: DataFrame, model: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans array<struct<kind, start, stop>>)`` of every row, by start and then in the order of ``KINDS``.

    Positions count characters, ``stop`` excluded. Spans of the kind ``random``
    may lie over those of a known form. Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    unusual = F.filter(_spans(text, CANDIDATE, RANDOM), lambda s: randomness(s["text"], model) > math.log(PRIOR_ODDS))
    names = F.array(*map(F.lit, KINDS))
    found = docs.select(F.col(id_col).alias("id"), F.sort_array(F.concat(known_secrets(text), unusual)).alias("found"))
    spans = F.transform("found", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    return found.select(F.col("id").alias(id_col), spans.alias("spans"))
