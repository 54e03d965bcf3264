"""Typed reads of the input tables.

Every input is a Parquet dataset named ``<table>.parquet`` under one root
folder. A read compares the stored schema with the declared one and fails
loudly on a difference, so a changed upstream table stops the job instead of
silently producing NULL columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from pacewise.operators.joins import measure_tables, within_bounds

_S, _D, _L, _B, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_FORECAST = (
    ("campaign", _S), ("monitor_name", _S), ("stream_name", _S),
    ("rate_classification", _S), ("delivery_target", _D),
    ("delivered_engagements", _L), ("projected_engagements", _D),
    ("projected_over_under_budget", _D), ("datediffs", _S),
    ("condition_category", _S), ("total_engagements", _D),
    ("avg_target_per_month", _D), ("notes", _S), ("subscription_program", _S),
    ("stream_level_projection", _B), ("rate_level_projection", _B),
    ("refreshed_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    # One recorded campaign event; replays repeat the whole row.
    "campaign_hits": _schema(
        ("hit_id", _L), ("group_name", _S), ("portal_session_key", _S),
        ("datekey", _S), ("hit_ts", _TS), ("loaded_at", _TS),
    ),
    # Forecast snapshot: campaign x monitor x stream or rate level.
    "monitor_output": _schema(*_FORECAST),
    # The forecast snapshots that past report runs read.
    "monitor_history": _schema(("run_at", _TS), *_FORECAST),
    "campaign_labels": _schema(("group_name", _S), ("label_category", _S), ("label_name", _S)),
    "custom_targets": _schema(("campaign", _S), ("custom_target", _D), ("set_at", _TS)),
    "category_presets": _schema(("preset", _S), ("category", _S)),
    "excluded_campaigns": _schema(("campaign", _S), ("reason", _S), ("excluded_at", _TS)),
    "maxed_out_campaigns": _schema(("campaign", _S), ("listed_at", _TS)),
    "analyst_notes": _schema(("campaign", _S), ("analyst_note", _S), ("noted_at", _TS)),
    "geo_lists": _schema(
        ("list_id", _L), ("campaign", _S), ("raw_list", _S), ("created_at", _TS)
    ),
    "campaign_markets": _schema(("campaign", _S), ("market", _S)),
    # Hours worked per market and day; a day without a row has none.
    "business_calendar": _schema(("market", _S), ("day", T.DateType()), ("business_hours", _D)),
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(actual: T.StructType, expected: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless names and types match in order."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected columns {want}, found {got}")


def table_path(root: str, name: str) -> str:
    """Location of one input table under the root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


# A root of this form stands for the named tables of a database in the session's catalogue.
CATALOG = "catalog:"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table and check it against its declared schema; a missing optional table is empty.

    ``root`` is a folder, or ``catalog:<database>`` for tables read by name.
    """
    try:
        if root.startswith(CATALOG):
            df = spark.table(f"{root.removeprefix(CATALOG)}.{name}")
        else:
            df = spark.read.parquet(table_path(root, name))
    except AnalysisException as e:
        if name in OPTIONAL and e.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            return spark.createDataFrame([], SCHEMAS[name])
        raise
    check_schema(df.schema, SCHEMAS[name], name)
    return df


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of the files that land for it.

    The source watches ``<name>.parquet``, a file or a folder of part files, and
    files or folders that land beside it as ``<name>-*.parquet`` (for example
    ``campaign_hits-20240215T0600.parquet``). Each new file is read once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


# Tables that analysts keep; a deployment without one of them has no such settings.
OPTIONAL = (
    "custom_targets", "category_presets", "excluded_campaigns", "maxed_out_campaigns", "analyst_notes",
    "campaign_markets", "business_calendar",
)

# Tables small enough, as a rule, to broadcast after a size check.
SMALL_CANDIDATES = (
    "monitor_output", "campaign_labels", "custom_targets", "category_presets",
    "excluded_campaigns", "maxed_out_campaigns", "analyst_notes",
)


# Attribute of ``Tables`` that reads each candidate.
_ATTRS = {
    "monitor_output": "snapshot", "campaign_labels": "labels", "custom_targets": "custom_targets",
    "category_presets": "presets", "excluded_campaigns": "excluded", "maxed_out_campaigns": "maxed_out",
    "analyst_notes": "notes",
}


class Tables:
    """The input tables of one root folder, each read and checked on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._small: dict[str, bool] | None = None

    def small(self, name: str) -> bool:
        """Is the table within the broadcast bounds?

        The first question measures, in one job, the table asked about and
        every other candidate already read; answers are kept for the run.
        """
        if self._small is None:
            self._small = {}
        if name not in SMALL_CANDIDATES:
            return False
        if name not in self._small:
            attrs = {n: a for n, a in _ATTRS.items() if n not in self._small}
            batch = [n for n, a in attrs.items() if n == name or a in self.__dict__]
            sizes = measure_tables({n: self._read_cached(n) for n in batch})
            self._small.update({n: within_bounds(*sizes[n]) for n in batch})
        return self._small[name]

    def _read_cached(self, name: str) -> DataFrame:
        return getattr(self, _ATTRS[name])

    def read(self, *names: str) -> None:
        """Read (and check) the named tables now, so a later size check covers them in one job."""
        for name in names:
            self._read_cached(name)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def hits(self) -> DataFrame:
        return self._read("campaign_hits")

    @cached_property
    def snapshot(self) -> DataFrame:
        return self._read("monitor_output")

    @cached_property
    def labels(self) -> DataFrame:
        return self._read("campaign_labels")

    @cached_property
    def custom_targets(self) -> DataFrame:
        return self._read("custom_targets")

    @cached_property
    def presets(self) -> DataFrame:
        return self._read("category_presets")

    @cached_property
    def excluded(self) -> DataFrame:
        return self._read("excluded_campaigns")

    @cached_property
    def maxed_out(self) -> DataFrame:
        return self._read("maxed_out_campaigns")

    @cached_property
    def notes(self) -> DataFrame:
        return self._read("analyst_notes")

    @cached_property
    def geo_lists(self) -> DataFrame:
        return self._read("geo_lists")

    @cached_property
    def history(self) -> DataFrame:
        return self._read("monitor_history")

    @cached_property
    def markets(self) -> DataFrame:
        return self._read("campaign_markets")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read("business_calendar")
