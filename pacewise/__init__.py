"""Campaign pacing on Spark.

From a hit log, a snapshot of delivery forecasts and a few configuration
tables, pacewise counts distinct sessions per campaign, measures each
campaign against its contract and monthly target, reads the current audience
throttle out of the trigger text, proposes a new one and writes the results
as report tables. It also validates ZIP and state lists in bulk and renders
them as targeting expressions.

Layers:

* ``pacewise.functions``: column expressions (rounding, date keys, flags,
  threshold extraction, pacing rules, geo tokens).
* ``pacewise.operators``: DataFrame-to-DataFrame steps.
* ``pacewise.sources``: typed reads of the input tables and idempotent writers.
* ``pacewise.plans``: the report, the batch loads and the ``(spark, root)`` jobs.
* ``pacewise.streaming``: Structured Streaming ingest and live counts.
"""

__version__ = "0.1.0"
