"""plantcast: daily OEE, features, forecasts and publishing for machine-tool telemetry on Spark.

The package turns raw machine-state telemetry into daily overall equipment effectiveness
(OEE), builds time-series features, fits boosted trees with MLlib, forecasts recursively
and publishes versioned forecasts. Every operator takes and returns DataFrames; a ``keys``
list selects the series (``[]`` for the whole plant, ``["machine_id"]`` for the fleet).

Sub-packages:

- ``sources``: table readers with explicit schemas, the vendor fetch, and the stores
  (signal history, forecast runs/history/current table, exports).
- ``functions``: column expressions (markup items, times, calendar, JSON).
- ``operators``: DataFrame-to-DataFrame steps (cleaning, OEE, windows, selection,
  transforms, metrics, forecast reads, the model and its recursion).
- ``plans``: the end-to-end jobs and the named report queries over a table folder.
- ``streaming``: incremental refresh of the readings and daily tables from landing batches.
"""

__version__ = "0.1.0"
