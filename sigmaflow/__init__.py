"""sigmaflow: volatility forecasting and volatility-targeted backtesting on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation keyed by ``ticker``
or ``(run_id, ticker)``, so one job handles any number of instruments and runs.

Layout:

- ``sources``: typed scans of landed bars, the run registry, stored forecasts and
  exported CSV lines; CSV sinks.
- ``functions``: column expressions shared by operators, and the NumPy GARCH
  likelihood kernel that runs inside grouped pandas UDFs.
- ``operators``: prices, returns, volatility, GARCH, sizing, backtest and registry
  operators.
- ``plans``: whole jobs (ingest, baseline, forecast, backtest) and the catalog of
  named queries that read a folder of tables.
- ``streaming``: Structured Streaming ingestion that keeps the prices table and
  its derived tables merged as download batches land.
"""

__version__ = "0.1.0"
