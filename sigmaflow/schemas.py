"""Declared schemas of the stored tables and of the CSV files exchanged with other tools."""

from pyspark.sql import types as T

# Landed daily price downloads: one ticker and one fetch time per batch.
BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

# The keyed daily prices table: one row per (ticker, date).
PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("log_return", T.DoubleType()),
])

# Stored prices keep where each row came from, so later loads merge in any order.
PRICES_WITH_PROVENANCE = T.StructType(PRICES.fields + [
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])

# The run registry: one row per experiment.
RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("window_size", T.IntegerType()),
    T.StructField("refit_every", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("target_vol", T.DoubleType()),
    T.StructField("weight_clip", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RUN_METRICS = ["sharpe_ratio", "max_drawdown", "calmar_ratio"]

# Stored walk-forward forecasts, keyed by (run_id, ticker, date).
FORECASTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("forecasted_vol", T.DoubleType()),
    T.StructField("omega", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("refit_day", T.BooleanType()),
])

# Columns that scoring a run adds to the stored tables.
ADDED_COLUMNS = {"backtest_runs": RUN_METRICS, "vol_forecasts": ["weight_raw", "weight"]}


def with_added(schema: T.StructType, names: list[str]) -> T.StructType:
    """``schema`` with nullable double columns ``names`` behind it."""
    return T.StructType(schema.fields + [T.StructField(n, T.DoubleType()) for n in names])


# Raw lines of exported CSV files.
EXPORT_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Column order of the exported CSV files, as other tools expect it.
PRICES_CSV_COLUMNS = ["date", "open", "high", "low", "close", "volume", "log_return"]
BASELINE_CSV_COLUMNS = PRICES_CSV_COLUMNS + ["realized_vol"]
FORECASTS_CSV_COLUMNS = PRICES_CSV_COLUMNS + [
    "forecasted_vol", "omega", "alpha", "beta", "refit_day", "persistence"]
