"""Tables kept current by the price stream, each recomputed per touched bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sigmaflow.operators import forecasts as fc, returns, volatility
from sigmaflow.streaming.price_store import PriceStore


def alerts(prices: DataFrame) -> DataFrame:
    """Days whose absolute log return exceeds 10 percent. A replaced bar below the
    threshold simply drops out of its bucket's next version: the alert is withdrawn."""
    return returns.extreme_returns(prices)


def realized_vol(prices: DataFrame) -> DataFrame:
    """21-day realized volatility; a late or restated bar changes every window that
    contains it because the whole bucket is recomputed."""
    return volatility.realized_volatility(prices)


def next_day(forecasts: DataFrame, runs: DataFrame):
    """Next-day forecasts of the runs whose ticker lies in the bucket."""
    def derive(prices: DataFrame) -> DataFrame:
        tickers = prices.select("ticker").distinct()
        return fc.next_day_forecast(forecasts.join(tickers, "ticker", "left_semi"), runs, prices)
    return derive


def current_next_day(store: PriceStore, forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per registered run with forecasts, with the stream's latest forecast
    (NULL while no bar of the run's ticker has arrived)."""
    with_fc = forecasts.select("run_id").distinct().join(runs.select("run_id"), "run_id", "inner")
    stored = store.table("next_day")
    latest = (forecasts.join(runs.select("run_id"), "run_id", "inner")
              .groupBy("run_id").agg(F.max_by("ticker", "date").alias("ticker")))
    return (with_fc.join(latest, "run_id", "left")
            .join(stored.select("run_id", "as_of_date", "forecasted_vol"), "run_id", "left")
            .select("run_id", "ticker", "as_of_date", "forecasted_vol"))
