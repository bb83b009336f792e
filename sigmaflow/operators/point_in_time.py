"""Scoring runs on the prices known when they were registered, beside the latest prices.

Later downloads restate older bars, so a run can look better or worse today than it could
have on the day it was made. For every forecast day of every run the price as known then
is looked up in one pass: the downloads of a (ticker, date) and the runs that trade it
are put in order of time, and each run takes the last download before it. The work grows
with downloads plus forecasts, not with their product, and no price table is built per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sigmaflow.operators import backtest, prices as px, sizing
from sigmaflow.functions.columns import count_if

#: Returns that differ by more count as changed.
CHANGED = 1e-4
SIDES = ("known", "latest")


def returns_at_registration(bars: DataFrame, weights: DataFrame, runs: DataFrame) -> DataFrame:
    """``weights(run_id, ticker, date, weight)`` with ``known`` and ``latest``, the day's log returns.

    ``known`` comes from the latest download fetched at or before the run's ``created_at``, ``latest`` from the
    latest of all; either is null if there is none.
    """
    downloads = px.batch_returns(bars).select(
        "ticker", "date", F.col("fetched_at").alias("at"), F.lit(0).alias("is_run"), "batch_id", "log_return",
        F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("double").alias("weight"))
    marks = weights.join(runs.select("run_id", "created_at"), "run_id").select(
        "ticker", "date", F.col("created_at").alias("at"), F.lit(1).alias("is_run"), F.lit(None).cast("long").alias("batch_id"),
        F.lit(None).cast("double").alias("log_return"), "run_id", "weight")
    traded = downloads.join(weights.select("ticker").distinct(), "ticker", "left_semi")
    in_time = Window.partitionBy("ticker", "date").orderBy("at", "is_run", "batch_id")
    before = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (traded.unionByName(marks)
            .select("run_id", "ticker", "date", "weight", "is_run",
                    F.last("log_return", ignorenulls=True).over(before).alias("known"),
                    F.last("log_return", ignorenulls=True).over(ever).alias("latest"))
            .where("is_run = 1").drop("is_run"))


def point_in_time_backtest(bars: DataFrame, forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Strategy metrics of every registered run on the prices known at its registration and on the latest.

    ``n_changed`` counts the days traded on both sides whose returns differ by more than ``CHANGED``. A side
    without a traded day has 0 days and null metrics.
    """
    weights = sizing.lagged_weights(forecasts, runs).where("weight is not null").select("run_id", "ticker", "date", "weight")
    days = returns_at_registration(bars, weights, runs)
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("r")) for s in SIDES]))
    daily = days.select("run_id", "date", "weight", "known", "latest", sides.alias("s")).where("s.r is not null").select(
        "run_id", "date", F.col("s.side").alias("side"), F.col("s.r").alias("bh_log_return"),
        backtest.strategy_log_return(F.col("weight"), F.col("s.r")).alias("strat_log_return"),
        ((F.col("s.side") == "known") & (F.abs(F.col("known") - F.col("latest")) > CHANGED)).alias("changed"))
    keys = ("run_id", "side")
    curves = backtest.with_drawdowns(backtest.with_equity(daily, keys), keys)
    scored = backtest.scores(curves, keys).join(
        curves.groupBy(*keys).agg(count_if(F.col("changed")).alias("n_changed")), list(keys))
    metrics = {"n_days": "n_days", "sharpe": "strat_sharpe", "max_drawdown": "strat_max_drawdown",
               "annualized_return": "strat_annualized_return"}
    per_run = scored.groupBy("run_id").agg(F.sum("n_changed").alias("n_changed"), *[
        F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{side}_{name}")
        for name, column in metrics.items() for side in SIDES])
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("known_n_days", "latest_n_days", "n_changed")]
    return runs.select("run_id", "ticker").join(per_run, "run_id", "left").select(
        "run_id", "ticker", *counts, *[f"{side}_{name}" for name in list(metrics)[1:] for side in SIDES])
