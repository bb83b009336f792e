"""Continuing stored walk-forward forecasts to the newest prices.

Every run goes on from where it stands: with its own training window and refit interval,
the parameters of its last stored day, and the number of days since its last refit. So the
new days of a run fall into stretches that each start with a refit and need
nothing from one another, except the days before its first new refit, which use the
stored parameters. Stretches of about ``TARGET_BLOCK_DAYS`` days are fitted apart, each with
only the returns that its windows reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from sigmaflow.functions import garch_kernel
from sigmaflow.functions.columns import SQRT_TRADING_DAYS
from sigmaflow.operators import garch

#: Returns of a ticker that travel together to the stretches that need them.
CHUNK = 250

NEW_FORECASTS = ("run_id long, ticker string, date date, forecasted_vol double, omega double, alpha double, "
                 "beta double, persistence double, refit_day boolean, converged boolean")
PARAMETERS = ["omega", "alpha", "beta"]


def run_states(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Where each registered run with stored forecasts stands.

    ``last_date``; ``last``, that day's parameters, null if one of them is null; and ``since``,
    the stored days after the latest refit (null if there is none).
    """
    days = forecasts.groupBy("run_id", "date").agg(
        F.max(F.coalesce("refit_day", F.lit(False))).alias("refit"),
        *[F.max(c).alias(c) for c in PARAMETERS])
    refit = F.when(F.col("refit"), F.col("date"))
    latest = days.groupBy("run_id").agg(F.max("date").alias("last_date"), F.max(refit).alias("last_refit"),
                                        F.max_by(F.struct(*PARAMETERS), "date").alias("last"))
    since = (days.join(latest.select("run_id", "last_refit"), "run_id").where(F.col("date") > F.col("last_refit"))
             .groupBy("run_id").agg(F.count("*").alias("since")))
    known = F.expr("last.omega is not null and last.alpha is not null and last.beta is not null")
    return (runs.select("run_id", "ticker", "window_size", "refit_every").join(latest, "run_id")
            .join(since, "run_id", "left")
            .select("run_id", "ticker", "window_size", "refit_every", "last_date", F.when(known, F.col("last")).alias("last"),
                    F.when(F.col("last_refit").isNotNull(), F.coalesce("since", F.lit(0))).alias("since")))


def new_days(states: DataFrame, numbered: DataFrame) -> DataFrame:
    """The days to forecast for each run: those after its last one with a full window before them.

    ``step`` counts from the run's first new refit, so it is negative while the stored parameters
    are in use, and every ``refit_every``-th step from 0 refits.
    """
    usable = states.where("window_size >= 1 and refit_every >= 1")
    days = numbered.select("ticker", "date", F.col("i").cast("long").alias("i")).join(usable, "ticker").where(
        (F.col("date") > F.col("last_date")) & (F.col("i") >= F.col("window_size")))
    # New days follow each other without gaps, so a day's number follows from the first one's.
    first = days.groupBy("run_id").agg(F.min("i").alias("first"))
    wait = F.when(F.col("last").isNull() | F.col("since").isNull(), 0).otherwise(
        F.greatest(F.lit(0), F.col("refit_every") - F.col("since") - 1))
    return days.join(first, "run_id").withColumn("step", F.col("i") - F.col("first") - wait).drop("first", "since", "last_date")


def _forecast_stretch(series: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
    """Forecast the days of one stretch from the returns that its windows reach."""
    days, series = days.sort_values("i"), series.sort_values("i")
    window, every = int(days["window_size"].iloc[0]), int(days["refit_every"].iloc[0])
    i, step = days["i"].to_numpy(), days["step"].to_numpy()
    x2 = (series["log_return"].to_numpy(np.float64) * garch.SCALE) ** 2
    views = np.lib.stride_tricks.sliding_window_view(x2, window)[i - window - int(series["i"].iloc[0])]
    refit = (step >= 0) & (step % every == 0)
    if refit.any():
        w, a, b, _, ok = garch.fit_refits(views[refit].T, step[refit], every)
        changes, owner = refit, np.cumsum(refit) - 1
        ok, stored = ok[owner], np.stack([w / garch.SCALE ** 2, a, b])[:, owner]
    else:  # the last stored parameters, unchanged
        stored = np.repeat(days[["omega", "alpha", "beta"]].to_numpy(np.float64)[:1].T, len(days), axis=1)
        w, a, b = stored[:, :1] * np.array([[garch.SCALE ** 2], [1.0], [1.0]])
        changes, ok = np.arange(len(days)) == 0, np.ones(len(days), bool)
    with np.errstate(all="ignore"):
        h = garch_kernel.forecast_series(views, changes, w, a, b)
    return pd.DataFrame({"run_id": days["run_id"].to_numpy(), "ticker": days["ticker"].to_numpy(),
                         "date": days["date"].to_numpy(), "forecasted_vol": np.sqrt(h) / garch.SCALE * SQRT_TRADING_DAYS,
                         "omega": stored[0], "alpha": stored[1], "beta": stored[2], "persistence": stored[1] + stored[2],
                         "refit_day": refit, "converged": ok})


def extend_forecasts(runs: DataFrame, forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Forecasts of every registered run for the days of ``prices`` after its last stored one.

    A day refits when the latest refit lies ``refit_every`` or more days of the run back, when there
    is none, or when the day before lacks a parameter; other days take the parameters of the day before.
    A day needs ``window_size`` returns before it. Runs without stored forecasts, or with a setting
    below 1, get no rows. ``converged`` tells whether the fit in use reached an optimum.
    """
    numbered = garch.numbered_returns(prices.where("log_return is not null"))
    # Anchors of the fit lie at fixed steps, so a stretch is a multiple of their distance.
    days = (new_days(run_states(runs, forecasts), numbered)
            .withColumn("unit", F.expr(f"refit_every * greatest(1, {garch.ANCHOR_DAYS} div refit_every)"))
            .withColumn("length", F.expr(
                f"unit * greatest(1, greatest({garch.TARGET_BLOCK_DAYS}, {garch.BLOCK_REFITS} * refit_every) div unit)"))
            .withColumn("stretch", F.expr("if(step < 0, -1, step div length)"))
            .select("run_id", "stretch", "ticker", "date", "i", "step", "window_size", "refit_every", "last.*"))
    reach = days.groupBy("run_id", "stretch", "ticker").agg(
        (F.min("i") - F.min("window_size")).alias("low"), F.max("i").alias("high"))
    chunks = reach.withColumn("chunk", F.explode(F.sequence(F.expr(f"low div {CHUNK}"), F.expr(f"high div {CHUNK}"))))
    series = (numbered.select("ticker", "i", "log_return", F.expr(f"i div {CHUNK}").alias("chunk"))
              .join(chunks, ["ticker", "chunk"]).where("i between low and high")
              .select(F.col("run_id").alias("run"), F.col("stretch").alias("part"), "i", "log_return"))
    k = garch.fit_partitions(prices.sparkSession)
    return (series.repartition(k, "run", "part").groupBy("run", "part")
            .cogroup(days.repartition(k, "run_id", "stretch").groupBy("run_id", "stretch"))
            .applyInPandas(_forecast_stretch, NEW_FORECASTS))


def stalled_runs(runs: DataFrame, forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Runs that can't be extended: ``run_id, ticker, reason``.

    ``no forecasts``, ``bad setting`` (a window or interval below 1), or ``short history``: newer prices exist,
    but even the last one has no full window before it.
    """
    state = runs.select("run_id", "ticker", "window_size", "refit_every").join(
        forecasts.groupBy("run_id").agg(F.max("date").alias("last_date")), "run_id", "left").join(
        prices.where("log_return is not null").groupBy("ticker").agg(
            F.count("*").alias("n"), F.max("date").alias("newest")), "ticker", "left")
    reason = (F.when(F.col("last_date").isNull(), "no forecasts")
              .when((F.col("window_size") < 1) | (F.col("refit_every") < 1), "bad setting")
              .when((F.col("newest") > F.col("last_date")) & (F.col("n") <= F.col("window_size")), "short history"))
    return state.select("run_id", "ticker", reason.alias("reason")).where("reason is not null")
