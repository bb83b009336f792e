"""The equal-weight portfolio: which tickers drive its risk, and its size as a whole."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from sigmaflow.functions.columns import SQRT_TRADING_DAYS
from sigmaflow.operators.calendar import date_positions, running_level_and_peak
from sigmaflow.operators.sizing import DEFAULT_TARGET_VOL, DEFAULT_WEIGHT_CLIP
from sigmaflow.session import ship_package


def risk_contribution(daily: DataFrame) -> DataFrame:
    """Each ticker's part in the mean and the variance of the portfolio's daily return.

    ``daily`` has the tickers' ``weight`` and ``bh_log_return`` per date; a date's portfolio return is the mean
    simple return of the tickers present, so a ticker's part of it is its own return over their number, and 0 on
    days it is absent. Covariances are taken over all portfolio dates. Absent days need no rows: with the
    portfolio's return centred first, they add nothing to the sum of products. The parts of all
    tickers sum to the portfolio's mean return, its variance and 1.
    """
    own = daily.select("ticker", "date", (F.col("weight") * (F.exp("bh_log_return") - 1)).alias("g"))
    dates = own.groupBy("date").agg(F.count("*").alias("n_positions"), F.avg("g").alias("p"))
    whole = dates.agg(F.count("*").alias("n"), F.avg("p").alias("mean"), F.var_samp("p").alias("variance"))
    parts = (own.join(dates, "date").crossJoin(whole)  # one row: the portfolio's moments
             .groupBy("ticker", "n", "variance").agg(
                 F.count("*").alias("n_days"), F.sum(F.col("g") / F.col("n_positions")).alias("total"),
                 F.sum(F.col("g") / F.col("n_positions") * (F.col("p") - F.col("mean"))).alias("product")))
    covariance = F.when(F.col("n") > 1, F.col("product") / (F.col("n") - 1))
    return parts.select("ticker", "n_days", (F.col("total") / F.col("n")).alias("return_part"),
                        covariance.alias("variance_part"),
                        F.when(F.col("variance") > 0, covariance / F.col("variance")).alias("variance_share"))


#: Tickers whose returns are multiplied with their weights at once.
TICKERS_AT_ONCE = 500


def _past_returns(days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each date of a block, the sum over a group's tickers of today's weight times the return ``ago`` dates back."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        start = int(rows["block"].iloc[0]) * days
        ticker, tickers = pd.factorize(rows["ticker"])
        at = rows["pos"].to_numpy() - start + days  # the dates before the block come first
        returns, weights = np.zeros((len(tickers), 2 * days)), np.zeros((len(tickers), 2 * days))
        returns[ticker, at] = rows["r"].fillna(0.0)
        weights[ticker, at] = rows["weight"].fillna(0.0)
        sums = weights[:, days:].T @ returns
        own, ago = np.divmod(np.arange(days * (days + 1)), days + 1)
        out = pd.DataFrame({"pos": start + own, "ago": ago, "part": sums[own, own + days - ago]})
        return out[weights[:, days:].any(axis=0)[own]]
    return run


def vol_target_portfolio(daily: DataFrame, prices: DataFrame, days: int = 252, target_vol: float = DEFAULT_TARGET_VOL,
                         most: float = DEFAULT_WEIGHT_CLIP) -> DataFrame:
    """Scale the equal-weight portfolio of ``daily`` positions as a whole to ``target_vol``.

    Each date's positions are valued on the ``days`` portfolio dates before it; the volatility of
    that series is the forecast, and the scale brings it to the target, with a mean weight of at
    most ``most``. So only earlier returns decide. A ticker without a return on a date counts as 0
    there. Dates with fewer than ``days`` before them have no row.

    Dates go in blocks of ``days`` and tickers in groups, so a task multiplies two matrices of
    bounded size, and the groups' sums are added up.
    """
    ship_package(daily.sparkSession)
    calendar = date_positions(daily)
    groups = daily.select("ticker").distinct().count() // TICKERS_AT_ONCE + 1
    rows = (prices.select("ticker", "date", (F.exp("log_return") - 1).alias("r"))
            .join(daily.select("ticker", "date", "weight"), ["ticker", "date"], "left").join(calendar, "date")
            .withColumn("group", F.pmod(F.xxhash64("ticker"), F.lit(groups))))
    block = F.floor(F.col("pos") / days)
    rows = rows.select("ticker", "pos", "r", "weight", "group", F.explode(F.array(block, block + 1)).alias("block"))
    sums = (rows.groupBy("block", "group").applyInPandas(_past_returns(days), "pos long, ago int, part double")
            .where(F.col("pos") >= days))
    sizes = (daily.groupBy("date").agg(F.count("*").alias("n_positions"), F.avg("weight").alias("mean_weight"))
             .join(calendar, "date"))
    valued = (sums.groupBy("pos", "ago").agg(F.sum("part").alias("total")).groupBy("pos").agg(
        F.stddev_samp(F.when(F.col("ago") > 0, F.col("total"))).alias("deviation"),
        F.max(F.when(F.col("ago") == 0, F.col("total"))).alias("today")))
    forecast = F.col("deviation") / F.col("n_positions") * SQRT_TRADING_DAYS
    scaled = (sizes.join(valued, "pos").withColumn("forecasted_vol", forecast)
              .withColumn("scale", F.least(F.try_divide(F.lit(target_vol), "forecasted_vol"),
                                           F.try_divide(F.lit(most), "mean_weight")))
              .withColumn("growth", 1 + F.col("scale") * F.col("today") / F.col("n_positions"))
              .withColumn("port_return", F.when(F.col("growth") > 0, F.log("growth"))))
    return running_level_and_peak(scaled, "port_return").select(
        "date", "n_positions", "forecasted_vol", "scale", (F.col("scale") * F.col("mean_weight")).alias("exposure"),
        "port_return", F.exp("level").alias("equity"), (F.exp(F.col("level") - F.col("peak")) - 1).alias("drawdown"))


RISK_CONTRIBUTION_SQL = """
WITH r AS (SELECT date, ticker, log_return, naive_vol FROM naive),
w AS (
  SELECT ticker, date, log_return, lag(CASE WHEN naive_vol IS NULL OR naive_vol = 0 THEN 15e-1
         ELSE least(1e-1 / naive_vol, 15e-1) END) OVER (PARTITION BY ticker ORDER BY date) AS weight
  FROM r
),
g AS (SELECT ticker, date, weight * (exp(log_return) - 1) AS g, count(*) OVER (PARTITION BY date) AS k
      FROM w WHERE weight IS NOT NULL),
p AS (SELECT date, avg(g) AS p FROM g GROUP BY date),
-- Every ticker on every date, with 0 where it is absent.
grid AS (
  SELECT t.ticker, p.date, p.p, coalesce(g.g / g.k, 0) AS c, g.g IS NOT NULL AS present
  FROM p CROSS JOIN (SELECT DISTINCT ticker FROM g) t LEFT JOIN g ON g.ticker = t.ticker AND g.date = p.date
)
SELECT ticker, count(*) FILTER (WHERE present) AS n_days, avg(c) AS return_part,
       covar_samp(c, p) AS variance_part, covar_samp(c, p) / nullif(var_samp(p), 0) AS variance_share
FROM grid GROUP BY ticker
"""
