"""Backtests net of what trading and borrowing cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sigmaflow.functions.columns import TRADING_DAYS, annualized_return, by_date, calmar, sharpe
from sigmaflow.operators.sizing import RUN_KEYS

#: Cost of trading one unit of weight, and the yearly rate on the part of a weight above 1.
TRADING_COST, BORROWING_RATE = 0.0005, 0.04


def backtest_with_costs(daily: DataFrame, trading_cost: float = TRADING_COST,
                        borrowing_rate: float = BORROWING_RATE) -> DataFrame:
    """Each run's scores net of costs beside its gross ones, from its ``daily`` rows.

    Every change of the weight is paid for, the first purchase included, and so is the borrowed
    part of it each day. A day that costs everything has no net return, and net equity stays
    flat. All windows and the aggregate share the partitioning of the daily rows.
    """
    run = Window.partitionBy(*RUN_KEYS).orderBy(by_date())
    so_far = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.col("weight")
    rows = daily.withColumn("traded", F.abs(weight - F.lag("weight", 1, 0.0).over(run)))
    growth = (1 + weight * (F.exp("bh_log_return") - 1) - trading_cost * F.col("traded")
              - borrowing_rate / TRADING_DAYS * F.greatest(weight - 1, F.lit(0.0)))
    rows = (rows.withColumn("net", F.when(growth > 0, F.log(growth)))
            .withColumn("level", F.sum("net").over(so_far))
            .withColumn("drawdown", F.exp(F.col("level") - F.max("level").over(so_far)) - 1))
    legs = {"gross": "strat_log_return", "net": "net", "bh": "bh_log_return"}
    moments = [f(c).alias(f"{leg}_{name}") for leg, c in legs.items()
               for name, f in (("mean", F.avg), ("std", F.stddev_samp))]
    scored = rows.groupBy(*RUN_KEYS).agg(F.count("*").alias("n_days"), F.sum("traded").alias("traded"),
                                         F.min("drawdown").alias("net_max_drawdown"), *moments)
    net_annual = annualized_return(F.col("net_mean"))
    return scored.select(
        *RUN_KEYS, "n_days", "traded",
        *[sharpe(F.col(f"{leg}_mean"), F.col(f"{leg}_std")).alias(f"{leg}_sharpe") for leg in legs],
        annualized_return(F.col("gross_mean")).alias("gross_annualized_return"),
        net_annual.alias("net_annualized_return"), "net_max_drawdown",
        calmar(net_annual, F.col("net_max_drawdown")).alias("net_calmar"))


BACKTEST_WITH_COSTS_SQL = """
WITH t AS (
  SELECT *, abs(weight - lag(weight, 1, 0) OVER w) AS traded FROM daily
  WINDOW w AS (PARTITION BY run_id, ticker ORDER BY date)
), g AS (
  SELECT *, 1 + weight * (exp(bh_log_return) - 1) - 5e-4 * traded - 4e-2 / 252 * greatest(weight - 1, 0) AS growth
  FROM t
), n AS (SELECT *, CASE WHEN growth > 0 THEN ln(growth) END AS net FROM g),
e AS (
  SELECT *, exp(sum(net) OVER w) AS equity FROM n
  WINDOW w AS (PARTITION BY run_id, ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
  SELECT *, equity / max(equity) OVER w - 1 AS drawdown FROM e
  WINDOW w AS (PARTITION BY run_id, ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, ticker, count(*) AS n_days, sum(traded) AS traded,
       avg(strat_log_return) / nullif(stddev_samp(strat_log_return), 0) * sqrt(252) AS gross_sharpe,
       avg(net) / nullif(stddev_samp(net), 0) * sqrt(252) AS net_sharpe,
       avg(bh_log_return) / nullif(stddev_samp(bh_log_return), 0) * sqrt(252) AS bh_sharpe,
       exp(252 * avg(strat_log_return)) - 1 AS gross_annualized_return,
       exp(252 * avg(net)) - 1 AS net_annualized_return, min(drawdown) AS net_max_drawdown,
       (exp(252 * avg(net)) - 1) / nullif(abs(min(drawdown)), 0) AS net_calmar
FROM d GROUP BY run_id, ticker
"""
