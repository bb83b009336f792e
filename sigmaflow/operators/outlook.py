"""How deep the strategy and buy-and-hold may fall in the coming year, by simulation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from sigmaflow.functions.columns import TRADING_DAYS
from sigmaflow.operators import forecasts as fc, garch, sizing
from sigmaflow.session import ship_package

#: With this many paths, the share of paths below a quantile is off by 0.02 at most in all practical cases.
PATHS, SEED = 20_000, 11
TAIL = 0.05
#: Variance at which a day wins or loses everything anyway; beyond it, exponentials would overflow.
MOST_VARIANCE = 1e4

OUTLOOK = ("run_id long, ticker string, bh_median_drawdown double, strat_median_drawdown double, "
           "bh_tail_drawdown double, strat_tail_drawdown double")


def simulated_drawdowns(vol: float, omega: float, alpha: float, beta: float, target: float, cap: float,
                        rng: np.random.Generator, paths: int = PATHS,
                        days: int = TRADING_DAYS) -> tuple[np.ndarray, np.ndarray]:
    """The deepest drawdown of buy-and-hold and of the strategy on each of ``paths`` GARCH(1,1) paths.

    ``vol`` is the annual volatility forecast for the first day. A day's weight follows from the
    variance of the day before. A day that loses everything makes the strategy's drawdown -1.
    """
    variance = np.full(paths, min(vol * vol / TRADING_DAYS, MOST_VARIANCE))
    before, level, peak, deepest = variance, np.zeros((2, paths)), np.full((2, paths), -np.inf), np.zeros((2, paths))
    for _ in range(days):
        with np.errstate(divide="ignore"):
            weight = np.minimum(target / np.sqrt(TRADING_DAYS * before), cap)
        x = np.sqrt(variance) * rng.standard_normal(paths)
        growth = 1 + weight * np.expm1(x)
        level += [x, np.log(np.maximum(growth, np.finfo(float).tiny))]
        peak = np.maximum(peak, level)
        deepest = np.minimum(deepest, np.expm1(level - peak))
        deepest[1, growth <= 0] = -1.0
        before, variance = variance, np.minimum(omega + alpha * x * x + beta * variance, MOST_VARIANCE)
    return deepest[0], deepest[1]


def _simulate(seed: int, paths: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                rng = np.random.default_rng([seed, r.run_id & 0xFFFFFFFF])
                legs = simulated_drawdowns(r.forecasted_vol, r.omega, r.alpha, r.beta, r.target_vol, r.weight_clip, rng, paths)
                rows.append((r.run_id, r.ticker, *[np.quantile(x, q) for q in (0.5, TAIL) for x in legs]))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in OUTLOOK.split(", ")])
    return run


def drawdown_outlook(forecasts: DataFrame, runs: DataFrame, prices: DataFrame, paths: int = PATHS,
                     seed: int = SEED) -> DataFrame:
    """Median and 5% tail of each run's deepest drawdown over the coming 252 trading days.

    Every run starts from its next-day forecast and keeps its latest stored parameters. Runs
    without a forecast, or with a negative parameter, have no row. Equal seeds give equal rows,
    whatever the other runs. Runs are dealt over all cores; a run needs a few arrays of ``paths``.
    """
    spark = runs.sparkSession
    ship_package(spark)
    start = fc.next_day_forecast(forecasts, runs, prices).where("forecasted_vol is not null")
    known = (fc.latest_parameters(forecasts, runs).where("omega >= 0 and alpha >= 0 and beta >= 0")
             .select("run_id", "omega", "alpha", "beta"))
    rows = (start.select("run_id", "ticker", "forecasted_vol").join(known, "run_id")
            .join(sizing.run_sizing(runs), "run_id"))
    return rows.repartition(garch.fit_partitions(spark, None), "run_id").mapInPandas(_simulate(seed, paths), OUTLOOK)
