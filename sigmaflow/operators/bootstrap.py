"""Whether a strategy's advantage could be luck: a block bootstrap of each run's days.

Days are resampled in blocks of consecutive ones, as returns of neighbouring days are not
independent. Sums over any block follow from prefix sums, so a resample costs as many
look-ups as it has blocks, not days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from sigmaflow.functions.columns import SQRT_TRADING_DAYS
from sigmaflow.session import ship_package

BLOCK, MIN_DAYS, RESAMPLES, SEED = 21, 252, 10_000, 1
AT_ONCE = 500
#: Differences of this size are rounding.
ZERO = 1e-9

GAINS = "run_id long, ticker string, n_days long, gain double, gain_low double, gain_high double, share_worse double"


def _sharpe(count: int, total: np.ndarray, squares: np.ndarray, mean: float) -> np.ndarray:
    """Sharpe ratios from sums of returns less ``mean`` and of their squares; NaN without variation."""
    variance = (squares - total * total / count) / (count - 1)
    variance = np.where(variance > 1e-12 * squares / count, variance, np.nan)
    return (mean + total / count) / np.sqrt(variance) * SQRT_TRADING_DAYS


def resampled_gains(strategy: np.ndarray, holding: np.ndarray, rng: np.random.Generator, resamples: int = RESAMPLES,
                    block: int = BLOCK) -> tuple[float, np.ndarray]:
    """The Sharpe ratio of ``strategy`` less that of ``holding``, and the same for every resample of days."""
    n = len(strategy)
    legs = []
    for x in (strategy, holding):
        centred = x - x.mean()
        around = np.concatenate([centred, centred[:block]])  # the first day follows the last
        legs.append((x.mean(), *[np.concatenate([[0], np.cumsum(v)]) for v in (around, around ** 2)]))

    def gain(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        first, second = (_sharpe(n, *[(s[starts + lengths] - s[starts]).sum(axis=-1) for s in sums], mean)
                         for mean, *sums in legs)
        return np.where(np.abs(first - second) < ZERO, 0, first - second)
    lengths = np.full(-(-n // block), block)
    lengths[-1] = n - block * (len(lengths) - 1)
    drawn = [gain(rng.integers(0, n, (min(AT_ONCE, resamples - k), len(lengths))), lengths)
             for k in range(0, resamples, AT_ONCE)]
    return float(gain(np.array([0]), np.array([n]))), np.concatenate(drawn)


def _test_run(seed: int, resamples: int):
    def test_run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        run, n = int(days["run_id"].iloc[0]), len(days)
        with np.errstate(all="ignore"):
            gain, drawn = resampled_gains(days["strat_log_return"].to_numpy(), days["bh_log_return"].to_numpy(),
                                          np.random.default_rng([seed, run & 0xFFFFFFFF]), resamples)
        drawn = drawn[~np.isnan(drawn)]
        known = not np.isnan(gain) and len(drawn) > 0
        low, high = np.quantile(drawn, [0.025, 0.975]) if known else (None, None)
        return pd.DataFrame([(run, days["ticker"].iloc[0], n, gain if known else None, low, high,
                              float((drawn <= 0).mean()) if known else None)], columns=[c.split()[0] for c in GAINS.split(", ")])
    return test_run


def sharpe_gain_bootstrap(daily: DataFrame, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """Each run's Sharpe gain over buy-and-hold with its 95% range under resampling of days.

    ``share_worse`` is the share of resamples without a gain. Days without a strategy return are left out, and so
    are runs of under ``MIN_DAYS`` days. A run's days are bounded by the calendar, so each run is one task's
    work. Equal seeds give equal rows.
    """
    ship_package(daily.sparkSession)
    rows = daily.where("strat_log_return is not null").select("run_id", "ticker", "date", "strat_log_return", "bh_log_return")
    long_enough = rows.groupBy("run_id").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_DAYS).select("run_id")
    return rows.join(long_enough, "run_id", "left_semi").groupBy("run_id").applyInPandas(_test_run(seed, resamples), GAINS)
