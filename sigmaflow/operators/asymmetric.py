"""Whether forecasts gain from a model in which falls raise volatility more than rises."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from sigmaflow.functions import asymmetric_kernel, garch_kernel
from sigmaflow.operators import garch

REFIT_EVERY = 21
#: Daily variance forecasts of both models beside the day's squared return.
DAYS = "ticker string, date date, refit_day boolean, gamma double, gain double, sym double, asym double, square double"


def _compare_block(window: int, every: int, block: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i")
        i, n, first = rows["i"].to_numpy(), int(rows["n"].iloc[0]), window + int(rows["block"].iloc[0]) * block
        days = np.arange(first, min(first + block, n))
        x = rows["log_return"].to_numpy(np.float64) * garch.SCALE
        windows = np.lib.stride_tricks.sliding_window_view(x, window)[days - window - i[0]].T
        refit = (days - window) % every == 0
        fitted = np.ascontiguousarray(windows[:, refit])
        omega, alpha, beta, ll, _ = garch.fit_refits(fitted ** 2, (days - window)[refit], every)
        p, asymmetric_ll = asymmetric_kernel.fit(fitted, omega, alpha, beta)
        owner = np.cumsum(refit) - 1
        with np.errstate(all="ignore"):
            symmetric = garch_kernel.forecast_variance(windows ** 2, omega[owner], alpha[owner], beta[owner])
            asymmetric = asymmetric_kernel.forecast_variance(windows, p[:, owner])
        return pd.DataFrame({
            "ticker": rows["ticker"].iloc[0], "date": rows["date"].to_numpy()[days - i[0]], "refit_day": refit,
            "gamma": np.where(refit, (p[2] - p[1])[owner], np.nan),
            # Both likelihoods of the same parameters can differ by rounding.
            "gain": np.where(refit, np.maximum(asymmetric_ll - ll, 0)[owner], np.nan),
            "sym": symmetric / garch.SCALE ** 2, "asym": asymmetric / garch.SCALE ** 2,
            "square": (x[days - i[0]] / garch.SCALE) ** 2})
    return compare


def asymmetric_garch_comparison(prices: DataFrame, window: int = garch.WINDOW, refit_every: int = REFIT_EVERY) -> DataFrame:
    """Symmetric against asymmetric GARCH(1,1) forecasts on the same days, per ticker.

    ``mean_gamma`` is the mean extra weight of falls over all refits and ``mean_gain`` the mean gain in
    log-likelihood, never below 0. ``mse`` and ``qlike`` compare variance forecasts with squared returns.
    """
    block = garch.block_days(refit_every)
    days = garch.in_blocks(prices, window, block).applyInPandas(_compare_block(window, refit_every, block), DAYS)
    y = F.col("square")
    return days.groupBy("ticker").agg(
        F.count("*").alias("n_days"), F.count_if("refit_day").alias("n_refits"),
        F.avg(F.when(F.col("refit_day"), F.col("gamma"))).alias("mean_gamma"),
        F.avg(F.when(F.col("refit_day"), F.col("gain"))).alias("mean_gain"),
        *[F.avg((F.col(v) - y) * (F.col(v) - y)).alias(f"{v}_mse") for v in ("sym", "asym")],
        *[F.avg(F.when(F.col(v) > 0, F.log(v) + y / F.col(v))).alias(f"{v}_qlike") for v in ("sym", "asym")])
