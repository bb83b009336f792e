"""Walk-forward GARCH(1,1): training windows, refit schedule, fits and forecasts.

Returns are numbered per ticker in date order, ``i = 0..n-1``. The forecast dated at
return ``i`` (for ``i >= W``) uses the ``W`` returns ``i-W..i-1``, times 100. A day
is a row, so calendar gaps are not filled.

Distribution of the fit. No fit starts from another and frozen parameters last only
until the next refit, so time can be split as well as tickers. Forecast days are cut
into blocks of ``B`` days (a multiple of the refit interval, so every block starts
on a refit day). Each return row is sent to every block whose windows contain it
(about ``1 + W / B`` blocks), the rows are hash-partitioned on ``(ticker, block)``
and each block is fitted in one grouped pandas UDF call, all its windows at once.
A group holds at most ``W + B`` rows (``B`` is 500 days, or 128 refits if longer) whatever the data size, and a ticker that holds
a third of all rows simply yields more blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, functions as F, types as T

from sigmaflow.functions import garch_kernel
from sigmaflow.functions.columns import by_date, SQRT_TRADING_DAYS
from sigmaflow.session import ship_package

WINDOW = 756
SCALE = 100.0
# Fixed parameters, in percent units, for checks that need no fitting.
FIXED_OMEGA, FIXED_ALPHA, FIXED_BETA = 0.05, 0.10, 0.85
TARGET_BLOCK_DAYS, BLOCK_REFITS = 500, 128


def numbered_returns(prices: DataFrame) -> DataFrame:
    """``ticker, date, log_return`` plus ``i`` (0-based position) and ``n`` per ticker."""
    by_ticker = Window.partitionBy("ticker").orderBy(by_date())
    whole = by_ticker.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return prices.select(
        "ticker", "date", "log_return",
        (F.row_number().over(by_ticker) - 1).alias("i"),
        F.count(F.lit(1)).over(whole).alias("n"))


def walk_forward_windows(prices: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each forecast day, the ``window`` returns before it, oldest first."""
    by_ticker = Window.partitionBy("ticker").orderBy(by_date())
    past = by_ticker.rowsBetween(-window, -1)
    return (prices.select("ticker", "date",
                          F.row_number().over(by_ticker).alias("_rn"),
                          F.collect_list("log_return").over(past).alias("window"))
            .where(F.col("_rn") > window)
            .select("ticker", "date", "window"))


def refit_schedule(prices: DataFrame, window: int = WINDOW, refit_every: int = 5) -> DataFrame:
    """Mark forecast days that refit (``step % refit_every == 0``; step 0 always refits)."""
    _check_refit(refit_every)
    step = F.col("i") - F.lit(window)
    return (numbered_returns(prices).where(F.col("i") >= window)
            .select("ticker", "date", step.cast("int").alias("step"),
                    ((step % F.lit(refit_every)) == 0).alias("refit_day")))


def _check_refit(refit_every: int) -> None:
    if refit_every < 1:
        raise ValueError("refit_every must be at least 1")


def recursion_forecast(window_col, omega_pct, alpha, beta):
    """``(log_likelihood, forecasted_vol)`` of one window with given parameters.

    Built from ``aggregate`` over the window array, so it runs in the JVM with no
    Python worker. ``omega_pct`` is in percent units squared.
    """
    w, a, b = (v if isinstance(v, Column) else F.lit(float(v)) for v in (omega_pct, alpha, beta))
    xs = F.transform(window_col, lambda r: r * F.lit(SCALE))
    m2 = F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + x * x) / F.size(xs)
    h0 = w + (a + b) * m2
    start = F.struct(h0.alias("h"), F.lit(0.0).alias("s"))
    run = F.aggregate(xs, start, lambda acc, x: F.struct(
        (w + a * x * x + b * acc["h"]).alias("h"),
        (acc["s"] + F.log(acc["h"]) + x * x / acc["h"]).alias("s")))
    loglik = F.lit(-0.5) * run["s"]
    vol = F.sqrt(run["h"]) / F.lit(SCALE) * F.lit(SQRT_TRADING_DAYS)
    return loglik, vol


def garch_forecast_fixed(prices: DataFrame, window: int = WINDOW, omega: float = FIXED_OMEGA,
                         alpha: float = FIXED_ALPHA, beta: float = FIXED_BETA,
                         **kw) -> DataFrame:
    """One-day forecast for every forecast day with given parameters (percent units).

    No variance carries between days: each day's recursion restarts on its own
    window. Runs on the same blocks as the walk-forward fit, one vectorized pass per
    block; ``recursion_forecast`` states the same computation as a column expression.
    """
    out = fit_walk_forward(prices, window, 1, fixed=(omega, alpha, beta), **kw)
    return out.select("ticker", "date", "forecasted_vol", "omega", "alpha", "beta")


# Refits about ANCHOR_DAYS apart (by step, so independent of block boundaries) are
# fitted from the starting grid; each refit in between starts from one shortly before it
# and takes a few gradients. With refits that far apart or more, every refit is an anchor.
ANCHOR_DAYS = 10


def anchor_unit(refit_every: int) -> int:
    """Steps between anchors: a multiple of the refit interval near ``ANCHOR_DAYS``."""
    return refit_every * max(1, ANCHOR_DAYS // refit_every)


def block_days(refit_every: int, target: int = TARGET_BLOCK_DAYS) -> int:
    """Forecast days per block: a multiple of the anchor unit near ``target``.

    With rare refits a block is longer, so that it still has about ``BLOCK_REFITS`` windows to fit
    at once, and fewer returns travel to two blocks.
    """
    unit = anchor_unit(refit_every)
    return unit * max(1, round(max(target, BLOCK_REFITS * refit_every) / unit))


def fit_refits(x2: np.ndarray, steps: np.ndarray, refit_every: int):
    """Fit the refit windows ``x2`` (columns) at the given steps."""
    return garch_kernel.fit_series(x2, steps % anchor_unit(refit_every) == 0)


FIT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("forecasted_vol", T.DoubleType()),
    T.StructField("omega", T.DoubleType()),
    T.StructField("omega_pct", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("persistence", T.DoubleType()),
    T.StructField("refit_day", T.BooleanType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("log_likelihood", T.DoubleType()),
])


def _fit_block_fn(window: int, refit_every: int, block: int, fixed=None):
    """The grouped UDF that fits and forecasts one (ticker, block).

    With ``fixed`` (omega in percent units, alpha, beta) nothing is fitted and every
    day's forecast uses those parameters.
    """
    def fit_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        idx = pdf["i"].to_numpy()
        n = int(pdf["n"].iloc[0])
        b = int(pdf["block"].iloc[0])
        i0 = int(idx[0])
        first = window + b * block
        last = min(window + (b + 1) * block - 1, n - 1)
        days = np.arange(first, last + 1)
        x2 = (pdf["log_return"].to_numpy(dtype=np.float64) * SCALE) ** 2
        views = np.lib.stride_tricks.sliding_window_view(x2, window)
        cols = days - window - i0
        steps = days - window
        refit = (steps % refit_every) == 0
        if fixed is None:
            w, a, be, ll, ok = fit_refits(views[cols[refit]].T, steps[refit], refit_every)
        else:
            k = int(refit.sum())
            w, a, be = (np.full(k, float(v)) for v in fixed)
            ll, ok = np.full(k, np.nan), np.ones(k, dtype=bool)
        owner = np.cumsum(refit) - 1
        wd, ad, bd = w[owner], a[owner], be[owner]
        with np.errstate(all="ignore"):
            h = garch_kernel.forecast_series(views[cols[0]:cols[-1] + 1], refit, w, a, be)
        loglik = np.full(days.size, np.nan)
        loglik[refit] = ll
        return pd.DataFrame({
            "ticker": pdf["ticker"].iloc[0],
            "date": pdf["date"].to_numpy()[days - i0],
            "forecasted_vol": np.sqrt(h) / SCALE * SQRT_TRADING_DAYS,
            "omega": wd / SCALE ** 2,
            "omega_pct": wd,
            "alpha": ad,
            "beta": bd,
            "persistence": ad + bd,
            "refit_day": refit,
            "converged": ok[owner],
            "log_likelihood": np.where(refit, loglik, np.nan),
        })
    return fit_block


def fit_partitions(spark: SparkSession, partitions: int | None = None) -> int:
    ship_package(spark)
    # The data is small and the work heavy: size the exchange by cores, not bytes,
    # or adaptive coalescing would pack all fits into a handful of tasks. Several
    # tasks per core even out blocks whose fits take longer (boundary optima).
    return partitions or max(8, spark.sparkContext.defaultParallelism * 8)


def fit_walk_forward(prices: DataFrame, window: int = WINDOW, refit_every: int = 1,
                     block: int | None = None, partitions: int | None = None,
                     fixed: tuple[float, float, float] | None = None) -> DataFrame:
    """All forecast days with fitted parameters, forecast, convergence and likelihood.

    Tickers with ``n <= window`` returns give no rows (see ``returns.history_check``).
    With ``fixed`` parameters (percent units) nothing is fitted.
    """
    _check_refit(refit_every)
    B = block or block_days(refit_every)
    if fixed is None and B % anchor_unit(refit_every):
        # Anchors sit at fixed steps; a block that cut between them would start its
        # first refit from the grid and could settle on another local maximum.
        raise ValueError(f"block must be a multiple of {anchor_unit(refit_every)}")
    if B % refit_every:
        raise ValueError("block must be a multiple of refit_every")
    return (in_blocks(prices, window, B, partitions)
            .applyInPandas(_fit_block_fn(window, refit_every, B, fixed), FIT_SCHEMA))


def in_blocks(prices: DataFrame, window: int, block: int, partitions: int | None = None) -> GroupedData:
    """Numbered returns, grouped by ``(ticker, block)`` with all returns that the block's windows reach."""
    i, n = F.col("i"), F.col("n")
    first_block = F.greatest(F.lit(0), F.floor((i - F.lit(window)) / F.lit(block)))
    last_block = F.least(F.floor(i / F.lit(block)), F.floor((n - F.lit(window + 1)) / F.lit(block)))
    rows = (numbered_returns(prices).where(n > window)
            .withColumn("block", F.explode(F.sequence(first_block.cast("int"),
                                                      last_block.cast("int")))))
    k = fit_partitions(prices.sparkSession, partitions)
    return (rows.select("ticker", "block", "i", "n", "date", "log_return")
            .repartition(k, "ticker", "block")
            .groupBy("ticker", "block"))


WALK_FORWARD_COLUMNS = ["ticker", "date", "forecasted_vol", "omega", "alpha", "beta",
                        "persistence", "refit_day"]


def garch_walk_forward(prices: DataFrame, window: int = WINDOW, refit_every: int = 1,
                       **kw) -> DataFrame:
    """Walk-forward fit and one-day forecast per ticker and day."""
    return fit_walk_forward(prices, window, refit_every, **kw).select(*WALK_FORWARD_COLUMNS)


def garch_fit(prices: DataFrame, window: int = WINDOW, refit_every: int = 21, **kw) -> DataFrame:
    """Maximum-likelihood parameters of each refit window (omega in percent units)."""
    return (fit_walk_forward(prices, window, refit_every, **kw)
            .where(F.col("refit_day"))
            .select("ticker", "date", F.col("omega_pct").alias("omega"), "alpha", "beta",
                    "log_likelihood", "converged"))


def refit_interval_comparison(prices: DataFrame, intervals=(1, 5, 21),
                              window: int = WINDOW) -> DataFrame:
    """Forecast loss of walk-forward fits refitted every ``k`` days, per ticker.

    Every interval forecasts the same days (all rows after the first ``window``), so
    the losses compare like with like: MSE of the daily variance forecast against
    the squared return, and QLIKE. Fewer refits are cheaper; this prices the saving.
    """
    fits = None
    for k in intervals:
        part = (fit_walk_forward(prices, window, k)
                .select("ticker", "date", "forecasted_vol", "refit_day",
                        F.lit(int(k)).alias("refit_every")))
        fits = part if fits is None else fits.unionByName(part)
    joined = fits.join(prices.select("ticker", "date", "log_return"), ["ticker", "date"])
    v = F.col("forecasted_vol") * F.col("forecasted_vol") / F.lit(252.0)
    y = F.col("log_return") * F.col("log_return")
    return joined.groupBy("ticker", "refit_every").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("refit_day"), 1)).alias("n_fits"),
        F.avg((v - y) * (v - y)).alias("mse"),
        F.avg(F.when(v > 0, F.log(v) + y / v)).alias("qlike"))


def convergence_report(fits: DataFrame) -> DataFrame:
    """Per ticker, refits that stopped short of an optimum and the first such date."""
    failed = F.col("refit_day") & ~F.col("converged")
    return fits.groupBy("ticker").agg(
        F.count(F.when(F.col("refit_day"), F.lit(1))).alias("n_fits"),
        F.count(F.when(failed, F.lit(1))).alias("n_not_converged"),
        F.min(F.when(failed, F.col("date"))).alias("first_not_converged"))


# ---------------------------------------------------------------------------
# Evaluating stored parameters on their own windows.

#: Targets of a slice, and windows that a task lays out at once.
SLICE_TARGETS, EVALUATED_AT_ONCE = 2000, 1000

EVAL_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("forecasted_vol", T.DoubleType()),
])


def _eval_block_fn():
    def evaluate(series: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        if targets.empty:
            return pd.DataFrame({"run_id": pd.Series([], dtype="int64"), "date": [],
                                 "log_likelihood": [], "forecasted_vol": []})
        targets = targets.reset_index(drop=True)
        series = series.sort_values("i")
        i0 = int(series["i"].iloc[0])
        x2 = (series["log_return"].to_numpy(dtype=np.float64) * SCALE) ** 2
        out_ll = np.full(len(targets), np.nan)
        out_vol = np.full(len(targets), np.nan)
        # A window is copied for each target, so only some are laid out at once.
        for (W, _), part in targets.groupby(["window_size", targets.index // EVALUATED_AT_ONCE]):
            loc = part.index.to_numpy()
            views = np.lib.stride_tricks.sliding_window_view(x2, int(W))
            starts = part["as_of"].to_numpy() - int(W) + 1 - i0
            with np.errstate(all="ignore"):
                ll, h = garch_kernel.loglik(np.ascontiguousarray(views[starts].T),
                                            part["omega_pct"].to_numpy(),
                                            part["alpha"].to_numpy(), part["beta"].to_numpy())
            out_ll[loc] = ll
            out_vol[loc] = np.sqrt(h) / SCALE * SQRT_TRADING_DAYS
        return pd.DataFrame({"run_id": targets["run_id"].to_numpy(),
                             "date": targets["date"].to_numpy(),
                             "log_likelihood": out_ll, "forecasted_vol": out_vol})
    return evaluate


def evaluate_windows(numbered: DataFrame, targets: DataFrame, max_window: int,
                     block: int = TARGET_BLOCK_DAYS, partitions: int | None = None) -> DataFrame:
    """Likelihood and one-step forecast of stored parameters on their own windows.

    ``numbered`` is ``numbered_returns`` output. ``targets`` has ``run_id``, ``ticker``,
    ``date`` (unique together), ``as_of`` (position of the window's last return),
    ``window_size``, ``omega_pct``, ``alpha`` and ``beta``; only targets whose window
    fits (``as_of >= window_size - 1``) with non-NULL parameters are evaluated.
    Returns ``ticker, run_id, date, log_likelihood, forecasted_vol`` for those.

    Targets are grouped by ``(ticker, block of as_of)``; each series row is sent to
    the blocks whose windows can contain it and only to blocks that have targets, and
    series and targets meet in one cogrouped pandas UDF per block. A block with many
    targets is dealt into slices of about ``SLICE_TARGETS``, each with the block's series,
    so runs on one busy ticker spread over tasks.
    """
    blk = F.floor(F.col("as_of") / F.lit(block)).cast("int")
    valid = (targets.where((F.col("as_of") >= F.col("window_size") - 1)
                           & F.col("omega_pct").isNotNull() & F.col("alpha").isNotNull()
                           & F.col("beta").isNotNull())
             .withColumn("block", blk))
    needed = (valid.groupBy("ticker", "block").count()
              .select("ticker", "block", F.ceil(F.col("count") / SLICE_TARGETS).cast("int").alias("slices")))
    i = F.col("i")
    series = (numbered
              .withColumn("block", F.explode(F.sequence(
                  F.floor(i / F.lit(block)).cast("int"),
                  F.floor((i + F.lit(max_window - 1)) / F.lit(block)).cast("int"))))
              .join(needed, ["ticker", "block"])
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .select("ticker", "block", "slice", "i", "log_return"))
    valid = valid.join(needed, ["ticker", "block"]).withColumn(
        "slice", F.pmod(F.xxhash64("run_id", "date"), F.col("slices")).cast("int"))
    group = ["ticker", "block", "slice"]
    k = fit_partitions(numbered.sparkSession, partitions)
    left = series.repartition(k, *group).groupBy(*group)
    right = (valid.select(*group, "run_id", "date", "as_of", "window_size", "omega_pct", "alpha", "beta")
             .repartition(k, *group).groupBy(*group))
    schema = T.StructType([T.StructField("ticker", T.StringType())] + EVAL_SCHEMA.fields)

    def with_ticker(key, series_pdf, targets_pdf):
        out = _eval_block_fn()(series_pdf, targets_pdf)
        out.insert(0, "ticker", key[0])
        return out
    return left.cogroup(right).applyInPandas(with_ticker, schema)


def as_of_positions(numbered: DataFrame, keys: DataFrame) -> DataFrame:
    """For each distinct ``(ticker, date)`` of ``keys``, ``as_of``: the position of the
    ticker's last return dated strictly before ``date`` (NULL if none).

    An as-of lookup as one window: keys and returns are interleaved per ticker in date
    order (a key sorts before a return of the same date) and each key takes the
    running maximum position seen so far.
    """
    marks = keys.select("ticker", "date").distinct().select(
        "ticker", "date", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_pos"))
    rets = numbered.select("ticker", "date", F.lit(1).alias("_kind"),
                           F.col("i").cast("long").alias("_pos"))
    upto = (Window.partitionBy("ticker").orderBy(by_date(), "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marks.unionByName(rets)
            .withColumn("as_of", F.max("_pos").over(upto))
            .where(F.col("_kind") == 0)
            .select("ticker", "date", "as_of"))


WALK_FORWARD_WINDOWS_SQL = """
WITH w AS (
  SELECT ticker, date, row_number() OVER p AS rn,
         list(log_return) OVER (p ROWS BETWEEN 756 PRECEDING AND 1 PRECEDING) AS "window"
  FROM q WINDOW p AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, "window" FROM w WHERE rn > 756
"""

REFIT_SCHEDULE_SQL = """
WITH w AS (SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i FROM q)
SELECT ticker, date, CAST(i - 756 AS INTEGER) AS step, (i - 756) % 5 = 0 AS refit_day
FROM w WHERE i >= 756
"""

GARCH_FORECAST_FIXED_SQL = f"""
WITH w AS ({WALK_FORWARD_WINDOWS_SQL}),
x AS (SELECT ticker, date, list_transform("window", lambda r: r * 100) AS xs FROM w),
m AS (SELECT ticker, date, xs,
             list_reduce(xs, lambda acc, v: acc + v * v, 0.0::DOUBLE) / len(xs) AS m2 FROM x)
SELECT ticker, date,
       sqrt(list_reduce(xs, lambda h, v: 5e-2 + 1e-1 * v * v + 85e-2 * h,
                        5e-2 + (1e-1 + 85e-2) * m2)) / 100 * sqrt(252) AS forecasted_vol,
       5e-2 / 10000 AS omega, 1e-1 AS alpha, 85e-2 AS beta
FROM m
"""
