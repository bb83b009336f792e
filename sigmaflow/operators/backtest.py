"""Strategy versus buy-and-hold: daily returns, equity, drawdowns and risk ratios.

Daily rows are the forecast days that carry a traded weight and have a price row.
The buy-and-hold leg is the day's log return; the strategy's simple return is the
weight times the asset's, so its log return is ``ln(1 + weight * (e^r - 1))`` and is
NULL on a total loss (equity then stays flat, and the day still counts in
``n_days``). Sharpe ratios use daily log returns at a zero risk-free rate and the
annual return is geometric.

Plan shape: distinct forecasts are joined to the (tiny, broadcast) registry and
left-joined to prices on ``(ticker, date)``; one exchange on ``(run_id, ticker)``
then serves the lag, the running sum and running maximum windows and the final
aggregate, which all share that partitioning and date order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sigmaflow.functions.columns import (by_date, SQRT_TRADING_DAYS, annualized_return, calmar,
                                          count_if, sharpe)
from sigmaflow.operators import sizing
from sigmaflow.operators.sizing import RUN_KEYS

LEGS = ("bh", "strat")
ROLLING_DAYS = 252


def strategy_log_return(weight: Column, log_return: Column) -> Column:
    """``ln(1 + weight * simple_return)``; NULL when the position is wiped out."""
    growth = F.lit(1.0) + weight * (F.exp(log_return) - F.lit(1.0))
    return F.when(growth > 0, F.log(growth))


def _sized(forecasts: DataFrame, runs: DataFrame, run_ids: list[int] | None) -> DataFrame:
    f = forecasts
    if run_ids is not None:
        # A literal filter reaches the Parquet scan of the forecasts and the registry.
        f = f.where(F.col("run_id").isin(run_ids))
        runs = runs.where(F.col("run_id").isin(run_ids))
    # Partitioned like the prices table, so copy removal and the join to prices
    # share one exchange and the prices side (already hash-partitioned on
    # (ticker, date) by its own aggregate) needs none.
    return sizing.registered_forecasts(f, runs, by=("ticker", "date"))


def daily_rows(forecasts: DataFrame, runs: DataFrame, prices: DataFrame,
               run_ids: list[int] | None = None) -> DataFrame:
    """Per run and day: traded weight and the log returns of both legs.

    A day counts when it carries a weight and has a price row; without a return there, both
    legs are NULL.
    """
    f = _sized(forecasts, runs, run_ids)
    f = f.withColumn("weight_raw", sizing.raw_weight(F.col("forecasted_vol"),
                                                     F.col("target_vol"), F.col("weight_clip")))
    priced = f.join(prices.select("ticker", "date", F.col("log_return").alias("_r"), F.lit(True).alias("_priced")),
                    ["ticker", "date"], "left")
    lagged = sizing.lag_weights(priced)
    return (lagged.where(F.col("weight").isNotNull() & F.col("_priced"))
            .select("run_id", "ticker", "date", "weight",
                    F.col("_r").alias("bh_log_return"),
                    strategy_log_return(F.col("weight"), F.col("_r")).alias("strat_log_return")))


def with_equity(daily: DataFrame, keys=tuple(RUN_KEYS)) -> DataFrame:
    """Add growth of one unit for both legs: ``exp`` of the running sum of log returns.

    NULL strategy returns are skipped; equity is NULL until a first value is seen.
    """
    upto = (Window.partitionBy(*keys).orderBy(by_date())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("*", *[F.exp(F.sum(f"{leg}_log_return").over(upto)).alias(f"{leg}_equity")
                               for leg in LEGS])


def with_drawdowns(equity: DataFrame, keys=tuple(RUN_KEYS)) -> DataFrame:
    """Add ``equity / running peak - 1`` for both legs; the start is not a peak."""
    upto = (Window.partitionBy(*keys).orderBy(by_date())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return equity.select("*", *[
        (F.try_divide(F.col(f"{leg}_equity"), F.max(f"{leg}_equity").over(upto)) - F.lit(1.0))
        .alias(f"{leg}_drawdown") for leg in LEGS])


def scores(drawdowns: DataFrame, keys=tuple(RUN_KEYS)) -> DataFrame:
    """Counts, moments, deepest drawdowns and ratios per key, unrounded."""
    aggs = [F.count(F.lit(1)).alias("n_days"),
            count_if(F.col("strat_log_return").isNull() & F.col("bh_log_return").isNotNull()).alias("n_ruin_days")]
    for leg in LEGS:
        r = F.col(f"{leg}_log_return")
        aggs += [F.avg(r).alias(f"{leg}_mean"), F.stddev_samp(r).alias(f"{leg}_std"),
                 F.min(f"{leg}_drawdown").alias(f"{leg}_max_drawdown")]
    out = drawdowns.groupBy(*keys).agg(*aggs)
    for leg in LEGS:
        out = (out.withColumn(f"{leg}_sharpe", sharpe(F.col(f"{leg}_mean"), F.col(f"{leg}_std")))
               .withColumn(f"{leg}_annualized_return", annualized_return(F.col(f"{leg}_mean")))
               .withColumn(f"{leg}_calmar", calmar(F.col(f"{leg}_annualized_return"),
                                                   F.col(f"{leg}_max_drawdown"))))
    return out


def score_daily(daily: DataFrame, keys=tuple(RUN_KEYS)) -> DataFrame:
    return scores(with_drawdowns(with_equity(daily, keys), keys), keys)


METRIC_COLUMNS = ["n_days", "bh_sharpe", "strat_sharpe", "bh_max_drawdown", "strat_max_drawdown",
                  "bh_annualized_return", "strat_annualized_return", "bh_calmar", "strat_calmar"]


def return_stats(daily: DataFrame) -> DataFrame:
    """Per run: evaluated days, mean and deviation of both legs, total-loss days."""
    aggs = [F.count(F.lit(1)).alias("n_days")]
    for leg in LEGS:
        r = F.col(f"{leg}_log_return")
        aggs += [F.avg(r).alias(f"{leg}_mean"), F.stddev_samp(r).alias(f"{leg}_std")]
    aggs.append(count_if(F.col("strat_log_return").isNull() & F.col("bh_log_return").isNotNull()).alias("n_ruin_days"))
    return daily.groupBy(*RUN_KEYS).agg(*aggs)


def max_drawdown(drawdowns: DataFrame) -> DataFrame:
    """Deepest drawdown of both legs per run."""
    return drawdowns.groupBy(*RUN_KEYS).agg(
        F.min("bh_drawdown").alias("bh_max_drawdown"),
        F.min("strat_drawdown").alias("strat_max_drawdown"))


def risk_ratios(scored: DataFrame) -> DataFrame:
    return scored.select(*RUN_KEYS, "bh_sharpe", "strat_sharpe", "bh_annualized_return",
                         "strat_annualized_return", "bh_calmar", "strat_calmar")


def backtest_report(scored: DataFrame, runs: DataFrame, run_id: int | None,
                    digits: int = 4) -> DataFrame:
    """One rounded row for one run; a run without daily rows gives 0 days and NULLs."""
    spark = runs.sparkSession
    if run_id is None:
        return spark.createDataFrame([], _report_schema())
    one = runs.where(F.col("run_id") == F.lit(run_id)).select("run_id").limit(1)
    metrics = scored.where(F.col("run_id") == F.lit(run_id)).groupBy("run_id").agg(
        *[F.first(c).alias(c) for c in METRIC_COLUMNS])
    joined = one.join(metrics, "run_id", "left")
    return joined.select(
        "run_id", F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        *[F.round(c, digits).alias(c) for c in METRIC_COLUMNS[1:]])


def _report_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("run_id", T.LongType()),
                         T.StructField("n_days", T.LongType())] +
                        [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS[1:]])


def backtest_all_runs(scored: DataFrame) -> DataFrame:
    return scored.select("run_id", "ticker", *METRIC_COLUMNS)


def run_leaderboard(all_runs: DataFrame, runs: DataFrame, top: int = 3) -> DataFrame:
    """Best ``top`` runs of each ticker by strategy Sharpe (ties to the lower run id).

    ``row_number`` with a rank filter is planned as a group limit before the
    exchange, so no ticker's runs are gathered beyond the top candidates.
    """
    ranked = (all_runs.where(F.col("strat_sharpe").isNotNull())
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("ticker").orderBy(F.desc("strat_sharpe"), "run_id")))
              .where(F.col("rank") <= top))
    return (ranked.join(runs.select("run_id", "window_size", "refit_every"), "run_id", "left")
            .select("ticker", F.col("rank").cast("int").alias("rank"), "run_id", "strat_sharpe",
                    "bh_sharpe", "strat_max_drawdown", "window_size", "refit_every"))


SWEEP_TARGETS = (0.05, 0.10, 0.15, 0.20)
SWEEP_CLIPS = (1.0, 1.5, 2.0)


def vol_target_sweep(forecasts: DataFrame, runs: DataFrame, prices: DataFrame,
                     targets=SWEEP_TARGETS, clips=SWEEP_CLIPS) -> DataFrame:
    """Strategy metrics of every run under every (target, cap) pair of a grid.

    The traded weight depends on the previous day's forecast and the pair only, so
    the lag is taken once and each daily row fans out over the grid after the
    exchange; the grid's windows share the ``(run_id, ticker)`` partitioning.
    """
    f = (sizing.distinct_forecasts(forecasts, by=("ticker", "date"))
         .join(runs.select("run_id"), "run_id", "inner"))
    priced = f.join(prices.select("ticker", "date", F.col("log_return").alias("_r")),
                    ["ticker", "date"], "left")
    by_run = Window.partitionBy(*RUN_KEYS).orderBy(by_date())
    lagged = priced.select("run_id", "ticker", "date", "_r",
                           F.lag("forecasted_vol").over(by_run).alias("_fv"),
                           F.lag("date").over(by_run).isNotNull().alias("_has_prev"))
    grid = F.array(*[F.struct(F.lit(float(t)).alias("target_vol"), F.lit(float(c)).alias("weight_clip"))
                     for t in targets for c in clips])
    rows = (lagged.where(F.col("_has_prev") & F.col("_r").isNotNull())
            .withColumn("_g", F.explode(grid))
            .select("run_id", "ticker", "date", "_r", "_fv", "_g.target_vol", "_g.weight_clip"))
    weight = sizing.raw_weight(F.col("_fv"), F.col("target_vol"), F.col("weight_clip"))
    keys = ("run_id", "ticker", "target_vol", "weight_clip")
    daily = rows.select(*keys, "date", F.col("_r").alias("bh_log_return"),
                        strategy_log_return(weight, F.col("_r")).alias("strat_log_return"))
    scored = score_daily(daily, keys)
    return scored.select("run_id", "target_vol", "weight_clip", "n_days", "strat_sharpe",
                         "strat_max_drawdown", "strat_annualized_return", "strat_calmar")


def naive_daily_rows(naive: DataFrame, target_vol: float = sizing.DEFAULT_TARGET_VOL,
                     weight_clip: float = sizing.DEFAULT_WEIGHT_CLIP) -> DataFrame:
    """Daily rows per ticker when yesterday's realized volatility is the forecast."""
    w = naive.select("ticker", "date", "log_return",
                     sizing.raw_weight(F.col("naive_vol"), F.lit(target_vol), F.lit(weight_clip))
                     .alias("weight_raw"))
    lagged = sizing.lag_weights(w, keys=("ticker",))
    return (lagged.where(F.col("weight").isNotNull())
            .select("ticker", "date", "weight", F.col("log_return").alias("bh_log_return"),
                    strategy_log_return(F.col("weight"), F.col("log_return"))
                    .alias("strat_log_return")))


def naive_forecast_backtest(naive: DataFrame) -> DataFrame:
    scored = score_daily(naive_daily_rows(naive), keys=("ticker",))
    return scored.select("ticker", *METRIC_COLUMNS)


def rolling_sharpe(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing ``days``-row Sharpe ratio of both legs, from the ``days``-th row on."""
    by_run = Window.partitionBy(*RUN_KEYS).orderBy(by_date())
    frame = by_run.rowsBetween(1 - days, 0)
    cols = [F.row_number().over(by_run).alias("_rn")]
    for leg in LEGS:
        r = F.col(f"{leg}_log_return")
        cols.append(sharpe(F.avg(r).over(frame), F.stddev_samp(r).over(frame))
                    .alias(f"{leg}_sharpe_{days}"))
    return (daily.select(*RUN_KEYS, "date", *cols).where(F.col("_rn") >= days)
            .drop("_rn"))


def monthly_returns(daily: DataFrame) -> DataFrame:
    """Calendar-month returns of both legs per run."""
    month = F.trunc("date", "month").alias("month")
    return (daily.groupBy(*RUN_KEYS, month).agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.exp(F.sum("bh_log_return")) - 1).alias("bh_return"),
        (F.exp(F.coalesce(F.sum("strat_log_return"), F.lit(0.0))) - 1).alias("strat_return")))


def annual_performance(drawdowns: DataFrame) -> DataFrame:
    """Per run and calendar year: return, volatility, Sharpe and deepest drawdown."""
    year = F.year("date").alias("year")
    aggs = [F.count(F.lit(1)).alias("n_days")]
    for leg in LEGS:
        r = F.col(f"{leg}_log_return")
        aggs += [(F.exp(F.sum(r)) - 1).alias(f"{leg}_return"),
                 (F.stddev_samp(r) * F.lit(SQRT_TRADING_DAYS)).alias(f"{leg}_vol"),
                 sharpe(F.avg(r), F.stddev_samp(r)).alias(f"{leg}_sharpe"),
                 F.min(f"{leg}_drawdown").alias(f"{leg}_max_drawdown")]
    out = drawdowns.groupBy(*RUN_KEYS, year).agg(*aggs)
    return out.select(*RUN_KEYS, F.col("year").cast("int").alias("year"), "n_days",
                      "bh_return", "strat_return", "bh_vol", "strat_vol", "bh_sharpe",
                      "strat_sharpe", "bh_max_drawdown", "strat_max_drawdown")


def drawdown_episodes(drawdowns: DataFrame) -> DataFrame:
    """Strategy drawdown episodes: peak, trough, recovery, depth and length.

    Gaps and islands: a running count of rows at the peak labels each maximal run of
    rows below it; neighbouring rows come from ``lag`` and ``lead`` in the same window.
    """
    by_run = Window.partitionBy(*RUN_KEYS).orderBy(by_date())
    upto = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dd = F.col("strat_drawdown")
    under = F.coalesce(dd < 0, F.lit(False))
    marked = drawdowns.select(
        *RUN_KEYS, "date", dd,
        under.alias("_under"),
        F.sum(F.when(under, 0).otherwise(1)).over(upto).alias("_episode"),
        F.lag("date").over(by_run).alias("_prev_date"),
        F.lead("date").over(by_run).alias("_next_date"),
        F.lead(dd).over(by_run).alias("_next_dd"))
    episodes = marked.where("_under").groupBy(*RUN_KEYS, "_episode").agg(
        F.min("date").alias("_start"),
        F.min_by(F.coalesce(F.col("_prev_date"), F.col("date")), F.col("date")).alias("peak_date"),
        F.min_by(F.col("date"), F.struct(dd, F.col("date"))).alias("trough_date"),
        F.min(dd).alias("depth"),
        F.max_by(F.when(F.col("_next_dd") == 0, F.col("_next_date")), F.col("date"))
        .alias("recovery_date"),
        F.count(F.lit(1)).alias("n_days"))
    return episodes.select(*RUN_KEYS, "peak_date", "trough_date", "recovery_date", "depth",
                           "n_days")


def forecast_loss_report(forecasts: DataFrame, runs: DataFrame, prices: DataFrame,
                         naive: DataFrame) -> DataFrame:
    """Forecast accuracy against squared returns (MSE and QLIKE), and the naive forecast's."""
    f = (sizing.registered_forecasts(forecasts, runs, by=("ticker", "date"))
         .where(F.col("forecasted_vol") > 0)
         .join(prices.select("ticker", "date", "log_return"), ["ticker", "date"], "inner")
         .join(naive.where(F.col("naive_vol") > 0).select("ticker", "date", "naive_vol"),
               ["ticker", "date"], "left"))
    y = F.col("log_return") * F.col("log_return")
    v = F.col("forecasted_vol") * F.col("forecasted_vol") / F.lit(252.0)
    nv = F.col("naive_vol") * F.col("naive_vol") / F.lit(252.0)
    return f.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg((v - y) * (v - y)).alias("mse"),
        F.avg(F.log(v) + y / v).alias("qlike"),
        F.count("naive_vol").alias("n_naive_days"),
        F.avg((nv - y) * (nv - y)).alias("naive_mse"),
        F.avg(F.log(nv) + y / nv).alias("naive_qlike"))


def forecast_coverage(forecasts: DataFrame, runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Calibration of each run's forecasts: how often the day's move stays inside the
    forecast's one- and two-sigma daily band (about 68% and 95% for a calibrated
    Gaussian forecast), on forecast days with a positive forecast and a price."""
    f = (sizing.registered_forecasts(forecasts, runs, by=("ticker", "date"))
         .where(F.col("forecasted_vol") > 0)
         .join(prices.select("ticker", "date", "log_return"), ["ticker", "date"], "inner"))
    sigma = F.col("forecasted_vol") / F.lit(SQRT_TRADING_DAYS)
    move = F.abs("log_return")
    n = F.count(F.lit(1))
    return f.groupBy("run_id").agg(
        n.alias("n_days"),
        (count_if(move <= sigma) / n).alias("share_within_1sd"),
        (count_if(move <= 2 * sigma) / n).alias("share_within_2sd"),
        F.avg(move / sigma).alias("mean_abs_z"))


def run_coverage(forecasts: DataFrame, runs: DataFrame, prices: DataFrame,
                 daily: DataFrame) -> DataFrame:
    """Per registered run: forecast days, those with a price of the run's ticker, and
    those evaluated after the lag."""
    f = (forecasts.select("run_id", "date").distinct()
         .join(runs.select("run_id", "ticker"), "run_id", "inner"))
    priced = f.join(prices.select("ticker", "date", F.lit(True).alias("_p")),
                    ["ticker", "date"], "left")
    per_run = priced.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_forecasts"),
                                           F.count("_p").alias("n_priced"))
    evaluated = daily.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_evaluated"),
                                            F.min("date").alias("first_evaluated"))
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .join(evaluated, "run_id", "left")
            .select("run_id",
                    F.coalesce("n_forecasts", F.lit(0)).cast("bigint").alias("n_forecasts"),
                    F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"),
                    F.coalesce("n_evaluated", F.lit(0)).cast("bigint").alias("n_evaluated"),
                    "first_evaluated"))


# The backtest queries as DuckDB SQL, for tests. ``q`` is the prices table and ``lw`` the
# lagged weights.
DAILY_ROWS_SQL = """
SELECT lw.run_id, lw.ticker, lw.date, lw.weight, q.log_return AS bh_log_return,
       CASE WHEN 1 + lw.weight * (exp(q.log_return) - 1) > 0
            THEN ln(1 + lw.weight * (exp(q.log_return) - 1)) END AS strat_log_return
FROM lw JOIN q ON lw.ticker = q.ticker AND lw.date = q.date
WHERE lw.weight IS NOT NULL
"""

EQUITY_SQL = """
SELECT *, exp(sum(bh_log_return) OVER w) AS bh_equity, exp(sum(strat_log_return) OVER w) AS strat_equity
FROM daily
WINDOW w AS (PARTITION BY run_id, ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DRAWDOWNS_SQL = f"""
SELECT *, bh_equity / max(bh_equity) OVER w - 1 AS bh_drawdown,
       strat_equity / max(strat_equity) OVER w - 1 AS strat_drawdown
FROM ({EQUITY_SQL})
WINDOW w AS (PARTITION BY run_id, ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SCORES_SQL = f"""
WITH d AS ({DRAWDOWNS_SQL}),
s AS (
  SELECT run_id, ticker, count(*) AS n_days,
         avg(bh_log_return) AS bh_mean, stddev_samp(bh_log_return) AS bh_std,
         avg(strat_log_return) AS strat_mean, stddev_samp(strat_log_return) AS strat_std,
         count(*) FILTER (WHERE strat_log_return IS NULL) AS n_ruin_days,
         min(bh_drawdown) AS bh_max_drawdown, min(strat_drawdown) AS strat_max_drawdown
  FROM d GROUP BY run_id, ticker
)
SELECT *,
       CASE WHEN bh_std <> 0 THEN bh_mean / bh_std * sqrt(252) END AS bh_sharpe,
       CASE WHEN strat_std <> 0 THEN strat_mean / strat_std * sqrt(252) END AS strat_sharpe,
       exp(252 * bh_mean) - 1 AS bh_annualized_return,
       exp(252 * strat_mean) - 1 AS strat_annualized_return,
       CASE WHEN bh_max_drawdown <> 0 THEN (exp(252 * bh_mean) - 1) / abs(bh_max_drawdown) END
         AS bh_calmar,
       CASE WHEN strat_max_drawdown <> 0
            THEN (exp(252 * strat_mean) - 1) / abs(strat_max_drawdown) END AS strat_calmar
FROM s
"""

STRATEGY_DAILY_RETURNS_SQL = "SELECT * FROM daily"

EQUITY_CURVES_SQL = f"SELECT run_id, ticker, date, bh_equity, strat_equity FROM ({EQUITY_SQL})"

DRAWDOWNS_OUT_SQL = f"SELECT run_id, ticker, date, bh_drawdown, strat_drawdown FROM ({DRAWDOWNS_SQL})"

RETURN_STATS_SQL = f"""
SELECT run_id, ticker, n_days, bh_mean, bh_std, strat_mean, strat_std, n_ruin_days FROM ({SCORES_SQL})
"""

MAX_DRAWDOWN_SQL = f"SELECT run_id, ticker, bh_max_drawdown, strat_max_drawdown FROM ({SCORES_SQL})"

RISK_RATIOS_SQL = f"""
SELECT run_id, ticker, bh_sharpe, strat_sharpe, bh_annualized_return, strat_annualized_return,
       bh_calmar, strat_calmar FROM ({SCORES_SQL})
"""

BACKTEST_ALL_RUNS_SQL = f"""
SELECT run_id, ticker, n_days, bh_sharpe, strat_sharpe, bh_max_drawdown, strat_max_drawdown,
       bh_annualized_return, strat_annualized_return, bh_calmar, strat_calmar FROM ({SCORES_SQL})
"""

BACKTEST_REPORT_SQL = f"""
WITH s AS ({SCORES_SQL}),
top AS (SELECT max(run_id) AS run_id FROM backtest_runs)
SELECT top.run_id, coalesce(s.n_days, 0)::BIGINT AS n_days,
       round(bh_sharpe, 4) + 0e0 AS bh_sharpe, round(strat_sharpe, 4) + 0e0 AS strat_sharpe,
       round(bh_max_drawdown, 4) + 0e0 AS bh_max_drawdown,
       round(strat_max_drawdown, 4) + 0e0 AS strat_max_drawdown,
       round(bh_annualized_return, 4) + 0e0 AS bh_annualized_return,
       round(strat_annualized_return, 4) + 0e0 AS strat_annualized_return,
       round(bh_calmar, 4) + 0e0 AS bh_calmar, round(strat_calmar, 4) + 0e0 AS strat_calmar
FROM top LEFT JOIN s ON s.run_id = top.run_id
WHERE top.run_id IS NOT NULL
"""

RUN_LEADERBOARD_SQL = f"""
WITH s AS ({SCORES_SQL}),
r AS (
  SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY strat_sharpe DESC, run_id) AS rank,
         run_id, strat_sharpe, bh_sharpe, strat_max_drawdown
  FROM s WHERE strat_sharpe IS NOT NULL
)
SELECT r.ticker, r.rank::INTEGER AS rank, r.run_id, strat_sharpe, bh_sharpe, strat_max_drawdown,
       b.window_size, b.refit_every
FROM r LEFT JOIN backtest_runs b USING (run_id) WHERE r.rank <= 3
"""

MONTHLY_RETURNS_SQL = """
SELECT run_id, ticker, date_trunc('month', date)::DATE AS month, count(*) AS n_days,
       exp(sum(bh_log_return)) - 1 AS bh_return,
       exp(coalesce(sum(strat_log_return), 0)) - 1 AS strat_return
FROM daily GROUP BY ALL
"""

ANNUAL_PERFORMANCE_SQL = f"""
SELECT run_id, ticker, year(date)::INTEGER AS year, count(*) AS n_days,
       exp(sum(bh_log_return)) - 1 AS bh_return, exp(sum(strat_log_return)) - 1 AS strat_return,
       stddev_samp(bh_log_return) * sqrt(252) AS bh_vol,
       stddev_samp(strat_log_return) * sqrt(252) AS strat_vol,
       CASE WHEN stddev_samp(bh_log_return) <> 0
            THEN avg(bh_log_return) / stddev_samp(bh_log_return) * sqrt(252) END AS bh_sharpe,
       CASE WHEN stddev_samp(strat_log_return) <> 0
            THEN avg(strat_log_return) / stddev_samp(strat_log_return) * sqrt(252) END AS strat_sharpe,
       min(bh_drawdown) AS bh_max_drawdown, min(strat_drawdown) AS strat_max_drawdown
FROM ({DRAWDOWNS_SQL}) GROUP BY run_id, ticker, year(date)
"""

ROLLING_SHARPE_SQL = """
WITH r AS (
  SELECT run_id, ticker, date, row_number() OVER p AS rn,
         avg(bh_log_return) OVER f AS bm, stddev_samp(bh_log_return) OVER f AS bs,
         avg(strat_log_return) OVER f AS sm, stddev_samp(strat_log_return) OVER f AS ss
  FROM daily
  WINDOW p AS (PARTITION BY run_id, ticker ORDER BY date),
         f AS (PARTITION BY run_id, ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT run_id, ticker, date,
       CASE WHEN bs <> 0 THEN bm / bs * sqrt(252) END AS bh_sharpe_252,
       CASE WHEN ss <> 0 THEN sm / ss * sqrt(252) END AS strat_sharpe_252
FROM r WHERE rn >= 252
"""

DRAWDOWN_EPISODES_SQL = f"""
WITH d AS ({DRAWDOWNS_SQL}),
m AS (
  SELECT run_id, ticker, date, strat_drawdown AS dd, coalesce(strat_drawdown < 0, false) AS under,
         sum(CASE WHEN coalesce(strat_drawdown < 0, false) THEN 0 ELSE 1 END) OVER
           (PARTITION BY run_id, ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS episode,
         lag(date) OVER w AS prev_date, lead(date) OVER w AS next_date, lead(strat_drawdown) OVER w AS next_dd
  FROM d WINDOW w AS (PARTITION BY run_id, ticker ORDER BY date)
)
SELECT run_id, ticker, arg_min(coalesce(prev_date, date), date) AS peak_date,
       arg_min(date, (dd, date)) AS trough_date,
       arg_max_null(CASE WHEN next_dd = 0 THEN next_date END, date) AS recovery_date,
       min(dd) AS depth, count(*) AS n_days
FROM m WHERE under GROUP BY run_id, ticker, episode
"""

VOL_TARGET_SWEEP_SQL = """
WITH f AS (SELECT DISTINCT v.* FROM vol_forecasts v JOIN backtest_runs r USING (run_id)),
p AS (
  SELECT f.run_id, f.ticker, f.date, q.log_return AS r,
         lag(f.forecasted_vol) OVER w AS fv, lag(f.date) OVER w IS NOT NULL AS has_prev
  FROM f LEFT JOIN q ON f.ticker = q.ticker AND f.date = q.date
  WINDOW w AS (PARTITION BY f.run_id, f.ticker ORDER BY f.date)
),
g AS (SELECT * FROM (VALUES (5e-2), (1e-1), (15e-2), (2e-1)) t(target_vol),
                    (VALUES (1e0), (15e-1), (2e0)) c(weight_clip)),
x AS (
  SELECT p.*, g.target_vol, g.weight_clip,
         CASE WHEN fv IS NULL OR fv = 0 THEN g.weight_clip ELSE least(g.target_vol / fv, g.weight_clip) END
           AS weight
  FROM p, g WHERE has_prev AND r IS NOT NULL
),
d AS (
  SELECT run_id, ticker, target_vol, weight_clip, date,
         CASE WHEN 1 + weight * (exp(r) - 1) > 0 THEN ln(1 + weight * (exp(r) - 1)) END AS s
  FROM x
),
e AS (
  SELECT *, exp(sum(s) OVER w) AS eq
  FROM d WINDOW w AS (PARTITION BY run_id, ticker, target_vol, weight_clip ORDER BY date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dd AS (
  SELECT *, eq / max(eq) OVER w - 1 AS dd
  FROM e WINDOW w AS (PARTITION BY run_id, ticker, target_vol, weight_clip ORDER BY date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
a AS (
  SELECT run_id, target_vol, weight_clip, count(*) AS n_days, avg(s) AS m, stddev_samp(s) AS sd,
         min(dd) AS mdd
  FROM dd GROUP BY run_id, ticker, target_vol, weight_clip
)
SELECT run_id, target_vol, weight_clip, n_days,
       CASE WHEN sd <> 0 THEN m / sd * sqrt(252) END AS strat_sharpe, mdd AS strat_max_drawdown,
       exp(252 * m) - 1 AS strat_annualized_return,
       CASE WHEN mdd <> 0 THEN (exp(252 * m) - 1) / abs(mdd) END AS strat_calmar
FROM a
"""

NAIVE_DAILY_SQL = """
WITH w AS (
  SELECT ticker, date, log_return,
         CASE WHEN naive_vol IS NULL OR naive_vol = 0 THEN 15e-1 ELSE least(1e-1 / naive_vol, 15e-1) END
           AS weight_raw
  FROM naive
), l AS (
  SELECT *, lag(weight_raw) OVER (PARTITION BY ticker ORDER BY date) AS weight FROM w
)
SELECT 0 AS run_id, ticker, date, weight, log_return AS bh_log_return,
       CASE WHEN 1 + weight * (exp(log_return) - 1) > 0 THEN ln(1 + weight * (exp(log_return) - 1)) END
         AS strat_log_return
FROM l WHERE weight IS NOT NULL
"""

NAIVE_FORECAST_BACKTEST_SQL = f"""
WITH naive_daily AS ({NAIVE_DAILY_SQL}),
s AS ({SCORES_SQL.replace("FROM daily", "FROM naive_daily")})
SELECT ticker, n_days, bh_sharpe, strat_sharpe, bh_max_drawdown, strat_max_drawdown,
       bh_annualized_return, strat_annualized_return, bh_calmar, strat_calmar FROM s
"""

PORTFOLIO_BACKTEST_SQL = f"""
WITH naive_daily AS ({NAIVE_DAILY_SQL}),
p AS (
  SELECT date, count(*) AS n_positions, avg(weight * (exp(bh_log_return) - 1)) AS g
  FROM naive_daily GROUP BY date
), r AS (
  SELECT date, n_positions, CASE WHEN 1 + g > 0 THEN ln(1 + g) END AS port_return FROM p
), e AS (
  SELECT *, sum(port_return) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lvl FROM r
)
SELECT date, n_positions, port_return, exp(lvl) AS equity,
       exp(lvl - max(lvl) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1
         AS drawdown
FROM e
"""

FORECAST_LOSS_REPORT_SQL = """
WITH f AS (SELECT DISTINCT v.* FROM vol_forecasts v JOIN backtest_runs r USING (run_id)
           WHERE v.forecasted_vol > 0),
j AS (
  SELECT f.run_id, f.forecasted_vol * f.forecasted_vol / 252 AS v, q.log_return * q.log_return AS y,
         CASE WHEN n.naive_vol > 0 THEN n.naive_vol * n.naive_vol / 252 END AS nv
  FROM f JOIN q ON f.ticker = q.ticker AND f.date = q.date
  LEFT JOIN naive n ON f.ticker = n.ticker AND f.date = n.date
)
SELECT run_id, count(*) AS n_days, avg((v - y) * (v - y)) AS mse, avg(ln(v) + y / v) AS qlike,
       count(nv) AS n_naive_days, avg((nv - y) * (nv - y)) AS naive_mse, avg(ln(nv) + y / nv) AS naive_qlike
FROM j GROUP BY run_id
"""

RUN_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT run_id, date FROM vol_forecasts),
c AS (
  SELECT r.run_id, count(f.date) AS n_forecasts, count(q.date) AS n_priced
  FROM backtest_runs r LEFT JOIN f USING (run_id)
  LEFT JOIN q ON q.ticker = r.ticker AND q.date = f.date
  GROUP BY r.run_id
), e AS (SELECT run_id, count(*) AS n_evaluated, min(date) AS first_evaluated FROM daily GROUP BY run_id)
SELECT c.run_id, n_forecasts, n_priced, coalesce(n_evaluated, 0) AS n_evaluated, first_evaluated
FROM c LEFT JOIN e USING (run_id)
"""

FORECAST_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT v.* FROM vol_forecasts v JOIN backtest_runs r USING (run_id)
           WHERE v.forecasted_vol > 0),
j AS (
  SELECT f.run_id, abs(q.log_return) AS m, f.forecasted_vol / sqrt(252) AS sd
  FROM f JOIN q ON f.ticker = q.ticker AND f.date = q.date
)
SELECT run_id, count(*) AS n_days,
       (count(*) FILTER (WHERE m <= sd))::DOUBLE / count(*) AS share_within_1sd,
       (count(*) FILTER (WHERE m <= 2 * sd))::DOUBLE / count(*) AS share_within_2sd,
       avg(m / sd) AS mean_abs_z
FROM j GROUP BY run_id
"""

RUN_STORE_METRICS_SQL = f"""
WITH top AS (SELECT max(run_id) AS run_id FROM backtest_runs),
s AS (SELECT * FROM ({SCORES_SQL}) WHERE run_id = (SELECT run_id FROM top))
SELECT b.*, s.strat_sharpe AS sharpe_ratio, s.strat_max_drawdown AS max_drawdown,
       s.strat_calmar AS calmar_ratio
FROM backtest_runs b LEFT JOIN s ON s.run_id = b.run_id
"""
