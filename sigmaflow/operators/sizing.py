"""Volatility-targeted position sizing from stored forecasts.

Each forecast day's raw weight is ``min(target_vol / forecasted_vol, weight_clip)``;
a missing or zero forecast gets the cap (``least`` skips NULL), and there is no
lower bound. The traded weight is the raw weight of the previous forecast day, so
a position uses only information from before its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sigmaflow.functions.columns import by_date, count_if

DEFAULT_TARGET_VOL = 0.10
DEFAULT_WEIGHT_CLIP = 1.5
POSITION_LAG = 1
RUN_KEYS = ["run_id", "ticker"]


def distinct_forecasts(forecasts: DataFrame, by: tuple[str, ...] | None = None) -> DataFrame:
    """Stored forecasts with exact copies removed (copies share their key).

    ``by`` names the key of the next operator (a window or aggregate per run, or the
    join to prices on ``(ticker, date)``): partitioning on it first lets the copy
    removal and that operator share one exchange. A run's forecasts are bounded by
    the calendar, so partitioning by run never concentrates data.
    """
    if by:
        forecasts = forecasts.repartition(*by)
    return forecasts.dropDuplicates(["run_id", "ticker", "date"])


def run_sizing(runs: DataFrame, target_vol: float = DEFAULT_TARGET_VOL,
               weight_clip: float = DEFAULT_WEIGHT_CLIP) -> DataFrame:
    """Each run's target volatility and cap, with defaults where not yet recorded."""
    return runs.select("run_id",
                       F.coalesce("target_vol", F.lit(target_vol)).alias("target_vol"),
                       F.coalesce("weight_clip", F.lit(weight_clip)).alias("weight_clip"))


def raw_weight(forecast: Column, target: Column, clip: Column) -> Column:
    """``least(target / forecast, clip)``; the cap when the forecast is NULL or zero."""
    return F.when(forecast.isNull() | (forecast == 0), clip).otherwise(
        F.least(F.try_divide(target, forecast), clip))


def registered_forecasts(forecasts: DataFrame, runs: DataFrame,
                         by: tuple[str, ...] | None = tuple(RUN_KEYS)) -> DataFrame:
    """Distinct forecasts of registered runs with their target volatility and cap.

    The registry has one row per run and is tiny; the planner broadcasts it on its
    measured size and falls back to a shuffle join beyond the threshold.
    """
    return distinct_forecasts(forecasts, by).join(run_sizing(runs), "run_id", "inner")


def vol_target_weights(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw weights of every registered forecast day."""
    f = registered_forecasts(forecasts, runs)
    return f.select("run_id", "ticker", "date", "forecasted_vol", "target_vol", "weight_clip",
                    raw_weight(F.col("forecasted_vol"), F.col("target_vol"),
                               F.col("weight_clip")).alias("weight_raw"))


def lag_weights(weights: DataFrame, keys=tuple(RUN_KEYS), lag: int = POSITION_LAG) -> DataFrame:
    """Add ``weight``: the ``weight_raw`` of ``lag`` rows earlier in date order per key."""
    by_run = Window.partitionBy(*keys).orderBy(by_date())
    return weights.withColumn("weight", F.lag("weight_raw", lag).over(by_run))


def lagged_weights(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw and traded weights of every registered forecast day."""
    return (lag_weights(vol_target_weights(forecasts, runs))
            .select("run_id", "ticker", "date", "forecasted_vol", "weight_raw", "weight"))


def weights_preview(lagged: DataFrame, run_id: int | None, n: int = 5) -> DataFrame:
    """The first ``n`` forecast days of one run (a top-k report: the limit is the feature)."""
    rows = lagged.where(F.col("run_id") == F.lit(run_id)) if run_id is not None \
        else lagged.limit(0)
    return (rows.orderBy(by_date(), "ticker").limit(n)
            .select("date", "forecasted_vol", "weight_raw", "weight"))


def cap_usage(weights: DataFrame) -> DataFrame:
    """How often the cap binds, and how often a missing or zero forecast forced it."""
    fv = F.col("forecasted_vol")
    n_rows = F.count(F.lit(1))
    capped = count_if(F.col("weight_raw") == F.col("weight_clip"))
    return weights.groupBy("run_id").agg(
        n_rows.alias("n_rows"),
        capped.alias("n_capped"),
        count_if(fv.isNull() | (fv == 0)).alias("n_forced"),
        (capped / n_rows).alias("share_capped"))


def weight_turnover(lagged: DataFrame) -> DataFrame:
    """Day-to-day change of the traded weight per run: a trading-activity proxy."""
    by_run = Window.partitionBy(*RUN_KEYS).orderBy(by_date())
    traded = lagged.where(F.col("weight").isNotNull())
    step = F.abs(F.col("weight") - F.lag("weight").over(by_run))
    return (traded.select(*RUN_KEYS, "weight", step.alias("_step"))
            .groupBy(*RUN_KEYS).agg(
                F.count(F.lit(1)).alias("n_days"),
                F.avg("weight").alias("mean_weight"),
                F.coalesce(F.sum("_step"), F.lit(0.0)).alias("turnover"),
                F.max("_step").alias("max_step")))


REGISTERED_FORECASTS_SQL = """
SELECT DISTINCT f.run_id, f.ticker, f.date, f.forecasted_vol, f.omega, f.alpha, f.beta, f.refit_day,
       coalesce(r.target_vol, 1e-1) AS t, coalesce(r.weight_clip, 15e-1) AS c
FROM vol_forecasts f JOIN backtest_runs r USING (run_id)
"""

VOL_TARGET_WEIGHTS_SQL = f"""
WITH f AS ({REGISTERED_FORECASTS_SQL})
SELECT run_id, ticker, date, forecasted_vol, t AS target_vol, c AS weight_clip,
       CASE WHEN forecasted_vol IS NULL OR forecasted_vol = 0 THEN c
            ELSE least(t / forecasted_vol, c) END AS weight_raw
FROM f
"""

LAGGED_WEIGHTS_SQL = f"""
WITH w AS ({VOL_TARGET_WEIGHTS_SQL})
SELECT run_id, ticker, date, forecasted_vol, weight_raw,
       lag(weight_raw) OVER (PARTITION BY run_id, ticker ORDER BY date) AS weight
FROM w
"""

WEIGHTS_PREVIEW_SQL = f"""
WITH l AS ({LAGGED_WEIGHTS_SQL})
SELECT date, forecasted_vol, weight_raw, weight FROM l
WHERE run_id = (SELECT max(run_id) FROM backtest_runs)
ORDER BY date, ticker LIMIT 5
"""

CAP_USAGE_SQL = f"""
WITH w AS ({VOL_TARGET_WEIGHTS_SQL})
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (WHERE weight_raw = weight_clip) AS n_capped,
       count(*) FILTER (WHERE forecasted_vol IS NULL OR forecasted_vol = 0) AS n_forced,
       (count(*) FILTER (WHERE weight_raw = weight_clip))::DOUBLE / count(*) AS share_capped
FROM w GROUP BY run_id
"""

WEIGHT_TURNOVER_SQL = f"""
WITH l AS ({LAGGED_WEIGHTS_SQL}),
t AS (
  SELECT run_id, ticker, weight,
         abs(weight - lag(weight) OVER (PARTITION BY run_id, ticker ORDER BY date)) AS step
  FROM l WHERE weight IS NOT NULL
)
SELECT run_id, ticker, count(*) AS n_days, avg(weight) AS mean_weight,
       coalesce(sum(step), 0.0) AS turnover, max(step) AS max_step
FROM t GROUP BY run_id, ticker
"""
