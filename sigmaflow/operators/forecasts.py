"""Reports on stored walk-forward forecasts, and evaluation of their stored parameters.

Reports run on distinct forecast rows (exact copies removed) and include forecasts
whose run is missing from the registry, unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sigmaflow.functions.columns import by_date, count_if
from sigmaflow.operators import garch
from sigmaflow.operators.sizing import distinct_forecasts



def persistence():
    """``alpha + beta``: how long a variance shock lasts; 1 or more is explosive."""
    return F.col("alpha") + F.col("beta")


def nonstationary_dates(forecasts: DataFrame) -> DataFrame:
    """Forecast days whose persistence ``alpha + beta`` is at or above one."""
    return (distinct_forecasts(forecasts, by=("run_id",))
            .select("run_id", "ticker", "date", "alpha", "beta", persistence().alias("persistence"))
            .where(F.col("persistence") >= 1.0))


def garch_report(forecasts: DataFrame) -> DataFrame:
    """Per run: dates, counts, refits, forecast level and extremes, latest forecast,
    mean parameters."""
    fv = F.col("forecasted_vol")
    return distinct_forecasts(forecasts, by=("run_id",)).groupBy("run_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_forecasts"),
        count_if(F.col("refit_day")).alias("n_refits"),
        F.avg(fv).alias("mean_vol"),
        F.min(fv).alias("min_vol"),
        F.max(fv).alias("max_vol"),
        F.max_by(fv, F.col("date")).alias("latest_vol"),
        F.avg("alpha").alias("mean_alpha"),
        F.avg("beta").alias("mean_beta"),
        F.avg(persistence()).alias("mean_persistence"))


def stationarity_check(forecasts: DataFrame) -> DataFrame:
    """Per run: forecast days with explosive persistence, and whether there are none."""
    return (distinct_forecasts(forecasts, by=("run_id",)).groupBy("run_id")
            .agg(count_if(persistence() >= 1.0).alias("n_nonstationary"))
            .withColumn("passed", F.col("n_nonstationary") == 0))


def parameter_stability(forecasts: DataFrame) -> DataFrame:
    """Per run: how far alpha, beta and persistence move between consecutive refits."""
    refits = distinct_forecasts(forecasts, by=("run_id",)).where(F.col("refit_day"))
    by_run = Window.partitionBy("run_id").orderBy(by_date(), "ticker")
    moves = refits.select(
        "run_id",
        F.abs(F.col("alpha") - F.lag("alpha").over(by_run)).alias("_da"),
        F.abs(F.col("beta") - F.lag("beta").over(by_run)).alias("_db"),
        F.abs(persistence() - F.lag(persistence()).over(by_run)).alias("_dp"))
    return moves.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_refits"),
        F.avg("_da").alias("mean_abs_alpha_change"),
        F.avg("_db").alias("mean_abs_beta_change"),
        F.max("_dp").alias("max_abs_persistence_change"))


def forecast_vol_quantiles(forecasts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each run's forecast volatility."""
    q = F.percentile_approx("forecasted_vol", [0.10, 0.50, 0.90], accuracy)
    return (distinct_forecasts(forecasts, by=("run_id",)).where(F.col("forecasted_vol").isNotNull())
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("run_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def run_date_span(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per forecast run: first and last date, distinct days, and whether the registry
    records that span."""
    span = forecasts.groupBy("run_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"))
    reg = runs.select("run_id", "start_date", "end_date", F.lit(True).alias("_reg"))
    joined = span.join(reg, "run_id", "left")
    match = (F.coalesce(F.col("_reg"), F.lit(False))
             & F.coalesce(F.col("start_date") == F.col("first_date"), F.lit(False))
             & F.coalesce(F.col("end_date") == F.col("last_date"), F.lit(False)))
    return joined.select("run_id", "first_date", "last_date", "n_days",
                         match.alias("registry_match"))


def _numbered_for(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Numbered returns of the tickers that are needed only."""
    return garch.numbered_returns(prices.join(tickers, "ticker", "left_semi"))


def _max_window(runs: DataFrame) -> int:
    # One scalar from the registry sizes the frame of every evaluation block.
    value = runs.agg(F.max("window_size")).first()[0]
    return int(value) if value is not None else 1


def window_log_likelihood(forecasts: DataFrame, runs: DataFrame, prices: DataFrame,
                          block: int = garch.TARGET_BLOCK_DAYS) -> DataFrame:
    """Gaussian log-likelihood of each stored refit's parameters on its own window.

    The window is the run's ``window_size`` returns of the ticker dated before the
    forecast date (which need not have a bar). NULL when fewer returns precede the
    date or a parameter is NULL.
    """
    reg = runs.select("run_id", "window_size")
    refits = (distinct_forecasts(forecasts, by=("run_id",)).where(F.col("refit_day"))
              .join(reg, "run_id", "inner"))
    numbered = _numbered_for(prices, refits.select("ticker").distinct())
    located = refits.join(garch.as_of_positions(numbered, refits), ["ticker", "date"], "left")
    targets = located.select("run_id", "ticker", "date", "as_of", "window_size",
                             (F.col("omega") * F.lit(garch.SCALE ** 2)).alias("omega_pct"),
                             "alpha", "beta")
    scored = garch.evaluate_windows(numbered, targets, _max_window(runs), block)
    return (refits.select("run_id", "ticker", "date")
            .join(scored.select("run_id", "ticker", "date", "log_likelihood"),
                  ["run_id", "ticker", "date"], "left"))


def latest_parameters(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """The parameters stored for each registered run's last forecast day, with its ticker and window."""
    f = (distinct_forecasts(forecasts, by=("run_id",))
         .join(runs.select("run_id", "window_size"), "run_id", "inner"))
    latest = f.groupBy("run_id").agg(F.max_by(F.struct("ticker", "omega", "alpha", "beta",
                                                       "window_size"), F.col("date")).alias("_p"))
    return latest.select("run_id", "_p.*")


def next_day_forecast(forecasts: DataFrame, runs: DataFrame, prices: DataFrame,
                      block: int = garch.TARGET_BLOCK_DAYS) -> DataFrame:
    """Next-day volatility of every registered run from its latest stored parameters
    and the ticker's most recent ``window_size`` returns."""
    latest = latest_parameters(forecasts, runs)
    numbered = _numbered_for(prices, latest.select("ticker").distinct())
    last = numbered.groupBy("ticker").agg(F.max("i").alias("as_of"),
                                          F.max("date").alias("as_of_date"))
    targets = (latest.join(last, "ticker", "left")
               .withColumn("omega_pct", F.col("omega") * F.lit(garch.SCALE ** 2)))
    scored = garch.evaluate_windows(
        numbered, targets.select("run_id", "ticker", F.col("as_of_date").alias("date"), "as_of",
                                 "window_size", "omega_pct", "alpha", "beta"),
        _max_window(runs), block)
    return (targets.select("run_id", "ticker", "as_of_date")
            .join(scored.select("run_id", "forecasted_vol"), "run_id", "left"))


DISTINCT_FORECASTS_SQL = "SELECT DISTINCT * FROM vol_forecasts"

NONSTATIONARY_DATES_SQL = """
SELECT DISTINCT run_id, ticker, date, alpha, beta, alpha + beta AS persistence
FROM vol_forecasts WHERE alpha + beta >= 1
"""

GARCH_REPORT_SQL = """
WITH f AS (SELECT DISTINCT * FROM vol_forecasts)
SELECT run_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_forecasts,
       count(*) FILTER (WHERE refit_day) AS n_refits, avg(forecasted_vol) AS mean_vol,
       min(forecasted_vol) AS min_vol, max(forecasted_vol) AS max_vol,
       arg_max_null(forecasted_vol, date) AS latest_vol, avg(alpha) AS mean_alpha,
       avg(beta) AS mean_beta, avg(alpha + beta) AS mean_persistence
FROM f GROUP BY run_id
"""

STATIONARITY_CHECK_SQL = """
WITH f AS (SELECT DISTINCT * FROM vol_forecasts)
SELECT run_id, count(*) FILTER (WHERE alpha + beta >= 1) AS n_nonstationary,
       count(*) FILTER (WHERE alpha + beta >= 1) = 0 AS passed
FROM f GROUP BY run_id
"""

PARAMETER_STABILITY_SQL = """
WITH f AS (SELECT DISTINCT * FROM vol_forecasts WHERE refit_day),
m AS (
  SELECT run_id,
         abs(alpha - lag(alpha) OVER w) AS da, abs(beta - lag(beta) OVER w) AS db,
         abs(alpha + beta - lag(alpha + beta) OVER w) AS dp
  FROM f WINDOW w AS (PARTITION BY run_id ORDER BY date, ticker)
)
SELECT run_id, count(*) AS n_refits, avg(da) AS mean_abs_alpha_change,
       avg(db) AS mean_abs_beta_change, max(dp) AS max_abs_persistence_change
FROM m GROUP BY run_id
"""

RUN_DATE_SPAN_SQL = """
WITH s AS (
  SELECT run_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days
  FROM vol_forecasts GROUP BY run_id
)
SELECT s.run_id, first_date, last_date, n_days,
       coalesce(r.run_id IS NOT NULL AND r.start_date = first_date AND r.end_date = last_date, false)
         AS registry_match
FROM s LEFT JOIN backtest_runs r USING (run_id)
"""

# The stored-parameter evaluations as DuckDB SQL over the prices table ``q``, for
# tests: each window is gathered with a range join on return positions and the
# variance recursion runs in ``list_reduce`` carrying (h, sum of log-likelihood terms).
_NUMBERED_SQL = """
qn AS (
  SELECT ticker, date, log_return, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM q
)
"""

_RECURSION_SQL = """
list_reduce(xs, lambda acc, v: {'h': w + a * v * v + b * acc.h,
                                 's': acc.s + ln(acc.h) + v * v / acc.h},
            {'h': w + (a + b) * list_avg(list_transform(xs, lambda v: v * v)), 's': 0.0::DOUBLE})
"""

WINDOW_LOG_LIKELIHOOD_SQL = f"""
WITH r AS (
  SELECT DISTINCT f.run_id, f.ticker, f.date, f.omega, f.alpha, f.beta, b.window_size
  FROM vol_forecasts f JOIN backtest_runs b USING (run_id) WHERE f.refit_day
),
{_NUMBERED_SQL},
pos AS (
  SELECT r.*, (SELECT count(*) FROM qn WHERE qn.ticker = r.ticker AND qn.date < r.date) AS n_before
  FROM r
),
x AS (
  SELECT p.run_id, p.ticker, p.date, p.omega * 1e4 AS w, p.alpha AS a, p.beta AS b,
         list(qn.log_return * 100 ORDER BY qn.rn) AS xs
  FROM pos p JOIN qn ON qn.ticker = p.ticker AND qn.rn > p.n_before - p.window_size
                    AND qn.rn <= p.n_before
  WHERE p.n_before >= p.window_size AND p.omega IS NOT NULL AND p.alpha IS NOT NULL
        AND p.beta IS NOT NULL
  GROUP BY p.run_id, p.ticker, p.date, p.omega, p.alpha, p.beta
),
ll AS (SELECT run_id, ticker, date, -0.5 * ({_RECURSION_SQL}).s AS log_likelihood FROM x)
SELECT r.run_id, r.ticker, r.date, ll.log_likelihood
FROM r LEFT JOIN ll USING (run_id, ticker, date)
"""

NEXT_DAY_FORECAST_SQL = f"""
WITH f AS (
  SELECT DISTINCT f.run_id, f.ticker, f.date, f.omega, f.alpha, f.beta, b.window_size
  FROM vol_forecasts f JOIN backtest_runs b USING (run_id)
),
latest AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY date DESC) = 1),
{_NUMBERED_SQL},
last AS (SELECT ticker, max(rn) AS n, max(date) AS as_of_date FROM qn GROUP BY ticker),
t AS (SELECT l.*, last.n, last.as_of_date FROM latest l LEFT JOIN last USING (ticker)),
x AS (
  SELECT t.run_id, t.omega * 1e4 AS w, t.alpha AS a, t.beta AS b,
         list(qn.log_return * 100 ORDER BY qn.rn) AS xs
  FROM t JOIN qn ON qn.ticker = t.ticker AND qn.rn > t.n - t.window_size
  WHERE t.n >= t.window_size AND t.omega IS NOT NULL AND t.alpha IS NOT NULL AND t.beta IS NOT NULL
  GROUP BY t.run_id, t.omega, t.alpha, t.beta
),
v AS (SELECT run_id, sqrt(({_RECURSION_SQL}).h) / 100 * sqrt(252) AS forecasted_vol FROM x)
SELECT t.run_id, t.ticker, t.as_of_date, v.forecasted_vol FROM t LEFT JOIN v USING (run_id)
"""
