"""Named queries over one store folder.

Each function takes a session and the folder holding the tables
(``bars``, ``backtest_runs``, ``vol_forecasts``, ``export_lines``; one Parquet
dataset each) and returns a lazy DataFrame; nothing here writes. The whole jobs in
``sigmaflow.plans.jobs`` store their results (below the cluster's shared folder
``spark.checkpoint.dir`` when run as queries) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sigmaflow.operators import (asymmetric, backtest, bootstrap, costs, forecasts as fc, garch, outlook,
                                 point_in_time, portfolio, prices as px, registry, returns, sizing, volatility)
from sigmaflow.plans.jobs import run_prices
from sigmaflow.sources import export_files
from sigmaflow.sources.tables import Tables

REGISTER_CREATED_AT = "2027-01-01 00:00:00"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _q(spark, root) -> DataFrame:
    return px.prices(_t(spark, root).bars)


# -- prices and bars ---------------------------------------------------------

def prices_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _q(spark, root)


def ohlcv_scan(spark: SparkSession, root: str) -> DataFrame:
    return px.ohlcv_scan(_t(spark, root).bars)


def drop_empty_bars(spark: SparkSession, root: str) -> DataFrame:
    return px.drop_empty_bars(_t(spark, root).bars)


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    scan = px.ohlcv_scan(_t(spark, root).bars, require_rows=False)
    return px.close_log_returns(scan)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    scan = px.ohlcv_scan(_t(spark, root).bars, require_rows=False)
    return returns.data_quality_report(px.close_log_returns(scan, keep_undefined=True))


def extreme_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.extreme_returns(_q(spark, root))


def lag1_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    return returns.lag1_autocorrelation(_q(spark, root))


def return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return returns.return_quantiles(_q(spark, root))


def history_check(spark: SparkSession, root: str) -> DataFrame:
    return returns.history_check(_q(spark, root), window=garch.WINDOW, refit_every=1)


def daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    return returns.daily_coverage(_q(spark, root))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    return returns.bar_revisions(_t(spark, root).bars)


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    from sigmaflow.sources.landed import bar_quarantine as quarantine
    return quarantine(_t(spark, root).bars)


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    from sigmaflow.operators.calendar import calendar_gaps as gaps
    return gaps(_q(spark, root))


# -- realized volatility -----------------------------------------------------

def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return volatility.realized_volatility(_q(spark, root))


def naive_vol_forecast(spark: SparkSession, root: str) -> DataFrame:
    return volatility.naive_vol_forecast(_q(spark, root))


def volatility_report(spark: SparkSession, root: str) -> DataFrame:
    return volatility.volatility_report(volatility.realized_volatility(_q(spark, root)))


# -- GARCH -------------------------------------------------------------------

def walk_forward_windows(spark: SparkSession, root: str) -> DataFrame:
    return garch.walk_forward_windows(_q(spark, root))


def refit_schedule(spark: SparkSession, root: str) -> DataFrame:
    return garch.refit_schedule(_q(spark, root), refit_every=5)


def garch_forecast_fixed(spark: SparkSession, root: str) -> DataFrame:
    return garch.garch_forecast_fixed(_q(spark, root))


def garch_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    return garch.garch_walk_forward(_q(spark, root), refit_every=1)


def garch_fit(spark: SparkSession, root: str) -> DataFrame:
    return garch.garch_fit(_q(spark, root), refit_every=21)


def convergence_report(spark: SparkSession, root: str) -> DataFrame:
    return garch.convergence_report(garch.fit_walk_forward(_q(spark, root), refit_every=1))


def refit_interval_comparison(spark: SparkSession, root: str) -> DataFrame:
    return garch.refit_interval_comparison(_q(spark, root))


def asymmetric_garch_comparison(spark: SparkSession, root: str) -> DataFrame:
    return asymmetric.asymmetric_garch_comparison(_q(spark, root))


def window_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return fc.window_log_likelihood(t.forecasts, t.runs, px.prices(t.bars))


def next_day_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return fc.next_day_forecast(t.forecasts, t.runs, px.prices(t.bars))


# -- stored forecasts --------------------------------------------------------

def nonstationary_dates(spark: SparkSession, root: str) -> DataFrame:
    return fc.nonstationary_dates(_t(spark, root).forecasts)


def garch_report(spark: SparkSession, root: str) -> DataFrame:
    return fc.garch_report(_t(spark, root).forecasts)


def stationarity_check(spark: SparkSession, root: str) -> DataFrame:
    return fc.stationarity_check(_t(spark, root).forecasts)


def parameter_stability(spark: SparkSession, root: str) -> DataFrame:
    return fc.parameter_stability(_t(spark, root).forecasts)


def forecast_vol_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_vol_quantiles(_t(spark, root).forecasts)


def run_date_span(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return fc.run_date_span(t.forecasts, t.runs)


# -- sizing ------------------------------------------------------------------

def vol_target_weights(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sizing.vol_target_weights(t.forecasts, t.runs)


def lagged_weights(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sizing.lagged_weights(t.forecasts, t.runs)


def weights_preview(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    run = registry.latest_run_id(t.runs)
    f = t.forecasts.where(F.col("run_id") == F.lit(run)) if run is not None else t.forecasts
    return sizing.weights_preview(sizing.lagged_weights(f, t.runs), run)


def cap_usage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sizing.cap_usage(sizing.vol_target_weights(t.forecasts, t.runs))


def weight_turnover(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sizing.weight_turnover(sizing.lagged_weights(t.forecasts, t.runs))


# -- backtest ----------------------------------------------------------------

def _daily(spark, root, run_ids=None) -> DataFrame:
    t = _t(spark, root)
    return backtest.daily_rows(t.forecasts, t.runs, px.prices(t.bars), run_ids)


def strategy_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)


def equity_curves(spark: SparkSession, root: str) -> DataFrame:
    return backtest.with_equity(_daily(spark, root)).select(
        "run_id", "ticker", "date", "bh_equity", "strat_equity")


def drawdowns(spark: SparkSession, root: str) -> DataFrame:
    return backtest.with_drawdowns(backtest.with_equity(_daily(spark, root))).select(
        "run_id", "ticker", "date", "bh_drawdown", "strat_drawdown")


def return_stats(spark: SparkSession, root: str) -> DataFrame:
    return backtest.return_stats(_daily(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return backtest.max_drawdown(backtest.with_drawdowns(backtest.with_equity(_daily(spark, root))))


def risk_ratios(spark: SparkSession, root: str) -> DataFrame:
    return backtest.risk_ratios(backtest.score_daily(_daily(spark, root)))


def backtest_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    run = registry.latest_run_id(t.runs)
    daily = backtest.daily_rows(t.forecasts, t.runs, run_prices(t, run),
                                [run] if run is not None else [])
    return backtest.backtest_report(backtest.score_daily(daily), t.runs, run)


def backtest_all_runs(spark: SparkSession, root: str) -> DataFrame:
    return backtest.backtest_all_runs(backtest.score_daily(_daily(spark, root)))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    scored = backtest.backtest_all_runs(backtest.score_daily(_daily(spark, root)))
    return backtest.run_leaderboard(scored, t.runs)


def vol_target_sweep(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backtest.vol_target_sweep(t.forecasts, t.runs, px.prices(t.bars))


def naive_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest.naive_forecast_backtest(volatility.naive_vol_forecast(_q(spark, root)))


def forecast_loss_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    q = px.prices(t.bars)
    return backtest.forecast_loss_report(t.forecasts, t.runs, q, volatility.naive_vol_forecast(q))


def portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    from sigmaflow.operators.calendar import portfolio_backtest as equal_weight
    daily = backtest.naive_daily_rows(volatility.naive_vol_forecast(_q(spark, root)))
    return equal_weight(daily)


def portfolio_risk_contribution(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.risk_contribution(backtest.naive_daily_rows(volatility.naive_vol_forecast(_q(spark, root))))


def portfolio_vol_target(spark: SparkSession, root: str) -> DataFrame:
    q = _q(spark, root)
    return portfolio.vol_target_portfolio(backtest.naive_daily_rows(volatility.naive_vol_forecast(q)), q)


def backtest_with_costs(spark: SparkSession, root: str) -> DataFrame:
    return costs.backtest_with_costs(_daily(spark, root))


def drawdown_outlook(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return outlook.drawdown_outlook(t.forecasts, t.runs, px.prices(t.bars))


def point_in_time_backtest(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return point_in_time.point_in_time_backtest(t.bars, t.forecasts, t.runs)


def sharpe_gain_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return bootstrap.sharpe_gain_bootstrap(_daily(spark, root))


def rolling_sharpe(spark: SparkSession, root: str) -> DataFrame:
    return backtest.rolling_sharpe(_daily(spark, root))


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    return backtest.drawdown_episodes(
        backtest.with_drawdowns(backtest.with_equity(_daily(spark, root))))


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    return backtest.monthly_returns(_daily(spark, root))


def annual_performance(spark: SparkSession, root: str) -> DataFrame:
    return backtest.annual_performance(
        backtest.with_drawdowns(backtest.with_equity(_daily(spark, root))))


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backtest.forecast_coverage(t.forecasts, t.runs, px.prices(t.bars))


def run_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    q = px.prices(t.bars)
    return backtest.run_coverage(t.forecasts, t.runs, q,
                                 backtest.daily_rows(t.forecasts, t.runs, q))


# -- registry ----------------------------------------------------------------

def latest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return registry.latest_run_summary(_t(spark, root).runs)


def run_register(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registry.run_register(t.forecasts, t.runs, REGISTER_CREATED_AT).drop("old_run_id")


def run_set_config(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registry.run_set_config(t.runs, registry.latest_run_id(t.runs))


def forecasts_add_weights(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registry.forecasts_add_weights(t.forecasts, t.runs, registry.latest_run_id(t.runs))


def run_store_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    run = registry.latest_run_id(t.runs)
    daily = backtest.daily_rows(t.forecasts, t.runs, run_prices(t, run),
                                [run] if run is not None else [])
    return registry.run_store_metrics(t.runs, backtest.score_daily(daily), run)


def run_delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    doomed = t.runs.where(F.col("refit_every") == 21).select("run_id")
    _, kept = registry.run_delete_cascade(t.runs, t.forecasts, doomed)
    return kept


def integrity_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registry.integrity_check(t.bars, t.runs, t.forecasts)


# -- exported files ----------------------------------------------------------

def price_export_load(spark: SparkSession, root: str) -> DataFrame:
    return export_files.price_export_load(_t(spark, root).export_lines)


def forecast_export_load(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    next_id = registry.next_run_id(t.runs, t.forecasts)
    forecasts_out, _ = export_files.forecast_export_load(t.export_lines, next_id)
    return forecasts_out


def returns_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = export_files.returns_scan(_t(spark, root).export_lines)
    return rows


def export_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return export_files.export_line_quarantine(_t(spark, root).export_lines)
