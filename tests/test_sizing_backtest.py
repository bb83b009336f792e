import datetime as dt
import math

import pytest

from helpers import days, prices_frame
from sigmaflow import schemas
from sigmaflow.operators import backtest, sizing

CREATED = dt.datetime(2024, 6, 1)


def runs_frame(spark, rows):
    """Rows of (run_id, ticker, target_vol, weight_clip)."""
    return spark.createDataFrame(
        [(r, t, 756, 1, None, None, tv, wc, CREATED) for r, t, tv, wc in rows], schemas.RUNS)


def forecasts_frame(spark, run_id, ticker, vols, start=dt.date(2024, 1, 1)):
    return spark.createDataFrame(
        [(run_id, ticker, d, v, 5e-6, 0.1, 0.85, True) for d, v in zip(days(len(vols), start), vols)],
        schemas.FORECASTS)


def test_weights_cap_missing_and_zero_forecasts_and_lag_one_day(spark):
    f = forecasts_frame(spark, 1, "AAA", [0.20, 0.05, 0.0, None, 0.10])
    r = runs_frame(spark, [(1, "AAA", None, None)])
    rows = sizing.lagged_weights(f, r).orderBy("date").collect()
    assert [x.weight_raw for x in rows] == [0.5, 1.5, 1.5, 1.5, 1.0]
    assert [x.weight for x in rows] == [None, 0.5, 1.5, 1.5, 1.5]


def worked_backtest(spark):
    simple = [0.0, -0.10, 0.10, -0.02, 0.01]
    q = prices_frame(spark, "AAA", [math.log1p(s) for s in simple])
    f = forecasts_frame(spark, 1, "AAA", [0.20, 0.05, 0.0, None, 0.10])
    r = runs_frame(spark, [(1, "AAA", 0.10, 1.5)])
    return backtest.daily_rows(f, r, q)


def test_equity_and_drawdown_follow_the_worked_example(spark):
    daily = worked_backtest(spark)
    dd = backtest.with_drawdowns(backtest.with_equity(daily)).orderBy("date").collect()
    assert [round(x.strat_equity, 6) for x in dd] == [0.95, 1.0925, 1.059725, 1.075621]
    # The starting capital is not a peak: the first row's drawdown is 0 after a loss.
    assert dd[0].strat_drawdown == 0.0 and dd[0].bh_drawdown == 0.0
    scored = backtest.score_daily(daily).collect()[0]
    assert scored.strat_max_drawdown == pytest.approx(-0.03)
    assert scored.bh_max_drawdown == pytest.approx(-0.02)
    assert round(scored.strat_sharpe, 4) == 3.3795
    assert round(scored.bh_sharpe, 4) == -0.9726
    assert round(scored.strat_annualized_return, 4) == 97.7486
    assert round(scored.bh_annualized_return, 4) == -0.7217
    assert round(scored.bh_calmar, 4) == -36.0852


def test_total_loss_is_skipped_but_counted(spark):
    simple = [0.0, 0.10, -0.70, 0.10]
    q = prices_frame(spark, "AAA", [math.log1p(s) for s in simple])
    f = forecasts_frame(spark, 1, "AAA", [0.05, 0.05, 0.05, 0.05])
    r = runs_frame(spark, [(1, "AAA", 0.10, 1.5)])
    daily = backtest.daily_rows(f, r, q)
    eq = backtest.with_equity(daily).orderBy("date").collect()
    assert eq[1].strat_log_return is None
    assert [round(x.strat_equity, 4) for x in eq] == [1.15, 1.15, 1.3225]
    stats = backtest.return_stats(daily).collect()[0]
    assert (stats.n_days, stats.n_ruin_days) == (3, 1)


def test_a_weight_of_one_equals_buy_and_hold(spark):
    rets = [0.01, -0.02, 0.015, 0.03, -0.01]
    q = prices_frame(spark, "AAA", rets)
    f = forecasts_frame(spark, 1, "AAA", [0.1] * 5)
    r = runs_frame(spark, [(1, "AAA", 0.10, 1.5)])
    for row in backtest.daily_rows(f, r, q).collect():
        assert row.strat_log_return == pytest.approx(row.bh_log_return, abs=1e-15)


def test_runs_are_scored_independently(spark):
    rets = [0.01, -0.02, 0.015, 0.03, -0.01, 0.02]
    q = prices_frame(spark, "AAA", rets)
    f1 = forecasts_frame(spark, 1, "AAA", [0.1, 0.2, 0.15, 0.3, 0.12, 0.1])
    f2 = forecasts_frame(spark, 2, "AAA", [0.3, 0.1, 0.25, 0.05, 0.2, 0.1])
    r = runs_frame(spark, [(1, "AAA", 0.10, 1.5), (2, "AAA", 0.2, 2.0)])
    both = {x.run_id: x for x in backtest.score_daily(backtest.daily_rows(f1.union(f2), r, q)).collect()}
    alone = backtest.score_daily(backtest.daily_rows(f1, r, q)).collect()[0]
    assert both[1].strat_sharpe == pytest.approx(alone.strat_sharpe, rel=1e-12)


def test_drawdown_episodes_find_peak_trough_and_recovery(spark):
    # Strategy equity (weight 1): 1.0, 0.9, 0.8, 1.05, 1.0, 1.1 -> two episodes.
    levels = [1.0, 0.9, 0.8, 1.05, 1.0, 1.1]
    rets = [0.0] + [math.log(b / a) for a, b in zip(levels, levels[1:])]
    q = prices_frame(spark, "AAA", [0.0] + rets)
    f = forecasts_frame(spark, 1, "AAA", [0.1] * 8)
    r = runs_frame(spark, [(1, "AAA", 0.10, 1.5)])
    dd = backtest.with_drawdowns(backtest.with_equity(backtest.daily_rows(f, r, q)))
    eps = backtest.drawdown_episodes(dd).orderBy("peak_date").collect()
    d = days(8)
    # Daily rows start on the second day (the first has no traded weight).
    assert [(e.peak_date, e.trough_date, e.recovery_date, e.n_days) for e in eps] == [
        (d[1], d[3], d[4], 2), (d[4], d[5], d[6], 1)]
    assert eps[0].depth == pytest.approx(0.8 - 1.0)
