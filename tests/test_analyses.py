"""Analyses of runs and tickers, against plain recomputation on small made-up tables."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from helpers import bars, days, prices_frame
from sigmaflow import schemas
from sigmaflow.functions import asymmetric_kernel
from sigmaflow.operators import (asymmetric, backtest, bootstrap, costs, outlook, point_in_time, portfolio, prices as px,
                                 )


def returns(n, seed):
    return np.random.default_rng(seed).standard_normal(n) / 100


# -- prices as known at registration ------------------------------------------------

def test_point_in_time_equals_a_backtest_on_the_bars_of_that_time(spark):
    dates, rows = days(30), []
    rng = np.random.default_rng(4)
    fetches = [dt.datetime(2024, 3, 1) + dt.timedelta(days=k) for k in range(6)]
    for batch in range(18):  # downloads of parts of the history, restated again and again
        first, length = int(rng.integers(0, 20)), int(rng.integers(2, 12))
        closes = 100 * np.exp(np.cumsum(rng.standard_normal(length) / 50))
        rows += [("AAA" if batch % 3 else "bbb ", d, c, batch, fetches[batch // 3])
                 for d, c in zip(dates[first:first + length], closes)]
    landed = bars(spark, rows)
    # Registered before all downloads, at the very time of some, and after the last.
    runs = [(k, t, 756, 1, None, None, v, 1.5, at) for k, (t, v, at) in enumerate([
        ("AAA", None, fetches[2]), ("AAA", 0.3, fetches[4]), ("BBB", 0.2, fetches[5]), ("AAA", 0.1, fetches[0] - dt.timedelta(1)),
        ("BBB", 0.1, fetches[0]), ("CCC", 0.1, fetches[5])])]
    forecasts = spark.createDataFrame([(k, t, d, 0.2 + i / 100, 1e-6, 0.1, 0.8, True)
                                       for k, t, *_ in runs[:5] for i, d in enumerate(dates)], schemas.FORECASTS)
    registry = spark.createDataFrame(runs, schemas.RUNS)
    got = {r.run_id: r for r in point_in_time.point_in_time_backtest(landed, forecasts, registry).collect()}
    assert set(got) == set(range(6))
    for k, _, *_, created in runs:
        sides, daily = {}, {}
        for side, table in (("known", landed.where(f"fetched_at <= timestamp_ntz'{created}'")), ("latest", landed)):
            rows = backtest.daily_rows(forecasts, registry, px.prices(table), [k])
            daily[side] = {r.date: r.bh_log_return for r in rows.collect()}
            sides[side] = next(iter(backtest.score_daily(rows).collect()), None)
            r = sides[side]
            want = (r.n_days, r.strat_sharpe, r.strat_max_drawdown, r.strat_annualized_return) if r else (0, None, None, None)
            have = [got[k][f"{side}_{m}"] for m in ("n_days", "sharpe", "max_drawdown", "annualized_return")]
            assert have == [pytest.approx(w) for w in want]
        both = daily["known"].keys() & daily["latest"].keys()
        assert got[k].n_changed == sum(abs(daily["known"][d] - daily["latest"][d]) > 1e-4 for d in both)


# -- portfolio ----------------------------------------------------------------------

def test_risk_contributions_sum_to_the_portfolio(spark):
    dates, rng = days(40), np.random.default_rng(2)
    rows = [(t, d, float(rng.uniform(0, 1.5)), float(rng.standard_normal() / 50)) for k, t in enumerate("abcd")
            for d in dates if rng.random() < 0.9 - k / 5]
    got = portfolio.risk_contribution(spark.createDataFrame(rows, "ticker string, date date, weight double, "
                                                                  "bh_log_return double")).toPandas().set_index("ticker")
    g = pd.DataFrame([(t, d, w * (math.exp(r) - 1)) for t, d, w, r in rows], columns=["t", "d", "g"]).pivot(
        index="d", columns="t", values="g")
    parts = g.div(g.count(axis=1), axis=0).fillna(0)
    whole = parts.sum(axis=1)
    for t in "abcd":
        assert got.n_days[t] == g[t].count()
        assert got.return_part[t] == pytest.approx(parts[t].mean())
        assert got.variance_part[t] == pytest.approx(parts[t].cov(whole))
    assert got.variance_share.sum() == pytest.approx(1) and got.variance_part.sum() == pytest.approx(whole.var())
    one = portfolio.risk_contribution(spark.createDataFrame([rows[0]], "ticker string, date date, weight double, "
                                                                       "bh_log_return double")).collect()
    assert [(r.n_days, r.variance_part, r.variance_share) for r in one] == [(1, None, None)]


# -- bootstrap ------------------------------------------------------------------------

def sharpe(x):
    return x.mean() / x.std(ddof=1) * math.sqrt(252)


def test_resamples_equal_joined_blocks_of_days():
    strategy, holding = returns(100, 1) + 1e-3, returns(100, 2)
    gain, drawn = bootstrap.resampled_gains(strategy, holding, np.random.default_rng(5), resamples=50)
    assert gain == pytest.approx(sharpe(strategy) - sharpe(holding))
    for starts, got in zip(np.random.default_rng(5).integers(0, 100, (50, 5)), drawn):
        picked = np.concatenate([(s + np.arange(21)) % 100 for s in starts])[:100]
        assert got == pytest.approx(sharpe(strategy[picked]) - sharpe(holding[picked]))


def test_bootstrap_of_runs(spark):
    dates = days(300)
    rows = [(run, "AAA", d, float(s), float(b)) for run, n, gap in [(1, 300, 6e-3), (2, 251, 0), (3, 260, 0)]
            for d, s, b in zip(dates, returns(n, run) + gap, returns(n, run if run == 3 else 9))]
    rows += [(4, "AAA", d, 0.0, float(b)) for d, b in zip(dates, returns(300, 8))]
    rows += [(3, "AAA", dt.date(2020, 1, k), None, 0.1) for k in range(1, 9)]
    daily = spark.createDataFrame(rows, "run_id long, ticker string, date date, strat_log_return double, bh_log_return double")
    got = {r.run_id: r for r in bootstrap.sharpe_gain_bootstrap(daily, resamples=2000).collect()}
    assert set(got) == {1, 3, 4} and got[3].n_days == 260
    assert got[1].gain_low < got[1].gain < got[1].gain_high and got[1].share_worse < 0.05
    assert (got[3].gain, got[3].gain_low, got[3].gain_high, got[3].share_worse) == (0, 0, 0, 1)  # both legs are equal
    assert (got[4].gain, got[4].gain_low, got[4].share_worse) == (None, None, None)  # a constant leg has no ratio
    assert got == {r.run_id: r for r in bootstrap.sharpe_gain_bootstrap(daily.repartition(3), resamples=2000).collect()}


# -- asymmetric model -------------------------------------------------------------------

def simulated(n, seed, up=0.03, down=0.17, omega=0.05, beta=0.85):
    rng, h, x = np.random.default_rng(seed), 1.0, np.empty(n)
    for k in range(n):
        x[k] = math.sqrt(h) * rng.standard_normal()
        h = omega + (down if x[k] < 0 else up) * x[k] ** 2 + beta * h
    return x


def test_asymmetric_variance_forecast_is_the_last_of_the_likelihood():
    x = np.random.default_rng(2).standard_normal((70, 9))
    p = np.stack([np.full(9, 0.05), np.full(9, 0.03), np.full(9, 0.1), np.linspace(0.01, 0.9, 9)])
    assert np.allclose(asymmetric_kernel.forecast_variance(x, p), asymmetric_kernel.loglik(x, p)[1], rtol=1e-12)


def test_asymmetric_forecasts_win_where_falls_count_more(spark):
    q = prices_frame(spark, "AAA", [float(v) for v in simulated(1500, 1, 0.0, 0.3) / 100]).unionByName(
        prices_frame(spark, "BBB", [0.01] * 500))
    r = asymmetric.asymmetric_garch_comparison(q).collect()
    assert [(x.ticker, x.n_days, x.n_refits) for x in r] == [("AAA", 744, 36)]
    assert r[0].mean_gamma > 0.1 and r[0].mean_gain > 1 and r[0].asym_qlike < r[0].sym_qlike


# -- settings chosen out of sample --------------------------------------------------------


# -- costs and the size of the portfolio -----------------------------------------------

def test_costs_are_taken_from_every_day(spark):
    rows = [(1, "AAA", d, w, r, math.log(1 + w * (math.exp(r) - 1)))
            for d, w, r in zip(days(4), [0.5, 1.5, 1.5, 0.2], [0.01, -0.02, 0.03, -0.01])]
    daily = spark.createDataFrame(rows, "run_id long, ticker string, date date, weight double, bh_log_return double, "
                                        "strat_log_return double")
    got = costs.backtest_with_costs(daily).first()
    # Written out by hand: half a unit bought, one more, none, 1.3 sold; half a unit borrowed on two days.
    paid = [0.0005 * 0.5, 0.0005 * 1.0 + 0.04 / 252 * 0.5, 0.04 / 252 * 0.5, 0.0005 * 1.3]
    net = np.array([math.log(1 + w * (math.exp(r) - 1) - c) for (_, _, _, w, r, _), c in zip(rows, paid)])
    assert (got.n_days, got.traded) == (4, pytest.approx(2.8))
    assert got.net_sharpe == pytest.approx(net.mean() / net.std(ddof=1) * math.sqrt(252))
    assert got.net_max_drawdown == pytest.approx(math.exp(net[1]) - 1)
    free = costs.backtest_with_costs(daily, 0.0, 0.0).first()
    assert free.net_sharpe == pytest.approx(free.gross_sharpe) and free.gross_sharpe > got.net_sharpe


def test_portfolio_is_sized_by_its_past(spark, monkeypatch):
    monkeypatch.setattr(portfolio, "TICKERS_AT_ONCE", 2)
    dates, rng, span = days(37), np.random.default_rng(5), 10
    r = pd.DataFrame(rng.standard_normal((37, 5)) / 50, index=dates, columns=list("abcde")).mask(rng.random((37, 5)) < 0.15)
    w = pd.DataFrame(rng.uniform(0.1, 1.5, (37, 5)), index=dates, columns=list("abcde")).where(r.notna())
    w.iloc[:3, :] = np.nan  # the portfolio begins later than the prices
    prices = spark.createDataFrame([(t, d, float(x)) for (d, t), x in r.stack().dropna().items()],
                                   "ticker string, date date, log_return double")
    daily = spark.createDataFrame([(t, d, float(x)) for (d, t), x in w.stack().dropna().items()],
                                  "ticker string, date date, weight double")
    got = {x.date: x for x in portfolio.vol_target_portfolio(daily, prices, days=span).collect()}
    simple = (np.exp(r.iloc[3:]) - 1).fillna(0.0)
    assert sorted(got) == dates[3 + span:]
    level = peak = None
    for k, d in enumerate(dates[3:]):
        if k < span:
            continue
        own = w.loc[d].dropna()
        past = (simple.iloc[k - span:k][own.index] * own).mean(axis=1)
        vol = past.std(ddof=1) * math.sqrt(252)
        scale = min(0.1 / vol, 1.5 / own.mean())
        port = math.log(1 + scale * (simple.loc[d][own.index] * own).mean())
        level = (level or 0.0) + port
        peak = level if peak is None else max(peak, level)
        want = (len(own), vol, scale, scale * own.mean(), port, math.exp(level), math.exp(level - peak) - 1)
        assert tuple(got[d])[1:] == pytest.approx(want)


# -- simulated drawdowns -----------------------------------------------------------------

def test_simulated_drawdowns_follow_a_walk_day_by_day():
    args, n = (0.3, 4e-6, 0.1, 0.85, 0.1, 1.5), 4000
    got = outlook.simulated_drawdowns(*args, np.random.default_rng(1), 60, 20)
    vol, omega, alpha, beta, target, cap = args
    z = np.random.default_rng(1).standard_normal((20, 60))
    for path in range(60):
        h = before = vol ** 2 / 252
        equity = ([], [])
        for day in range(20):
            x = math.sqrt(h) * z[day, path]
            simple = min(target / math.sqrt(252 * before), cap) * (math.exp(x) - 1)
            for leg, r in zip(equity, (math.exp(x), 1 + simple)):
                leg.append((leg[-1] if leg else 1.0) * r)
            before, h = h, omega + alpha * x * x + beta * h
        for leg, have in zip(equity, got):
            assert have[path] == pytest.approx(min(e / max(leg[:k + 1]) - 1 for k, e in enumerate(leg)))
    calm, wild = (outlook.simulated_drawdowns(v, 0.0, 0.0, 1.0, 0.1, 9.0, np.random.default_rng(2), n) for v in (0.0, 30.0))
    assert (calm[0] == 0).all() and (wild[0] < -0.99).all() and np.isfinite(wild[1]).all()


def test_outlook_leaves_out_runs_without_usable_parameters(spark):
    dates = days(40)
    registry = spark.createDataFrame([(k, "AAA", 30, 1, None, None, None, None, dt.datetime(2024, 1, 1)) for k in range(4)],
                                     schemas.RUNS)
    stored = [(0, 4e-6, 0.1), (1, None, 0.1), (2, 4e-6, -0.1)]
    forecasts = spark.createDataFrame([(k, "AAA", dates[-1], 0.2, omega, alpha, 0.8, True) for k, omega, alpha in stored],
                                      schemas.FORECASTS)
    prices = prices_frame(spark, "AAA", [float(x) for x in returns(40, 3)])
    first, again = (outlook.drawdown_outlook(forecasts, registry, prices, paths=500).collect() for _ in range(2))
    assert [r.run_id for r in first] == [0] and first == again
    assert -1 <= first[0].bh_tail_drawdown < first[0].bh_median_drawdown < 0
