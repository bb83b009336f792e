import datetime as dt
import math
import os

import numpy as np
import pytest

from helpers import bars, days, prices_frame
from sigmaflow import schemas
from sigmaflow.plans import jobs


def simulated(n, seed):
    rng = np.random.default_rng(seed)
    h, out = 1.0, []
    for _ in range(n):
        x = float(np.sqrt(h) * rng.standard_normal())
        out.append(x / 100.0)
        h = 0.05 + 0.1 * x * x + 0.85 * h
    return out


def closes(rets, start=100.0):
    level, out = start, [start]
    for r in rets:
        level *= math.exp(r)
        out.append(level)
    return out


def test_baseline_rejects_input_without_returns(spark, scratch):
    q = prices_frame(spark, "AAA", [0.01] * 30)
    out = jobs.baseline_vol_job(spark, q, scratch)
    assert out.baseline.count() == 10
    assert "volume" in out.baseline.columns
    with pytest.raises(ValueError):
        jobs.baseline_vol_job(spark, q.drop("log_return"), f"{scratch}/x")


def test_forecast_job_resumes_without_refitting(spark, scratch):
    q = prices_frame(spark, "AAA", simulated(790, 1)).unionByName(
        prices_frame(spark, "BBB", simulated(780, 2))).unionByName(
        prices_frame(spark, "CCC", simulated(100, 3)))
    first = jobs.forecast_job(spark, q, scratch, waves=2, refit_every=5)
    assert first.forecasts.count() == 34 + 24
    assert [r.ticker for r in first.short_history.collect()] == ["CCC"]
    attempts = sorted(os.path.join(root, d) for root, ds, _ in os.walk(f"{scratch}/fits")
                      for d in ds if d.startswith("attempt="))
    assert len(attempts) == 2
    again = jobs.forecast_job(spark, q, scratch, waves=2, refit_every=5)
    # The rerun finds both waves committed and fits nothing again.
    assert sorted(os.path.join(root, d) for root, ds, _ in os.walk(f"{scratch}/fits")
                  for d in ds if d.startswith("attempt=")) == attempts
    assert again.forecasts.count() == first.forecasts.count()
    with pytest.raises(ValueError):
        jobs.forecast_job(spark, q, f"{scratch}/bad", refit_every=0)


def test_backtest_job_changes_only_its_run(spark, scratch):
    created = dt.datetime(2024, 6, 1)
    runs = spark.createDataFrame(
        [(1, "AAA", 756, 1, None, None, 0.2, 2.0, created),
         (2, "AAA", 756, 1, None, None, None, None, created)], schemas.RUNS)
    rets = [0.01, -0.02, 0.015, 0.03, -0.01, 0.02]
    q = prices_frame(spark, "AAA", rets)
    fc = spark.createDataFrame(
        [(r, "AAA", d, v, 5e-6, 0.1, 0.85, True) for r in (1, 2)
         for d, v in zip(days(6), [0.1, 0.2, 0.15, 0.3, 0.12, 0.1])], schemas.FORECASTS)
    out = jobs.backtest_job(spark, runs, fc, q, scratch)
    report = out.report.collect()[0]
    assert report.run_id == 2 and report.n_days == 5
    stored = {r.run_id: r for r in out.runs.collect()}
    assert (stored[2].target_vol, stored[2].weight_clip) == (0.10, 1.5)
    assert (stored[1].target_vol, stored[1].weight_clip) == (0.2, 2.0)
    assert stored[1].sharpe_ratio is None and stored[2].sharpe_ratio is not None
    weights = {(r.run_id, r.date): r.weight_raw for r in out.forecasts.collect()}
    assert all(v is None for (run, _), v in weights.items() if run == 1)
    assert all(v is not None for (run, _), v in weights.items() if run == 2)


def test_create_tables_makes_missing_tables_only(spark, scratch):
    from sigmaflow.sources.tables import create_tables, read_runs
    assert set(create_tables(spark, scratch)) == {"bars", "prices", "backtest_runs", "vol_forecasts"}
    assert create_tables(spark, scratch) == []
    assert read_runs(spark, f"{scratch}/backtest_runs.parquet").count() == 0


def test_forecast_job_resumes_after_a_failed_wave(spark, scratch, monkeypatch):
    from sigmaflow.operators import garch
    q = prices_frame(spark, "AAA", simulated(770, 5)).unionByName(
        prices_frame(spark, "BBB", simulated(775, 6))).unionByName(
        prices_frame(spark, "DDD", simulated(772, 7)))
    real = garch.fit_walk_forward
    calls = []

    def failing_second(*args, **kw):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("lost the cluster")
        return real(*args, **kw)

    monkeypatch.setattr(garch, "fit_walk_forward", failing_second)
    with pytest.raises(RuntimeError):
        jobs.forecast_job(spark, q, scratch, waves=3, refit_every=5)
    monkeypatch.setattr(garch, "fit_walk_forward", real)
    out = jobs.forecast_job(spark, q, scratch, waves=3, refit_every=5)
    assert out.forecasts.count() == 14 + 19 + 16
    attempts = [d for _, ds, _ in os.walk(f"{scratch}/fits") for d in ds if d.startswith("attempt=")]
    assert len(attempts) == 3


def test_forecast_job_refits_when_prices_or_settings_change(spark, scratch):
    short = prices_frame(spark, "AAA", simulated(70, 1)).unionByName(prices_frame(spark, "BBB", simulated(70, 2)))
    longer = prices_frame(spark, "AAA", simulated(80, 1)).unionByName(prices_frame(spark, "BBB", simulated(80, 2)))
    run = lambda q, waves: jobs.forecast_job(spark, q, scratch, window=60, refit_every=5, waves=waves).forecasts
    rows = lambda df: sorted((r.ticker, r.date) for r in df.collect())
    assert len(rows(run(short, 2))) == 20
    assert len(rows(run(longer, 2))) == 40
    assert rows(run(longer, 3)) == rows(run(longer, 2))


def test_scores_of_one_run_survive_scoring_another(spark, scratch):
    from sigmaflow.sources.tables import read_forecasts, read_runs
    created = dt.datetime(2024, 6, 1)
    runs = spark.createDataFrame([(k, "AAA", 756, 1, None, None, None, None, created) for k in (1, 2)], schemas.RUNS)
    q = prices_frame(spark, "AAA", [0.01, -0.02, 0.015, 0.03, -0.01, 0.02])
    fc = spark.createDataFrame([(r, "AAA", d, 0.2, 5e-6, 0.1, 0.85, True) for r in (1, 2) for d in days(6)],
                               schemas.FORECASTS)
    first = jobs.backtest_job(spark, runs, fc, q, f"{scratch}/a", run_id=2)
    first.runs.write.parquet(f"{scratch}/runs")
    first.forecasts.write.parquet(f"{scratch}/forecasts")
    second = jobs.backtest_job(spark, read_runs(spark, f"{scratch}/runs"), read_forecasts(spark, f"{scratch}/forecasts"),
                               q, f"{scratch}/b", run_id=1)
    assert all(r.sharpe_ratio is not None for r in second.runs.collect())
    assert second.forecasts.where("weight_raw is null").count() == 0
    assert second.forecasts.count() == 12


def test_price_refresh_keeps_what_new_downloads_lack(spark, scratch):
    from helpers import series_bars
    from sigmaflow.session import latest_version
    old = series_bars(spark, "AAA", [10, 11, 12], batch=1)
    first = jobs.price_refresh_job(spark, None, old, scratch)
    assert [(r.ticker, r.n_days, r.n_added, r.n_restated) for r in first.collect()] == [("AAA", 2, 2, 0)]  # a download's first bar has no return
    stored = spark.read.schema(schemas.PRICES_WITH_PROVENANCE).parquet(latest_version(spark, scratch))
    late = dt.datetime(2025, 1, 1)
    new = series_bars(spark, "BBB", [5, 6], batch=2, fetched=late).unionByName(
        series_bars(spark, "AAA", [10, 22], batch=3, fetched=late))
    rows = jobs.price_refresh_job(spark, stored, new, scratch).orderBy("ticker").collect()
    assert [(r.ticker, r.n_days, r.n_added, r.n_restated) for r in rows] == [("AAA", 2, 0, 1), ("BBB", 1, 1, 0)]
