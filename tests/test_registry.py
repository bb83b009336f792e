import datetime as dt

from pyspark.sql import functions as F

from helpers import bars, days
from sigmaflow import schemas
from sigmaflow.operators import registry

CREATED = dt.datetime(2024, 6, 1)


def runs(spark, rows):
    return spark.createDataFrame(
        [(r, t, w, k, None, None, tv, wc, CREATED) for r, t, w, k, tv, wc in rows], schemas.RUNS)


def forecasts(spark, rows):
    """Rows of (run_id, ticker, day index)."""
    d = days(10)
    return spark.createDataFrame(
        [(r, t, d[i], 0.2, 5e-6, 0.1, 0.85, True) for r, t, i in rows], schemas.FORECASTS)


def test_set_config_touches_only_the_chosen_run(spark):
    r = runs(spark, [(1, "AAA", 756, 1, None, None), (2, "AAA", 252, 5, 0.2, 2.0)])
    out = {x.run_id: x for x in registry.run_set_config(r, 1, 0.12, 1.8).collect()}
    assert (out[1].target_vol, out[1].weight_clip) == (0.12, 1.8)
    assert (out[2].target_vol, out[2].weight_clip) == (0.2, 2.0)


def test_add_weights_fills_one_run_and_keeps_others(spark):
    r = runs(spark, [(1, "AAA", 756, 1, None, None), (2, "AAA", 756, 1, None, None)])
    f = forecasts(spark, [(1, "AAA", 0), (1, "AAA", 1), (2, "AAA", 0), (2, "AAA", 1)])
    once = registry.forecasts_add_weights(f, r, 2)
    rows = {(x.run_id, x.date): x for x in once.collect()}
    d = days(2)
    assert rows[(1, d[0])].weight_raw is None and rows[(1, d[1])].weight is None
    assert rows[(2, d[0])].weight_raw == 0.5 and rows[(2, d[1])].weight == 0.5
    twice = registry.forecasts_add_weights(once, r, 1)
    again = {(x.run_id, x.date): x for x in twice.collect()}
    assert again[(2, d[1])].weight == 0.5 and again[(1, d[1])].weight == 0.5


def test_store_metrics_overwrites_with_nulls_for_the_chosen_run_only(spark):
    r = runs(spark, [(1, "AAA", 756, 1, None, None), (2, "AAA", 756, 1, None, None)])
    metrics = spark.createDataFrame([(2, "AAA", None, -0.1, None)],
                                    "run_id long, ticker string, strat_sharpe double, "
                                    "strat_max_drawdown double, strat_calmar double")
    out = {x.run_id: x for x in registry.run_store_metrics(r, metrics, 2).collect()}
    assert out[2].max_drawdown == -0.1 and out[2].sharpe_ratio is None
    assert out[1].max_drawdown is None


def test_delete_cascade_removes_runs_and_their_forecasts_only(spark):
    r = runs(spark, [(1, "AAA", 756, 1, None, None), (2, "AAA", 756, 21, None, None)])
    f = forecasts(spark, [(1, "AAA", 0), (2, "AAA", 0), (2, "AAA", 0), (3, "AAA", 0)])
    doomed = r.where(F.col("refit_every") == 21).select("run_id")
    kept_runs, kept_fc = registry.run_delete_cascade(r, f, doomed)
    assert sorted(x.run_id for x in kept_runs.collect()) == [1]
    assert sorted(x.run_id for x in kept_fc.collect()) == [1, 3]
    _, again = registry.run_delete_cascade(kept_runs, kept_fc, doomed)
    assert again.count() == 2


def test_integrity_check_counts_one_violation_of_each_rule(spark):
    d = days(3)
    b = bars(spark, [("TOOLONGTICKER", d[0], 1.0, 1), ("AAA", None, 1.0, 1), ("AAA", d[1], 1.0, 1)])
    r = spark.createDataFrame(
        [(1, "AAA", 756, 1, None, None, None, None, CREATED),
         (1, "AAA", 756, 1, None, None, None, None, CREATED),
         (2, None, 756, 1, None, None, None, None, CREATED),
         (3, "ELEVENCHARS", 756, 1, None, None, None, None, CREATED)], schemas.RUNS)
    f = forecasts(spark, [(1, "AAA", 0), (1, "AAA", 0), (4, "AAA", 1)])
    out = {(x.table_name, x.rule): x.n_violations for x in registry.integrity_check(b, r, f).collect()}
    assert len(out) == 8
    assert out[("bars", "ticker_too_long")] == 1 and out[("bars", "null_key")] == 1
    assert out[("backtest_runs", "duplicate_key")] == 1
    assert out[("backtest_runs", "null_required")] == 1
    assert out[("backtest_runs", "ticker_too_long")] == 1
    assert out[("vol_forecasts", "duplicate_key")] == 1
    assert out[("vol_forecasts", "orphan_run")] == 1
    assert out[("vol_forecasts", "null_key")] == 0
