import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import prices_frame
from sigmaflow.operators import garch


def simulated(n, seed):
    rng = np.random.default_rng(seed)
    h, out = 1.0, []
    for _ in range(n):
        x = np.sqrt(h) * rng.standard_normal()
        out.append(float(x) / 100.0)
        h = 0.05 + 0.1 * x * x + 0.85 * h
    return out


def test_refit_schedule_marks_every_kth_day(spark):
    q = prices_frame(spark, "AAA", [0.01] * 12)
    rows = garch.refit_schedule(q, window=5, refit_every=3).orderBy("date").collect()
    assert [r.refit_day for r in rows] == [True, False, False, True, False, False, True]
    with pytest.raises(ValueError):
        garch.refit_schedule(q, window=5, refit_every=0)


def test_short_history_gives_no_forecasts(spark):
    q = prices_frame(spark, "AAA", [0.01, -0.01] * 3)
    assert garch.walk_forward_windows(q, window=6).count() == 0
    assert garch.walk_forward_windows(q, window=5).count() == 1


def test_fixed_forecast_matches_column_recursion(spark):
    q = prices_frame(spark, "AAA", simulated(40, 1))
    block = garch.garch_forecast_fixed(q, window=30, block=4).orderBy("date").collect()
    _, vol = garch.recursion_forecast(F.col("window"), 0.05, 0.10, 0.85)
    jvm = (garch.walk_forward_windows(q, window=30).select("date", vol.alias("v"))
           .orderBy("date").collect())
    assert len(block) == len(jvm) == 10
    for a, b in zip(block, jvm):
        assert a.forecasted_vol == pytest.approx(b.v, rel=1e-12)


def test_walk_forward_forecasts_follow_their_own_parameters(spark):
    rets = simulated(140, 2)
    q = prices_frame(spark, "AAA", rets)
    rows = garch.fit_walk_forward(q, window=100, refit_every=4, block=8).orderBy("date").collect()
    assert len(rows) == 40
    assert [r.refit_day for r in rows[:5]] == [True, False, False, False, True]
    for i, r in enumerate(rows):
        x = np.array(rets[i:i + 100]) * 100
        h = r.omega_pct + (r.alpha + r.beta) * np.mean(x * x)
        for v in x:
            h = r.omega_pct + r.alpha * v * v + r.beta * h
        assert r.forecasted_vol == pytest.approx(np.sqrt(h) / 100 * np.sqrt(252), rel=1e-10)
    # Parameters change only on refit days.
    for prev, cur in zip(rows, rows[1:]):
        if not cur.refit_day:
            assert (cur.alpha, cur.beta, cur.omega) == (prev.alpha, prev.beta, prev.omega)


def test_results_do_not_depend_on_block_size_or_other_tickers(spark):
    with pytest.raises(ValueError):
        garch.fit_walk_forward(prices_frame(spark, "AAA", [0.01] * 20), 10, 2, block=6)
    a = prices_frame(spark, "AAA", simulated(130, 3))
    b = prices_frame(spark, "BBB", simulated(125, 4))
    one = {r.date: r for r in garch.fit_walk_forward(a, 100, 2, block=20).collect()}
    two = {r.date: r for r in garch.fit_walk_forward(a.unionByName(b), 100, 2, block=40)
           .where(F.col("ticker") == "AAA").collect()}
    assert one.keys() == two.keys()
    for d in one:
        assert one[d].forecasted_vol == pytest.approx(two[d].forecasted_vol, rel=1e-7)


def test_changing_a_return_changes_no_earlier_forecast(spark):
    rets = simulated(130, 5)
    base = {r.date: r.forecasted_vol for r in
            garch.fit_walk_forward(prices_frame(spark, "AAA", rets), 100, 1, block=20).collect()}
    changed = list(rets)
    changed[115] *= 5
    after = {r.date: r.forecasted_vol for r in
             garch.fit_walk_forward(prices_frame(spark, "AAA", changed), 100, 1, block=20).collect()}
    dates = sorted(base)
    cut = dates.index(sorted(base)[115 - 100])
    for d in dates[:cut + 1]:
        assert base[d] == after[d]


def test_many_targets_on_one_ticker_are_sliced_without_loss(spark, monkeypatch):
    numbered = garch.numbered_returns(prices_frame(spark, "AAA", np.random.default_rng(3).normal(0, 0.01, 90).tolist()))
    targets = numbered.where("i >= 59").crossJoin(spark.range(5).withColumnRenamed("id", "run_id")).select(
        "run_id", "ticker", "date", F.col("i").alias("as_of"), F.lit(60).alias("window_size"),
        F.lit(0.05).alias("omega_pct"), F.lit(0.1).alias("alpha"), F.lit(0.85).alias("beta"))
    targets = spark.createDataFrame(targets.collect(), targets.schema)
    rows = lambda: sorted(tuple(r) for r in garch.evaluate_windows(numbered, targets, 60).collect())
    whole = rows()
    monkeypatch.setattr(garch, "SLICE_TARGETS", 7)
    sliced = rows()
    assert len(whole) == len(sliced) == 155
    assert [r[:3] for r in whole] == [r[:3] for r in sliced]
    assert np.allclose([r[3:] for r in whole], [r[3:] for r in sliced])


def test_rare_refits_share_longer_blocks():
    assert garch.block_days(1) == 500
    for every in (5, 21, 63):
        days = garch.block_days(every)
        assert days % garch.anchor_unit(every) == 0 and days // every >= 100
