"""Reports on stored forecasts and their weights, with expected values written out by hand."""

import datetime as dt

import pytest

from helpers import days
from sigmaflow import schemas
from sigmaflow.operators import forecasts as fc, registry, sizing

D = days(4)


@pytest.fixture
def stored(spark):
    """One registered run of four days, one of them stored twice, and one run without a registry row."""
    rows = [(1, "AAA", D[0], 0.2, 1e-6, 0.1, 0.8, True), (1, "AAA", D[1], 0.05, 1e-6, 0.25, 0.75, True),
            (1, "AAA", D[2], None, 1e-6, 0.1, 0.8, False), (1, "AAA", D[3], 0.4, 1e-6, 0.5, 0.75, True),
            (2, "BBB", D[0], 0.2, 1e-6, 0.1, 0.8, True)]
    runs = [(1, "AAA", 756, 1, D[0], D[3], None, None, dt.datetime(2024, 6, 1))]
    return spark.createDataFrame([*rows, rows[1]], schemas.FORECASTS), spark.createDataFrame(runs, schemas.RUNS)


def test_weights_of_a_run(stored):
    # Target 0.1 over the forecast, at most 1.5, which a missing forecast gives too: 0.5, 1.5, 1.5, 0.25.
    usage = sizing.cap_usage(sizing.vol_target_weights(*stored)).collect()
    assert [tuple(r) for r in usage] == [(1, 4, 2, 1, 0.5)]
    lagged = sizing.lagged_weights(*stored)
    turnover = sizing.weight_turnover(lagged).collect()
    assert [tuple(r) for r in turnover] == [(1, "AAA", 3, pytest.approx(3.5 / 3), 1.0, 1.0)]
    assert [tuple(r) for r in sizing.weights_preview(lagged, 1, 2).collect()] == [(D[0], 0.2, 0.5, None), (D[1], 0.05, 1.5, 0.5)]
    assert sizing.weights_preview(lagged, None).count() == 0


def test_explosive_days_and_spans(stored):
    forecasts, runs = stored
    assert {(r.run_id, r.date, r.persistence) for r in fc.nonstationary_dates(forecasts).collect()} == {
        (1, D[1], 1.0), (1, D[3], 1.25)}
    assert {tuple(r) for r in fc.stationarity_check(forecasts).collect()} == {(1, 2, False), (2, 0, True)}
    assert {tuple(r) for r in fc.run_date_span(forecasts, runs).collect()} == {
        (1, D[0], D[3], 4, True), (2, D[0], D[0], 1, False)}
    assert [r.run_id for r in registry.latest_run_summary(runs).collect()] == [1]
