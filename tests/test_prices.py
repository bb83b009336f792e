import datetime as dt
import math

import pytest

from helpers import FETCH, bars, days, series_bars
from sigmaflow.operators import prices as px


def collect(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_returns_are_taken_within_a_batch(spark):
    rows = px.prices(series_bars(spark, "AAA", [100, 110, 99, 99, 108.9])).orderBy("date").collect()
    assert [round(r.log_return, 6) for r in rows] == [0.09531, -0.105361, 0.0, 0.09531]


def test_missing_close_removes_that_return_and_the_next(spark):
    d = days(4)
    b = bars(spark, [("AAA", d[0], 100.0, 1), ("AAA", d[1], None, 1),
                     ("AAA", d[2], 110.0, 1), ("AAA", d[3], 121.0, 1)])
    # The second bar keeps its volume, so it is not wholly empty.
    rows = px.prices(b).collect()
    assert [(r.date, round(r.log_return, 6)) for r in rows] == [(d[3], 0.09531)]


def test_wholly_empty_bar_is_dropped_so_the_return_spans_it(spark):
    d = days(4)
    b = bars(spark, [("AAA", d[0], 100.0, 1), ("AAA", d[1], None, 1, FETCH, None),
                     ("AAA", d[2], 110.0, 1), ("AAA", d[3], 121.0, 1)])
    rows = px.prices(b).orderBy("date").collect()
    assert [round(r.log_return, 6) for r in rows] == [0.09531, 0.09531]


def test_nan_and_zero_closes_give_no_return(spark):
    d = days(4)
    b = bars(spark, [("AAA", d[0], 100.0, 1), ("AAA", d[1], float("nan"), 1),
                     ("AAA", d[2], 0.0, 1), ("AAA", d[3], 121.0, 1)])
    assert px.prices(b).count() == 0


def test_latest_download_wins_and_tickers_are_cleaned(spark):
    d = days(3)
    early = [(" aaa ", x, c, 1, FETCH) for x, c in zip(d, [100.0, 110.0, 121.0])]
    # A later download restates the series by a common factor.
    late = [("AAA", x, c, 2, FETCH + dt.timedelta(days=30)) for x, c in zip(d, [50.0, 55.0, 66.0])]
    rows = px.prices(bars(spark, early + late)).orderBy("date").collect()
    assert {r.ticker for r in rows} == {"AAA"}
    assert [r.close for r in rows] == [55.0, 66.0]
    assert rows[1].log_return == pytest.approx(math.log(66 / 55))


def test_ties_on_fetch_time_go_to_the_higher_batch(spark):
    d = days(2)
    rows = [("AAA", d[0], 100.0, 1), ("AAA", d[1], 110.0, 1),
            ("AAA", d[0], 200.0, 2), ("AAA", d[1], 240.0, 2)]
    out = px.prices(bars(spark, rows)).collect()
    assert out[0].close == 240.0


def test_exact_copies_are_merged_but_conflicting_rows_fail(spark):
    d = days(3)
    rows = [("AAA", x, c, 1) for x, c in zip(d, [100.0, 110.0, 121.0])]
    assert px.prices(bars(spark, rows + rows[1:2])).count() == 2
    bad = rows + [("AAA", d[1], 111.0, 1)]
    with pytest.raises(Exception, match="holds two different rows"):
        px.prices(bars(spark, bad)).collect()


def test_copies_are_found_without_a_table_of_keys(spark, capsys):
    d = days(3)
    rows = [("AAA", x, c, 1) for x, c in zip(d, [100.0, None, 121.0])]
    found = px.batch_returns(bars(spark, [*rows, *rows, ("BBB", d[0], 5.0, 2), ("BBB", d[1], 10.0, 2)]))
    found.explain()
    plan = capsys.readouterr().out
    assert "Aggregate(" not in plan and plan.count("Sort [") == 1
    assert [(r.ticker, r.date, round(r.log_return, 6)) for r in found.collect()] == [("BBB", d[1], 0.693147)]
    with pytest.raises(Exception, match="holds two different rows"):
        px.batch_returns(bars(spark, [*rows, ("AAA", d[1], 7.0, 1)])).collect()


def test_upsert_is_idempotent_and_order_free(spark):
    d = days(4)
    first = bars(spark, [("AAA", x, c, 1) for x, c in zip(d[:3], [100.0, 110.0, 121.0])])
    second = bars(spark, [("AAA", x, c, 2, FETCH + dt.timedelta(days=9))
                          for x, c in zip(d[1:], [10.0, 12.0, 13.0])])
    a = px.prices_upsert(px.prices_upsert(None, first), second)
    b = px.prices_upsert(px.prices_upsert(None, second), first)
    c = px.prices_upsert(a, second)
    key = ("ticker", "date")
    assert collect(a, *key) == collect(b, *key) == collect(c, *key)


def test_ohlcv_scan_filters_and_fails_when_empty(spark):
    b = series_bars(spark, "AAA", [100, 101, 102])
    assert px.ohlcv_scan(b, tickers=[" aaa"], start="2024-01-02").count() == 2
    with pytest.raises(ValueError):
        px.ohlcv_scan(b, tickers=["ZZZ"])


def test_prices_match_the_same_query_in_sql(spark, data_dir):
    import duckdb
    root = f"{data_dir}/sf0.001"
    from sigmaflow.sources.tables import Tables
    got = sorted((r.ticker, r.date, r.log_return) for r in px.prices(Tables(spark, root).bars).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bars AS SELECT * FROM '{root}/bars.parquet'")
    want = sorted((t, d, lr) for t, d, _, _, _, _, _, lr in con.execute(px.PRICES_SQL).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[2] == pytest.approx(w[2], rel=1e-12)


def test_a_later_download_replaces_values_with_nulls(spark):
    d = days(3)
    old = [("AAA", x, c, 1, FETCH, 500) for x, c in zip(d, [100.0, 110.0, 121.0])]
    new = [("AAA", x, c, 2, FETCH + dt.timedelta(days=5), None) for x, c in zip(d, [100.0, 110.0, 121.0])]
    rows = px.prices(bars(spark, old + new)).collect()
    assert {r.volume for r in rows} == {None}


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    from sigmaflow.plans import catalog
    root = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, catalog.backtest_all_runs(spark, root).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, catalog.backtest_all_runs(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert all(u == pytest.approx(v, rel=1e-9) for u, v in zip(x[3:], y[3:]) if u is not None)


def test_bars_are_dealt_over_many_partitions_that_spark_joins(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    rows = px.prices(series_bars(spark, "AAA", range(100, 128)))
    assert int(spark.conf.get(setting)) >= 200
    assert rows.count() == 27 and rows.rdd.getNumPartitions() < 10
