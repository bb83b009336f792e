"""The run registry: registering, configuring, scoring, deleting and checking runs.

Plain Parquet cannot be updated in place, so every change is a pure function from
the old table to the new one; callers write the result to a new location, never
over its own input. Forecasts are written before the run rows that make them
visible, so a failure never leaves half a run behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sigmaflow.functions.columns import count_if
from sigmaflow.operators import sizing
from sigmaflow.schemas import RUN_METRICS


def latest_run_id(runs: DataFrame) -> int | None:
    """The highest run id (one scalar from the tiny registry), or None without runs."""
    value = runs.agg(F.max("run_id")).first()[0]
    return int(value) if value is not None else None


def next_run_id(runs: DataFrame, forecasts: DataFrame) -> int:
    """One above every run id in use, those of forecasts without a registry row included."""
    used = runs.select("run_id").unionByName(forecasts.select("run_id"))
    return (latest_run_id(used) or 0) + 1


def latest_run_summary(runs: DataFrame) -> DataFrame:
    """The newest run's row as stored; no row without runs."""
    top = runs.agg(F.max("run_id").alias("run_id"))
    return runs.join(top, "run_id", "left_semi").select(*runs.columns)


def orphan_runs(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Forecast run ids missing from the registry, with ticker and date span."""
    return (forecasts.join(runs.select("run_id"), "run_id", "left_anti")
            .groupBy("run_id").agg(F.min("ticker").alias("ticker"),
                                   F.min("date").alias("start_date"),
                                   F.max("date").alias("end_date")))


def relabel_forecasts(forecasts: DataFrame, registered: DataFrame) -> DataFrame:
    """Forecasts with orphan run ids replaced by the ids ``run_register`` gave them."""
    ids = registered.select(F.col("old_run_id").alias("run_id"), F.col("run_id").alias("_new"))
    return (forecasts.join(ids, "run_id", "left")
            .withColumn("run_id", F.coalesce("_new", "run_id")).drop("_new")
            .select(*forecasts.columns))


def run_set_config(runs: DataFrame, run_id: int | None, target_vol: float = 0.10,
                   weight_clip: float = 1.5) -> DataFrame:
    """Every registry row; the chosen run gets the target and cap, others are unchanged."""
    chosen = F.col("run_id") == F.lit(run_id)
    return runs.select(*[
        (F.when(chosen, F.lit(float(target_vol))).otherwise(F.col(c)).alias(c) if c == "target_vol"
         else F.when(chosen, F.lit(float(weight_clip))).otherwise(F.col(c)).alias(c)
         if c == "weight_clip" else F.col(c)) for c in runs.columns])


WEIGHT_COLUMNS = ["weight_raw", "weight"]


def forecasts_add_weights(forecasts: DataFrame, runs: DataFrame, run_id: int | None) -> DataFrame:
    """Distinct forecasts with ``weight_raw`` and ``weight`` filled for one run.

    Columns are added when missing; other runs keep the values they already have.
    """
    f = sizing.distinct_forecasts(forecasts)
    for c in WEIGHT_COLUMNS:
        if c not in f.columns:
            f = f.withColumn(c, F.lit(None).cast("double"))
    chosen = f.where(F.col("run_id") == F.lit(run_id))
    others = f.where(~(F.col("run_id") == F.lit(run_id)) | F.col("run_id").isNull()) \
        if run_id is not None else f
    sized = chosen.drop(*WEIGHT_COLUMNS).join(sizing.run_sizing(runs), "run_id", "left")
    sized = sized.withColumn("target_vol", F.coalesce("target_vol", F.lit(sizing.DEFAULT_TARGET_VOL))) \
        .withColumn("weight_clip", F.coalesce("weight_clip", F.lit(sizing.DEFAULT_WEIGHT_CLIP)))
    sized = sized.withColumn("weight_raw", sizing.raw_weight(
        F.col("forecasted_vol"), F.col("target_vol"), F.col("weight_clip")))
    sized = sizing.lag_weights(sized).select(*f.columns)
    return others.unionByName(sized)


def run_store_metrics(runs: DataFrame, metrics: DataFrame, run_id: int | None) -> DataFrame:
    """Every registry row plus the strategy's unrounded Sharpe, drawdown and Calmar.

    The chosen run takes the new values, NULLs included; other runs keep what they
    had (NULL when nothing was stored before).
    """
    r = runs
    for c in RUN_METRICS:
        if c not in r.columns:
            r = r.withColumn(c, F.lit(None).cast("double"))
    new = (metrics.where(F.col("run_id") == F.lit(run_id))
           .groupBy("run_id").agg(F.first("strat_sharpe").alias("_sharpe"),
                                  F.first("strat_max_drawdown").alias("_mdd"),
                                  F.first("strat_calmar").alias("_calmar")))
    chosen = F.col("run_id") == F.lit(run_id)
    joined = r.join(new, "run_id", "left")
    values = {"sharpe_ratio": "_sharpe", "max_drawdown": "_mdd", "calmar_ratio": "_calmar"}
    return joined.select(*[
        F.when(chosen, F.col(values[c])).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in r.columns])


def run_delete_cascade(runs: DataFrame, forecasts: DataFrame,
                       doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registry and forecasts without the runs in ``doomed`` (a ``run_id`` column).

    Forecasts of runs missing from the registry stay; deleting again changes nothing.
    """
    ids = doomed.select("run_id").distinct()
    return (runs.join(ids, "run_id", "left_anti"),
            forecasts.join(ids, "run_id", "left_anti").select(*forecasts.columns))


def integrity_check(bars: DataFrame, runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Violations of the store's key, not-null, foreign-key and length rules.

    Always eight rows, one per (table, rule). Lengths count characters.
    """
    too_long = F.length(F.trim("ticker")) > 10
    b = bars.agg(count_if(too_long).alias("ticker_too_long"),
                 count_if(F.col("ticker").isNull() | F.col("date").isNull()).alias("null_key"))
    dup_runs = (runs.where(F.col("run_id").isNotNull()).groupBy("run_id").count()
                .agg(count_if(F.col("count") > 1).alias("duplicate_key")))
    r = runs.agg(
        count_if(F.col("ticker").isNull() | F.col("window_size").isNull()
                 | F.col("refit_every").isNull() | F.col("created_at").isNull())
        .alias("null_required"),
        count_if(too_long).alias("ticker_too_long"))
    dup_fc = (forecasts.groupBy("run_id", "ticker", "date").count()
              .agg(count_if(F.col("count") > 1).alias("duplicate_key")))
    # Orphans and missing keys come from one pass over the forecasts.
    known = runs.select("run_id").distinct().withColumn("_known", F.lit(True))
    fc_checks = forecasts.join(known, "run_id", "left").agg(
        count_if(F.col("_known").isNull()).alias("orphan_run"),
        count_if(F.col("run_id").isNull() | F.col("ticker").isNull()
                 | F.col("date").isNull()).alias("null_key"))

    def rows(df, table, rules):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(rule).cast("bigint").alias("n_violations")) for rule in rules]))
            .alias("_r")).select("_r.*")

    parts = [rows(b, "bars", ["ticker_too_long", "null_key"]),
             rows(dup_runs, "backtest_runs", ["duplicate_key"]),
             rows(r, "backtest_runs", ["null_required", "ticker_too_long"]),
             rows(dup_fc, "vol_forecasts", ["duplicate_key"]),
             rows(fc_checks, "vol_forecasts", ["orphan_run", "null_key"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LATEST_RUN_SUMMARY_SQL = """
SELECT * FROM backtest_runs WHERE run_id = (SELECT max(run_id) FROM backtest_runs)
"""

RUN_SET_CONFIG_SQL = """
SELECT run_id, ticker, window_size, refit_every, start_date, end_date,
       CASE WHEN run_id = (SELECT max(run_id) FROM backtest_runs) THEN 1e-1 ELSE target_vol END
         AS target_vol,
       CASE WHEN run_id = (SELECT max(run_id) FROM backtest_runs) THEN 15e-1 ELSE weight_clip END
         AS weight_clip,
       created_at
FROM backtest_runs
"""

RUN_DELETE_CASCADE_SQL = """
SELECT * FROM vol_forecasts
WHERE run_id NOT IN (SELECT run_id FROM backtest_runs WHERE refit_every = 21)
"""

INTEGRITY_CHECK_SQL = """
SELECT 'bars' AS table_name, 'ticker_too_long' AS rule,
       count(*) FILTER (WHERE length(trim(ticker)) > 10) AS n_violations FROM bars
UNION ALL SELECT 'bars', 'null_key', count(*) FILTER (WHERE ticker IS NULL OR date IS NULL) FROM bars
UNION ALL SELECT 'backtest_runs', 'duplicate_key',
       (SELECT count(*) FROM (SELECT run_id FROM backtest_runs WHERE run_id IS NOT NULL
                              GROUP BY run_id HAVING count(*) > 1))
UNION ALL SELECT 'backtest_runs', 'null_required',
       count(*) FILTER (WHERE ticker IS NULL OR window_size IS NULL OR refit_every IS NULL
                        OR created_at IS NULL) FROM backtest_runs
UNION ALL SELECT 'backtest_runs', 'ticker_too_long',
       count(*) FILTER (WHERE length(trim(ticker)) > 10) FROM backtest_runs
UNION ALL SELECT 'vol_forecasts', 'duplicate_key',
       (SELECT count(*) FROM (SELECT 1 FROM vol_forecasts GROUP BY run_id, ticker, date
                              HAVING count(*) > 1))
UNION ALL SELECT 'vol_forecasts', 'orphan_run',
       count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM backtest_runs)) FROM vol_forecasts
UNION ALL SELECT 'vol_forecasts', 'null_key',
       count(*) FILTER (WHERE run_id IS NULL OR ticker IS NULL OR date IS NULL) FROM vol_forecasts
"""

RUN_REGISTER_SQL = """
WITH o AS (
  SELECT run_id, min(ticker) AS ticker, min(date) AS start_date, max(date) AS end_date
  FROM vol_forecasts WHERE run_id NOT IN (SELECT run_id FROM backtest_runs) GROUP BY run_id
)
SELECT ((SELECT coalesce(max(run_id), 0) FROM backtest_runs) + row_number() OVER (ORDER BY run_id))::BIGINT
         AS run_id,
       ticker, 756 AS window_size, 1 AS refit_every, start_date, end_date,
       NULL::DOUBLE AS target_vol, NULL::DOUBLE AS weight_clip,
       TIMESTAMP '2027-01-01 00:00:00' AS created_at
FROM o
"""

FORECASTS_ADD_WEIGHTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM vol_forecasts),
top AS (SELECT max(run_id) AS run_id FROM backtest_runs),
c AS (
  SELECT f.*, coalesce(r.target_vol, 1e-1) AS t, coalesce(r.weight_clip, 15e-1) AS cl
  FROM f JOIN top USING (run_id) LEFT JOIN backtest_runs r USING (run_id)
),
w AS (
  SELECT *, CASE WHEN forecasted_vol IS NULL OR forecasted_vol = 0 THEN cl
                 ELSE least(t / forecasted_vol, cl) END AS weight_raw
  FROM c
)
SELECT run_id, ticker, date, forecasted_vol, omega, alpha, beta, refit_day, weight_raw,
       lag(weight_raw) OVER (PARTITION BY run_id, ticker ORDER BY date) AS weight
FROM w
UNION ALL
SELECT run_id, ticker, date, forecasted_vol, omega, alpha, beta, refit_day,
       NULL::DOUBLE AS weight_raw, NULL::DOUBLE AS weight
FROM f WHERE run_id IS DISTINCT FROM (SELECT run_id FROM top)
"""
