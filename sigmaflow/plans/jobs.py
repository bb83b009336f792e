"""Whole jobs: ingestion, baseline volatility, walk-forward forecasting and backtest.

Each job reads its inputs, writes its tables into a fresh version folder below its
output folder (``<out>/v=<time>-<id>``) and returns the written results read back,
so later steps read stored data rather than recompute a long lineage. Nothing is
ever overwritten or deleted: a rerun writes a newer version, which replaces the
earlier output for readers that take the latest committed version.
The ``*_query`` functions run a job over a store folder with its defaults and write
below the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from sigmaflow import schemas
from sigmaflow.functions.columns import clean_ticker
from sigmaflow.operators import (backtest, garch, prices as px, registry, returns, settings_search, sizing,
                                 volatility)
from sigmaflow.session import committed, new_version, shared_dir
from sigmaflow.sources import csv_sink
from sigmaflow.sources.tables import Tables

PRICE_FIELDS = [f.name for f in schemas.PRICES.fields]


# -- ingestion ---------------------------------------------------------------

@dataclass
class IngestResult:
    prices: DataFrame
    quality: DataFrame
    extremes: DataFrame
    folder: str


def ingest_job(spark: SparkSession, bars: DataFrame, out_dir: str,
               tickers: list[str] | None = None, start: str | None = None,
               end: str | None = None) -> IngestResult:
    """Clean landed bars, take in-batch log returns, keep the latest download per key,
    and store the selection as a prices table and one headed CSV per ticker.

    A bar's return needs the previous bar of its batch, which may lie before
    ``start``, so only the ``end`` bound reaches the scan; ``start`` applies to the
    result. An empty selection raises ``ValueError``.
    """
    rows = bars
    if end is not None:
        rows = rows.where(F.col("date") < F.lit(end).cast("date"))
    if tickers is not None:
        rows = rows.where(F.upper(F.trim("ticker")).isin([t.strip().upper() for t in tickers]))
    table = px.prices_with_provenance(rows)
    if start is not None:
        table = table.where(F.col("date") >= F.lit(start).cast("date"))
    if table.isEmpty():
        raise ValueError(f"no bars for tickers={tickers} in [{start}, {end})")
    out_dir = new_version(out_dir)
    px.write_prices(table, f"{out_dir}/prices")
    stored = spark.read.parquet(f"{out_dir}/prices")
    csv_sink.write_csv_per_ticker(stored, f"{out_dir}/csv", schemas.PRICES_CSV_COLUMNS)
    series = stored.select("ticker", "date", "close", "log_return", F.lit(False).alias("is_first"))
    quality = returns.data_quality_report(series)
    extremes = returns.extreme_returns(stored)
    quality.write.parquet(f"{out_dir}/quality")
    extremes.write.parquet(f"{out_dir}/extremes")
    return IngestResult(stored.select(*PRICE_FIELDS), spark.read.parquet(f"{out_dir}/quality"),
                        spark.read.parquet(f"{out_dir}/extremes"), out_dir)


def ingest_job_query(spark: SparkSession, root: str) -> DataFrame:
    return ingest_job(spark, Tables(spark, root).bars, shared_dir(spark, "ingest")).prices


# -- baseline volatility -----------------------------------------------------

@dataclass
class BaselineResult:
    baseline: DataFrame
    report: DataFrame


def baseline_vol_job(spark: SparkSession, prices: DataFrame, out_dir: str,
                     window: int = volatility.REALIZED_WINDOW, shift: bool = False) -> BaselineResult:
    """Rolling realized volatility per ticker, written as a table and headed CSVs,
    with the volatility report. Input without ``log_return`` is rejected."""
    if "log_return" not in [c.lower() for c in prices.columns]:
        raise ValueError("input has no log_return column")
    keep = [c for c in PRICE_FIELDS if c not in ("ticker", "date")]
    base = volatility.realized_volatility(prices, window, shift, keep=keep)
    out_dir = new_version(out_dir)
    base.write.parquet(f"{out_dir}/baseline")
    stored = spark.read.parquet(f"{out_dir}/baseline")
    csv_sink.write_csv_per_ticker(stored, f"{out_dir}/csv", schemas.BASELINE_CSV_COLUMNS)
    report = volatility.volatility_report(stored)
    report.write.parquet(f"{out_dir}/report")
    return BaselineResult(stored, spark.read.parquet(f"{out_dir}/report"))


def baseline_vol_job_query(spark: SparkSession, root: str) -> DataFrame:
    q = px.prices(Tables(spark, root).bars)
    return baseline_vol_job(spark, q, shared_dir(spark, "baseline")).baseline


# -- walk-forward forecasting ------------------------------------------------

FIT_COLUMNS = ["ticker", "date", "forecasted_vol", "omega", "alpha", "beta", "persistence",
               "refit_day", "converged"]


@dataclass
class ForecastResult:
    forecasts: DataFrame
    short_history: DataFrame
    report: DataFrame
    n_nonstationary: int
    n_not_converged: int


def forecast_job(spark: SparkSession, prices: DataFrame, out_dir: str,
                 window: int = garch.WINDOW, refit_every: int = 1, waves: int = 4,
                 block: int | None = None) -> ForecastResult:
    """Distributed walk-forward GARCH(1,1) forecasts for every ticker.

    Tickers are split into ``waves`` by a hash of the ticker; each wave is fitted as
    one distributed job and committed to its own folder. The folder's name holds the
    settings and a checksum of the wave's returns, so a rerun after a stop reuses
    exactly the waves that it would fit alike; with new prices or settings it fits anew.
    """
    if refit_every < 1:
        raise ValueError("refit_every must be at least 1")
    check = returns.history_check(prices, window, refit_every)
    short = check.where(~F.col("eligible"))
    wave = F.pmod(F.xxhash64("ticker"), F.lit(waves))
    row = F.xxhash64("ticker", "date", "log_return")
    marks = {r["wave"]: f"{r['n']}-{(r['low'] ^ r['high'] * 31) & 0xFFFFFFFFFFFFFFFF:016x}" for r in prices.groupBy(
        wave.alias("wave")).agg(F.count("*").alias("n"), F.bit_xor(row).alias("low"),
                                F.sum(F.shiftright(row, 20)).alias("high")).collect()}
    settings = f"window={window},refit={refit_every},block={block or 0},waves={waves}"
    done = []
    for k in range(waves):
        target = f"{out_dir}/fits/{settings}/wave={k},returns={marks.get(k, 0)}"
        attempts = committed(spark, target, "attempt=")
        if not attempts:
            attempt = new_version(target).replace("/v=", "/attempt=")
            (garch.fit_walk_forward(prices.where(wave == k), window, refit_every, block=block)
             .write.parquet(attempt))
            attempts = [attempt]
        done.append(attempts[0])
    fits = spark.read.schema(garch.FIT_SCHEMA).parquet(*done).select(*FIT_COLUMNS)
    run_dir = new_version(f"{out_dir}/outputs")
    with_prices = fits.join(prices.select(*PRICE_FIELDS), ["ticker", "date"], "inner")
    csv_sink.write_csv_per_ticker(with_prices, f"{run_dir}/csv", schemas.FORECASTS_CSV_COLUMNS)
    report = fits.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count(F.when(F.col("refit_day"), 1)).alias("n_refits"),
        F.avg("forecasted_vol").alias("mean_vol"), F.min("forecasted_vol").alias("min_vol"),
        F.max("forecasted_vol").alias("max_vol"),
        F.max_by("forecasted_vol", "date").alias("latest_vol"),
        F.avg("alpha").alias("mean_alpha"), F.avg("beta").alias("mean_beta"),
        F.avg("persistence").alias("mean_persistence"),
        F.count(F.when(F.col("persistence") >= 1.0, 1)).alias("n_nonstationary"),
        F.count(F.when(F.col("refit_day") & ~F.col("converged"), 1)).alias("n_not_converged"),
        F.min(F.when(F.col("refit_day") & ~F.col("converged"), F.col("date")))
        .alias("first_not_converged"))
    report.write.parquet(f"{run_dir}/report")
    report = spark.read.parquet(f"{run_dir}/report")
    totals = report.agg(F.sum("n_nonstationary"), F.sum("n_not_converged")).first()
    return ForecastResult(fits, short, report, int(totals[0] or 0), int(totals[1] or 0))


def forecast_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = shared_dir(spark, "forecast")
    # Store the prices table once: every wave and the final join read it back.
    px.write_prices(px.prices(Tables(spark, root).bars), f"{out}/prices")
    q = spark.read.schema(schemas.PRICES).parquet(f"{out}/prices")
    return forecast_job(spark, q, out).forecasts


# -- choosing settings out of sample --------------------------------------------

def settings_walk_forward_job(spark: SparkSession, prices: DataFrame, out_dir: str,
                              windows: tuple[int, ...] = settings_search.WINDOWS,
                              refit_every: int = settings_search.REFIT_EVERY) -> DataFrame:
    """Trade every ticker each year with the settings that did best before, and report how they did.

    The forecasts of every training window are stored below ``out_dir`` before the settings are
    compared, so that a lost executor costs no fits.
    """
    parts = []
    for window in windows:
        target = new_version(f"{out_dir}/forecasts-{window}")
        (garch.fit_walk_forward(prices, window, refit_every).select("ticker", "date", "forecasted_vol")
         .write.parquet(target))
        parts.append(spark.read.parquet(target).withColumn("window_size", F.lit(int(window))))
    forecasts = parts[0]
    for part in parts[1:]:
        forecasts = forecasts.unionByName(part)
    choices = settings_search.yearly_choices(settings_search.setting_days(forecasts, prices, len(windows)))
    target = new_version(f"{out_dir}/choices")
    choices.write.parquet(target)
    return spark.read.parquet(target)


def settings_walk_forward_query(spark: SparkSession, root: str) -> DataFrame:
    out = shared_dir(spark, "settings")
    px.write_prices(px.prices(Tables(spark, root).bars), f"{out}/prices")
    return settings_walk_forward_job(spark, spark.read.schema(schemas.PRICES).parquet(f"{out}/prices"), out)


# -- refreshing the stored prices ----------------------------------------------

def price_refresh_job(spark: SparkSession, stored: DataFrame | None, bars: DataFrame, out_dir: str) -> DataFrame:
    """Merge newly landed ``bars`` into the ``stored`` prices (with provenance) and write the
    whole table as a new version of ``out_dir``.

    Tickers and dates that the new downloads lack keep their rows. Returns one row per
    ticker: its days, how many were added and how many restated, and its first and last.
    """
    before = stored if stored is not None else spark.createDataFrame([], schemas.PRICES_WITH_PROVENANCE)
    target = new_version(out_dir)
    px.write_prices(px.prices_upsert(before, bars), target)
    after = spark.read.schema(schemas.PRICES_WITH_PROVENANCE).parquet(target)
    values = [c for c in PRICE_FIELDS if c not in ("ticker", "date")]
    old = before.select("ticker", "date", F.struct(*values).alias("_old"))
    rows = after.select("ticker", "date", F.struct(*values).alias("_new")).join(old, ["ticker", "date"], "left")
    return rows.groupBy("ticker").agg(
        F.count("*").alias("n_days"), F.count_if(F.col("_old").isNull()).alias("n_added"),
        F.count_if(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("n_restated"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def price_refresh_job_query(spark: SparkSession, root: str, cutoff: str = "2027-01-01 00:00:00") -> DataFrame:
    """Load the downloads fetched before ``cutoff``, then refresh the table with the others."""
    bars = Tables(spark, root).bars
    fresh = bars.where(F.col("fetched_at") >= F.lit(cutoff).cast("timestamp_ntz")).select("batch_id").distinct()
    out = shared_dir(spark, "price_refresh")
    first = new_version(f"{out}/prices")
    px.write_prices(px.prices_upsert(None, bars.join(fresh, "batch_id", "left_anti").select(*bars.columns)), first)
    stored = spark.read.schema(schemas.PRICES_WITH_PROVENANCE).parquet(first)
    return price_refresh_job(spark, stored, bars.join(fresh, "batch_id", "left_semi").select(*bars.columns),
                             f"{out}/prices")


# -- backtest ----------------------------------------------------------------

def run_prices(tables: Tables, run_id: int | None) -> DataFrame:
    """The prices that one run needs: only its tickers' bars are merged."""
    names = [r.ticker for r in tables.forecasts.where(F.col("run_id") == F.lit(run_id))
             .select("ticker").distinct().collect()]
    return px.prices(tables.bars.where(clean_ticker("ticker").isin(names)))


@dataclass
class BacktestResult:
    report: DataFrame
    runs: DataFrame
    forecasts: DataFrame


def backtest_job(spark: SparkSession, runs: DataFrame, forecasts: DataFrame, prices: DataFrame,
                 out_dir: str, run_id: int | None = None, target_vol: float | None = None,
                 weight_clip: float | None = None) -> BacktestResult:
    """Size, lag and score one run; record its settings, weights and metrics.

    The run's own target and cap are kept unless new ones are given (defaults 0.10
    and 1.5 when none is recorded). Other runs' rows are left as they were.
    """
    run = run_id if run_id is not None else registry.latest_run_id(runs)
    if run is None:
        raise ValueError("the registry holds no runs")
    current = runs.where(F.col("run_id") == run).select("target_vol", "weight_clip").first()
    t = target_vol if target_vol is not None else (
        current["target_vol"] if current and current["target_vol"] is not None
        else sizing.DEFAULT_TARGET_VOL)
    c = weight_clip if weight_clip is not None else (
        current["weight_clip"] if current and current["weight_clip"] is not None
        else sizing.DEFAULT_WEIGHT_CLIP)
    configured = registry.run_set_config(runs, run, t, c)
    out_dir = new_version(out_dir)
    configured.write.parquet(f"{out_dir}/runs_configured")
    configured = spark.read.parquet(f"{out_dir}/runs_configured")
    # Only the run's own forecasts are written; the others are read where they stand.
    mine = F.col("run_id") == F.lit(run)
    weighted = registry.forecasts_add_weights(forecasts.where(mine), configured, run)
    weighted.write.parquet(f"{out_dir}/vol_forecasts")
    weighted = spark.read.schema(weighted.schema).parquet(f"{out_dir}/vol_forecasts")
    others = forecasts.where(~mine | F.col("run_id").isNull())
    daily = backtest.daily_rows(forecasts, configured, prices, [run])
    scored = backtest.score_daily(daily)
    scored.write.parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    stored_runs = registry.run_store_metrics(configured, scored, run)
    stored_runs.write.parquet(f"{out_dir}/backtest_runs")
    report = backtest.backtest_report(scored, configured, run)
    return BacktestResult(report, spark.read.parquet(f"{out_dir}/backtest_runs"),
                          others.unionByName(weighted, allowMissingColumns=True))


def backtest_job_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backtest_job(spark, t.runs, t.forecasts, run_prices(t, registry.latest_run_id(t.runs)),
                        shared_dir(spark, "backtest")).report


# -- CSV export --------------------------------------------------------------

def csv_export(spark: SparkSession, prices: DataFrame, out_dir: str,
               columns: list[str] = schemas.PRICES_CSV_COLUMNS) -> DataFrame:
    """Write one headed CSV per ticker into a new version folder and return the rows
    as written (read back). The newest version replaces earlier output for readers."""
    written = csv_sink.write_csv_per_ticker(prices, out_dir, columns)
    return csv_sink.read_csv_per_ticker(spark, written, columns)


def csv_export_query(spark: SparkSession, root: str) -> DataFrame:
    q = px.prices(Tables(spark, root).bars)
    return csv_export(spark, q, shared_dir(spark, "csv_export"))
