"""The keyed daily prices table and the operators that build it from landed bars.

Landed bars arrive in download batches. Each batch holds one ticker and one fetch
time; later downloads restate older bars by a common factor, so returns are only
comparable within one batch. The prices table therefore takes each bar's log return
inside its own batch and then keeps, for every (ticker, date), the row of the latest
download (ties to the higher batch id).

Plan shape: one exchange on ``batch_id`` and one sort serve both the removal of repeated
rows and the in-batch lag (a batch is one ticker's history, so it is bounded by the
calendar); the latest-download choice is a ``max_by`` hash aggregate on
``(ticker, date)`` with partial aggregation before its exchange, so a ticker that
is downloaded again and again (a third of all rows) is reduced map-side and spread
over its dates rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sigmaflow.functions.columns import by_date, all_null, clean_ticker, log_ratio, nan_as_null
from sigmaflow.schemas import PRICES, VALUE_COLUMNS
from sigmaflow.session import split_finely

PRICE_FIELDS = [f.name for f in PRICES.fields]
PROVENANCE = ["fetched_at", "batch_id"]


def clean_bars(bars: DataFrame) -> DataFrame:
    """Trim and upper-case tickers and drop bars whose five values are all missing."""
    return (bars
            .where(~all_null(VALUE_COLUMNS))
            .withColumn("ticker", clean_ticker("ticker")))


def _without_copies(rows: DataFrame) -> DataFrame:
    """Drop exact copies of a bar within one batch; fail on two different rows.

    A batch holds one row per key. Of exact copies (a batch landed twice) the one fetched
    last stays; a key with two different rows is an error raised by the executors, so the
    check costs no extra pass over the data. Rows are compared with the next one in the
    order that the returns need too, so a task sorts its rows once and holds no table of keys.
    """
    in_batch = Window.partitionBy("batch_id").orderBy(by_date(), "ticker", "fetched_at")

    def repeated(column: str) -> Column:
        return F.col(column).eqNullSafe(F.lead(column).over(in_batch))

    same_key = F.lead(F.lit(True)).over(in_batch).isNotNull() & repeated("ticker") & repeated("date")
    same_values = F.lit(True)
    for c in VALUE_COLUMNS:
        same_values = same_values & repeated(c)
    conflict = F.raise_error(F.concat(
        F.lit("batch "), F.col("batch_id").cast("string"), F.lit(" holds two different rows for "),
        F.col("ticker"), F.lit(" "), F.col("date").cast("string"))).cast("boolean")
    return (rows.withColumns({"_same_key": same_key, "_same_values": same_values})
            .where(F.when(~F.col("_same_key"), True).when(F.col("_same_values"), False).otherwise(conflict))
            .drop("_same_key", "_same_values"))


def batch_returns(bars: DataFrame) -> DataFrame:
    """Candidate price rows: each bar with its log return taken inside its own batch.

    The previous row is the batch's previous bar by date after wholly empty bars
    are dropped, so a return spans an empty bar but not a bar that lacks its close.
    Rows whose return is undefined (missing, NaN or non-positive close on either
    side, or the batch's first bar) are not candidates.
    """
    split_finely(bars.sparkSession)
    rows = clean_bars(bars).select("ticker", "date", *VALUE_COLUMNS, *PROVENANCE)
    # One exchange on batch_id, and one sort, serve the copy check and the in-batch window.
    rows = _without_copies(rows.repartition("batch_id"))
    in_batch = Window.partitionBy("batch_id").orderBy(by_date())
    return (rows
            .withColumn("log_return", log_ratio(F.col("close"), F.lag("close").over(in_batch)))
            .where(F.col("log_return").isNotNull()))


def merge_latest(candidates: DataFrame, keys: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """Keep, per key, the row of the latest ``fetched_at``, ties to the higher ``batch_id``.

    The result does not depend on the order or grouping in which rows arrive, so
    merging the same batches again changes nothing.
    """
    payload = [c for c in candidates.columns if c not in keys]
    latest = F.max_by(F.struct(*payload), F.struct("fetched_at", "batch_id")).alias("_row")
    return (candidates.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]))


def prices_with_provenance(bars: DataFrame) -> DataFrame:
    """The prices table plus the ``fetched_at`` and ``batch_id`` each row came from."""
    return merge_latest(batch_returns(bars)).select(*PRICE_FIELDS, *PROVENANCE)


def prices(bars: DataFrame) -> DataFrame:
    """The keyed daily prices table: one row per (ticker, date) of the latest download."""
    return prices_with_provenance(bars).select(*PRICE_FIELDS)


def prices_upsert(stored: DataFrame | None, bars: DataFrame) -> DataFrame:
    """Merge landed batches into a stored prices table (kept with provenance).

    A later download replaces every value of a key, NULLs included; keys not in
    the batches keep their rows. Reloading the same batches, in any order or split
    over several loads, leaves the table unchanged.
    """
    fresh = batch_returns(bars).select(*PRICE_FIELDS, *PROVENANCE)
    if stored is None:
        return merge_latest(fresh)
    return merge_latest(stored.select(*PRICE_FIELDS, *PROVENANCE).unionByName(fresh))


def write_prices(table: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a prices table clustered by ticker and sorted by date within each file.

    Readers window by ticker in date order, so this layout lets them skip a sort
    and keeps one ticker's rows in few files.
    """
    (table.repartition("ticker")
     .sortWithinPartitions("ticker", "date")
     .write.mode(mode).parquet(path))


def ohlcv_scan(bars: DataFrame, tickers: list[str] | None = None, start: str | None = None,
               end: str | None = None, require_rows: bool = True) -> DataFrame:
    """Clean daily bars of chosen tickers in ``[start, end)``, latest download per key.

    Tickers are compared trimmed and upper-cased on both sides; wholly empty bars are
    dropped and NaN is read as NULL. Date bounds reach the Parquet scan. With
    ``require_rows`` an empty selection raises ``ValueError``.
    """
    rows = bars
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") < F.lit(end).cast("date"))
    rows = clean_bars(rows)
    if tickers is not None:
        rows = rows.where(F.col("ticker").isin([t.strip().upper() for t in tickers]))
    rows = rows.select("ticker", "date", *[nan_as_null(c).alias(c) for c in VALUE_COLUMNS],
                       *PROVENANCE)
    scan = merge_latest(rows).select("ticker", "date", *VALUE_COLUMNS)
    if require_rows and scan.isEmpty():
        raise ValueError(f"no bars for tickers={tickers} in [{start}, {end})")
    return scan


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Landed bars without those whose five values are all missing; nothing else changes."""
    return bars.where(~all_null(VALUE_COLUMNS))


def close_log_returns(scan: DataFrame, keep_undefined: bool = False) -> DataFrame:
    """Per ticker in date order, ``ln(close / previous close)`` across downloads.

    A missing or non-positive close removes that day's return and the next one.
    With ``keep_undefined`` the rows without a return stay (the first row of each
    ticker included), for reports that count them.
    """
    by_ticker = Window.partitionBy("ticker").orderBy(by_date())
    out = (scan.select("ticker", "date", "close")
           .withColumn("log_return", log_ratio(F.col("close"), F.lag("close").over(by_ticker))))
    if keep_undefined:
        return out.withColumn("is_first", F.lag("date").over(by_ticker).isNull())
    return out.where(F.col("log_return").isNotNull())


# The prices table as DuckDB SQL over the landed ``bars`` view, for tests.
PRICES_SQL = """
WITH cleaned AS (
  SELECT DISTINCT upper(trim(ticker)) AS ticker, date, open, high, low, close, volume,
         batch_id, fetched_at
  FROM bars
  WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
), ret AS (
  SELECT *, lag(close) OVER (PARTITION BY batch_id ORDER BY date) AS prev_close FROM cleaned
), valid AS (
  SELECT *, ln(close / prev_close) AS log_return FROM ret
  WHERE close > 0 AND NOT isnan(close) AND prev_close > 0 AND NOT isnan(prev_close)
)
SELECT ticker, date, open, high, low, close, volume, log_return
FROM valid
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, batch_id DESC) = 1
"""

# The clean latest bars of all tickers and dates as DuckDB SQL, for tests.
OHLCV_SQL = """
WITH cleaned AS (
  SELECT upper(trim(ticker)) AS ticker, date,
         CASE WHEN NOT isnan(open) THEN open END AS open,
         CASE WHEN NOT isnan(high) THEN high END AS high,
         CASE WHEN NOT isnan(low) THEN low END AS low,
         CASE WHEN NOT isnan(close) THEN close END AS close,
         volume, batch_id, fetched_at
  FROM bars
  WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
)
SELECT ticker, date, open, high, low, close, volume
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, batch_id DESC) = 1
"""

DROP_EMPTY_BARS_SQL = """
SELECT * FROM bars
WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
"""

LOG_RETURNS_SQL = f"""
WITH scan AS ({OHLCV_SQL}),
lagged AS (
  SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
  FROM scan
)
SELECT ticker, date, close, ln(close / prev_close) AS log_return
FROM lagged WHERE close > 0 AND prev_close > 0
"""
