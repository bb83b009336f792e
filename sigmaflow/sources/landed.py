"""Validation of landed bars before they reach the prices table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sigmaflow.functions.columns import all_null
from sigmaflow.schemas import VALUE_COLUMNS

MAX_TICKER_LENGTH = 10


def quarantine_reason(max_ticker_length: int = MAX_TICKER_LENGTH):
    """The first validation rule a bar breaks, or NULL for a clean bar.

    Rules in order: ``ticker_too_long`` (trimmed), ``empty`` (all five values
    missing), ``bad_close`` (missing, NaN or not above zero), ``bad_range`` (all four
    prices present and high below low, or open or close outside [low, high]),
    ``bad_volume`` (negative).
    """
    o, h, l, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    present = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    out_of_range = (h < l) | (o < l) | (o > h) | (c < l) | (c > h)
    bad_close = c.isNull() | F.isnan(c) | (c <= 0)
    return (F.when(F.length(F.trim("ticker")) > max_ticker_length, F.lit("ticker_too_long"))
            .when(all_null(VALUE_COLUMNS), F.lit("empty"))
            .when(bad_close, F.lit("bad_close"))
            .when(present & out_of_range, F.lit("bad_range"))
            .when(v < 0, F.lit("bad_volume")))


def bar_quarantine(bars: DataFrame) -> DataFrame:
    """Every failing bar (repeated rows repeated) with the first rule it breaks."""
    return (bars.select("batch_id", "ticker", "date", quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def split_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: the bars that pass, and the failing ones with reason."""
    marked = bars.withColumn("reason", quarantine_reason())
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    held = marked.where(F.col("reason").isNotNull())
    return clean, held


def write_split(bars: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean and quarantined bars apart, to two new folders."""
    clean, held = split_bars(bars)
    clean.write.parquet(clean_path)
    held.write.parquet(quarantine_path)


BAR_QUARANTINE_SQL = """
SELECT batch_id, ticker, date, reason FROM (
  SELECT batch_id, ticker, date,
    CASE WHEN length(trim(ticker)) > 10 THEN 'ticker_too_long'
         WHEN open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL
           THEN 'empty'
         WHEN close IS NULL OR isnan(close) OR close <= 0 THEN 'bad_close'
         WHEN open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
              AND (high < low OR open < low OR open > high OR close < low OR close > high)
           THEN 'bad_range'
         WHEN volume < 0 THEN 'bad_volume' END AS reason
  FROM bars
) WHERE reason IS NOT NULL
"""
