"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

TRADING_DAYS = 252
SQRT_TRADING_DAYS = math.sqrt(TRADING_DAYS)


def clean_ticker(col: str | Column = "ticker") -> Column:
    """Tickers are typed by hand: compare them trimmed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def nan_as_null(col: str) -> Column:
    """NaN becomes NULL: in Spark ``NaN >= 1.0`` is true, so NaN must not leak into tests."""
    return F.when(~F.isnan(F.col(col)), F.col(col))


def all_null(cols: list[str]) -> Column:
    """True when every listed column is NULL (NaN counts as a value)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def positive(col: Column) -> Column:
    """A usable price: present, not NaN and above zero."""
    return col.isNotNull() & ~F.isnan(col) & (col > 0)


def log_ratio(current: Column, previous: Column) -> Column:
    """``ln(current / previous)``, NULL unless both prices are usable."""
    return F.when(positive(current) & positive(previous), F.log(current / previous))


def sharpe(mean: Column, std: Column) -> Column:
    """Annualized Sharpe ratio of daily log returns at a zero risk-free rate.

    NULL when the deviation is zero or NULL: a constant series has no ratio.
    """
    return F.try_divide(mean, F.when(std != 0, std)) * F.lit(SQRT_TRADING_DAYS)


def annualized_return(mean: Column) -> Column:
    """Geometric annual return from the mean daily log return."""
    return F.exp(mean * F.lit(float(TRADING_DAYS))) - F.lit(1.0)


def calmar(annual: Column, max_drawdown: Column) -> Column:
    """Annual return over the depth of the worst drawdown; NULL when there was none."""
    return F.try_divide(annual, F.when(max_drawdown != 0, F.abs(max_drawdown)))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs, each side with its own mean.

    NULL when either side has zero variance or there are fewer than two pairs,
    where ``corr`` would divide by zero.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.try_divide(F.covar_samp(xs, ys), F.when(denom != 0, denom))


def count_if(cond: Column) -> Column:
    """Count rows where ``cond`` is true, as a bigint."""
    return F.count(F.when(cond, F.lit(1)))


def by_date() -> Column:
    """Ascending date order with missing dates last, as SQL orders ascending keys."""
    return F.col("date").asc_nulls_last()
