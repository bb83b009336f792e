"""Small builders for test inputs."""

import datetime as dt

from sigmaflow import schemas

FETCH = dt.datetime(2024, 1, 1, 12, 0)


def days(n, start=dt.date(2024, 1, 1)):
    """``n`` consecutive weekdays from ``start``."""
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars(spark, rows):
    """Bars from tuples (ticker, date, close, batch_id[, fetched_at[, volume]])."""
    full = []
    for r in rows:
        ticker, date, close, batch = r[:4]
        fetched = r[4] if len(r) > 4 else FETCH
        volume = r[5] if len(r) > 5 else 100
        close = None if close is None else float(close)
        o = close
        full.append((ticker, date, o, o, o, close, volume, batch, fetched))
    return spark.createDataFrame(full, schemas.BARS)


def series_bars(spark, ticker, closes, batch=1, fetched=FETCH, start=dt.date(2024, 1, 1)):
    return bars(spark, [(ticker, d, c, batch, fetched) for d, c in zip(days(len(closes), start), closes)])


def prices_frame(spark, ticker, returns, start=dt.date(2024, 1, 1)):
    """A prices table holding the given log returns."""
    rows = [(ticker, d, 1.0, 1.0, 1.0, 1.0, 1, r) for d, r in zip(days(len(returns), start), returns)]
    return spark.createDataFrame(rows, schemas.PRICES)
