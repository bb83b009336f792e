"""Loading exported CSV files that landed as raw lines.

Each file's header (line 0) names its columns in any order and case, so fields are
bound by name, never by position. A header may start with a byte-order mark and
lines may end with a carriage return; blank lines are ignored. The ticker is the
path segment after ``landing/``.

Plan shape: the headers (one row per file) are joined to the data lines on
``file_id``; that side is tiny and is broadcast on its measured size. Every field is
then picked by its position in the header with built-in expressions, so parsing stays in the JVM and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sigmaflow.operators.calendar import ordered_positions

BOM = "\ufeff"
NUMERIC_PRICE_FIELDS = ["open", "high", "low", "close", "log_return"]
FORECAST_FIELDS = ["forecasted_vol", "omega", "alpha", "beta", "persistence"]


def _strip_line(col: Column) -> Column:
    """Drop a leading byte-order mark and a final carriage return."""
    return F.regexp_replace(F.regexp_replace(col, f"^{BOM}", ""), "\r$", "")


def lines_from_files(spark, path: str) -> DataFrame:
    """Exported CSV files under ``path`` as raw lines (``file_id, path, line_no, line``).

    A plain CSV scan of a folder takes the first file's header and applies it by
    position to every file, which silently swaps columns when files order them
    differently. Reading each file whole and numbering its lines keeps every
    header with its own file, so the loaders below bind columns by name. ``path``
    keeps the part from ``landing/`` on, where the ticker is named.
    """
    raw = (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
           .select(F.input_file_name().alias("_file"), "value"))
    rel = F.regexp_extract(F.col("_file"), r"(landing/.*)$", 1)
    return (raw.select(F.xxhash64("_file").alias("file_id"),
                       F.when(rel != "", rel).otherwise(F.col("_file")).alias("path"),
                       F.posexplode(F.split(F.col("value"), "\n", -1)).alias("line_no", "line"))
            .where(~((F.col("line") == "") & (F.col("line_no") > 0)))
            .select("file_id", "path", F.col("line_no").cast("int").alias("line_no"), "line"))


def ticker_from_path(path: Column) -> Column:
    return F.regexp_extract(path, r"landing/([^/]+)/", 1)


def path_date(path: Column) -> Column:
    return F.try_to_date(F.regexp_extract(path, r"landing/[^/]+/([0-9]{8})/", 1), "yyyyMMdd")


def headers(lines: DataFrame) -> DataFrame:
    """``file_id, path, names``: the lower-cased, trimmed column names of each file."""
    head = lines.where(F.col("line_no") == 0).dropDuplicates(["file_id"])
    names = F.transform(F.split(F.trim(_strip_line(F.col("line"))), ",", -1),
                        lambda c: F.lower(F.trim(c)))
    return head.select("file_id", "path", names.alias("names"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines with their fields, joined to their file's header."""
    body = (lines.where(F.col("line_no") > 0)
            .dropDuplicates(["file_id", "line_no"])
            .withColumn("line", _strip_line(F.col("line")))
            .where(F.trim(F.col("line")) != ""))
    return (body.join(headers(lines).drop("path"), "file_id", "inner")
            .withColumn("fields", F.split(F.col("line"), ",", -1)))


def _field(name: str) -> Column:
    """The named field of a line, NULL when empty, missing from the header or when
    the line is too short to hold it."""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
    return F.when(value != "", value)


def _number(name: str, type_: str = "double") -> Column:
    return F.col(f"_f_{name}").try_cast(type_)


def _date_ok(raw: Column) -> Column:
    return raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(raw, "yyyy-MM-dd").isNotNull()


def _shape_ok() -> Column:
    return F.size("fields") == F.size("names")


def line_fault() -> Column:
    """Why a line of ``data_lines`` can't be loaded, the first reason that applies; null if it can."""
    pairs = F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("v"))
    bad_number = F.exists(pairs, lambda p: (~p["n"].isin("date", "refit_day")) & (p["v"] != "")
                          & p["v"].try_cast("double").isNull())
    bad_flag = F.exists(pairs, lambda p: (p["n"] == "refit_day") & (p["v"] != "")
                        & ~F.lower(F.trim(p["v"])).isin("true", "false"))
    return (F.when(~_shape_ok(), F.lit("field_count"))
            .when(~F.coalesce(_date_ok(_field("date")), F.lit(False)), F.lit("bad_date"))
            .when(bad_number | bad_flag, F.lit("bad_value")))


def _typed(lines: DataFrame, kind: str) -> DataFrame:
    """Loadable lines of one file kind with fields picked by name."""
    suffix = "prices.csv" if kind == "prices" else "garch_forecasts.csv"
    d = data_lines(lines.where(F.col("path").endswith(suffix))).where(line_fault().isNull())
    wanted = ["date", *NUMERIC_PRICE_FIELDS, "volume"]
    if kind == "forecasts":
        wanted += FORECAST_FIELDS + ["refit_day"]
    return d.select("file_id", "path", "line_no", *[_field(n).alias(f"_f_{n}") for n in wanted])


def price_rows(lines: DataFrame) -> DataFrame:
    """Every loadable line of the price files, typed, with ticker and file ranking."""
    d = _typed(lines, "prices")
    return d.select("file_id", "path", "line_no",
                    ticker_from_path(F.col("path")).alias("ticker"),
                    F.to_date("_f_date", "yyyy-MM-dd").alias("date"),
                    *[_number(c).alias(c) for c in ["open", "high", "low", "close"]],
                    F.coalesce(_number("volume", "bigint"), _number("volume").try_cast("bigint")).alias("volume"),
                    _number("log_return").alias("log_return"),
                    path_date(F.col("path")).alias("path_date"))


def price_export_load(lines: DataFrame) -> DataFrame:
    """One row per (ticker, date): the file with the latest path date wins, ties to the
    higher file id, then to the later line. Values are the file's, unrounded; lines that
    ``export_line_quarantine`` lists load nothing."""
    rows = price_rows(lines)
    rank = F.struct(F.coalesce(F.col("path_date"), F.lit("0001-01-01").cast("date")), "file_id", "line_no")
    payload = F.struct("open", "high", "low", "close", "volume", "log_return")
    latest = rows.groupBy("ticker", "date").agg(F.max_by(payload, rank).alias("_v"))
    return latest.select("ticker", "date", "_v.*")


def _refit_flag(raw: Column) -> Column:
    low = F.lower(F.trim(raw))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def forecast_export_load(lines: DataFrame, next_run_id: int,
                         window_size: int = 756, refit_every: int = 1,
                         created_at: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Forecast files as ``(forecasts, new_runs)``: one new run per non-empty file.

    New ids start at ``next_run_id`` and follow path order; a file with no loadable
    line registers nothing. The new run spans the file's first and last dates. Of lines
    of one file with the same date the last counts. Price columns are not kept.
    """
    d = _typed(lines, "forecasts")
    values = [*[_number(c).alias(c) for c in FORECAST_FIELDS], _refit_flag(F.col("_f_refit_day")).alias("refit_day")]
    rows = (d.groupBy("file_id", "path", F.to_date("_f_date", "yyyy-MM-dd").alias("date"))
            .agg(F.max_by(F.struct(*values), "line_no").alias("_v"))
            .select("file_id", "path", ticker_from_path(F.col("path")).alias("ticker"), "date", "_v.*"))
    files = rows.groupBy("file_id", "path", "ticker").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    # Path order, numbered per ticker folder: a path's folder prefix (or the path
    # itself outside landing/) sorts exactly as the paths do, so no task sees
    # every file.
    prefix = F.regexp_extract(F.col("path"), r"^(landing/[^/]+/)", 1)
    folder = F.when(prefix != "", prefix).otherwise(F.col("path"))
    files = (ordered_positions(files, ["path", "file_id"], folder)
             .withColumn("run_id", (F.lit(next_run_id) + F.col("pos")).cast("bigint"))
             .drop("pos"))
    forecasts = rows.join(files.select("file_id", "run_id"), "file_id", "inner").select(
        "run_id", "ticker", "date", "forecasted_vol", "omega", "alpha", "beta", "persistence",
        "refit_day")
    created = F.lit(created_at).cast("timestamp_ntz") if created_at else F.localtimestamp()
    new_runs = files.select(
        "run_id", F.upper(F.col("ticker")).alias("ticker"),
        F.lit(window_size).cast("int").alias("window_size"),
        F.lit(refit_every).cast("int").alias("refit_every"), "start_date", "end_date",
        F.lit(None).cast("double").alias("target_vol"),
        F.lit(None).cast("double").alias("weight_clip"),
        created.cast("timestamp_ntz").alias("created_at"))
    return forecasts, new_runs


def returns_scan(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns input from all exported files, and the files rejected with a reason.

    A file whose header has no ``log_return`` column is rejected. Accepted files give
    one row per line with a parsable date and a field count matching the header.
    """
    head = headers(lines)
    has_ret = F.array_contains(F.col("names"), "log_return")
    rejected = head.where(~has_ret).select("file_id", "path",
                                           F.lit("header lacks log_return").alias("reason"))
    d = data_lines(lines).where(has_ret)
    d = d.select("file_id", "path", "fields", "names", _field("date").alias("_f_date"),
                 _field("log_return").alias("_f_log_return"))
    rows = (d.where(_shape_ok() & F.coalesce(_date_ok(F.col("_f_date")), F.lit(False)))
            .select("file_id", ticker_from_path(F.col("path")).alias("ticker"),
                    F.to_date("_f_date", "yyyy-MM-dd").alias("date"),
                    _number("log_return").alias("log_return")))
    return rows, rejected


def export_line_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, each with the first reason that applies:
    ``field_count``, ``bad_date``, then ``bad_value`` (a non-empty field that is not a
    number, or a ``refit_day`` that is not True or False in any case)."""
    return (data_lines(lines).select("file_id", "path", "line_no", line_fault().alias("reason"))
            .where(F.col("reason").isNotNull()))


# The export loaders as DuckDB SQL over the raw ``export_lines`` view, for tests.
_LINES_SQL = """
l AS (
  SELECT DISTINCT file_id, path, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS line
  FROM export_lines
),
h AS (
  SELECT file_id, list_transform(string_split(trim(line), ','), lambda c: lower(trim(c))) AS names
  FROM l WHERE line_no = 0
),
d AS (
  SELECT l.file_id, l.path, l.line_no, string_split(l.line, ',') AS f, h.names
  FROM l JOIN h USING (file_id) WHERE l.line_no > 0 AND trim(l.line) <> ''
),
v AS (
  SELECT *, len(f) = len(names) AS shape_ok,
         nullif(f[list_position(names, 'date')], '') AS raw_date
  FROM d
),
r AS (
  SELECT *, CASE WHEN NOT shape_ok THEN 'field_count'
              WHEN NOT coalesce(regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_strptime(raw_date, '%Y-%m-%d') IS NOT NULL, false)
                THEN 'bad_date'
              WHEN len(list_filter(list_zip(names, f),
                     lambda p: p[1] NOT IN ('date', 'refit_day') AND p[2] <> ''
                          AND try_cast(p[2] AS DOUBLE) IS NULL)) > 0
                OR len(list_filter(list_zip(names, f),
                     lambda p: p[1] = 'refit_day' AND p[2] <> ''
                          AND lower(trim(p[2])) NOT IN ('true', 'false'))) > 0
                THEN 'bad_value' END AS reason
  FROM v
),
dated AS (
  SELECT *, regexp_extract(path, 'landing/([^/]+)/', 1) AS ticker,
         try_strptime(raw_date, '%Y-%m-%d')::DATE AS date
  FROM r
),
ok AS (SELECT * FROM dated WHERE reason IS NULL)
"""


def _num(name: str, type_: str = "DOUBLE") -> str:
    return f"try_cast(nullif(f[list_position(names, '{name}')], '') AS {type_}) AS {name}"


PRICE_EXPORT_LOAD_SQL = f"""
WITH {_LINES_SQL}
SELECT ticker, date, {_num('open')}, {_num('high')}, {_num('low')}, {_num('close')},
       {_num('volume', 'BIGINT')}, {_num('log_return')}
FROM ok WHERE path LIKE '%prices.csv'
QUALIFY row_number() OVER (
  PARTITION BY ticker, date
  ORDER BY coalesce(try_strptime(regexp_extract(path, 'landing/[^/]+/([0-9]{{8}})/', 1), '%Y%m%d'),
                    DATE '0001-01-01') DESC, file_id DESC, line_no DESC) = 1
"""

RETURNS_CSV_SCAN_SQL = f"""
WITH {_LINES_SQL}
SELECT file_id, ticker, date, {_num('log_return')}
FROM dated WHERE list_contains(names, 'log_return') AND coalesce(reason, 'bad_value') = 'bad_value'
"""

EXPORT_LINE_QUARANTINE_SQL = f"""
WITH {_LINES_SQL}
SELECT file_id, path, line_no, reason FROM r WHERE reason IS NOT NULL
"""

FORECAST_EXPORT_LOAD_SQL = f"""
WITH {_LINES_SQL},
rows AS (
  SELECT file_id, path, ticker, date, {_num('forecasted_vol')}, {_num('omega')}, {_num('alpha')},
         {_num('beta')}, {_num('persistence')},
         CASE lower(trim(f[list_position(names, 'refit_day')]))
              WHEN 'true' THEN true WHEN 'false' THEN false END AS refit_day
  FROM ok WHERE path LIKE '%garch_forecasts.csv'
  QUALIFY row_number() OVER (PARTITION BY file_id, date ORDER BY line_no DESC) = 1
),
files AS (
  SELECT file_id, (SELECT coalesce(max(run_id), 0) FROM (SELECT run_id FROM backtest_runs UNION ALL SELECT run_id FROM vol_forecasts))
                  + row_number() OVER (ORDER BY path, file_id) AS run_id
  FROM (SELECT DISTINCT file_id, path FROM rows)
)
SELECT files.run_id::BIGINT AS run_id, ticker, date, forecasted_vol, omega, alpha, beta, persistence,
       refit_day
FROM rows JOIN files USING (file_id)
"""
