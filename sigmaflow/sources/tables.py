"""Typed scans of the stored tables.

Every table is read with its declared schema, so a file whose columns drift fails
at the scan instead of deep inside a job, and column pruning and filter pushdown
reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, types as T

from sigmaflow import schemas


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Landed daily price downloads."""
    return spark.read.schema(schemas.BARS).parquet(path)


def _read_scored(spark: SparkSession, path: str, schema: T.StructType, added: list[str]) -> DataFrame:
    """A table with those of its ``added`` columns that are stored."""
    present = set(spark.read.parquet(path).columns)
    return spark.read.schema(schemas.with_added(schema, [c for c in added if c in present])).parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The run registry, with metrics if some were stored."""
    return _read_scored(spark, path, schemas.RUNS, schemas.ADDED_COLUMNS["backtest_runs"])


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Stored walk-forward forecasts, with weights if some were stored."""
    return _read_scored(spark, path, schemas.FORECASTS, schemas.ADDED_COLUMNS["vol_forecasts"])


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of exported CSV files."""
    return spark.read.schema(schemas.EXPORT_LINES).parquet(path)


@dataclass
class Tables:
    """The tables of one store folder, each ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def bars(self) -> DataFrame:
        return read_bars(self.spark, self.path("bars"))

    @property
    def prices(self) -> DataFrame:
        """The stored prices table; where none is stored yet, the landed bars merged into one."""
        from sigmaflow.operators.prices import prices
        from sigmaflow.session import path_exists

        if path_exists(self.spark, self.path("prices")):
            return self.spark.read.schema(schemas.PRICES).parquet(self.path("prices"))
        return prices(self.bars)

    @property
    def runs(self) -> DataFrame:
        return read_runs(self.spark, self.path("backtest_runs"))

    @property
    def forecasts(self) -> DataFrame:
        return read_forecasts(self.spark, self.path("vol_forecasts"))

    @property
    def export_lines(self) -> DataFrame:
        return read_export_lines(self.spark, self.path("export_lines"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


STORE_SCHEMAS = {
    "bars": schemas.BARS,
    "prices": schemas.PRICES_WITH_PROVENANCE,
    "backtest_runs": schemas.with_added(schemas.RUNS, schemas.ADDED_COLUMNS["backtest_runs"]),
    "vol_forecasts": schemas.with_added(schemas.FORECASTS, schemas.ADDED_COLUMNS["vol_forecasts"]),
}


def create_tables(spark: SparkSession, root: str) -> list[str]:
    """Create each stored table as an empty typed dataset unless it already exists.

    Returns the names of the tables created. Existing data is never touched
    (``ignore`` mode).
    """
    from sigmaflow.session import path_exists

    made = []
    for name, schema in STORE_SCHEMAS.items():
        path = f"{root.rstrip('/')}/{name}.parquet"
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            made.append(name)
    return made
