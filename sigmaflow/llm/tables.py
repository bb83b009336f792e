"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sigmaflow.session import shared_dir, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _marked(rows: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    """Add ``_listed``: whether the integer ``column`` is in the first column of ``ids``.

    The ids are stored as words of 64 bits, a small fraction of their own size where they
    are dense. So Spark can send the set to all tasks, by its stored size, until it is
    very large, and wide rows such as texts are marked in place instead of shuffled.
    """
    own = ids.select(F.col(ids.columns[0]).cast("long").alias("i")).where("i is not null")
    words = own.groupBy(F.shiftright("i", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(i & 63 as int)))").alias("_bits"))
    found = rows.withColumn("_word", F.shiftright(F.col(column).cast("long"), 6)).join(stored(words, "ids"), "_word", how)
    bit = F.expr(f"shiftrightunsigned(_bits, cast(`{column}` & 63 as int)) & 1")
    return found.select(*[rows[c] for c in rows.columns], F.coalesce(bit == 1, F.lit(False)).alias("_listed"))


def rows_among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose integer ``column`` is in the first column of ``ids``."""
    return _marked(rows, ids, column, "inner").where("_listed").drop("_listed")


def split_rows(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose integer ``column`` is in the first column of ``ids``, and all others."""
    marked = _marked(rows, ids, column, "left")
    return marked.where("_listed").drop("_listed"), marked.where("not _listed").drop("_listed")


#: Rows that go to a Python worker at once. Spark's own number suits narrow rows: that many texts
#: fill tens of megabytes, which every task holds several times.
TEXTS_AT_ONCE = 1000


def with_python(spark: SparkSession) -> None:
    """Make this package importable by Python workers, and send them texts in small batches."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(setting)) > TEXTS_AT_ONCE:
        spark.conf.set(setting, TEXTS_AT_ONCE)
