"""A prices table kept merged as download batches stream in, with derived tables.

Storage layout below ``root``::

    bars/bucket=<b>/part-*.parquet   (all landed bars, with the epoch that brought them)
    <table>/epoch=<E>/attempt=<A>/bucket=<b>/part-*.parquet
    manifest/part-*.parquet          (bucket, epoch, attempt, committed_at)

Tickers are spread over ``buckets`` by a hash, so a bucket holds whole tickers and
every per-ticker window can be recomputed inside it. Each micro-batch merges its
candidate rows into the buckets it touches and writes the new version of those
buckets (prices and every derived table) into a fresh ``epoch/attempt`` folder;
only then does it append the manifest rows that make the version visible.
Readers take, per bucket, the latest committed version. Nothing is ever
overwritten or deleted, so a micro-batch replayed after a failure simply commits
an identical version again: merging is idempotent and the latest fetch wins
regardless of arrival order.

A return needs the previous bar of its download. When a download arrives in several
micro-batches, the tickers it touches are merged again from their landed bars, so the
table does not depend on how rows were grouped on arrival.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sigmaflow import schemas
from sigmaflow.operators import prices as px
from sigmaflow.session import path_exists

MANIFEST_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

PRICES_TABLE = "prices"
STORED_PRICE_FIELDS = [f.name for f in schemas.PRICES_WITH_PROVENANCE.fields]
STORED_PRICES = T.StructType(schemas.PRICES_WITH_PROVENANCE.fields + [T.StructField("bucket", T.IntegerType())])

Derivation = Callable[[DataFrame], DataFrame]


def bucket_of(ticker, buckets: int):
    return F.pmod(F.xxhash64(ticker), F.lit(buckets)).cast("int")


class PriceStore:
    """Versioned, bucketed prices table with derived per-bucket tables."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64,
                 derived: dict[str, Derivation] | None = None):
        """``buckets`` sets how much one micro-batch rewrites: a batch touching a
        ticker rewrites that ticker's whole bucket, so choose enough buckets that
        one holds a few gigabytes at most."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.derived = derived or {}

    # -- reading -------------------------------------------------------------
    def _versions(self) -> dict[tuple[int, str], list[int]]:
        """The current versions ``(epoch, attempt)`` with their buckets, at most ``buckets`` in all."""
        path = f"{self.root}/manifest"
        if not path_exists(self.spark, path):
            return {}
        latest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(path).groupBy("bucket").agg(
            F.max_by(F.struct("epoch", "attempt"), F.struct("epoch", "committed_at")).alias("v"))
        found: dict[tuple[int, str], list[int]] = {}
        for row in latest.collect():
            found.setdefault((row.v.epoch, row.v.attempt), []).append(row.bucket)
        return found

    def _derive(self, name: str, prices: DataFrame) -> DataFrame:
        out = self.derived[name](prices)
        return out if "bucket" in out.columns else out.withColumn("bucket", bucket_of(F.col("ticker"), self.buckets))

    def table(self, name: str = PRICES_TABLE) -> DataFrame:
        """The current rows of a stored table; none before the first commit.

        Only the folders of current versions are listed and read. A derived table must be
        kept from the store's first micro-batch on.
        """
        schema = STORED_PRICES if name == PRICES_TABLE else \
            self._derive(name, self.spark.createDataFrame([], STORED_PRICES)).schema
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], schema)
        path = f"{self.root}/{name}"
        rows = (self.spark.read.option("basePath", path)
                .schema(T.StructType(schema.fields + [T.StructField("epoch", T.LongType()),
                                                      T.StructField("attempt", T.StringType())]))
                .parquet(*[f"{path}/epoch={epoch}/attempt={attempt}" for epoch, attempt in versions]))
        current = reduce(lambda x, y: x | y, [(F.col("attempt") == attempt) & F.col("bucket").isin(own)
                                              for (_, attempt), own in versions.items()])
        return rows.where(current).drop("epoch", "attempt")

    def prices(self) -> DataFrame:
        """The merged prices table with provenance and bucket."""
        return self.table(PRICES_TABLE)

    # -- writing -------------------------------------------------------------
    def _candidates(self, landed: DataFrame, epoch: int, touched: list[int]) -> DataFrame:
        """All rows that compete for the keys of the touched buckets.

        Tickers with a download that arrived in parts start again from their landed bars;
        the others add the new rows to the stored ones.
        """
        log = (self.spark.read.schema(landed.schema).parquet(f"{self.root}/bars")
               .where(F.col("bucket").isin(touched)))
        fresh = log.where(F.col("epoch") == epoch)
        parted = (log.where(F.col("epoch") != epoch)
                  .join(fresh.select("batch_id").distinct(), "batch_id", "left_semi").select("ticker").distinct())
        whole = px.batch_returns(log.join(parted, "ticker", "left_semi"))
        added = px.batch_returns(fresh.join(parted, "ticker", "left_anti"))
        kept = self.prices().where(F.col("bucket").isin(touched)).join(parted, "ticker", "left_anti")
        return (whole.unionByName(added).withColumn("bucket", bucket_of(F.col("ticker"), self.buckets))
                .select(*STORED_PRICES.names).unionByName(kept.select(*STORED_PRICES.names)))

    def merge_batch(self, batch: DataFrame, epoch: int) -> list[int]:
        """Merge landed bars into the store; returns the buckets that changed."""
        spark = batch.sparkSession
        landed = (px.clean_bars(batch).select("ticker", "date", *schemas.VALUE_COLUMNS, *px.PROVENANCE)
                  .withColumn("epoch", F.lit(int(epoch)).cast("long"))
                  .withColumn("bucket", bucket_of(F.col("ticker"), self.buckets)))
        # A handful of bucket ids (at most ``buckets``) steers the rewrite.
        touched = sorted(r[0] for r in landed.select("bucket").distinct().collect())
        if not touched:
            return []
        # Bars that a failed micro-batch left here come again with its replay; copies are merged.
        landed.repartition("bucket", "ticker").write.mode("append").partitionBy("bucket").parquet(f"{self.root}/bars")
        merged = px.merge_latest(self._candidates(landed, epoch, touched), keys=("bucket", "ticker", "date"))
        attempt = "a" + uuid.uuid4().hex[:12]
        version = f"epoch={epoch}/attempt={attempt}"
        # Spread by (bucket, ticker): a bucket keeps its folder but is written by
        # many tasks, each holding whole tickers in date order.
        (merged.repartition("bucket", "ticker").sortWithinPartitions("bucket", "ticker", "date")
         .write.partitionBy("bucket").parquet(f"{self.root}/{PRICES_TABLE}/{version}"))
        stored = spark.read.schema(STORED_PRICES).parquet(f"{self.root}/{PRICES_TABLE}/{version}")
        for name in self.derived:
            self._derive(name, stored).write.partitionBy("bucket").parquet(f"{self.root}/{name}/{version}")
        commit = spark.createDataFrame(
            [(b, int(epoch), attempt) for b in touched],
            "bucket int, epoch long, attempt string").withColumn("committed_at", F.current_timestamp())
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return touched


def start_price_stream(spark: SparkSession, landing_dir: str, store: PriceStore,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Stream landed bar files into ``store``; returns the running query.

    A download batch may be spread over several files and micro-batches. Progress is
    checkpointed in ``checkpoint_dir``, so a restarted
    query resumes after the last committed micro-batch and never loses or repeats
    one; a micro-batch replayed after a failure commits the same merged version.
    """
    reader = spark.readStream.schema(schemas.BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)
    writer = (source.writeStream
              .foreachBatch(lambda df, epoch: store.merge_batch(df, epoch))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()
