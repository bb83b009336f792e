"""A reproducible shuffle into shards with computable places.

Documents are numbered in ascending doc_id order. A Feistel network permutes these
numbers: it splits a number into two halves and alternately adds a keyed hash of one
half to the other, which can always be undone. It permutes a power of two of numbers;
a result beyond the last document is permuted again until it falls inside (cycle
walking), so the documents' numbers are permuted among themselves. The permuted number
gives shard and slot by division, and anyone can compute where a row went, or which
row stands at a place, without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from sigmaflow.llm.tables import stored, with_python

ROUNDS = 6


def _keyed(half: np.ndarray, turn: int, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = half + np.uint64((seed * 1_000_003 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, count: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Permute ``numbers`` within 0 to ``count`` - 1; ``back`` undoes it."""
    bits = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    low = (np.uint64(1) << bits) - np.uint64(1)
    x = np.array(numbers, np.uint64)
    away = np.arange(len(x))
    while len(away):
        left, right = x[away] >> bits, x[away] & low
        for turn in range(ROUNDS):
            if back:
                left, right = right ^ (_keyed(left, ROUNDS - 1 - turn, seed) & low), left
            else:
                left, right = right, left ^ (_keyed(right, turn, seed) & low)
        x[away] = (left << bits) | right
        away = away[x[away] >= np.uint64(count)]
    return x.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shuffle the rows of ``docs(doc_id, text)`` into ``shards`` whose row counts differ by
    one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has none),
    ``text_crc32`` (of the UTF-8 bytes, unsigned; 0 for a null text), ``law`` (``rows``),
    ``shard``, ``slot`` (0 upwards without gaps in each shard) and ``row_number``. Rows
    that repeat a doc_id each get a place of their own, ordered by checksum and size, so
    reruns agree. Other columns are ignored; an empty table gives an empty result.
    """
    with_python(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # Numbers are consecutive within a range of documents; the table fixes the ranges.
    ordered = stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text_crc32", "size")
                     .select("*", F.spark_partition_id().alias("part"),
                             F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)).alias("place")), "ordered")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    offsets = (ordered.groupBy("part").count()
               .select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")))
    count = ordered.count()

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    numbered = ordered.join(offsets, "part").withColumn("row_number", F.col("place") + F.col("offset"))
    placed = numbered.withColumn("at", permuted("row_number"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                         F.pmod("at", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("at") / shards).alias("slot"), "row_number")
