"""Mixing sources to target weights along a low-discrepancy schedule.

A source's documents stand in a shuffled order and their words form one stream, cut
into blocks of equal size. The schedule is a row of slots. Slot i maps the point
frac(i * golden ratio) through the cumulative target weights to a source, so any
stretch of slots holds the sources in nearly their target shares. The k-th slot of a
source takes the k-th block of its stream, beginning anew after the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from sigmaflow.llm.tables import rows_among, stored

BLOCK = 1024
WORD = "[^\\x20\\x09-\\x0D]+"
#: Hash ranges by which running totals are split, so that no source is one task's work.
RANGES = 1024
#: Rows of one doc_id are numbered by this and their source; rows equal in both are interchangeable.
COPY_ORDER = "xxhash64(text)"


def _totals_before(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column) -> DataFrame:
    """Add ``before``: the total of ``value`` over earlier rows of the group, by ``order``.

    Rows carry ``range``, which ascends with the order. Totals are taken within a range
    and over one row for each range.
    """
    rows = rows.withColumn("v", value)
    inner = Window.partitionBy(*group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(*group, "range").agg(F.sum("v").alias("v"))
              .select(*group, "range", F.coalesce(F.sum("v").over(outer), F.lit(0)).alias("offset")))
    return (rows.withColumn("within", F.coalesce(F.sum("v").over(inner), F.lit(0)))
            .join(ranges, [*group, "range"]).withColumn("before", F.col("within") + F.col("offset"))
            .drop("v", "within", "offset", "range"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """How many words to take from each row of ``sizes(source_no, source, source_size)``.

    Sources in the order of ``source_no`` weigh ``weights``, repeating, and share ``share``
    times all words. A target stops at ``most`` times its source's size; the excess goes to
    the others by weight, until none is above its limit. Adds ``weight`` and ``target``.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.element_at(cycle, (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int")))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limits in the order of limit / weight. Once those before a source
    # are at theirs, the rest share what is left; the first source that this suits, and all
    # after it, stay below their limits.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) * F.lit(float(share))
              - F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("level", level)
    suits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    rows = rows.withColumn("level", F.max(suits).over(every))
    return (rows.withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .drop("limit", "level"))


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """The slots of the mixture: ``slot``, ``source_no`` and ``turn``, the slot's rank in its source.

    Every source gets the blocks that its target needs. Points give it within a few of
    them; surplus slots are left out and missing ones follow at the end.
    """
    spark = targets.sparkSession
    words, passes = F.round("target"), F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    # The last block of every pass over a source may be short.
    blocks = passes * F.ceil(F.col("source_size") / block) + F.ceil((words - passes * F.col("source_size")) / block)
    need = targets.select("source_no", blocks.alias("need")).where("need > 0")
    upto = F.sum("need").over(Window.orderBy("source_no"))
    spans = stored(need.withColumn("high", upto).withColumn("low", F.col("high") - F.col("need")), "spans")
    count = spans.agg(F.max("high")).first()[0] or 0
    golden = (5 ** 0.5 - 1) / 2
    slots = spark.range(count).select(
        F.col("id").alias("slot"), F.floor(F.col("id") * RANGES / max(count, 1)).alias("range"),
        F.least(F.floor((F.col("id") * F.lit(golden) % 1) * count), F.lit(count - 1)).alias("point"))
    # The cumulative weights are cut into cells; a point meets only the spans of its own cell.
    cell = max(1, count // 4096)
    cells = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell),
                                                          F.floor((F.col("high") - 1) / cell))))
    drawn = (slots.withColumn("cell", F.floor(F.col("point") / cell)).join(cells, "cell")
             .where("point >= low and point < high").select("slot", "range", "source_no", "need"))
    ranked = (_totals_before(drawn, ["source_no"], ["slot"], F.lit(1)).withColumnRenamed("before", "turn"))
    given = drawn.groupBy("source_no").agg(F.count("*").alias("given"))
    missing = (spans.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .where("given < need")
               .select("source_no", F.explode(F.sequence("given", F.col("need") - 1)).alias("turn"))
               .select((F.lit(count) + F.col("turn")).alias("slot"), "source_no", "turn"))
    return ranked.where("turn < need").select("slot", "source_no", "turn").unionByName(missing)


def repeated_ids(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` of several rows."""
    return stored(docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"), "repeated")


def number_copies(docs: DataFrame) -> DataFrame:
    """Add ``copy``, the number of a row of ``docs(doc_id, text, source)`` among those of its doc_id, from 0.

    Only rows that repeat a doc_id are shuffled.
    """
    repeated = repeated_ids(docs)
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.expr(COPY_ORDER), "source")) - 1
    return (docs.join(repeated, "doc_id", "left_anti").select(*docs.columns, F.lit(0).alias("copy"))
            .unionByName(rows_among(docs, repeated, "doc_id").withColumn("copy", copy)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block: int = BLOCK, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix the documents of ``docs(doc_id, text, source)``.

    Returns the sized documents (``doc_id``, ``copy``, ``size`` in words, ``source_size``, ``target``)
    and the pieces in the mixture's order: ``slot``, ``doc_id``, ``copy``, and words ``first`` to
    ``last`` (exclusive) of the document. A source's stream is cut at its target, so the
    words taken differ from it by less than one, and none is taken more than ``most``
    times, rounded up. Sources are ordered by code point, a null source last. Null and
    empty texts have no words and no pieces. Documents are shuffled by a hash of doc_id
    and ``seed``; ``copy`` tells rows that repeat a doc_id apart, as ``number_copies`` does. Other columns are
    ignored; an empty table gives empty results.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.expr(COPY_ORDER).alias("h"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("h", "source")) - 1
    sized = stored(sized.withColumn("copy", copy).drop("h"), "sized")
    order = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(order) - 1))
    targets = stored(source_targets(sources, weights, share, most), "targets")
    joined = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    sized = joined.select("doc_id", "copy", "source_no", "size", "source_size", "target")

    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    streams = sized.where("size > 0").withColumn("h", shuffled).withColumn(
        "range", F.shiftright("h", 64 - RANGES.bit_length() + 1))
    streams = _totals_before(streams, ["source_no"], ["h", "doc_id", "copy"], F.col("size"))
    parts = (streams.withColumn("no", F.explode(F.sequence(
                F.floor(F.col("before") / block), F.floor((F.col("before") + F.col("size") - 1) / block))))
             .select("source_no", "no", "doc_id", "copy", "source_size", F.round("target").cast("long").alias("words"),
                     F.greatest(F.lit(0), F.col("no") * block - F.col("before")).alias("first"),
                     F.least("size", (F.col("no") + 1) * block - F.col("before")).alias("last"), "before"))
    turns = schedule(targets, block).join(targets.select("source_no", "source_size"), "source_no")
    # A stream of S words has ceil(S / block) blocks, of which the last may be short.
    blocks = F.ceil(F.col("source_size") / block)
    turns = turns.select("slot", "source_no", F.pmod("turn", blocks).alias("no"),
                         F.floor(F.col("turn") / blocks).alias("pass"))
    start = F.col("pass") * F.col("source_size") + F.col("before")
    pieces = (parts.join(turns, ["source_no", "no"])
              .withColumn("last", F.least("last", F.col("words") - start))
              .where("first < last").select("slot", "doc_id", "copy", "first", "last"))
    return sized.select("doc_id", "copy", "size", "source_size", "target"), pieces
