"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are scaled to length 1, where a cosine bounds the distance. A grid
with cells of that distance is laid over the leading principal dimensions, and vectors
are sorted by their cells, first dimension first. Two vectors within the distance lie in
equal or neighbouring cells of every dimension. The sorted sequence is cut into blocks;
pairs of blocks whose boxes are too far apart are never joined. Within a pair, the
intervals are halved again and again, and halves that are provably distant are skipped;
only the small rest is compared, on all dimensions in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from sigmaflow.llm.components import connected_components
from sigmaflow.llm.tables import stored, with_python

#: Leading principal dimensions that carry the grid, vectors of a block, and of a leaf.
DIMENSIONS, BLOCK, LEAF = 6, 512, 64
#: Vectors of which the principal dimensions are taken. They only steer the sorting.
AXES_SAMPLE = 5000


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to length 1, first by its largest component so that none overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the vectors that can link, as unit vectors of doubles."""
    for batch in batches:
        table = batch.to_pydict()
        rows = [(i, k, v) for i, k, v in zip(*table.values()) if None not in v and np.isfinite(v).all() and any(v)]
        for _, own in groupby(sorted(rows, key=lambda r: len(r[2])), key=lambda r: len(r[2])):
            ids, labels, vectors = zip(*own)
            unit = [u.tobytes() for u in _unit(np.array(vectors, float))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.string()),
                                              pa.array(unit, pa.binary())], ["vec_id", "label", "unit"])


def principal_axes(vectors: np.ndarray, count: int) -> np.ndarray:
    """Directions in which ``vectors`` vary most, as columns."""
    centred = vectors - vectors.mean(axis=0)
    _, axes = np.linalg.eigh(centred.T @ centred)
    return axes[:, ::-1][:, :count]


def _celled(axes: np.ndarray, reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.frombuffer(b"".join(batch.column("unit").to_pylist()), float).reshape(-1, len(axes)) @ axes
            cells = np.floor(at / reach).astype(np.int32)
            flat = pa.array(cells.ravel())
            offsets = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, flat)],
                                             [*batch.schema.names, "cells"])
    return run


def join_intervals(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, cosine: float, reach: float,
                   i: int = 0, j: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``x`` and ``y`` with at least ``cosine``; ``px`` and ``py`` are
    their projections. Intervals whose boxes are further apart than ``reach`` are skipped."""
    if not len(x) or not len(y):
        return
    gap = np.maximum(0, np.maximum(px.min(axis=0) - py.max(axis=0), py.min(axis=0) - px.max(axis=0)))
    if np.sqrt((gap * gap).sum()) > reach:
        return
    if max(len(x), len(y)) <= LEAF:
        a, b = np.nonzero(x @ y.T >= cosine)
        yield a + i, b + j
        return
    p, q = (len(x) + 1) // 2, (len(y) + 1) // 2
    for a, k in ((slice(0, p), i), (slice(p, None), i + p)):
        for b, m in ((slice(0, q), j), (slice(q, None), j + q)):
            yield from join_intervals(x[a], y[b], px[a], py[b], cosine, reach, k, m)


def _joined(axes: np.ndarray, cosine: float, reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, units = zip(*((np.array(pair[s + "_ids"], np.int64),
                                    np.frombuffer(b"".join(pair[s + "_units"]), float).reshape(-1, len(axes)))
                                   for s in "xy"))
                found = list(join_intervals(*units, *(u @ axes for u in units), cosine, reach))
                a = ids[0][np.concatenate([np.zeros(0, np.int64), *(p for p, _ in found)])]
                b = ids[1][np.concatenate([np.zeros(0, np.int64), *(q for _, q in found)])]
                keep = a < b if pair["same"] else a != b
                yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the vectors of ``vectors(vec_id, embedding, label)`` whose labels are equal and
    whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable by links) and ``kept`` (whether the row
    is that vector). A vector that is null, empty, zero or holds null or non-finite
    components links with nothing, nor does one without a label; vectors of different
    lengths don't link. Equal unit vectors of a label are one vertex with a weight, so
    copies are never compared. Other columns are ignored; an empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    with_python(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.concat_ws("/", F.size("embedding").cast("string"), F.col("label").cast("string")).alias("label"),
                          "embedding").where("embedding is not null and size(embedding) > 0")
    usable = rows.where(F.col("label").contains("/"))
    units = stored(usable.select("vec_id", "label", "embedding")
                   .mapInArrow(_prepared, "vec_id long, label string, unit binary"), "units")
    alike = units.groupBy("label", "unit").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    classes = stored(alike, "classes")
    links = [_links(classes.where(F.octet_length("unit") == r.n), r.n // 8, cosine)
             for r in classes.select(F.octet_length("unit").alias("n")).distinct().collect()]
    if links:
        pairs = links[0]
        for more in links[1:]:
            pairs = pairs.unionByName(more)
        pairs = stored(pairs.distinct(), "pairs")
    else:
        pairs = spark.createDataFrame([], "a long, b long")
    groups = connected_components(pairs)
    copies = classes.select(F.col("rep").alias("b"), "copies")
    two = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = two.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("near")).withColumnRenamed("a", "rep")
    known = (classes.join(near, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
             .select("label", "unit", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "rep").alias("component_id")))
    own = units.join(known, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    return (every.join(own, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _nth(k: int):
    return lambda cells: cells[k]


def _links(classes: DataFrame, width: int, cosine: float) -> DataFrame:
    """The linked pairs ``(a, b)`` among classes of unit vectors with ``width`` components."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    few = classes.select("unit").orderBy(F.xxhash64("unit")).limit(AXES_SAMPLE).collect()
    axes = principal_axes(np.frombuffer(b"".join(bytes(r.unit) for r in few), float).reshape(-1, width),
                          min(DIMENSIONS, width))
    celled = classes.select("label", "rep", "unit").mapInArrow(
        _celled(axes, reach), "label string, rep long, unit binary, cells array<int>")
    # The sequence is cut where it stands: consecutive rows of a range and label share a block.
    order = Window.partitionBy("part", "label").orderBy("cells", "rep")
    ranged = (celled.repartitionByRange("label", "cells", "rep").withColumn("part", F.spark_partition_id()))
    blocks = (ranged.withColumn("no", F.floor((F.row_number().over(order) - 1) / BLOCK))
              .groupBy("label", "part", "no")
              .agg(F.sort_array(F.collect_list(F.struct("cells", "rep", "unit"))).alias("rows")))
    boxes = [F.array(*[f(F.transform("rows.cells", _nth(k))) for k in range(axes.shape[1])])
             for f in (F.array_min, F.array_max)]
    blocks = stored(blocks.select("label", F.struct("part", "no").alias("block"), boxes[0].alias("low"),
                                  boxes[1].alias("high"), F.col("rows.rep").alias("ids"),
                                  F.col("rows.unit").alias("units")), "blocks")
    # Blocks meet on the cells of the first dimension that they cover, widened by one.
    box = blocks.select("label", "block", "low", "high")
    x = box.select("label", F.explode(F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)).alias("cell"),
                   F.struct("block", "low", "high").alias("x"))
    y = box.select("label", F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("cell"),
                   F.struct("block", "low", "high").alias("y"))
    near = [(F.col("y.low")[k] <= F.col("x.high")[k] + 1) & (F.col("x.low")[k] <= F.col("y.high")[k] + 1)
            for k in range(axes.shape[1])]
    pairs = x.join(y, ["label", "cell"]).where(F.col("x.block") <= F.col("y.block"))
    for condition in near:
        pairs = pairs.where(condition)
    pairs = pairs.select("label", "x.block", F.col("y.block").alias("other")).distinct()
    left = blocks.select("label", "block", F.col("ids").alias("x_ids"), F.col("units").alias("x_units"))
    right = blocks.select("label", F.col("block").alias("other"), F.col("ids").alias("y_ids"),
                          F.col("units").alias("y_units"))
    full = (pairs.join(left, ["label", "block"]).join(right, ["label", "other"])
            .select("x_ids", "x_units", "y_ids", "y_units", (F.col("block") == F.col("other")).alias("same")))
    return full.mapInArrow(_joined(axes, cosine, reach), "a long, b long").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
