"""Near-duplicate documents by one-permutation MinHash with confirmed links.

One pass hashes every four-word shingle of a text once. The hash range is cut into
bins; the smallest hash of each bin is one row of the signature, and an empty bin
borrows from the first filled bin of its own fixed random order (optimal
densification). Groups of rows form bands, and documents that agree on a band share
a bucket. In each bucket only star-shaped pairs are made: from the member that shares
most buckets with others to the rest. Pairs are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from sigmaflow.llm.components import connected_components
from sigmaflow.llm.tables import rows_among, stored, with_python
from sigmaflow.llm.words import split_words, text_slices

#: Two sets of similarity 0.8 share none of 40 bands of 6 rows once in 190,000 times.
BANDS, ROWS = 40, 6
BINS = BANDS * ROWS

_random = np.random.default_rng(20240229)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _random.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BORROW = np.array([_random.permutation(BINS) for _ in range(BINS)])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer
    than ``width`` words is one shingle; a null text or one without words is empty.
    """
    offsets, codes, dictionary = split_words(pc.ascii_lower(texts.cast(pa.large_string())))
    hashes = pd.util.hash_array(dictionary.to_numpy(zero_copy_only=False), categorize=False)[codes] \
        if len(dictionary) else np.zeros(0, np.uint64)
    whole = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        whole += hashes[k: k + len(whole)] * _PLACE[k]
    whole = _mix(whole)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        if stop - start >= width:
            yield np.unique(whole[start: stop - width + 1])
        elif stop > start:
            few = (hashes[start:stop] * _PLACE[width: width + stop - start]).sum(dtype=np.uint64)
            yield _mix(np.array([few + np.uint64(stop - start)]))
        else:
            yield whole[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; empty bins borrow from filled ones."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    rows, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    at = bins[first].astype(np.int64)
    rows[at], filled[at] = shingles[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        rows[empty] = rows[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return rows


def _band_keys(rows: np.ndarray) -> np.ndarray:
    keys = (rows.reshape(BANDS, ROWS) * _BAND).sum(axis=1, dtype=np.uint64)
    return _mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                count, one, two, keys = [], [], [], []
                for s in shingle_sets(part.column(1), width):
                    count.append(len(s))
                    one.append(s.sum(dtype=np.uint64))
                    two.append(_mix(s + np.uint64(1)).sum(dtype=np.uint64))
                    keys.append(_band_keys(signature(s)) if len(s) else np.zeros(0, np.int64))
                lengths = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(count, pa.int64()),
                     pa.array(np.array(one, np.uint64).view(np.int64)),
                     pa.array(np.array(two, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(keys)))],
                    ["id", "n", "h1", "h2", "keys"])
    return run


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = [s.tobytes() for s in shingle_sets(part.column(1), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())],
                                                 ["id", "shingles"])
    return run


#: Bits that sketch which shingles of a set its bucket's hub lacks, in words of 64.
MASKS = 8
COMPARED = "a long, b long, linked boolean, shared long, extra long, " + ", ".join(f"m{k} long" for k in range(MASKS))


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, masks = [], np.zeros((len(batch), MASKS * 64), np.uint8)
            for k, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                held = p[np.minimum(np.searchsorted(p, q), len(p) - 1)] == q
                shared = int(held.sum())
                masks[k, (q[~held] % np.uint64(MASKS * 64)).astype(np.int64)] = 1
                rows.append((100 * shared >= percent * (len(p) + len(q) - shared), shared, len(q) - shared))
            linked, shared, extra = zip(*rows) if rows else ((), (), ())
            words = np.packbits(masks, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(shared, pa.int64()),
                 pa.array(extra, pa.int64()), *(pa.array(np.ascontiguousarray(words[:, k])) for k in range(MASKS))],
                [c.split()[0] for c in COMPARED.split(", ")])
    return run


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets of each pair ``(a, b)``: whether they are linked, how many shingles
    they share, how many ``b`` has besides, and a bit mask of those."""
    full = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y"))
    return stored(full.mapInArrow(_compare(percent), COMPARED), "compared")


def _fitting(a: str, b: str, percent: int):
    """Sets whose sizes differ too much can't be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _possible(percent: int):
    """Whether two members ``x`` and ``y`` of a bucket can be linked, by what each shares with the hub.

    They share at most what the smaller overlap with the hub allows, and of the shingles that
    the hub lacks at most those whose bits are set on both sides. Copies of one text that were
    changed in different places are told apart by this without being compared.
    """
    def besides(x: str, y: str):
        own = sum((F.bit_count(F.col(f"{x}.m{k}").bitwiseAND(F.bitwise_not(F.col(f"{y}.m{k}"))))
                   for k in range(MASKS)), F.lit(0))
        return F.col(f"{x}.extra") - own

    most = F.least("x.shared", "y.shared") + F.least(besides("x", "y"), besides("y", "x"))
    fits = 100 * most >= percent * (F.col("x.n") + F.col("y.n") - most)
    return _fitting("x.n", "y.n", percent) & F.coalesce(fits, F.lit(True))


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs(doc_id, text)`` whose shingle sets are similar.

    Two documents are linked when 100 * intersection >= ``percent`` * union of their
    distinct ``width``-word shingles. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable by links) and
    ``kept`` (whether the row is that document).

    Documents with equal sets are one vertex, so copies are never compared. After the
    first stars, buckets that still hold several groups are compared further, from
    ever more members, until every pair of a bucket is in one group, has been compared, or
    can't be linked by what both share with the bucket's hub. Null and empty texts have no shingles and stay alone; other columns of
    ``docs`` are ignored; rows that repeat a doc_id are kept; an empty table gives an
    empty result.
    """
    with_python(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    marks = stored(texts.mapInArrow(_sketches(width), "id long, n long, h1 long, h2 long, keys array<long>"),
                   "sketches")
    same = ["h1", "h2", "n"]
    classes = marks.where("n > 0").groupBy(*same).agg(F.min("id").alias("rep"), F.first("keys").alias("keys"))
    entries = classes.select("rep", "n", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(shared, "key"), "buckets")
    weight = members.groupBy("rep").agg(F.sum("size").alias("weight"))
    members = stored(members.join(weight, "rep").select("key", "rep", "n", "weight"), "members")

    # Only texts of repeated ids are shuffled, to take one of each; the others are filtered in place.
    repeated = stored(marks.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1").select("id"), "repeated")
    chosen = rows_among(texts, members.select("rep").distinct(), "id")
    chosen = (chosen.join(repeated, "id", "left_anti").select("id", "text")
              .unionByName(chosen.join(repeated, "id").select("id", "text").dropDuplicates(["id"])))
    sets = stored(chosen.mapInArrow(_set_rows(width), "id long, shingles binary"), "sets")

    hubs = members.groupBy("key").agg(F.max(F.struct("weight", (-F.col("rep")).alias("less"), "n")).alias("hub"))
    members = stored(members.join(hubs, "key").select("key", "rep", "n", "weight", (-F.col("hub.less")).alias("hub"),
                                                      F.col("hub.n").alias("hub_n")), "starred")
    pairs = (members.where((F.col("hub") != F.col("rep")) & _fitting("hub_n", "n", percent))
             .select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct())
    compared = _compared(pairs, sets, percent)
    links = compared.where("linked").select("a", "b")
    groups = stored(connected_components(links), "groups")

    to_hub = compared.drop("linked").withColumnsRenamed({"a": "hub", "b": "rep"})
    done = 1
    while True:
        labelled = (members.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
                    .select("key", "rep", "n", "weight", "hub", F.coalesce("component_id", "rep").alias("part")))
        split = (labelled.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                             F.count("*").alias("size"))
                 .where((F.col("low") != F.col("high")) & (F.col("size") > done + 1)).select("key"))
        order = Window.partitionBy("key").orderBy(F.desc("weight"), "rep")
        ranked = labelled.join(split, "key").withColumn("rank", F.row_number().over(order))
        ranked = stored(ranked.where("rank > 1").join(to_hub, ["hub", "rep"], "left"), "ranked")
        if ranked.isEmpty():
            break
        x, y = ranked.where((F.col("rank") > done) & (F.col("rank") <= 8 * done)).alias("x"), ranked.alias("y")
        near = ((F.col("x.key") == F.col("y.key")) & (F.col("y.rank") > F.col("x.rank"))
                & (F.col("x.part") != F.col("y.part")) & _possible(percent))
        pairs = x.join(y, near).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct()
        more = _compared(pairs, sets, percent).where("linked").select("a", "b")
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = stored(connected_components(links), "groups")
        done *= 8

    least = (classes.select(*same, "rep").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
             .select(*same, F.coalesce("component_id", "rep").alias("component_id")))
    return (marks.select("id", *same).join(least, same, "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
