"""Runs of words that repeat with a period, as broken generators and crawlers leave them.

A run is a stretch of consecutive words in which words one period apart are equal,
and which no neighbouring word extends. The positions of a text are sorted by the
suffixes that start there. Neighbours in that order are joined by decreasing length
of their common prefix, as Kruskal's algorithm joins trees by weight, and each class
keeps its positions in order. When two classes unite with common prefix L, positions
i < j of different classes that become neighbours and lie at most L apart start a
stretch of period j - i that ends L words after j. It is a run if the words before i and j
differ. Its period is the smallest, since a smaller one would have put a position
between them earlier.

Only positions whose next words occur again in the same text can start a long run, so
the sorting soon drops all others, and ordinary prose costs little.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from sigmaflow.llm.tables import with_python
from sigmaflow.llm.words import split_words, text_slices

MIN_LENGTH, MIN_PERIODS = 24, 3


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of every pair, equal for equal pairs."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def _sorted_suffixes(codes: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``least`` words or more occur again in their text, in the order of their
    suffixes, with the common prefix of each and the one before (0 between texts).

    ``codes`` must end each text with a code of its own.
    """
    rank = _ranks(owner, codes)  # equal words of different texts differ
    n, width, full = len(codes), 1, []
    while 2 * width <= least:
        full.append(rank)
        rank = _ranks(rank, np.append(rank[width:], np.zeros(min(width, n), rank.dtype)))
        width *= 2
    full.append(rank)
    at = np.flatnonzero(np.bincount(rank)[rank] > 1)
    if not len(at):
        return at, at
    # From here on only these positions are ranked further: all others are unlike any other one.
    index = np.full(n + 1, -1)
    index[at] = np.arange(len(at))
    coarse = np.append(rank, 0) * (len(at) + 1)
    rank, sparse = np.unique(rank[at], return_inverse=True)[1], []
    while True:
        sparse.append(rank)
        if rank.max() + 1 == len(at):
            break
        after = np.minimum(at + width, n)
        behind = coarse[after] + np.where(index[after] < 0, 0, rank[index[after]] + 1)
        rank = _ranks(rank, np.unique(behind, return_inverse=True)[1])
        width *= 2
    order = np.argsort(rank)
    left, right = at[order[:-1]], at[order[1:]]
    prefix, step = np.zeros(len(left), np.int64), width
    for known in reversed(sparse):
        a, b = index[np.minimum(left + prefix, n)], index[np.minimum(right + prefix, n)]
        prefix += step * ((a >= 0) & (b >= 0) & (known[a] == known[b]))
        step //= 2
    for known in reversed(full[:-1]):
        prefix += step * (known[np.minimum(left + prefix, n - 1)] == known[np.minimum(right + prefix, n - 1)])
        step //= 2
    return at[order], np.concatenate([[0], prefix])


def _runs(codes: np.ndarray, owner: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start and period."""
    # A run of period p starts with a common prefix of its length less p.
    least = min(max((min_periods - 1) * p, min_length - p) for p in range(1, min_length + 1))
    order, prefix = _sorted_suffixes(codes, owner, max(1, least))
    joins = np.flatnonzero(prefix >= max(1, least))
    joins = joins[np.argsort(-prefix[joins], kind="stable")]
    parent = list(range(len(order)))
    places: list[list[int] | None] = [[p] for p in order.tolist()]
    found = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for k, common in zip(joins.tolist(), prefix[joins].tolist()):
        a, b = root(k - 1), root(k)
        if len(places[a]) > len(places[b]):
            a, b = b, a
        few, many = places[a], places[b]
        parent[a], places[a] = b, None
        for x in few:
            many.insert(bisect_left(many, x), x)
        inserted = set(few)
        for x in few:
            i = bisect_left(many, x)
            for j in (i - 1, i + 1):
                if 0 <= j < len(many) and many[j] not in inserted:
                    start, next_one = sorted((x, many[j]))
                    period = next_one - start
                    if (common >= (min_periods - 1) * period and common + period >= min_length
                            and (start == 0 or codes[start - 1] != codes[next_one - 1])):
                        found.append((start, common + period, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapse(min_length: int, min_periods: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            offsets, codes, words = split_words(part.column(1))
            codes, n, texts = codes.astype(np.int64), len(codes), len(part)
            # An end code of its own keeps each text's suffixes apart from the next text.
            closed = np.insert(codes, offsets[1:], len(words) + np.arange(texts))
            owner = np.repeat(np.arange(texts), np.diff(offsets) + 1)
            runs = np.array(_runs(closed, owner, min_length, min_periods), dtype=np.int64).reshape(-1, 3)
            text = owner[runs[:, 0]]
            runs[:, 0] -= text  # back to positions without end codes
            dropped = np.zeros(n + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(dropped[:-1]) == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
            lists = pa.LargeListArray.from_arrays(pa.array(ends), words.cast(pa.large_string()).take(pa.array(codes[kept])))
            runs[:, 0] -= offsets[text]
            items = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=["start", "length", "period"])
            places = pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(places, items),
                 pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"])
    return collapse


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Find the periodic runs of ``docs(doc_id, text)`` and keep one period of each.

    Words are what stands between ASCII white space. A run has at least ``min_length`` words
    and ``min_periods`` times its smallest period. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``runs`` (each run's ``start`` counted in words from 0, ``length`` and ``period``, by start,
    then period) and ``text``: the words, joined by one space, that no run holds behind its first
    period. A null, empty or blank text has no words, no runs and an empty text. Rows
    that repeat a doc_id are handled one by one; an empty table gives no rows; other
    columns are ignored. A text is handled whole, so a task needs memory for its longest one.
    """
    if min_periods < 2 or min_length < 1:
        raise ValueError("a run has at least two periods and one word")
    with_python(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _collapse(min_length, min_periods),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
