"""Quality rules for documents: lengths, repetition, and lines that a host puts on many pages.

Menus, notices and footers stand on many documents of one host. Every line is normalised
(lower case, digits as 0, no punctuation) and hashed, and the documents of a host that hold it
are counted. Lines above the limits are common lines. A document that consists mostly of
them is rejected; of all others only those lines go.

Copies and near copies of one document say nothing about a host's habits, so they should
not count as many documents. For each of its lines a document therefore carries a mark
of its other lines (the smallest hash of their three-word runs), which near copies mostly share. Of a
line's documents only those with a mark of their own count, less one for each that repeats
a mark: near copies whose changes gave them new marks are outweighed by those that kept it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from sigmaflow.llm.tables import stored, with_python
from sigmaflow.llm.words import split_words, text_slices

MIN_WORDS = 50
#: A line is common in a host above this share of its documents and this number of them.
COMMON_SHARE, COMMON_DOCUMENTS = 0.01, 10
#: Documents that lose more than this share of their words are rejected.
MAX_LOSS = 0.5
#: Parts over which the places of one common line are dealt.
PARTS = 32

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_NO_HASH = np.uint64(2 ** 64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between neighbouring offsets."""
    return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])[offsets])


def _repeated_windows(codes: np.ndarray, offsets: np.ndarray, width: int = 3) -> np.ndarray:
    """Per text, the words that stand in a window of ``width`` words found twice or more in it."""
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.arange(len(codes))
    start = start[start + width <= offsets[1:][owner]] if len(codes) else start
    if len(start):
        key = owner[start]
        for k in range(width):
            _, key = np.unique(key * (int(codes.max()) + 1) + codes[start + k], return_inverse=True)
        twice = start[np.bincount(key)[key] > 1]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + width, -1)
    return _sums((np.cumsum(covered[:-1]) > 0).astype(np.int64), offsets)


def _line_hashes(codes: np.ndarray, ends: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each line's hash after normalisation (0 if nothing is left) and its smallest three-word hash."""
    plain = pc.utf8_lower(words.cast(pa.large_string()))
    plain = pc.replace_substring_regex(plain, pattern=r"[0-9]", replacement="0")
    plain = pc.replace_substring_regex(plain, pattern=r"[^\pL\pN]", replacement="")
    known = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False).astype(np.uint64)
    filled = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[codes]
    hashes, before = known[codes[filled]], np.concatenate([[0], np.cumsum(filled)])[ends]
    counts = np.diff(before)
    place = (np.arange(len(hashes)) - np.repeat(before[:-1], counts)).astype(np.uint64)
    line = _sums(_mix(hashes + place * np.uint64(0x9E3779B97F4A7C15)), before)
    runs = np.full(len(hashes), _NO_HASH)
    if len(hashes) > 2:
        runs[:-2] = _mix(hashes[:-2] + _mix(hashes[1:-1] + _mix(hashes[2:])))
    runs[place.astype(np.int64) + 3 > np.repeat(counts, counts)] = _NO_HASH
    least = np.full(len(counts), _NO_HASH)
    if counts.any():
        least[counts > 0] = np.minimum.reduceat(runs, before[:-1][counts > 0])
    return line, np.where(least == _NO_HASH, _mix(line), least)


def _marks(owner: np.ndarray, line: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each distinct line of a text, the smallest ``least`` among the text's other lines (0 if none)."""
    order = np.lexsort((least, owner))
    first = np.flatnonzero(np.diff(owner[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    smallest, second = (dict(zip(owner[order[rank == r]].tolist(), order[rank == r].tolist())) for r in (0, 1))
    pick = [second.get(o, -1) if smallest[o] == k else smallest[o] for k, o in enumerate(owner.tolist())]
    return np.append(least, np.uint64(0))[np.array(pick, dtype=np.int64)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and distinct lines of each ``(doc_id, text, host)``."""
    for part in (part for batch in batches for part in text_slices(batch)):
        lists = pc.split_pattern(part.column(1).cast(pa.large_string()).fill_null(""), "\n")
        lines = lists.flatten()
        texts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        ends, codes, words = split_words(lines)
        offsets, n_words = ends[texts], np.diff(ends)
        owner = np.repeat(np.arange(len(part)), np.diff(texts))
        length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        symbols = pc.count_substring_regex(words, pattern=r"[#*$%&|<>]").to_numpy(zero_copy_only=False)
        used = np.flatnonzero(n_words)
        same = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        n_distinct = np.bincount(np.unique(owner[used] * (len(lines) + 1) + same[used]) // (len(lines) + 1),
                                 minlength=len(part))
        line, least = _line_hashes(codes, ends, words)
        used = np.flatnonzero(line)
        distinct = pd.DataFrame({"owner": owner[used], "line": line[used], "least": least[used],
                                 "words": n_words[used]}).groupby(["owner", "line"], as_index=False).agg(
            {"least": "min", "words": "sum"})
        marks = _marks(distinct["owner"].to_numpy(), distinct["line"].to_numpy(), distinct["least"].to_numpy())
        item = pa.StructArray.from_arrays(
            [pa.array(distinct["line"].to_numpy().view(np.int64)), pa.array(marks.view(np.int64)),
             pa.array(distinct["words"].to_numpy().astype(np.int64))], names=["line", "mark", "words"])
        starts = np.searchsorted(distinct["owner"].to_numpy(), np.arange(len(part) + 1))
        columns = [np.diff(offsets), _sums(length[codes], offsets), _sums(symbols.astype(np.int64)[codes], offsets),
                   np.bincount(owner[np.flatnonzero(n_words)], minlength=len(part)) - n_distinct,
                   _repeated_windows(codes.astype(np.int64), offsets)]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(2), *[pa.array(c.astype(np.int64)) for c in columns],
             pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), item)],
            names=["doc_id", "host", *[c.split()[0] for c in COUNTS.split(", ")], "lines"])


def _common_lines(measured: DataFrame, share: float, documents: int) -> DataFrame:
    """``host, line`` of the lines above both limits."""
    total = measured.groupBy("host").agg(F.count("*").alias("total"))
    marks = (measured.select("host", F.explode("lines").alias("l"))
             .groupBy("host", F.col("l.line").alias("line"), F.col("l.mark").alias("mark"))
             .agg(F.count("*").alias("n")))
    number = marks.groupBy("host", "line").agg((2 * F.count("*") - F.sum("n")).alias("number"))
    return (number.where(F.col("number") > documents).join(total, "host")
            .where(F.col("number") > share * F.col("total")).select("host", "line"))


def judge_documents(docs: DataFrame, min_words: int = MIN_WORDS, common_share: float = COMMON_SHARE,
                    common_documents: int = COMMON_DOCUMENTS, max_loss: float = MAX_LOSS) -> DataFrame:
    """Judge ``docs(doc_id, text, source)`` by their words, repetition and common lines.

    Words are what stands between ASCII white space; a host is a value of ``source``, null
    being one too. Returns one row per row of ``docs``: ``doc_id``; ``n_words``; ``word_chars``
    (code points in words); ``n_symbols`` (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines equal to an
    earlier one of the text); ``n_repeat_words`` (words in three-word windows found more than once in
    the text); ``base_failed`` (under ``min_words`` words, or over half of them repeat);
    ``common`` (hashes of the text's common lines, null if none); ``n_common_words``; and ``kept``: not
    failed, and at most the share ``max_loss`` of its words stands in common lines. A null, empty or blank text has no words and fails. Rows that
    repeat a doc_id are judged one by one; an empty table gives no rows; other columns are ignored.
    """
    with_python(docs.sparkSession)
    host = F.xxhash64(F.col("source").isNull(), "source")
    measured = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            host.alias("host"))
                .mapInArrow(_measure, f"doc_id long, host long, {COUNTS}, "
                                      "lines array<struct<line: long, mark: long, words: long>>"))
    # Rows are numbered in the stored table, so that repeats of a doc_id stay apart.
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()), "measured")
    # The places of one line can be a large share of all: they are dealt over parts.
    common = _common_lines(measured, common_share, common_documents).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    lines = measured.select("row", "host", F.explode("lines").alias("l")).select(
        "row", "host", "l.line", "l.words", F.pmod(F.hash("row"), F.lit(PARTS)).alias("part"))
    loss = lines.join(common, ["host", "line", "part"]).groupBy("row").agg(
        F.collect_list("line").alias("common"), F.sum("words").alias("n_common_words"))
    lost = F.coalesce("n_common_words", F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.drop("lines").join(loss, "row", "left").select(
        "doc_id", *[c.split()[0] for c in COUNTS.split(", ")], failed.alias("base_failed"),
        (~failed & (lost <= max_loss * F.col("n_words"))).alias("kept"),
        lost.alias("n_common_words"), "common")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each ``(doc_id, text, common)`` with its text less the lines whose hash is in ``common``."""
    for batch in batches:
        texts = []
        for text, common in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = text.split("\n")
            ends, codes, words = split_words(pa.array(lines, pa.large_string()))
            line, _ = _line_hashes(codes, ends, words)
            gone = np.isin(line.view(np.int64), np.array(common, dtype=np.int64))
            texts.append("\n".join(t for t, g in zip(lines, gone) if not g))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def without_common_lines(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents that ``judge_documents`` keeps, less their common lines.

    Documents are told apart by doc_id: all rows of one that is kept stay, and all lines
    go that are common in any of them. Only texts that lose lines are shuffled or handled in Python.
    """
    kept = judged.where("kept").groupBy("doc_id").agg(F.flatten(F.collect_set("common")).alias("common"))
    found = stored(kept, "kept")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    whole = texts.join(found.where(F.size("common") == 0).select("doc_id"), "doc_id")
    cut = texts.join(found.where(F.size("common") > 0), "doc_id").where("text is not null")
    return whole.unionByName(cut.select("doc_id", "text", "common").mapInArrow(_cut, "doc_id long, text string"))
