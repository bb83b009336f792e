"""Vectorised word handling on Arrow text columns, inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once by a task; a longer single text is handled alone. Word arrays take about 30 times as much.
SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose second column, the text, holds about ``limit`` bytes each.

    The parts are copies that start at offset 0: string kernels that write into the
    input's offsets would otherwise misplace the words of a later part.
    """
    texts = batch.column(1)
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.take(pa.array(np.arange(start, stop)))
        start = stop
    # Arrow keeps freed memory for itself, and workers outlive their tasks.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on runs of ASCII white space (0x20, 0x09-0x0D).

    Returns the word offsets of each text, the dictionary code of every word and the
    dictionary. A null text has no words.
    """
    rows = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    counts = pc.list_value_length(rows).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = rows.flatten()
    lengths = pc.binary_length(flat).to_numpy(zero_copy_only=False)
    filled = lengths > 0  # white space at either end leaves an empty piece
    if not filled.all():
        owner = np.repeat(np.arange(len(counts)), counts)[filled]
        counts = np.bincount(owner, minlength=len(counts))
        flat = flat.filter(pa.array(filled))
    coded = pc.dictionary_encode(flat)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return offsets, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + count - 1`` of every pair, in a row."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def split_clean_words(texts: pa.Array, apart: str,
                      lower: Callable[[pa.Array], pa.Array]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split where ``apart`` matches, after ``lower``; results as in ``split_words``.

    ``apart`` must match white space too. Then only distinct pieces between white space
    need the pattern, not the whole text.
    """
    offsets, codes, dictionary = split_words(texts)
    clean = pc.replace_substring_regex(lower(dictionary.cast(pa.large_string())), pattern=apart, replacement=" ")
    inner, words, known = split_words(clean)
    counts = np.diff(inner)[codes]
    totals = np.concatenate([[0], np.cumsum(counts)])
    return totals[offsets], words[spread(inner[:-1][codes], counts)], known
