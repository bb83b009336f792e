"""Benchmark items that leaked into training text, by a BM25 index with block-max WAND.

The inverted index holds the test items; every passage of every document is a query. An
item's score is divided by what its own text would score, so 1 means that the passage
holds all its words. Items stand in small blocks, and for each word the index knows its
largest score in every block. The commonest words are not looked up: together they can't
lift any block to the threshold, so what they could add at most is counted in advance.
The largest scores of a passage's other words are summed by block, blocks that stay below
the threshold are skipped, and only the items of the rest are scored. Items above the
threshold are verified on their question (all but the last sentence) and answer (the last
one): by the word runs that the passage holds, which stand any distance apart, or by aligning
the words, where one altered word costs one word and not all runs that hold it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from sigmaflow.llm.tables import stored, with_python
from sigmaflow.llm.words import split_clean_words, spread, text_slices

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach to be verified.
THRESHOLD = 0.6
RUN, OVERLAP = 5, 0.8
#: Items of one index, about. More items make more indexes, each a pass over the documents.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 2
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lower-cased runs of letters and digits, as in ``split_words``."""
    return split_clean_words(texts, r"[^\p{L}\p{N}]+", pc.utf8_lower)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, values, len(found))


@dataclass
class ItemCounts:
    """What the scores depend on besides an item's own text, taken over the items of all indexes."""

    items: int
    mean_length: float
    longest: int
    held: dict[str, int]  # how many items hold a word


class ItemIndex:
    """Scores of each word for a bounded set of items, and its largest score by block."""

    def __init__(self, items: list[tuple[int, str]], counts: ItemCounts, threshold: float = THRESHOLD,
                 overlap: float = OVERLAP):
        sentences = [[x for x in re.split(r"(?<=[.?!])\s+|\n", text) if x.strip()] for _, text in items]
        offsets, codes, dictionary = _split(pa.array([x for own in sentences for x in own], pa.string()))
        self.words, self.threshold = dictionary.to_pylist(), threshold
        self.ids, self.coded, self.questions, row = [], [], [], 0
        for (item_id, _), own in zip(items, sentences):
            parts = [codes[offsets[k]: offsets[k + 1]] for k in range(row, row + len(own))]
            parts = [x.astype(np.int64) for x in parts if len(x)]
            row += len(own)
            if parts:
                self.ids.append(item_id)
                self.coded.append(np.concatenate(parts))
                self.questions.append(sum(map(len, parts[:-1])) or len(parts[0]))
        # An item with words put in between is longer than the item itself.
        self.longest = math.ceil(counts.longest * (2 - overlap)) + 1
        size, n = len(self.words), len(self.ids)
        pairs = [np.unique(x, return_counts=True) for x in self.coded]
        item = np.repeat(np.arange(n), [len(w) for w, _ in pairs])
        word = np.concatenate([np.zeros(0, np.int64), *(w for w, _ in pairs)])
        times = np.concatenate([np.zeros(0, np.int64), *(t for _, t in pairs)])
        lengths = np.array([len(x) for x in self.coded], float)
        held = np.array([counts.held[w] for w in self.words], np.int64)
        score = (np.log(1 + (counts.items - held + 0.5) / (held + 0.5))[word] * times * (K1 + 1)
                 / (times + K1 * (1 - B + B * lengths[item] / counts.mean_length)))
        score /= np.bincount(item, score, n)[item]
        self.scores = [dict(zip(w.tolist(), s.tolist()))
                       for (w, _), s in zip(pairs, np.split(score, np.cumsum([len(w) for w, _ in pairs])[:-1]))]
        blocks = -(-n // BLOCK_ITEMS)
        key = word * max(1, blocks) + item // BLOCK_ITEMS
        order = np.lexsort((-score, key))
        first = order[np.flatnonzero(np.diff(key[order], prepend=-1))]
        self.block, self.most, owner = item[first] // BLOCK_ITEMS, score[first], word[first]
        # The commonest words stay out as long as no block could reach half the threshold by them.
        self.common, self.looked_up = np.zeros(blocks), np.ones(size, bool)
        starts = np.searchsorted(owner, np.arange(size + 1))
        for w in np.argsort(-held, kind="stable"):
            own = slice(starts[w], starts[w + 1])
            more = self.common.copy()
            more[self.block[own]] += self.most[own]
            if more.max(initial=0) > threshold / 2:
                break
            self.common, self.looked_up[w] = more, False
        self.starts, self.counts = starts[:-1], np.diff(starts)

    def open_blocks(self, passages: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and blocks that can reach the threshold, from ``words`` looked up in ``passages``."""
        pairs = np.unique(passages * len(self.words) + words)
        passages, words = pairs // len(self.words), pairs % len(self.words)
        at = spread(self.starts[words], self.counts[words])
        keys, bound = _sums(np.repeat(passages, self.counts[words]) * len(self.common) + self.block[at], self.most[at])
        keys = keys[bound + self.common[keys % len(self.common)] >= self.threshold - 1e-9]
        return keys // len(self.common), keys % len(self.common)

    def retrieve(self, words: set[int], block: int) -> Iterator[tuple[int, float]]:
        """The items of a block that a passage with these ``words`` lifts to the threshold."""
        for item in range(block * BLOCK_ITEMS, min(len(self.ids), (block + 1) * BLOCK_ITEMS)):
            score = sum(part for word, part in self.scores[item].items() if word in words)
            if score >= self.threshold - 1e-9:
                yield item, min(1.0, score)

    def overlaps(self, passage: np.ndarray, item: int) -> tuple[float, float]:
        """Shares of the question and of the answer that the passage holds."""
        text, cut = self.coded[item], self.questions[item]
        return _shared(passage, text[:cut]), _shared(passage, text[cut:])


def _shared(passage: np.ndarray, part: np.ndarray) -> float:
    """Share of ``part`` that ``passage`` holds, by runs of ``RUN`` words or by alignment, whichever is
    larger (an empty part: all)."""
    width = min(RUN, len(part))
    if not width:
        return 1.0
    runs = {x.tobytes() for x in np.lib.stride_tricks.sliding_window_view(part, width)}
    held = {x.tobytes() for x in np.lib.stride_tricks.sliding_window_view(passage, width)} \
        if len(passage) >= width else set()
    if runs <= held:
        return 1.0
    # One altered word of three or four leaves the part recognisable, so they count as RUN words.
    size = max(len(part), RUN) if len(part) > 2 else len(part)
    return max(len(runs & held) / len(runs), (size - _edits(passage, part)) / size)


def _edits(passage: np.ndarray, part: np.ndarray) -> int:
    """The fewest words to alter, drop or put in between that make ``part`` a stretch of ``passage``."""
    at = np.arange(len(passage) + 1)
    cost = np.zeros(len(at), np.int64)  # the stretch may begin anywhere
    for word in part:
        own = cost + 1
        own[1:] = np.minimum(own[1:], cost[:-1] + (passage != word))
        cost = np.minimum.accumulate(own - at) + at
    return int(cost.min())


def _search(index: ItemIndex, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.array(index.words, pa.large_string())
        # Passages overlap by the longest item, so every item lies within one of them.
        step = max(64, index.longest)
        for batch in batches:
            for part in text_slices(batch):
                offsets, codes, dictionary = _split(part.column(1))
                if not len(codes):
                    continue
                words = pc.index_in(dictionary, numbers).fill_null(-1).to_numpy(zero_copy_only=False)
                words = words.astype(np.int64)[codes]
                at = np.flatnonzero(np.append(index.looked_up, False)[words])
                doc = np.searchsorted(offsets, at, side="right") - 1
                before = np.concatenate([[0], np.cumsum(np.diff(offsets) // step + 1)])
                place = at - offsets[doc]
                own = before[doc] + place // step
                again = (place % step < index.longest) & (place >= step)  # also the end of the passage before
                passages, blocks = index.open_blocks(np.concatenate([own, own[again] - 1]),
                                                     np.concatenate([words[at], words[at[again]]]))
                found: dict[tuple[int, int], tuple] = {}
                for number, block in zip(passages.tolist(), blocks.tolist()):
                    d = int(np.searchsorted(before, number, side="right")) - 1
                    low = int(offsets[d]) + (number - int(before[d])) * step
                    passage = words[low: min(low + step + index.longest, int(offsets[d + 1]))]
                    for item, score in index.retrieve(set(passage.tolist()), block):
                        shares = index.overlaps(passage, item)
                        row = (score, *shares, low - int(offsets[d]))
                        if min(shares) >= overlap and row[:3] > found.get((d, item), (0.0,))[:3]:
                            found[d, item] = row
                if found:
                    types = [pa.float64(), pa.float64(), pa.float64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array([d for d, _ in found])),
                         pa.array([index.ids[i] for _, i in found], pa.int64()),
                         *(pa.array(x, t) for x, t in zip(zip(*found.values()), types))],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])
    return run


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words and the distinct words of each item."""
    for batch in batches:
        for part in text_slices(batch):
            offsets, codes, dictionary = _split(part.column(1))
            own = [np.unique(codes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
            words = dictionary.cast(pa.string()).take(pa.array(np.concatenate([np.zeros(0, np.int64), *own])))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(offsets), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), words)],
                ["first_id", "length", "words"])


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Find the items of ``items(item_id, text)`` that stand in the texts of ``docs(doc_id, text)``.

    Words are runs of letters and digits, lower-cased. Returns one row for each leaked item
    of a document: ``score`` (share of the item's own BM25 score), ``question_overlap`` and
    ``answer_overlap`` (share of their runs of five words, or of their words in an alignment if
    that is more; both at least ``overlap``) and ``first_word`` of the passage. A part of three
    or four words counts as five, so that it may lose one; one of one or two words must be whole,
    as the question alone is no leak. Null and empty texts on
    either side match nothing; equal items are all reported; other columns are ignored;
    rows that repeat a doc_id are searched each.

    Equal items are searched once. Items are indexed in groups of about ``INDEX_ITEMS``, so that an index
    has a bounded size; each group is searched in a pass of its own. Word counts and lengths are
    taken over all items, so the groups change no result.
    """
    with_python(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    usable = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    usable = usable.where("item_id is not null and text is not null")
    own_id = F.min("item_id").over(Window.partitionBy("text")).alias("first_id")
    usable = stored(usable.select("item_id", "text", own_id), "items")
    distinct = usable.select("first_id", "text").distinct()
    words = stored(distinct.mapInArrow(_item_words, "first_id long, length long, words array<string>")
                   .where("length > 0"), "item_words")
    n, mean, longest = words.agg(F.count("*"), F.avg("length"), F.max("length")).first()
    held = stored(words.select(F.explode("words").alias("word")).groupBy("word").count(), "word_counts")
    out = docs.sparkSession.createDataFrame([], FOUND)
    groups = -(-n // INDEX_ITEMS)
    for k in range(groups):
        def mine(rows: DataFrame) -> DataFrame:
            return rows.where(F.pmod(F.xxhash64("first_id"), F.lit(groups)) == k)
        known = held.join(mine(words).select(F.explode("words").alias("word")), "word", "left_semi").collect()
        index = ItemIndex(sorted((r.first_id, r.text) for r in mine(distinct).collect()),
                          ItemCounts(n, mean, longest, {r["word"]: r["count"] for r in known}), threshold, overlap)
        out = out.unionByName(texts.mapInArrow(_search(index, overlap), FOUND))
    equal = usable.select("item_id", F.col("first_id").alias("_first"))
    return (out.withColumnRenamed("item_id", "_first").join(equal, "_first")
            .select(*[c.split()[0] for c in FOUND.split(", ")]))
