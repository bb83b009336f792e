"""Licence notices in texts, found by a generalised suffix automaton.

The automaton holds every run of words of all known notices. A text streams through it
word by word; after each word the automaton knows the longest run ending there that
occurs in some notice (the matching statistics). Runs that can't grow further are chained
into the notices they come from, and a notice is reported when its runs cover enough of
it. Short phrases that always count are read off the same automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from sigmaflow.llm.tables import with_python
from sigmaflow.llm.words import split_clean_words, text_slices

#: Phrases that are a finding wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Openings and short forms of licence notices, with their SPDX names.
NOTICES = {
    "Apache-2.0": ["licensed under the apache license version 2 0 the license you may not use this file except in "
                   "compliance with the license", "licensed under the apache license version 2 0"],
    "BSD-3-Clause": ["redistribution and use in source and binary forms with or without modification are permitted "
                     "provided that the following conditions are met"],
    "CC-BY-NC-4.0": ["licensed under cc by nc 4 0", "this work is licensed under a creative commons attribution "
                     "noncommercial 4 0 international license"],
    "GPL-3.0": ["this work is licensed under the gnu general public license version 3", "this program is free "
                "software you can redistribute it and or modify it under the terms of the gnu general public license"],
    "MIT": ["released under the mit license", "permission is hereby granted free of charge to any person obtaining "
            "a copy of this software and associated documentation files"],
}
#: A run must have this many words to count towards a notice, and runs this share of it.
LEAST_RUN, LEAST_COVER = 3, 0.8
_APART = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


class SuffixAutomaton:
    """All runs of words of several texts, given as word numbers."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for text in texts:
            last = 0
            for word in text:
                last = self._add(last, word)

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _parted(self, p: int, word: int, q: int) -> int:
        """The state of exactly the runs that extend ``p``, split off ``q`` if it holds longer ones."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        self.link[q] = copy
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._parted(last, word, self.next[last][word])
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._parted(p, word, self.next[p][word])
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest known run after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        after = self.next[state].get(word)
        return (0, 0) if after is None else (after, length + 1)


class Scanner:
    """Finds phrases and notices in texts that are given as word numbers."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        rows = [(label, text.split()) for text, label in phrases.items()]
        self.n_phrases = len(rows)
        rows += [(label, text.split()) for label, texts in notices.items() for text in texts]
        self.labels, self.texts = [x for x, _ in rows], [x for _, x in rows]
        self.numbers = {w: k for k, w in enumerate(dict.fromkeys(w for x in self.texts for w in x))}
        coded = [[self.numbers[w] for w in x] for x in self.texts]
        self.automaton = a = SuffixAutomaton(coded)
        own: dict[int, list[int]] = {}
        for k, text in enumerate(coded[: self.n_phrases]):
            state = length = 0
            for word in text:
                state, length = a.step(state, length, word)
            own.setdefault(state, []).append(k)
        # A phrase ends wherever its state lies on the suffix links of the current one.
        self.ending: list[list[int]] = [[] for _ in a.next]
        for state in sorted(range(len(a.next)), key=a.length.__getitem__):
            if state:
                self.ending[state] = self.ending[a.link[state]] + own.get(state, [])
        self.coded = coded

    def scan(self, words: np.ndarray) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """``words`` has -1 for unknown words. Returns the phrases as ``(start, phrase)`` and the
        runs that can't grow as ``(start, end)``."""
        known = words >= 0
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        phrases, runs = [], []
        a = self.automaton
        for low, high in edges.reshape(-1, 2):
            if high - low < 2:  # no phrase and no run of use is that short
                continue
            state = length = 0
            for at, word in enumerate(words[low:high].tolist(), int(low)):
                after, grown = a.step(state, length, word)
                if grown <= length and length >= LEAST_RUN:
                    runs.append((at - length, at))
                state, length = after, grown
                for k in self.ending[state]:
                    size = len(self.texts[k])
                    if length >= size:
                        phrases.append((at + 1 - size, k))
            if length >= LEAST_RUN:
                runs.append((int(high) - length, int(high)))
        return phrases, runs

    def notices(self, words: np.ndarray, runs: list[tuple[int, int]]) -> dict[str, tuple[float, int, int]]:
        """Chain the runs of a text into notices: the best cover of each label, with its span.

        A run may belong to several notices, so each notice that shares words with it is
        laid against the text at the run's place and counts all runs near there.
        """
        found: dict[str, tuple[float, int, int]] = {}
        for number, (start, end) in enumerate(runs):
            run = words[start:end].tolist()
            for k in range(self.n_phrases, len(self.coded)):
                text = self.coded[k]
                at = _position(text, run)
                if at < 0:
                    continue
                low = max(0, start - at)
                covered, last, place = 0, start, at
                for s, e in runs[number: number + len(text)]:  # each further on in text and notice
                    if e > low + 2 * len(text):
                        break
                    p = _position(text, words[s:e].tolist(), place)
                    if p >= 0:
                        covered, last, place = covered + e - s, e, p + e - s
                share = covered / len(text)
                if share >= LEAST_COVER and (share, -start) > (found.get(self.labels[k], (0.0, 0, 0))[0], -start):
                    found[self.labels[k]] = (min(1.0, share), start, last)
        return found


def _position(text: list[int], run: list[int], start: int = 0) -> int:
    """Where ``run`` stands in ``text`` from ``start`` on, or -1."""
    for k in range(start, len(text) - len(run) + 1):
        if text[k: k + len(run)] == run:
            return k
    return -1


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, spans array<struct<label: string, start: long, end: long, cover: double>>")


def _scan(phrases: dict[str, str], notices: dict[str, list[str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices)
        spans = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                    ("cover", pa.float64())]))
        for batch in batches:
            for part in text_slices(batch):
                offsets, codes, dictionary = split_clean_words(part.column(1), _APART, pc.ascii_lower)
                numbers = pa.array(list(scanner.numbers), dictionary.type)
                known = pc.index_in(dictionary, numbers).fill_null(-1).to_numpy(zero_copy_only=False)
                words = known[codes] if len(codes) else np.zeros(0, np.int64)
                rows = []
                for start, stop in zip(offsets[:-1], offsets[1:]):
                    own = words[start:stop]
                    base, runs = scanner.scan(own)
                    found = scanner.notices(own, runs) if runs else {}
                    names = {scanner.labels[k] for _, k in base}
                    at = [p for p, _ in base]
                    rows.append((stop - start, len(base), min(at, default=None), max(at, default=None),
                                 ",".join(sorted(names)), ",".join(sorted(names | set(found))),
                                 1.0 if base else max((x[0] for x in found.values()), default=0.0),
                                 [{"label": k, "start": s, "end": e, "cover": c}
                                  for k, (c, s, e) in sorted(found.items())]))
                types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(x, t) for x, t in zip(zip(*rows), types))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                     "spans"])
    return run


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Find licence phrases and notices in every whole text of ``docs(doc_id, text)``.

    A-Z are lower-cased; words are runs of a-z, 0-9 and characters outside ASCII. Returns
    ``n_words``, ``n_base`` (places of the ``phrases``), ``first_word`` and ``last_word``
    (their smallest and largest start, counted in words from 0; null without any),
    ``base_labels`` and ``labels`` (those of the phrases, and with the notices' too;
    distinct, sorted, joined by commas, empty without any), ``score`` (the largest share
    of a notice that is covered; a phrase counts 1) and the notices' ``spans``. Null and
    empty texts have no words; other columns are ignored; repeated rows each get a row.
    """
    with_python(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan(phrases, notices), RESULT)
