"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, forwards and backwards at once, and
gives every byte position a probability for each language; a document's
probabilities are the means over all its positions. It is trained here, by
backpropagation through time on a bounded sample of labelled windows, and is small
enough to travel with each task. Tasks run the windows of many texts side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from sigmaflow.llm.tables import with_python
from sigmaflow.llm.words import text_slices

WINDOW = 128
UNKNOWN = "und"
#: Windows that run side by side; their states fit the processor's cache.
LANES = 2048


@dataclass
class Network:
    """Weights of both directions: ``e`` embeds bytes; ``g`` drives both gates, ``c`` the
    candidate state, each from the state, the embedded byte and a constant; ``o`` labels a
    position from both states."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = 12, embedded: int = 8, seed: int = 7) -> Network:
        r = np.random.default_rng(seed)
        scale, width = 1 / np.sqrt(hidden + embedded), hidden + embedded + 1
        w = {"e": r.normal(0, 0.5, (2, embedded, 256)), "g": r.normal(0, scale, (2, 2 * hidden, width)),
             "c": r.normal(0, scale, (2, hidden, width)), "o": r.normal(0, 0.1, (len(languages), 2 * hidden + 1))}
        return cls(languages, {k: v.astype(np.float32) for k, v in w.items()})


def _sweep(net: Network, way: int, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction for ``x`` (positions, lanes), as (positions, hidden, lanes)."""
    e, g, c = (net.weights[k][way] for k in "egc")
    g = g / 2  # a logistic gate is (1 + tanh(x / 2)) / 2
    hidden, lanes = len(c), x.shape[1]
    states = np.empty((len(x), hidden, lanes), np.float32)
    joined = np.ones((g.shape[1], lanes), np.float32)
    joined[:hidden] = 0
    for t in range(len(x)) if way == 0 else range(len(x) - 1, -1, -1):
        joined[hidden:-1] = e.take(x[t], axis=1)
        gates = g @ joined
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset, update = gates[:hidden], gates[hidden:]
        before = joined[:hidden].copy()
        joined[:hidden] *= reset
        new = c @ joined
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((t, before, gates, joined.copy(), new.copy()))
        np.subtract(before, new, out=states[t])
        states[t] *= update
        states[t] += new
        joined[:hidden] = states[t]
    return states


def position_probabilities(net: Network, x: np.ndarray) -> np.ndarray:
    """Probability of each language at each position, as (positions, languages, lanes)."""
    o, hidden = net.weights["o"], net.weights["c"].shape[1]
    out = o[:, :hidden] @ _sweep(net, 0, x)
    out += o[:, hidden:-1] @ _sweep(net, 1, x)
    out += o[:, -1:]
    out -= out.max(axis=1, keepdims=True)
    np.exp(out, out=out)
    out /= out.sum(axis=1, keepdims=True)
    return out


def _gradients(net: Network, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy over all positions, through time."""
    w, (steps, lanes) = net.weights, x.shape
    hidden = w["c"].shape[1]
    kept = [[], []]
    states = [_sweep(net, way, x, kept[way]) for way in (0, 1)]
    both = np.concatenate([*states, np.ones((steps, 1, lanes), np.float32)], axis=1)
    p = w["o"] @ both
    p = np.exp(p - p.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[:, y, np.arange(lanes)] -= 1
    p /= steps * lanes
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["o"] = np.einsum("tln,thn->lh", p, both)
    into = np.einsum("lh,tln->thn", w["o"][:, :-1], p)
    for way in (0, 1):
        g, c, carried = w["g"][way], w["c"][way], np.zeros((hidden, lanes), np.float32)
        for t, before, gates, joined, new in reversed(kept[way]):
            reset, update = gates[:hidden], gates[hidden:]
            d = into[t, way * hidden: (way + 1) * hidden] + carried
            d_new = d * (1 - update) * (1 - new * new)
            grad["c"][way] += d_new @ joined.T
            through = c.T @ d_new
            d_gates = np.concatenate([through[:hidden] * before, d * (before - new)]) * gates * (1 - gates)
            joined[:hidden] = before
            grad["g"][way] += d_gates @ joined.T
            back = g.T @ d_gates
            carried = d * update + through[:hidden] * reset + back[:hidden]
            byte = (through + back)[hidden:-1]
            for k in range(len(byte)):
                grad["e"][way][k] += np.bincount(x[t], byte[k], 256).astype(np.float32)
    return grad


def train(windows: list[bytes], labels: list[str], steps: int = 250, batch: int = 128, seed: int = 7) -> Network:
    """Fit a network to byte windows and their languages with Adam steps."""
    languages = sorted(set(labels))
    net = Network.fresh(languages, seed=seed)
    if len(languages) < 2:
        return net
    x = np.zeros((len(windows), WINDOW), np.uint8)
    for row, text in zip(x, windows):  # a short text repeats, so that no position is empty
        row[:] = np.resize(np.frombuffer(text, np.uint8)[:WINDOW], WINDOW)
    y = np.array([languages.index(k) for k in labels])
    r = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = r.integers(0, len(x), batch)
        rate = 0.02 * min(1, 2 * (1 - (step - 1) / steps))
        for k, d in _gradients(net, np.ascontiguousarray(x[rows].T), y[rows]).items():
            first[k] += 0.1 * (d - first[k])
            second[k] += 0.01 * (d * d - second[k])
            net.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return net


def fit_language_model(labelled: DataFrame, per_language: int = 1000, steps: int = 250) -> Network:
    """Train on ``labelled(text, lang)``, from one window of at most ``per_language`` texts
    for each language.

    The texts are those with the smallest hashes, and the window's place in a text
    follows the hash too, so reruns agree. Copies of a text count once. Rows without a text
    or language are skipped.
    """
    rows = labelled.select("text", "lang").where("lang is not null and text is not null and length(text) > 0")
    hashed = rows.withColumn("h", F.xxhash64("text"))
    counts = hashed.groupBy("lang").agg(F.approx_count_distinct("h").alias("texts"))
    # A threshold on the hash leaves about twice the texts wanted of each language to rank.
    # The counts have one row for each language, as the network has outputs, so they are broadcast.
    near = hashed.join(F.broadcast(counts), "lang").where(
        (F.col("texts") <= 4 * per_language)
        | (F.shiftrightunsigned("h", 33) < 2.0 * per_language / F.col("texts") * 2**31))
    at = 1 + F.pmod("h", F.greatest(F.lit(1), F.length("text") - WINDOW))
    pieces = (near.select("lang", "h", F.substring("text", at.cast("int"), WINDOW).alias("piece"))
              .groupBy("lang", "h").agg(F.min("piece").alias("piece")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = pieces.withColumn("r", rank).where(F.col("r") <= per_language)
    sample = sorted((r.lang, r.h, r.piece) for r in chosen.collect())
    return train([p.encode("utf-8", "replace") for _, _, p in sample], [k for k, _, _ in sample], steps)


def document_probabilities(net: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Mean probability of each language over all byte positions of each text, and the share
    of positions that are labelled with the text's most probable language."""
    data = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset: data.offset + len(data) + 1]
    flat = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    lengths = np.diff(ends)
    pieces = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = ends[:-1][owner] + number * WINDOW
    used = np.minimum(WINDOW, ends[1:][owner] - starts)
    sums = np.zeros((len(owner), len(net.languages)))
    votes = np.zeros_like(sums)
    order = np.argsort(-used, kind="stable")
    for k in range(0, len(order), LANES):
        lanes = order[k: k + LANES]
        place = np.arange(WINDOW)[:, None]
        # A last, shorter window reads its own bytes again; those positions don't count.
        x = flat[starts[lanes] + place % used[lanes]]
        p = position_probabilities(net, x)
        label = p.argmax(axis=1)
        if used[lanes[-1]] < WINDOW:
            p *= (place < used[lanes])[:, None]
            label[place >= used[lanes]] = -1
        sums[lanes] = p.sum(axis=0).T
        votes[lanes] = np.stack([(label == j).sum(axis=0) for j in range(len(net.languages))], axis=1)
    means, voted = (np.stack([np.bincount(owner, v[:, j], len(lengths)) for j in range(v.shape[1])], axis=1)
                    / np.maximum(lengths, 1)[:, None] for v in (sums, votes))
    return means, voted[np.arange(len(means)), means.argmax(axis=1)]


def _label(net: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                means, share = document_probabilities(net, part.column(1))
                best = means.argmax(axis=1)
                score = np.clip(means[np.arange(len(best)), best], 0, 1)
                found = [pa.array(net.languages).take(pa.array(best)), pa.array(score), pa.array(share)]
                yield pa.RecordBatch.from_arrays([part.column(0), *found], ["doc_id", "lang_pred", "score", "share"])
    return run


def identify_languages(docs: DataFrame, net: Network) -> DataFrame:
    """Predict the language of every whole text of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``lang_pred``, ``score`` (its mean probability over all byte
    positions) and ``share`` (of positions labelled with it). A text that is null or has no
    letters is ``und`` with score 0, and so is every text if no language was learned. Other
    columns are ignored; repeated rows each get a row; an empty table gives none.
    """
    with_python(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if net.languages else F.lit(False)
    blank = rows.where(~readable).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                         F.lit(0.0).alias("share"))
    if not net.languages:
        return blank
    return rows.where(readable).mapInArrow(_label(net), blank.schema).unionByName(blank)
