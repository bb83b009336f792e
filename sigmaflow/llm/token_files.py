"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

A file is a Parquet dataset whose rows are blocks of consecutive documents. A block
ranks the ids it holds by how often they occur, so that frequent ids have small
ranks, and writes each rank in one to four bytes. The byte counts stand apart in
control bytes, two bits for each rank and four ranks to a byte. A reader looks a
control byte up in a table of the four byte counts and gathers the data bytes of a
whole block at once. Spark's writer commits the blocks, so a task that is lost and
run again leaves no half-written file.

Columns of a block: ``part`` and ``before`` (the order of the blocks: range of
documents, and ids of this range before the block), ``doc_ids``, ``lengths`` (ids of
each document), ``ids`` (the id of every rank), ``control``, ``data``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from sigmaflow.llm.tables import with_python
from sigmaflow.llm.words import split_words, spread, text_slices

BLOCK_SCHEMA = ("part int, before long, doc_ids array<long>, lengths array<int>, ids array<int>, "
                "control binary, data binary")
#: A pre-token of its own in every byte-level vocabulary; parts the words of a batch.
_MARK = "\x01"
#: The byte counts that the control bytes 0 to 255 stand for.
_COUNTS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
#: Text of a block, and words whose ids a worker remembers.
BLOCK_BYTES, REMEMBERED = 4 << 20, 500_000
_encoders: dict[str, WordEncoder] = {}


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``values``."""
    values = np.asarray(values, np.uint32)
    counts = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    two_bits = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    two_bits[: len(values)] = counts - 1
    control = (two_bits.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < counts[:, None]
    return control.tobytes(), values.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind control and data bytes."""
    counts = _COUNTS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < counts[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


class WordEncoder:
    """A tokenizer that encodes each word once while it is remembered."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.whole([_MARK])[0]
        assert len(self.mark) == 1, "the tokenizer must have one id for the mark"
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.starts, self.counts, self.ids = (np.zeros(0, t) for t in (np.int64, np.int64, np.int32))

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, some at a time: the tokenizer's own results are many times as large."""
        return [np.array(x.ids, np.int32) for k in range(0, len(texts), 16)
                for x in self.tokenizer.encode_batch_fast(texts[k: k + 16], add_special_tokens=False)]

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct ``words`` stands in ``starts`` and ``counts``."""
        words = words.cast(pa.large_string())
        if len(self.words) + len(words) > REMEMBERED:
            self.forget()
        at = pc.index_in(words, self.words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = at < 0
        fresh = words.filter(pa.array(missing))
        at[missing] = len(self.words) + np.arange(len(fresh))
        texts = fresh.to_pylist()
        ids = np.concatenate([np.zeros(0, np.int32), *self.whole(
            [f" {_MARK} ".join([*texts[k: k + 1000], ""]) for k in range(0, len(texts), 1000)])])
        ends = np.flatnonzero(ids == self.mark[0])
        assert len(ends) == len(texts)
        starts = np.concatenate([[0], ends + 1])[: len(ends)].astype(np.int64)
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.counts = np.concatenate([self.counts, ends - starts])
        self.ids = np.concatenate([self.ids, ids])
        self.words = pa.concat_arrays([self.words, fresh])
        return at


def _encoder(definition: str) -> WordEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def encode_texts(definition: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each text has (a null text: none).

    The tokenizer must drop white space and never join across it. Then a text's ids are
    those of its words, and each distinct word is encoded only once. A
    comma or full stop behind a word is a pre-token of its own and is parted from it.
    Texts that may hold a special token or the mark between words are encoded whole.
    """
    encoder = _encoder(definition)
    texts = texts.cast(pa.large_string()).fill_null("")
    odd = pc.match_substring_regex(texts, "<\\||" + _MARK).to_numpy(zero_copy_only=False)
    plain = texts.filter(pa.array(~odd)) if odd.any() else texts
    # Lower case for A-Z only, which no later step of the tokenizer can tell apart.
    parted = pc.replace_substring_regex(pc.ascii_lower(plain), pattern=r"(\p{L})([,.]+)(\s|$)",
                                        replacement=r"\1 \2\3")
    offsets, codes, words = split_words(parted.take(pa.array(np.arange(len(parted)))))
    at = encoder.places(words)[codes]
    per_word = encoder.counts[at]
    totals = np.concatenate([[0], np.cumsum(per_word)])
    flat, lengths = encoder.ids[spread(encoder.starts[at], per_word)], np.diff(totals[offsets])
    if not odd.any():
        return flat, lengths
    own = iter(np.split(flat, np.cumsum(lengths)[:-1]))
    apart = iter(encoder.whole(texts.filter(pa.array(odd)).to_pylist()))
    rows = [next(apart) if x else next(own) for x in odd]
    return np.concatenate(rows), np.array([len(x) for x in rows])


def _blocks(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for rows in text_slices(batch, BLOCK_BYTES):
                flat, lengths = encode_texts(definition, rows.column(1))
                flat, lengths = np.insert(flat, np.cumsum(lengths), end_id), lengths + 1
                found, at, times = np.unique(flat, return_inverse=True, return_counts=True)
                order = np.lexsort((found, -times))
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                control, data = pack(rank[at])
                yield pa.RecordBatch.from_pylist([{
                    "part": rows.column(2)[0].as_py(), "before": before, "doc_ids": rows.column(0),
                    "lengths": lengths, "ids": found[order], "control": control, "data": data}], _arrow_blocks())
                before += len(flat)
    return run


def _arrow_blocks() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int32())), ("ids", pa.list_(pa.int32())),
                      ("control", pa.binary()), ("data", pa.binary())])


def read_block(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of one block with their ids, as ``(doc_id, ids)``."""
    ids = np.asarray(row["ids"], np.uint32)
    flat = ids[unpack(row["control"], row["data"], int(np.sum(row["lengths"])))] if len(ids) else ids
    yield from zip(row["doc_ids"], np.split(flat, np.cumsum(row["lengths"])[:-1]))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids in ascending doc_id order.

    ``tokenizer`` is the JSON definition of a tokenizer of the ``tokenizers`` library.
    Every document ends with ``end_id``; a null or empty text has only that. Rows that
    repeat a doc_id follow each other; other columns are ignored; an empty table writes
    no blocks.
    """
    with_python(docs.sparkSession)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .withColumn("part", F.spark_partition_id()))
    rows.mapInArrow(_blocks(tokenizer, end_id), BLOCK_SCHEMA).write.parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            start, out = row["before"], []
            for doc_id, ids in read_block(row):
                out.append((row["part"], doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), [pa.int32(), *[pa.int64()] * 4])],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: where each document starts, its length and its checksum.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.
    """
    with_python(spark)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    offsets = (totals.groupBy("part").agg(F.sum("n").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    rows = blocks.mapInArrow(_digests, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (rows.join(offsets, "part")
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))
