"""Each operator applied to the whole tables of a store folder, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sigmaflow.llm import (decontamination, language_id, licence_scan, line_dedup, near_duplicates, quality_rules,
                           sharding, source_mixture, token_files, vector_duplicates)
from sigmaflow.session import shared_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by checksum, that no language model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = table(spark, root, "documents")
    net = language_id.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs, net)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "share")


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum, read from the token files just written."""
    path = shared_dir(spark, "tokens")
    token_files.write_token_files(table(spark, root, "documents"), tokenizer_definition(), path)
    return token_files.token_digests(spark, path)


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without passages of three lines that stand elsewhere before."""
    return line_dedup.remove_repeated_lines(table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mixture takes."""
    docs, pieces = source_mixture.mix_sources(table(spark, root, "documents"))
    taken = pieces.groupBy("doc_id", "copy").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return (docs.join(taken, ["doc_id", "copy"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
            .drop("copy"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    return (sharding.shard_documents(table(spark, root, "documents"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
                    "row_number"))


def leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that stand in documents."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vector_duplicates.near_duplicate_vectors(table(spark, root, "embeddings"))


def licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    return licence_scan.scan_licences(table(spark, root, "documents"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    judged = quality_rules.judge_documents(table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_common_words")
