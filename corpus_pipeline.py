"""From raw documents to token files: language, near duplicates, benchmark leaks, mixing, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sigmaflow.llm import decontamination, language_id, near_duplicates, queries, source_mixture, token_files
from sigmaflow.llm.tables import rows_among, stored
from sigmaflow.session import shared_dir

LEAST_SCORE = 0.5


def readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or in which no language gets half of the probability.

    All rows of a doc_id stay if one of them passes, and so do rows without a doc_id. If no
    document has a language to learn from, nothing can be told and all stay.
    """
    net = language_id.fit_language_model(docs)
    if not net.languages:
        return docs
    found = language_id.identify_languages(docs, net)
    passed = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)
    return rows_among(docs, found.where(passed), "doc_id").unionByName(docs.where("doc_id is null"))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (runs of five words, 0.8 or more).

    Of rows equal in doc_id and text one stays; other texts of a kept doc_id stay too.
    """
    groups = near_duplicates.near_duplicates(docs, width=5, percent=80)
    kept = rows_among(docs, groups.where("kept").select("doc_id").distinct(), "doc_id")
    copies = source_mixture.repeated_ids(docs)
    return (kept.join(copies, "doc_id", "left_anti").select(*docs.columns)
            .unionByName(rows_among(kept, copies, "doc_id").dropDuplicates(["doc_id", "text"])))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(decontamination.find_leaks(docs, queries.table(spark, sf_dir, "benchmark")), "leaks")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: each document once, twice or not at all.

    A document that the mixture takes in part counts as whole if that is the nearer number.
    """
    sized, pieces = source_mixture.mix_sources(docs)
    taken = pieces.groupBy("doc_id", "copy").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    times = (sized.join(taken, ["doc_id", "copy"]).where("size > 0")
             .select("doc_id", "copy", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
             .where("times > 0"))
    return (source_mixture.number_copies(docs).join(times, ["doc_id", "copy"])
            .withColumn("time", F.explode(F.sequence(F.lit(1), "times")))
            .select(*docs.columns))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; return each document's place, length and checksum in them."""
    path = shared_dir(spark, "tokens")
    token_files.write_token_files(docs, queries.tokenizer_definition(), path)
    return token_files.token_digests(spark, path)


STAGES = [("language", readable), ("near_duplicates", distinct), ("decontamination", decontaminated),
          ("mixture", mixed), ("token_files", tokenized)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the last one stored."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
