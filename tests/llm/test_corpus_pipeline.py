"""The whole chain from documents to token files, on small rows made for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

LETTERS = {"aa": "bakelimo", "bb": "zurstwiy"}


def prose(seed, lang, n=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices(LETTERS[lang], k=r.randrange(3, 8))) for _ in range(n))


def test_the_chain_keeps_clean_documents_and_drops_the_planted_ones(spark, make_docs, scratch):
    item = prose(7000, "aa", 30)
    clean = [(k, prose(k, "ab"[k % 2] * 2), "ab"[k % 2] * 2, "s") for k in range(60)]
    planted = [(100, None, None, "s"), (101, "", None, "s"), (102, "12 34 -- 56", None, "s"),
               (103, clean[3][1] + " more", None, "s"), (104, clean[3][1], "aa", "s"),
               (105, f"{prose(8000, 'aa')} {item} {prose(8001, 'aa')}", "aa", "s")]
    make_docs(clean + planted).withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        left.append({r.doc_id for r in docs.collect()})
    ids = {r[0] for r in clean}
    assert left == [ids | {103, 104, 105}, ids | {105}, ids]
    # One source may be taken 1.5 times over: every document once or twice.
    out = [r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()]
    assert set(out) == ids and max(map(out.count, ids)) == 2 and abs(len(out) - 90) <= 2


def test_a_corpus_without_languages_stays_whole(spark, make_docs):
    docs = make_docs([(1, "some text"), (2, None), (None, "other")])
    assert corpus_pipeline.readable(spark, docs, "").count() == 3
    assert corpus_pipeline.readable(spark, docs.where("false"), "").count() == 0
