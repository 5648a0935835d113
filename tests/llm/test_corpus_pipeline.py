"""Stages of the corpus pipeline on rows made up here, whose ids repeat or are
null."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm.components import saved

TEXTS = [" ".join(f"{word}{i}" for i in range(30)) for word in ("tea", "oak", "owl", "fern")]
SCHEMA = "doc_id long, text string, source string"


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(1, 0), (1, 0), (2, 0), (None, 0), (None, 1), (None, 1), (3, 2), (3, 3)]
    docs = spark.createDataFrame([(i, TEXTS[t], "a") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter((r["doc_id"], TEXTS.index(r["text"])) for r in kept) == Counter([(1, 0), (None, 1), (3, 2), (3, 3)])


def test_mixing_keeps_each_row_once(spark):
    rows = [(1, TEXTS[0], "a"), (1, TEXTS[0], "a"), (1, TEXTS[1], "b"), (None, TEXTS[2], None), (None, TEXTS[2], None), (None, None, "a"), (2, "", "b")]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, mixed)) == Counter(rows)


def test_documents_without_letters_go(spark):
    texts = [(1, "der alte Baum steht im Wald", "de"), (2, "the old tree stands in the wood", "en"), (3, "12 !", "en"), (4, None, None), (5, "", "de")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()} == {1, 2}


def test_slots_follow_the_written_order(spark):
    docs = saved(spark.range(500).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot")).repartition(5), "docs")
    order = [r["doc_id"] for r in docs.orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    found = corpus_pipeline.shard(spark, docs, "").toPandas().set_index("doc_id").loc[order]
    assert set(found["slot_before"]) == {"x"}
    for _, own in found.groupby("shard"):
        assert own["slot"].tolist() == list(range(len(own)))


def test_whole_pipeline_with_clashing_columns(spark, scratch):
    # Made-up documents: a near copy, one with a benchmark item, one without words.
    say = lambda seed, n: " ".join(random.Random(seed).choices(["owl", "oak", "tea", "fern", "moss", "pond", "reed", "elm"], k=n))
    item = say(99, 20)
    texts = [say(i, 60) for i in range(12)] + [say(0, 60) + " end", f"{say(50, 30)} {item} {say(51, 30)}", "12 34", None]
    extra = ["row", "place", "at", "shard", "slot", "_row", "_file", "node", "start"]
    rows = [(i, t, "en", "ab"[i % 2], 0, *extra) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in extra)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(12))
    assert all(r[c] == c for r in found for c in extra if c not in ("shard", "slot"))
    assert all((r["shard_before"], r["slot_before"]) == ("shard", "slot") and 0 <= r["shard"] < 16 for r in found)
