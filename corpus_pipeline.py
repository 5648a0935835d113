"""Prepare the documents of a training corpus.

In order: drop documents without a language, keep one document of each group
of near copies, drop documents that contain benchmark items, bring the rest into
an order that mixes their sources at target weights, and deal them to shards.
Every stage takes and returns the columns of `documents`, extra ones of any name
included; the last one adds the `shard` and the place in it, `slot`. An input column
of one of these names is returned as `shard_before` or `slot_before`. `run` writes each stage's result to the shared
checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.components import saved
from rillet.llm.decontamination import leaked_items
from rillet.llm.jaccard_join import similar_documents
from rillet.llm.language_id import UNDETERMINED, VOCABULARY, predicted_language, train
from rillet.llm.mixing import mix_sources
from rillet.llm.sharding import jump_shard

SHARDS = 16


def unused(docs: DataFrame, name: str) -> str:
    """`name`, with as many `_before` as it takes to be no column of `docs`."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_before"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` written with a number for each row, as ids may repeat or be null,
    and the name of that column."""
    row = unused(docs, "row")
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the language of the text; documents without any letter
    go. The model learns from the documents that have a `lang`; if none has,
    `lang` stays null."""
    labelled = docs.select(F.col("doc_id").alias("id"), "text", "lang")
    model = train(labelled, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang", predicted_language(spark, F.col("text"), model)["lang_pred"])
    return found.where(F.col("lang") != UNDETERMINED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents joined by links of at least 0.8 Jaccard similarity on
    five-word shingles, keep the one with the smallest id; of several rows with
    this id, keep one. Null ids come last."""
    rows, row = numbered(docs)
    doc_id = F.col("doc_id")
    key = F.struct(doc_id.isNull().alias("none"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.col(row).alias("row"))
    linked = similar_documents(rows.select(key.alias("doc_id"), "text"), width=5, percent=80)
    copies = linked.where("component_id < doc_id").select(F.col("doc_id.row").alias(row))
    return rows.join(copies, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold at least 0.8 of a benchmark item."""
    leaks = leaked_items(spark, F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks) == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring all documents into the order of the mix: by file, then by row."""
    rows, row = numbered(docs)
    place = unused(rows, "place")
    mixed = mix_sources(rows.select("doc_id", "text", "source", F.col(row).alias("row")), keep=["row"])
    placed = rows.join(mixed.select(F.col("row").alias(row), F.struct("round", "slot", "start").alias(place)), row)
    return placed.repartitionByRange(place).sortWithinPartitions(place).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards by id and number each shard's documents in
    the order in which `docs`, a written table, holds them."""
    before = [c for c in docs.columns if c.lower() in ("shard", "slot")]
    docs = docs.withColumnsRenamed({c: unused(docs, c) for c in before})
    at = unused(docs, "at")
    name = F.col("_metadata.file_name")
    # Spark numbers the files it writes, with more digits from the 100,000th on.
    file = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long").alias("number"), name.alias("name"))
    docs = docs.select("*", F.struct(file.alias("file"), F.col("_metadata.row_index").alias("row")).alias(at))
    docs = docs.withColumn("shard", jump_shard(F.col("doc_id"), SHARDS))
    rows = docs.select("shard", F.col(at).alias("at"), F.col(f"{at}.file").alias("file"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").count()
    files = files.select("shard", "file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    place = F.row_number().over(Window.partitionBy("shard", "file").orderBy("at")) - 1
    slots = rows.withColumn("place", place).join(files, ["shard", "file"])
    return docs.join(slots.select(F.col("at").alias(at), (F.col("base") + F.col("place")).alias("slot")), at).drop(at)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
