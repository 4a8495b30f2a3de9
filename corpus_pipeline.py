"""Prepare a training corpus: from raw documents to texts with the rate at which to use each.

``run(spark, folder)`` applies the stages one after another to the table
``documents`` of a folder.  Each stage works on what the one before has kept,
and its result is written before the next begins, so a lost executor never
repeats more than one stage.

A stage takes the session, the documents and the folder with the other tables.
All but the last return the columns of documents.  Documents without an id pass
the comparisons between documents unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontamination, language_id, mixing, simhash, substring_dedup
from cairn.llm.queries import LANGUAGE_WEIGHTS
from cairn.llm.storage import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def in_known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones have; the others are null or without letters.

    Where no document has a language, none can be told, and all are kept.
    """
    model = language_id.fit(documents)
    if not model.languages:
        return documents.select(COLUMNS)
    found = language_id.identify(documents, model, keep=("text", "lang", "source", "n_chars"))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(COLUMNS)


def without_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; different texts under one id are treated apart."""
    documents = documents.withColumn("text_hash", F.xxhash64("text"))
    groups = written(simhash.near_duplicates(documents, shingle=3, max_bits=2, keep=("text_hash",)), "groups")
    texts = groups.where("doc_id = component_id or doc_id is null").groupBy("doc_id", "component", "text_hash").agg(F.count("*").alias("rows"))
    first = texts.where("doc_id is not null").groupBy("doc_id", "component").agg(F.min(F.struct("text_hash", "rows")).alias("text"))
    kept = first.select("doc_id", "text.text_hash", "text.rows").unionByName(texts.where("doc_id is null").select("doc_id", "text_hash", "rows"))
    same = documents["doc_id"].eqNullSafe(kept["doc_id"]) & (documents["text_hash"] == kept["text_hash"])
    joined = documents.join(kept, same).select(*[documents[name] for name in COLUMNS], kept["text_hash"], "rows")
    once = joined.where("rows = 1 or doc_id is null")
    return once.unionByName(joined.where("rows > 1").dropDuplicates(["doc_id", "text_hash"]).where("doc_id is not null")).select(COLUMNS)


def without_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that a document with a smaller id holds too; documents of which nothing is left go."""
    left = substring_dedup.remove_repeated_passages(documents, window=50, keep=("lang", "source"))
    return _measured(left.where("n_removed < n_words"))


def without_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut ten-word windows of benchmark items; documents of which nothing is left go."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.benchmark_passages(documents, benchmark, window=10, keep=("lang", "source"))
    cut = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return _measured(found.where((cut == 0) | (cut < F.col("n_words"))))


def mixed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Give each document the rate at which the languages meet their weights."""
    labelled = documents.select("text", F.col("lang").alias("domain"))
    return mixing.mix(documents, labelled, LANGUAGE_WEIGHTS, keep=("text", "lang", "source", "n_chars"))


def _measured(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


STAGES = [
    ("language", in_known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus made from the documents of a folder of tables."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
