"""The operators of this package applied to the tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontamination, language_id, mixing, quality, simhash, substring_dedup, token_alignment, toxicity, url_filter, warc, wrappers
from cairn.llm.storage import new_folder, written

#: Which web addresses a corpus takes pages from.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Shares of the languages in a training corpus.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words less those in passages of 50 words that a document with a smaller id holds too."""
    left = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"), window=50, single_spaces=True)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_by_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its group at two or fewer differing bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that lie in ten-word windows of a benchmark item, and which items those are."""
    found = decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones; the others are held out."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.fit(documents.where(~held_out))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of each document and whether it is kept."""
    judged = quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return wrappers.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or through its aliases."""
    rules = spark.createDataFrame(URL_RULES, "rule string, decision string")
    return url_filter.judge(_table(spark, folder, "pages"), rules)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives and list the records that the archives hold."""
    archives = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages' tokens meet their weights."""
    documents = _table(spark, folder, "documents")
    return mixing.mix(documents, documents.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def document_token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer align in each document, and how usual the links are."""
    vocabularies = token_alignment.Vocabularies.read()
    aligned = token_alignment.align(_table(spark, folder, "documents"), vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    return token_alignment.rate_links(aligned, vocabularies).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones; the others are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = _table(spark, folder, "documents")
    model = toxicity.fit(documents, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
