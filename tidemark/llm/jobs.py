"""Ready-made jobs over a folder of tables: documents, pages and benchmark.

Each takes a session and the folder, and returns the result with its digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    decontamination,
    infilling,
    language,
    licenses,
    near_duplicates,
    passages,
    periodic,
    quality,
    sharding,
    suffixes,
    toxicity,
    url_templates,
)
from tidemark.session import share_library

#: Hosts and paths with a fixed verdict.
URL_RULES = (
    url_templates.Rule(url_templates.BLOCK, "net"),
    url_templates.Rule(url_templates.ALLOW, "example.net", "/en/"),
    url_templates.Rule(url_templates.BLOCK, "example.com", "/de/"),
    url_templates.Rule(url_templates.ALLOW, "org", "/fr/"),
)
SHARDS = 40
#: The vocabulary's file in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, directly or through others."""
    pairs = near_duplicates.Similarity(shingle=2)
    return near_duplicates.group_near_duplicates(read(spark, folder, "documents"), pairs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the passage."""
    return decontamination.find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page's url, by rule or by template."""
    return url_templates.filter_urls(read(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards of near equal bytes."""
    placed = sharding.shard_documents(read(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in the documents."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 13-word windows of earlier ones."""
    kept = passages.remove_repeated_words(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages, learned from two thirds of the documents."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language.held_out(F.col("doc_id"))
    identifier = language.fit_identifier(documents.where(~held_out))
    predicted = language.identify_languages(documents, identifier)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur twice."""
    kept = suffixes.remove_repeated_passages(read(spark, folder, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document's text."""
    return quality.measure_documents(read(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    words = vocabulary()
    encoded = bpe.encode_documents(read(spark, folder, "documents"), words)
    return bpe.decode_documents(encoded, words).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The number of periodic runs in each text, its longest one, and digests of all runs and of the text without them."""
    found = periodic.find_periodic_runs(documents)
    # Of equally long runs the first one counts, then the one with the smaller period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )


def infilling_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents: form, cuts, and digests of the example and of the text restored from it."""
    examples = infilling.infilling_examples(read(spark, folder, "documents"))
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(documents, read(spark, folder, "labels").where(~held_out))
    score = F.col("toxicity")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
    )
