"""Turn raw documents into training data, stage by stage.

Documents of low quality go, one of each group of near duplicates stays, long passages
that repeat stay in one place, documents with benchmark items go, and the rest is tokenized.
Every stage works on all that its predecessor kept, from a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, jobs, near_duplicates, quality, suffixes
from tidemark.session import work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents worth keeping, without their failing lines."""
    return _counted(quality.clean_documents(docs))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one place left of each string of 400 bytes that occurs more than once."""
    return _counted(suffixes.without_repeated_passages(docs))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token_ids (32-bit little-endian integers) and n_tokens of every document."""
    encoded = bpe.encode_documents(docs, jobs.vocabulary())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the number of characters up to date where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("repeated passages", repeated_passage_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's table is written and read again."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
