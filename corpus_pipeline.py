"""Prepares documents for training a language model, stage by stage.

Each stage reads what the one before it kept.  Its result is written to the shared folder
and read again, so a lost machine never costs more than the stage at hand.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import bpe, decontamination, language_id, line_dedup, simhash
from voltlake.llm.queries import table, vocabulary
from voltlake.session import scratch_path

#: A document whose likeliest language has a lower probability is rejected.
SURE = 0.5


#: Columns that stages read or write; all others only travel along.
OWN = ("doc_id", "text", "lang", "n_chars")


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Gives columns that no stage knows neutral names, so that results can't overwrite them; and the names to restore."""
    names = {f"__column_{i}": c for i, c in enumerate(docs.columns) if c not in OWN}
    return docs.withColumnsRenamed({c: neutral for neutral, c in names.items()}), names


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language that the corpus names, and fills in missing languages.

    Null and empty texts have no language and go.  If no document names its language, there
    is nothing to learn from and all stay.
    """
    if docs.where("lang is not null").isEmpty():
        return docs
    known, names = set_aside(docs)
    columns = known.columns
    known = language_id.add_languages(known, language_id.fit(docs.select("doc_id", "lang", "text"))).where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= SURE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*columns).withColumnsRenamed(names)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of lines that occurred earlier; a document of which nothing is left goes.

    Null and empty texts have no lines and stay.  Of equal lines the one with the smallest ``doc_id`` stays.
    """
    aside, names = set_aside(docs)
    left = line_dedup.remove_repeated_lines(aside).where("n_removed < n_lines or n_removed = 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *aside.columns).withColumnsRenamed(names)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest ``doc_id`` of each group of near duplicates; texts without words form one."""
    return simhash.keep_first(docs, shingle=3, distance=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark text; null and empty texts hold none."""
    aside, names = set_aside(docs)
    found = decontamination.add_passages(aside, table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*aside.columns).withColumnsRenamed(names)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text; ``restored`` says whether they decode to the text again.  Null texts have none."""
    tokens = bpe.encode_and_check(docs.select("doc_id", "lang", "source", "text"), vocabulary())
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "restored")


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir`` and returns the tokens of what they keep."""
    folder = scratch_path(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
