"""Corpus jobs over a folder of Parquet tables; each takes (spark, root) and returns a DataFrame."""
from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import (
    bpe,
    decontamination,
    language_id,
    line_dedup,
    merkle,
    ngrams,
    packing,
    quality,
    resampling,
    simhash,
    substring_dedup,
    token_counts,
    token_store,
    topk_search,
)
from voltlake.session import scratch_path

#: The byte-level vocabulary that the token jobs use, within the folder TOKENIZER_DIR names.
BYTE_VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str = BYTE_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.encode_texts(docs, vocabulary()).select("doc_id", "token_ids")
    return bpe.decode_ids(tokens, vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place and checksum in a token store written from all texts and read back."""
    path = scratch_path(spark, "token-store")
    token_store.write_tokens(table(spark, root, "documents"), path, vocabulary(), end_id=2)
    return token_store.token_checksums(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_counts_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each text, and what of it fits a context of 1,024 tokens."""
    docs = table(spark, root, "documents").select("doc_id", "text", F.coalesce(
        F.octet_length("text").cast("long"), F.lit(0)).alias("n_bytes"))
    return token_counts.count_tokens(docs, vocabulary(), budget=1024).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "fits_chars")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk_search.top_k(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the first document of its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occurred earlier are gone."""
    found = substring_dedup.remove_repeats(table(spark, root, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by a model that never saw the labels of each fourth one."""
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn(
        "held_out", ngrams.in_fold(F.col("doc_id"), 4, 2))
    labels = table(spark, root, "labels").select("doc_id", "quality").distinct()
    # Labels grow with the documents, so they are joined by a shuffle at every size.
    model = quality.fit(docs.where("not held_out").join(labels.hint("merge"), "doc_id"))
    return quality.add_scores(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document by a model that never saw each third one."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", ngrams.in_fold(F.col("doc_id"), 3, 1))
    model = language_id.fit(docs.where("not held_out and doc_id is not null"))
    return language_id.add_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once runs of lines that occurred earlier are gone."""
    found = line_dedup.remove_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark text, with the item and the number of characters that differ."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.add_passages(docs, table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proves for each document that it belongs to the dataset, and that a change of letter case would show.

    Every third document, by the checksum of its id, is tested with its text in lower case.
    """
    docs = table(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = merkle.row_digest(*fields, F.col("text"))
    found = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, merkle.row_digest(*fields, lower))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("changed_leaf"))
    proven = merkle.add_witnesses(leaves, "leaf", "lang", ["doc_id"]).withColumn(
        "folded_root", merkle.fold(F.coalesce("changed_leaf", "leaf"), "witness"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.beside_path("witness"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences that mix all sources evenly."""
    pieces = packing.pack(table(spark, root, "documents"), vocabulary(), end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draws the tenth of the documents whose words are most like those of the benchmark, with some chance."""
    drawn = resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"), percent=10, longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
