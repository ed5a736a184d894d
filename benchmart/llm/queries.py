"""The corpus operators as jobs: each takes a session and a folder of Parquet tables.

Vocabulary files of tokenizers are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from benchmart.llm import (
    centroid_clusters,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    personal_data,
    quality,
    rank_array_bpe,
    secret_scan,
    token_counts,
    token_files,
    vector_codes,
)
from benchmart.tables import read_table


def tokenizer_definition(name: str) -> str:
    return rank_array_bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    documents = read_table(spark, folder, "documents")
    return quality.judged(documents, quality.train(documents, read_table(spark, folder, "labels")))


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return rank_array_bpe.digests(read_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group and verdict of every document, on shingles of four words."""
    return near_duplicates.groups(read_table(spark, folder, "documents"), size=4)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words and test items that every document shares with the benchmark."""
    return decontamination.report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    return secret_scan.report(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices in every document."""
    return licenses.scanned(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from written token files."""
    return token_files.read_back(token_files.written(read_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.counted(read_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model trained on the corpus itself."""
    return language_model.scored(read_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding."""
    return centroid_clusters.clustered(read_table(spark, folder, "embeddings"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compressed code of every embedding."""
    return vector_codes.compressed(read_table(spark, folder, "embeddings"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    return personal_data.report(read_table(spark, folder, "documents"))
