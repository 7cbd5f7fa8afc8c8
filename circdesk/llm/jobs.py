"""Runnable jobs over the tables of a training corpus, each ``(spark, base) -> DataFrame``.

``base`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet.  Every
job works on all documents and their whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from circdesk.llm import (
    byte_pairs, decontamination, lexical_search, packing, personal_data, repeated_text, secret_scan, shingle_join, token_alignment, toxicity,
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file in ``folder`` (default: what TOKENIZER_DIR names), read once on the Spark driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(folder: str | None = None) -> str:
    """The word tokenizer."""
    return tokenizer_file("word_bpe_49k.json", folder).decode()


def remove_repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that occur elsewhere too are removed."""
    return repeated_text.remove_repeats(table(spark, base, "documents")).drop("kept")


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones that aren't held out."""
    return toxicity.toxicity_report(table(spark, base, "documents"), table(spark, base, "labels"))


def find_benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of benchmark items in documents, also edited ones."""
    return decontamination.find_contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.personal_data_report(table(spark, base, "documents"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents as token sequences of 4096."""
    return packing.pack_documents(table(spark, base, "documents"), tokenizer_json())


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.near_duplicates(table(spark, base, "documents"), 3, 0.9)


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan.secret_report(table(spark, base, "documents"))


def align_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in each document."""
    return token_alignment.alignment_report(
        table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    )


def encode_byte_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level token ids of each document, and the bytes they decode to."""
    return byte_pairs.encoding_report(table(spark, base, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken").decode())


def search_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search_documents(table(spark, base, "documents"), table(spark, base, "benchmark"))
