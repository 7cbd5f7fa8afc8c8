"""Prepares a training corpus: from raw documents to packed token sequences.

``STAGES`` are applied in order, each to all that the one before it kept; every
result is written as Parquet and read again, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.config import checkpointed
from circdesk.llm import decontamination, packing, personal_data, shingle_join, toxicity
from circdesk.llm.jobs import table, tokenizer_json

# Documents from this score on are dropped.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage, learned from the labelled ones."""
    usable = ~toxicity.held_out_ids(F.col("doc_id"))
    model = toxicity.train_toxicity(*toxicity.labelled_sample(docs, table(spark, sf_dir, "labels"), usable, 1000))
    return docs.where(toxicity.toxicity_scorer(spark, model)(F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles.

    Repeated rows are one document; documents without an id stay.
    """
    groups = shingle_join.near_duplicates(docs, 5, 0.8)
    others = groups.where("doc_id is not null and doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    ).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away half or more of a benchmark item."""
    found = decontamination.find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind in brackets."""
    chooser = personal_data.learn_chooser(docs)
    docs = docs.withColumn("text", personal_data.redactor(spark, chooser)(F.col("text")))
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), name)
    return docs
