"""Cleans a corpus of documents and encodes it for training.

Each stage takes what the one before it kept: toxic documents go, then exact copies, near
copies and documents with benchmark questions; the rest is written in vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import decontamination, exact_dedup, sentence_pieces, similarity_join, toxicity
from sensorloom.session import scratch_path
from sensorloom.sources.tables import read_table

#: Words of a shingle and least percentage of shared ones for near copies.
NEAR_COPY_WORDS, NEAR_COPY_PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below the threshold of toxicity."""
    score = toxicity.learned_score(docs, read_table(spark, base_dir, "labels"))
    return docs.where(score < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    copies = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = similarity_join.similar_documents(docs, words=NEAR_COPY_WORDS, percent=NEAR_COPY_PERCENT)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.leaked_items(docs, read_table(spark, base_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The vocabulary pieces of every document."""
    vocabulary = sentence_pieces.load_vocabulary(sentence_pieces.vocabulary_path())
    return sentence_pieces.encode_documents(docs, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
