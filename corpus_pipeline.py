"""Turn raw documents into packed training sequences.

Each stage reads the documents that the one before it wrote. The first four
return documents with unchanged columns; the last returns token pieces with
their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from hirelake.llm.staging import write_once
from hirelake.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = toxicity.training_labels(load_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, labels, threshold=0.3)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or sampled until the sources have their target shares."""
    return mixing.mix_sources(docs, weights=(1, 2, 3))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 1024 tokens."""
    return packing.pack_documents(docs, capacity=1024).withColumnsRenamed({"id": "doc_id", "sequence": "sequence_id"})


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), name)
    return docs
