"""Corpus operators applied to whole tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    collocations,
    embedding_dedup,
    exact_dedup,
    license_scan,
    mixing,
    ngram_join,
    packing,
    secret_scan,
    sharding,
    toxicity,
)
from hirelake.sources.tables import load_table


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays of its group of identical texts."""
    groups = exact_dedup.exact_duplicates(load_table(spark, sf_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 contiguous shards of nearly equal bytes."""
    placed = sharding.byte_shards(load_table(spark, sf_dir, "documents"), shards=24)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    mixed = mixing.mixture(load_table(spark, sf_dir, "documents"), weights=(1, 2, 3))
    return mixed.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    packed = packing.pack_documents(load_table(spark, sf_dir, "documents"), capacity=1024)
    return packed.withColumnsRenamed({"id": "doc_id", "sequence": "sequence_id"})


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds and all spans."""
    found = secret_scan.find_secrets(load_table(spark, sf_dir, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    spans = F.col("spans")
    counts = [F.size(secret_scan.of_kinds(spans, [kind])).cast("bigint").alias(f"n_{kind}") for kind in base]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(secret_scan.written_spans(secret_scan.of_kinds(spans, base)), 256).alias("base_sha256"),
        secret_scan.written_spans(spans).alias("spans"),
    )


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is never learned from."""
    docs = load_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(load_table(spark, sf_dir, "labels")))
    return toxicity.score_texts(docs, model).select(
        F.col("id").alias("doc_id"),
        toxicity.held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known licences that every document is or names in a line."""
    return license_scan.find_licenses(load_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's links to others of its label and the group they form."""
    return embedding_dedup.similar_vectors(load_table(spark, sf_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of texts that share three quarters of their five-word runs."""
    return ngram_join.near_duplicates(load_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def collocation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language of the documents."""
    return collocations.mine_collocations(load_table(spark, sf_dir, "documents"))
