"""Word-level reports over posting descriptions.

Tokens are maximal runs of Unicode letters, lower-cased. Reports over staged
postings drop exact repeats first (reruns stage every row twice);
near-duplicate search works on each listing's current description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import keys, text
from hirelake.operators import history, reposts, text_mining
from hirelake.plans.enriched_reports import STAGED_DESCRIPTION, distinct_staged, enriched_postings
from hirelake.sources.tables import load_table
from hirelake.sources.workspace import shared_root

# Reference SQL (DuckDB dialect, tables as views under their names) for
# word_frequencies; the tests compare the Spark job with it.
WORD_FREQUENCIES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM staged_postings),
r AS (SELECT row_number() OVER () AS rid, job_description FROM d),
t AS (SELECT rid, lower(unnest(regexp_extract_all(job_description, '\p{L}+'))) AS token FROM r)
SELECT token, count(*) AS n_occurrences, count(DISTINCT rid) AS n_postings
FROM t
GROUP BY token
"""


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Every description word with its total occurrences and the postings using it."""
    counts = text_mining.token_counts(distinct_staged(spark, root), "job_description")
    return counts.select("token", "n_occurrences", F.col("n_rows").alias("n_postings"))


def tfidf_terms_by_level(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words most characteristic of each seniority level (levels as documents)."""
    df = enriched_postings(spark, root).select("job_level", STAGED_DESCRIPTION)
    return text_mining.tfidf_by_group(df, "job_level", STAGED_DESCRIPTION, k)


def heavy_hitter_bigrams(spark: SparkSession, root: str, k: int = 100, epsilon: float = 0.0005) -> DataFrame:
    """Approximately the ``k`` most frequent word pairs, from one pass over the text.

    Estimates undercount by at most ``epsilon`` times all bigram occurrences.
    """
    toks = distinct_staged(spark, root).select(text.tokens("job_description").alias("toks"))
    pairs = toks.select(F.explode(text_mining.bigrams(F.col("toks"))).alias("bigram"))
    top = text_mining.heavy_hitters(pairs, "bigram", k, epsilon)
    return top.select(F.col("item").alias("bigram"), "est_count")


def near_duplicate_postings(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of listings whose current descriptions share most of their 5-word shingles."""
    shared_root(spark)
    current = history.current_postings(
        load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files")
    ).select("listing_id", "job_description")
    pairs = text_mining.near_duplicates(current, "listing_id", "job_description", threshold=threshold)
    return pairs.select("listing_id_a", "listing_id_b", F.col("similarity").alias("est_similarity")).withColumnsRenamed(
        {"listing_id_a": "listing_a", "listing_id_b": "listing_b"}
    )


def company_reposting_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per company: current listings, those that repost an earlier text, and their share.

    The earlier listing may be any company's. A listing without a company has no
    row, but others can repost it.
    """
    shared_root(spark)
    current = history.current_postings(
        load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files")
    ).select("listing_id", "first_scraped_at", keys.company().alias("company"), "job_description")
    current = current.checkpoint()
    copies = reposts.later_copies(current, "listing_id", "job_description", order=["first_scraped_at"])
    flagged = current.select("listing_id", "company").join(
        copies.withColumn("reposted", F.lit(True)), "listing_id", "left"
    )
    counts = (
        flagged.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count("listing_id").alias("n_listings"), F.count("reposted").alias("n_reposts"))
    )
    return counts.withColumn("share", F.col("n_reposts") / F.col("n_listings"))
