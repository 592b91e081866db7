"""The competitor graph: companies linked to the competitors their profile names.

Each company's competitor list comes from its latest profile (see
:func:`hirelake.plans.raw_reports.company_profiles`). The list is split on
commas, so a name that itself contains a comma becomes two names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import keys
from hirelake.operators import graph
from hirelake.plans.raw_reports import company_profiles
from hirelake.schema import SENTINEL
from hirelake.sources.tables import load_table

# Reference SQL (DuckDB dialect) for competitor_pairs: latest profile per
# company, its competitor list split on commas and stripped of white space.
COMPETITOR_PAIRS_SQL = r"""
WITH c AS (
    SELECT *, regexp_replace(split_part(company_name, chr(10), 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS company
    FROM raw_postings
),
latest AS (
    SELECT company, competitors FROM (
        SELECT company, competitors,
               row_number() OVER (
                   PARTITION BY company
                   ORDER BY scraped_at DESC NULLS LAST, source_file, listing_id, rating NULLS FIRST, headquarters NULLS FIRST, "size" NULLS FIRST, founded NULLS FIRST,
                   type_of_ownership NULLS FIRST, industry NULLS FIRST, sector NULLS FIRST, revenue NULLS FIRST,
                   competitors NULLS FIRST
               ) AS rn
        FROM c WHERE company IS NOT NULL AND company <> ''
    ) WHERE rn = 1
),
pieces AS (
    SELECT company, unnest(string_split(competitors, ',')) AS piece
    FROM latest WHERE competitors IS NOT NULL AND competitors <> '-1'
),
edges AS (
    SELECT DISTINCT company, regexp_replace(piece, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS competitor FROM pieces
),
kept AS (SELECT * FROM edges WHERE competitor <> '' AND competitor <> company)
SELECT k.company, k.competitor, (b.company IS NOT NULL) AS is_mutual
FROM kept k LEFT JOIN kept b ON b.company = k.competitor AND b.competitor = k.company
"""


def competitor_edges(raw: DataFrame) -> DataFrame:
    """Distinct (company, competitor) pairs from each company's latest profile."""
    profiles = company_profiles(raw, extra=["competitors"]).select("company", "competitors")
    listed = profiles.where(F.col("competitors").isNotNull() & (F.col("competitors") != SENTINEL))
    names = listed.select("company", F.explode(F.split("competitors", ",")).alias("competitor"))
    names = names.select("company", keys.strip("competitor").alias("competitor"))
    return (
        names.where((F.col("competitor") != "") & (F.col("competitor") != F.col("company")))
        .distinct()
    )


def competitor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Company-competitor pairs, marking pairs that name each other."""
    edges = competitor_edges(load_table(spark, root, "raw_postings"))
    back = edges.select(
        F.col("competitor").alias("company"), F.col("company").alias("competitor"), F.lit(True).alias("is_mutual")
    )
    return edges.join(back, ["company", "competitor"], "left").select(
        "company", "competitor", F.coalesce("is_mutual", F.lit(False)).alias("is_mutual")
    )


def competitor_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of companies connected through competitor mentions, named by their smallest name."""
    edges = competitor_edges(load_table(spark, root, "raw_postings"))
    comps = graph.connected_components(edges, "company", "competitor")
    return comps.select(F.col("vertex").alias("name"), "component", "component_size")


def competitor_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every name over the directed company-to-competitor graph."""
    edges = competitor_edges(load_table(spark, root, "raw_postings"))
    ranks = graph.pagerank(edges, "company", "competitor")
    return ranks.select(F.col("vertex").alias("name"), "rank", "in_degree")
