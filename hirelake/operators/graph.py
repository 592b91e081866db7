"""Iterative graph algorithms on edge DataFrames.

Vertices are plain column values (here company names); edges are rows of a
DataFrame. Each iteration is a handful of joins and aggregations over the edge
table, and the state of every iteration is checkpointed to the session's
shared checkpoint folder, so the plan never grows with the number of
iterations and a lost executor only recomputes the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.sources.workspace import shared_root


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as (u, v) with u < v, no self loops, no repeats."""
    return (
        df.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the vertex's smallest neighbour."""
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    linked = both.join(smallest, "x").where(F.col("y") > F.col("x")).select("y", "m")
    return _canonical(linked, "y", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    smallest = down.groupBy("x").agg(F.min("y").alias("m"))
    linked = down.join(smallest, "x").select("y", "m").unionByName(smallest.select(F.col("x").alias("y"), "m"))
    return _canonical(linked, "y", "m")


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and a hash over all of them, whatever their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("bigint"))).first())


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Exact connected components of an undirected graph.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until a round leaves the edge
    set unchanged; the graph is then a forest of stars centred on each
    component's smallest vertex. Output: ``vertex``, ``component`` (the
    smallest vertex of its component) and ``component_size``.
    """
    spark = edges.sparkSession
    shared_root(spark)
    # Edges are derived from large tables; written once, they are read twice.
    edges = edges.select(F.col(src).alias(src), F.col(dst).alias(dst)).checkpoint(eager=True)
    vertices = (
        edges.select(F.col(src).alias("vertex"))
        .unionByName(edges.select(F.col(dst).alias("vertex")))
        .where(F.col("vertex").isNotNull())
        .distinct()
    )
    current = _canonical(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()), src, dst).checkpoint(eager=True)
    before = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    centre = current.select(F.col("v").alias("vertex"), F.col("u").alias("centre"))
    labelled = vertices.join(centre, "vertex", "left").select(
        "vertex", F.coalesce("centre", "vertex").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("vertex", "component", "component_size")


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Stationary PageRank of a directed graph by power iteration.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + dangling/N),
    where ``dangling`` is the total rank of vertices without out-edges, so
    ranks always sum to 1. Iterates until the largest relative change of any
    rank is below ``tolerance``. Output: ``vertex``, ``rank``, ``in_degree``.
    """
    spark = edges.sparkSession
    shared_root(spark)
    # Links are derived from large tables and read four times; write them once.
    links = (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .checkpoint(eager=True)
    )
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = links.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))
    vertices = (
        links.select(F.col("src").alias("vertex"))
        .unionByName(links.select(F.col("dst").alias("vertex")))
        .distinct()
        .join(out_deg.withColumnRenamed("src", "vertex"), "vertex", "left")
        .select("vertex", F.coalesce("out_degree", F.lit(0)).alias("out_degree"))
        .checkpoint(eager=True)
    )
    n = vertices.count()
    if n == 0:
        return vertices.select("vertex", F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("in_degree"))
    weighted = (
        links.join(out_deg, "src").select("src", "dst", (1.0 / F.col("out_degree")).alias("w")).checkpoint(eager=True)
    )
    ranks = vertices.select("vertex", "out_degree", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = ranks.where(F.col("out_degree") == 0).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        contrib = (
            weighted.join(ranks.select(F.col("vertex").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("incoming"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = (
            ranks.join(contrib.withColumnRenamed("dst", "vertex"), "vertex", "left")
            .select(
                "vertex",
                "out_degree",
                (F.lit(base) + damping * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("previous"),
            )
            .checkpoint(eager=True)
        )
        stats = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("out_degree") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = nxt.drop("previous")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            break
    return ranks.join(in_deg.withColumnRenamed("dst", "vertex"), "vertex", "left").select(
        "vertex", "rank", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")
    )
