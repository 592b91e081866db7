"""Near-duplicate embeddings: k-means cells, blocked cosine products, one row kept per group.

Spherical k-means, fitted on a bounded sample, divides the sphere into cells.
Every vector belongs to its nearest cell and also visits cells that are almost
as near, so similar vectors on two sides of a border still meet. Inside a cell
and label, vectors are compared in blocks: a task multiplies two blocks, however
many vectors the cell holds. Identical vectors are compared once and counted as
often as they occur. A task returns link counts and, instead of all pairs, one
edge per vector that keeps linked vectors connected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.staging import small, write_once
from hirelake.operators.graph import connected_components

#: Vectors in a block; two blocks meet in a task.
BLOCK_ROWS = 2048


def spherical_kmeans(vectors: np.ndarray, k: int, seed: int = 7, rounds: int = 12) -> np.ndarray:
    """``k`` unit centroids of unit vectors; empty cells keep their last centroid."""
    centroids = vectors[np.random.default_rng(seed).choice(len(vectors), size=min(k, len(vectors)), replace=False)].copy()
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def visited_cells(centroids: np.ndarray, margin: float) -> Column:
    """Column function of ``vector``: its nearest cell, then those within ``margin`` of its cosine."""

    def run(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in vectors:
            if len(vector) != centroids.shape[1]:
                out.append([0])
                continue
            near = centroids @ (np.asarray(vector, dtype=np.float64) / np.linalg.norm(vector))
            order = np.argsort(-near, kind="stable")
            out.append(order[near[order] >= near[order[0]] - margin].tolist())
        return pd.Series(out, dtype=object)

    return F.pandas_udf(run, "array<int>")("vector")


def _spanning_edges(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0..size-1 linked by pairs (left, right): the smallest node each one is connected to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def _compare_blocks(threshold: float):
    """Group step: links between two blocks of a cell (or within one)."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, first, second = key[-3:]
        rows = rows.sort_values("id", ignore_index=True)
        unit = _unit(rows["vector"])
        a = np.flatnonzero(rows["block"] == first)
        b = np.flatnonzero(rows["block"] == second)
        i, j = np.nonzero(unit[a] @ unit[b].T >= threshold)
        i, j = a[i], b[j]
        if first == second:
            i, j = i[i < j], j[i < j]
        home = rows["cells"].str[0].to_numpy()
        width = int(rows["cells"].str.len().max())
        cells = np.array([[*c, *[-1] * (width - len(c))] for c in rows["cells"]])
        # Two vectors can meet in several cells. They are linked in the home
        # cell of one of them; if both visit the other's home, in the smaller.
        i_sees, j_sees = (cells[i] == home[j, None]).any(axis=1), (cells[j] == home[i, None]).any(axis=1)
        meet = np.where(i_sees & j_sees, np.minimum(home[i], home[j]), np.where(i_sees, home[j], home[i]))
        here = (i_sees | j_sees) & (meet == cell)
        i, j = i[here], j[here]
        copies = rows["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        root = _spanning_edges(i, j, len(rows))
        ids, linked = rows["id"].to_numpy(), links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked].astype("int64"), "root": ids[root][linked]})

    return run


def similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    margin: float = 0.15,
    sample_rows: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Output, one row per input row: ``id``, ``n_links`` (other vectors linked to
    it), ``component_id`` (smallest id reachable over links) and ``kept`` (the
    row that stands for its group). Vectors that are null, empty, zero or hold
    null or non-finite numbers, and rows with a null label or id, link with nothing.
    Vectors of different length are never compared. Rows that repeat an id and
    vector count as copies of it. An empty table gives no rows. A larger
    ``margin`` finds more links across cell borders at more comparisons.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    keyed = rows.where(usable).select("*", F.struct("label", F.xxhash64("vector"), F.hash("vector")).alias("same"))
    distinct = write_once(
        keyed.groupBy("same").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
        ),
        "distinct-vectors",
    )
    n = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n))) < sample_rows).select("vector").toPandas()["vector"]
    if n and len(sample):
        length = sample.str.len().mode()[0]
        # Comparing with all centroids and within a cell then cost about alike.
        centroids = spherical_kmeans(_unit(sample[sample.str.len() == length]), k=1 + int((n / 50) ** 0.5))
    else:
        centroids = np.ones((1, 1))
    placed = write_once(distinct.withColumn("cells", visited_cells(centroids, margin)), "vector-cells")
    place = ["label", "length", "cell"]
    visits = placed.select("id", "copies", "vector", "cells", "label", F.size("vector").alias("length"), F.explode("cells").alias("cell"))
    sizes = write_once(
        visits.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")), "cell-sizes"
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("first"), F.greatest("block", other).alias("second")),
    )
    blocks = visits.join(small(sizes), place).withColumn("block", own).select("*", F.inline(partners))
    found = write_once(
        blocks.groupBy(*place, "first", "second").applyInPandas(_compare_blocks(threshold), "id bigint, links bigint, root bigint"),
        "vector-links",
    )
    groups = connected_components(found.where("id != root"), "id", "root").select(F.col("vertex").alias("id"), "component")
    per_vector = (
        distinct.select("id", "same", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, "id", "left")
        .select("same", "copies", "links", F.coalesce("component", "id").alias("component"))
    )
    linked = keyed.select("id", "same").join(per_vector, "same").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"
    )
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component")
    )
    return linked.unionByName(alone).select(
        "id", "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )
