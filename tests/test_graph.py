"""Competitor pairs, connected components and PageRank against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from hirelake.operators import graph
from hirelake.plans import competitors


def union_find_components(edges: list[tuple[str, str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def random_edges(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    names = [f"v{i:03d}" for i in range(120)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    # A long path needs many rounds of label propagation; star rounds need few.
    path = [f"p{i:03d}" for i in range(60)]
    edges += list(zip(path[::-1], path[-2::-1]))
    edges += [("solo-a", "solo-b"), ("ü-name", "u-name")]
    return edges


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    edges = random_edges(seed)
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.vertex: (r.component, r.component_size) for r in graph.connected_components(df, "a", "b").collect()}
    roots = union_find_components(edges)
    sizes = pd.Series(roots).value_counts().to_dict()
    assert got == {v: (c, sizes[c]) for v, c in roots.items()}


def exact_pagerank(edges: list[tuple[str, str]], d: float = 0.85) -> dict[str, float]:
    names = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1.0 / out[idx[a]]
    dangling = (out == 0).astype(float)
    # Solve the fixed point directly: (I - d M - d/N 1 dangling^T) r = (1-d)/N 1.
    a = np.eye(n) - d * m - d / n * np.outer(np.ones(n), dangling)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(names, r))


def test_pagerank_matches_linear_solve(spark):
    rng = random.Random(5)
    names = [f"c{i}" for i in range(40)]
    edges = sorted({(rng.choice(names), rng.choice(names[:25])) for _ in range(120)})
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.vertex: (r.rank, r.in_degree) for r in graph.pagerank(df, "a", "b").collect()}
    want = exact_pagerank(edges)
    assert set(got) == set(want)
    assert sum(r for r, _ in got.values()) == pytest.approx(1.0, abs=1e-9)
    for v, r in want.items():
        assert got[v][0] == pytest.approx(r, rel=1e-6)
        assert got[v][1] == sum(1 for _, b in edges if b == v)


def profile_competitors(raw: pd.DataFrame) -> pd.DataFrame:
    """Brute force: each company's competitors from its latest profile row."""
    df = raw.copy()
    df["company"] = df["company_name"].str.split("\n", n=1).str[0].str.strip()
    df = df[df["company"].notna() & (df["company"] != "")]
    df["no_ts"] = df["scraped_at"].isna()
    df = df.sort_values(["company", "no_ts", "scraped_at", "source_file", "listing_id"], ascending=[True, True, False, True, True])
    return df.drop_duplicates("company", keep="first")[["company", "competitors"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_competitor_pairs_match_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    raw = pd.read_parquet(f"{root}/raw_postings.parquet")
    pairs = set()
    for company, comp in profile_competitors(raw).itertuples(index=False):
        if comp is None or comp == "-1" or pd.isna(comp):
            continue
        for piece in comp.split(","):
            name = piece.strip()
            if name and name != company:
                pairs.add((company, name))
    want = {(a, b): (b, a) in pairs for a, b in pairs}
    got = {(r.company, r.competitor): r.is_mutual for r in competitors.competitor_pairs(spark, root).collect()}
    assert got == want


def test_competitor_graph_queries_cover_all_names(spark, sf001):
    pairs = competitors.competitor_pairs(spark, sf001).collect()
    names = {r.company for r in pairs} | {r.competitor for r in pairs}
    comps = competitors.competitor_components(spark, sf001).collect()
    ranks = competitors.competitor_pagerank(spark, sf001).collect()
    assert {r.name for r in comps} == names == {r.name for r in ranks}
    assert all(r.component <= r.name for r in comps)
    assert sum(r.rank for r in ranks) == pytest.approx(1.0, abs=1e-9)
