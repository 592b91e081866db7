"""Word counts, TF-IDF, heavy hitters and near duplicates against brute force."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from hirelake.operators import history, text_mining
from hirelake.plans import text_reports
from hirelake.sources.tables import load_table

LETTERS = regex.compile(r"\p{L}+")


def words(s: str | None) -> list[str]:
    return [] if s is None else [word.lower() for word in LETTERS.findall(s)]


def distinct_descriptions(root: str) -> list[str | None]:
    staged = pd.read_parquet(f"{root}/staged_postings.parquet")
    return staged.drop_duplicates()["job_description"].tolist()


SMALL_TEXTS = [
    ("a", "Python, python; PYTHON 3 and SQL"),
    ("a", "café crème — Café"),
    ("b", None),
    ("b", ""),
    ("b", "   12345 !!! "),
    ("b", "python_dev x-ray naïve naïve"),
]


def test_token_counts_small_rows(spark):
    df = spark.createDataFrame(SMALL_TEXTS, "g string, t string")
    got = {(r.g, r.token): (r.n_occurrences, r.n_rows) for r in text_mining.token_counts(df, "t", ["g"]).collect()}
    want: dict[tuple[str, str], list[int]] = {}
    for g, t in SMALL_TEXTS:
        toks = words(t)
        for tok, n in Counter(toks).items():
            entry = want.setdefault((g, tok), [0, 0])
            entry[0] += n
            entry[1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}
    assert got[("a", "python")] == (3, 1)
    assert got[("b", "naïve")] == (2, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_frequencies_match_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r.token: (r.n_occurrences, r.n_postings) for r in text_reports.word_frequencies(spark, root).collect()}
    occ: Counter[str] = Counter()
    used: Counter[str] = Counter()
    for d in distinct_descriptions(root):
        toks = words(d)
        occ.update(toks)
        used.update(set(toks))
    assert got == {t: (occ[t], used[t]) for t in occ}


def test_tfidf_small_groups(spark):
    df = spark.createDataFrame(SMALL_TEXTS, "g string, t string")
    got = text_mining.tfidf_by_group(df, "g", "t", k=2).orderBy("g", "rank").collect()
    docs: dict[str, Counter[str]] = {}
    for g, t in SMALL_TEXTS:
        docs.setdefault(g, Counter()).update(words(t))
    n = len(docs)
    want = []
    for g, c in sorted(docs.items()):
        total = sum(c.values())
        scores = []
        for tok, k in c.items():
            spread = sum(1 for other in docs.values() if tok in other)
            s = k / total * math.log(n / spread)
            if s > 0:
                scores.append((-s, tok))
        for rank, (neg, tok) in enumerate(sorted(scores)[:2], start=1):
            want.append((g, rank, tok, -neg))
    assert [(r.g, r.rank, r.token) for r in got] == [w[:3] for w in want]
    for r, w in zip(got, want):
        assert r.score == pytest.approx(w[3])


def test_tfidf_by_level_shape(spark, sf001):
    rows = text_reports.tfidf_terms_by_level(spark, sf001).collect()
    by_level: dict[str, list] = {}
    for r in rows:
        by_level.setdefault(r.job_level, []).append(r)
    for level_rows in by_level.values():
        ranks = sorted(r["rank"] for r in level_rows)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        ordered = sorted(level_rows, key=lambda r: r["rank"])
        assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]))
        assert all(r.score > 0 for r in level_rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitter_bigrams_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    truth: Counter[str] = Counter()
    for d in distinct_descriptions(root):
        toks = words(d)
        truth.update(f"{a} {b}" for a, b in zip(toks, toks[1:]))
    total = sum(truth.values())
    got = {r.bigram: r.est_count for r in text_reports.heavy_hitter_bigrams(spark, root).collect()}
    assert len(got) == min(100, len(truth))
    for bigram, est in got.items():
        assert abs(est - truth[bigram]) <= 0.001 * total
    counts = sorted(truth.values(), reverse=True)
    if len(counts) >= 100:
        cutoff = counts[99]
        must = {b for b, c in truth.items() if c > cutoff + 0.002 * total}
        assert must <= set(got)


def test_misra_gries_small_capacity(spark):
    # 'a' is two thirds of all items; with 4 counters the error bound is N/5.
    items = ["a"] * 400 + ["b"] * 100 + [f"x{i}" for i in range(100)]
    df = spark.createDataFrame([(v,) for v in items], "v string").repartition(3)
    got = {r.item: r.est_count for r in text_mining.heavy_hitters(df, "v", 2, epsilon=0.25).collect()}
    assert list(got)[0] == "a"
    assert 400 - len(items) / 5 <= got["a"] <= 400


def shingles(s: str | None) -> set[str]:
    toks = words(s)
    return {" ".join(toks[i : i + 5]) for i in range(len(toks) - 4)}


def test_near_duplicates_small_docs(spark):
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    docs = [
        (1, base),
        (2, base),  # exact copy
        (3, base + " sixteen"),  # one more shingle: 11/12
        (4, "alpha beta gamma delta epsilon zeta eta theta"),
        (5, "short text only"),
        (6, None),
        (7, base.replace("eight", "EIGHT")),  # case does not matter
    ]
    df = spark.createDataFrame(docs, "id long, t string")
    got = {(r.id_a, r.id_b): r.similarity for r in text_mining.near_duplicates(df, "id", "t").collect()}
    want = {}
    for (a, ta), (b, tb) in itertools.combinations(docs, 2):
        sa, sb = shingles(ta), shingles(tb)
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                want[(a, b)] = j
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_near_duplicate_postings_recall(spark, sf001):
    raw = load_table(spark, sf001, "raw_postings")
    landing = load_table(spark, sf001, "landing_files")
    current = history.current_postings(raw, landing).select("listing_id", "job_description").toPandas()
    sets = {r.listing_id: shingles(r.job_description) for r in current.itertuples()}
    sets = {k: v for k, v in sets.items() if v}
    got = {(r.listing_a, r.listing_b): r.est_similarity for r in text_reports.near_duplicate_postings(spark, sf001).collect()}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        truth[(a, b)] = j
    for pair, est in got.items():
        assert truth[pair] >= 0.6
        assert abs(est - truth[pair]) <= 0.1
    high = {p for p, j in truth.items() if j >= 0.9}
    assert high <= set(got)


def test_token_counts_have_no_python_step(spark):
    df = spark.createDataFrame(SMALL_TEXTS, "g string, t string")
    plan = text_mining.token_counts(df, "t", ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_buckets_take_each_minhash_value_once(spark):
    sets = spark.createDataFrame([(1, [5, 6, 7]), (2, [7, 6, 5]), (3, [5, 8])], "id int, items array<long>")
    buckets = text_mining.band_buckets(sets, ["id"], "items", bands=2, rows=3)
    plan = buckets._jdf.queryExecution().optimizedPlan().toString()
    assert [len(re.findall(rf"min\(xxhash64\(__x#\d+L, {seed}, ", plan)) for seed in range(6)] == [1] * 6
    assert plan.count("min(") == 6
    signature = text_mining.minhash_signature(F.col("items"), 6)
    rows = sets.select("id", signature.alias("s")).select("id", F.explode(F.array(F.lit(0), F.lit(1))).alias("band"), "s")
    want = rows.select("id", "band", F.xxhash64("band", F.slice("s", F.col("band") * 3 + 1, 3)))
    assert sorted(map(tuple, buckets.collect())) == sorted(map(tuple, want.collect()))
