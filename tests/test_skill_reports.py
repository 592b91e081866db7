"""Skill reports against a brute-force count over the distinct staged rows."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from hirelake.operators import skills
from hirelake.plans import enriched_reports

WORD = r"[\p{L}\p{N}_]"


def vocabulary(root: str) -> dict[str, list[tuple[str, str, bool]]]:
    terms = pd.read_parquet(f"{root}/skill_terms.parquet")
    out: dict[str, list[tuple[str, str, bool]]] = defaultdict(list)
    for r in terms.itertuples(index=False):
        out[r.skill].append((r.phrase, r.match_kind, bool(r.case_sensitive)))
    return dict(sorted(out.items()))


def mentions(text: str | None, vocab: dict[str, list[tuple[str, str, bool]]]) -> set[str]:
    if text is None:
        return set()
    found = set()
    for skill, terms in vocab.items():
        for phrase, kind, case_sensitive in terms:
            source = text if case_sensitive else text.lower()
            needle = phrase if case_sensitive else phrase.lower()
            if kind == "word":
                hit = regex.search(rf"(?<!{WORD}){regex.escape(needle)}(?!{WORD})", source) is not None
            else:
                hit = needle in source
            if hit:
                found.add(skill)
                break
    return found


def distinct_staged(root: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/staged_postings.parquet").drop_duplicates()


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def test_skill_demand_monthly(spark, root):
    vocab = vocabulary(root)
    staged = distinct_staged(root)
    month = staged["scraped_at"].dt.strftime("%Y-%m")
    postings: Counter = Counter()
    hits: Counter = Counter()
    for m, text in zip(month, staged["job_description"]):
        postings[m] += 1
        for s in mentions(text, vocab):
            hits[(s, m)] += 1
    got = enriched_reports.skill_demand_monthly(spark, root).toPandas()
    assert len(got) == len(vocab) * len(postings)
    for r in got.itertuples(index=False):
        assert r.n_postings == postings[r.month]
        assert r.n_mentions == hits[(r.skill, r.month)], (r.skill, r.month)
        assert r.share == pytest.approx(hits[(r.skill, r.month)] / postings[r.month])


def test_skill_pair_cooccurrence(spark, root):
    vocab = vocabulary(root)
    sets = [mentions(t, vocab) for t in distinct_staged(root)["job_description"]]
    single = Counter(s for found in sets for s in found)
    both = Counter(p for found in sets for p in itertools.combinations(sorted(found), 2))
    got = enriched_reports.skill_pair_cooccurrence(spark, root).toPandas()
    assert {(r.skill_a, r.skill_b) for r in got.itertuples()} == set(both)
    for r in got.itertuples(index=False):
        assert (r.n_a, r.n_b, r.n_both) == (single[r.skill_a], single[r.skill_b], both[(r.skill_a, r.skill_b)])
        union = r.n_a + r.n_b - r.n_both
        assert r.jaccard == pytest.approx(r.n_both / union)


def test_mentioned_skills_are_found_by_compiled_steps(spark):
    terms = [("sql", "sql", "word", False), ("go", "Go", "word", True), ("python", "python", "substring", False)]
    vocabulary = skills.load_vocabulary(spark.createDataFrame(terms, "skill string, phrase string, match_kind string, case_sensitive boolean"))
    want = {"SQL and Python, sql": ["python", "sql"], "Go": ["go"], "go": [], "": [], None: []}
    found = spark.createDataFrame([(t,) for t in want], "t string").select("t", vocabulary.mentioned_skills("t"))
    assert {r[0]: r[1] for r in found.collect()} == want
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()
