"""Reposted listings, compared with a search over all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from hirelake.operators import history, reposts
from hirelake.plans.text_reports import company_reposting_rate
from hirelake.sources.tables import load_table


def _shingles(text):
    words = re.findall(r"[^\W\d_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def _best_earlier(rows):
    """Per id: the highest similarity to an earlier row; rows are (order, id, text)."""
    seen, best, having = [], {}, defaultdict(list)
    for _, key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        own = _shingles(text)
        common = Counter(i for s in own for i in having[s])
        best[key] = max((n / (len(own) + seen[i] - n) for i, n in common.items()), default=0.0)
        for s in own:
            having[s].append(len(seen))
        seen.append(len(own))
    return best


def _edited(words, rng, share):
    return " ".join(rng.choice("abcdefgh") * 7 if rng.random() < share else w for w in words)


def _assert_matches(found, best):
    assert len(found) == len(set(found))
    assert all(best[i] >= 0.7 for i in found)
    sure = [i for i, b in best.items() if b >= 0.9]
    assert len(sure) > 0
    assert len(set(found) & set(sure)) >= 0.95 * len(sure)


@pytest.mark.parametrize("edits", [0.004, 0.02, 0.1])
def test_a_crowd_of_similar_texts(spark, edits):
    """Edits of one template: nearly equal, around the limits, or alike but different."""
    rng = random.Random(5)
    template = ["".join(rng.choices("ijklmnop", k=6)) for _ in range(200)]
    texts = [_edited(template, rng, edits) for _ in range(150)]
    texts += [_edited(t.split(), rng, 0.002) for t in texts[:50]]
    rows = [(rng.choice([None, 1, 2, 3]), i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "seen int, id int, text string")
    found = [r[0] for r in reposts.later_copies(docs, "id", "text", ["seen"]).collect()]
    _assert_matches(found, _best_earlier(rows))


def test_short_missing_and_equal_texts(spark):
    text = "one two three four five six"
    rows = [(None, 1, text), (4, 2, text), (4, 3, text), (1, 4, "one two"), (2, 5, "one two"), (3, 6, None), (3, 7, None), (3, 8, "")]
    docs = spark.createDataFrame(rows, "seen int, id int, text string")
    assert sorted(r[0] for r in reposts.later_copies(docs, "id", "text", ["seen"]).collect()) == [1, 3]
    assert reposts.later_copies(docs.limit(0), "id", "text", ["seen"]).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reposting_rate_of_companies(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    current = history.current_postings(load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files"))
    listings = current.select("first_scraped_at", "listing_id", "job_description", "company_name").collect()
    stamped = [(r[0] and r[0].timestamp(), r[1], r[2]) for r in listings]
    best = _best_earlier(stamped)
    company = {r["listing_id"]: (r["company_name"] or "").split("\n")[0].strip() for r in listings}
    total = Counter(c for c in company.values() if c)
    least = Counter(company[i] for i, b in best.items() if b >= 0.9)
    most = Counter(company[i] for i, b in best.items() if b >= 0.7)
    got = {r["company"]: r for r in company_reposting_rate(spark, root).collect()}
    assert {c: r["n_listings"] for c, r in got.items()} == total
    assert all(r["n_reposts"] <= most[c] and r["share"] == r["n_reposts"] / total[c] for c, r in got.items())
    assert sum(min(r["n_reposts"], least[c]) for c, r in got.items()) >= 0.95 * sum(least[c] for c in got) > 0
