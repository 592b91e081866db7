"""Reports over raw postings against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hirelake.operators.history import RECORD_COLUMNS
from hirelake.plans import raw_reports
from hirelake.sources.tables import load_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, root):
    return load_table(spark, root, "raw_postings").collect()


def _company(row):
    return (row["company_name"] or "").split("\n")[0].strip() or None


def _record(row):
    """A row without the file it came in."""
    return tuple(row[c] for c in RECORD_COLUMNS)


def test_companies_ranked_in_their_sector(spark, root, raw):
    listings, sectors = defaultdict(set), defaultdict(set)
    for r in raw:
        if _company(r):
            listings[r["sector"], _company(r)].add(r["listing_id"])
            sectors[r["sector"]].add(r["listing_id"])
    sizes = defaultdict(set)
    for (sector, _), ids in listings.items():
        sizes[sector].add(len(ids))
    want = {
        (sector, company, len(ids), 1 + sum(n > len(ids) for n in sizes[sector]), len(ids) / len(sectors[sector]))
        for (sector, company), ids in listings.items()
    }
    got = raw_reports.company_rank_in_sector(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_records_without_their_copies(spark, root, raw):
    landed = {r["file_path"]: r["landed_at"] for r in load_table(spark, root, "landing_files").collect()}
    copies = defaultdict(list)
    for r in raw:
        copies[_record(r)].append(r["source_file"])
    got = raw_reports.dedup_raw_postings(spark, root).collect()
    assert len(got) == len(copies)
    for r in got:
        files = copies[_record(r)]
        assert r["n_copies"] == len(files) and r["source_file"] == min(files, key=lambda f: (landed[f], f))


def test_lifetime_of_listings(spark, root, raw):
    rows = defaultdict(list)
    for r in raw:
        rows[r["listing_id"]].append(r)
    got = {r["listing_id"]: r for r in raw_reports.listing_lifetime(spark, root).collect()}
    assert set(got) == set(rows)
    for key, own in rows.items():
        times = {r["scraped_at"] for r in own} - {None}
        r = got[key]
        assert (r["n_rows"], r["n_scrapes"], r["n_files"]) == (len(own), len(times), len({o["source_file"] for o in own}))
        assert (r["first_scraped_at"], r["last_scraped_at"]) == (min(times, default=None), max(times, default=None))


def test_files_delivered_again(spark, root, raw):
    landed = {r["file_path"]: r["landed_at"] for r in load_table(spark, root, "landing_files").collect()}
    contents = defaultdict(Counter)
    for r in raw:
        contents[r["source_file"]][_record(r)] += 1
    same = defaultdict(list)
    for path in sorted(contents, key=lambda f: (landed[f], f)):
        same[frozenset(contents[path].items())].append(path)
    want = {
        (path, files[0], contents[path].total(), (landed[path] - landed[files[0]]).total_seconds() / 3600)
        for files in same.values()
        for path in files[1:]
    }
    got = [tuple(r) for r in raw_reports.redelivered_files(spark, root).collect()]
    assert sorted(r[:3] for r in got) == sorted(r[:3] for r in want)
    assert {r[0]: r[3] for r in got} == pytest.approx({r[0]: r[3] for r in want})
