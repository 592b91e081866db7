"""Spark jobs against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from hirelake.plans import competitors, raw_reports, text_reports

TABLES = ["raw_postings", "staged_postings", "landing_files", "reviewed_levels", "skill_terms"]

CASES = {
    "word_frequencies": (text_reports.word_frequencies, text_reports.WORD_FREQUENCIES_SQL),
    "competitor_pairs": (competitors.competitor_pairs, competitors.COMPETITOR_PAIRS_SQL),
    "company_profile_latest": (raw_reports.company_profile_latest, raw_reports.COMPANY_PROFILE_LATEST_SQL),
    "late_rows_report": (raw_reports.late_rows_report, raw_reports.LATE_ROWS_REPORT_SQL),
    "daily_load_counts": (raw_reports.daily_load_counts, raw_reports.DAILY_LOAD_COUNTS_SQL),
}


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def run_sql(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    job, sql = CASES[name]
    got = sorted((tuple(normalise(v) for v in r) for r in job(spark, root).collect()), key=repr)
    want = sorted(run_sql(root, sql), key=repr)
    assert len(got) == len(want)
    assert got == want
