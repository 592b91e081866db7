"""The enrichment jobs against a row-by-row version, and reads of a range of load dates."""

from __future__ import annotations

import re

import pytest

from hirelake.plans import jobs
from hirelake.schema import EXPECTED_HEADER, LEVEL_LABELS, NUMBER_WORDS, PARTITION_COLUMNS, STAGED_SCHEMA
from hirelake.sources import catalog

GAP = r"[ \t\n\x0b\f\r]*+"
EXPERIENCE = re.compile(rf"\b([0-9]++)(?:{GAP}-{GAP}[0-9]++)?{GAP}(?:to|\+)?{GAP}[0-9]*+{GAP}y(?:ea)?rs?\b")
WORD = re.compile(rf"\b(?:{'|'.join(NUMBER_WORDS)})\b")
LEVEL = re.compile(rf"\b(?:{'|'.join(LEVEL_LABELS)})\b", re.IGNORECASE)


def _bound(estimate, side):
    parts = (estimate or "").replace("$", "").replace("K", "").split("-")
    if side >= len(parts):
        return None
    amount = re.fullmatch(r"\+?([0-9]+)", parts[side].split("(")[0].strip())
    return int(amount[1]) * 1000 if amount else None


def test_local_variant_cleans_placeholders_and_counts_missing_experience(spark, tmp_path):
    # Postings made up for the test; the second one has placeholders wherever the board writes them.
    known = {
        "listing id": "1", "scraped at": "2024-01-02 03:04:05.000000", "job title": "Analyst", "salary estimate": "$95K (est.)",
        "job description": "Python, sql and five years", "rating": "3.9", "company name": "Acme", "location": "Austin, TX",
        "headquarters": "Waco, TX", "size": "51 to 200 employees", "founded": "1990", "type of ownership": "Company - Private",
        "industry": "Tea", "sector": "Food", "revenue": "$1", "competitors": "Bolt", "easy apply": "True",
    }
    unknown = {c: "-1" for c in known} | {"listing id": "2", "scraped at": known["scraped at"], "job description": "SQL", "company name": "Bolt"}
    lines = [",".join(EXPECTED_HEADER)]
    lines += [",".join(f'"{row[c]}"' for c in EXPECTED_HEADER) for row in (known, unknown)]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")

    rows, missing = jobs.clean_and_enrich(spark, str(tmp_path))
    # Neither result reads the landed files again.
    assert rows.inputFiles() == missing.inputFiles() == []
    first, second = sorted(rows.collect(), key=lambda r: r["listing_id"])
    assert missing.first()[0] == 1
    assert (first["Founded"], first["company_industry"], first["easy_apply"], first["job_location"]) == (1990, "Tea", "True", "Austin, TX")
    assert (first["min_salary"], first["max_salary"], first["job_experience"]) == (None, None, "5")
    assert (first["python"], first["sql"], second["sql"]) == (False, True, False)
    unlabelled = ("company_industry", "company_size", "company_sector", "company_revenue", "Competitors", "type_of_ownership")
    assert {second[c] for c in unlabelled} == {"Unknown"}
    assert second["Founded"] is None and second["easy_apply"] is None
    assert (second["headquarters"], second["rating"], second["job_location"]) == ("-1", -1.0, "-1")


def test_a_range_of_load_dates_reads_only_its_partitions(spark, tmp_path):
    days = ["2023-12-31", "2024-01-01", "2024-01-31", "2024-02-01", "2024-11-02"]
    rows = [{"listing_id": i, "source_date": d, **dict(zip(PARTITION_COLUMNS, map(int, d.split("-")), strict=True))} for i, d in enumerate(days)]
    values = [tuple(r.get(f.name) for f in STAGED_SCHEMA.fields) for r in rows]
    catalog.append_parquet(spark.createDataFrame(values, STAGED_SCHEMA), str(tmp_path / "staged"), PARTITION_COLUMNS)

    def read(start, end):
        return sorted(r["source_date"] for r in jobs.read_date_range(spark, str(tmp_path / "staged"), start, end).collect())

    assert read("2024-01-01", "2024-02-01") == days[1:4]
    assert read("2024-01-31", "2024-01-31") == days[2:3]
    assert read("2024-03-01", "2024-04-30") == read("2024-02-01", "2024-01-01") == []
    plan = jobs.read_date_range(spark, str(tmp_path / "staged"), "2024-01-01", "2024-02-01")._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*make_date", plan)
