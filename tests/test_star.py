"""The linked reporting tables against the rows that they were made from."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelake.operators import history
from hirelake.plans import raw_reports, star
from hirelake.sources.tables import load_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_joined_tables_give_every_listing_once(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    current = history.current_postings(load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files")).collect()
    companies = {r["company"]: r for r in raw_reports.company_profile_latest(spark, root).collect()}
    places = {r["location"]: r for r in raw_reports.location_city_state(spark, root).collect()}
    terms = [r for r in load_table(spark, root, "skill_terms").collect() if r["match_kind"] == "substring" and not r["case_sensitive"]]
    worded = {r["skill"] for r in load_table(spark, root, "skill_terms").collect()} - {r["skill"] for r in terms}
    got = star.publish_star_schema(spark, root).collect()
    rows = {r["listing_id"]: r for r in got}
    assert len(got) == len(rows) == len(current)
    for listing in current:
        row = rows[listing["listing_id"]]
        company = (listing["company_name"] or "").split("\n")[0].strip() or None
        known = companies.get(company)
        place = places.get(listing["location"])
        assert (row["company"], row["job_title"]) == (company, listing["job_title"])
        assert (row["sector"], row["size"]) == ((known["sector"], known["size"]) if known else (None, None))
        assert (row["city"], row["state"]) == ((place["city"], place["state"]) if place else (None, None))
        first = listing["first_scraped_at"]
        assert row["posted_on"] == (first.date() if first else None)
        text = (listing["job_description"] or "").lower()
        plain = {t["skill"] for t in terms if t["phrase"].lower() in text}
        assert row["skills"] == sorted(row["skills"]) and set(row["skills"]) - worded <= plain <= set(row["skills"])


def test_keys_must_lead_to_one_row(spark):
    facts = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    star.check_key(facts, "k", spark.createDataFrame([("a",), ("b",), ("b",)], "k string"))
    for rows in ([("a",), ("a",)], [("b",)]):
        with pytest.raises(ValueError, match="'a'"):
            star.check_key(facts, "k", spark.createDataFrame(rows, "k string"))
