"""Drift of column values, compared with shares counted in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hirelake.operators.drift import value_drift
from hirelake.plans.raw_reports import field_drift_monthly
from hirelake.schema import POSTING_FIELDS
from hirelake.sources.tables import load_table


def test_equal_new_and_missing_values(spark):
    long = "x" * 100
    rows = [("1", "a", long), ("1", None, long), ("3", "a", long), ("3", None, long), ("4", "", long + "y"), (None, "a", "b")]
    table = spark.createDataFrame(rows, "part string, v string, w string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in value_drift(table, "part", ["v", "w"]).collect()}
    same, other = ("1", 2, 0.0, 0.0), ("3", 1, 1.0, 1.0)
    assert got == {("v", "3"): same, ("w", "3"): same, ("v", "4"): other, ("w", "4"): other}
    assert value_drift(table.limit(0), "part", ["v", "w"]).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_drift_of_posting_fields(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    landed = {r["file_path"]: r["landed_at"] for r in load_table(spark, root, "landing_files").collect()}
    first = {}
    for r in load_table(spark, root, "raw_postings").collect():
        record = (r["listing_id"], r["scraped_at"], *(r[c] for c in POSTING_FIELDS))
        at = landed[r["source_file"]]
        first[record] = min(at, first.get(record, at))
    months = defaultdict(list)
    for record, at in first.items():
        months[f"{at:%Y-%m}"].append(record[2:])
    order = sorted(months)
    want = {}
    for before, month in zip(order, order[1:]):
        for i, column in enumerate(POSTING_FIELDS):
            old, new = (Counter(row[i] for row in months[m]) for m in (before, month))
            n_old, n_new = len(months[before]), len(months[month])
            drift = sum(abs(new[v] / n_new - old[v] / n_old) for v in old.keys() | new.keys()) / 2
            unseen = sum(n for v, n in new.items() if v not in old) / n_new
            want[column, month] = (before, n_new, pytest.approx(drift), pytest.approx(unseen))
    got = field_drift_monthly(spark, root).collect()
    assert len(got) == len(want) > 0
    assert {(r["column_name"], r["month"]): (r["previous_month"], r["n_rows"], r["drift"], r["unseen_share"]) for r in got} == want
