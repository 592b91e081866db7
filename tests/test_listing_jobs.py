"""Jobs over listings and stored tables, compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import re
import uuid
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from hirelake.operators import history
from hirelake.operators.changes import table_changes
from hirelake.operators.rules import association_rules
from hirelake.plans import enriched_reports, jobs, listings, upkeep
from hirelake.schema import LEVEL_LABELS, PARTITION_COLUMNS, STAGED_SCHEMA
from hirelake.sources import catalog
from hirelake.sources.tables import load_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def current(spark, root):
    return history.current_postings(load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files")).collect()


def _state(location):
    return location.rsplit(",", 1)[1].strip() if location and "," in location else None


def test_changes_name_the_differing_columns(spark):
    schema = "id int, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, None, ""), (5, "x", "y")], schema)
    new = spark.createDataFrame([(1, "x", None), (2, "X", None), (3, None, None), (4, None, None), (5, "x", "y")], schema)
    got = sorted(map(tuple, table_changes(old, new, "id").collect()), key=lambda r: r[2])
    assert got == [("update", ["a", "b"], 2, "X", None), ("update", ["b"], 3, None, None), ("insert", [], 4, None, None)]
    assert table_changes(old, old, "id").isEmpty()
    assert table_changes(old.limit(0), new, "id").where("change_type = 'insert'").count() == 5


def test_changes_bring_an_old_copy_up_to_date(spark, root, current):
    since = "2024-07-01 00:00:00"
    raw, landing = load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files")
    early = landing.where(F.col("landed_at") < F.lit(since).cast("timestamp_ntz"))
    old = {r["listing_id"]: r.asDict() for r in history.current_postings(raw, landing, since).collect()}
    files = {r["file_path"] for r in early.collect()}
    assert old and set(old) == {r["listing_id"] for r in raw.collect() if r["source_file"] in files}
    for r in listings.current_postings_changes(spark, root, since).collect():
        row = r.asDict()
        kind, names = row.pop("change_type"), row.pop("changed_columns")
        before = old.get(r["listing_id"])
        assert kind == ("insert" if before is None else "update")
        assert names == ([] if before is None else [c for c in row if row[c] != before[c]])
        assert before is None or names
        old[r["listing_id"]] = row
    assert old == {r["listing_id"]: r.asDict() for r in current}


def test_open_vacancies(spark, root, current):
    want = defaultdict(lambda: [0, 0, 0])
    for r in current:
        if r["scraped_at"] is not None:
            state, first, last = _state(r["location"]), r["first_scraped_at"].date(), r["scraped_at"].date()
            for i in range((last - first).days + 1):
                want[state, first + dt.timedelta(days=i)][0] += 1
            want[state, first][1] += 1
            want[state, last][2] += 1
    got = {(r["state"], r["day"]): list(r)[2:] for r in listings.open_vacancies_daily(spark, root).collect()}
    assert got == dict(want)


def test_salaries_among_peers(spark, root, current):
    got = {r["listing_id"]: r for r in listings.salary_benchmark(spark, root).collect()}
    peers = defaultdict(list)
    for r in got.values():
        peers[r["title"], r["state"]].append(r["avg_salary"])
    assert {r["listing_id"] for r in current} >= set(got) and got
    states = {r["listing_id"]: _state(r["location"]) for r in current}
    for r in got.values():
        own = peers[r["title"], r["state"]]
        assert r["state"] == states[r["listing_id"]]
        assert (r["n_peers"], r["median_salary"]) == (len(own), median(own))
        assert r["share_below"] == sum(v < r["avg_salary"] for v in own) / len(own)


def test_ranks_with_null_groups_and_ties(spark):
    rows = [(1, None, "x", 3.0), (2, None, "x", 3.0), (3, None, "x", 5.0), (4, "a", None, 1.0), (5, None, "x", 9.0)]
    df = spark.createDataFrame(rows, "id int, a string, b string, v double")
    got = {r["id"]: (r["n_peers"], r["median"], r["share_below"]) for r in listings.rank_among_peers(df, ["a", "b"], "v").collect()}
    assert got == {1: (4, 4.0, 0.0), 2: (4, 4.0, 0.0), 3: (4, 4.0, 0.5), 5: (4, 4.0, 0.75), 4: (1, 1.0, 0.0)}


@pytest.mark.parametrize("total, percent, at_least", [(60, 5, 2), (200, 10, 2), (7, 1, 3), (0, 5, 2), (1, 5, 2)])
def test_rules_equal_counted_subsets(spark, total, percent, at_least):
    rng = random.Random(total)
    baskets = [sorted({rng.choice("aabbcdefé") for _ in range(rng.randrange(7))}) for _ in range(total)]
    counts = Counter(s for b in baskets for size in range(1, len(b) + 1) for s in combinations(b, size))
    want = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= at_least and 100 * n >= percent * total:
            for c in items:
                rest = tuple(i for i in items if i != c)
                confidence = n / counts[rest]
                want[rest, c] = (counts[rest], n, confidence, pytest.approx(confidence / (counts[(c,)] / total)))
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    got = association_rules(df, "items", percent, at_least).collect()
    assert {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want)


def test_salary_premium_of_levels_in_titles(spark, root):
    level = re.compile(rf"\b({'|'.join(LEVEL_LABELS)})\b\.?", re.IGNORECASE)
    groups = defaultdict(list)
    for r in enriched_reports.enriched_postings(spark, root).select("job_title", "avg_salary").collect():
        if r["job_title"] is not None and r["avg_salary"] is not None:
            found = level.search(r["job_title"])
            base = re.sub(r"^[\W_]+|[\W_]+$", "", " ".join(level.sub("", r["job_title"]).lower().split()))
            groups[base, found and LEVEL_LABELS[found[1].lower()]].append(r["avg_salary"])
    want = []
    for (base, named), paid in groups.items():
        if base and named and (plain := groups.get((base, None))):
            want.append((base, named, len(paid), median(paid), len(plain), median(plain), median(paid) - median(plain)))
    assert sorted(map(tuple, enriched_reports.title_salary_premium(spark, root).collect())) == sorted(want)
    assert want


def test_a_refresh_rewrites_only_touched_months(spark, sf001, tmp_path):
    staged, table = load_table(spark, sf001, "staged_postings"), f"t{uuid.uuid4().hex[:8]}.months"

    def refresh(loaded):
        upkeep.refresh_months(loaded, staged, table, str(tmp_path / "months"))
        rows = spark.table(table).select("month", F.col("_metadata.file_path").alias("file"), "*").collect()
        return {r["month"]: r["file"] for r in rows}, sorted(map(str, (r[2:] for r in rows)))

    files, rows = refresh(staged)
    later, again = refresh(staged.where(F.date_format("scraped_at", "yyyy-MM") == "2024-05"))
    assert again == rows
    assert {m for m in files if files[m] != later[m]} == {"2024-05"}
    assert refresh(staged.limit(0)) == (later, rows)


def test_reruns_are_taken_out_once(spark, tmp_path):
    # Postings made up for the test: how often each row of a load date occurs.
    loads = {"2024-01-01": [2, 2, 4], "2024-01-02": [1, 2], "2024-01-03": [3], "2024-02-01": [6, 9]}
    rows = [
        {"listing_id": i, "job_title": None if i else "", "source_date": day, "year": int(day[:4]), "month": int(day[5:7]), "day": int(day[8:])}
        for day, counts in loads.items()
        for i, n in enumerate(counts)
        for _ in range(n)
    ]
    values = [tuple(r.get(f.name) for f in STAGED_SCHEMA.fields) for r in rows]
    folder, table = str(tmp_path / "staged"), f"t{uuid.uuid4().hex[:8]}.staged"
    catalog.append_parquet(spark.createDataFrame(values, STAGED_SCHEMA), folder, PARTITION_COLUMNS)
    catalog.publish_table(spark, table, folder, STAGED_SCHEMA, PARTITION_COLUMNS)

    report = upkeep.repair_reruns(spark, table, str(tmp_path / "repaired"))
    assert {r["source_date"]: (r["runs"], r["n_removed"]) for r in report.collect()} == {
        "2024-01-01": (2, 4),
        "2024-01-03": (3, 2),
        "2024-02-01": (3, 10),
    }
    once = {"2024-01-01": [1, 1, 2], "2024-01-02": [1, 2], "2024-01-03": [1], "2024-02-01": [2, 3]}
    for _ in range(2):
        left = spark.table(table)
        found = {(r["source_date"], r["listing_id"]): r["count"] for r in left.groupBy("source_date", "listing_id").count().collect()}
        assert found == {(day, i): n for day, counts in once.items() for i, n in enumerate(counts)}
        kept = [r[0] for r in left.select(F.col("_metadata.file_path")).where("source_date = '2024-01-02'").distinct().collect()]
        assert all("repaired" not in path for path in kept)
        assert upkeep.repair_reruns(spark, table, str(tmp_path / "repaired")).isEmpty()
    catalog.append_rows(left.where("source_date = '2024-01-01'"), table)
    assert jobs.compact_partitions(spark, table, str(tmp_path / "compacted")).count() == 17
