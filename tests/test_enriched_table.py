"""The enriched table follows every change of the staged table, and can be rebuilt from landed files."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.operators import enrich
from hirelake.plans import enriched_table, jobs, upkeep
from hirelake.schema import ENRICHED_COLUMNS, EXPECTED_HEADER, PARTITION_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA
from hirelake.sources import catalog


@pytest.fixture
def tables(spark, tmp_path):
    name = f"t{uuid.uuid4().hex[:8]}"
    catalog.publish_table(spark, f"{name}.staged", str(tmp_path / "staged"), STAGED_SCHEMA, PARTITION_COLUMNS)
    return f"{name}.staged", f"{name}.enriched"


def append(spark, table, day, *postings):
    """Stage made-up postings (id, title, description) under a day of January 2024."""
    rows = spark.createDataFrame(postings, "listing_id long, job_title string, job_description string")
    given = {"source_date": F.lit(f"2024-01-{day:02}"), "year": F.lit(2024), "month": F.lit(1), "day": F.lit(day)}
    for f in STAGED_SCHEMA.fields:
        if f.name not in rows.columns:
            rows = rows.withColumn(f.name, given.get(f.name, F.lit(None)).cast(f.dataType))
    catalog.append_rows(rows.select(*STAGED_COLUMNS), table)


def same_rows(spark, staged, enriched):
    want = enrich.enrich(spark.table(staged)).select(*ENRICHED_COLUMNS)
    got = spark.table(enriched).select(*ENRICHED_COLUMNS)
    return Counter(got.collect()) == Counter(want.collect())


def test_only_changed_load_dates_are_enriched_again(spark, tmp_path, tables):
    staged, enriched = tables

    def sync():
        changed = enriched_table.sync_enriched(spark, staged, enriched, str(tmp_path / "enriched"))
        assert same_rows(spark, staged, enriched)
        return changed

    assert sync() == []
    append(spark, staged, 1, (1, "Analyst", "Senior, 5 years of experience"), (2, None, ""))
    append(spark, staged, 2, (3, "Clerk", None), (3, "Clerk", None))
    assert sync() == ["2024-01-01", "2024-01-02"]
    assert sync() == []
    append(spark, staged, 1, (4, "Engineer", "python and sql"))
    append(spark, staged, 3, (5, "Engineer", "remote"))
    assert sync() == ["2024-01-01", "2024-01-03"]
    jobs.compact_partitions(spark, staged, str(tmp_path / "compacted"))
    assert sync() == []
    upkeep.repair_reruns(spark, staged, str(tmp_path / "repaired"))
    assert sync() == ["2024-01-02"]
    # The same number of rows, one value moved to another column.
    aside = spark.table(staged).where("day = 3").withColumns({"location": F.col("job_title"), "job_title": F.lit(None).cast("string")})
    aside.write.parquet(str(tmp_path / "aside"))
    catalog.replace_partition(spark.read.parquet(str(tmp_path / "aside")), staged, {"year": 2024, "month": 1, "day": 3})
    assert sync() == ["2024-01-03"]
    catalog.drop_partitions(spark, staged, [{"year": 2024, "month": 1, "day": 1}])
    assert sync() == ["2024-01-01"]
    assert sync() == []


def test_a_stopped_run_is_made_good_by_the_next(spark, tmp_path, tables, monkeypatch):
    staged, enriched = tables
    root = str(tmp_path / "enriched")
    append(spark, staged, 1, (1, "Analyst", "java"))
    enriched_table.sync_enriched(spark, staged, enriched, root)
    append(spark, staged, 1, (2, "Clerk", "scala"))
    switch = catalog.switch_partitions

    def stopped(*args):
        switch(*args)
        raise RuntimeError("stopped after the switch")

    monkeypatch.setattr(catalog, "switch_partitions", stopped)
    with pytest.raises(RuntimeError, match="stopped after"):
        enriched_table.sync_enriched(spark, staged, enriched, root)
    monkeypatch.undo()
    # The staged table returns to the rows that were noted before the stop.
    spark.table(staged).where("listing_id = 1").write.parquet(str(tmp_path / "aside"))
    catalog.replace_partition(spark.read.parquet(str(tmp_path / "aside")), staged, {"year": 2024, "month": 1, "day": 1})
    assert enriched_table.sync_enriched(spark, staged, enriched, root) == ["2024-01-01"]
    assert same_rows(spark, staged, enriched)


def test_rebuild_replaces_both_tables_and_lists_skipped_files(spark, tmp_path, tables):
    staged, enriched = tables
    append(spark, staged, 9, (99, "Lost", "left from before"))
    # Landed files made up for the test.
    header = ",".join(EXPECTED_HEADER)
    blank = "," * (len(EXPECTED_HEADER) - 3)
    landed = {
        "a.csv": (1, header, [f"1,2024-01-01 00:00:00,Analyst{blank}", f"1,2024-01-01 00:00:00,Analyst{blank}", f"2,,Clerk{blank}"]),
        "a_resend.csv": (3, header, [f"2,,Clerk{blank}", f"1,2024-01-01 00:00:00,Analyst{blank}", f"1,2024-01-01 00:00:00,Analyst{blank}"]),
        "fewer_repeats.csv": (3, header, [f"1,2024-01-01 00:00:00,Analyst{blank}", f"2,,Clerk{blank}"]),
        "lacking.csv": (2, "listing id,job title", ["7,Engineer"]),
        "empty.csv": (2, header, []),
        "empty_too.csv": (2, header, []),
    }
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, (_, first, records) in landed.items():
        (folder / name).write_text("\n".join([first, *records]) + "\n", encoding="utf-8")
    landing = spark.createDataFrame(
        [(n, dt.datetime(2024, 1, day, 12), first) for n, (day, first, _) in landed.items()],
        "file_path string, landed_at timestamp_ntz, header_line string",
    )
    for _ in range(2):
        rows, skipped = enriched_table.rebuild_from_landing(
            spark, str(folder), landing, staged, enriched, str(tmp_path / "rebuilt")
        )
        assert dict(skipped.collect()) == {"a_resend.csv": "repeats an earlier file", "lacking.csv": "missing columns"}
        got = Counter((r["listing_id"], r["source_date"]) for r in rows.collect())
        assert got == {(1, "2024-01-01"): 2, (2, "2024-01-01"): 1, (1, "2024-01-03"): 1, (2, "2024-01-03"): 1}
        assert spark.table(staged).count() == 5 and same_rows(spark, staged, enriched)
