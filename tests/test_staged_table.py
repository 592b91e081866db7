"""The staged table over several runs, and CSV headers of unusual shape."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from hirelake.operators import conform
from hirelake.plans import jobs
from hirelake.schema import LOAD_ID, PARTITION_COLUMNS, STAGED_SCHEMA
from hirelake.sources import catalog
from hirelake.streaming import ingest


def write(folder, name, header, *records):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([header, *records]) + "\n", encoding="utf-8")


def days(table):
    return {r["source_date"]: r["n"] for r in table.groupBy("source_date").agg(F.count("*").alias("n")).collect()}


def test_staging_reload_and_compaction_share_one_table(spark, tmp_path):
    # Postings made up for the test.
    landing_dir, table = tmp_path / "landing", f"t{uuid.uuid4().hex[:8]}.staged"
    write(landing_dir, "a.csv", "listing id,job title", "1,Analyst", "2,Engineer")
    write(landing_dir, "b.csv", "listing id,job title", "3,Clerk")
    landing = spark.createDataFrame(
        [("a.csv", dt.datetime(2024, 1, 1)), ("b.csv", dt.datetime(2024, 1, 2))], "file_path string, landed_at timestamp_ntz"
    )

    def stage(name, day):
        return days(jobs.stage(spark, str(landing_dir), str(tmp_path / "staged"), table, as_of=day, files=[name]))

    assert stage("a.csv", "2024-01-01") == {"2024-01-01": 2}
    assert stage("b.csv", "2024-01-02") == {"2024-01-01": 2, "2024-01-02": 1}
    assert stage("a.csv", "2024-01-01") == {"2024-01-01": 4, "2024-01-02": 1}
    for expected in (4, 6):
        assert days(jobs.compact_partitions(spark, table, str(tmp_path / "compacted"))) == {"2024-01-01": expected, "2024-01-02": 1}
        assert stage("a.csv", "2024-01-01") == {"2024-01-01": expected + 2, "2024-01-02": 1}
    for _ in range(2):
        assert days(jobs.reload_partition(spark, str(landing_dir), landing, table, "2024-01-01")) == {"2024-01-01": 2, "2024-01-02": 1}
    assert stage("b.csv", "2024-01-03") == {"2024-01-01": 2, "2024-01-02": 1, "2024-01-03": 1}
    # Nothing landed on the third, so its rows go, and later runs do not bring them back.
    assert days(jobs.reload_partition(spark, str(landing_dir), landing, table, "2024-01-03")) == {"2024-01-01": 2, "2024-01-02": 1}
    assert stage("b.csv", "2024-01-02") == {"2024-01-01": 2, "2024-01-02": 2}


def stage_incrementally(spark, tmp_path, landing_dir, table, day="2024-01-01", **options):
    return ingest.stage_new_files(
        spark, str(landing_dir), str(tmp_path / "staged"), table, str(tmp_path / "checkpoint"), day, **options
    )


def test_stopped_incremental_run_resumes_in_the_shared_table(spark, tmp_path, monkeypatch):
    # Postings made up for the test.
    landing_dir, table = tmp_path / "landing", f"t{uuid.uuid4().hex[:8]}.staged"
    write(landing_dir, "a.csv", "listing id,job title", "1,Analyst", "1,Analyst")
    assert days(stage_incrementally(spark, tmp_path, landing_dir, table)) == {"2024-01-01": 2}
    assert days(jobs.stage(spark, str(landing_dir), str(tmp_path / "staged"), table, as_of="2024-01-01")) == {"2024-01-01": 4}
    write(landing_dir, "b.csv", "listing id,job title", "2,Clerk", "3,Engineer")

    append = ingest.catalog.append_rows

    def stopped(rows, name):
        append(rows, name)
        raise RuntimeError("stopped after its rows were written")

    monkeypatch.setattr(ingest.catalog, "append_rows", stopped)
    with pytest.raises(Exception, match="stopped after"):
        stage_incrementally(spark, tmp_path, landing_dir, table)
    monkeypatch.undo()
    spark.catalog.refreshTable(table)
    assert days(spark.table(table)) == {"2024-01-01": 6}
    # Compaction between the stop and the restart moves the rows to other files.
    jobs.compact_partitions(spark, table, str(tmp_path / "compacted"))
    # The restart commits the file under its own date; what the stopped run left goes.
    for _ in range(2):
        assert days(stage_incrementally(spark, tmp_path, landing_dir, table, "2024-01-02")) == {"2024-01-01": 4, "2024-01-02": 2}


def test_quarantined_files_are_not_staged(spark, tmp_path):
    # Postings made up for the test.
    landing_dir, table = tmp_path / "landing", f"t{uuid.uuid4().hex[:8]}.staged"
    write(landing_dir, "good.csv", "listing id,job title", "1,Analyst")
    write(landing_dir, "bad.csv", "listing id", "2")
    listed = spark.createDataFrame([("bad.csv",)], "file_path string")
    batch = jobs.stage(spark, str(landing_dir), str(tmp_path / "staged"), table, "2024-01-01", quarantine=listed)
    assert [r["listing_id"] for r in batch.collect()] == [1]
    both = stage_incrementally(spark, tmp_path, landing_dir, table, "2024-01-02", quarantine=listed)
    assert sorted((r["listing_id"], r["day"]) for r in both.collect()) == [(1, 1), (1, 2)]


@pytest.fixture
def odd_headers(tmp_path):
    # Headers made up for the test: a blank name, 70 columns, one longer than 64 KiB, a line break in a name.
    folder = tmp_path / "landing"
    write(folder, "blank.csv", ",listing id,scraped at,job title", "0,77,2024-01-01 00:00:00,Analyst")
    extra = [f"extra {i}" for i in range(68)]
    write(folder, "wide.csv", ",".join(["listing id", *extra, "job title"]), ",".join(["78", *["x"] * 68, "Engineer"]))
    write(folder, "long.csv", f"{'n' * 70_000},\ufeffListing ID , Job Title", "x,79,Clerk")
    write(folder, "broken.csv", '\ufefflisting id,"two\nlines",job title', '80,x,"Night\nguard"')
    return folder


def test_distinct_rows_tell_null_from_empty(spark):
    rows = [("a", None), ("a", None), ("a", ""), (None, "a"), ("a", "-"), ("", "a"), ("1:a", None), ("", "a")]
    df = spark.createDataFrame(rows, "x string, y string")
    got = conform.distinct_rows(conform.with_row_digest(df)).collect()
    assert len(got) == len(set(rows)) and {tuple(r) for r in got} == set(rows)


def test_compaction_deals_equal_rows_of_a_partition_to_several_files(spark, tmp_path):
    # Postings made up for the test; all are alike.
    table = f"t{uuid.uuid4().hex[:8]}.staged"
    catalog.publish_table(spark, table, str(tmp_path / "staged"), STAGED_SCHEMA, PARTITION_COLUMNS)
    rows = conform.stamp_load_date(spark.range(4000).select(F.lit(7).cast("long").alias("listing_id")), "2024-01-01")
    catalog.append_rows(rows, table)
    size = sum(f.stat().st_size for f in (tmp_path / "staged").rglob("*.parquet"))
    assert days(jobs.compact_partitions(spark, table, str(tmp_path / "compacted"), target_bytes=size // 3)) == {"2024-01-01": 4000}
    files = spark.table(table).groupBy(F.col("_metadata.file_path")).count().collect()
    assert len(files) == 4 and max(r["count"] for r in files) < 1200


def test_many_small_files_are_staged_in_one_batch(spark, tmp_path):
    # Postings made up for the test.
    landing_dir, table = tmp_path / "landing", f"t{uuid.uuid4().hex[:8]}.staged"
    for i in range(101):
        write(landing_dir, f"{i}.csv", "listing id,job title", f"{i},Analyst")
    assert days(stage_incrementally(spark, tmp_path, landing_dir, table)) == {"2024-01-01": 101}
    assert spark.table(table).select(LOAD_ID).distinct().count() == 1
