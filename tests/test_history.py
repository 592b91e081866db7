"""Version history against a brute-force walk over each listing's scrapes."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirelake.operators import history
from hirelake.schema import POSTING_FIELDS
from hirelake.sources.tables import load_table


def _value(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def brute_force_versions(root: str) -> dict[tuple[int, int], tuple]:
    raw = pd.read_parquet(f"{root}/raw_postings.parquet")
    raw = raw[raw["scraped_at"].notna()]
    out = {}
    for listing, rows in raw.groupby("listing_id"):
        rows = rows.sort_values(["scraped_at", "source_file"], kind="stable")
        versions = []
        previous = object()
        for r in rows.itertuples(index=False):
            state = tuple(_value(getattr(r, c)) for c in POSTING_FIELDS)
            if state != previous:
                versions.append((r.scraped_at, state))
                previous = state
        for i, (start, state) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out[(int(listing), i + 1)] = (pd.Timestamp(start), None if end is None else pd.Timestamp(end), end is None, state)
    return out


def ambiguous_listings(root: str) -> set[int]:
    """Listings with two different states at the same (scraped_at, source_file): their order is not defined."""
    raw = pd.read_parquet(f"{root}/raw_postings.parquet")
    raw = raw[raw["scraped_at"].notna()].drop_duplicates(["listing_id", "scraped_at", "source_file", *POSTING_FIELDS])
    sizes = raw.groupby(["listing_id", "scraped_at", "source_file"]).size()
    return {int(k[0]) for k in sizes[sizes > 1].index}


def as_dict(df: pd.DataFrame) -> dict[tuple[int, int], tuple]:
    out = {}
    for r in df.itertuples(index=False):
        end = None if pd.isna(r.valid_to) else pd.Timestamp(r.valid_to)
        state = tuple(_value(getattr(r, c)) for c in POSTING_FIELDS)
        out[(int(r.listing_id), int(r.version))] = (pd.Timestamp(r.valid_from), end, bool(r.is_current), state)
    return out


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def test_version_history_matches_brute_force(spark, root):
    skip = ambiguous_listings(root)
    expected = {k: v for k, v in brute_force_versions(root).items() if k[0] not in skip}
    got = history.version_history(load_table(spark, root, "raw_postings")).toPandas()
    got = {k: v for k, v in as_dict(got).items() if k[0] not in skip}
    assert got == expected


def test_tables_kept_batch_by_batch_equal_full_builds(spark, root):
    """Files arrive in landing order, some with late scrapes; one batch is applied twice."""
    raw, landing = load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files")
    files = [r[0] for r in landing.orderBy("landed_at", "file_path").select("file_path").collect()]
    third = -(-len(files) // 3)
    skip = ambiguous_listings(root)
    versions = current = None
    for start in (0, third, third, 2 * third):
        so_far = raw.where(F.col("source_file").isin(files[: start + third]))
        if versions is None:
            versions, current = history.version_history(so_far), history.current_postings(so_far, landing)
        else:
            batch = raw.where(F.col("source_file").isin(files[start : start + third]))
            versions = history.extend_history(versions, batch, so_far)
            current = history.merge_current(current, batch, so_far, landing)
        versions, current = versions.checkpoint(), current.checkpoint()
    got = {k: v for k, v in as_dict(versions.toPandas()).items() if k[0] not in skip}
    assert got == {k: v for k, v in brute_force_versions(root).items() if k[0] not in skip}
    full = history.current_postings(raw, landing)
    assert current.count() == full.count()
    assert current.exceptAll(full).isEmpty()


def test_extend_history_small_rows(spark):
    fields = {c: None for c in POSTING_FIELDS}
    schema = "listing_id bigint, scraped_at timestamp_ntz, source_file string, " + ", ".join(f"{c} string" for c in POSTING_FIELDS)

    def row(listing, day, title, file="f"):
        values = dict(fields, job_title=title)
        return (listing, pd.Timestamp(f"2024-01-{day:02d}").to_pydatetime(), file, *[values[c] for c in POSTING_FIELDS])

    first = spark.createDataFrame([row(1, 1, "A"), row(1, 2, "B"), row(2, 1, "X"), row(3, 1, None), row(5, 1, "K"), row(5, 5, "M")], schema)
    later = spark.createDataFrame(
        [row(1, 3, "B"), row(1, 4, "A"), row(1, 4, "A", "g"), row(2, 5, "X"), row(4, 5, "N"), row(3, 6, None), row(5, 3, "L")],
        schema,
    )
    built = history.extend_history(history.version_history(first), later, first.union(later))
    got = sorted((r.listing_id, r.version, r.job_title, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current) for r in built.collect())
    assert got == [
        (1, 1, "A", 1, 2, False),
        (1, 2, "B", 2, 4, False),
        (1, 3, "A", 4, None, True),
        (2, 1, "X", 1, None, True),
        (3, 1, None, 1, None, True),
        (4, 1, "N", 5, None, True),
        (5, 1, "K", 1, 3, False),
        (5, 2, "L", 3, 5, False),
        (5, 3, "M", 5, None, True),
    ]


def test_files_differ_when_a_value_stands_in_another_column(spark):
    # Postings made up for the test.
    values = [("a.csv", "Austin", None), ("b.csv", None, "Austin"), ("c.csv", "Austin", None), ("d.csv", "Austin", "")]
    raw = spark.createDataFrame(values, "source_file string, location string, headquarters string")
    for name in history.RECORD_COLUMNS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    landing = spark.createDataFrame(
        [(v[0], dt.datetime(2024, 1, day)) for day, v in enumerate(values, start=1)], "file_path string, landed_at timestamp_ntz"
    )
    found = history.redelivered(raw, landing).select("file_path", "original_path", "delay_hours").collect()
    assert [tuple(r) for r in found] == [("c.csv", "a.csv", 48.0)]


def test_texts_are_not_aggregated_to_find_current_postings(spark, tmp_path):
    # Postings made up for the test: copies in two files, a repeated row, a listing without values and rows without an id.
    fields = ", ".join(f"{c} string" for c in POSTING_FIELDS)
    day = dt.datetime(2024, 5, 1)
    known = [(1, "b.csv", day, "old"), (1, "a.csv", day, "new"), (1, "b.csv", day, "new"), (1, "b.csv", day, "new"), (2, "a.csv", None, None)]
    known += [(None, "a.csv", None, "x"), (None, "a.csv", day, "y")]
    rows = [(i, f, t, *[text if c == "job_description" else None for c in POSTING_FIELDS]) for i, f, t, text in known]
    schema = f"listing_id long, source_file string, scraped_at timestamp_ntz, {fields}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/raw")
    landing = spark.createDataFrame([("a.csv", day), ("b.csv", dt.datetime(2024, 5, 2))], "file_path string, landed_at timestamp_ntz")
    current = history.current_postings(spark.read.parquet(f"{tmp_path}/raw"), landing)
    got = {r["listing_id"]: (r["job_description"], r["source_file"], r["first_scraped_at"]) for r in current.collect()}
    assert got == {1: ("new", "a.csv", day), 2: (None, "a.csv", None), None: ("y", "a.csv", day)} and current.count() == 3
    plan = current._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert not [line for line in plan if "Aggregate(" in line and "job_description" in line]
