"""The batch jobs: staging, enrichment, the local cleaning variant, maintenance.

Paths and table names are arguments. Each job is a short chain of the
operators in :mod:`hirelake.operators` followed by a Parquet write and a
catalog update, so Spark plans each one as a single scan-to-write stage (the
enrichment has no shuffle at all).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import keys
from hirelake.operators import conform, enrich
from hirelake.plans.fields import count_missing
from hirelake.schema import (
    ENRICHED_COLUMNS,
    EXPECTED_HEADER,
    LOCAL_RENAMES,
    PARTITION_COLUMNS,
    POSTING_FIELDS,
    STAGED_COLUMNS,
    STAGED_SCHEMA,
)
from hirelake.sources import catalog, csv
from hirelake.sources.tables import load_table, spread
from hirelake.sources.workspace import new_work_dir, shared_root, unique_name

# Staging mapping: (column as read, staged name, staged type).
STAGE_MAPPING = (
    [("listing_id", "listing_id", "bigint")]
    + [(c, c, "string") for c in POSTING_FIELDS]
    + [
        ("scraped_at", "scraped_at", "timestamp_ntz"),
        ("source_date", "source_date", "string"),
        ("year", "year", "int"),
        ("month", "month", "int"),
        ("day", "day", "int"),
    ]
)


def conform_staged(raw: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Stamp the load date (one for all rows, or a column) and conform names and types of landed rows."""
    return conform.apply_mapping(conform.stamp_load_date(raw, as_of), STAGE_MAPPING)


def read_staged(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Staged rows from ``path``; with ``recursive`` partition columns are not parsed."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path)


def stage(
    spark: SparkSession,
    landing_dir: str,
    staged_dir: str,
    table: str,
    as_of: dt.date | str | None = None,
    files: Sequence[str] | None = None,
    quarantine: DataFrame | None = None,
) -> DataFrame:
    """Staging job: landed CSV -> load-date partitioned Snappy Parquet + catalog table.

    Every record is kept (repeats too); one ``as_of`` stamps the whole run.
    Files that ``quarantine`` lists as ``file_path`` are skipped. Returns the
    staged table as the catalog now shows it.
    """
    headers = None
    if quarantine is not None:
        headers = csv.landed_file_headers(spark, landing_dir).join(
            quarantine.select(F.col("file_path").alias("source_file")), "source_file", "left_anti"
        )
    raw = csv.read_landed_csv(spark, landing_dir, files=files, headers=headers)
    staged = conform_staged(raw, as_of)
    catalog.publish_table(spark, table, staged_dir, STAGED_SCHEMA, PARTITION_COLUMNS)
    catalog.append_rows(staged, table)
    return spark.table(table).select(*STAGED_COLUMNS)


def enrich_job(spark: SparkSession, staged_path: str, output_dir: str, table: str) -> DataFrame:
    """Transform job: staged Parquet (read recursively) -> enriched Snappy Parquet table."""
    enriched = enrich.enrich(spread(read_staged(spark, staged_path, recursive=True)))
    catalog.append_parquet(enriched, output_dir)
    catalog.publish_table(spark, table, output_dir, enriched.schema)
    return spark.table(table)


def rebuild_enriched(spark: SparkSession, staged_table: str, output_dir: str, table: str) -> DataFrame:
    """Enrich the whole staged table anew; its rows replace those of the enriched table.

    The staged table is read by name, so compacted and reloaded partitions
    count once, wherever their files lie.
    """
    return catalog.replace_table(enrich.enrich(spread(spark.table(staged_table))), table, output_dir)


def enrich_postings(spark: SparkSession, root: str) -> DataFrame:
    """Run the transform job over the staged table into a fresh output table."""
    work = new_work_dir(spark, "enriched")
    table = f"{unique_name('postings')}.enriched_postings"
    return enrich_job(spark, f"{root.rstrip('/')}/staged_postings.parquet", work, table)


def publish_enriched_table(spark: SparkSession, root: str, cut: str = "2024-07-01") -> DataFrame:
    """Two writes to one table, the second one column wider.

    Rows loaded before ``cut`` are written first and create the table; the
    rest are written with ``posting_month`` added, which is first added to the
    catalog schema so the earlier rows read it as null.
    """
    staged = load_table(spark, root, "staged_postings")
    work = new_work_dir(spark, "published")
    table = f"{unique_name('postings')}.enriched_postings"
    before = staged.where(F.col("source_date") < F.lit(cut))
    after = staged.where(~(F.col("source_date") < F.lit(cut)) | F.col("source_date").isNull())
    first = enrich.enrich(before)
    catalog.append_parquet(first, work)
    catalog.publish_table(spark, table, work, first.schema)
    second = enrich.derive_fields(after).select(
        *ENRICHED_COLUMNS, keys.month_of("scraped_at").alias("posting_month")
    )
    catalog.publish_table(spark, table, work, second.schema)
    second.write.mode("append").format("parquet").option("compression", "snappy").saveAsTable(table)
    return spark.table(table)


def clean_and_enrich(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, DataFrame]:
    """Local variant: inferred types, local names, cleaned placeholders, enrichment.

    Returns the enriched rows and the one-row count of rows lacking experience.
    The rows are derived once and kept in the checkpoint folder for both.
    """
    shared_root(spark)
    raw = read_inferred(spark, landing_dir)
    df = conform.rename_columns(raw, LOCAL_RENAMES)
    renamed_null = [LOCAL_RENAMES.get(c, c) for c in ["founded", "easy_apply"]]
    renamed_unknown = [
        LOCAL_RENAMES.get(c, c)
        for c in ["industry", "size", "sector", "revenue", "competitors", "type_of_ownership"]
    ]
    df = conform.replace_sentinel(df, renamed_null)
    df = conform.replace_sentinel(df, renamed_unknown, value="Unknown")
    df = enrich.derive_fields(df, case_sensitive_languages=True, strict_min_salary=True)
    columns = (
        ["listing_id", "scraped_at"]
        + [LOCAL_RENAMES.get(c, c) for c in POSTING_FIELDS]
        + ENRICHED_COLUMNS[16:]
    )
    rows = df.select(*columns).checkpoint()
    return rows, count_missing(rows)


def read_inferred(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed CSV with types inferred from the values, as the local job reads it.

    Spark's CSV type inference runs over every string column (an extra pass,
    as with ``inferSchema``); the result is then conformed to the inferred
    types so that files of different layouts union cleanly.
    """
    raw = csv.read_landed_csv(spark, landing_dir).drop("source_file")
    inferred = _infer_types(raw)
    return raw.select(
        *[
            F.col(c).try_cast(inferred[c]).alias(c) if inferred[c] != "string" else F.col(c)
            for c in raw.columns
        ]
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Narrowest of bigint / int / double / timestamp / string holding every value."""
    checks = []
    integer = r"^\s*[+-]?[0-9]+\s*$"
    for c in df.columns:
        v = F.col(c)
        present = v.isNotNull()
        checks += [
            F.count(v).alias(f"{c}__n"),
            F.bool_and(~present | v.try_cast("int").isNotNull() & v.rlike(integer)).alias(f"{c}__int"),
            F.bool_and(~present | v.try_cast("bigint").isNotNull() & v.rlike(integer)).alias(f"{c}__bigint"),
            F.bool_and(~present | v.try_cast("double").isNotNull()).alias(f"{c}__double"),
            F.bool_and(~present | F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).isNotNull()).alias(f"{c}__ts"),
        ]
    row = df.agg(*checks).first()
    out = {}
    for c in df.columns:
        if not row[f"{c}__n"]:
            out[c] = "string"
        elif row[f"{c}__int"]:
            out[c] = "int"
        elif row[f"{c}__bigint"]:
            out[c] = "bigint"
        elif row[f"{c}__double"]:
            out[c] = "double"
        elif row[f"{c}__ts"]:
            out[c] = "timestamp_ntz"
        else:
            out[c] = "string"
    return out


def validate_headers(landing: DataFrame, expected: Sequence[str] = EXPECTED_HEADER) -> DataFrame:
    """Check each file's header against the expected posting columns.

    status is ``missing`` when an expected name is absent, else ``extra`` when
    other names occur, else ``ok``. Comparison ignores case, surrounding white
    space and a leading byte-order mark.
    """
    exp = F.array(*[F.lit(n) for n in expected])
    line = F.regexp_replace(F.col("header_line"), "^" + csv.BOM, "")
    names = F.transform(F.split(line, ",", -1), lambda x: F.lower(keys.strip(x)))
    df = landing.select("file_path", names.alias("__names"))
    missing = F.filter(exp, lambda x: ~F.array_contains(F.col("__names"), x))
    extra = F.filter(F.col("__names"), lambda x: ~F.array_contains(exp, x))
    df = df.select("file_path", missing.alias("missing_columns"), extra.alias("extra_columns"))
    status = (
        F.when(F.size("missing_columns") > 0, "missing")
        .when(F.size("extra_columns") > 0, "extra")
        .otherwise("ok")
    )
    return df.select("file_path", status.alias("status"), "missing_columns", "extra_columns")


def validate_landing_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header check of every landed file; files missing columns are quarantined."""
    result = validate_headers(load_table(spark, root, "landing_files"))
    quarantine = result.where(F.col("status") == "missing").select("file_path")
    csv.write_quarantine(quarantine, new_work_dir(spark, "quarantine"))
    return result


def read_date_range(spark: SparkSession, staged_dir: str, start: str, end: str) -> DataFrame:
    """Staged rows whose load date lies in [start, end], reading only those partitions.

    The predicate uses only the partition columns, so Spark evaluates it
    against the partition values and lists only matching folders.
    """
    df = spark.read.parquet(staged_dir)
    d = F.make_date("year", "month", "day")
    return df.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date"))).select(*STAGED_COLUMNS)


def reload_partition(
    spark: SparkSession,
    landing_dir: str,
    landing: DataFrame,
    table: str,
    as_of: str,
) -> DataFrame:
    """Restage the files that landed on ``as_of``, replacing that load date's partition.

    Every other partition is left as it was. When nothing landed that day the
    partition is left empty.
    """
    day = F.lit(as_of).cast("date")
    files = [
        r["file_path"]
        for r in landing.where(F.to_date("landed_at") == day).select("file_path").collect()
    ]
    fresh = conform_staged(csv.read_landed_csv(spark, landing_dir, files=files), as_of)
    d = dt.date.fromisoformat(str(as_of))
    catalog.replace_partition(fresh, table, {"year": d.year, "month": d.month, "day": d.day})
    return spark.table(table).select(*STAGED_COLUMNS)


def compact_partitions(
    spark: SparkSession, table: str, work_dir: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Rewrite each partition of a partitioned table into fewer, larger files.

    All partitions are rewritten by one job into a new folder below ``work_dir``,
    which holds the table's files from then on. A partition's rows are dealt to
    ``ceil(bytes / target_bytes)`` tasks, which write a file each, so no task
    takes more than its share of a very large partition. Each partition is then
    switched to its new folder.
    """
    df = spark.table(table)
    target = f"{work_dir}/{unique_name('compacted')}"
    sized = df.select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
    per_file = sized.groupBy(*PARTITION_COLUMNS, "f").agg(F.max("s").alias("s"))
    sizes = per_file.groupBy(*PARTITION_COLUMNS).agg(F.sum("s").alias("bytes")).collect()
    partitions, tasks = [], []
    n_tasks = 0
    for *values, size in sizes:
        n = max(1, -(-size // target_bytes))
        partitions.append(dict(zip(PARTITION_COLUMNS, values)))
        tasks.append((*values, n_tasks, n))
        n_tasks += n
    if not partitions:
        return df.select(*STAGED_COLUMNS)
    # One row per partition, so the rows find their tasks without a shuffle.
    slots = spark.createDataFrame(tasks, "year int, month int, day int, __first int, __slots int")
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    placed = df.select("*", F.xxhash64(place).alias("__place")).join(F.broadcast(slots), PARTITION_COLUMNS)
    task = F.col("__first") + F.pmod("__place", "__slots")
    out = placed.repartitionById(n_tasks, task.cast("int"))
    catalog.append_parquet(out.select(*df.columns), target, PARTITION_COLUMNS, mode="errorifexists")
    catalog.switch_partitions(spark, table, target, partitions)
    return spark.table(table).select(*STAGED_COLUMNS)
