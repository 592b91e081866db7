"""The enriched table, kept in line with the staged table load date by load date.

The table is partitioned by load date. A small table beside it holds what each
date was made from, so a run reads only dates whose files changed and enriches
only those whose rows changed.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.keys import order_free_sum
from hirelake.operators import conform, enrich, history
from hirelake.plans import jobs
from hirelake.schema import ENRICHED_COLUMNS, PARTITION_COLUMNS, STAGED_COLUMNS
from hirelake.sources import catalog, csv
from hirelake.sources.workspace import unique_name

log = logging.getLogger(__name__)

LOADS_SCHEMA = "source_date string, files decimal(38,0), rows string"


def _load_date() -> Column:
    """The load date by the partition columns alone, so that filters on it prune partitions."""
    return F.date_format(F.make_date(*PARTITION_COLUMNS), "yyyy-MM-dd")


def _files_by_date(staged: DataFrame) -> dict[str, int]:
    """For every load date with rows a number that changes with its files."""
    parts = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = staged.select(_load_date().alias("d"), F.xxhash64(*parts).alias("file")).distinct()
    return {r["d"]: r["files"] for r in files.groupBy("d").agg(order_free_sum("file").alias("files")).collect()}


def _rows_by_date(staged: DataFrame) -> dict[str, str]:
    """For every load date a text that changes with its rows, repeats included, but not with their order."""
    digest = conform.with_row_digest(staged.select(*STAGED_COLUMNS))
    sums = [order_free_sum(F.xxhash64(F.lit(seed), conform.ROW_DIGEST)) for seed in (1, 2)]
    rows = digest.groupBy(_load_date().alias("d")).agg(F.concat_ws(" ", F.count(F.lit(1)), *sums).alias("rows"))
    return {r["d"]: r["rows"] for r in rows.collect()}


def sync_enriched(spark: SparkSession, staged_table: str, table: str, root: str, anew: bool = False) -> list[str]:
    """Bring the enriched ``table`` in line with the staged table and return the load dates that changed.

    Dates with new, repaired or fewer rows are enriched again and switched one
    by one, dates without rows are dropped, and all others keep their files.
    Where only files changed, as by compaction, the new files are noted and
    nothing is enriched. With ``anew`` every date is enriched, whatever is
    noted. Files lie below ``root``; old ones are left to the owner's clean-up.
    """
    staged, loads = spark.table(staged_table), f"{table}_loads"
    catalog.publish_table(spark, table, f"{root}/enriched", enrich.enrich(staged).schema, ["source_date"])
    # One entry per load date, here and below.
    noted = {}
    if not anew and spark.catalog.tableExists(loads):
        noted = {r["source_date"]: (r["files"], r["rows"]) for r in spark.table(loads).collect()}

    def note(entries: dict[str, tuple]) -> None:
        rows = [(day, *made_from) for day, made_from in sorted(entries.items())]
        catalog.replace_table(spark.createDataFrame(rows, LOADS_SCHEMA), loads, f"{root}/loads")

    files = _files_by_date(staged)
    moved = sorted(d for d in files if d not in noted or noted[d][0] != files[d])
    gone = sorted(p["source_date"] for p in catalog.partitions(spark, table) if p["source_date"] not in files)
    if not moved and not gone:
        return []
    rows = _rows_by_date(staged.where(_load_date().isin(moved))) if moved else {}
    changed = [d for d in moved if d not in noted or noted[d][1] != rows[d]]
    if changed or gone:
        # Forgotten first, so that a run that stops midway is made good by the next.
        note({d: made_from for d, made_from in noted.items() if d not in changed and d not in gone})
    if changed:
        folder = f"{root}/{unique_name('enriched')}"
        fresh = enrich.enrich(staged.where(_load_date().isin(changed)))
        catalog.append_parquet(fresh, folder, ["source_date"], mode="errorifexists")
        catalog.switch_partitions(spark, table, folder, [{"source_date": d} for d in changed])
    catalog.drop_partitions(spark, table, [{"source_date": d} for d in gone])
    note({d: (files[d], rows[d] if d in rows else noted[d][1]) for d in files})
    return sorted(changed + gone)


def rebuild_from_landing(
    spark: SparkSession, landing_dir: str, landing: DataFrame, staged_table: str, table: str, root: str
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the staged and the enriched table from the landed files alone.

    Every record is staged under the date on which its file landed. Files
    that lack expected columns are skipped, and so are those with the same
    records as a file that landed before. Both tables hold the rebuilt rows only.
    Returns the enriched table and the skipped files with the ``reason``.
    """
    lacking = jobs.validate_headers(landing).where("status = 'missing'").select("file_path", F.lit("missing columns").alias("reason"))
    sound = landing.join(lacking, "file_path", "left_anti")
    records = csv.read_landed_csv(spark, landing_dir)
    named = sound.select(F.col("file_path").alias("source_file"), "landed_at")
    repeats = history.redelivered(records.join(named, "source_file", "left_semi"), sound)
    skipped_dir = f"{root}/{unique_name('skipped')}"
    lacking.unionByName(repeats.select("file_path", F.lit("repeats an earlier file").alias("reason"))).write.parquet(skipped_dir)
    skipped = spark.read.parquet(skipped_dir)

    kept = named.join(skipped, named["source_file"] == skipped["file_path"], "left_anti")
    staged = jobs.conform_staged(records.join(kept, "source_file"), F.col("landed_at"))
    catalog.replace_partitioned(staged, staged_table, root, PARTITION_COLUMNS)
    days = sync_enriched(spark, staged_table, table, root, anew=True)
    log.info("rebuilt %d load dates, skipped %d files", len(days), skipped.count())
    return spark.table(table).select(*ENRICHED_COLUMNS), skipped
