"""Jobs that keep stored tables right as load dates come in.

Both jobs rewrite only the partitions that need it: new files are written beside
the old ones and the catalog is then pointed at them, partition by partition, so
readers always find a whole partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import keys
from hirelake.operators import conform, enrich
from hirelake.schema import PARTITION_COLUMNS
from hirelake.sources import catalog
from hirelake.sources.tables import load_table
from hirelake.sources.workspace import new_work_dir, unique_name

log = logging.getLogger(__name__)


def monthly_salaries(staged: DataFrame) -> DataFrame:
    """Postings and salaries per month of scrape and seniority level, repeated staged rows counted once.

    The median is exact: tasks count distinct salaries, of which there are few
    however many postings a month has.
    """
    rows = conform.distinct_rows(enrich.derive_fields(conform.with_row_digest(staged)))
    return (
        rows.where(F.col("scraped_at").isNotNull())
        .groupBy("job_level", keys.month_of("scraped_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.count_distinct("listing_id").alias("n_listings"),
            F.count("avg_salary").alias("n_with_salary"),
            F.percentile("avg_salary", F.lit(0.5)).alias("median_salary"),
        )
        .select("job_level", "n_postings", "n_listings", "n_with_salary", "median_salary", "month")
    )


def refresh_months(loaded: DataFrame, staged: DataFrame, table: str, root: str) -> DataFrame:
    """Bring the summary ``table`` in line after the rows ``loaded`` have joined ``staged``.

    Only months that ``loaded`` has scrapes of are computed again, late ones
    included, so a load applied twice changes nothing. The table is partitioned
    by month and its files lie below ``root``.
    """
    spark = staged.sparkSession
    month = keys.month_of("scraped_at")
    touched = sorted(r[0] for r in loaded.select(month).distinct().collect() if r[0])
    catalog.publish_table(spark, table, root, monthly_salaries(staged).schema, ["month"])
    if touched:
        # The lower bound is there for the scan, which can skip files by it.
        since = F.col("scraped_at") >= F.lit(f"{touched[0]}-01").cast("timestamp_ntz")
        summary = monthly_salaries(staged.where(since & month.isin(touched)))
        folder = f"{root}/{unique_name('months')}"
        catalog.append_parquet(summary.repartition(1), folder, ["month"], mode="errorifexists")
        catalog.switch_partitions(spark, table, folder, [{"month": m} for m in touched])
    return spark.table(table).select("month", "job_level", "n_postings", "n_listings", "n_with_salary", "median_salary")


def refresh_monthly_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Keep the monthly summary current while load dates arrive, a month of them at a time."""
    staged = load_table(spark, root, "staged_postings")
    table, folder = f"{unique_name('postings')}.monthly_salaries", new_work_dir(spark, "monthly-salaries")
    loads = F.substring("source_date", 1, 7)
    result = refresh_months(staged.limit(0), staged, table, folder)
    for arrival in sorted(r[0] for r in staged.select(loads).distinct().collect()):
        result = refresh_months(staged.where(loads == arrival), staged.where(loads <= arrival), table, folder)
    return result


def rerun_loads(staged: DataFrame) -> DataFrame:
    """Load dates that were appended several times: ``runs`` and ``n_removed``, the rows to take out.

    A date's runs are the greatest common divisor of how often its distinct rows
    occur, since a file may itself repeat a row.
    """
    counted = conform.with_row_digest(staged).groupBy("source_date", *PARTITION_COLUMNS, conform.ROW_DIGEST).agg(F.count(F.lit(1)).alias("n"))
    dates = counted.groupBy("source_date", *PARTITION_COLUMNS).agg(F.collect_set("n").alias("counts"), F.sum("n").alias("n_rows"))
    divisors = F.filter(F.sequence(F.lit(1).cast("bigint"), F.array_min("counts")), lambda d: F.forall("counts", lambda n: n % d == 0))
    runs = dates.select("source_date", *PARTITION_COLUMNS, F.array_max(divisors).alias("runs"), "n_rows").where("runs > 1")
    return runs.select("source_date", *PARTITION_COLUMNS, "runs", (F.col("n_rows") - F.col("n_rows") / F.col("runs")).cast("bigint").alias("n_removed"))


def repair_reruns(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Bring every load date of a staged table that was run several times back to one run.

    Returns the repaired dates with their runs and the rows removed. Other
    partitions keep their files, so a second repair finds nothing to do.
    """
    staged = spark.table(table)
    # One row per repaired load date.
    repaired = rerun_loads(staged).collect()
    if not repaired:
        return rerun_loads(staged.limit(0))
    report = spark.createDataFrame(repaired)
    rows = conform.with_row_digest(staged).join(F.broadcast(report.select("source_date", "runs")), "source_date")
    single = rows.groupBy(*PARTITION_COLUMNS, conform.ROW_DIGEST).agg(
        F.first(F.struct(*staged.columns)).alias("row"), (F.count(F.lit(1)) / F.first("runs")).cast("int").alias("kept")
    )
    once = single.select("row.*", F.explode(F.sequence(F.lit(1), F.col("kept"))).alias("__copy")).drop("__copy")
    folder = f"{root}/{unique_name('repaired')}"
    catalog.append_parquet(once, folder, PARTITION_COLUMNS, mode="errorifexists")
    catalog.switch_partitions(spark, table, folder, [{c: r[c] for c in PARTITION_COLUMNS} for r in repaired])
    for r in repaired:
        log.info("load date %s: %d runs, %d rows removed", r["source_date"], r["runs"], r["n_removed"])
    return report
