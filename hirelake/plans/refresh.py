"""The scheduled daily entry point: stage new files, rebuild the enriched table.

A run is recorded as committed in the run log only after both steps finish.
Staging is incremental (its checkpoint knows which files are in), and the
enriched table is rebuilt from the whole staged table and replaces the
previous output, so a stopped run is completed by simply running again and
repeated runs never duplicate output rows.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.jobs import rebuild_enriched
from hirelake.streaming.ingest import stage_new_files


def daily_refresh(
    spark: SparkSession,
    job_name: str,
    as_of: dt.date | str,
    landing_dir: str,
    state_dir: str,
    staged_table: str,
    output_table: str,
) -> DataFrame:
    """Stage newly landed files for ``as_of``, then rebuild the enriched output.

    ``state_dir`` holds the staged folder, the enriched folder, the staging
    checkpoint and the run log. Returns the enriched table.
    """
    stage_new_files(spark, landing_dir, f"{state_dir}/staged", staged_table, f"{state_dir}/checkpoints/staging", as_of)
    result = rebuild_enriched(spark, staged_table, f"{state_dir}/enriched", output_table)
    runs = spark.createDataFrame(
        [(job_name, str(as_of))], "job_name string, as_of string"
    ).withColumn("committed_at", F.current_timestamp())
    runs.write.mode("append").parquet(f"{state_dir}/runs")
    return result


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point for a scheduler (spark-submit -m style)."""
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--JOB_NAME", required=True)
    p.add_argument("--as-of", default=dt.date.today().isoformat())
    p.add_argument("--landing", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--staged-table", default="postings.staged_postings")
    p.add_argument("--output-table", default="postings.enriched_postings")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(a.JOB_NAME).getOrCreate()
    daily_refresh(spark, a.JOB_NAME, a.as_of, a.landing, a.state, a.staged_table, a.output_table)


if __name__ == "__main__":
    main()
