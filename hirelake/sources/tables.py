"""Access to the posting tables kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; columns are pruned by Spark on use."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over more tasks when a scan has fewer partitions than cores.

    A Parquet file written as a single row group is read by a single task, and
    per-row text work (regular expressions over long descriptions) then runs
    on one core. A scan that already has at least ``min_partitions``
    partitions (default: the session's parallelism), as any large table
    does, is returned unchanged, so this adds no shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
