"""Helpers shared by the corpus operators: staged tables and size-checked joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.sources.workspace import new_work_dir

#: Rows of one or two 64-bit columns that a broadcast may hold (about 16 MB).
BROADCAST_ROWS = 500_000


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and return a scan of it.

    Later steps read the files instead of recomputing ``df``, and lost
    executors cost only the tasks that they ran.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else unchanged.

    ``df`` should be a staged table, since its rows are counted here.
    """
    return F.broadcast(df) if df.count() <= rows else df


def without_ids(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in the one-column staged table ``dropped``."""
    ids = dropped.toDF("__dropped_id")
    return docs.join(small(ids), docs[id_col] == ids["__dropped_id"], "left_anti")


def numbered(df: DataFrame, order: Sequence[str], label: str = "numbered") -> DataFrame:
    """``df``, written once, with ``number``: each row's place from 0 in the order of ``order``.

    Rows are range-partitioned and sorted; only the row count of each partition
    is summed up, so no task holds them all.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    # The generated id is the partition number in the upper bits and the row's
    # place in the partition in the lower 33.
    staged = write_once(ranged.withColumn("__at", F.monotonically_increasing_id()), label)
    part = F.shiftright("__at", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = offsets.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    # Offsets has one row per partition, so its size is bounded by a setting.
    placed = staged.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    place = F.col("__at").bitwiseAND((1 << 33) - 1) + F.col("__before")
    return placed.withColumn("number", place).drop("__at", "__part", "__before")
