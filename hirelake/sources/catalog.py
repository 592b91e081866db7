"""Catalog tables over written Parquet folders.

Tables are external: the catalog holds the schema, the location and (for
partitioned tables) the partitions; the files stay where the job wrote them.
A later, wider write adds its new columns to the catalog schema first, so
rows written earlier read the new columns as null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.sources.workspace import new_work_dir, unique_name


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the table's database when the name is qualified."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def publish_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or update external Parquet table ``table`` at ``path``.

    On first use the table is created with ``schema`` and the partitions found
    under ``path`` are registered; later calls add the columns ``schema`` has
    and the table lacks. From then on the catalog alone says which partitions
    exist and where: rows are added with :func:`append_rows`, so a dropped
    partition stays dropped and a compacted one keeps its new files.
    """
    ensure_database(spark, table)
    name = _quote(table)
    created = not spark.catalog.tableExists(table)
    if created:
        parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet OPTIONS (compression 'snappy'){parts} LOCATION '{path}'"
        )
    else:
        known = {f.name.lower() for f in spark.table(table).schema.fields}
        extra = [f for f in schema.fields if f.name.lower() not in known]
        if extra:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(T.StructType(extra))})")
    if created and partition_by and _exists(spark, path):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to a catalog table, each row where its partition's files lie.

    Only partitions that receive rows are registered; no folder is scanned.
    Columns that the table has and ``df`` lacks are null in the new rows.
    """
    fields = df.sparkSession.table(table).schema.fields
    values = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    df.select(*values).write.insertInto(table)


def replace_partition(df: DataFrame, table: str, partition: Mapping[str, int]) -> None:
    """Make the rows of ``df`` the only ones of one partition; without rows it is left empty."""
    values = [c for c in df.sparkSession.table(table).columns if c not in partition]
    spec = ", ".join(f"`{c}` = {v}" for c, v in partition.items())
    columns = ", ".join(f"`{c}`" if c in df.columns else "NULL" for c in values)
    df.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({spec}) SELECT {columns} FROM {{rows}}", rows=df
    )


def remove_from_partition(table: str, rows: Column, partition: Mapping[str, int], spark: SparkSession) -> None:
    """Take the rows that satisfy ``rows`` out of one partition; without such rows nothing is written."""
    inside = reduce(and_, [F.col(c) == v for c, v in partition.items()])
    content = spark.table(table).where(inside)
    if content.where(rows).isEmpty():
        return
    # A partition cannot be overwritten while it is read, so the rest is set aside first.
    aside = new_work_dir(spark, "kept-rows")
    content.where(~F.coalesce(rows, F.lit(False))).write.parquet(aside)
    replace_partition(spark.read.schema(content.schema).parquet(aside), table, partition)


def switch_partitions(spark: SparkSession, table: str, folder: str, partitions: Sequence[Mapping[str, int | str]]) -> None:
    """Make the files that were written below ``folder`` the only ones of ``partitions``.

    Each partition is switched as a whole: a reader sees its old files or its
    new ones, never both. Values are plain numbers or dates. Old files are left
    to the owner's clean-up.
    """
    name = _quote(table)
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for values in partitions:
        spec = ", ".join(f"`{c}` = '{v}'" for c, v in values.items())
        part = "/".join(f"{c}={v}" for c, v in values.items())
        if part in known:
            spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{folder}/{part}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD PARTITION ({spec}) LOCATION '{folder}/{part}'")
    spark.catalog.refreshTable(table)


def partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The partitions of ``table`` that the catalog knows; values are plain numbers or dates."""
    shown = spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()
    return [dict(part.split("=", 1) for part in r[0].split("/")) for r in shown]


def drop_partitions(spark: SparkSession, table: str, gone: Sequence[Mapping[str, int | str]]) -> None:
    """Take whole partitions out of ``table``; their files are left to the owner's clean-up."""
    for values in gone:
        spec = ", ".join(f"`{c}` = '{v}'" for c, v in values.items())
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(table)


def replace_partitioned(df: DataFrame, table: str, root: str, partition_by: Sequence[str]) -> None:
    """Make the rows of ``df`` the only ones of a partitioned table.

    They are written to a new folder below ``root``; then the table's partitions
    are switched to it one by one, and those without rows are dropped.
    """
    spark = df.sparkSession
    folder = f"{root}/{unique_name('version')}"
    append_parquet(df, folder, partition_by, mode="errorifexists")
    publish_table(spark, table, folder, df.schema, partition_by)
    written = spark.read.schema(df.schema).parquet(folder).select(*partition_by).distinct().collect()
    fresh = [{c: str(r[c]) for c in partition_by} for r in written]
    switch_partitions(spark, table, folder, fresh)
    drop_partitions(spark, table, [p for p in partitions(spark, table) if p not in fresh])


def replace_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Make the rows of ``df`` the only ones of an unpartitioned table and return the table.

    They are written to a new folder below ``root``, to which the table is then
    switched: readers find the old rows or the new ones, never a mixture, and
    ``df`` may read the table itself. Older folders are left to the owner's
    clean-up.
    """
    spark = df.sparkSession
    folder = f"{root}/{unique_name('version')}"
    append_parquet(df, folder, mode="errorifexists")
    known = spark.catalog.tableExists(table)
    publish_table(spark, table, folder, df.schema)
    if known:
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    return spark.table(table).select(*df.columns)


def append_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "append"
) -> None:
    """Write Snappy Parquet, optionally partitioned (``mode`` as in Spark)."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
