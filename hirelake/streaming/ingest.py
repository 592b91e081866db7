"""Incremental staging: stage only landed files no earlier run has committed.

The landing folder is read as a CSV file stream. Structured Streaming records
every file it has taken in the checkpoint, so a rerun stages only new files.
Batches are appended to the same catalog table that batch staging writes. Rows
carry the id of their batch; when a stopped run resumes with a batch that was
already begun, the rows it had left are taken out before the batch is written
again. A file is known by its path: a re-delivered copy under a new name is a
new file.

Headers differ between files, so the stream reads header lines as rows and
maps cells to names per file. CSV files with multi-line records are never
split, so each file is read whole, in order, by one task: the first row a
task sees for a file is that file's header, which names the rows after it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.plans.jobs import conform_staged
from hirelake.schema import EXPECTED_HEADER, LOAD_ID, PARTITION_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA
from hirelake.sources import catalog
from hirelake.sources.csv import CSV_DIALECT, _qualified_root, _relative, cell_names, column_name, landed_file_headers
from hirelake.streaming.batches import batch_limit


def _mapped_schema(expected: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("source_file", T.StringType())]
        + [T.StructField(column_name(n), T.StringType()) for n in expected]
    )


def name_cells(df: DataFrame, root: str, expected: Sequence[str] = EXPECTED_HEADER) -> DataFrame:
    """Map header-less CSV rows (``path`` and cells) to named columns per file.

    The last cell is one more than any known header has; a header that fills it
    belongs to a wider file that landed later, and the run has to start again.
    """
    out_schema = _mapped_schema(expected)
    names_out = [column_name(n) for n in expected]
    qualified = root

    def remap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        headers: dict[str, dict[str, int]] = {}
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                path = r[0]
                cells = list(r[1:])
                if path not in headers:
                    if cells[-1] is not None:
                        raise ValueError(f"{path}: landed after this run had read the headers; run again")
                    names = cell_names(cells)
                    headers[path] = {n: names.index(n) for n in set(names)}
                    continue
                pos = headers[path]
                row = [_relative(path, qualified)]
                for n in expected:
                    i = pos.get(n)
                    v = cells[i] if i is not None and i < len(cells) else None
                    row.append(None if v is None or v == "" else v)
                out.append(row)
            yield pd.DataFrame(out, columns=["source_file"] + names_out)

    return df.mapInPandas(remap, out_schema)


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed CSV files as a stream of named string columns, oldest files first."""
    widest = landed_file_headers(spark, landing_dir).agg(F.max(F.size("names"))).first()[0] or 0
    width = max(widest, len(EXPECTED_HEADER)) + 1
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.readStream.schema(cells)
        .options(header=False, **CSV_DIALECT)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .options(**batch_limit(files_per_batch))
        .csv(landing_dir)
    )
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    framed = raw.select(path.alias("path"), *[F.col(f"c{i}") for i in range(width)])
    return name_cells(framed, _qualified_root(spark, landing_dir))


def _settle_batch(spark: SparkSession, table: str, stream: str, load: str, day: dt.date) -> None:
    """Take out what an earlier, stopped attempt at batch ``load`` left in ``table``.

    Every attempt first notes its batch and load date in a table property, so
    only a repeated batch looks for rows, and only in that date's partition.
    """
    noted = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(stream, "")
    batch, _, earlier = noted.partition(" ")
    if batch == load:
        catalog.remove_from_partition(table, F.col(LOAD_ID) == load, _partition(dt.date.fromisoformat(earlier)), spark)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{stream}' = '{load} {day}')")


def _partition(day: dt.date) -> dict[str, int]:
    return {"year": day.year, "month": day.month, "day": day.day}


def stage_new_files(
    spark: SparkSession,
    landing_dir: str,
    staged_dir: str,
    table: str,
    checkpoint: str,
    as_of: dt.date | str | None = None,
    files_per_batch: int | None = None,
    quarantine: DataFrame | None = None,
) -> DataFrame:
    """Append every landed file that no earlier run committed to the staged table.

    Rows are stamped with this run's ``as_of``. Runs until the files present at
    the start are staged, then stops, and returns the table. Batch staging,
    compaction and reloads work on the same table. ``quarantine`` lists, as
    ``file_path``, files to leave out; they count as seen, so a mended file has
    to land under a new name.
    """
    day = dt.date.fromisoformat(str(as_of)) if as_of else spark.sql("SELECT current_date()").first()[0]
    schema = T.StructType([*STAGED_SCHEMA.fields, T.StructField(LOAD_ID, T.StringType())])
    catalog.publish_table(spark, table, staged_dir, schema, PARTITION_COLUMNS)
    stream = "staging." + hashlib.sha256(_qualified_root(spark, checkpoint).encode()).hexdigest()[:16]

    def append(batch: DataFrame, number: int) -> None:
        load = f"{stream}.{number}"
        if quarantine is not None:
            batch = batch.join(quarantine.select(F.col("file_path").alias("source_file")), "source_file", "left_anti")
        _settle_batch(spark, table, stream, load, day)
        catalog.append_rows(conform_staged(batch, day).withColumn(LOAD_ID, F.lit(load)), table)

    query = (
        landing_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The stream wrote through a session of its own.
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*STAGED_COLUMNS)
