"""Conforming and cleaning: load-date stamps, mappings, renames, placeholders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.schema import SENTINEL


def _date_column(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of if isinstance(as_of, dt.date) else str(as_of)).cast("date")


def stamp_load_date(df: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Add ``source_date`` (yyyy-MM-dd) and int ``year``, ``month``, ``day``.

    One date stamps the whole run: ``current_date()`` is evaluated once per
    query, so a run that crosses midnight still writes a single partition.
    """
    d = _date_column(as_of)
    return df.withColumns(
        {
            "source_date": F.date_format(d, "yyyy-MM-dd"),
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
        }
    )


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast by ``(source, target, target type)`` triples.

    Unlisted columns are dropped. A value that does not cast becomes null.
    Source names are matched as written (spaces allowed).
    """
    cols = []
    for source, target, target_type in mappings:
        c = F.col(f"`{source}`")
        current = df.schema[source].dataType if source in df.columns else None
        if current is None or current.simpleString() != target_type:
            c = c.try_cast(target_type)
        cols.append(c.alias(target))
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``old -> new``; absent names are ignored."""
    present = {old: new for old, new in names.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _sentinel_for(dtype: T.DataType, sentinel: str) -> Column:
    return F.lit(sentinel).try_cast(dtype) if not isinstance(dtype, T.StringType) else F.lit(sentinel)


def replace_sentinel(
    df: DataFrame,
    columns: Iterable[str],
    value: str | None = None,
    sentinel: str = SENTINEL,
) -> DataFrame:
    """Replace values exactly equal to ``sentinel`` by ``value`` (null by default).

    The sentinel is cast to each column's type first, so a numeric ``-1`` is
    matched too and no column changes type. Null stays null.
    """
    updates = {}
    for name in columns:
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        hit = F.col(name) == _sentinel_for(dtype, sentinel)
        replacement = F.lit(value).try_cast(dtype) if value is not None else F.lit(None).cast(dtype)
        updates[name] = F.when(hit, replacement).otherwise(F.col(name))
    return df.withColumns(updates) if updates else df


ROW_DIGEST = "__row_digest"


def with_row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the SHA-256 digest of the whole row, equal only for rows equal in every column (or in ``columns``).

    Each value is written with its length before it, and null as a dash, so
    null differs from the empty string and no two rows read alike.
    """
    values = [F.col(f"`{c}`").cast("string") for c in columns or df.columns]
    row = F.concat(*[F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values])
    return df.withColumn(ROW_DIGEST, F.unhex(F.sha2(row, 256)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per digest of :func:`with_row_digest`, without the digest.

    Columns derived from long texts before this step travel instead of the
    texts: Spark drops every column that no later step reads from the shuffle.
    Repeats are combined in each task before anything is sent.
    """
    return df.dropDuplicates([ROW_DIGEST]).drop(ROW_DIGEST)
