"""What changed between two states of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other values.

    Adds ``change_type`` (``insert`` or ``update``) and ``changed_columns``, the
    names of the differing columns in the order of ``new`` (empty for inserts).
    Null equals null. ``key`` is unique in both tables and never null. Replacing
    rows of ``old`` by key with the result gives ``new``, unless rows were deleted.
    """
    others = [c for c in new.columns if c != key]
    before = old.select(F.col(key).alias("__key"), F.struct(*others).alias("__old"))
    inserted = F.col("__key").isNull()
    differing = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("__old")[c]), F.lit(c)) for c in others])
    changed = F.when(inserted, F.array().cast("array<string>")).otherwise(F.filter(differing, lambda c: c.isNotNull()))
    return (
        new.join(before, new[key] == before["__key"], "left")
        .select(F.when(inserted, "insert").otherwise("update").alias("change_type"), changed.alias("changed_columns"), *new.columns)
        .where((F.col("change_type") == "insert") | (F.size("changed_columns") > 0))
    )
