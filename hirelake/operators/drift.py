"""How far the values of columns move from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.sources.workspace import shared_root


def value_drift(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Per column and period: how its values' shares differ from the period before.

    Output: ``column_name``, the period, ``previous`` (the latest earlier period
    with rows), ``n_rows``, ``drift`` and ``unseen_share``. Drift is the total
    variation distance: 0 for equal shares, 1 for no common value. The unseen
    share is that of rows whose value the previous period lacks. Null is a value
    of its own; the first period has no row, and rows without a period are left
    out. All columns must be strings.
    """
    shared_root(df.sparkSession)
    # Long texts are only told apart, so their digests travel instead.
    fields = [
        F.struct(F.lit(c).alias("column_name"), F.when(F.length(c) > 64, F.sha2(c, 256)).otherwise(F.col(c)).alias("value"))
        for c in columns
    ]
    values = df.where(F.col(period).isNotNull()).select(F.col(period).alias("period"), F.inline(F.array(*fields)))
    counts = values.groupBy("column_name", "period", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    # One row per period: few enough for one task, whatever the number of rows.
    in_time = Window.orderBy("period")
    totals = counts.where(F.col("column_name") == columns[0]).groupBy("period").agg(F.sum("n").alias("n_rows"))
    periods = totals.select(
        "period",
        "n_rows",
        F.lag("period").over(in_time).alias("previous"),
        F.lag("n_rows").over(in_time).alias("n_previous"),
    ).where(F.col("previous").isNotNull())

    # Every count stands for its own period and for the one that follows.
    after = periods.select(F.col("previous").alias("period"), F.col("period").alias("next"))
    own = counts.select("column_name", "period", "value", F.col("n").alias("now"), F.lit(0).alias("before"))
    earlier = counts.join(after, "period").select(
        "column_name", F.col("next").alias("period"), "value", F.lit(0).alias("now"), F.col("n").alias("before")
    )
    both = own.unionByName(earlier).groupBy("column_name", "period", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    def product(a: str, b: str) -> F.Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    # Whole numbers until the last division, so that the order of rows has no effect.
    moved = F.sum(F.abs(product("now", "n_previous") - product("before", "n_rows"))).cast("double")
    unseen = F.sum(F.when(F.col("before") == 0, F.col("now")).otherwise(0))
    return (
        both.join(periods, "period")
        .groupBy("column_name", "period", "previous", "n_rows", "n_previous")
        .agg(moved.alias("moved"), unseen.alias("unseen"))
        .select(
            "column_name",
            F.col("period").alias(period),
            "previous",
            "n_rows",
            (F.col("moved") / (2.0 * F.col("n_rows") * F.col("n_previous"))).alias("drift"),
            (F.col("unseen") / F.col("n_rows")).alias("unseen_share"),
        )
    )
