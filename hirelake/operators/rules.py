"""Association rules: which items come once others are there."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.sources.workspace import new_work_dir


def association_rules(baskets: DataFrame, items: str, percent: int = 5, at_least: int = 2) -> DataFrame:
    """One rule for every frequent set of two or more items and each item in it.

    A set is frequent if at least ``percent`` of all baskets, and ``at_least`` of
    them, hold all its items. ``items`` is an array without repeats; empty
    baskets count too. Sets of any size are found by FP-growth, which deals the
    baskets out by item, so no task needs them all.

    Output: ``antecedent`` (sorted), ``consequent``, ``n_antecedent``, ``n_both``,
    ``confidence`` and ``lift``.
    """
    spark = baskets.sparkSession
    folder = new_work_dir(spark, "frequent-sets")
    total = baskets.count()
    needed = max(at_least, -(-total * percent // 100))
    # Half a basket less keeps rounding from asking for one more.
    growth = FPGrowth(itemsCol=items, minSupport=min((needed - 0.5) / max(total, 1), 1.0))
    sets = growth.fit(baskets).freqItemsets.where(F.col("freq") >= needed)
    sets.select(F.sort_array("items").alias("items"), "freq").write.parquet(folder)
    sets = spark.read.schema("items array<string>, freq bigint").parquet(folder)

    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_both"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_except("items", F.array("consequent")))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("__alone"))
    confidence = F.col("n_both") / F.col("n_antecedent")
    return (
        rules.join(antecedents, "antecedent")
        .join(singles, "consequent")
        .select(
            "antecedent",
            "consequent",
            "n_antecedent",
            "n_both",
            confidence.alias("confidence"),
            (confidence / (F.col("__alone") / F.lit(total))).alias("lift"),
        )
    )
