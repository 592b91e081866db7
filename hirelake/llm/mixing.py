"""Mix sources of a corpus to target weights by repeating and sampling documents.

Word counts are summed per source, weights turn into a target size for every
source, and target / size is the rate at which each of its documents is
emitted: floor(rate) copies, plus one more with probability equal to the
fraction, drawn from a seeded hash of the document's id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.staging import small, write_once

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Per source: ``source_size`` and ``target`` size.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, take ``weights`` in turn. Together the targets equal all sizes; no
    target exceeds ``most`` times its source's size, and what a source cannot
    take is shared by the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    weighted = totals.select("source", "source_size", weight.alias("weight"), (F.lit(most) * F.col("source_size")).alias("cap"))
    # Sources reach their caps in the order of cap / weight. With the first k of
    # them capped, the others share the rest at `level` words per unit of
    # weight; the right k is the first whose next source stays below its cap.
    everyone = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rest = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = weighted.withColumn("own_level", rest / open_weight)
    fits = F.when(F.col("own_level") * F.col("weight") <= F.col("cap"), F.col("own_level"))
    level = F.min_by(fits, F.when(fits.isNotNull(), F.col("cap") / F.col("weight"))).over(everyone)
    return shared.withColumn("level", level).select(
        "source",
        "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap").cast("double"))).alias(
            "target"
        ),
    )


def copies_to_emit(key: Column, rate: Column, seed: Column) -> Column:
    """floor(rate), plus 1 with probability equal to the fraction, fixed by ``key`` and ``seed``."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("int")


def mixing_plan(sizes: DataFrame, weights: Sequence[float], most: int, seed: int, trials: int = 32) -> DataFrame:
    """Per source: ``of`` (the source), ``source_size``, ``target``, ``rate`` and ``draw_seed``.

    ``sizes`` is a staged table of ``id``, ``source`` and ``size``. In a source
    of few or very unequal documents one set of draws can land far from the
    target. Of ``trials`` seeds, each source takes the one whose draws come
    nearest to it.
    """
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
    targets = write_once(
        source_targets(sizes, weights, most)
        .withColumnRenamed("source", "of")
        .withColumn("rate", F.coalesce(rate, F.lit(0.0))),
        "source-targets",
    )
    seeds = range(seed, seed + trials)
    taken = [F.sum(F.col("size") * copies_to_emit(F.col("id"), F.col("rate"), F.lit(s))).alias(f"taken_{s}") for s in seeds]
    tried = sizes.join(small(targets), F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("rate").alias("rate"), *taken
    )
    misses = [F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in seeds]
    plan = tried.select("of", "source_size", "target", "rate", F.array_min(F.array(*misses))["seed"].alias("draw_seed"))
    return write_once(plan, "mixing-plan")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    words = word_count(F.col(text_col)).alias("size")
    return write_once(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words), "word-counts")


def mixture(
    docs: DataFrame,
    weights: Sequence[float],
    most: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document enters the mix.

    Output, one row per input row: ``id``, ``size`` in words, ``source_size``,
    ``target`` (both of its source) and ``copies``. Null texts have size 0, null
    is a source of its own, a source without words has target 0, and rows that
    repeat an id share its draw. An empty table gives no rows.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    plan = mixing_plan(sizes, weights, most, seed)
    copies = copies_to_emit(F.col("id"), F.col("rate"), F.col("draw_seed"))
    return sizes.join(small(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    most: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: every document as often as :func:`mixture` says, columns unchanged."""
    plan = mixing_plan(_sizes(docs, id_col, text_col, source_col), weights, most, seed).select(
        F.col("of").alias("__of"), F.col("rate").alias("__rate"), F.col("draw_seed").alias("__draw_seed")
    )
    copies = copies_to_emit(docs[id_col], F.col("__rate"), F.col("__draw_seed"))
    emitted = docs.join(small(plan), docs[source_col].eqNullSafe(plan["__of"])).where(copies > 0)
    return emitted.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies))).select(*[F.col(f"`{c}`") for c in docs.columns])
