"""Texts that nearly repeat an earlier text, found without listing all pairs.

MinHash bands put similar texts into common buckets. A bucket is never joined
with itself: in each pass every member is compared with the bucket's earliest
text only, so a pass costs one comparison per member, however crowded the
bucket is.

That misses nothing, because Jaccard distance is a metric. A member close to
the earliest text can leave the bucket: whoever is very close to that member is
close to the earliest text as well, and has just been compared with it. Members
further away go on to the next pass in smaller buckets, split by one more
MinHash value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import text
from hirelake.operators.text_mining import band_buckets, minhash_signature, shingle_set
from hirelake.sources.workspace import shared_root

BANDS, ROWS = 8, 4
# Each split parts a pair of similarity 0.9 in a band with probability 0.1. After
# six, all eight bands have lost it in 3% of cases.
SPLITS = 6
# Percent. Pairs from SURE on are found, pairs below SIMILAR never count.
SURE, SIMILAR = 90, 70


def later_copies(docs: DataFrame, id_col: str, text_col: str, order: Sequence[str]) -> DataFrame:
    """Ids of ``docs`` whose text nearly repeats that of an earlier row.

    Rows are ordered by the columns ``order`` (nulls last), then by id. Texts are
    compared by the Jaccard similarity of their sets of five consecutive words. A
    row with an earlier one of similarity 0.9 or more is found with a probability
    of at least 0.95, a row with none of 0.7 or more is never returned. Rows with
    fewer than five words or a null text match nothing. Ids must be unique.
    """
    shared_root(docs.sparkSession)
    place = F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))], F.col(id_col).alias("id"))
    rows = (
        docs.select(place.alias("place"), text.tokens(text_col).alias("words"))
        .select("place", shingle_set(F.col("words")).alias("shingles"))
        .withColumn("print", F.struct(F.xxhash64("shingles"), F.hash("shingles"), F.size("shingles")))
        .checkpoint()
        # Only now, as Spark would hash the words once more for an earlier filter.
        .where(F.col("shingles").isNotNull())
    )
    # Equal sets are compared once; all but their earliest row are copies.
    sets = rows.groupBy("print").agg(F.min("place").alias("place"), F.first("shingles").alias("shingles"))
    sets = sets.select("place", "shingles").checkpoint()
    found = rows.join(sets.select("place"), "place", "left_anti").select("place")

    buckets = band_buckets(sets, ["place"], "shingles", BANDS, ROWS)
    members = buckets.select("place", F.lit(True).alias("open"), "band", "bucket").checkpoint()
    turn = 0
    while True:
        compared = _compare_with_earliest(members, sets, turn).checkpoint()
        if compared.isEmpty():
            return found.select(F.col("place.id").alias(id_col))
        copies = compared.where("open AND similar").select("place").distinct()
        found = found.unionByName(copies)
        left = compared.where("NOT close").join(copies.withColumn("copy", F.lit(True)), "place", "left")
        members = left.select("place", (F.col("open") & F.col("copy").isNull()).alias("open"), "band", "bucket")
        turn += 1


def _compare_with_earliest(members: DataFrame, sets: DataFrame, turn: int) -> DataFrame:
    """Every member but the earliest of its bucket, compared with the earliest.

    Buckets whose members are all known as copies are left out. A large bucket is
    joined with a single row, so Spark can split it over tasks.
    """
    heads = (
        members.groupBy("band", "bucket")
        .agg(F.min("place").alias("head"), F.max(F.struct("open", "place")).alias("last_open"))
        .where(F.col("last_open.open") & (F.col("last_open.place") > F.col("head")))
        .select("band", "bucket", "head")
    )
    pairs = members.join(heads, ["band", "bucket"]).where(F.col("place") > F.col("head"))
    common = F.size(F.array_intersect("shingles", "head_shingles"))
    checked = (
        pairs.select("place", "head")
        .distinct()
        .join(sets, "place")
        .join(sets.select(F.col("place").alias("head"), F.col("shingles").alias("head_shingles")), "head")
        .select("place", "head", "shingles", common.alias("common"), F.size("head_shingles").alias("head_size"))
    )
    either = F.size("shingles") + F.col("head_size") - F.col("common")
    split = F.lit(None).cast("array<bigint>")
    bucket = F.col("bucket")
    if turn < SPLITS:
        split = minhash_signature(F.col("shingles"), BANDS, first_seed=BANDS * (ROWS + turn))
        bucket = F.xxhash64("bucket", F.get("split", F.col("band")))
    checked = checked.select(
        "place",
        "head",
        (100 * F.col("common") >= SIMILAR * either).alias("similar"),
        (100 * F.col("common") >= (SIMILAR + 100 - SURE) * either).alias("close"),
        split.alias("split"),
    )
    return pairs.join(checked, ["place", "head"]).select(
        "place", "open", "similar", "close", "band", bucket.alias("bucket")
    )
