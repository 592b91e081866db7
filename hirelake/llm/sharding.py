"""Contiguous shards of nearly equal byte size, cut from global prefix sums.

Rows are put in one global order (by text digest, then id), so equal texts lie
side by side. Each range partition sums its bytes; the running total over those
few sums gives every partition its offset, and a window inside the partition
does the rest. Shards are cut where the global sum passes equal targets. Only
ids, sizes and digests are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.staging import write_once

#: Bytes that a stored record takes beside its text.
RECORD_BYTES = 8


def ordered_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, size, CRC-32 and its place and byte offset in the global order."""
    raw = F.col(text_col).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(raw), F.lit(0)) + RECORD_BYTES).cast("bigint").alias("size"),
        F.crc32(F.coalesce(raw, F.lit("").cast("binary"))).alias("crc"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"),
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(partitions, "digest", "crc", "id").sortWithinPartitions("digest", "crc", "id")
    # The generated id is the partition number in the upper bits and the row's
    # place in the partition in the lower 33.
    at = F.monotonically_increasing_id()
    staged = write_once(
        ranged.select("*", at.alias("at")).select(
            "*", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("place")
        ),
        "sizes",
    )
    totals = staged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # Offsets has one row per partition, so its size is bounded by a setting.
    return (
        staged.withColumn("through", F.sum("size").over(within))
        .join(F.broadcast(offsets), "part")
        .select(
            "id",
            "size",
            "crc",
            "digest",
            (F.col("rows_before") + F.col("place")).alias("position"),
            (F.col("bytes_before") + F.col("through") - F.col("size")).alias("start"),
        )
    )


def _cuts(placed: DataFrame, total: int, shards: int) -> list[int]:
    """Byte offsets at which shards 1, 2, ... begin.

    A cut falls on the edge of a group of equal texts that is nearest to its
    target, so copies stay together; a group larger than a whole shard is cut
    at the target itself.
    """
    targets = [total * k // shards for k in range(1, shards)]
    held = F.exists(
        F.array(*[F.lit(t).cast("bigint") for t in targets]),
        lambda t: (t >= F.col("start")) & (t < F.col("start") + F.col("size")),
    )
    # At most shards - 1 groups hold a target.
    hit = placed.where(held).select("digest", "crc").distinct()
    spans = (
        placed.join(F.broadcast(hit), ["digest", "crc"], "left_semi")
        .groupBy("digest", "crc")
        .agg(F.min("start").alias("lo"), F.max(F.col("start") + F.col("size")).alias("hi"))
        .collect()
    )
    cuts = []
    for target in targets:
        lo, hi = next((s["lo"], s["hi"]) for s in spans if s["lo"] <= target < s["hi"])
        cuts.append(target if (hi - lo) * shards > total else lo if target - lo <= hi - target else hi)
    return cuts


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` contiguous shards of nearly equal bytes.

    Output: ``id``, ``size`` (UTF-8 bytes of the text plus the record overhead;
    a null text has none), ``crc`` (CRC-32 of the text), ``shard`` and ``slot``
    (the row's place in its shard, from 0 without gaps). Equal texts share a
    shard unless their group is larger than one. With fewer rows than shards
    some shards stay empty; an empty table gives no rows. Repeated ids are
    separate rows. Other columns are not read.
    """
    placed = write_once(ordered_sizes(docs, id_col, text_col), "placed")
    total = placed.agg(F.sum("size")).first()[0]
    cuts = _cuts(placed, total, shards) if total and shards > 1 else []
    begins = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    sharded = placed.withColumn("shard", F.size(F.filter(begins, lambda c: c <= F.col("start"))))
    firsts = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        "id", "size", "crc", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
