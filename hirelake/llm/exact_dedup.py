"""Exact duplicates found through minimal perfect hashing of the digests seen before.

Texts are compared by SHA-256 digest. The distinct digests of the history are
spread over shards of a few thousand keys; each shard gets a minimal perfect
hash function, which numbers its digests 0..n-1 without storing them as keys,
and a slot table with the full digest, the id of the row that stays and the
size of the group. A digest that arrives later is sent to its slot and compared
with all 32 bytes there: equal bytes make it a repeat, anything else is new and
is grouped with the other new digests.

Copies are counted per digest before any digest moves, so a text that holds a
third of all rows reaches a shard as a single row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.staging import BROADCAST_ROWS, small, write_once

SHARD_KEYS = 4096
#: Stands for the id of groups whose ids are all null; any real id is larger.
NO_ID = -(2**63)
INDEX_SCHEMA = "shard bigint, level_sizes array<bigint>, occupied binary, digests binary, winners binary, members binary"


def _words(digests: pd.Series) -> np.ndarray:
    """32-byte digests as rows of four unsigned 64-bit words."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def _position(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of every key in the bit array of ``level``; each level mixes the words anew."""
    with np.errstate(over="ignore"):
        mixed = words[:, level % 4] + np.uint64(level + 1) * (words[:, (level + 1) % 4] | np.uint64(1))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)


def build_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Minimal perfect hash function of distinct keys: level sizes and occupied bits.

    Keys alone at their place in a level stay there; colliding keys move on to
    the next level. A key's slot is the number of occupied places before its own.
    """
    sizes, levels, left = [], [], words
    while len(left):
        size = 2 * len(left)
        at = _position(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, dtype=bool)


def find_slots(words: np.ndarray, sizes: list[int], occupied: np.ndarray) -> np.ndarray:
    """Slot of every key, or -1 where no level has an occupied place for it."""
    rank = np.cumsum(occupied) - 1
    slots, open_keys, start = np.full(len(words), -1), np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = _position(words[open_keys], level, size) + start
        hit = occupied[at]
        slots[open_keys[hit]] = rank[at[hit]]
        open_keys, start = open_keys[~hit], start + size
    return slots


def _build_shard(groups: pd.DataFrame) -> pd.DataFrame:
    words = _words(groups["digest"])
    sizes, occupied = build_hash(words)
    order = np.argsort(find_slots(words, sizes, occupied))
    return pd.DataFrame(
        {
            "shard": groups["shard"].iloc[:1],
            "level_sizes": [sizes],
            "occupied": [np.packbits(occupied).tobytes()],
            "digests": [words[order].tobytes()],
            "winners": [groups["winner"].to_numpy("<i8")[order].tobytes()],
            "members": [groups["members"].to_numpy("<i8")[order].tobytes()],
        }
    )


def _merge_shard(index: pd.DataFrame, arrivals: pd.DataFrame) -> pd.DataFrame:
    """Groups of one shard after ``arrivals``: updated slots, then the new digests."""
    new_words = _words(arrivals["digest"])
    winner, members = arrivals["winner"].to_numpy("i8"), arrivals["members"].to_numpy("i8")
    if index.empty:
        return arrivals[["digest", "winner", "members"]]
    shard = index.iloc[0]
    sizes = [int(s) for s in shard["level_sizes"]]
    occupied = np.unpackbits(np.frombuffer(shard["occupied"], "u1"), count=sum(sizes)).astype(bool)
    slot_words = np.frombuffer(shard["digests"], "<u8").reshape(-1, 4)
    slot_winner = np.frombuffer(shard["winners"], "<i8").copy()
    slot_members = np.frombuffer(shard["members"], "<i8").copy()
    slots = find_slots(new_words, sizes, occupied)
    repeat = (slots >= 0) & (slot_words[slots] == new_words).all(axis=1)
    at = slots[repeat]
    slot_winner[at] = np.maximum(slot_winner[at], winner[repeat])
    slot_members[at] += members[repeat]
    words = np.concatenate([slot_words, new_words[~repeat]])
    return pd.DataFrame(
        {
            "digest": [w.tobytes() for w in words],
            "winner": np.concatenate([slot_winner, winner[~repeat]]),
            "members": np.concatenate([slot_members, members[~repeat]]),
        }
    )


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and 32-byte SHA-256 ``digest`` of every row's whole text; null counts as empty."""
    return docs.select(F.col(id_col).alias("id"), _digest(text_col).alias("digest"))


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest id, or ``NO_ID``, and the number of rows."""
    return digests.groupBy("digest").agg(F.coalesce(F.max("id"), F.lit(NO_ID)).alias("winner"), F.count(F.lit(1)).alias("members"))


def _sharded(shards: int) -> Callable[[DataFrame], DataFrame]:
    return lambda groups: groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Perfect-hash index of distinct digests, one row per shard."""
    return groups.transform(_sharded(shards)).groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA)


def merge_groups(index: DataFrame, arrivals: DataFrame, shards: int) -> DataFrame:
    """Digest groups of history and ``arrivals`` together, found by looking arrivals up in ``index``."""
    return (
        index.groupBy("shard")
        .cogroup(arrivals.transform(_sharded(shards)).groupBy("shard"))
        .applyInPandas(_merge_shard, "digest binary, winner bigint, members bigint")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows with identical texts; the row with the largest id of each group stays.

    The lower half of the id range is the history that gets indexed, the upper
    half arrives after it. Output, one row per input row: ``id``, ``digest``,
    ``keep_id``, ``group_size`` and ``kept``.

    Null texts equal empty ones. Rows that repeat an id and its text count as
    members of one group, and all rows with the winning id are kept. Rows with a
    null id are never kept unless their whole group has none. An empty table
    gives no rows. Other columns are not read.
    """
    digests = write_once(text_digests(docs, id_col, text_col), "digests")
    ends = digests.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    middle = 0 if ends["lo"] is None else (ends["lo"] + ends["hi"]) // 2
    is_history = F.coalesce(F.col("id") <= F.lit(middle), F.lit(True))
    history = write_once(digest_groups(digests.where(is_history)), "digest-history")
    arrivals = write_once(digest_groups(digests.where(~is_history)), "digest-arrivals")
    # Uneven ids can leave either side nearly empty, so both decide on the shards.
    shards = 1 + (history.count() + arrivals.count()) // SHARD_KEYS
    groups = merge_groups(build_index(history, shards), arrivals, shards)
    groups = groups.withColumn("winner", F.nullif("winner", F.lit(NO_ID)))
    return digests.join(groups, "digest").select(
        "id",
        "digest",
        F.col("winner").alias("keep_id"),
        F.col("members").alias("group_size"),
        F.col("id").eqNullSafe(F.col("winner")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of identical texts, all columns unchanged.

    Rows are told apart by id and text: another text under the id of a dropped
    copy stays. Where the id that stays repeats with its text, any one of these
    rows stays. Null texts equal empty ones, and an empty table gives no rows.
    """
    rows = exact_duplicates(docs, id_col, text_col).groupBy("id", "digest")
    rows = rows.agg(F.max("kept").alias("__kept"), F.count(F.lit(1)).alias("__rows")).where("NOT __kept OR __rows > 1")
    touched = write_once(rows.withColumnsRenamed({"id": "__id", "digest": "__digest"}).drop("__rows"), "repeats")
    same = docs[id_col].eqNullSafe(F.col("__id")) & (_digest(text_col) == F.col("__digest"))
    # A digest takes as much room as four ids.
    single = docs.join(small(touched, BROADCAST_ROWS // 4), same, "left_anti")
    again = touched.where("__kept")
    if again.isEmpty():
        return single
    repeated = docs.join(small(again, BROADCAST_ROWS // 4), same, "left_semi").withColumn("__text", _digest(text_col))
    return single.unionByName(repeated.dropDuplicates([id_col, "__text"]).drop("__text"))
