"""Merkle manifest of a corpus: one root digest, and for every row a proof against it.

Rows are the leaves of one tree per group, in order of their ids; the roots of
the groups are the leaves of a last tree. Where a leaf stands is read from
bitmaps of ids: each covers 32768 ids of a group, and a directory keeps the
number of rows before it, so a row's place is that number plus the bits set
below its own. Only ids and digests are shuffled, never texts.

Places cut a tree into blocks of 4096 slots. A task takes one block and reduces
it by four levels, so a tree of a billion leaves takes three steps, and a group
that holds most rows is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.staging import numbered, write_once

#: Children of a node, and levels that one task computes.
FAN = 8
DEPTH = 4
BLOCK = FAN**DEPTH

#: Ids that a bitmap covers, as Spark's bitmap functions have it.
SPAN = 32768

PATH = "array<struct<before:string,after:string>>"
NODES = "tree string, place bigint, digest string, nodes bigint"
PATHS = "tree string, place bigint, subroot string, root string, path " + PATH


def row_digest(values: Mapping[str, Column]) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text; a dash for null."""
    texts = [v.cast("string") for v in values.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a leaf's way to the root, in order."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda s: F.concat(s["before"], s["after"]))), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; any change of the leaf changes it."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _levels(digests: list[str], nodes: int) -> list[list[str]]:
    """A block's digests and the levels above them; its tree has ``nodes`` such digests in all."""
    levels = [digests]
    while nodes > 1 and len(levels) <= DEPTH:
        below = levels[-1]
        runs = ("".join(below[i : i + FAN]) for i in range(0, len(below), FAN))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
        nodes = -(-nodes // FAN)
    return levels


def _in_slots(block: pa.Table) -> pa.Table:
    return block.sort_by("place")


def _reduce_block(block: pa.Table) -> pa.Table:
    """The node that stands for a block one step up."""
    block = _in_slots(block)
    nodes = block["nodes"][0].as_py()
    top = _levels(block["digest"].to_pylist(), nodes)[-1][0]
    return pa.table(
        {
            "tree": block["tree"].slice(0, 1),
            "place": pa.array([block["place"][0].as_py() // BLOCK], pa.int64()),
            "digest": pa.array([top]),
            "nodes": pa.array([-(-nodes // BLOCK)], pa.int64()),
        }
    )


def _trace_block(block: pa.Table, above: pa.Table) -> pa.Table:
    """Every slot of a block with its siblings on the way to the root."""
    block = _in_slots(block)
    levels = _levels(block["digest"].to_pylist(), block["nodes"][0].as_py())
    sides = []
    for level in levels[:-1]:
        starts = [i - i % FAN for i in range(len(level))]
        sides.append([{"before": "".join(level[s:i]), "after": "".join(level[i + 1 : s + FAN])} for i, s in enumerate(starts)])
    rest = above["path"][0].as_py()
    paths = [[side[i // FAN**up] for up, side in enumerate(sides)] + rest for i in range(block.num_rows)]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table(
        {
            "tree": block["tree"],
            "place": block["place"],
            "subroot": pa.array(above["subroot"].to_pylist() * block.num_rows, pa.string()),
            "root": pa.array(above["root"].to_pylist() * block.num_rows, pa.string()),
            "path": pa.array(paths, kind),
        }
    )


def _steps_up(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and its reductions until every tree is one node."""
    steps = [nodes]
    while largest > 1:
        block = F.floor(F.col("place") / BLOCK)
        steps.append(write_once(steps[-1].groupBy("tree", block).applyInArrow(_reduce_block, NODES), "merkle-nodes"))
        largest = -(-largest // BLOCK)
    return steps


def _paths_down(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Paths of the nodes of the first step, from those of the last, ``tops``."""
    for nodes in reversed(steps[:-1]):
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK))
        tops = write_once(blocks.cogroup(tops.groupBy("tree", "place")).applyInArrow(_trace_block, PATHS), "merkle-paths")
    return tops


def leaf_places(leaves: DataFrame) -> DataFrame:
    """Add ``place``, a leaf's number in its ``tree`` in order of ``key``, and the tree's ``nodes``.

    Where a bitmap's ids repeat, its rows are numbered by a sort instead, equal
    ids in order of their digests.
    """
    leaves = leaves.withColumns({"span": F.floor(F.col("key") / SPAN), "bit": F.pmod("key", F.lit(SPAN))})
    maps = leaves.groupBy("tree", "span").agg(F.bitmap_construct_agg("bit").alias("bits"), F.count(F.lit(1)).alias("rows"))
    maps = write_once(maps.withColumn("unique", F.bitmap_count("bits") == F.col("rows")), "id-bitmaps")
    earlier = Window.partitionBy("tree").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    directory = maps.select("tree", "span", "unique", "rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    sizes = maps.groupBy("tree").agg(F.sum("rows").alias("nodes"))

    # The whole bytes below a bit are counted at once, then the bits of its own byte.
    byte = F.floor(F.col("bit") / 8).cast("int")
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = own.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int)) - 1"))
    rank = F.bitmap_count(F.substring("bits", F.lit(1), byte)) + F.bit_count(lower)
    columns = [c for c in leaves.columns if c not in ("span", "bit")]
    by_bits = leaves.join(maps.where("unique").select("tree", "span", "bits"), ["tree", "span"])
    placed = by_bits.select(*columns, "span", rank.cast("bigint").alias("rank"))
    if not maps.where("NOT unique").isEmpty():
        crowded = leaves.join(maps.where("NOT unique").select("tree", "span"), ["tree", "span"])
        in_order = numbered(crowded, ["tree", "span", "key", "digest"])
        first = in_order.groupBy("tree", "span").agg(F.min("number").alias("first"))
        placed = placed.unionByName(
            in_order.join(first, ["tree", "span"]).select(*columns, "span", (F.col("number") - F.col("first")).alias("rank"))
        )
    placed = placed.join(directory.select("tree", "span", "before"), ["tree", "span"]).join(sizes, "tree")
    return placed.select(*columns, (F.col("before") + F.col("rank")).alias("place"), "nodes")


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "lang",
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Digest, tree roots and proof of every row.

    Output: ``id``, ``group``, ``leaf`` (digest of ``columns``), ``subroot`` (of
    the group), ``root`` (of all groups, null first, then by their bytes),
    ``path`` (the siblings before and after at each level), and the columns of
    ``also``, which are computed from the row and travel along.

    Ids are integers; a null id counts as the lowest. Rows that share an id are
    leaves side by side in order of their digests. An empty table gives no
    rows. Columns of ``docs`` that are not named are not read.
    """
    also = dict(also or {})
    named = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(group_col).alias("group"),
        row_digest({c: F.col(c) for c in columns}).alias("digest"),
        # A mark before each name keeps null apart from the empty name, and first.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(2**63))).alias("key"),
        F.struct(*[c.alias(n) for n, c in also.items()] or [F.lit(0).alias("none")]).alias("also"),
    )
    leaves = write_once(leaf_places(write_once(named, "leaves")), "placed-leaves")
    nodes = leaves.select("tree", "place", "digest", "nodes")
    steps = _steps_up(nodes, leaves.agg(F.max("nodes")).first()[0] or 0)

    # The last tree stands on one node for each group.
    groups = numbered(steps[-1].select(F.col("tree").alias("of"), "digest"), ["of"])
    count = groups.count()
    crown = groups.select("of", F.lit("").alias("tree"), F.col("number").alias("place"), "digest", F.lit(count).cast("bigint").alias("nodes"))
    crown_steps = _steps_up(crown.drop("of"), count)
    root = crown_steps[-1].select(
        "tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path")
    )
    tops = (
        _paths_down(crown_steps, root)
        .join(crown.select("of", "place", "digest"), "place")
        .select(F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "root", "path")
    )
    return leaves.join(_paths_down(steps, tops), ["tree", "place"]).select(
        "id", "group", F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col("also")[n].alias(n) for n in also]
    )
