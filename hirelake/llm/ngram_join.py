"""Exact Jaccard self-join of word-shingle sets by partitioning the shingle universe.

Two sets of sizes a >= b are similar only if they differ in few shingles: at
most 2a/7 for a similarity of 3/4. If all shingles are hashed into more segments
than that, two similar sets agree in at least one segment. So each set is
indexed by a hash of its shingles in every segment, and probes only as many
segments as it may have differences, plus one. A probe can also cover a segment
in which the sets differ by a single shingle (hashes with one shingle left out);
that counts double, so another segment can be skipped. Each set spends its
probes where they are cheapest: on segments that hold rare shingles, not on
passages that many texts share.

The number of segments depends on the size of a set, so sets are divided into
size bands; similar sets lie in the same or in neighbouring bands.

The join runs on distinct sets, and first drops those that cannot have a partner
because more than a quarter of their shingles occur in no other set. Shingles
travel in packed blocks rather than as rows. All sizes and overlaps are compared
exactly in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.shingles import distinct_shingles, mix
from hirelake.llm.staging import without_ids, write_once
from hirelake.operators.graph import connected_components

#: Shingles that one task holds while it looks for those that sets share.
BUCKET_SHINGLES = 2_000_000
#: Shingles from which the blocks that are ready leave a task.
SENT_TOGETHER = 250_000
#: Frequent shingles are spread over this many groups per bucket.
SPREAD = 16
#: Every STRIDE-th segment is also indexed with one shingle left out.
STRIDE = 4
#: Sets of one signature from which they are compared in blocks, and sets in a block.
CROWD, BLOCK_SETS = 200, 256
#: Members of a group that get its name in one task.
NAMED_TOGETHER = 256

BLOCK = "bucket int, salt int, keys binary, sizes binary, runs binary, shingles binary, counts binary"


# --- sets -------------------------------------------------------------------


def _set_keys(owners: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit key of every text's shingle set; the key does not depend on order."""
    sums = np.zeros(n, np.uint64)
    np.add.at(sums, owners, mix(hashes, salt=1))
    sizes = np.bincount(owners, minlength=n)
    return sizes, mix(sums, salt=2).view(np.int64)


def _describe_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = [_set_keys(owners, hashes, n) for _, n, owners, hashes in distinct_shingles(batch.column(1), width)]
            if described:
                sizes, keys = (np.concatenate(part) for part in zip(*described))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64(), mask=sizes == 0)],
                    names=["id", "n", "key"],
                )

    return run


# --- shingles that sets share -----------------------------------------------


def _block(bucket: int, salt: int, keys: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, counts: np.ndarray) -> dict:
    """Packed shingles of one bucket; ``keys`` and ``sizes`` are per shingle, sorted by key."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return {
        "bucket": bucket,
        "salt": salt,
        "keys": keys[first].tobytes(),
        "sizes": sizes[first].astype("<u4").tobytes(),
        "runs": np.diff(np.append(first, len(keys))).astype("<u4").tobytes(),
        "shingles": shingles.astype("<u4").tobytes(),
        "counts": np.minimum(counts, 65535).astype("<u2").tobytes(),
    }


def _unpack(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, set size, shingle and count of every shingle in ``blocks``."""
    runs = np.frombuffer(b"".join(blocks["runs"]), "<u4")
    keys = np.repeat(np.frombuffer(b"".join(blocks["keys"]), "<i8"), runs)
    sizes = np.repeat(np.frombuffer(b"".join(blocks["sizes"]), "<u4"), runs)
    return keys, sizes, np.frombuffer(b"".join(blocks["shingles"]), "<u4"), np.frombuffer(b"".join(blocks["counts"]), "<u2")


def _slices(route: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``route`` with the positions that hold it, in order."""
    order = np.argsort(route, kind="stable")
    bounds = np.flatnonzero(np.diff(route[order], prepend=-1, append=-1))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        yield int(route[order[lo]]), order[lo:hi]


def _deal_shingles(width: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packed blocks of (set, shingle), by bucket of the shingle.

    Equal sets of a batch are dealt once. A shingle that several sets of the
    batch hold is known to be shared: it goes to one of the spread groups, and
    the bucket itself only gets one mark (key 0) for it, so a passage found in
    a third of all texts does not pile up in a task.
    """

    def flush(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], number: int) -> Iterator[pa.RecordBatch]:
        # A task holds many shingles here, so arrays are narrow and go as soon as they are used.
        sizes, keys, hashes = (np.concatenate(part) for part in zip(*parts))
        parts.clear()
        fresh = np.zeros(len(keys), bool)
        fresh[np.unique(keys, return_index=True)[1]] = True
        hashes = hashes[np.repeat(fresh, sizes)]
        keys, sizes = keys[fresh], sizes[fresh]
        order = np.argsort(hashes)
        ordered = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        held_by = np.diff(np.append(first, len(ordered))).astype(np.int32)
        marks = ordered[first[held_by > 1]]
        del ordered, first
        counts = np.zeros(len(hashes) + len(marks), np.int32)
        counts[order] = np.repeat(held_by, held_by)
        del order, held_by
        # Marks belong to one more set, whose key and size are 0.
        owner = np.repeat(np.arange(len(keys) + 1, dtype=np.int32), np.append(sizes, len(marks)))
        keys, sizes, hashes = np.append(keys, 0), np.append(sizes, 0), np.append(hashes, marks)
        route = ((hashes >> np.uint64(32)) % np.uint64(buckets)).view(np.int64) * 2 + (counts > 1)
        hashes = hashes.astype(np.uint32)
        rows, waiting = [], 0
        for way, at in _slices(route):
            owners = owner[at]
            rows.append(_block(way // 2, way % 2 * (1 + number % SPREAD), keys[owners], sizes[owners], hashes[at], counts[at]))
            waiting += len(at)
            if waiting >= SENT_TOGETHER:
                yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK_SCHEMA)
                rows, waiting = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again must send every block where it went before.
        parts, held, number = [], 0, TaskContext.get().partitionId()
        for batch in batches:
            for _, n, owners, hashes in distinct_shingles(batch.column(0), width):
                parts.append((*_set_keys(owners, hashes, n), hashes))
                held += len(hashes)
                if held >= BUCKET_SHINGLES:
                    yield from flush(parts, number)
                    parts, held, number = [], 0, number + 1
        if held:
            yield from flush(parts, number)

    return run


_BLOCK_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("salt", pa.int32())] + [(n, pa.binary()) for n in ("keys", "sizes", "runs", "shingles", "counts")]
)


def _keep_shared(parts: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Group step per bucket: shingles held by two sets or more, dealt by set."""

    def run(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        bucket, salt = key
        keys, sizes, shingles, counts = _unpack(blocks)
        if not salt:
            order = np.lexsort((keys, shingles))
            keys, sizes, shingles, counts = keys[order], sizes[order], shingles[order], counts[order]
            fresh = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])])
            keys, sizes, shingles = keys[fresh], sizes[fresh], shingles[fresh]
            first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
            held_by = np.diff(np.append(first, len(shingles)))
            counts = np.repeat(held_by, held_by)
            shared = (counts > 1) & (keys != 0)
            keys, sizes, shingles, counts = keys[shared], sizes[shared], shingles[shared], counts[shared]
        by_set = np.argsort(keys, kind="stable")
        keys, sizes, shingles, counts = keys[by_set], sizes[by_set], shingles[by_set], counts[by_set]
        rows = [
            _block(bucket, part, keys[at], sizes[at], shingles[at], counts[at])
            for part, at in _slices((keys.view(np.uint64) % np.uint64(parts)).astype(np.int64))
        ]
        return pd.DataFrame(rows, columns=_BLOCK_SCHEMA.names)

    return run


def _gather_sets(blocks: pd.DataFrame) -> pd.DataFrame:
    """Group step per part: sets of whose shingles at least three quarters are shared."""
    unpacked = [(*_unpack(rows), bucket) for bucket, rows in blocks.groupby("bucket")]
    keys, sizes, counts = (np.concatenate([u[i] for u in unpacked]) for i in (0, 1, 3))
    shingles = np.concatenate([u[2].astype(np.int64) | (int(u[4]) << 32) for u in unpacked])
    order = np.lexsort((shingles, keys))
    keys, sizes, shingles, counts = keys[order], sizes[order], shingles[order], counts[order]
    # A shared shingle can come from several batches that held the set.
    fresh = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])])
    keys, sizes, shingles, counts = keys[fresh], sizes[fresh], shingles[fresh], counts[fresh]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    last = np.append(first[1:], len(keys))
    linkable = 4 * (last - first) >= 3 * sizes[first].astype(np.int64)
    spans = list(zip(first[linkable], last[linkable]))
    return pd.DataFrame(
        {
            "key": keys[first[linkable]],
            "n": sizes[first[linkable]].astype(np.int64),
            "shingles": [shingles[a:b] for a, b in spans],
            "counts": [counts[a:b].astype(np.int32) for a, b in spans],
        }
    )


# --- segments ---------------------------------------------------------------


def band_edges(most: int) -> np.ndarray:
    """First sizes of the bands up to size ``most`` and two bands beyond.

    Each edge exceeds 4/3 of the last, so similar sizes lie at most one band apart.
    """
    edges = [1]
    while len(edges) < 3 or edges[-3] <= most:
        edges.append(edges[-1] * 4 // 3 + 1)
    return np.array(edges)


def _segments(shingles: np.ndarray, band: int, edges: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of segments of a band, each shingle's segment, and the hash sum of every segment."""
    m = 2 * (int(edges[band + 1]) - 1) // 7 + 1
    placed = mix(shingles.view(np.uint64), salt=3 + band)
    segment = ((placed >> np.uint64(32)) % np.uint64(m)).astype(np.int64)
    sums = mix(np.arange(m, dtype=np.uint64), salt=1000 + band)
    np.add.at(sums, segment, placed)
    return m, segment, sums


def _allocate(segment: np.ndarray, counts: np.ndarray, m: int, needed: int) -> np.ndarray:
    """How many differences each segment's probes cover (0, 1 or 2), ``needed`` in total.

    The cost of a probe is estimated by the rarest shingle that it contains; a
    probe without any shingle meets all sets that lack some in that segment.
    """
    free = 1 << 20
    rarest = np.full(m, free)
    np.minimum.at(rarest, segment, counts)
    held = np.bincount(segment, minlength=m)
    second = np.where(held > 1, rarest * (held + 1) * 4, free * 8)
    second[np.arange(m) % STRIDE != 0] = np.iinfo(np.int64).max
    # The first unit of a segment is never dearer than its second.
    cheapest = np.argsort(np.concatenate([rarest, second]), kind="stable")[:needed]
    return np.bincount(cheapest % m, minlength=m)


def signatures(n: int, shingles: np.ndarray, counts: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries and probes of a set of size ``n`` as 64-bit hashes.

    ``shingles`` are those that other sets hold too; the others are differences
    to any partner and leave fewer to look for.
    """
    own = int(np.searchsorted(edges, n, side="right")) - 1
    index, probes = [], []
    for band in (own, own + 1):
        if 4 * n // 3 < edges[band]:
            continue
        m, segment, sums = _segments(shingles, band, edges)
        left_out = sums[segment] - mix(shingles.view(np.uint64), salt=3 + band)
        listed = segment % STRIDE == 0
        index += [mix(sums, salt=5), mix(left_out[listed], salt=6)]
        differences = 2 * n // 7 - (n - len(shingles))
        if band == own and differences >= 0:
            covers = _allocate(segment, counts, m, differences + 1)
            twice = covers == 2
            probes += [mix(sums[covers > 0], salt=5), mix(sums[twice], salt=6), mix(left_out[twice[segment]], salt=5)]
    return np.concatenate(index).view(np.int64), np.concatenate(probes or [np.zeros(0, np.uint64)]).view(np.int64)


def _sign_sets(edges: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, n, shingles, counts in zip(*(batch.column(c) for c in range(4))):
                index, probes = signatures(
                    n.as_py(), np.asarray(shingles.values), np.asarray(counts.values).astype(np.int64), edges
                )
                hashes = np.concatenate([index, probes])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes),
                        pa.array(np.full(len(hashes), key.as_py())),
                        pa.array(np.arange(len(hashes)) >= len(index)),
                    ],
                    names=["signature", "key", "probes"],
                )

    return run


# --- links ------------------------------------------------------------------


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) of keys whose sets are similar."""
    left = sets.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("in_a"))
    right = sets.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (
        pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")
    )


def _compare_blocks(percent: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Group step: links between sets of two blocks, one for each set and component it reaches."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        left, right = rows[rows["block"] == first], rows[rows["block"] == second]
        lengths = right["shingles"].str.len().to_numpy()
        begins = np.cumsum(lengths) - lengths
        known, held = np.unique(np.concatenate(right["shingles"].to_list()), return_inverse=True)
        keys, sizes, groups = (right[c].to_numpy() for c in ("key", "n", "component"))
        links = []
        for a, n, component, shingles in zip(left["key"], left["n"], left["component"], left["shingles"]):
            common = np.add.reduceat(np.isin(known, shingles)[held].astype(np.int64), begins)
            similar = np.flatnonzero((100 * common >= percent * (n + sizes - common)) & (groups != component))
            reached = similar[np.unique(groups[similar], return_index=True)[1]]
            links += [(a, b) for b in keys[reached]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _links_in_crowds(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components among sets that meet in crowded signatures.

    ``met`` has ``key``, ``component`` and ``lead`` (one key of the signature).
    Sets connected by such signatures form a crowd, whose blocks are compared in
    tasks of their own, so no pair becomes a row unless it is a link.
    """
    members = write_once(met.distinct(), "crowd-members")
    crowds = connected_components(members, "key", "lead").select(F.col("vertex").alias("key"), "component", "component_size")
    crowds = crowds.withColumnsRenamed({"component": "crowd", "component_size": "members"})
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("first"), F.greatest("block", other).alias("second")),
    )
    dealt = (
        members.select("key", "component")
        .distinct()
        .join(crowds.withColumn("blocks", blocks), "key")
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        .join(sets.select("key", "n", "shingles"), "key")
        .select("key", "n", "shingles", "component", "crowd", "block", F.inline(partners))
    )
    return write_once(
        dealt.groupBy("crowd", "first", "second").applyInPandas(_compare_blocks(percent), "a bigint, b bigint"), "crowd-links"
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between keys of similar sets that connect all groups of similar sets.

    Sets that share a signature are first compared with one of them each, which
    joins most groups of near copies in as many steps as they have members. Sets
    that are still in different groups and share a signature are then compared
    with each other: in pairs where few meet, in blocks where a crowd does.
    """
    most = sets.agg(F.max("n")).first()[0] or 1
    signed = write_once(
        sets.select("key", "n", "shingles", "counts").mapInArrow(
            _sign_sets(band_edges(most)), "signature bigint, key bigint, probes boolean"
        ),
        "signatures",
    )
    met = signed.groupBy("signature").agg(F.min("key").alias("lead"), F.max("key").alias("last"), F.max("probes").alias("probed"))
    shared = write_once(
        signed.join(met.where("lead != last and probed").select("signature", "lead"), "signature"), "shared-signatures"
    )
    votes = shared.where("key != lead").groupBy("key", "lead").count()
    leads = votes.groupBy("key").agg(F.max_by("lead", F.struct("count", "lead")).alias("lead"))
    first = write_once(_similar(leads.toDF("a", "b"), sets, percent), "first-links")
    groups = connected_components(first, "a", "b").select(F.col("vertex").alias("key"), "component")
    placed = shared.join(write_once(groups, "first-groups"), "key", "left").select(
        "signature", "key", "probes", F.coalesce("component", "key").alias("component")
    )
    open_signatures = (
        placed.groupBy("signature")
        .agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo != hi")
        .select("signature")
    )
    still_open = write_once(placed.join(open_signatures, "signature"), "open-signatures")
    crowded = write_once(
        still_open.groupBy("signature").agg(F.count(F.lit(1)).alias("met"), F.min("key").alias("lead")).where(F.col("met") > CROWD),
        "crowded-signatures",
    )
    in_blocks = _links_in_crowds(still_open.join(crowded, "signature").select("key", "component", "lead"), sets, percent)
    still_open = still_open.join(crowded, "signature", "left_anti")
    probing = still_open.where("probes").select("signature", F.col("key").alias("x"), F.col("component").alias("x_group"))
    indexed = still_open.where("not probes").select("signature", F.col("key").alias("y"), F.col("component").alias("y_group"))
    rest = (
        probing.join(indexed, "signature")
        .where("x_group != y_group")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
    return first.unionByName(in_blocks).unionByName(_similar(rest, sets, percent))


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``percent`` (75 or more).

    A document's set holds its distinct runs of ``width`` words, or all its words
    as one run if it has fewer. Words are divided by ASCII white space, and A-Z
    equal a-z.

    Output, one row per input row: ``id``, ``n_shingles`` and ``component_id``
    (smallest id reachable over links, itself included). Texts that are null,
    empty or blank have no shingles and are linked with nothing. Rows that
    repeat an id are members like any other, an empty table gives no rows, and
    other columns are not read. ``docs`` should be read from files: tasks that
    run again after a lost executor must meet their rows in the same order.
    """
    if percent < 75:
        raise ValueError("segments are laid out for similarities of 75 percent or more")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = write_once(texts.mapInArrow(_describe_sets(width), "id bigint, n bigint, key bigint"), "shingle-sets")
    distinct = write_once(
        described.where("n > 0").groupBy("key").agg(F.min("id").alias("first_id"), F.first("n").alias("n")), "distinct-sets"
    )
    buckets = 1 + (distinct.agg(F.sum("n")).first()[0] or 0) // BUCKET_SHINGLES
    shared = (
        texts.select("text")
        .mapInArrow(_deal_shingles(width, buckets), BLOCK)
        .groupBy("bucket", "salt")
        .applyInPandas(_keep_shared(buckets), BLOCK)
    )
    sets = write_once(
        shared.groupBy("salt").applyInPandas(_gather_sets, "key bigint, n bigint, shingles array<bigint>, counts array<int>"),
        "linkable-sets",
    )
    groups = connected_components(_links(sets, percent), "a", "b").withColumnRenamed("vertex", "key")
    # The name of a large group is repeated for parts of it, so that no task has to join all its members.
    parts = F.ceil(F.coalesce("component_size", F.lit(1)) / NAMED_TOGETHER).cast("int")
    placed = distinct.join(groups, "key", "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component"), parts.alias("parts")
    ).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    named = (
        placed.groupBy("component")
        .agg(F.min("first_id").alias("component_id"), F.max("parts").alias("parts"))
        .select("component", "component_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    )
    by_key = placed.join(named, ["component", "part"]).select("key", "component_id")
    return described.join(by_key, "key", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one of the smallest id; columns unchanged."""
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col)
    return without_ids(docs, id_col, write_once(groups.where("id != component_id").select("id"), "near-duplicate-ids"))
