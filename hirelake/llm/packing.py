"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised in Arrow batches and cut into pieces of at most one
sequence. Only the histogram of piece lengths (at most one row per length)
reaches the driver, where shortest-pack-first packing turns it into patterns:
lists of lengths that share a sequence, each with a repeat count. Pieces of the
same length are interchangeable, so each takes the place that its rank among
them points to, through a join with the small table of patterns.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.staging import write_once

#: Rank file of the byte-level vocabulary, in the folder of tokenizer files.
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token id that closes every document.
SEPARATOR = 0

PIECE_SCHEMA = "id bigint, start bigint, length int, ids_crc32 bigint, doc_tokens bigint"


def load_encoding(path: str) -> tiktoken.Encoding:
    """Tokenizer from a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """A document's token ids, closed by the separator; null counts as empty."""
    return np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), SEPARATOR).astype("<u4")


def _cut(vocabulary: str | None, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow step that turns (id, text) batches into piece rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encoding, text.as_py())
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    for column, value in zip(columns, (key, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    return run


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Shortest-pack-first packing of a length histogram.

    Lengths are placed longest first. A length goes into the open pattern with
    the least filled sequences that still has room; when none has, it opens a
    new one. Only as many copies of a pattern are extended as there are pieces
    to place. Returns (lengths in a sequence, number of such sequences).
    """
    # open_by_fill[f]: patterns with f tokens in use and their counts.
    open_by_fill: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        fill = next((f for f in range(capacity - length + 1) if open_by_fill[f]), None)
        while left:
            if fill is None:
                # No open sequence has room: start new ones with as many of
                # this length as fit.
                fit = capacity // length
                whole, rest = divmod(left, fit)
                if whole:
                    open_by_fill[fit * length].append(([length] * fit, whole))
                if rest:
                    open_by_fill[rest * length].append(([length] * rest, 1))
                break
            lengths, copies = open_by_fill[fill].pop()
            used = min(copies, left)
            if copies > used:
                open_by_fill[fill].append((lengths, copies - used))
            open_by_fill[fill + length].append(([*lengths, length], used))
            left -= used
            fill = next((f for f in range(capacity - length + 1) if open_by_fill[f]), None)
    return [pattern for patterns in open_by_fill for pattern in patterns]


def pattern_slots(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rank ranges of pieces and where they go.

    One row (length, first rank, last rank + 1, first sequence, pieces per
    sequence, offset) per pattern and length: pieces of that length whose rank
    lies in the range fill the pattern's sequences in turn.
    """
    taken: dict[int, int] = {}
    rows, first_sequence = [], 0
    for lengths, copies in patterns:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            begin = taken.get(length, 0)
            taken[length] = begin + each * copies
            rows.append((length, begin, taken[length], first_sequence, each, offset))
            offset += each * length
        first_sequence += copies
    return rows


def rank_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``: the piece's number, from 0, among all pieces of its length.

    A third of all pieces may have one length, so ranks are counted within
    hashed buckets of a length and shifted by the sizes of earlier buckets.
    """
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(buckets)))
    key = ["length", "bucket"]
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    shifts = sizes.select(*key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy(*key).orderBy("id", "start", "ids_crc32", "doc_tokens")
    ranked = dealt.withColumn("place", F.row_number().over(within) - 1)
    return ranked.join(shifts, key).withColumn("rank", F.col("shift") + F.col("place")).drop("bucket", "place", "shift")


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut documents into pieces and give each a place in a sequence of ``capacity`` tokens.

    ``vocabulary`` is the path of a rank file that every executor can open; by
    default :data:`VOCABULARY` in the folder that ``TOKENIZER_DIR`` names.

    Output, one row per piece: ``id``, ``start`` (its document's tokens before
    it), ``length``, ``ids_crc32``, ``doc_tokens`` (with the closing separator),
    ``sequence`` and ``offset`` (the piece's place there, without gaps). Null
    and empty texts are a lone separator, longer texts than a sequence span
    several pieces, repeated rows are packed once each, and an empty table gives
    no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    pieces = write_once(rows.mapInArrow(_cut(vocabulary, capacity), PIECE_SCHEMA), "pieces")
    # At most one row per length up to the capacity.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        pattern_slots(pack_histogram(counts, capacity)),
        "length int, from_rank bigint, to_rank bigint, first_sequence bigint, each bigint, first_offset bigint",
    )
    nth = F.col("rank") - F.col("from_rank")
    return (
        rank_by_length(pieces)
        .join(F.broadcast(slots), "length")
        .where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .select(
            "id",
            "start",
            F.col("length").cast("bigint").alias("length"),
            "ids_crc32",
            "doc_tokens",
            (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence"),
            (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )
