"""Mine phrases whose words occur together far more often than apart.

A phrase can only be frequent if all shorter phrases inside it are. So a first
pass over the texts counts mere hashes of words and word pairs. A second one counts
the frequent ones among them on the words themselves, and hashes of the triples
that frequent pairs allow. A third one counts all longer phrases that frequent
triples allow.

The counts form two streams: one in prefix order, one in suffix order.
Merge-joining them with the counts of the order below yields, for every phrase,
the counts of all its beginnings and endings, and tells which shorter phrases
never occur outside a longer one.

Tasks get the frequent phrases of the pass before as a bitmap of hashes. It has
a fixed size; a false hit costs a needless count, never a wrong one.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.staging import small, write_once

#: Bits of the bitmap of frequent phrases (eight megabytes).
FILTER_BITS = 1 << 26
#: Ids that one of Spark's bitmaps covers.
SPAN = 32768

#: Stands between pieces of text; no UTF-8 text holds this byte.
EDGE = b"\xff"
#: Capitals become small letters, tabs spaces, and marks that end a piece edges.
NORMAL = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\n\x0b\x0c\r", string.ascii_lowercase.encode() + b" " + EDGE * 10)

#: Texts that a task counts at once.
ROWS_AT_ONCE = 4096

#: Parts of a language that are ranked apart before the best of them meet.
PARTS = 64

COUNTS = "lang string, words int, phrase string, hash bigint, n bigint"
#: Bits of a hash that phrases without their words are counted by; fewer make a smaller shuffle.
SHORT = np.uint64((1 << 40) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_tokens(text: str) -> list[bytes]:
    """Words of a text in order, with an edge between pieces."""
    return text.encode().translate(NORMAL).replace(EDGE, b" \xff ").split()


class _Vocabulary:
    """Numbers the words of a batch; number 0 is the edge between pieces."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.numbers[EDGE]

    def number(self, texts: pa.Array, edges: int) -> np.ndarray:
        """Numbers of all words, with an edge after each text and ``edges`` more at the end."""
        known = self.numbers.__getitem__
        parts = []
        for text in texts:
            tokens = text_tokens(text.as_py() or "")
            parts += [np.fromiter(map(known, tokens), np.int32, len(tokens)), np.zeros(1, np.int32)]
        return np.concatenate([*parts, np.zeros(edges, np.int32)])


def _phrase_hashes(words: np.ndarray, order: int) -> np.ndarray:
    """Hash of the phrase of ``order`` words that begins at each place."""
    found = words[: len(words) - order + 1].copy()
    for k in range(1, order):
        found = (found ^ (found >> np.uint64(29))) * MIX + words[k : len(words) - order + 1 + k]
    return found


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(7)) % np.uint64(FILTER_BITS)


def _counted(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of ``columns`` first stands, and how often it occurs."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        _, key = np.unique(key << 32 | column, return_inverse=True)
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return first, counts


ArrowStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _by_language(count: Callable[[str, pa.Array], Iterator[pa.RecordBatch]]) -> ArrowStep:
    """Arrow step that gives ``count`` the texts of one language, some thousand at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                for lang in part.column(0).unique():
                    yield from count(lang.as_py(), part.filter(pc.equal(part.column(0), lang)).column(1))

    return run


def _number_and_hash(lang: str, texts: pa.Array, longest: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, then for every place in the texts its word's number and hash."""
    vocabulary = _Vocabulary()
    tokens = vocabulary.number(texts, longest)
    words = list(vocabulary.numbers)
    seed = zlib.crc32(lang.encode())
    return words, tokens, np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)[tokens]


def _rows(lang: str | None, words: int, phrases: list[str] | None, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    size = len(hashes)
    columns = [
        pa.array([lang] * size, pa.string()),
        pa.array(np.full(size, words, np.int32)),
        pa.nulls(size, pa.string()) if phrases is None else pa.array(phrases, pa.string()),
        pa.array(hashes.view(np.int64)),
        pa.array(counts, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "hash", "n"])


def _count_phrases(written: Sequence[int], hashed: Sequence[int], frequent: np.ndarray | None, known: int) -> ArrowStep:
    """Arrow step from (lang, text) to phrases and their counts in each batch.

    Phrases of as many words as ``written`` says are spelled out, those of
    ``hashed`` are hashes only, without a language. ``frequent`` holds the bits of
    the phrases of up to ``known`` words that may be frequent; without it all count.
    Where phrases are spelled out, a row of no words has the number of all words.
    """

    def count(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words, tokens, hashes = _number_and_hash(lang, texts, max([*written, *hashed]))

        def places(order: int) -> np.ndarray:
            starts = np.flatnonzero(tokens[: len(tokens) - order + 1])
            if frequent is not None:
                window = min(order, known)
                bits = _bit(_phrase_hashes(hashes, window))
                maybe = (frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                for k in range(order - window + 1):
                    starts = starts[maybe[starts + k]]
            for k in range(1, order):
                starts = starts[tokens[starts + k] != 0]
            return starts

        for order in hashed:
            found, counts = np.unique(_phrase_hashes(hashes, order)[places(order)] & SHORT, return_counts=True)
            yield _rows(None, order, None, found, counts)
        for order in written:
            starts = places(order)
            first, counts = _counted([tokens[starts + k] for k in range(order)])
            starts = starts[first]
            rows = np.stack([tokens[starts + k] for k in range(order)], axis=1).tolist()
            phrases = [b" ".join([words[i] for i in row]).decode() for row in rows]
            yield _rows(lang, order, phrases, _phrase_hashes(hashes, order)[starts], counts)
        if written:
            yield _rows(lang, 0, None, np.zeros(1, np.uint64), np.array([np.count_nonzero(tokens)]))

    return _by_language(count)


def _frequent_bits(counts: DataFrame) -> np.ndarray:
    """Bitmap of the hashes of ``counts``, at most FILTER_BITS / SPAN rows of four kilobytes."""
    bit = F.shiftrightunsigned("hash", 7) % FILTER_BITS
    maps = counts.groupBy(F.floor(bit / SPAN).alias("span")).agg(F.bitmap_construct_agg(bit % SPAN).alias("bits"))
    frequent = np.zeros((FILTER_BITS // SPAN, SPAN // 8), np.uint8)
    for row in maps.toLocalIterator():
        frequent[row["span"]] = np.frombuffer(row["bits"], np.uint8)
    return frequent.reshape(-1)


def count_phrases(texts: DataFrame, longest: int, at_least: int) -> list[DataFrame]:
    """Phrases (lang, words, phrase, a) that occur ``at_least`` times: those of one or two words, then longer ones.

    Both tables have a row of no words for each language, with the number of all its words.
    """
    tables, frequent = [], None
    for written, hashed in (((), (1, 2)), ((1, 2), (3,)), (range(3, max(longest, 3) + 1), ())):
        counts = texts.mapInArrow(_count_phrases(written, hashed, frequent, len(tables) + 1), COUNTS)
        sums = counts.groupBy("lang", "words", "phrase", "hash").agg(F.sum("n").alias("a"))
        tables.append(write_once(sums.where((F.col("a") >= at_least) | (F.col("words") == 0)), "phrase-counts"))
        if hashed:
            frequent = _frequent_bits(tables[-1].where(F.col("words").isin(*hashed) & F.col("lang").isNull()))
    return [t.where(F.col("lang").isNotNull()).drop("hash") for t in tables[1:]]


def _in_stream_order(counts: DataFrame, shorter: DataFrame, order: int) -> DataFrame:
    """Add ``lefts`` and ``rights``: counts of a phrase's first k words and of the rest, for k = 1, 2, ...

    ``counts`` is merged with the shorter phrases twice: in prefix order, where
    phrases follow what they begin with, and in suffix order.
    """
    heads = shorter.select("lang", F.col("phrase").alias("head"), F.concat("lefts", F.array("a")).alias("lefts"))
    tails = shorter.select("lang", F.col("phrase").alias("tail"), F.concat(F.array("a"), "rights").alias("rights"))
    split = counts.withColumns(
        {"head": F.substring_index("phrase", " ", order - 1), "tail": F.substring_index("phrase", " ", 1 - order)}
    )
    return split.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"])


def _outside_longer(shorter: DataFrame, longer: DataFrame, share: int) -> DataFrame:
    """Phrases of which less than ``share`` percent lie inside any one longer phrase."""
    ends = [longer.select("lang", F.col(end).alias("phrase"), "a") for end in ("head", "tail")]
    inside = ends[0].unionAll(ends[1]).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    met = shorter.join(inside.hint("merge"), ["lang", "phrase"], "left")
    return met.where(F.coalesce(100 * F.col("within") < share * F.col("a"), F.lit(True))).drop("within")


def _weakest_cut(order: int) -> Column:
    """Score, place and part counts of the cut at which a phrase holds together least."""

    def exact(c: str | Column) -> Column:
        return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")

    def cut(k: int) -> Column:
        left, right = F.get("lefts", F.lit(k - 1)), F.get("rights", F.lit(k - 1))
        # Products take up to 38 digits, so they are never rounded.
        score = F.call_function("div", exact("a") * exact("n") * 1000, exact(left) * exact(right))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, order)]))


def mine_collocations(
    docs: DataFrame,
    longest: int = 5,
    at_least: int = 100,
    inside_share: int = 100,
    top: int = 2000,
    group_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than chance has it.

    Phrases have 2 to ``longest`` words, lie within a piece of text (between
    marks and line breaks) and occur ``at_least`` times. A phrase cut in two
    scores 1000 * a * n / (l * r) for its count, all words and the counts of its
    parts; its weakest cut counts, the first of equal ones. Phrases that a longer
    one contains in at least ``inside_share`` percent of their occurrences are
    left out.

    Output: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    Rows without a language form the language ``und``; null and empty texts have
    no words, repeated rows count each time, and an empty table gives no rows.
    Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    tables = count_phrases(texts, longest, at_least)
    totals = tables[0].where("words = 0").select("lang", F.col("a").alias("n"))
    none = F.array().cast("array<bigint>")
    shorter = tables[0].where("words = 1").withColumns({"lefts": none, "rights": none})
    chosen = []
    for order in range(2, longest + 1):
        counted = tables[order > 2].where(F.col("words") == order).select("lang", "phrase", "a")
        phrases = write_once(_in_stream_order(counted, shorter, order), "phrase-parts")
        if order > 2:
            chosen[-1] = _outside_longer(chosen[-1], phrases, inside_share)
        chosen.append(phrases)
        shorter = phrases
    scored = [
        part.join(small(totals), "lang").withColumn("cut", _weakest_cut(order)).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        for order, part in enumerate(chosen, 2)
    ]
    # The best of each part of a language first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    ranked = reduce(DataFrame.unionAll, scored)
    for keys in (["lang", part], ["lang"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
