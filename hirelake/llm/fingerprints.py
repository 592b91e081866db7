"""Fingerprints that survive edits: hashes of a text's telling terms in random lexicon subsets.

Terms that are too common or too rare among documents say little about a text,
so only those within a band of inverse document frequency count. A random
subset of the lexicon picks some of them; the sorted, distinct terms that it
picks are hashed together. An edit changes the hashes of the subsets whose terms
it touches and leaves the others alone.

How many of a text's terms a subset should pick depends on the text's length,
so subsets come in levels, each half as dense as the one before. A fingerprint
holds the hashes of two adjacent levels, chosen by the number of distinct terms,
which lets texts of similar length be compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything between two terms.
BETWEEN_TERMS = r"[^\p{L}\p{N}]+"

#: Terms are told apart by hashes of this many values, one bit each in the lexicon.
LEXICON_SIZE = 1 << 21
#: Ids that one of Spark's bitmaps covers.
SPAN = 32768

#: Subsets in a level, and the densest level: there every term is in some subset.
SUBSETS = 64
FIRST_LEVEL = 6


@dataclass(frozen=True)
class Lexicon:
    """``bits`` has one for each term hash, set if documents hold it neither too often nor too rarely."""

    bits: bytes


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _terms(text: Column) -> Column:
    """Hashes of a text's distinct terms."""
    words = F.filter(F.split(F.lower(text), BETWEEN_TERMS), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _slot(term: Column) -> Column:
    return F.pmod(term, F.lit(LEXICON_SIZE))


def build_lexicon(docs: DataFrame, text_col: str = "text", fewest: int = 2, largest_share: float = 0.1) -> Lexicon:
    """Lexicon of the terms held by at least ``fewest`` documents and at most ``largest_share`` of them.

    All documents count. Terms with equal hashes count together, so the lexicon
    takes a quarter of a megabyte whatever the corpus holds.
    """
    slots = docs.select(F.explode(F.array_distinct(F.transform(_terms(F.col(text_col)), _slot))).alias("slot"))
    most = docs.count() * largest_share
    band = slots.groupBy("slot").count().where(F.col("count").between(fewest, max(most, fewest)))
    bits = band.groupBy(F.floor(F.col("slot") / SPAN).alias("span")).agg(F.bitmap_construct_agg(F.pmod("slot", F.lit(SPAN))).alias("bits"))
    # At most LEXICON_SIZE / SPAN rows of four kilobytes.
    maps = {r["span"]: bytes(r["bits"]) for r in bits.collect()}
    empty = bytes(SPAN // 8)
    return Lexicon(b"".join(maps.get(span, empty) for span in range(LEXICON_SIZE // SPAN)))


def _holds(lexicon: Lexicon, term: Column) -> Column:
    octet = F.substring(F.lit(lexicon.bits), (F.floor(_slot(term) / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(octet), 16, 10).cast("int"), (_slot(term) % 8).cast("int")) == 1


def fingerprint(text: Column, lexicon: Lexicon) -> Column:
    """Fingerprint of a text: for each subset that picks any terms, its level, number and hash.

    Texts without a term of the lexicon (null and empty ones too) get a digest
    of the whole text instead, which is like that of equal texts only.
    """
    text = F.coalesce(text, F.lit(""))

    def of_terms(terms: Column) -> Column:
        # The lower bits of a term's hash name its place in the lexicon, the upper ones its subset.
        level = F.greatest(F.lit(FIRST_LEVEL), F.floor(F.log2(F.size(terms) + 1))).cast("int")
        known = F.struct(F.filter(terms, lambda t: _holds(lexicon, t)).alias("terms"), level.alias("level"))
        return _let(known, lambda k: F.concat(*[_subset_hashes(k["terms"], k["level"] + step) for step in (0, 1)]))

    hashes = F.array_join(_let(_terms(text), of_terms), " ")
    return _let(hashes, lambda h: F.when(h != "", h).otherwise(F.concat(F.lit("="), F.sha2(text, 256))))


def _subset_hashes(terms: Column, level: Column) -> Column:
    """Level, number and hash of the subsets of one level that pick any of ``terms``."""
    # Subset s of a level picks the terms whose draw, modulo 2^level, is s.
    draws = F.transform(terms, lambda t: F.struct(F.pmod(F.shiftright(t, 24), F.pow(F.lit(2), level).cast("bigint")).alias("subset"), t.alias("term")))
    picked = F.array_sort(F.filter(draws, lambda d: d["subset"] < SUBSETS))

    def written(terms: Column) -> Column:
        # One after another, with a break wherever the next subset begins.
        def write(d: Column, i: Column) -> Column:
            same = (i > 0) & (F.get(terms, i - 1)["subset"] == d["subset"])
            return F.concat(F.when(same, ",").otherwise(F.concat(F.lit(" "), d["subset"], F.lit(":"))), F.hex(d["term"]))

        return F.array_join(F.transform(terms, write), "")

    subsets = F.filter(F.split(_let(picked, written), " "), lambda s: s != "")
    mark = F.lpad(level.cast("string"), 2, "0")
    return F.transform(
        subsets, lambda s: F.concat(mark, F.lpad(F.substring_index(s, ":", 1), 2, "0"), F.substring(F.sha2(s, 256), 1, 6))
    )


def likeness(left: Column, right: Column) -> Column:
    """Hashes that two fingerprints share, over the mean number they hold of their common levels.

    Equal fingerprints are alike by 1, those of texts of very different length by 0.
    """

    def compared(pair: Column) -> Column:
        def held(levels: Column) -> Column:
            inside = [F.size(F.filter(pair[side], lambda h: F.array_contains(levels, _level(h)))) for side in ("a", "b")]
            return inside[0] + inside[1]

        levels = F.array_intersect(F.transform(pair["a"], _level), F.transform(pair["b"], _level))
        shared = F.size(F.array_intersect(pair["a"], pair["b"]))
        return _let(_let(levels, held), lambda n: F.when(n > 0, 2.0 * shared / n).otherwise(0.0))

    hashes = F.struct(F.split(left, " ").alias("a"), F.split(right, " ").alias("b"))
    return F.when(left == right, 1.0).otherwise(_let(hashes, compared))


def _level(subset_hash: Column) -> Column:
    return F.substring(subset_hash, 1, 2)
