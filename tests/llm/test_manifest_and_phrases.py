"""Merkle manifests, document fingerprints and collocations against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirelake.llm import collocations, fingerprints, merkle

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, id string, tree string, place int"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    parts = []
    for value in row[:5]:
        text = None if value is None else str(value)
        parts.append("-" if text is None else f"{len(text.encode())}:{text}")
    return _digest("".join(parts))


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root and, for each leaf, the siblings on its way up as one string."""
    level, at, proofs = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 8
            proofs[leaf] += "".join(level[start:i] + level[i + 1 : start + 8])
            at[leaf] = i // 8
        level = [_digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    return level[0], proofs


def _expected_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((-(2**63) if row[0] is None else row[0], _leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, leaf in sorted(groups[g])]) for g in order}
    root, upper = _tree([trees[g][0] for g in order])
    found = []
    for group, above in zip(order, upper, strict=True):
        subroot, proofs = trees[group]
        found += [(leaf, subroot, root, _digest(p + above)) for (_, leaf), p in zip(sorted(groups[group]), proofs, strict=True)]
    return sorted(found)


def _manifest_rows(ids, groups):
    rng = random.Random(3)
    return [(i, rng.choice(["a", None, "é"]), rng.choice(groups), i, rng.choice([None, "", "Ab", f"text {i}"]), "clash", "t", 1) for i in ids]


@pytest.mark.parametrize(
    "rows",
    [
        _manifest_rows([7], ["en"]),
        # Ids on both sides of zero, far apart, and over the edge of a bitmap.
        _manifest_rows([-40_000, -1, 0, 5, 32_767, 32_768, 2**40, *range(100, 5000)], [None, "", "en", "en", "en", "de"]),
        _manifest_rows(range(20), [f"g{i}" for i in range(40)]),
        # Repeated rows and repeated ids.
        _manifest_rows([1, 2, 3], ["en"]) * 3 + _manifest_rows([2, 3, 4, 70_000], ["en", None]),
    ],
)
def test_manifest_equals_a_tree_built_by_hand(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    found = merkle.build_manifest(docs, COLUMNS)
    proof = merkle.proof_digest(F.col("path"))
    assert sorted(map(tuple, found.select("leaf", "subroot", "root", proof).collect())) == _expected_manifest(rows)
    assert found.where(merkle.folded_root(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    assert found.where(merkle.folded_root(F.sha2("leaf", 256), F.col("path")) == F.col("root")).isEmpty()


def test_manifest_of_nothing(spark):
    assert merkle.build_manifest(spark.createDataFrame([], DOCS), COLUMNS).isEmpty()


def _made_up_text(rng: random.Random, words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(words))


def test_fingerprints_survive_edits_and_tell_texts_apart(spark):
    rng = random.Random(9)
    texts = [_made_up_text(rng, rng.choice([60, 200, 1500])) for _ in range(150)]
    # Each copy has a tenth of its words replaced in one place.
    copies = []
    for text in texts:
        words = text.split()
        cut = len(words) // 10
        copies.append(" ".join(words[:-cut] + _made_up_text(rng, cut).split()))
    rows = [*zip(texts, copies, texts[1:] + texts[:1], strict=True), (None, "", "a"), ("", None, texts[0])]
    pairs = spark.createDataFrame(rows, "text string, copy string, other string").repartition(3)
    lexicon = fingerprints.build_lexicon(pairs)
    marks = {c: fingerprints.fingerprint(F.col(c), lexicon) for c in pairs.columns}
    near = fingerprints.likeness(marks["text"], marks["copy"])
    far = fingerprints.likeness(marks["text"], marks["other"])
    found = pairs.select(near.alias("near"), far.alias("far"), marks["text"].alias("mark")).collect()
    assert all(0 <= r["far"] <= 1 and 0 <= r["near"] <= 1 and r["mark"] for r in found)
    ahead = sum(r["near"] > r["far"] for r in found)
    assert ahead >= 0.97 * len(found)
    blank = [r for r in found if r["mark"].startswith("=")]
    assert len(blank) == 2
    assert all(r["near"] == 1 and r["far"] == 0 for r in blank)


def test_fingerprints_of_nothing(spark):
    empty = spark.createDataFrame([], DOCS)
    lexicon = fingerprints.build_lexicon(empty)
    assert empty.select(fingerprints.fingerprint(F.col("text"), lexicon)).isEmpty()


def test_lexicon_keeps_a_band_of_terms(spark):
    rows = [("common rare0",), ("common mid mid",), ("common mid",), ("common",), ("common",), ("common",), (None,)]
    docs = spark.createDataFrame(rows, "text string")
    lexicon = fingerprints.build_lexicon(docs, fewest=2, largest_share=0.5)
    assert sum(b.bit_count() for b in lexicon.bits) == 1


def _expected_phrases(rows, at_least, share, top, longest=5):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(words[i : i + size] for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        inside = {
            longer[i : i + size]
            for longer, a in candidates.items()
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
            if 100 * a >= share * f[longer[i : i + size]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("top, rows_at_once", [(2000, 4096), (15, 7)])
def test_collocations_equal_brute_force(spark, monkeypatch, top, rows_at_once):
    monkeypatch.setattr(collocations, "ROWS_AT_ONCE", rows_at_once)
    rng = random.Random(4)
    fixed = ["new york city", "La la la la la", "as well as", "É é x", "machine learning"]
    rows = [(None, None), ("en", ""), ("de", " \n\t"), ("en", "one"), ("en", "A b c." * 30)]
    for _ in range(300):
        words = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefgh") for _ in range(rng.randrange(1, 40))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for w in words)
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), text))
    rows += rows[-3:] * 5
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n int, phrase string")
    found = collocations.mine_collocations(docs.repartition(5), at_least=10, top=top)
    assert sorted(map(tuple, found.collect())) == _expected_phrases(rows, 10, 100, top)


def test_collocations_of_nothing(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_scores_beyond_sixty_four_bits_are_exact(spark):
    """Counts of the size that a corpus of a hundred terabytes has."""
    a, n, left, right = 9_876_543_210_123, 17_123_456_789_012, 98_765_432_101_234, 12_345_678_901_234
    row = spark.createDataFrame([(a, n, [left], [right])], "a bigint, n bigint, lefts array<bigint>, rights array<bigint>")
    assert row.select(collocations._weakest_cut(2)["score"]).first()[0] == 1000 * a * n // (left * right)
