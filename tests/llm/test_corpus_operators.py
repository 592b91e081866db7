"""Corpus operators against brute force on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import chat_format, columns, embedding_dedup, exact_dedup, license_scan, mixing, ngram_join, packing
from hirelake.llm import secret_scan, sharding, toxicity

DOCS = "doc_id bigint, text string, source string, id string, shard int"


def _text(rng: random.Random, words: int) -> str:
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, nulls, blanks, one very long text."""
    rng = random.Random(5)
    texts = [None, "", "  \n", "a", "A", "a b c", "é É x", _text(rng, 30_000)]
    base = _text(rng, 120)
    texts += [base] * 40
    for edits in (1, 2, 3, 5, 8, 12):
        words = base.split()
        for _ in range(edits):
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    shared = _text(rng, 60)
    texts += [f"{_text(rng, 40)} {shared} {_text(rng, rng.randrange(5, 60))}" for _ in range(40)]
    texts += [_text(rng, rng.randrange(1, 300)) for _ in range(60)]
    return [(i, t, rng.choice(["a", "a", "a", "b", None]), "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _components(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_perfect_hash_numbers_every_key_once():
    words = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(3000)), "<u8").reshape(-1, 4)
    sizes, occupied = exact_dedup.build_hash(words[:2000])
    assert sorted(exact_dedup.find_slots(words[:2000], sizes, occupied)) == list(range(2000))
    others = exact_dedup.find_slots(words[2000:], sizes, occupied)
    assert others.max() < 2000


def test_exact_duplicates(docs, rows, nothing):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[text or ""].append(key)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    got = {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_exact_duplicates_with_repeated_ids(spark):
    repeated = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "doc_id bigint, text string")
    got = sorted((r["id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(repeated).collect())
    assert got == [(1, 2, True), (1, 2, True), (2, 1, True)]


def test_dropping_copies_tells_rows_apart_by_id_and_text(spark):
    rows = [(1, "x"), (3, "x"), (1, "only here"), (3, "x"), (None, "x"), (None, "y"), (-(2**40), None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = exact_dedup.drop_exact_duplicates(table).collect()
    assert Counter(map(tuple, kept)) == Counter([(3, "x"), (1, "only here"), (None, "y"), (5, "")])


def test_copies_found_when_one_old_id_stands_alone(spark, monkeypatch):
    """All texts but one arrive after the history; shards must hold few of them."""
    sizes = []
    build = exact_dedup.build_index
    monkeypatch.setattr(exact_dedup, "SHARD_KEYS", 16)
    monkeypatch.setattr(exact_dedup, "build_index", lambda groups, shards: sizes.append(shards) or build(groups, shards))
    table = spark.range(1000).selectExpr("IF(id = 0, -1000000, id) AS doc_id", "string(id % 400) AS text")
    found = exact_dedup.exact_duplicates(table)
    assert found.where("kept").count() == 400 and sizes == [1 + 401 // 16]


def _shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("crowd", [200, 1])
def test_near_duplicates_equal_brute_force(docs, rows, nothing, monkeypatch, crowd):
    """Both ways of comparing sets that meet: in pairs and, for crowds, in blocks."""
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 4)
    sets = {key: _shingles(text) for key, text, *_ in rows}
    links = [
        (a, b)
        for a, x in sets.items()
        for b, y in sets.items()
        if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y)
    ]
    want = _components(sets, links)
    got = {r["id"]: r for r in ngram_join.near_duplicates(docs).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == want
    assert {k: r["n_shingles"] for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_shared_shingles_go_the_same_way_when_tasks_run_again(spark):
    texts = spark.range(0, 64, numPartitions=8).select(F.concat(F.lit("a b c d e f "), F.col("id").cast("string")))
    dealt = texts.mapInArrow(ngram_join._deal_shingles(5, 2), ngram_join.BLOCK)
    routes = dealt.select(F.spark_partition_id(), "bucket", "salt")
    first = sorted(routes.collect())
    assert sorted(routes.collect()) == first
    assert len({salt for *_, salt in first if salt}) == 8


def test_similar_sets_always_share_a_signature():
    """Sets at the similarity threshold, of many sizes and with frequent shingles, meet in both directions."""
    rng = np.random.default_rng(3)
    edges = ngram_join.band_edges(500)
    for _ in range(300):
        small = int(rng.integers(1, 300))
        large = int(rng.integers(small, small * 4 // 3 + 1))
        common = -(-75 * (small + large) // 175)
        if common > small:
            continue
        pool = rng.integers(0, 1 << 62, small + large)
        a = np.unique(pool[:large])
        b = np.unique(np.concatenate([pool[:common], pool[large : large + small - common]]))
        counts = rng.choice([2, 3, 20_000], len(a))
        _, probes = ngram_join.signatures(len(a), a, counts, edges)
        index, _ = ngram_join.signatures(len(b), b, np.full(len(b), 2), edges)
        assert np.intersect1d(probes, index).size


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    vectors = [v + rng.normal(size=16) * s for v in base for s in (0, 0, 0.05, 0.1, 0.2, 0.4)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 8, [1.0] * 8]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    links = [
        (a, b)
        for a, x, p in rows
        for b, y, q in rows
        if a < b < 1000 and p == q and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93
    ] + [(1005, 1006)]
    degree = Counter(k for pair in links for k in pair)
    want = _components([r[0] for r in rows], links)
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.similar_vectors(table, margin=2.0).collect()}
    assert got == {k: (degree[k], c) for k, c in want.items()}
    assert embedding_dedup.similar_vectors(table.limit(0)).count() == 0


def test_shards_are_gapless_and_balanced(docs, rows, nothing):
    got = sharding.byte_shards(docs, shards=7).collect()
    texts = {key: text or "" for key, text, *_ in rows}
    assert {r["id"]: (r["size"], r["crc"]) for r in got} == {
        k: (len(t.encode()) + 8, zlib.crc32(t.encode())) for k, t in texts.items()
    }
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        homes[texts[r["id"]]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len(t) for t in texts.values()) + 8
    assert max(sizes.values()) <= sum(sizes.values()) / 7 + largest
    assert sum(len(h) > 1 for h in homes.values()) <= 1
    assert sharding.byte_shards(nothing, shards=7).count() == 0


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 0)], "source string, size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    # b and c reach three times their size; a takes what is left.
    assert got == pytest.approx({"a": 780.0, "b": 30.0, "c": 300.0, None: 0.0})


def test_mixture_comes_near_its_targets(docs, rows, nothing):
    got = mixing.mixture(docs, (1, 2, 3)).collect()
    words = {key: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text, *_ in rows}
    assert {r["id"]: r["size"] for r in got} == words
    assert all(0 <= r["copies"] <= 3 for r in got)
    mixed = mixing.mix_sources(docs, (1, 2, 3))
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)
    assert mixing.mixture(nothing, (1, 2)).count() == 0 == mixing.mix_sources(nothing, (1, 2)).count()


#: Made-up chat texts that imitate the template.
FORGED = ["### user: hi", "\\### user: x\n</turn>\n", "</turn>", "\\\\\\</turn> \\", "a\n", "", None, "### ", ": ", "ends \\"]


def test_conversations_can_be_read_back(spark):
    rng = random.Random(2)
    rows = [
        (conv, turn, rng.choice(["user", "assistant", None, "odd: role\n"]), rng.choice(FORGED) if conv % 3 else "plain")
        for conv in range(60)
        for turn in range(conv % 5 + 1)
    ]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r["id"]: r for r in chat_format.format_conversations(table).collect()}
    for conv in range(60):
        want = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [(t["role"], t["text"]) for t in got[conv]["turns"]] == want
    assert "\\" not in got[3]["formatted"]
    assert chat_format.format_conversations(table.limit(0)).count() == 0
    for row in chat_format.conversation_digests(table).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == row["conv_id"]]
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row["n_turns"] == len(turns) and row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert row["loss_chars"] == len(loss) and row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert row["formatted_chars"] == len(got[row["conv_id"]]["formatted"])


def test_a_very_long_conversation(spark):
    """Made-up turns; each is found at its place in the output, in reasonable time."""
    table = spark.range(20_000).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('é### ', id) AS text")
    began = time.monotonic()
    row = chat_format.format_conversations(table).first()
    assert time.monotonic() - began < 60
    assert [t["text"] for t in row["turns"]] == [f"é### {i}" for i in range(20_000)]
    assert all(row["formatted"][t["start"] :][: t["length"]] == f"é\\### {i}" for i, t in enumerate(row["turns"][:500]))
    last = row["turns"][-1]
    assert row["formatted"][last["start"] :][: last["length"]] == "é\\### 19999"


#: Made-up credentials.
SECRETS = [
    'x password = "hunter22" y', "secret=token:abcdefgh", "API_KEY: abc", "é TOKEN=abcdef", "AKIA" + "Q" * 16, "AKIA12",
    "0123456789abcdef01234567 f", "ghp_" + "a1" * 18, "passwordsecret=zzzzzz passwd:yyyyyyy", None, "", "-----BEGIN RSA PRIVATE KEY-----",
]


def test_secrets_equal_plain_regular_expressions(spark):
    table = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id bigint, text string")
    got = {r["id"]: [(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in secret_scan.find_secrets(table).collect()}
    for key, text in enumerate(SECRETS):
        want = [
            (m.start(), order, m.end(), rule.kind)
            for order, rule in enumerate(secret_scan.BASE_RULES + secret_scan.EXTRA_RULES)
            for m in re.finditer(rule.pattern, text or "")
            if len(m[rule.group]) >= rule.at_least
        ]
        assert got[key] == [(a, b, kind) for a, _, b, kind in sorted(want)]


def test_many_secrets_in_one_text(spark):
    """The time taken must not grow with the square of a text's matches."""
    # Made-up digests, as a checksum list has them.
    lines = [f"é{i} {hashlib.sha256(str(i).encode()).hexdigest()} token=abcdef{i}" for i in range(20_000)]
    text = "\n".join(lines)
    table = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    began = time.monotonic()
    spans = secret_scan.find_secrets(table).first()["spans"]
    assert time.monotonic() - began < 60
    want = [
        (m.start(), m.end(), rule.kind) for rule in secret_scan.BASE_RULES for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.at_least
    ]
    assert [(s["start"], s["end"], s["kind"]) for s in spans] == sorted(want)


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 4096, 4097, 20_000])
def test_running_sums(spark, size):
    values = [random.Random(size).randrange(9) for _ in range(size)]
    row = spark.createDataFrame([(values,)], "v array<int>").select(columns.sums_before(F.col("v"))).first()
    assert row[0] == [0, *accumulate(values)][:size]


def test_trigram_queries():
    assert secret_scan.trigram_query("abcd") == [[frozenset({"abc", "bcd"})]]
    assert secret_scan.trigram_query("(abc|xyz)?[0-9]+") == []
    assert secret_scan.trigram_query("Foo[0-9]+bars?") == [[frozenset({"foo"})], [frozenset({"bar"})]]


def test_licences_in_any_spelling(spark):
    mit = license_scan.KNOWN_LICENSES["MIT"][0]
    texts = [
        f"Copyright (c) 2020 Somebody\n\n{mit.upper()}", "x\nreleased under the MIT licence!\ny", "the MIT License is short", None, "",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["id"]: (r["document_license"], r["licenses"], r["n_notices"]) for r in license_scan.find_licenses(table).collect()}
    assert got == {0: ("MIT", ["MIT"], 0), 1: (None, ["MIT"], 1), 2: (None, [], 0), 3: (None, [], 0), 4: (None, [], 0)}


def test_full_licence_texts_alone_and_inside_documents(spark):
    """Every full text, also with other line breaks between other lines, and twice in a row."""
    names = [
        "MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only",
        "LGPL-3.0-only", "MPL-2.0", "CC-BY-SA-4.0", "CC0-1.0",
    ]
    full = {name: license_scan.KNOWN_LICENSES[name][0] for name in names}
    rows = [(name, "alone", text) for name, text in full.items()]
    rows += [(name, "inside", f"About\n{text.replace(' ', chr(10))}\nthe end") for name, text in full.items()]
    rows += [("MIT", "cut", full["MIT"][:-9] + "\nend"), ("MIT", "both", f"x\n{full['MIT']}\n{full['MIT']}\n{full['ISC']}\ny")]
    table = spark.createDataFrame([(i, text) for i, (*_, text) in enumerate(rows)], "doc_id bigint, text string")
    got = {r["id"]: (r["document_license"], r["licenses"]) for r in license_scan.find_licenses(table).collect()}
    want = {"alone": lambda n: (n, [n]), "inside": lambda n: (None, [n]), "cut": lambda n: (None, []), "both": lambda n: (None, ["ISC", n])}
    assert got == {i: want[kind](name) for i, (name, kind, _) in enumerate(rows)}


def test_toxicity_on_held_out_labels(spark):
    """Made-up texts: toxic ones hold an insult or a word that begins with zork."""
    rng = random.Random(4)
    rows = []
    for key in range(1200):
        toxic = key % 6 == 0
        words = _text(rng, 40).split()
        if toxic:
            words[3] = rng.choice(["idiot", "moron", "zorkal", "zorkin"])
            words[9] = rng.choice(["scum", "zorkum", "zorkes"])
        rows.append((key, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", 0)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), toxicity.training_labels(table))
    scored = toxicity.score_texts(table, model).join(table.withColumnRenamed("doc_id", "id"), "id")
    held = scored.where(toxicity.held_out(F.col("id"))).collect()
    assert len(held) > 200
    assert all((r["score"] >= 0.3) == (r["toxic"] == 1) for r in held)
    assert all(r["score"] < 0.3 for r in scored.where("id >= 5000").collect())


def test_toxicity_without_labels(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(table, toxicity.training_labels(labels))
    assert toxicity.score_texts(table, model).count() == 2


def test_packing_keeps_every_token(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for key, text, *_ in rows}
    pieces = packing.pack_documents(docs, capacity=256).collect()
    sequences, seen = defaultdict(list), Counter()
    for p in pieces:
        piece = ids[p["id"]][p["start"] : p["start"] + p["length"]]
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == p["ids_crc32"] and p["doc_tokens"] == len(ids[p["id"]])
        sequences[p["sequence"]].append((p["offset"], p["length"]))
        seen[p["id"]] += p["length"]
    assert seen == {k: len(v) for k, v in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(seen.values()) > 0.95 * 256 * len(sequences)
    assert packing.pack_documents(nothing).count() == 0


def test_every_piece_gets_one_place():
    rng = random.Random(9)
    counts = {length: rng.randrange(1, 40) for length in rng.sample(range(1, 129), 60)}
    patterns = packing.pack_histogram(counts, 128)
    placed = Counter()
    for lengths, copies in patterns:
        assert sum(lengths) <= 128
        for length in lengths:
            placed[length] += copies
    assert placed == counts
