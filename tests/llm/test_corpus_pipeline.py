"""All stages in a row over small tables."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
from hirelake.llm import mixing

DOCUMENTS = "doc_id bigint, source string, lang string, n_chars bigint, text string"
LABELS = "doc_id bigint, quality int, toxic int"


def _write(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_toxic_texts_and_copies_go_and_the_rest_is_packed(spark, tmp_path, monkeypatch):
    """Made-up texts: toxic ones hold insults; every tenth clean one has an exact and a near copy."""
    mixed = []
    mix = mixing.mix_sources
    monkeypatch.setattr(mixing, "mix_sources", lambda docs, weights: mixed.append(docs) or mix(docs, weights))
    rng = random.Random(6)
    documents, labels, toxic, copies = [], [], set(), defaultdict(set)
    for key in range(900):
        words = [f"w{rng.randrange(4000)}" for _ in range(80)]
        if key % 6 == 0:
            toxic.add(key)
            words[3], words[9] = rng.choice(["idiot", "moron"]), "scum"
        documents.append((key, "abc"[key % 3], "en", 1, " ".join(words)))
        labels.append((key, 1, int(key % 6 == 0)))
        if key % 10 == 5:
            documents.append((1000 + key, "a", None, None, " ".join(words)))
            documents.append((2000 + key, None, "en", 1, " ".join([*words[:-1], "edited"])))
            copies[key] = {key, 1000 + key, 2000 + key}
    documents += [(5000, "a", "en", 0, None), (5001, None, None, None, "few words")]
    pieces = corpus_pipeline.run(spark, _write(spark, tmp_path, documents, labels)).collect()

    left = [r["doc_id"] for r in mixed[0].collect()]
    assert len(left) == len(set(left)) and not toxic & set(left)
    assert all(len(group & set(left)) == 1 for group in copies.values())
    alone = {d[0] for d in documents} - toxic - set().union(*copies.values())
    assert alone <= set(left)

    assert {p["doc_id"] for p in pieces} <= set(left)
    room = defaultdict(list)
    for p in pieces:
        room[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in room.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [], [])).isEmpty()
