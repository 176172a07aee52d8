"""Packed pieces cover every document exactly and leave almost no padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from tipwright.llm import packing
from tipwright.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, text string, start long"


def check(rows, pieces, window):
    ids_of = encoder(default_tokenizer())
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(docs) == {i for i, _ in rows}
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 1], np.uint32)
        at = 0
        for p in sorted(docs[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length])
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= window
    return [sum(p.length for p in parts) for parts in sequences.values()]


def test_cover_and_padding(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{rng.randint(0, 900)}" for _ in range(rng.randint(0, 300))))
            for i in range(120)]
    rows += [(500, None), (501, ""), (502, "long text " * 4000), (-3, rows[0][1])]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).coalesce(1)
    pieces = packing.pack_documents(df, default_tokenizer(), window=256).collect()
    sizes = check(rows, pieces, 256)
    assert sum(s < 256 for s in sizes) <= 1


def test_neighbours_share_words(spark):
    topics = [[f"{t}{i}word" for i in range(30)] for t in "abcd"]
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(topics[i % 4], k=20))) for i in range(80)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).coalesce(1)
    pieces = packing.pack_documents(df, default_tokenizer(), window=512).collect()
    check(rows, pieces, 512)
    order = [p.doc_id % 4 for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert np.mean([a == b for a, b in zip(order, order[1:])]) > 0.8  # by chance: 0.25


def test_neighbours_from_all_parts_of_the_table(spark):
    topics = [[f"{t}{i}word" for i in range(30)] for t in "abcdefgh"]
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(topics[i // 8 % 8], k=20))) for i in range(640)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(64, "doc_id")
    pieces = packing.pack_documents(df, default_tokenizer(), window=512).collect()
    check(rows, pieces, 512)
    order = [p.doc_id // 8 % 8 for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert np.mean([a == b for a, b in zip(order, order[1:])]) > 0.8  # by chance: 0.125


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(df, default_tokenizer()).count() == 0


def test_index_forgets_used_documents():
    """Lists get shorter as documents are used; the neighbours stay the same."""
    draw = np.random.default_rng(3)
    docs = [draw.integers(0, 300, 40).astype(np.uint32) for _ in range(200)]
    idf = np.linspace(3, 0.1, 300).astype(np.float32)
    full, index = packing.Index(docs, idf), packing.Index(docs, idf)
    for i in range(0, 200, 2):
        index.take(i)
    scores = np.zeros(200)
    for term in full.queries[7]:
        here = slice(full.first[term], full.first[term + 1])
        scores[full.places[here]] += full.weights[here]
    index.take(7)
    want = [i for i in np.argsort(-scores, kind="stable") if i % 2 and i != 7 and scores[i] > 0]
    assert list(index.neighbours(7)) == want and len(want) > packing.BEST
    assert len(index.places) < 0.6 * len(full.places)
