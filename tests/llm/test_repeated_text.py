"""Removal of repeated passages against a look at every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pyarrow as pa

from tipwright.llm import repeated_text as rt
from tipwright.llm.bytehash import PrefixHash
from tipwright.llm.suffixes import sort_suffixes


def brute(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            if part in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(part)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        sha = hashlib.sha256(rest).hexdigest()
        out[doc_id] = (len(data), sum(gone), spans, sha, rest)
    return out


def found(spark, rows):
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, at int")
    got = rt.remove_repeated_text(df.repartition(3)).collect()
    return {r[0]: (*tuple(r)[1:5], bytes(r.kept)) for r in got}


def made_up(rng):
    word = lambda: "".join(rng.choices("abé ", k=rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (18, 25, 60, 200)]
    rows = []
    for i in range(40):
        parts = [text(rng.randint(0, 60)) for _ in range(3)]
        for part in rng.choices(shared, k=2):
            cut = rng.randint(0, 30)
            parts.insert(rng.randint(0, 3), part[cut:] if rng.random() < 0.5 else part)
        rows.append((i * 3, "".join(parts)))
    rows += [(1, rows[5][1]), (200, rows[5][1]), (201, "ab" * 400), (-9, "ab" * 300 + "c")]
    return rows + [(202, None), (203, ""), (204, "x" * 99), (205, "x" * 100), (206, "x" * 101)]


def test_equals_every_string(spark):
    rows = made_up(random.Random(3))
    assert found(spark, rows) == brute(rows)


def test_blocks_of_a_common_anchor(spark, monkeypatch):
    monkeypatch.setattr(rt, "BLOCK_COPIES", 4)
    rows = made_up(random.Random(8))
    assert found(spark, rows) == brute(rows)


def test_empty_table(spark):
    assert rt.remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    starts = rng.permutation(2900)[:500]
    segment = np.sort(rng.integers(0, 9, 500))
    order = sort_suffixes(PrefixHash(data), data, starts, segment, 60)
    want = sorted(
        range(500), key=lambda i: (segment[i], data[starts[i] : starts[i] + 60].tobytes(), i)
    )
    assert order.tolist() == want


def test_many_copies_in_different_surroundings():
    """One passage with different words around it in 8,000 documents, all made up."""
    rng = random.Random(4)
    words = lambda size: "".join(rng.choices(["river ", "stone ", "of ", "alpha "], k=20))[:size]
    passage = "".join(rng.choices("abcdefgh", k=110))
    n = 8000
    around = [(words(34) + passage + words(20)).encode() for _ in range(n)]
    same = pa.array(np.zeros(n, np.int64))
    rows = pa.table({
        "key": same, "low": same, "high": same, "doc_id": pa.array(range(n)),
        "at": pa.array(np.full(n, 64)), "left": pa.array(np.full(n, 64)),
        "around": pa.array(around, pa.binary()),
    })
    begun = time.process_time()
    docs, begins, ends = rt._repeated_spans(rows)
    assert time.process_time() - begun < 6
    seen, gone = set(), {}
    for doc, text in enumerate(around):
        for i in range(65):
            part = text[i : i + 100]
            if part in seen:
                gone.setdefault(doc, []).append(i)
            seen.add(part)
    got = {d: (b, e) for d, b, e in zip(docs.tolist(), begins.tolist(), ends.tolist())}
    assert got == {doc: (min(i), max(i) + 100) for doc, i in gone.items()}
