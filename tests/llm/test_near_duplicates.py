"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tipwright.llm import near_duplicates as nd


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] > label[j]:
                    label[i] = label[j]
                    changed = True
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def found(spark, rows, **options):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                               "doc_id long, text string, label string, key int")
    return {r[0]: tuple(r)[1:] for r in nd.near_duplicate_groups(df, **options).collect()}


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdef", k=5))
    rows = []
    for group in range(6):
        base = [word() for _ in range(rng.choice([30, 80, 200]))]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "One", "one", "a b c d", "A B C D", "a b c d e", "été a", "x " * 9000]
    rng.shuffle(rows)
    rows = [(i * 7 - 50, t) for i, t in enumerate(rows)]
    assert found(spark, rows) == brute(rows)


def test_blocks_of_a_common_key(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 3)
    rng = random.Random(9)
    base = [str(rng.random()) for _ in range(60)]
    rows = []
    for i in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(60)] = str(rng.random())
        rows.append((i, " ".join(copy)))
    assert found(spark, rows) == brute(rows)


def test_keys_follow_the_threshold(spark):
    for percent in (50, 70, 80, 85, 90, 100):
        cut = nd.scheme(percent)
        assert cut.places <= nd.MAX_PLACES
        assert nd._more_than(cut.max_distance, cut.places, 1 - percent / 100) <= nd.MISSED
    rng = random.Random(12)
    rows = []
    for i in range(150):
        base = [str(rng.random()) for _ in range(94)]
        copy = [*base[:-10], *(str(rng.random()) for _ in range(10))]  # 80 of 100 shingles
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(copy))]
    assert found(spark, rows, percent=80) == brute(rows, 80)


def test_all_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(3)
    for percent in (80, 85):
        cut = nd.scheme(percent)
        first = rng.integers(0, 2**16, (500, cut.places)).astype(np.uint16)
        second = first.copy()
        for row in second:
            # Two places of every chunk but one: the hardest case.
            spread = [c * cut.chunk_places + p for c in range(cut.chunks)
                      for p in rng.permutation(cut.chunk_places)[:2]]
            row[rng.permutation(spread)[: cut.max_distance]] += 1
        keys = []
        for side in (first, second):
            batch = pa.RecordBatch.from_pydict(
                {"doc_id": list(range(500)), "signature": [row.tobytes() for row in side]}
            )
            keys.append(next(nd._keys(cut)([batch]))["key"].to_numpy().reshape(500, -1))
        assert all(np.intersect1d(a, b).size for a, b in zip(*keys))
        assert np.unique(keys[0]).size == keys[0].size


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(df).count() == 0
