"""Planted benchmark passages are found, also edited ones, and nothing else."""

from __future__ import annotations

import random

import numpy as np

from tipwright.llm import contamination as ct


def score(a, b):
    """Smith-Waterman score by the textbook table."""
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            step = ct.MATCH if x == y else ct.MISMATCH
            table[i, j] = max(
                0, table[i - 1, j - 1] + step, table[i - 1, j] + ct.GAP, table[i, j - 1] + ct.GAP
            )
    return table.max()


def test_alignment_equals_table():
    rng = np.random.default_rng(6)
    pairs = [
        [rng.integers(4, 12, n).astype(np.uint64) * np.uint64(4) for n in rng.integers(0, 30, 2)]
        for _ in range(60)
    ]
    got = ct.alignment_scores([a for a, _ in pairs], [b for _, b in pairs])
    assert got.tolist() == [score(a, b) for a, b in pairs]


def test_planted_passages(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(12)]
    docs, want = [], set()
    for doc_id in range(120):
        words = [word() for _ in range(rng.randint(0, 300))]
        if doc_id % 3 == 0:
            item = doc_id % 12
            copy = items[item][1].split()
            for _ in range(rng.randint(0, 4)):  # edited words
                copy[rng.randrange(len(copy))] = word()
            if doc_id % 2:
                copy.insert(10, word())
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() for w in copy]
            want.add((doc_id, item))
        docs.append((doc_id, " ".join(words), "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, " ".join(items[1][1].split()[:6]), "x")]
    items += [(90, None), (91, ""), (None, "a b c"), (1, items[1][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = ct.find_contamination(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert ct.find_contamination(df.limit(0), benchmark).count() == 0
    assert ct.find_contamination(df, benchmark.limit(0)).count() == 0


def test_copy_with_few_words_in_a_row(spark):
    item = [f"w{i}" for i in range(30)]
    edited = [f"x{i}" if i % 4 == 3 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, "w0 w1 x")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    rows = ct.find_contamination(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in rows] == [(1, 7, (2 * 23 - 7) / 60)]


def test_common_words_align_nothing(spark):
    """Documents and items that share only a common phrase."""
    text = lambda kind, i: " ".join([*(f"{kind}{i}x{k}" for k in range(9)), "which of the", f"{kind}{i}"])
    docs = spark.createDataFrame([(i, text("d", i)) for i in range(300)], "doc_id long, text string")
    items = spark.createDataFrame([(i, text("i", i)) for i in range(300)], "item_id long, text string")
    assert ct.choose_seeds(docs, items)[0].isEmpty()
    assert ct.find_contamination(docs, items).isEmpty()


def test_edited_copies_among_common_phrases(spark):
    """Items of common phrases, one of them copied by more documents than hold a rare n-gram."""
    rng = random.Random(8)
    phrases = [" ".join(f"{c}{i}" for c in "abc") for i in range(12)]
    items = [(i, " ".join(rng.choice(phrases) + f" {rng.choice('pqrst')}" for _ in range(9))) for i in range(20)]
    docs = [" ".join(f"{rng.choice(phrases)} {rng.random()}" for _ in range(9)) for _ in range(900)]
    want = set()
    for n in range(400):
        item = rng.choice([0, n % 20])
        copy = items[item][1].split()
        for at in rng.sample(range(len(copy)), 4):
            copy[at] = str(rng.random())
        want.add((len(docs), item))
        docs.append(" ".join([str(rng.random()), *copy]))
    rows = ct.find_contamination(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    found = {(r.doc_id, r.item_id) for r in rows if r.score > 0.7}
    assert len(want & found) >= 0.9 * len(want) and not found - want


def test_long_item_among_short_ones(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    items = spark.createDataFrame([(1, long), (2, "one two three four five")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"x {long} y"), (2, "so one two three four five")], "doc_id long, text string")
    rows = ct.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in rows) == [(1, 1, 1.0), (2, 2, 1.0)]
