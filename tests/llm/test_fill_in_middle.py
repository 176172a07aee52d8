"""Rearranged texts follow the rule and give their source back."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tipwright.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string"


def by_rule(doc_id, text):
    """The expected form, lengths and output, by slicing."""
    sha = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(sha[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_and_round_trip(spark):
    texts = ["", None, "a", "é😀 b", "has <S> inside", "<P", "x\n" * 30, "1234567890" * 7]
    rows = [(i, texts[i % len(texts)]) for i in range(400)]
    rows += [(5, texts[5]), (-3, "minus"), (1000, "long 😀 text " * 300_000)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("form", F.lit("x"))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected, seen = [], set()
    for doc_id, text in rows:
        form, prefix, middle, output = by_rule(doc_id, text or "")
        seen.add(form)
        source = text or ""
        expected.append((doc_id, len(source), form, prefix, middle, sha(output), sha(source)))
    got = fim.restored_digests(fim.fill_in_middle(df)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert seen == {"plain", "psm", "spm"}


def test_cuts_split_pieces():
    whole = [fim.Piece("abcdef", 0, 4), fim.Piece("xyz", 1, 3)]
    for at in range(7):
        pieces = fim.cut(whole, at)
        assert "".join(fim.stream(pieces)) == "abcdyz" and len(pieces) == 3


def test_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "some text"), (None, None)], SCHEMA)
    out = fim.restored_digests(fim.fill_in_middle(df)).collect()
    assert {r.restored_sha256 for r in out} == {
        hashlib.sha256(t).hexdigest() for t in (b"some text", b"")
    }
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
