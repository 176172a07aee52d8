"""Licence names equal those of a plain search; quoted licences are recognised."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tipwright.llm import licenses
from tipwright.llm.license_texts import FINER_NAMES, NAMES, TEXTS

SCHEMA = "doc_id long, text string"
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_rows():
    """Texts made up for the test from pieces of licence names and other words."""
    pick = random.Random(5)
    words = ["GNU", "general", "public", "License", "apache", "cc", "BY", "mit", "nc", "é", "x1"]
    texts = [
        "".join(pick.choice(words) + pick.choice([" ", "-", ", ", "\n", "\x00"])
                for _ in range(pick.randrange(60)))
        for _ in range(300)
    ]
    return [*texts, None, "", "...", "MIT License", "MIT License", "mit licenseé", "cc by " * 400_000]


def test_names_equal_a_plain_search(spark):
    rows = list(enumerate(made_up_rows()))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("labels", F.lit("x"))
    got = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words = lower_words(text)
        places = [
            (at, label)
            for name, label in NAMES.items()
            for at in range(len(words))
            if words[at] == name.split()[0] and words[at : at + len(name.split())] == name.split()
        ]
        r = got[doc_id]
        starts = [at for at, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score >= 0.5 or not places)


def test_runs_are_the_longest():
    """At every word, the longest run that also stands in a wording."""
    texts = {"a": "x y z x y w", "b": "y w x y z z"}
    scanner = licenses.Scanner({}, texts)
    inside = {
        tuple(t.split()[i:j]) for t in texts.values() for i in range(6) for j in range(i + 1, 7)
    }
    pick = random.Random(2)
    for _ in range(200):
        words = [pick.choice("xyzwq") for _ in range(12)]
        lengths = {end: n for end, n, _, last in scanner.runs(" ".join(words).encode()) if not last}
        for end in range(1, 13):
            longest = max((n for n in range(1, end + 1) if tuple(words[end - n : end]) in inside), default=0)
            assert lengths.get(end, 0) == longest


def test_edited_wordings_are_recognised():
    scanner = licenses.Scanner({**NAMES, **FINER_NAMES}, TEXTS)
    pick = random.Random(4)
    for label, text in TEXTS.items():
        words = lower_words(text)
        edited = [w if pick.random() > 0.03 else "changed" for w in words]
        other = ["some", "words", "before"] * 30
        _, _, exact = scanner.scan(" ".join(other + words + other).encode())
        _, _, near = scanner.scan(" ".join(other + edited + other).encode())
        assert exact[label] == 1
        assert near[label] >= licenses.LEAST_COVER
        assert all(share < licenses.LEAST_COVER for name, share in exact.items() if name != label)


def test_blocks_of_a_long_text(monkeypatch):
    """Runs go on over the borders of blocks."""
    text = ("é word " + TEXTS["mit"] + " GNU General Public License, ").encode() * 3
    scanner = licenses.Scanner(NAMES, TEXTS)
    whole = scanner.scan(text)
    monkeypatch.setattr(licenses, "BLOCK", 7)
    assert scanner.scan(text) == whole and len(whole[1]) == 3


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
