"""Phrases and their counts equal those of a plain count over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tipwright.llm import phrases

SCHEMA = "doc_id long, lang string, text string"


def plain_collocations(rows, least, percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for at in range(len(words) - n + 1):
                    counts[lang][tuple(words[at : at + n])] += 1
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in found.items():
            for n in range(2, len(p)):
                for at in range(len(p) - n + 1):
                    longest[p[at : at + n]] = max(longest[p[at : at + n]], a)
        ranked = []
        for p, a in found.items():
            if longest[p] * 100 >= percent * a:
                continue
            score, _, l, r = min(
                (2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                for k in range(1, len(p))
            )
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up_rows():
    """Texts made up for the test: few words, so that phrases recur, and odd ones."""
    pick = random.Random(3)
    words = ["new", "York", "CITY", "of", "the", "é", "straße", "\x1c", "a-b", "of the", "new york city"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "?"]
    rows = [
        (i, pick.choice(["en", "de", None, "und"]),
         "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(40))))
        for i in range(150)
    ]
    rows += [(900, "en", None), (901, "en", ""), (902, "en", " \t.,\n"), (902, "en", "new york")]
    rows += [(903, "fr", "one two three four five " * 2000), (903, "fr", "one two three four five " * 9)]
    return rows


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("count", F.lit("x"))
    for top in (2000, 7):
        got = phrases.collocations(df, least=10, top=top)
        assert {tuple(r) for r in got.collect()} == plain_collocations(rows, 10, 80, top)


def test_small_blocks_keep_every_word(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 40)
    text = b"one Two three four. five six " * 50
    blocks = list(phrases._words([text]))
    assert len(blocks) > 10
    words = text.lower().replace(b".", b" \xff ").split()
    assert [w for block in blocks for w in block if w] == [*words, phrases.BREAK]


def test_texts_counted_in_parts(spark):
    """A task that counts a few words at a time loses no phrase between them."""
    rows = made_up_rows()
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=10, task_words=25)
    assert {tuple(r) for r in got.collect()} == plain_collocations(rows, 10, 80, 2000)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
