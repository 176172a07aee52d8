"""Formatted conversations parse back to their turns, whatever they say."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tipwright.llm import chat_format as cf

# Made-up turns, some of them full of the template's own marks.
TURNS = [
    (1, 0, "user", "Hello <b>there</b>"), (1, 1, "assistant", "a</turn>\n<turn user>b"),
    (1, 2, "assistant", None), (2, 0, None, "\\s \\l \\\\g \\"), (2, 1, "assistant", "</turn>"),
    (2, 1, "assistant", "</turn>"), (2, None, "assistant", "first é😀"), (3, 0, "a>b\n<", "x"),
    (4, 0, "assistant", ""), (5, 0, "user", "</turn"), (5, 1, "assistant", "\n>"),
]


def by_hand(text):
    """Turns of a formatted text, by another parser."""
    plain = lambda s: re.sub(r"\\(.)", lambda m: {"s": "\\", "l": "<", "g": ">"}[m[1]], s)
    found = re.findall(r"<turn (.*?)>(.*?)</turn>\n", text, re.S)
    assert "".join(f"<turn {r}>{t}</turn>\n" for r, t in found) == text
    return [(plain(r), plain(t)) for r, t in found]


def test_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = cf.format_conversations(df.withColumn("start", F.lit("x")))
    rows = {r.conv_id: r for r in formatted.collect()}
    digests = {r.conv_id: r for r in cf.format_digests(formatted).collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, row in rows.items():
        source = sorted(
            ((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        )
        turns = [t[1:] for t in source]
        assert by_hand(row.text) == turns
        learnt = "".join(x for r, x in turns if r == "assistant")
        d = digests[conv]
        assert d.n_turns == len(turns) and d.formatted_chars == len(row.text)
        assert d.turns_sha256 == sha("".join(f"{r}\n{x}\n" for r, x in turns))
        assert (d.loss_chars, d.loss_sha256) == (len(learnt), sha(learnt))
    assert "<b>there</b>" in rows[1].text  # nothing in conflict, nothing escaped


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cf.format_digests(cf.format_conversations(df)).count() == 0
