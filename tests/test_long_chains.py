"""Components of long chains take few rounds, however their nodes are numbered."""

from __future__ import annotations

import random

import pytest

from tipwright.operators import components


@pytest.mark.parametrize("numbering", ["far end", "random"])
def test_long_chain(spark, monkeypatch, numbering):
    size = 300
    names = list(range(size, 0, -1))
    if numbering == "random":
        random.Random(7).shuffle(names)
    links = [(names[i], i) for i in range(size)] + [(names[i + 1], i) for i in range(size - 1)]
    rounds = []
    one = components._round
    monkeypatch.setattr(components, "_round", lambda *a: rounds.append(1) or one(*a))
    got = components.components(
        spark.createDataFrame([(n,) for n in names], "node long"),
        spark.createDataFrame(links, "node long, value long"),
    ).collect()
    assert {(r.label, r["size"]) for r in got} == {(1, size)} and len(got) == size
    assert len(rounds) <= 14
