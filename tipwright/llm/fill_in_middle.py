"""Texts rearranged for training a model to fill in a missing middle.

A text is cut into prefix, middle and suffix, which are put in another order, each
behind its mark.  Nothing is copied for that: a piece table describes the result as
stretches of two buffers that never change, the text and the marks.  Cutting splits
a stretch, arranging permutes them, and the inverse order gives the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before prefix, middle and suffix.
MARKS = ("<P>", "<M>", "<S>")
#: The order of prefix (0), middle (1) and suffix (2) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Characters that are encoded at once, and rows that are handed on at once.
BLOCK = 1 << 20
SLICE = 256


class Piece(NamedTuple):
    """A stretch of an immutable buffer."""

    buffer: str
    start: int
    end: int


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """The same table with a border after `at` characters, where one piece becomes
    two (one of them empty if there is a border already)."""
    for i, piece in enumerate(pieces):
        size = piece.end - piece.start
        if at <= size:
            middle = piece.start + at
            halves = [piece._replace(end=middle), piece._replace(start=middle)]
            return pieces[:i] + halves + pieces[i + 1 :]
        at -= size
    raise ValueError("the cut lies behind the text")


def arrange(pieces: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of `form`, each behind its mark."""
    return [p for i in ORDERS[form] for p in (Piece(MARKS[i], 0, len(MARKS[i])), pieces[i])]


def restore(text: str, form: str) -> list[Piece]:
    """The pieces of a rearranged text in their first order, without the marks."""
    if form not in ORDERS:
        return [Piece(text, 0, len(text))]
    starts = [text.index(MARKS[i]) for i in ORDERS[form]]
    found = {
        i: Piece(text, start + len(MARKS[i]), end)
        for i, start, end in zip(ORDERS[form], starts, [*starts[1:], len(text)])
    }
    return [found[i] for i in sorted(found)]


def stream(pieces: list[Piece]) -> Iterator[str]:
    """The described text in blocks."""
    for buffer, start, end in pieces:
        for at in range(start, end, BLOCK):
            yield buffer[at : min(at + BLOCK, end)]


def digest(pieces: list[Piece]) -> str:
    """Hex SHA-256 of the described text in UTF-8."""
    sha = hashlib.sha256()
    for block in stream(pieces):
        sha.update(block.encode())
    return sha.hexdigest()


def _rearrange(
    text: str, doc_id: int | None, seed: int, plain: int, suffix_first: int
) -> tuple[str, list[Piece]]:
    """The form of a text and its pieces in that form."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    sha = hashlib.sha256(name.encode()).digest()
    first, second, chance, order = (int.from_bytes(sha[i : i + 4]) for i in range(0, 16, 4))
    pieces = [Piece(text, 0, len(text))]
    if not text or chance % 100 >= 100 - plain or any(mark in text for mark in MARKS):
        return "plain", pieces
    for at in sorted((first % (len(text) + 1), second % (len(text) + 1)), reverse=True):
        pieces = cut(pieces, at)
    form = "spm" if order % 100 < suffix_first else "psm"
    return form, arrange(pieces, form)


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Every document as `doc_id, n, form, prefix_chars, middle_chars, text`.

    `form` is `psm` or `spm` after the order of prefix, suffix and middle, or
    `plain` for texts left as they are: `plain_percent` of all, and those that are
    empty or hold a mark.  `n` counts the characters (code points) of the source;
    the lengths are null for plain texts.  Cuts and form depend on `seed` and
    `doc_id` alone.

    A null text is empty, and rows with a null `doc_id` share their chances.
    Repeated rows all stay.  An empty table gives no rows.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE).to_pylist()
                rows = []
                for row in part:
                    text = row["text"] or ""
                    form, pieces = _rearrange(
                        text, row["doc_id"], seed, plain_percent, suffix_first_percent
                    )
                    sizes = {}
                    if form in ORDERS:
                        sizes = {i: p.end - p.start for i, p in zip(ORDERS[form], pieces[1::2])}
                    rows.append({
                        "doc_id": row["doc_id"], "n": len(text), "form": form,
                        "prefix_chars": sizes.get(0), "middle_chars": sizes.get(1),
                        "text": "".join(stream(pieces)),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    longs = ["doc_id", "n", "prefix_chars", "middle_chars"]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
    schema = pa.schema([(c, pa.int64() if c in longs else pa.string()) for c in names])
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(
        rearrange,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string",
    )


def restored_digests(rearranged: DataFrame) -> DataFrame:
    """The rearranged documents with `output_sha256` and `restored_sha256`, the
    digests of their text and of the source rebuilt from it, in place of `text`."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["text"], batch["form"])
            digests = [
                (digest([Piece(text, 0, len(text))]), digest(restore(text, form)))
                for text, form in ((t.as_py(), f.as_py()) for t, f in texts)
            ]
            out = batch.drop_columns(["text"])
            for i, name in enumerate(("output_sha256", "restored_sha256")):
                out = out.append_column(name, pa.array([d[i] for d in digests], pa.string()))
            yield out

    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "text"
    ).mapInArrow(
        check,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
        "output_sha256 string, restored_sha256 string",
    )
