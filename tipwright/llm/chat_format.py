"""Conversations as training text that parses back to exactly the same turns.

A turn is written as `<turn ROLE>TEXT</turn>` and a line feed.  The parser splits
at the closing mark, takes the role up to the first `>` and resolves escapes.  A
turn is first rendered as it is and parsed again; only if other turns than the
source come back are its role and text escaped.  `\\s`, `\\l` and `\\g` stand for a
backslash, `<` and `>`.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"
ESCAPES = [("\\", "\\s"), ("<", "\\l"), (">", "\\g")]


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(">"), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as an array of `role, text`."""
    pieces = F.split(formatted, CLOSE)
    mark = lambda piece: F.instr(piece, ">")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            unescape(
                F.substring(piece, F.lit(len(OPEN) + 1), mark(piece) - len(OPEN) - 1)
            ).alias("role"),
            unescape(F.substring(piece, mark(piece) + 1, F.length(piece))).alias("text"),
        ),
    )


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation from rows `conv_id, turn, role, text`.

    Returns `conv_id`, the formatted `text`, and `spans`: for each turn the
    character offset where it starts, the offset and length of its text, and
    whether training counts the loss there (turns of role `learn`).

    Rows are ordered by `turn`, then role and text; repeated rows all stay.  Null
    roles and texts are empty.  A null `turn` comes first; rows with a null
    `conv_id` form one conversation.
    """
    rows = turns.select(
        "conv_id", "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("body"),
    )
    plain = _render(F.col("role"), F.col("body"))
    same = parse(plain) == F.array(F.struct(F.col("role"), F.col("body").alias("text")))
    rows = rows.withColumn("same", same)
    shown = lambda c: F.when(F.col("same"), F.col(c)).otherwise(escape(F.col(c)))
    rows = rows.withColumns({"shown_role": shown("role"), "shown": shown("body")})
    rows = rows.withColumn("piece", _render(F.col("shown_role"), F.col("shown")))
    earlier = (
        Window.partitionBy("conv_id").orderBy("turn", "role", "body")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0))
    rows = rows.select("conv_id", "role", "shown_role", "shown", "piece", start.alias("start"))
    turn = F.struct(
        "start",
        (F.col("start") + len(OPEN) + F.length("shown_role") + 1).alias("text_start"),
        F.length("shown").cast("long").alias("text_chars"),
        (F.col("role") == learn).alias("loss"),
        "piece",
    )
    return (
        rows.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.piece", "").alias("text"),
            F.transform("turns", lambda t: t.dropFields("piece")).alias("spans"),
        )
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, with escapes resolved."""
    pieces = F.slice(F.split(formatted, CLOSE), 1, F.size(spans))
    masked = F.zip_with(
        pieces, spans,
        lambda piece, span: F.when(
            span["loss"],
            unescape(
                F.substring(
                    piece, (span["text_start"] - span["start"] + 1).cast("int"),
                    span["text_chars"].cast("int"),
                )
            ),
        ).otherwise(""),
    )
    return F.array_join(masked, "")


def format_digests(formatted: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives: `conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars`."""
    lines = F.transform(
        F.col("read"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return formatted.select(
        "conv_id", "text", parse(F.col("text")).alias("read"),
        loss_text(F.col("text"), F.col("spans")).alias("learnt"),
    ).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
