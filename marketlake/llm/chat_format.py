"""Chat formatting: turns become one training text with a loss mask.

A conversation is written as blocks ``### role: text</turn>``. Adjacent turns
of one role share a block; each text keeps its own ``</turn>``. The two
control strings and the escape character are escaped inside texts, so the
turns can be read back exactly. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, END = "###", "</turn>"
# Escapes in the order of writing. Afterwards every backslash starts a pair,
# so reading them back in reverse order is exact.
ESCAPES = [("\\", "\\b"), (HEAD, "\\h"), (END, "\\e"), (": ", "\\c")]
TEXT_ESCAPES = ESCAPES[:3]


def _escape(text: Column, escapes: list[tuple[str, str]]) -> Column:
    for plain, written in escapes:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id`, `formatted`, `loss_spans`.

    `turns` has conv_id, turn, role and text; other columns are ignored.
    `loss_spans` lists start and length, in characters of `formatted`, of each
    assistant text. Null texts and roles count as empty, null turn numbers
    come first, equal turn numbers are ordered by role and text, and repeated
    rows stay repeated. Rows with a null conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        t.role.alias("role"), F.concat(F.lit(HEAD + " "), _escape(t.role, ESCAPES), F.lit(": ")).alias("head"),
        _escape(t.text, TEXT_ESCAPES).alias("body")))
    nothing = F.struct(F.lit(None).cast("string").alias("role"), F.lit(0).alias("end"), F.array().cast("array<string>").alias("pieces"),
                       F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    merged = collected.select("conv_id", written.alias("written")).select("conv_id", F.aggregate("written", nothing, _merge).alias("all"))
    return merged.select("conv_id", F.array_join("all.pieces", "").alias("formatted"), F.col("all.spans").alias("loss_spans"))


def _merge(before: Column, turn: Column) -> Column:
    """What is written so far and one more turn: in the last block if that has the same role, else in a new one."""
    head = F.when(turn.role.eqNullSafe(before.role), F.lit("")).otherwise(turn["head"])
    start = before.end + F.char_length(head)
    span = F.struct(start.alias("start"), F.char_length(turn.body).alias("length"))
    return F.struct(
        turn.role.alias("role"), (start + F.char_length(turn.body) + len(END)).alias("end"),
        F.concat(before.pieces, F.array(head, turn.body, F.lit(END))).alias("pieces"),
        F.when(turn.role == "assistant", F.concat(before.spans, F.array(span))).otherwise(before.spans).alias("spans"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns of formatted conversations: `conv_id`, `place`, `role`, `text`."""
    pieces = formatted.select(
        "conv_id", F.posexplode(F.split("formatted", F.lit(END))).alias("place", "piece"),
        (F.size(F.split("formatted", F.lit(END))) - 1).alias("n"),
    ).where("place < n")
    head = F.regexp_extract("piece", rf"(?s)^{HEAD} (.*?): ", 0)
    split = pieces.select("conv_id", "place", "piece", head.alias("head"))
    role = F.when(F.col("head") != "", F.expr(f"substring(head, {len(HEAD) + 2}, length(head) - {len(HEAD) + 3})"))
    upto = Window.partitionBy("conv_id").orderBy("place")
    return split.select(
        "conv_id", "place",
        _unescape(F.last(role, ignorenulls=True).over(upto)).alias("role"),
        _unescape(F.expr("substring(piece, length(head) + 1)")).alias("text"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from them."""
    turn = F.struct("place", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("said"))
    turns = read_turns(formatted).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns = turns.select(
        F.col("conv_id").alias("id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns.said", "").cast("binary"), 256).alias("turns_sha256"),
    )
    under_mask = F.transform(
        "loss_spans", lambda s: _unescape(F.substring("formatted", s.start + 1, s.length))
    )
    masked = formatted.select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(under_mask, "").alias("loss"),
    )
    return masked.join(turns, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "n_turns", "turns_sha256",
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
