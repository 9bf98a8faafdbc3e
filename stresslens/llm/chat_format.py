"""Format conversations as training texts with a loss mask, and read them back.

A conversation's turns are collected, sorted and merged into blocks of one role. A block
is ``<|role|>assistant<|text|>first<|next|>second<|end|>``, with ``<|next|>`` between
merged turns. The result is a list of segments, whose texts in a row are the formatted
conversation. Each segment says whether a model learns from it; only the texts of the
``trained`` roles are, marks are not.

Texts may hold anything. Control strings inside them, those of this template and the
usual instruction marks (``</s>``, ``[INST]``, ``<<SYS>>``), get a backslash after their
first sign, and one that already has backslashes there gets one more. So no text can
pass for a mark, and taking one backslash away restores every text exactly.

Everything is built from Spark expressions, in time linear in the conversation's length.

Edge cases: a null text or role is empty; turns with the same number are sorted by role,
then text, and turns without a number come first; repeated rows are turns of their own;
rows without a conversation id form one conversation; an empty table gives an empty
result. Only the four named columns are read, so further columns never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"  # what makes a control string of an opening < or [


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _block_starts(turns: Column) -> Column:
    """The places, from 1, of the turns whose role differs from the one before, and the place behind the last turn."""
    changes = F.filter(F.sequence(F.lit(1), F.size(turns)), lambda i: (i == 1) | (F.get(turns, i - 1)["role"] != F.get(turns, i - 2)["role"]))
    return F.concat(changes, F.array(F.size(turns) + 1))


def _blocks(turns: Column, starts: Column) -> Column:
    """Adjacent turns of one role as one block: (role, texts). Both arguments are plain columns, as every block looks them up."""

    def block(i: Column) -> Column:
        start = F.get(starts, i)
        texts = F.transform(F.slice(turns, start, F.get(starts, i + 1) - start), lambda t: t["text"])
        return F.struct(F.get(turns, start - 1)["role"].alias("role"), texts.alias("texts"))

    return F.transform(F.sequence(F.lit(0), F.size(starts) - 2), block)


def _segments(block: Column, trained: tuple[str, ...]) -> Column:
    """A block's marks and texts in order; every text has a segment of its own."""
    no = F.lit(False)
    start = F.concat(F.lit(ROLE), escape(block["role"]), F.lit(TEXT))
    texts = F.transform(
        block["texts"],
        lambda x, i: F.array(_segment(F.when(i == 0, start).otherwise(F.lit(NEXT)), no), _segment(escape(x), block["role"].isin(*trained))),
    )
    return F.concat(F.flatten(texts), F.array(_segment(F.lit(END), no)))


def format_conversations(
    conversations: DataFrame, trained: tuple[str, ...] = ("assistant",), id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """(id, segments) of every conversation; ``segments`` has (text, trained) in order."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    turns = conversations.groupBy(F.col(id_col).alias(id_col)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = turns.withColumn("starts", _block_starts(F.col("turns"))).select(id_col, _blocks(F.col("turns"), F.col("starts")).alias("blocks"))
    return blocks.select(id_col, F.flatten(F.transform("blocks", lambda b: _segments(b, trained))).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column | str) -> Column:
    """What a model learns from, as it stood in the conversation, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def _parts(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as they were: an array of (role, text)."""

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring_index(block, TEXT, 1), ROLE, -1))
        return F.transform(_parts(F.get(_parts(block, TEXT), F.lit(1)), NEXT), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(F.filter(_parts(text, END), lambda b: b != ""), turns))


def describe_formatted(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Sizes and digests of the turns and of the trained text, both read back from the formatted conversations."""
    texts = formatted.select(id_col, formatted_text(F.col("segments")).alias("text"), trained_text(F.col("segments")).alias("loss"))
    read = texts.select(id_col, "loss", F.length("text").cast("long").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
