"""Chat formatting: one training string per conversation, with the texts that carry loss marked.

A conversation's turns are collected as structs, sorted, and adjacent turns of one
role are merged into one block. The string is the blocks in order::

    <|im_start|>ROLE<|im_sep|>TEXT<|im_next|>TEXT<|im_end|>

``<|im_next|>`` parts the texts of merged turns, so the turns can be read back. In
roles and texts every ``<|`` is written ``<||``; a marker's ``<|`` is never followed
by a bar, so texts that hold marker strings stay texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of (text, loss).

    ``turns`` has conv_id, turn, role and text, one row per turn; other columns are
    ignored. The segments' texts, joined, are the training string; ``loss`` marks the
    segments to learn from, which are the assistant's texts.

    A null text or role counts as empty. Turns are ordered by turn (null first), then
    role, then text, so repeated turn numbers always come out alike; repeated rows are
    turns of their own. Rows with a null conv_id form one conversation. An empty table
    gives no rows.
    """
    collected = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                              F.coalesce("text", F.lit("")).alias("text"))
                 .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    roles_before = F.slice(F.concat(F.array(F.lit(None).cast("string")), F.transform("turns", lambda t: t["role"])),
                           1, F.size("turns"))

    def turn_segments(turn: Column, before: Column) -> Column:
        header = F.concat(F.lit(START), escape(turn["role"]), F.lit(SEP))
        lead = (F.when(before.isNull(), header)
                .when(before == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), header)))
        return F.array(F.struct(lead.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == LOSS_ROLE).alias("loss")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return collected.select("conv_id", F.concat(F.flatten(F.zip_with("turns", roles_before, turn_segments)), closing)
                            .alias("segments"))


def chat_string(segments: Column) -> Column:
    """The training string of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a training string: an array of (role, text), merged turns parted again."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>|<\|im_end\|>"), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substring_index(b, SEP, -1), r"<\|im_next\|>"),
        lambda text: F.struct(unescape(F.substring_index(b, SEP, 1)).alias("role"), unescape(text).alias("text")))))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation, counts and hashes of the turns and the loss text as read back from the training string."""
    turn_lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", chat_string(F.col("segments")).alias("formatted"),
                         loss_text(F.col("segments")).alias("loss"))
            .select("*", read_turns(F.col("formatted")).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turn_lines.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
