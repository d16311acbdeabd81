"""Format conversations as training text, with Spark expressions only.

The turns of a conversation are collected in order, adjacent turns of the same
role share one block, and the pieces are joined:

    <|start|>user<|text|>first turn<|next|>second turn<|end|><|start|>assistant<|text|>...

Every control string begins with ``<|``.  In texts and roles a ``<``, any
number of backslashes and a ``|`` get one more backslash, so no text can hold
a control string and reading back restores it exactly.

Besides the text there is its loss mask: ``segments`` are the consecutive
parts of the text, each marked whether a model is trained on it.  These are
the assistant's texts.

Defined results: turns are ordered by ``turn``, ties by role and text, NULL
first; repeated rows are turns of their own; NULL roles and texts are empty.
A conversation is one row, so it has to fit into one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments`` (array of ``text``, ``trained``)."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        role = turn["role"]
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        head = F.when(before.eqNullSafe(role), F.lit(NEXT)).otherwise(F.concat(F.lit(START), escaped(role), F.lit(TEXT)))
        tail = F.when(F.get("turns", i + 1)["role"].eqNullSafe(role), F.lit("")).otherwise(F.lit(END))
        part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(part(head, F.lit(False)), part(escaped(turn["text"]), role == trained_role), part(tail, F.lit(False)))

    chats = chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return chats.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|end\|>", -1)

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(START) + 1, F.length(block)), r"<\|text\|>", 2)
        texts = F.split(parts[1], r"<\|next\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescaped(parts[0]).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return checksums of what was read."""
    chats = format_chats(turns).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"]))
    chats = chats.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"), lines.alias("lines"), F.array_join(trained, "").alias("loss"))
    return chats.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
