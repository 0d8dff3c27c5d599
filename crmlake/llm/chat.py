"""Conversations as training text with a loss mask, in Spark expressions only.

The template writes a run of turns by one role as one message:

    <|start|>role<|text|>first turn<|next|>second turn<|end|>

The formatted text is an array of segments, each with a flag that says whether the model
is trained on it; joined, the segments are the training string. Only what an assistant said
is trained on. Control strings inside a role or text get a backslash after their bracket
(``<|end|>`` becomes ``<\\|end|>``), and those that have backslashes there get one more, so
no text can open or close a turn and ``unescape`` restores it exactly. The strings of other
common chat templates (``<s>``, ``</s>``, ``[INST]``, ``<<SYS>>``) are escaped as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: What follows the bracket of a control string.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``segments``: array of (``text``, ``trained``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by number, a missing number first, equal numbers by role and text.
    A null role or text is written as empty; repeated rows are repeated turns; a null
    ``conv_id`` is a conversation of its own; an empty table gives no rows.
    """
    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    talks = turns.groupBy("conv_id").agg(F.collect_list(said).alias("turns"))
    talks = talks.select("conv_id", F.sort_array("turns").alias("turns"), F.size("turns").alias("n"))
    # A message begins at each turn whose role differs from that of the turn before.
    begins = F.filter(
        F.sequence(F.lit(1), F.col("n")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]),
    )
    talks = talks.withColumn("begins", begins)
    messages = F.transform(
        "begins",
        lambda first, k: F.slice("turns", first, F.coalesce(F.get("begins", k + 1), F.col("n") + 1) - first),
    )
    talks = talks.select("conv_id", messages.alias("messages"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def written(message: Column) -> Column:
        role = F.get(message, F.lit(0))["role"]
        head = segment(F.concat(F.lit(START), escape(role), F.lit(TEXT)), F.lit(False))
        texts = F.transform(
            message,
            lambda turn, i: F.array(
                F.when(i == 0, head).otherwise(segment(F.lit(NEXT), F.lit(False))),
                segment(escape(turn["text"]), role == "assistant"),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    return talks.select("conv_id", F.flatten(F.transform("messages", written)).alias("segments"))


def training_text(segments: Column) -> Column:
    """The whole formatted string."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string: array of (``role``, ``text``), as they were given."""

    def parsed(message: Column) -> Column:
        parts = F.split(message, r"<\|text\|>")
        role = unescape(F.substring(F.get(parts, F.lit(0)), len(START) + 1, 2**31 - 1))
        return F.struct(role.alias("role"), F.split(F.get(parts, F.lit(1)), r"<\|next\|>").alias("texts"))

    def turns_of(message: Column) -> Column:
        return F.transform(
            message["texts"], lambda text: F.struct(message["role"].alias("role"), unescape(text).alias("text"))
        )

    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda message: message != "")
    return F.flatten(F.transform(F.transform(messages, parsed), turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what a reader gets back from the output.

    Per conversation: turns read back and their hash, the text under the loss mask (its
    length in characters and hash), and the length of the formatted string.
    """
    talks = format_conversations(turns)
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    read = talks.select(
        "conv_id", training_text(F.col("segments")).alias("formatted"), F.array_join(trained, "").alias("loss")
    )
    read = read.select("conv_id", "loss", F.length("formatted").alias("chars"), read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
