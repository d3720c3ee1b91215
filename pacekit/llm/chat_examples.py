"""Conversations as training text: one example for every assistant turn.

A conversation is written as its turns one after the other, each as

    <|from|>role<|says|>text<|end|>

Marks that stand inside a role or text are escaped, and reading undoes that exactly, so no text
can pass for a turn.  Each assistant turn becomes an example of its own: everything before it is
context, and only the reply's text counts for the loss.

Turns are taken in the order of ``turn``, then role, then text (so repeated rows stay, side by
side).  A NULL role or text is empty.  Rows with a NULL conv_id form one conversation.
Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FROM, SAYS, END = "<|from|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text without any ``<|``: backslashes are doubled, then ``<|`` becomes ``<\\|``."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The exact reverse of ``escape``."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted): each conversation as one text."""
    rendered = lambda t: F.concat(F.lit(FROM), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(END))
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", rendered), "").alias("formatted")
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """(conv_id, turn_no, role, text, text_start, turn_end) read back from formatted conversations.

    text_start and turn_end are characters of the formatted text before the turn's text and up
    to the end of the turn; role and text are unescaped.
    """
    pieces = F.split("formatted", END.replace("|", r"\|"))
    turns = formatted.select("conv_id", F.posexplode(F.slice(pieces, F.lit(1), F.size(pieces) - 1)).alias("turn_no", "piece"))
    head = F.substring_index("piece", SAYS, 1)
    size = F.length("piece") + len(END)
    before = F.sum(size).over(Window.partitionBy("conv_id").orderBy("turn_no")) - size
    return turns.select(
        "conv_id",
        "turn_no",
        unescape(F.expr(f"substring(substring_index(piece, '{SAYS}', 1), {len(FROM) + 1})")).alias("role"),
        unescape(F.substring("piece", F.length(head) + len(SAYS) + 1, F.length("piece"))).alias("text"),
        (before + F.length(head) + len(SAYS)).alias("text_start"),
        (before + size).alias("turn_end"),
    )


def reply_examples(formatted: DataFrame) -> DataFrame:
    """(conv_id, turn_no, example, loss_start, loss_end), one row for each assistant turn.

    example holds the conversation up to and with that turn; the loss counts only its characters
    from loss_start up to loss_end, which are the reply's text.
    """
    replies = read_turns(formatted).where(F.col("role") == TRAINED_ROLE).withColumnRenamed("conv_id", "_conv")
    return formatted.join(replies, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id",
        "turn_no",
        F.substring("formatted", F.lit(1), F.col("turn_end")).alias("example"),
        F.col("text_start").alias("loss_start"),
        (F.col("turn_end") - len(END)).alias("loss_end"),
    )


def example_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text and its examples hold when they are read back.

    conv_id, n_turns, turns_sha256 (role and text of every turn, each ended by a line feed),
    loss_chars and loss_sha256 (all text that the examples train on, in order), formatted_chars.
    """
    formatted = format_conversations(conversations)
    in_order = lambda value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("turn_no", value.alias("v")))), lambda x: x["v"]), "")
    turns = read_turns(formatted).groupBy(F.col("conv_id").alias("_turns")).agg(
        F.count("*").alias("n_turns"), in_order(F.concat("role", F.lit("\n"), "text", F.lit("\n"))).alias("all_turns")
    )
    trained = F.substring("example", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    replies = reply_examples(formatted).groupBy(F.col("conv_id").alias("_replies")).agg(in_order(unescape(trained)).alias("loss"))
    loss = F.coalesce("loss", F.lit(""))
    return (
        formatted.join(turns, F.col("conv_id").eqNullSafe(F.col("_turns")))
        .join(replies, F.col("conv_id").eqNullSafe(F.col("_replies")), "left")
        .select(
            "conv_id",
            "n_turns",
            F.sha2("all_turns", 256).alias("turns_sha256"),
            F.length(loss).cast("long").alias("loss_chars"),
            F.sha2(loss, 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
