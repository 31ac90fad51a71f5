"""Chat formatting: one training string per conversation, with the spans that carry loss.

Everything runs as Spark expressions.  The turns of a conversation are collected as structs and
sorted; neighbouring turns of the same role share one block; the pieces are concatenated.

Template: ``<|role|>user<|text|>first<|more|>second<|end|>``.  A control string inside a role or a
text is escaped, so the output can always be read back into the turns that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, MORE, END = "<|role|>", "<|text|>", "<|more|>", "<|end|>"
#: What a text may not hold unescaped: the start of this template's marks, and other templates' marks.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """``~`` becomes ``~0`` and the k-th control string ``~k``; undone by :func:`unescape`."""
    text = F.replace(text, F.lit("~"), F.lit("~0"))
    for k, control in enumerate(CONTROL, 1):
        text = F.replace(text, F.lit(control), F.lit(f"~{k}"))
    return text


def unescape(text: Column) -> Column:
    for k, control in enumerate(CONTROL, 1):
        text = F.replace(text, F.lit(f"~{k}"), F.lit(control))
    return F.replace(text, F.lit("~0"), F.lit("~"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored.  Turns are ordered by
    turn number, null first, and equal numbers by role and text.  A null text or role counts as
    empty; a repeated row is a turn of its own; rows without a conversation id form one conversation.
    ``loss_spans`` are the texts of ``loss_role`` as code-point ranges of ``formatted``, end exclusive.
    A conversation becomes one string, so it has to fit Spark's 2 GB limit for a value.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id",
        "turn",
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    opens = ~F.lag("role").over(order).eqNullSafe(F.col("role"))
    closes = ~F.lead("role").over(order).eqNullSafe(F.col("role"))
    rows = rows.select(
        "conv_id",
        "role",
        "text",
        F.row_number().over(order).alias("place"),
        F.when(opens, F.concat(F.lit(ROLE), "role", F.lit(TEXT))).otherwise(MORE).alias("head"),
        F.when(closes, END).otherwise("").alias("tail"),
    )
    size = F.char_length("head") + F.char_length("text") + F.char_length("tail")
    rows = rows.withColumn("stop", F.sum(size).over(Window.partitionBy("conv_id").orderBy("place")))
    stop = F.col("stop") - F.char_length("tail")
    span = F.struct((stop - F.char_length("text")).alias("start"), stop.alias("end"))
    piece = F.struct(
        "place",
        F.concat("head", "text", "tail").alias("piece"),
        F.when(F.col("role") == loss_role, span).alias("span"),
    )
    collected = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("turns"))
    return collected.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text) structs."""

    def block_turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1))
        texts = F.split(F.replace(F.substring_index(block, TEXT, -1), F.lit(END), F.lit("")), r"<\|more\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|role\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block_turns))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Each conversation formatted and read back from its output, as counts and SHA-256 digests."""
    done = format_conversations(turns)
    spoken = F.transform(
        "loss_spans", lambda s: F.col("formatted").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    )
    done = done.select(
        "conv_id",
        read_back(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(spoken, unescape), "").alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
