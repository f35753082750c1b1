"""Conversations as training text, with the parts to learn from marked.

A conversation's turns are collected and sorted; neighbouring turns of one
role become one block.  The text is kept as segments, each flagged as trained
on or not: markers and what others say are context, what the assistant says is
learned.  Joined, the segments are the formatted conversation.

Control strings inside texts are escaped, so a turn can't forge a marker, and
``read_turns`` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All markers start with "<|", which escaped text never contains.
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``segments`` (text, trained) and their concatenation ``formatted``.

    Turns are ordered by ``turn``, null first; ties by role, then text.
    Repeated rows are turns of their own.  A null text or role counts as
    empty.  Other columns are ignored.
    """
    said = F.struct(
        F.col("turn"),
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    first_of_block = sorted_turns.withColumn("firsts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1))
    ))
    blocks = first_of_block.withColumn("blocks", F.transform("firsts", lambda first, k: F.struct(
        role(first).alias("role"),
        F.slice("turns", first + 1, F.coalesce(F.get("firsts", k + 1), F.size("turns")) - first).alias("turns"),
    )))

    def block_segments(block: Column) -> Column:
        texts = F.flatten(F.transform(block["turns"], lambda turn, i: F.array(
            _segment(F.when(i == 0, F.concat(F.lit(TURN), block["role"], F.lit(TEXT))).otherwise(F.lit(NEXT)), F.lit(False)),
            _segment(turn["text"], block["role"] == TRAINED_ROLE),
        )))
        return F.concat(texts, F.array(_segment(F.lit(END), F.lit(False))))

    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, unescaped."""
    quoted = lambda marker: marker.replace("|", "\\|")
    blocks = F.split(F.replace(formatted, F.lit(END), F.lit("")), quoted(TURN))

    def turns(block: Column) -> Column:
        parts = F.split(block, quoted(TEXT))
        return F.transform(F.split(parts[1], quoted(NEXT)), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")
        ))

    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def trained_text(segments: Column) -> Column:
    """All text that is learned from, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over role and text of
    each turn, both followed by a line feed, ``loss_chars`` and
    ``loss_sha256`` of the text that is learned from, and ``formatted_chars``.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
