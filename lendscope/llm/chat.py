"""Conversations as training text, formatted and read back by Spark expressions only.

A conversation reads ``<turn>role<say>text</turn>`` and a line feed for each
turn.  Adjacent turns of one role share a block, with ``<part>`` between their
texts.  A block that a model learns from has ``<learn>`` in place of ``<say>``:
its texts are what the loss mask covers.  In roles and texts a backslash is
written ``\\0`` and ``<`` is written ``\\1``, so control strings occur only where
the template puts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\0")), F.lit("<"), F.lit("\\1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\1"), F.lit("<")), F.lit("\\0"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): conv_id, formatted.

    Turns are ordered by turn (null first), then role and text; repeated rows stay.  A null
    role or text counts as empty, and rows without a conv_id make one
    conversation.  A conversation is one string, so it must fit in memory.
    """
    role, text = (escape(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c) for c in ("role", "text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"))

    def written(pair: Column) -> Column:
        turn, last = pair["turns"], pair["last"]
        mark = F.when(turn["role"] == learned_role, "<learn>").otherwise("<say>")
        opened = F.concat(F.when(last.isNull(), "").otherwise(_END), F.lit("<turn>"), turn["role"], mark)
        return F.concat(F.when(last.eqNullSafe(turn["role"]), "<part>").otherwise(opened), turn["text"])

    pairs = F.arrays_zip(F.col("turns"), F.slice(before, F.lit(1), F.size("turns")).alias("last"))
    return sorted_turns.select("conv_id", F.concat(F.array_join(F.transform(pairs, written), ""), F.lit(_END))
                                           .alias("formatted"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation: an array of (role, learned, text), unescaped."""
    blocks = F.filter(F.split(formatted, _END), lambda b: b != "")

    def turns(block: Column) -> Column:
        learned = F.contains(block, F.lit("<learn>"))
        head = F.split(block, "<learn>|<say>", 2)
        role = unescape(F.replace(head[0], F.lit("<turn>"), F.lit("")))
        return F.transform(F.split(head[1], "<part>"), lambda text: F.struct(
            role.alias("role"), learned.alias("learned"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def describe_formatted(conversations: DataFrame) -> DataFrame:
    """Per formatted conversation, what reading it back gives.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed per turn), loss_chars and loss_sha256 (all text under the loss mask),
    formatted_chars.
    """
    read = conversations.select("conv_id", "formatted", read_turns("formatted").alias("turns"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return (read.withColumn("loss", loss)
                .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars")))
