r"""Conversations rendered through a training template that can be read back exactly.

A message is ``<|start|>role<|text|>text<|end|>``. Adjacent turns of one role become one message
whose texts are set apart by ``<|next|>``. In texts ``\`` is written ``\\`` and ``<|`` is written
``<\p``; in roles every ``|`` is written ``\p``. Control strings thus occur only where the template
puts them. Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column, control: str = "<|") -> Column:
    """``text`` with no control string in it; ``unescape`` gives it back."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit(control), F.lit(control.replace("|", "\\p")))


def unescape(text: Column) -> Column:
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(
        F.transform(parts, lambda part: F.replace(part, F.lit("\\p"), F.lit("|"))), "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, messages, segments, formatted`` for every conversation.

    ``turns`` has ``conv_id, turn, role, text``. ``messages`` are the merged turns: ``role`` and
    ``texts``. ``segments`` cut the formatted text into runs with a loss flag, true exactly on the
    assistant's texts; joined, they are ``formatted``.

    Turns are ordered by ``turn``, null first, and ties by role and text. Null roles and texts are
    empty, repeated rows are turns of their own, and rows without a ``conv_id`` are one
    conversation. Further columns are ignored. An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.sequence(F.lit(0), F.size("turns") - 1)
    opens = F.filter(numbers, lambda i: (i == 0) | (
        F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    talks = talks.withColumn("opens", opens)

    def message(first: Column, number: Column) -> Column:
        after = F.coalesce(F.get("opens", number + 1), F.size("turns"))
        own = F.slice("turns", first + 1, after - first)
        return F.struct(F.get("turns", first)["role"].alias("role"),
                        F.transform(own, lambda t: t["text"]).alias("texts"))

    talks = talks.withColumn("messages", F.transform("opens", message))
    talks = talks.withColumn("segments", F.flatten(F.transform("messages", _segments)))
    return talks.select("conv_id", F.size("turns").alias("n_turns"), "messages", "segments",
                        F.array_join(F.transform("segments", lambda s: s["text"]), "")
                        .alias("formatted"))


def _segments(message: Column) -> Column:
    """The template's strings and the escaped texts of one message, with the loss flag."""
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no, role = F.lit(False), message["role"]
    head = F.concat(F.lit(START), escape(role, "|"), F.lit(TEXT))
    texts = F.flatten(F.transform(message["texts"], lambda text, i: F.array(
        segment(F.when(i == 0, head).otherwise(F.lit(NEXT)), no),
        segment(escape(text), role == "assistant"))))
    return F.concat(texts, F.array(segment(F.lit(END), no)))


def read_turns(formatted: str) -> Column:
    """The turns (``role, text``) that a formatted conversation holds, unescaped."""
    def literal(control: str) -> str:
        return control.replace("|", r"\|")

    messages = F.split(F.col(formatted), literal(END), -1)
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def turns(message: Column) -> Column:
        halves = F.split(F.substr(message, F.lit(len(START) + 1)), literal(TEXT), 2)
        return F.transform(F.split(halves[1], literal(NEXT), -1), lambda text: F.struct(
            unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them, as counts and digests.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_chars`` and
    ``loss_sha256`` the unescaped text under the loss flag.
    """
    read = formatted.select("conv_id", "formatted", read_turns("formatted").alias("turns"),
                            F.filter("segments", lambda s: s["loss"]).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read.withColumn(
        "loss", F.array_join(F.transform("learned", lambda s: unescape(s["text"])), ""))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
