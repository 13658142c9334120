"""Conversations with typed content parts as training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What comes after ``<`` or ``[`` in a control string: ``<|name|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``.
TAILS = r"(\|[a-z_]+\|>|/?s>|/?INST\])"
PARTS = "array<struct<kind:string,text:string,ref:string,tokens:int>>"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, and one
    more behind those that have some already.  Other text stays as it is."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + TAILS, r"$1$2$3")


def text_part(text: Column) -> Column:
    """A message that is only text, as a list of content parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")))


def flatten(parts: Column) -> Column:
    """The content parts of a message as one text: text parts escaped, any other
    part (image, audio, document) as the placeholder ``<|kind|>`` at its place.
    A part without a kind is text.

    Neighbouring text parts are put together before they are escaped, so that no
    control string can arise where two of them meet."""
    def visit(seen: Column, part: Column) -> Column:
        is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
        placeholder = F.concat(seen["done"], escape(seen["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
        return F.struct(F.when(is_text, seen["done"]).otherwise(placeholder).alias("done"),
                        F.when(is_text, F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from ``messages`` (conv_id, turn, role, parts):

    - ``segments``: the training text in pieces (text, loss).  Put together they
      are the formatted conversation; the loss mask covers the pieces with
      ``loss``, which hold exactly what the assistant said.
    - ``attachments``: (kind, ref, tokens) of each placeholder, in order.
    - ``attachment_tokens``: tokens that the placeholders expand to.

    Messages are in order of turn, then role, then content; nulls come first.
    Repeated rows are repeated messages.  Null roles, texts and parts are empty.
    Each message is formatted before messages meet, so only finished text is
    gathered; a conversation is one value in the end, however long."""
    parts = F.coalesce("parts", F.array().cast(PARTS))
    said = messages.select(
        "conv_id", F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), flatten(parts).alias("text"),
            F.transform(F.filter(parts, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"),
                        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                           F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))).alias("attached"),
        ).alias("message"))
    pieces = F.flatten(F.transform("messages", lambda m: F.array(
        F.struct(F.concat(F.lit(START), escape(m["role"]), F.lit(MIDDLE)).alias("text"), F.lit(False).alias("loss")),
        F.struct(m["text"].alias("text"), (m["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    attached = F.flatten(F.transform("messages", lambda m: m["attached"]))
    return (said.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
            .select("conv_id", pieces.alias("segments"), attached.alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """(role, text) of each message, read back from a formatted conversation."""
    turns = F.slice(F.split(text, r"<\|im_end\|>", -1), F.lit(1), F.size(F.split(text, r"<\|im_end\|>", -1)) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substr(F.substring_index(t, MIDDLE, 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(t, F.length(F.substring_index(t, MIDDLE, 1)) + F.lit(len(MIDDLE) + 1))).alias("text")))


def digest(conversations: DataFrame) -> DataFrame:
    """What a formatted conversation says, read back from its segments: number of
    turns, SHA-256 of all roles and texts, and length and SHA-256 of the text
    under the loss mask."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (conversations.select("conv_id", formatted(F.col("segments")).alias("whole"), learned.alias("learned"))
            .withColumn("turns", read_turns(F.col("whole")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("whole").cast("long").alias("formatted_chars")))
