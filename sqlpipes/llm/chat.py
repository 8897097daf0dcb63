"""Conversations as training text, reversible and with a loss mask.

A turn is a list of typed parts. Text is copied; an image, a recording or a document leaves a placeholder at its place,
and its reference and the number of tokens it expands to are listed beside the text. Control strings all begin with
``<turn`` or ``</turn``; where a text holds such a string, a backslash splits it, so what users write never acts as
markup and can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<turn>", "<turn:says>", "</turn>\n"
PART_TYPE = "array<struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>>"

# Tokens of an attachment: one per image patch of 28 by 28 pixels, 25 per second of sound, 512 per page.
PATCH, SOUND_TOKENS, PAGE_TOKENS = 28, 25, 512


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"<(?=/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A turn's parts when it is nothing but text; null counts as empty."""
    nothing = (F.lit(None).cast(t) for t in ("string", "int", "int", "double", "int"))
    return F.array(F.struct(F.lit("text"), F.coalesce(text, F.lit("")), *nothing)).cast(PART_TYPE)


def _written(part: Column) -> Column:
    text = escape(F.coalesce(part["text"], F.lit("")))
    return F.when(F.coalesce(part["kind"], F.lit("text")) == "text", text).otherwise(F.concat(F.lit("<turn:"), escape(part["kind"]), F.lit(">")))


def _tokens(part: Column) -> Column:
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    known = F.when(part["kind"] == "image", patches).when(part["kind"] == "audio", F.ceil(part["seconds"] * SOUND_TOKENS)).when(part["kind"] == "document", part["pages"] * PAGE_TOKENS)
    return F.coalesce(known.cast("long"), F.lit(0).cast("long"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", position: str = "turn", role: str = "role", parts: str = "parts", learn: str = "assistant") -> DataFrame:
    """One row per conversation, its turns in order of ``position`` (ties by role and content).

    Returns the conversation, ``formatted``, ``loss_spans`` (start and length in characters of all that the ``learn``
    role says, turn by turn) and ``attachments`` (position, kind, reference and tokens of each placeholder, in order).
    ``parts`` has the type PART_TYPE; null parts and texts count as empty, an attachment of unknown kind or size as 0
    tokens, a null role as an empty one. Repeated rows are turns of their own; other columns are not read.

    A conversation is one row of the result, so its turns meet in one task; conversations are spread over all tasks.
    """
    listed = F.coalesce(F.col(parts), F.array().cast(PART_TYPE))
    attached = F.filter(listed, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text")
    said = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(position).alias("position"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.array_join(F.transform(listed, _written), "").alias("content"),
        F.transform(attached, lambda p: F.struct(F.col(position).alias("position"), p["kind"].alias("kind"), p["reference"].alias("reference"), _tokens(p).alias("tokens"))).alias("attached"),
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    ordered = Window.partitionBy("conversation").orderBy("position", "role", "content")
    written = said.select(
        "conversation",
        "attached",
        (F.col("role") == learn).alias("learnt"),
        F.length("content").alias("length"),
        F.length(head).alias("head"),
        F.concat(head, F.col("content"), F.lit(END)).alias("written"),
        F.row_number().over(ordered).alias("number"),
        F.sum(F.length(head) + F.length("content") + len(END)).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    start = (F.coalesce("before", F.lit(0)) + F.col("head")).cast("long").alias("start")
    turn = F.struct("number", "written", "learnt", start, F.col("length").cast("long").alias("length"), "attached")
    whole = written.groupBy("conversation").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text, as they were before formatting."""
    pieces = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, 2**31 - 1), SAYS, 1)).alias("role"),
        unescape(F.substring_index(p, SAYS, -1)).alias("text"),
    ))


def read_learnt(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, one turn after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(formatted.substr(s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def chat_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations, all read back from their text and loss mask.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` all text that is learnt.
    """
    turns = read_turns(F.col("formatted"))
    learnt = read_learnt(F.col("formatted"), F.col("loss_spans"))
    read = chats.select(conversation, F.length("formatted").cast("long").alias("formatted_chars"), turns.alias("turns"), learnt.alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
