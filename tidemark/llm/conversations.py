"""Conversations rebuilt from their event logs and written in a chat template, with the loss mask for training.

A chat service does not store finished messages. It logs events, each with the sequence number ``seq``, which is unique
within a conversation:

* ``delta`` appends ``text`` to a message, as a model streams it;
* ``edit`` replaces what the message holds with ``text``;
* ``regenerate`` discards what the message holds, and later deltas write it anew.

``fold_messages`` folds the events of each message in order of sequence, ``format_turns`` writes the messages in the
template, and ``read_turns`` gives the messages back. Only ``whole_conversations`` makes one row of a conversation; until
then a long one is spread over many tasks.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each message. All control strings begin with ``<|``. Where
a role or text has ``<|``, or that with backslashes between, one more backslash is put in between, which reading takes
out again. So no text can end its message or begin another, and all other texts are left as they are.

Odd logs: an event that was delivered twice counts once. Events without a sequence number come last. A null text or role
is empty. Messages that begin at the same number are ordered by role and text. Other kinds of event are ignored, but
open their message. Events without ``conv_id`` form a conversation of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
LAST = 2**63 - 1


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_messages(log: DataFrame) -> DataFrame:
    """``conv_id, message_id, first_seq, role, text``: each message as its last event left it.

    ``log`` has the columns ``conv_id, message_id, seq, event, role, text``. The role is that of the first event. What
    counts is the last edit or regeneration of a message and the deltas after it.
    """
    event = F.struct(F.coalesce("seq", F.lit(LAST)).alias("seq"), "event", F.coalesce("text", F.lit("")).alias("text"),
                     F.coalesce("role", F.lit("")).alias("role"))
    messages = log.groupBy("conv_id", "message_id").agg(F.sort_array(F.collect_set(event)).alias("events"))
    restarts = F.filter("events", lambda e: e["event"].isin("edit", "regenerate"))
    since = F.coalesce(F.array_max(F.transform(restarts, lambda e: e["seq"])), F.lit(-2**63))
    live = F.filter("events", lambda e: (e["event"] == "edit") & (e["seq"] == since)
                    | (e["event"] == "delta") & (e["seq"] >= since))
    first = F.col("events")[0]
    return messages.select("conv_id", "message_id", first["seq"].alias("first_seq"), first["role"].alias("role"),
                           F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def format_turns(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, start, loss_start, loss_chars``: one row for each message, in the template.

    ``turn`` counts from 0. A conversation's training text is its ``formatted`` pieces in order. ``start`` says where
    the piece begins in it, ``loss_start`` and ``loss_chars`` which part of it is under the loss: the text of an
    assistant's message. All are in code points.
    """
    order = Window.partitionBy("conv_id").orderBy("first_seq", "role", "text", "message_id")
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    pieces = messages.select(
        "conv_id", (F.row_number().over(order) - 1).cast("long").alias("turn"), "first_seq", "role", "text", "message_id",
        head.alias("head"), escape(F.col("text")).alias("body"))
    pieces = pieces.withColumn("formatted", F.concat("head", "body", F.lit(END)))
    before = F.sum(F.char_length("formatted")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    trained = F.col("role") == TRAINED_ROLE
    return pieces.withColumn("start", F.coalesce(before, F.lit(0))).select(
        "conv_id", "turn", "formatted", "start", (F.col("start") + F.char_length("head")).alias("loss_start"),
        F.when(trained, F.char_length("body")).otherwise(0).cast("long").alias("loss_chars"))


def read_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, loss_text, formatted_chars`` read back from formatted turns.

    ``loss_text`` is what lies under the loss mask, null where the mask covers nothing.
    """
    inside = F.substring("formatted", F.lit(len(START) + 1), F.char_length("formatted") - len(START + END))
    parts = F.split(inside, r"<\|im_sep\|>")
    masked = F.substring("formatted", (F.col("loss_start") - F.col("start") + 1).cast("int"), F.col("loss_chars").cast("int"))
    return turns.select("conv_id", "turn", unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"),
                        F.when(F.col("loss_chars") > 0, unescape(masked)).alias("loss_text"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))


def whole_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, text, loss_spans``: one training text for each conversation, its spans as (start, chars)."""
    piece = F.struct("turn", "formatted", F.struct(F.col("loss_start").alias("start"), F.col("loss_chars").alias("chars")).alias("span"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    spans = F.filter(F.transform("pieces", lambda p: p["span"]), lambda s: s["chars"] > 0)
    return rows.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["formatted"]), "").alias("text"),
                       spans.alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each conversation of formatted turns: sizes and SHA-256 of what can be read back from them.

    ``turns_sha256`` covers role and text of each turn, each followed by a line break; ``loss_sha256`` the text under
    the loss mask. They tell whether a formatted set still holds its conversations.
    """
    turn = F.struct("turn", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("said"), "loss_text")
    rows = read_turns(turns).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.coalesce(F.sum(F.char_length("loss_text")), F.lit(0)).alias("loss_chars"))

    def digest(field: str) -> Column:
        return F.sha2(F.array_join(F.transform("turns", lambda t: t[field]), ""), 256)

    return rows.select("conv_id", "n_turns", digest("said").alias("turns_sha256"), "loss_chars",
                       digest("loss_text").alias("loss_sha256"), "formatted_chars")
