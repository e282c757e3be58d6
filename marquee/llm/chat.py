"""Chat training texts, rebuilt from the event log of an application.

A conversation is logged as events: streamed pieces of a message, edits that
replace it and regenerations that start it anew.  Events are folded into final
messages, turn by turn, and the messages are rendered with a template whose
control strings cannot be confused with the text.

Template of a turn, in which <role> and <text> are escaped::

    <|turn|><role><|says|><text><|end|>

Inside roles and texts, ``<|`` is written ``<\\|`` and any backslashes between
``<`` and ``|`` gain one more, so that reading back restores every text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
ASSISTANT = "assistant"

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
READ_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.S)
READ_ESCAPE = re.compile(r"<\\(\\*)\|")

TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    return READ_ESCAPE.sub(r"<\1|", text)


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, message, role, text): the last state of every message.

    ``events`` has conv_id, turn, message, seq, kind, role and text.  Within a
    message, events apply in order of ``seq``: a ``delta`` adds its text, an
    ``edit`` replaces the text by its own, a ``regenerate`` empties it.  Null
    texts are empty.  The role is that of the first event.  An event delivered
    twice counts once.
    """
    key = ["conv_id", "turn", "message"]
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = F.array_sort(F.collect_set(event))
    folded = events.groupBy(*key).agg(log.alias("log"))
    # only what follows the last edit or regeneration is left of a message
    last_reset = F.array_max(F.transform(
        "log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i).otherwise(-1)))
    kept = F.filter("log", lambda e, i: (i >= F.col("reset")) & (e["kind"] != REGENERATE))
    return (folded.withColumn("reset", last_reset)
            .select(*key, F.col("log")[0]["role"].alias("role"),
                    F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text")))


def rendered_conversations(messages: DataFrame, trained_role: str = ASSISTANT) -> DataFrame:
    """(conv_id, formatted, loss_spans): one training text per conversation.

    ``messages`` has conv_id, turn, message, role and text.  Turns are sorted by
    ``turn`` (null first), then ``message``; null roles and texts are empty.
    ``loss_spans`` are the code point ranges (end exclusive) of the texts a
    model learns to write, those of ``trained_role``.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), escaped(role), F.lit(SAYS))
    turn = F.struct("turn", "message", head.alias("head"), escaped(text).alias("body"),
                    (role == trained_role).alias("learn"))
    whole = (messages.select("conv_id", turn.alias("turn")).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(t["learn"], F.concat(done["spans"], span)).otherwise(done["spans"])
                        .alias("spans"))

    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
        .alias("formatted"),
        F.aggregate("turns", start, add)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation, unescaped."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([[{"role": unescaped(r), "text": unescaped(t)}
                          for r, t in READ_TURN.findall(x.as_py() or "")] for x in texts], TURNS)

    return read(formatted)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without a break."""

    @F.arrow_udf("string")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, ranges in zip(texts, spans):
            value = text.as_py()
            out.append("".join(unescaped(value[s["start"]:s["end"]]) for s in ranges.as_py() or []))
        return pa.array(out, pa.string())

    return read(formatted, loss_spans)
