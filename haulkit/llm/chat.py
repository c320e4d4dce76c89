"""Rebuild conversations from their event log and write them as training text.

A log row says what happened to one message: a ``delta`` adds streamed text, an
``edit`` puts a new text in place of the old one, and a ``regenerate`` throws the
text away before it is streamed anew.  Messages keep the place of their first
event.

Assistant turns are written as ``<s>text</s>``, all others as
``[INST]role``, a line break, ``text[/INST]``.  Where a text holds one of these
control strings, a backslash behind its bracket disarms it; reading takes one
backslash away again.

Defined results: null texts are empty, a null role is an empty role, and line
breaks in a role become blanks; rows without ``conv_id`` form one conversation
and those without ``message_id`` one message of their conversation; events of equal
``seq`` apply in the order of their kinds and texts, messages that begin at an equal
``seq`` follow their roles and texts, and a null ``seq`` comes last; an unknown kind
counts as a delta; an empty log gives no rows; further columns are ignored.  A
conversation is one value of the result, so it has to fit into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: A bracket that opens a control string, with any backslashes that disarm it.
_OPENS = r"([<\[])"
_REST = r"(?=\\*/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _OPENS + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _OPENS + r"\\" + _REST, "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, begins, role, text): the final messages of a log (conv_id, seq, message_id, kind, role, text).

    Rows are dealt by conversation once, which serves the later steps as well.
    """
    seq = F.struct(F.col("seq").isNull().alias("unplaced"), "seq")
    restarts = F.col("kind").isin("edit", "regenerate")
    spoken = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    event = F.struct(seq.alias("seq"), F.coalesce(~restarts, F.lit(True)).alias("adds"), spoken.alias("text"))
    messages = (events.repartition("conv_id").groupBy("conv_id", "message_id")
                .agg(F.min(seq).alias("begins"), F.max("role").alias("role"),
                     F.max(F.when(restarts, event)).alias("restart"), F.array_sort(F.collect_list(event)).alias("events")))
    last = F.filter("events", lambda e: F.col("restart").isNull() | (e >= F.col("restart")))
    return messages.select("conv_id", "begins", F.coalesce("role", F.lit("")).alias("role"),
                           F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, text, loss) of each conversation of an event log.

    ``loss`` has an entry for each turn: how many characters of the turn come before the
    part that a model learns to say, and how many that part has (0 unless an assistant speaks).
    """
    role, text = F.translate(escape(F.col("role")), "\n", " "), escape(F.col("text"))
    says = F.col("role") == ASSISTANT
    turns = fold_events(events).select(
        "conv_id", "begins", "role",
        F.when(says, F.concat(F.lit("<s>"), text, F.lit("</s>")))
        .otherwise(F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]"))).alias("turn"))
    skip = F.when(says, F.length(F.lit("<s>"))).otherwise(0)
    take = F.when(says, F.length("turn") - F.length(F.lit("<s></s>"))).otherwise(0)
    turn = F.struct("begins", "role", "turn", skip.alias("skip"), take.alias("take"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join("turns.turn", "").alias("text"),
                    F.arrays_zip("turns.skip", "turns.take").alias("loss")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as written, control strings included."""
    return F.filter(F.split(text, r"(?<=\[/INST\]|</s>)"), lambda turn: turn != "")


def spoken(turn: Column) -> Column:
    """(role, text) of a turn that ``read_turns`` gives."""
    head = F.substring_index(turn, "\n", 1)
    begin, end = F.length(head) + 2, F.length(F.lit("[/INST]"))
    other = F.struct(unescape(F.substring(head, F.length(F.lit("[INST]")) + 1, F.length(head))).alias("role"),
                     unescape(F.substring(turn, begin, F.length(turn) - begin + 1 - end)).alias("text"))
    said = F.struct(F.lit(ASSISTANT).alias("role"),
                    unescape(F.substring(turn, F.lit(4), F.length(turn) - F.length(F.lit("<s></s>")))).alias("text"))
    return F.when(turn.startswith("<s>"), said).otherwise(other)


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    parts = F.zip_with(read_turns(text), loss, lambda turn, part: unescape(
        F.substring(turn, part["skip"] + 1, part["take"])))
    return F.array_join(parts, "")
