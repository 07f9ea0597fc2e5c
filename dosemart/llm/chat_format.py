"""Chat logs as training text: final messages from logged events, then a template.

A chat service logs what happens and not what is left: a message is posted, or streamed
in parts, edited, or generated again. Folding a conversation's events in their order gives
its final messages; the template writes them out in segments, of which the loss covers
the answers alone. Everything is DataFrame functions.

    <|start|>user<|message|>Hello<|end|><|start|>assistant<|message|>Hi<|end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events of a log. The first three begin a message's text anew, a delta adds to it.
POST, EDIT, REGENERATE, DELTA = "post", "edit", "regenerate", "delta"

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What a tokenizer may read as control strings: the template's own form, and the marks
#: of other common templates. Any number of backslashes after the first character escapes one.
_REST = r"(?=\\*(?:\|\w+\|>|/?s>|/?INST\]))"


def escaped(text: Column) -> Column:
    """The text without control strings: a backslash more after the first character of each."""
    return F.regexp_replace(text, rf"([<\[]){_REST}", r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\{_REST}", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, messages`` for each conversation of ``events``: its messages as they are
    after all events, as an array of structs of role and text.

    events: conv_id; seq, the order of a conversation's events; message, which of its
    messages an event is about; event, one of POST, EDIT, REGENERATE and DELTA; role; text.
    Messages come in the order of their first events. A message has the role that its
    events name last.

    A null seq comes first; events with one seq come by message, event, role and text.
    Repeated events count each: a delta logged twice adds its text twice. A null role or text is
    empty. A null message is one of its own in its conversation, a null event a delta, and
    a null conv_id a conversation of its own. Other columns are ignored.
    """
    order = ["seq", "message", "event", "role", "text"]
    log = events.select("conv_id", *order).withColumn(
        "at", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    # The rows of a conversation lie together from here on: no step below moves them again.
    begins = F.when(F.col("event").isin(POST, EDIT, REGENERATE), F.col("at"))
    one = Window.partitionBy("conv_id", "message")
    valid = log.withColumns({"begun": F.max(begins).over(one), "first": F.min("at").over(one)}).withColumn(
        "text", F.when(F.coalesce(F.col("at") >= F.col("begun"), F.lit(True)), F.col("text")))
    in_order = lambda column: F.transform(F.sort_array(F.collect_list(F.struct("at", column))), lambda x: x[column])
    messages = valid.groupBy("conv_id", "message", "first").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("at"))), F.lit("")).alias("role"),
        F.array_join(in_order("text"), "").alias("text"))
    return (messages.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("first", "role", "text"))).alias("messages"))
            .select("conv_id", F.transform("messages", lambda m: F.struct(m["role"], m["text"])).alias("messages")))


def formatted(messages: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``messages`` (see ``final_messages``) with ``segments``: the formatted conversation
    in pieces to be read one after another, as an array of structs of text and loss.

    loss: whether the loss covers the piece, which is so for the texts of the roles
    ``learned`` and for no marks. Control strings in roles and texts are escaped.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    plain = F.lit(False)
    turn = lambda m: F.array(
        piece(F.concat(F.lit(START), escaped(m["role"]), F.lit(MESSAGE)), plain),
        piece(escaped(m["text"]), m["role"].isin(*learned)),
        piece(F.lit(END), plain))
    return messages.withColumn("segments", F.flatten(F.transform("messages", turn)))


def whole_text(segments: Column) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All that the loss covers, unescaped, with nothing between."""
    pieces = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(pieces, lambda s: unescaped(s["text"])), "")


def parsed_messages(text: Column) -> Column:
    """The messages of a formatted text, as an array of structs of role and text."""
    inner = F.regexp_extract_all(text, F.lit(r"(?s)<\|start\|>(.*?)<\|end\|>"), 1)
    parts = lambda turn: F.split(turn, r"<\|message\|>", 2)
    return F.transform(F.transform(inner, parts), lambda p: F.struct(
        unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))
