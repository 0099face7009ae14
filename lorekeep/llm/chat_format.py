"""Turn conversations into training texts with a loss mask, and read them back.

A message is written as::

    ### role:
    text</turn>

and messages follow each other on new lines.  Adjacent turns of one role share
a message: their texts follow one another, each closed by its own mark, so the
turns can be read back.  Inside texts and roles a backslash is doubled and one
is put inside each string that could pass for a mark, so marks never occur
there and the original text always comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "### "
ROLE_END = ":\n"
TURN_END = "</turn>"


def escape(text: Column) -> Column:
    """Double backslashes and break up every string that the template uses as a mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, "#(?=##)|<(?=/turn>)|:(?=\n)", "$0\\\\")


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, "\\\\(\\\\?)", "$1")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: its ``segments`` and the whole text, ``formatted``.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn
    number (nulls first; equal numbers by role, then text); a null role or text
    counts as empty and repeated rows stay.  ``segments`` cuts the text into
    pieces with a flag ``learn``: true for exactly the texts of ``learn_from``,
    without marks.  An empty table gives an empty table; further columns of
    ``turns`` are not carried over.  A conversation is one record, so it must
    fit into one row.
    """
    one = F.struct(F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
                   F.coalesce(F.col("text"), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def written(turn: Column, i: Column) -> Column:
        """One turn's segments; only the first of a run of one role opens a message and only the last closes it."""
        mark, none = F.lit(False), F.array().cast("array<struct<text:string,learn:boolean>>")
        opens = ~F.coalesce(F.get("turns", i - 1).role == turn.role, F.lit(False))
        closes = ~F.coalesce(F.get("turns", i + 1).role == turn.role, F.lit(False))
        header = segment(F.concat(F.lit(HEADER), escape(turn.role), F.lit(ROLE_END)), mark)
        return F.concat(F.when(opens, F.array(header)).otherwise(none),
                        F.array(segment(escape(turn.text), turn.role == learn_from), segment(F.lit(TURN_END), mark)),
                        F.when(closes, F.array(segment(F.lit("\n"), mark))).otherwise(none))

    segments = sorted_turns.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of every turn, unescaped) and ``learned`` (all text under the loss mask)."""
    messages = F.filter(F.split("formatted", HEADER), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        role = F.substring_index(message, ROLE_END, 1)
        body = F.substring(message, F.length(role) + len(ROLE_END) + 1, F.length(message))
        texts = F.split(body, TURN_END)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.learn), lambda s: unescape(s.text)), "")
    return formatted.select("*", F.flatten(F.transform(messages, turns_of)).alias("turns"), learned.alias("learned"))
