r"""Conversations as one training text each, with a mask of what the model learns to say.

The format is a small grammar. ``[INST] ... [/INST]`` holds a user's turn, ``... </s>`` the
assistant's, and ``[ROLE] name [/ROLE] ... </s>`` that of anybody else. Every turn is
rendered and parsed back. If its text doesn't come back as it was, because it holds
control strings itself, each of them gets a backslash in front, which the parser takes
away again. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CONTROL = r"(?:\[/?INST\]|\[/?ROLE\]|</s>)"
_MARK = rf"(?<!\\){_CONTROL}"


def escape(text: Column) -> Column:
    """The text with a backslash before each control string."""
    return F.regexp_replace(text, rf"(?={_CONTROL})", r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(?={_CONTROL})", "")


def render(role: Column, text: Column) -> Column:
    """One turn in the format, as it is."""
    user = F.concat(F.lit("[INST] "), text, F.lit(" [/INST]"))
    answer = F.concat(F.lit(" "), text, F.lit(" </s>"))
    other = F.concat(F.lit("[ROLE] "), role, F.lit(" [/ROLE]"), answer)
    return F.when(role == "user", user).when(role == "assistant", answer).otherwise(other)


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a text in the format."""
    split = F.struct(
        F.regexp_extract_all(formatted, F.lit(_MARK), F.lit(0)).alias("marks"), F.split(formatted, _MARK, -1).alias("pieces")
    )

    def turns(x: Column) -> Column:
        inner = lambda k: unescape(F.substring(F.get(x["pieces"], k), F.lit(2), F.char_length(F.get(x["pieces"], k)) - 2))

        def turn(mark: Column, k: Column) -> Column:
            named = F.get(x["marks"], k - 1) == "[/ROLE]"
            role = F.when(mark == "[/INST]", "user").when(named, inner(k - 1)).otherwise("assistant")
            return F.struct(mark.isin("[/INST]", "</s>").alias("closes"), role.alias("role"), inner(k).alias("text"))

        closed = F.filter(F.transform(x["marks"], turn), lambda t: t["closes"])
        return F.transform(closed, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    # passing through an array, the text is split once and not once per turn
    return F.transform(F.array(split), turns)[0]


def _comes_back(role: Column, text: Column, rendered: Column) -> Column:
    found = parse(rendered)
    return F.transform(
        F.array(found), lambda t: (F.size(t) == 1) & F.get(t, F.lit(0))["role"].eqNullSafe(role) & F.get(t, F.lit(0))["text"].eqNullSafe(text)
    )[0]


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """conv_id, formatted (the whole conversation) and loss: where the assistant's texts stand in it (start, length).

    Starts count characters from 0. Turns are ordered by ``turn``, NULL first, turns with the
    same number by role and text; repeated rows are turns of their own. NULL roles and texts are empty.
    Rows without a conversation id form a conversation together. Turns that don't survive parsing even when escaped
    fail the job. A conversation is built in one row, so it has to fit into a task's memory.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    role, text = F.col("role"), F.col("text")
    plain, escaped = render(role, text), render(escape(role), escape(text))
    lost = F.raise_error(F.concat(F.lit("turn does not come back from the format: "), text)).cast("string")
    rendered = F.when(_comes_back(role, text, plain), plain).when(_comes_back(role, text, escaped), escaped).otherwise(lost)
    told = rows.select("conv_id", "turn", "role", "text", rendered.alias("rendered"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    end = F.sum(F.char_length("rendered").cast("long")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    placed = told.select("conv_id", "role", "rendered", end.alias("end"))
    # the assistant's text lies between one space before it and " </s>" behind it
    n_chars = F.char_length("rendered") - 6
    span = F.struct((F.col("end") - n_chars - 5).alias("start"), n_chars.cast("long").alias("length"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("end", "rendered"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss"),
    )
    return whole.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"), "loss")


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, one span after another, unescaped."""
    part = lambda chars, s: F.substring(chars, (s["start"] * 4 + 1).cast("int"), (s["length"] * 4).cast("int"))
    said = lambda chars: F.transform(loss, lambda s: unescape(F.decode(part(chars, s), "UTF-32")))
    # four bytes per character make each span a plain slice
    return F.array_join(F.transform(F.array(F.encode(formatted, "UTF-32")), said)[0], "")
