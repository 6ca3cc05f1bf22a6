"""Chat formatting with Spark expressions only.

A conversation's turns are collected as structs and sorted; adjacent turns of
one role are merged into one block; blocks become text with role marks.

    <|turn|>user<|text|>How are you?<|end|>
    <|turn|>assistant<|text|>Fine.<|next|>And you?<|end|>

(line breaks added here for reading).  Control strings inside a text, those of
this template and those of other common ones, are defused by one backslash
after their opening bracket, which reading back removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

# What may follow "<" or "[" in a control string: <|...|>, <s>, </s>, <<SYS>>, [INST], [/INST].
_REST = r"(\||/?s>|<SYS>|</SYS>|/?INST\])"
_CONTROL = r"([<\[])(\\*)(?=" + _REST + ")"
_DEFUSED = r"([<\[])\\(\\*)(?=" + _REST + ")"


def escape(text: Column) -> Column:
    """``text`` without live control strings; ``unescape`` gives it back exactly."""
    return F.regexp_replace(text, _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _DEFUSED, "$1$2")


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns sort by number, then role, then text, those without a number
    last; null roles and texts are empty; repeated rows are turns of their own.

    Returns ``conv_id``, ``formatted`` and ``segments``, the pieces that make up
    ``formatted`` in order, each with ``loss`` true where a model is trained on it
    (the texts of ``trained_roles``, without any mark).
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # First position of every run of turns with the same role.
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    runs = sorted_turns.withColumn("starts", starts)
    length = lambda start, k: F.coalesce(F.get("starts", k + 1), F.size("turns")) - start
    blocks = F.transform("starts", lambda start, k: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.transform(F.slice("turns", start + 1, length(start, k)), lambda t: t["text"]).alias("texts")))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(block: Column) -> Column:
        trained = block["role"].isin(*trained_roles)
        opening = F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT))
        texts = F.transform(block["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, opening).otherwise(F.lit(NEXT)), F.lit(False)), piece(escape(text), trained)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    segmented = runs.select("conv_id", blocks.alias("blocks")).select(
        "conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments"))
    return segmented.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back, as lengths and digests.

    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss
    mask; ``turns_sha256`` covers role, newline, text, newline of every turn.
    """
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                             F.array_join(loss, "").alias("learnt"), F.length("formatted").alias("chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.col("chars").cast("long").alias("formatted_chars")))
