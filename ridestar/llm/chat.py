"""Formats conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns are the
context, and only that reply is trained on.  All steps are DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates, written without their first
# character, which is "<" or "[".  Texts must not contain them unescaped.
_REST = r"(\|im_start\|>|\|im_end\|>|s>|/s>|INST\]|/INST\])"


def escape(text: Column) -> Column:
    """Puts a backslash behind the first character of every control string,
    in front of backslashes that stand there already, so it can be undone."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), escape(text), F.lit(END + "\n"))


def training_examples(conversations: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One example per assistant turn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Returns ``conv_id``, ``example`` (1, 2, ... within the
    conversation), ``text`` (the context and the reply, formatted),
    ``loss_start`` (1-based) and ``loss_length``, which mark the characters of
    the reply that are trained on, and ``last``, true on the example that holds
    the whole conversation.

    Turns that follow the last reply, and conversations without a reply, go to
    a final row with ``loss_length`` 0, so that no turn is lost.  Null texts
    and roles count as empty.  Turns with equal or null numbers are ordered by
    number (null first), role and text; repeated rows are separate turns.  A
    null ``conv_id`` is a conversation of its own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: format_turn(t["role"], t["text"]))
    replies = F.filter(
        F.transform("turns", lambda t, i: F.when(t["role"] == target_role, i + 1)), lambda i: i.isNotNull()
    )
    n = F.size("pieces")
    ends = F.when(F.element_at("replies", -1) == n, F.col("replies")).otherwise(F.concat("replies", F.array(n)))
    tail = F.length(F.lit(END + "\n"))
    head = F.length(F.lit(START)) + F.length(F.url_encode(F.lit(target_role))) + 1
    trained = F.array_contains("replies", F.col("upto"))
    return (
        whole.select("conv_id", pieces.alias("pieces"), replies.alias("replies"))
        .withColumn("ends", F.when(F.size("replies") == 0, F.array(n)).otherwise(ends))
        .select("conv_id", "pieces", "replies", F.posexplode("ends").alias("example", "upto"))
        .select(
            "conv_id",
            (F.col("example") + 1).alias("example"),
            F.array_join(F.slice("pieces", F.lit(1), F.col("upto")), "").alias("text"),
            F.length(F.element_at("pieces", F.col("upto"))).alias("size"),
            trained.alias("trained"),
            (F.col("upto") == n).alias("last"),
        )
        .select(
            "conv_id",
            "example",
            "text",
            F.when(F.col("trained"), F.length("text") - F.col("size") + head + 1).alias("loss_start"),
            F.when(F.col("trained"), F.col("size") - head - tail).otherwise(0).alias("loss_length"),
            "last",
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    body = lambda p: F.substring(p, len(START) + 1, F.length(p))
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.url_decode(F.substring_index(body(p), "\n", 1)).alias("role"),
            unescape(F.substring(body(p), F.locate("\n", body(p)) + 1, F.length(p))).alias("text"),
        ),
    )


def read_reply(text: Column, loss_start: Column, loss_length: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return unescape(F.substring(text, loss_start, loss_length))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Reads examples back, one row per conversation: its turns and the text
    trained on, as counts and SHA-256 digests."""
    turns = F.when(F.col("last"), read_turns(F.col("text")))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    reply = F.when(F.col("loss_length") > 0, read_reply(F.col("text"), F.col("loss_start"), F.col("loss_length")))
    replies = F.array_join(F.transform(F.sort_array("replies"), lambda r: r["reply"]), "")
    return (
        examples.withColumn("turns", turns)
        .select(
            "conv_id",
            F.size("turns").alias("n_turns"),
            F.when(F.col("last"), F.sha2(flat, 256)).alias("turns_sha256"),
            F.struct("example", F.coalesce(reply, F.lit("")).alias("reply")).alias("reply"),
            F.length("text").alias("chars"),
            "last",
        )
        .groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("last"), F.col("n_turns"))).cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.collect_list("reply").alias("replies"),
            F.sum("chars").cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length(replies).cast("long").alias("loss_chars"),
            F.sha2(replies, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
