"""Linking messages by the passages they quote.

A quoted line starts with as many ``>`` marks as its level. Its text, with
case and spacing evened out, is hashed and joined to the first message of the
thread that wrote it. Most of what a reply quotes on the first level tells
which message it answers; following those answers up gives every message its
place in the conversation. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.session import cut_lineage

MARKS = r"^((?:[ \t]?>)*)[ \t]*(.*?)[ \t\r]*$"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as structs of quote level (0: written here) and content."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.transform(
        lines,
        lambda line: F.struct(
            F.regexp_count(F.regexp_extract(line, MARKS, 1), F.lit(">")).alias("level"),
            F.regexp_extract(line, MARKS, 2).alias("content"),
        ),
    )


def own_text(text: Column) -> Column:
    """A text without its quoted lines."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line.rlike(r"^[ \t]?>"))
    return F.btrim(F.array_join(lines, "\n"), F.lit(" \t\r\n"))


def quotation_links(messages: DataFrame) -> DataFrame:
    """Which messages quote which, for (thread, message_id, sent, text).

    Returns thread, message_id, level, original_id and n_passages, the quoted
    lines found there. A line belongs to the first message of its thread that
    wrote it, by ``sent`` and then id; only earlier messages are linked. Lines
    without a letter or digit, null texts and null threads link nothing.
    """
    passages = messages.select("thread", "message_id", "sent", F.explode(quoted_lines(F.col("text"))).alias("line")).select(
        "thread",
        "message_id",
        "sent",
        F.col("line.level").alias("level"),
        F.lower(F.regexp_replace("line.content", r"\s+", " ")).alias("passage"),
    )
    hashed = passages.where(F.col("passage").rlike(r"[\p{L}\p{N}]")).withColumn("passage", F.md5(F.col("passage").cast("binary")))
    written = hashed.where("level = 0").groupBy("thread", "passage").agg(F.min(F.struct("sent", "message_id")).alias("origin"))
    quoted = hashed.where("level > 0").groupBy("thread", "passage", "message_id", "sent", "level").agg(F.count("*").alias("n"))
    return (
        quoted.join(written, ["thread", "passage"])
        .where(F.col("origin.sent") < F.col("sent"))
        .groupBy("thread", "message_id", "level", F.col("origin.message_id").alias("original_id"))
        .agg(F.sum("n").alias("n_passages"))
    )


def answered(links: DataFrame) -> DataFrame:
    """The message that each one answers: (message_id, answers), by most lines quoted on the first level, then id."""
    most = F.max(F.struct("n_passages", "original_id"))
    return links.where("level = 1").groupBy("message_id").agg(most["original_id"].alias("answers"))


def reply_order(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Every message without its quotes, placed in its conversation.

    Returns message_id, thread, conversation_id (the message that started it),
    answers, depth, reply_path and text. Sorting a conversation by reply_path
    puts each message behind the one it answers, siblings by ``sent``. Paths
    double in length with every round, so the rounds grow with the logarithm
    of the longest chain of replies. Repeated rows with one id count once, as
    the first by ``sent`` and text.
    """
    first = F.row_number().over(Window.partitionBy("message_id").orderBy("sent", "text"))
    once = messages.withColumn("copy", first).where("copy = 1")
    own = once.select("message_id", "thread", "sent", own_text(F.col("text")).alias("text"))
    placed = cut_lineage(
        own.join(answered(links), "message_id", "left").withColumns({
            "up": F.col("answers"),
            "reply_path": F.array(F.struct("sent", "message_id")),
        })
    )
    while not placed.where("up is not null").isEmpty():
        above = placed.select(F.col("message_id").alias("at"), F.col("up").alias("next"), F.col("reply_path").alias("path_above"))
        placed = cut_lineage(
            placed.join(above, F.col("up") == F.col("at"), "left").select(
                "message_id", "thread", "sent", "text", "answers", F.col("next").alias("up"),
                F.concat(F.coalesce("path_above", F.slice("reply_path", 1, 0)), "reply_path").alias("reply_path"),
            )
        )
    return placed.select(
        "message_id",
        "thread",
        F.get("reply_path", F.lit(0))["message_id"].alias("conversation_id"),
        "answers",
        (F.size("reply_path") - 1).alias("depth"),
        "reply_path",
        "text",
    )
