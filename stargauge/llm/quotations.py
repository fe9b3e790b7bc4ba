"""Conversations rebuilt from the quotes that messages carry, with Spark's own functions alone.

Lines that begin with ``>`` quote an earlier message, ``>>`` what that one quoted. Each quoted
passage, a run of lines of one level without a blank line, is normalised and hashed, and is
linked to the first message of its conversation that says it itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .storage import saved

QUOTED_LINE = r"(?m)^\x20{0,3}>.*(?:\n|\z)"


def passages(messages: DataFrame) -> DataFrame:
    """(message, level, passage) of every passage: level 0 is the message's own text.

    Passages are hashed without case, marks and spacing; those without letters or digits are left out.
    """
    marks = F.regexp_extract("line", r"^((?:\x20{0,3}>)*)", 1)
    lines = messages.select("message", F.posexplode(F.split("text", r"\r?\n")).alias("at", "line")).select(
        "message", "at", F.length(F.regexp_replace(marks, " ", "")).alias("level"),
        F.trim(F.lower(F.regexp_replace(F.expr("substring(line, length(regexp_extract(line, '^((?:[ ]{0,3}>)*)', 1)) + 1)"), r"[^\p{L}\p{N}]+", " "))).alias("words"))
    order = Window.partitionBy("message").orderBy("at")
    new = (F.col("level") != F.lag("level", 1, -1).over(order)) | (F.lag("words", 1, "").over(order) == "")
    runs = lines.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order)).where("words <> ''")
    said = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "words"))), lambda x: x["words"]), " ")
    return runs.groupBy("message", "run", "level").agg(F.xxhash64(said).alias("passage")).drop("run")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages by what they answer, and take the quotes out of their text.

    ``messages`` has conv_id, turn, role and text. Returns one row per input row: conv_id, thread
    (turn of the first message of its chain of replies), turn, reply_to (turn of the latest
    message that it quotes at the lowest level found; null if none), quotes (linked passages),
    role and text without quoted lines. Sorted by conv_id, thread and turn, every reply comes
    after what it answers.

    A passage that several messages say belongs to the first; one that no earlier message of the
    conversation says is not linked. Null texts stay null; rows without conv_id or turn are kept
    but never linked; repeated rows are linked alike.
    """
    rows = saved(messages.select("conv_id", "turn", "role", "text").withColumn("message", F.monotonically_increasing_id()), "messages")
    placed = rows.select("message", "conv_id", "turn").where("conv_id is not null and turn is not null")
    found = saved(passages(rows).join(placed, "message"), "passages")
    origins = (found.where("level = 0").groupBy("conv_id", "passage").agg(F.min(F.struct("turn", "message")).alias("origin")))
    linked = found.where("level > 0").join(origins, ["conv_id", "passage"]).where("origin.turn < turn")
    replies = saved(linked.groupBy("message").agg(
        F.min(F.struct("level", (-F.col("origin.turn")).alias("back"), F.col("origin.message").alias("answers"))).alias("nearest"),
        F.count("*").alias("quotes")).select("message", (-F.col("nearest.back")).alias("reply_to"), "nearest.answers", "quotes"), "replies")

    chains = components(replies.select(F.col("message").alias("a"), F.col("answers").alias("b"))).withColumnRenamed("node", "message")
    starts = chains.join(placed, "message").groupBy("component").agg(F.min("turn").alias("thread"))
    threads = chains.join(starts, "component").select("message", "thread")
    own = F.rtrim(F.regexp_replace("text", QUOTED_LINE, ""))
    return (rows.join(replies.drop("answers"), "message", "left").join(threads, "message", "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", F.coalesce("quotes", F.lit(0)).alias("quotes"), "role",
        F.when(F.col("text").rlike(QUOTED_LINE), own).otherwise(F.col("text")).alias("text")))
