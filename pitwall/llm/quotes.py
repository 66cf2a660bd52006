"""Threads from quoted replies.

Lines that start with ``>`` quote an earlier message, one ``>`` per level.  Each quoted
line is normalised and hashed, and looked up among the lines that earlier messages of the
conversation wrote themselves.  A message replies to the one that wrote most of what it
quotes directly.  Following replies upwards gives each message its thread and depth, and
quotes are taken out of the text.

Only built-in functions run, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKS = "^[ \\t]*((>[ \\t]?)+)"


def quote_level(line):
    """Column: how many levels deep a line is quoted."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", ""))


def normalised(line):
    """Column: a line without quote marks, case and extra white space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), "\\s+", " "))


def reply_links(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to) of every turn that quotes an earlier one of its conversation.

    A quoted line belongs to the latest earlier turn that wrote it.  Of several turns quoted,
    the one with most lines wins, then the latest.
    """
    lines = (messages.select("conv_id", "turn", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
             .select("conv_id", "turn", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("line"))
             .filter("line <> '' and level <= 1")
             .groupBy("conv_id", "turn", "level", F.xxhash64("line").alias("passage")).agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    wrote = F.when(F.col("level") == 0, F.col("turn"))
    sources = lines.withColumn("source", F.max(wrote).over(earlier)).filter("level = 1 and source is not null")
    votes = sources.groupBy("conv_id", "turn", "source").agg(F.sum("n").alias("n"))
    return votes.groupBy("conv_id", "turn").agg(F.max(F.struct("n", "source"))["source"].alias("reply_to"))


def threads(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to, thread, depth) per distinct turn; ``thread`` is the turn that started it."""
    rows = (messages.select("conv_id", "turn").distinct()
            .join(reply_links(messages).withColumnsRenamed({"conv_id": "_c", "turn": "_t"}),
                  F.col("conv_id").eqNullSafe(F.col("_c")) & F.col("turn").eqNullSafe(F.col("_t")), "left")
            .select("conv_id", "turn", "reply_to", F.coalesce("reply_to", "turn").alias("thread"),
                    F.when(F.col("reply_to").isNull(), 0).otherwise(1).alias("depth")).checkpoint())
    # Each pass doubles the distance looked up, so long threads take few passes.
    while True:
        above = rows.filter("depth > 0").select(F.col("conv_id").alias("_c"), F.col("turn").alias("_t"),
                                                F.col("thread").alias("_thread"), F.col("depth").alias("_depth"))
        replies = F.col("depth") > 0
        rows = rows.join(above, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("thread") == F.col("_t")), "left").select(
            "conv_id", "turn", "reply_to",
            F.when(replies, F.coalesce("_thread", "thread")).otherwise(F.col("thread")).alias("thread"),
            F.when(replies, F.col("depth") + F.coalesce("_depth", F.lit(0))).otherwise(F.lit(0)).alias("depth"),
            (replies & F.col("_t").isNotNull()).alias("moved")).checkpoint()
        moved = rows.filter("moved").limit(1).count()
        rows = rows.drop("moved")
        if not moved:
            return rows


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """Every message (conv_id, turn, role, text) without its quotes, with its place in the replies.

    ``position`` orders each thread so that a message follows what it replies to.  Repeated
    turns keep their rows and share a place; a null text is empty; messages without a turn
    number link to nothing.
    """
    own = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: quote_level(line) == 0), "\n")
    links = threads(messages)
    order = Window.partitionBy("conv_id", "thread").orderBy("depth", "turn")
    links = links.withColumn("position", F.row_number().over(order) - 1).withColumnsRenamed({"conv_id": "_c", "turn": "_t"})
    return (messages.select("conv_id", "turn", "role", F.trim(own).alias("text"),
                            F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: quote_level(x) > 0))
                            .alias("quoted_lines"))
            .join(links, F.col("conv_id").eqNullSafe(F.col("_c")) & F.col("turn").eqNullSafe(F.col("_t")))
            .drop("_c", "_t"))
