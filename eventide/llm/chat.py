"""Format reply trees as training conversations, and read them back.

A tree's leaves each end one conversation. Its path to the root is found by self-joins
that double their reach each time. Branches are ranked by score, and each chosen path
becomes one text with marked turns and a list of the spans to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_dir

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text without control strings: one more backslash between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role(role: Column) -> Column:
    """A role on one line."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def messages_of_turns(turns: DataFrame) -> DataFrame:
    """Rows of ``turns (conv_id, turn, role, text)`` as trees without branches.

    Each row answers the one before it in order of turn; null turns come first, and rows
    that repeat a turn follow each other. Returns ``tree, message, parent, role, text, score``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("message"), "role", "text")
    return numbered.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, message, steps``: each leaf's path, ``steps`` counted from the leaf.

    A message whose parent is null or missing is a root. Raises ValueError if replies form
    a circle.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    nodes = messages.select(F.coalesce(F.col("tree").cast("string"), F.lit("")).alias("tree"), "message", "parent").distinct().checkpoint()
    jumps = nodes.join(nodes.select("tree", F.col("message").alias("parent")), ["tree", "parent"]).select("tree", "message", F.col("parent").alias("to")).checkpoint()
    leaves = nodes.join(jumps.select("tree", F.col("to").alias("message")), ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("steps"))
    reach, most = 1, nodes.count()
    while not jumps.isEmpty():
        if reach > most:
            raise ValueError("replies form a circle")
        further = paths.join(jumps, ["tree", "message"]).select("tree", "leaf", F.col("to").alias("message"), F.col("steps") + reach)
        paths = paths.union(further).checkpoint()
        onward = jumps.select("tree", F.col("message").alias("to"), F.col("to").alias("after"))
        jumps = jumps.join(onward, ["tree", "to"]).select("tree", "message", F.col("after").alias("to")).checkpoint()
        reach *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """``tree, leaf, score, text, loss``: the ``branches`` best paths of each tree as texts.

    ``messages`` has ``tree, message, parent, role, text, score``. A path's score is the
    mean over its messages; ties go to the longer path, then the smaller leaf. ``loss``
    lists the spans (``start, length`` in characters) of the texts by ``learn_from``. Null
    roles and texts are empty.
    """
    said = messages.select(
        F.coalesce(F.col("tree").cast("string"), F.lit("")).alias("tree"), "message", F.col("tree").alias("id"), F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("role", F.lit("")).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    paths = reply_paths(messages)
    rated = paths.join(said.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("n"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n"), "leaf")
    chosen = rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).select("tree", "leaf", F.col("score").alias("path_score"))

    head = F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"))
    turns = paths.join(chosen, ["tree", "leaf"]).join(said, ["tree", "message"]).withColumn("head", head)
    turns = turns.withColumn("whole", F.concat("head", "text", F.lit(f"{END}\n")))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("steps")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("whole")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == learn_from, F.struct(start.alias("start"), F.length("text").alias("length")))
    turns = turns.select("tree", "leaf", "id", "path_score", (-F.col("steps")).alias("nth"), "whole", span.alias("span"))
    grouped = turns.groupBy("tree", "leaf").agg(
        F.first("id").alias("id"), F.first("path_score").alias("score"), F.array_sort(F.collect_list(F.struct("nth", "whole", "span"))).alias("turns")
    )
    return grouped.select(
        F.col("id").alias("tree"), "leaf", "score", F.array_join("turns.whole", "").alias("text"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss")
    )


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    marked = F.filter(F.split(text, r"\Q" + f"{END}\n" + r"\E"), lambda t: t != "")
    line = lambda t: F.instr(t, "\n")
    return F.transform(marked, lambda t: F.struct(
        _plain_role(F.substring(t, F.lit(len(START) + 1), line(t) - len(START) - 1)).alias("role"), unescaped(F.substring(t, line(t) + 1, F.length(t))).alias("text")
    ))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of turns and learned text, read back from formatted conversations."""
    read = formatted.select("tree", "text", turns_of(F.col("text")).alias("turns"), "loss")
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("learned", learned).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )
