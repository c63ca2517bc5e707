"""Formats reply trees as conversations: the best branch of each tree becomes one text.

Messages point to the message that they answer. Self-joins enumerate the path from each leaf to
its root: every join doubles the distance that the known jumps bridge, so a branch of n messages
takes about log2(n) joins. Branches are ranked by the sum of their messages' scores, and the
chosen ones are written with a template that marks every turn. A loss mask gives the characters
that a model should learn to produce: the assistant's texts.

Strings that control a chat template are escaped inside texts with a backslash, and backslashes
are doubled, so the turns can be read back exactly.

Defined results: a null text or role is empty, a null score 0; line breaks in a role become
spaces; rows with equal tree and message id count once (the first by parent, role and text); a
message whose parent is missing, or has no smaller id, starts a tree of its own; branches with
equal scores rank by the id of their last message; no messages give no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# What follows "<" or "[" in the control strings of common chat templates.
CONTROL = ((r"<", r"\||/?s>|</?SYS>>"), (r"\[", r"/?INST\]"))


def escape(text: Column) -> Column:
    """Text without control strings."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for first, rest in CONTROL:
        text = F.regexp_replace(text, f"{first}(?={rest})", r"$0\\")
    return text


def unescape(text: Column) -> Column:
    for first, rest in CONTROL:
        text = F.regexp_replace(text, rf"({first})\\(?={rest})", "$1")
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def branch_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node) for every message on the path from each leaf to its root."""
    parents = messages.where("parent < node").select("tree", "node", F.col("parent").alias("above"))
    known = messages.select("tree", F.col("node").alias("above"))
    jumps = stored(parents.join(known, ["tree", "above"]).select("tree", "node", "above"), "chat-jumps")
    leaves = messages.join(jumps.select("tree", F.col("above").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node")
    while not jumps.isEmpty():
        farther = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"))
        paths = stored(paths.unionByName(farther), "chat-paths")
        again = jumps.select("tree", F.col("node").alias("start"), F.col("above").alias("node"))
        jumps = stored(again.join(jumps, ["tree", "node"]).select("tree", F.col("start").alias("node"), "above"), "chat-jumps")
    return paths


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best branches of each tree as (tree, leaf, rank, formatted, loss_spans).

    ``messages`` has the columns tree, node, parent, role, text and score. ``loss_spans`` are the
    start (from 0) and length of each learned part of ``formatted``, in characters.
    """
    row = F.min(F.struct("parent", "role", "text", "score")).alias("row")
    messages = stored(messages.groupBy("tree", "node").agg(row).select("tree", "node", "row.*"), "chat-messages")
    paths = branch_paths(messages)
    scores = paths.join(messages.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("total"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf"))
    chosen = scores.withColumn("rank", rank).where(F.col("rank") <= branches).drop("total")

    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    turns = paths.join(chosen, ["tree", "leaf"]).join(messages, ["tree", "node"])
    turns = turns.select("tree", "leaf", "rank", "node", role.alias("role"), F.concat(F.lit(START), escape(role), F.lit("\n")).alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    so_far = Window.partitionBy("tree", "leaf", "rank").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("head") + F.length("body") + F.lit(len(END))
    turns = turns.withColumn("start", F.sum(size).over(so_far) - F.lit(len(END)) - F.length("body"))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct("start", F.length("body").cast("long").alias("length")))
    parts = F.sort_array(F.collect_list(F.struct("node", F.concat("head", "body", F.lit(END)).alias("part"))))
    return turns.groupBy("tree", "leaf", "rank").agg(F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("formatted"), F.sort_array(F.collect_list(learned)).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    head = F.lit(len(START) + 1)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        return F.struct(unescape(F.substring(part, head, line - head)).alias("role"), unescape(F.substring(part, line + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def linear_messages(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages of conversations without branches: each turn answers the one before it."""
    node = F.row_number().over(Window.partitionBy(tree).orderBy(turn, "role", "text"))
    return turns.select(F.col(tree).alias("tree"), node.alias("node"), (node - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format whole conversations (conv_id, turn, role, text) and read digests back from the output."""
    out = stored(format_branches(linear_messages(turns)), "chat-formatted")
    out = out.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda text: F.sha2(F.encode(text, "utf-8"), 256)
    return out.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
