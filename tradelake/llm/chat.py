"""Turn reply trees into formatted conversations with a loss mask.

Every path from a root message to a leaf is one conversation. Paths are found
by repeated self-joins that double their reach each time, so a tree of depth
d takes log2(d) joins. Text is only read once the wanted paths are known.

Format: ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``, a line
feed. In roles and texts a backslash goes between ``<`` (and backslashes that
follow it) and ``|``, so no text can hold a control string, and taking it out
again restores the original. A line feed in a role is written as ``%0A``, and a
percent sign there as ``%25``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.stored import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def thread_turns(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Reply links for plain conversations: each row answers the one before it.

    Rows are ordered by turn, NULL last; equal turns by role and text, so
    repeated rows stay, next to each other.
    """
    order = Window.partitionBy(tree).orderBy(F.col(turn).asc_nulls_last(), "role", "text")
    node = F.row_number().over(order)
    rows = turns.select(F.col(tree).alias("tree"), node.alias("node"), "role", "text")
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def paths(nodes: DataFrame) -> DataFrame:
    """One row (tree, leaf, node, up) per message of each root-to-leaf path; ``up`` counts from the leaf.

    A reply to a message that is not there starts a path of its own. Messages
    that answer each other in a circle have no root and are on no path.
    """
    keys = nodes.select("tree", "node", "parent").where("tree IS NOT NULL AND node IS NOT NULL")
    present = keys.select("tree", F.col("node").alias("parent"))
    jumps = stored(keys.join(present, ["tree", "parent"], "left_semi").select("tree", "node", "parent"), "chat-links")
    roots = keys.join(jumps, ["tree", "node"], "left_anti")
    leaves = keys.join(jumps.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    found = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    largest = keys.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < largest:
        further = found.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("up") + step).alias("up")
        )
        found = stored(found.unionByName(further), "chat-paths")
        onward = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("next"))
        jumps = stored(jumps.join(onward, ["tree", "parent"]).select("tree", "node", F.col("next").alias("parent")), "chat-links")
        step *= 2
    rooted = found.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return found.join(rooted, ["tree", "leaf"], "left_semi")


def choose(found: DataFrame, nodes: DataFrame, per_tree: int | None) -> DataFrame:
    """The paths of the ``per_tree`` branches with the highest mean score in each tree (None: all).

    Ties go to the smaller leaf. Branches are ranked in salted parts first, so
    a tree with very many leaves is not ranked in one task.
    """
    if per_tree is None:
        return found
    scored = found.join(nodes.select("tree", "node", "score"), ["tree", "node"])
    ranked = scored.groupBy("tree", "leaf").agg(F.coalesce(F.avg("score"), F.lit(0.0)).alias("mean"))
    best = (F.col("mean").desc(), F.col("leaf"))
    for part in ([F.col("tree"), F.pmod(F.xxhash64("leaf"), F.lit(64))], [F.col("tree")]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*best))).where(
            F.col("rank") <= per_tree
        )
    return found.join(ranked.select("tree", "leaf"), ["tree", "leaf"], "left_semi")


def format_trees(nodes: DataFrame, per_tree: int | None = 1, learn: str = "assistant") -> DataFrame:
    """One row (tree, leaf, text, spans) per chosen path.

    ``nodes`` has tree, node (unique in its tree), parent, role, text and
    score. ``spans`` is the loss mask: start (from 1) and length, in code
    points of ``text``, of every text whose role is ``learn``. NULL roles and
    texts count as empty; rows without tree or node are left out.
    """
    nodes = stored(nodes.select("tree", "node", "parent", "role", "text", "score"), "chat-nodes")
    chosen = choose(paths(nodes), nodes, per_tree)
    head = F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = chosen.join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree",
        "leaf",
        (-F.col("up")).alias("at"),
        head.alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        (F.col("role") == learn).alias("learn"),
    )
    before = Window.partitionBy("tree", "leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head") + 1
    piece = F.struct(
        "at",
        F.concat("head", "body", F.lit(END)).alias("piece"),
        F.when(F.col("learn"), F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))).alias("span"),
    )
    grouped = turns.select("tree", "leaf", piece.alias("turn")).groupBy("tree", "leaf")
    ordered = grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "tree",
        "leaf",
        F.concat_ws("", "turns.piece").alias("text"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("spans"),
    )


def read_turns(text: Column) -> Column:
    """Role and original text of every turn in a formatted conversation."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1_000_000_000)

    def turn(piece: Column) -> Column:
        line = F.instr(piece, F.lit("\n"))
        body = F.substring(piece, line + 1, F.length(piece) - line - len(END))
        return F.struct(unescape_role(F.substring(piece, F.lit(1), line - 1)).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def learned_text(text: Column, spans: Column) -> Column:
    """The original text under the loss mask, without anything between its parts."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(F.substring(text, s["start"], s["length"]))))
