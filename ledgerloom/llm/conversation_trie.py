"""The trie of conversation prefixes: which openings are shared, by how many, and what sharing saves.

Conversations that start with the same turns share a path from the root. The trie is built by
halving depths: each sequence is cut in the middle, the cut prefix gets a name from what it holds,
and the upper part (below its old root) and the lower part (below the cut prefix) are cut again,
all at once, until single turns remain. A step is a projection, so no conversation waits for
another, and a trie of depth ``d`` takes ``log2(d)`` steps. Totals of subtrees are grafted upward
along the same cuts: what hangs below a cut prefix is first added to that prefix, and then, half by
half, to the turns above it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bytes of a name, and of a turn: its name and the characters of its text.
NAME, TURN = 16, 20
ROOT = bytes(NAME)
#: Turns that are held in one row, and conversation numbers that are listed in one row.
PIECE, LISTED = 1_024, 10_000


def _name(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, NAME)


def _cut_out(binary: Column, start: Column | int, length: Column | int) -> Column:
    return F.substring(binary, F.lit(start) + 1, F.lit(length))


def number_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """Add ``position`` (from 1) and ``n_turns`` to the turns of each conversation.

    Order is by ``turn``, nulls first, then by ``ties``. A long conversation is numbered in ranges of
    ``turn``, side by side.
    """
    parts = turns.withColumn("_part", F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-2**62)))
    sizes = parts.groupBy("conv_id", "_part").agg(F.count("*").alias("_size"))
    whole = Window.partitionBy("conv_id")
    sizes = sizes.select("conv_id", "_part", F.sum("_size").over(whole).alias("n_turns"),
                         (F.sum("_size").over(whole.orderBy("_part")) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "_part").orderBy("turn", *ties))
    numbered = parts.withColumn("_place", place).join(sizes, ["conv_id", "_part"])
    return numbered.withColumn("position", F.col("_place") + F.col("_before")).drop("_part", "_place", "_before")


def _pieces(numbered: DataFrame, longest: int) -> DataFrame:
    """Rows of up to ``PIECE`` turns, each with the names of the prefixes that end before and after it."""
    piece = F.floor((F.col("position") - 1) / PIECE)
    held = F.array_sort(F.collect_list(F.struct("position", "turn_hex")))
    pieces = numbered.groupBy("conv_id", piece.alias("piece")).agg(
        F.unhex(F.array_join(F.transform(held, lambda t: t["turn_hex"]), "")).alias("path"),
        (F.max("position") == F.max("n_turns")).alias("ends"))
    if longest <= PIECE:
        return pieces.select("conv_id", F.lit(0).alias("depth"), F.lit(ROOT).alias("root"), F.lit(b"").alias("roots"), "path",
                             "ends", _name(F.lit(ROOT), F.col("path")).alias("whole"))
    # A prefix of whole pieces is named by the names of these pieces.
    listed = F.array_sort(F.collect_list(F.struct("piece", F.hex(_name(F.col("path"))).alias("hex"))))
    names = pieces.groupBy("conv_id").agg(F.transform(listed, lambda p: p["hex"]).alias("names"))
    named = F.transform("names", lambda _, i: _name(F.unhex(F.array_join(F.slice("names", F.lit(1), i + 1), ""))))
    names = names.select("conv_id", F.concat(F.array(F.lit(ROOT)), named).alias("cuts"))
    above = [1 << k for k in range(math.ceil(math.log2(longest / PIECE)) - 1, -1, -1)]
    roots = [F.col("cuts")[(F.floor(F.col("piece") / size) * size).cast("int")] for size in above]
    return pieces.join(names, "conv_id").select(
        "conv_id", (F.col("piece") * PIECE).cast("int").alias("depth"), roots[-1].alias("root"),
        F.concat(*roots).alias("roots"), "path", "ends", F.col("cuts")[(F.col("piece") + 1).cast("int")].alias("whole"))


def _halve(pieces: DataFrame, half: int) -> DataFrame:
    """Cut every piece after ``half`` turns: its upper part stays below its root, its lower part hangs from the cut."""
    path, root = F.col("path"), F.col("root")
    turns = F.length(path) / TURN
    cut = F.when(turns >= half, _name(root, _cut_out(path, 0, half * TURN)))
    upper = F.struct("conv_id", "depth", "root", F.concat("roots", root).alias("roots"),
                     _cut_out(path, 0, half * TURN).alias("path"), (F.col("ends") & (turns <= half)).alias("ends"),
                     F.col("cut").alias("name"))
    lower = F.struct("conv_id", (F.col("depth") + half).alias("depth"), F.col("cut").alias("root"),
                     F.concat("roots", "cut").alias("roots"),
                     _cut_out(path, half * TURN, F.length(path)).alias("path"), "ends", "name")
    parts = F.when(turns > half, F.array(upper, lower)).otherwise(F.array(upper))
    return pieces.withColumn("cut", cut).select(F.inline(parts))


def _graft(nodes: DataFrame, longest: int) -> DataFrame:
    """``name, more_leaves, more_saved``: what each node gets from the nodes below it."""
    levels = math.ceil(math.log2(longest))
    grafted = nodes.select("name", F.lit(0).cast("long").alias("more_leaves"), F.lit(0).cast("long").alias("more_saved")).limit(0)
    for level in range(levels):
        half = 1 << (levels - 1 - level)
        lower = nodes.where(F.floor((F.col("depth") - 1) / half) % 2 == 1)
        lower = lower.join(grafted, "name", "left").groupBy(_cut_out(F.col("roots"), level * NAME, NAME).alias("name")).agg(
            F.sum(F.col("leaf") + F.coalesce("more_leaves", F.lit(0))).alias("more_leaves"),
            F.sum(F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("more_saved"))
        grafted = grafted.union(lower).groupBy("name").agg(
            F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved")).checkpoint()
    return grafted


def _end_lists(ends: DataFrame) -> DataFrame:
    """``name, ends_sha256``: a digest of the conversations that end at each node, in numerical order."""
    some = ends.groupBy("name", F.floor(F.col("conv_id") / LISTED).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ranges = F.array_sort(F.collect_list(F.struct("range", "ids")))
    return some.groupBy("name").agg(F.sha2(F.array_join(F.transform(ranges, lambda r: r["ids"]), ",").cast("binary"), 256)
                                    .alias("ends_sha256"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the textless root down.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    ``conversations`` may name further ``conv_id``s, which have no turns. A node's members are the
    conversations that start with its sequence; ``conv_id`` is the smallest of them and
    ``parent_conv_id`` that of the node above. ``n_leaves`` counts the childless nodes in its subtree,
    itself included. ``saved_tokens`` sums, over its subtree, the characters of each node's last text
    times its members but one: what a cache of shared prefixes need not read again.

    Turns are ordered by ``turn``, nulls first; equal ones by role and text. Null roles and texts are
    empty ones. Repeated rows are turns of their own. Rows without ``conv_id`` are left out. Without any
    conversation there is only the root, with no members and a null ``conv_id``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * NAME)
    # A turn is carried as its name and length; the start of the text only puts equal turns in order.
    small = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 32).alias("start"),
        F.concat(name, F.lpad(F.hex(F.length(text)), 2 * (TURN - NAME), "0")).alias("turn_hex"))
    numbered = number_turns(small, ["role", "start", "turn_hex"]).select(
        "conv_id", "position", "n_turns", "turn_hex").checkpoint()
    members = numbered.where("position = 1").select("conv_id")
    if conversations is not None:
        members = members.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")).distinct()
    longest = numbered.agg(F.max("n_turns")).first()[0] or 0

    if longest:
        pieces = _pieces(numbered, longest)
        steps = math.ceil(math.log2(min(longest, PIECE)))
        pieces = pieces.withColumn("name", F.when(F.length("path") == TURN << steps, F.col("whole"))).drop("whole")
        for step in range(steps - 1, -1, -1):
            pieces = _halve(pieces, 1 << step)
        placed = pieces.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("root").alias("parent"), "name", "roots",
                               F.conv(F.hex(_cut_out(F.col("path"), NAME, TURN - NAME)), 16, 10).cast("long").alias("size"), "ends")
        nodes = placed.groupBy("name", "parent", "depth", "roots", "size").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).checkpoint()
        ended = placed.where("ends").select("name", "conv_id")
        children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children")).checkpoint()
        nodes = nodes.join(children, "name", "left").withColumns({
            "leaf": F.col("n_children").isNull().cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")}).checkpoint()
        above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        first = members.agg(F.min("conv_id")).first()[0]
        tops = nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(first).cast("long"))
        below = nodes.where("depth > 1").join(above, "parent").select(tops.columns).union(tops)
        below = below.join(_graft(nodes, longest), "name", "left")
        below = below.select(
            "name", "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            (F.col("leaf") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"))
        root = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaf").alias("n_leaves"),
                         F.sum("saved").alias("saved_tokens"))
        ended = ended.union(members.join(numbered.where("position = 1"), "conv_id", "left_anti").select(F.lit(ROOT), "conv_id"))
    else:
        below, ended = None, members.select(F.lit(ROOT).alias("name"), "conv_id")
        root = turns.sparkSession.range(1).select(F.lit(0).alias("n_children"), F.lit(1).alias("n_leaves"),
                                                  F.lit(0).alias("saved_tokens"))
    count = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    top = root.crossJoin(count).select(
        F.lit(ROOT).alias("name"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", *[F.col(c).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    rows = top if below is None else below.union(top)
    return rows.join(_end_lists(ended), "name", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))).drop("name")
