"""Shared beginnings of conversations as a trie, with subtree sums from an Euler tour."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.prefix_sums import with_totals_before
from panelcast.session import materialize, ship_package

ROOT = ""


def numbered_turns(spark: SparkSession, turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns of each conversation with their ``place`` in it from 0, in the order of ``turn``, null first.

    Turns with one number follow by role and text. A conversation may hold any share of
    all rows. Rows without a conversation are left out; a null role or text becomes empty.
    """
    rows = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"), F.lit(1).cast("long").alias("_one"))
    return with_totals_before(spark, rows, ["conv_id", "turn", "role", "text"], {"_one": "place"}, group="conv_id").drop("_one")


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of a conversation, with what its subtree would save if stored once.

    The root stands for no turns, a node at depth d for d turns (role and text). Every
    conversation that begins so is a member. ``conversations`` may name further
    conversations in its column ``key``; those without turns are members of the root alone.
    Nodes are named by sums of per-turn hashes, so a prefix's name is a prefix sum and a
    long conversation is spread over many tasks. Subtree sums come from
    the Euler tour: each node is entered and left once, the tour is ranked by pointer
    jumping, and a subtree's sum is the difference of the prefix sums at its two arcs.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (root: null),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (over the subtree, bytes of the last text times
    further members) and ``ends_sha256`` (hash of the sorted, comma-joined ids of conversations that end
    there). Rows without a conversation are left out, null roles and texts are empty,
    repeated rows are turns of their own. Without any conversation the result is empty.
    """
    visits = _visits(spark, numbered_turns(spark, turns, key, turn, role, text))
    members = turns.select(F.col(key).alias("conv_id"))
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col(key).alias("conv_id")))
    everyone = members.dropna().distinct().select(
        "conv_id", F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"))
    visits, _ = materialize(visits.unionByName(everyone), spark, "visits")
    nodes = visits.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"))
    nodes, _ = materialize(nodes.withColumn("number", F.monotonically_increasing_id()), spark, "nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("number").alias("parent_number"), F.col("conv_id").alias("parent_conv_id"))
    tree, _ = materialize(
        nodes.join(above, "parent", "left").join(children, "node", "left").fillna(0, ["n_children"]), spark, "tree")
    sums = _subtree_sums(spark, tree)
    ends = visits.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    digests = _joined_hashes(spark, ends)
    whole = tree.join(sums, "number").join(digests, "node", "left")
    return whole.select(
        F.col("conv_id").cast("long"), "depth", F.col("parent_conv_id").cast("long"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def _visits(spark: SparkSession, placed: DataFrame) -> DataFrame:
    """Each conversation's nodes below the root: ``conv_id``, ``node``, ``parent``, ``depth``, ``bytes``."""
    part = lambda seed: F.xxhash64(F.lit(seed), "place", "role", "text").cast("decimal(20,0)")
    rows = placed.select("conv_id", "place", part(1).alias("a"), part(2).alias("b"), F.octet_length("text").cast("long").alias("bytes"))
    summed = with_totals_before(spark, rows, ["conv_id", "place"], {"a": "a_before", "b": "b_before"}, group="conv_id")
    name = lambda a, b: F.md5(F.concat_ws(",", a.cast("string"), b.cast("string")))
    above = F.when(F.col("place") == 0, ROOT).otherwise(name(F.col("a_before"), F.col("b_before")))
    kind = "decimal(38,0)"
    summed = summed.withColumns({c: F.col(c).cast(kind) for c in ("a", "b", "a_before", "b_before")})
    return summed.select(
        "conv_id", name((F.col("a_before") + F.col("a")).cast(kind), (F.col("b_before") + F.col("b")).cast(kind)).alias("node"),
        above.alias("parent"), (F.col("place") + 1).alias("depth"), "bytes")


def _subtree_sums(spark: SparkSession, tree: DataFrame) -> DataFrame:
    """``number``, ``n_leaves``, ``saved_tokens`` of every subtree, from prefix sums along the Euler tour."""
    ranks = list_ranks(spark, _euler_tour(spark, tree))
    leaf = (F.col("n_children") == 0).cast("long")
    values = tree.select((F.col("number") * 2).alias("arc"), leaf.alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    tour = ranks.join(values, "arc", "left").fillna(0, ["leaf", "saved"]).select("arc", (-F.col("after")).alias("place"), "leaf", "saved")
    summed = with_totals_before(spark, tour, ["place"], {"leaf": "leaves", "saved": "savings"})
    sign = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    return summed.groupBy(F.shiftright("arc", 1).alias("number")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("savings")).alias("saved_tokens"))


def _euler_tour(spark: SparkSession, tree: DataFrame) -> DataFrame:
    """The arcs of the tour, ``arc`` and ``next``: node k is entered by arc 2k and left by arc 2k + 1.

    Siblings follow by their smallest member. They are numbered with prefix sums, so a
    node may have any number of children.
    """
    siblings = with_totals_before(
        spark, tree.filter("parent_number is not null").select("parent_number", "conv_id", "number", F.lit(1).cast("long").alias("_one")),
        ["parent_number", "conv_id"], {"_one": "turn"}, group="parent_number").drop("_one")
    siblings, _ = materialize(siblings, spark, "siblings")
    child = lambda parent, turn: siblings.select(
        F.col("parent_number").alias(parent), F.col("turn").alias(turn), (F.col("number") * 2).alias("_to"))
    down = tree.select("number").join(child("number", "_turn").filter("_turn = 0"), "number", "left").select(
        (F.col("number") * 2).alias("arc"), F.coalesce("_to", F.col("number") * 2 + 1).alias("next"))
    following = siblings.withColumn("_turn", F.col("turn") + 1).join(child("parent_number", "_turn"), ["parent_number", "_turn"], "left")
    up = following.select((F.col("number") * 2 + 1).alias("arc"), F.coalesce("_to", F.col("parent_number") * 2 + 1).alias("next"))
    last = tree.filter("parent_number is null").select((F.col("number") * 2 + 1).alias("arc"), F.lit(None).cast("long").alias("next"))
    return down.unionByName(up).unionByName(last)


def list_ranks(spark: SparkSession, links: DataFrame, hops: int = 3) -> DataFrame:
    """How many links follow each item of a linked list: ``arc``, ``after``. The last item's ``next`` is null.

    Pointer jumping: each round follows ``hops`` more pointers of the stored round before,
    so reaches grow by a factor of ``hops + 1`` and no task sees more than its share of the list.
    """
    state, _ = materialize(links.select("arc", "next", F.col("next").isNotNull().cast("long").alias("after")), spark, "ranks")
    while not state.filter("next is not null").isEmpty():
        step = state
        for _ in range(hops):
            ahead = state.select(F.col("arc").alias("_arc"), F.col("next").alias("_next"), F.col("after").alias("_after"))
            step = step.join(ahead, F.col("next") == F.col("_arc"), "left").select(
                "arc", F.col("_next").alias("next"), (F.col("after") + F.coalesce("_after", F.lit(0))).alias("after"))
        state, _ = materialize(step, spark, "ranks")
    return state.select("arc", "after")


def _joined_hashes(spark: SparkSession, ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each ``node``.

    The hash is defined over one string, so a node's ids pass through one task; they are
    streamed in sorted order and never held together.
    """
    ship_package(spark)

    def digest(batches):
        import pyarrow as pa

        node, state = None, None
        for batch in batches:
            done = []
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(str(own).encode())
                else:
                    state.update(f",{own}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*done)], names=["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    sorted_ends = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return sorted_ends.mapInArrow(digest, "node string, ends_sha256 string")
