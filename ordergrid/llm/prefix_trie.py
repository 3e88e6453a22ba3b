"""Prefix trie of conversations, with subtree totals rolled up in bands of depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.session import ensure_checkpoint_dir

KEY = ["depth", "key_a", "key_b"]
#: Conversation ids that are joined to one text before they are hashed.
ID_RANGE = 512


def turn_order() -> list[Column]:
    """Turns in order: by number (null first), then role and text."""
    return [F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and each of its prefixes, the empty one included.

    A prefix is known by 128 bits: all its turns, hashed with their positions, combined by
    exclusive or. So the key of the prefix before it is found by taking the last turn out.
    """
    ordered = Window.partitionBy("conv_id").orderBy(*turn_order())
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    parts = ["depth", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "[ \t-\r]+"), lambda w: w != ""))
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").withColumn("depth", F.row_number().over(ordered))
    rows = rows.select("conv_id", "depth", F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"), words.cast("bigint").alias("words"))
    zero = F.lit(0).cast("bigint")
    roots = conversations.select("conv_id").where("conv_id is not null").distinct().select("conv_id", F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("words"))
    rows = rows.unionByName(roots).withColumns({"key_a": F.bit_xor("a").over(so_far), "key_b": F.bit_xor("b").over(so_far)})
    last = F.lead("depth").over(Window.partitionBy("conv_id").orderBy("depth")).isNull()
    return rows.select("conv_id", *KEY, F.col("key_a").bitwiseXOR(F.col("a")).alias("up_a"), F.col("key_b").bitwiseXOR(F.col("b")).alias("up_b"), "words", last.alias("is_last"))


def _ends(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, ascending and comma-joined.

    Ids are joined in ranges of ``ID_RANGE`` first; the texts then stream through the hash
    in order, so a node where very many conversations end needs no more memory than others.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *now, ids in zip(*(batch[c].to_pylist() for c in [*KEY, "ids"]), strict=True):
                if now != key:
                    if key:
                        done.append([*key, state.hexdigest()])
                    key, state = now, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            if done:
                yield _digests(done)
        if key:
            yield _digests([[*key, state.hexdigest()]])

    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    ranges = prefixes.where("is_last").groupBy(*KEY, F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(ids)
    return ranges.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInArrow(digest, "depth int, key_a bigint, key_b bigint, ends_sha256 string")


def _digests(rows: list[list]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.string()), strict=True)], [*KEY, "ends_sha256"])


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = 32) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a sequence of turns that some conversation starts with; the root is the empty
    one. ``conv_id`` is its smallest member, ``parent_conv_id`` its parent's (null at the
    root); with ``depth`` it names the node. ``n_convs`` counts members, ``n_children``
    direct children. Over the subtree, the node included, ``n_leaves`` counts the nodes
    without children and ``saved_tokens`` the words of last turns that members after the
    first need not encode again. ``ends_sha256`` digests the members that end here.

    Subtree totals need neither a round for each depth nor a row for each pair of node and
    ancestor. Depths are cut into bands of ``band`` levels. A node hands its values to its
    ancestors in its own band only. Then the totals of nodes on a border between bands,
    complete from the deepest band up, are handed on across the next band.

    Null roles and texts count as empty. Turns with equal numbers go by role and text, and
    repeated rows are turns of their own. Conversations without turns stand at the root if
    ``conversations`` lists them. Rows without ``conv_id`` are left out, other columns
    ignored; an empty table has no nodes.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    prefixes = _prefixes(turns, turns if conversations is None else conversations).checkpoint()
    about = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("up_a", "up_b", "words"))]
    nodes = prefixes.groupBy(*KEY).agg(*about)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("key_a"), F.col("up_b").alias("key_b"))
    children = children.agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").na.fill(0, ["n_children"]).withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    ).checkpoint()

    # a node's ancestors up to the border above it, by way of its smallest member
    above = prefixes.select("conv_id", F.floor(F.col("depth") / band).alias("band"), *(F.col(c).alias(f"to_{c}") for c in KEY))
    to_ancestor = [F.col(f"to_{c}").alias(c) for c in KEY]

    def hand_up(rows: DataFrame) -> DataFrame:
        below = rows.where("depth > 0").withColumn("band", F.floor((F.col("depth") - 1) / band))
        return below.join(above, ["conv_id", "band"]).where("to_depth < depth")

    inner = hand_up(nodes.where(F.col("depth") % band != 0)).select(*to_ancestor, "n_leaves", "saved_tokens")
    own = nodes.select(*KEY, "n_leaves", "saved_tokens")
    totals = _sums(own.unionByName(inner)).join(nodes.select(*KEY, "conv_id"), KEY).checkpoint()
    deepest = totals.agg(F.max("depth")).first()[0] or 0
    borders, handed = totals.where((F.col("depth") % band == 0) & (F.col("depth") > 0)), []
    for depth in range(deepest // band * band, 0, -band):
        level = borders.where(F.col("depth") == depth)
        if handed:
            level = _sums(level.select(*KEY, "n_leaves", "saved_tokens").unionByName(handed[-1].where(F.col("depth") == depth))).join(level.select(*KEY, "conv_id"), KEY)
        handed.append(_sums(hand_up(level).select(*to_ancestor, "n_leaves", "saved_tokens")).checkpoint())
    totals = _sums(reduce(DataFrame.unionByName, handed, totals.select(*KEY, "n_leaves", "saved_tokens")))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_tokens").join(totals, KEY).join(_ends(prefixes), KEY, "left").join(parents, ["depth", "up_a", "up_b"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
