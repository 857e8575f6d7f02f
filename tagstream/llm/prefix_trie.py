"""The trie of shared conversation beginnings, found by peeling turns off from the far end.

A node stands for one sequence of first turns. Equal conversations are merged first. Then the
deepest nodes are taken: conversations that end there join what has survived from below, the
node is complete, its last turn is stripped, and it is regrouped with its siblings one level up.
Each node is found and summed up in this one descent to the root.

A subtree of bounded size is peeled inside one task, however deep it is. What is left of all
such subtrees is merged into their parents by a partial aggregation, and the rest of the trie,
smaller by the same bound each time, is peeled in the next pass. So neither a very common first
turn nor a very long conversation decides how much a task holds or how many passes there are.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.text import words
from tagstream.sources.files import materialize

#: Turns (of all paths together) that one task peels at a time.
LIMIT = 50_000
#: Bytes of a node's key.
KEY = 16

_SUMS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_SUMMED = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
#: A node not yet complete: the keys of all nodes from the root's child to it, one after the other.
PARTIAL = f"path binary, n_words array<int>, {_SUMMED}"
#: A complete node. The top of a peeled subtree keeps its path, as its parent isn't complete yet.
NODE = f"depth int, parent_conv_id long, key binary, {PARTIAL}"


def _key(depth: str):
    """Key of the node at a depth of ``path``; empty for the root."""
    return F.expr(f"if({depth} = 0, X'', substring(path, ({depth} - 1) * {KEY} + 1, {KEY}))")


_DEPTH = f"octet_length(path) div {KEY}"


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``key`` of the whole conversation and, once per key and task, its path."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8")))
    turn = F.struct("turn", digest.alias("digest"), F.size(words(text)).alias("words"))
    told = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t"))
    if conv_ids is not None:
        told = told.unionByName(conv_ids.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(told.schema["t"].dataType).alias("t")))
    listed = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            keys, paths, counts = [], [], []
            for digests, n_words in zip(batch["digests"], batch["n_words"]):
                path = [b""]
                for digest in digests:
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=KEY).digest())
                new = path[-1] not in seen
                seen.add(path[-1])
                keys.append(path[-1])
                paths.append(b"".join(path) if new else None)
                counts.append(n_words if new else None)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "key": keys, "path": paths, "n_words": counts})

    return listed.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.words").alias("n_words")).mapInPandas(
        follow, "conv_id long, key binary, path binary, n_words array<int>"
    )


def _merge_equal(paths: DataFrame) -> DataFrame:
    """One partial node for each distinct conversation, with a digest of the ids that share it."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come in order of key and id, so that one digest at a time follows any number of ids.
        key = node = digest = None
        for batch in batches:
            done = []
            for conv_id, own, path, n_words in batch.itertuples(index=False):
                if own != key:
                    if node:
                        done.append([*node, digest.hexdigest()])
                    key, node, digest = own, [None, None, conv_id, 0, 0, 0, 0], hashlib.sha256()
                digest.update(b"," * (node[3] > 0) + str(conv_id).encode())
                node[3] += 1
                if path is not None:
                    node[:2] = path, n_words
            yield pd.DataFrame(done, columns=columns)
        if node:
            yield pd.DataFrame([[*node, digest.hexdigest()]], columns=columns)

    columns = ["path", "n_words", *_SUMS, "ends"]
    return paths.repartition("key").sortWithinPartitions("key", "conv_id").mapInPandas(merge, PARTIAL)


def peel(parts: list[tuple], floor: int) -> Iterator[tuple]:
    """All nodes of one subtree from its partial nodes, deepest first, as rows of ``NODE``.

    The subtree's top lies at depth ``floor`` and comes last.
    """
    levels = {}

    def put(path, n_words, values, ends):
        level = levels.setdefault(len(path) // KEY, {})
        node = level.get(path[-KEY:])
        if node is None:
            level[path[-KEY:]] = [path, n_words, *values, ends]
        else:
            node[2] = min(node[2], values[0])
            for i, value in enumerate(values[1:], 3):
                node[i] += value
            node[7] = node[7] or ends

    for path, n_words, *values, ends in parts:
        put(path, n_words, values, ends)
    for depth in range(max(levels), floor - 1, -1):
        nodes = levels.pop(depth)
        for node in nodes.values():
            path, n_words, _, n_convs, n_children, n_leaves, saved, _ = node
            node[5] = n_leaves if n_children else 1
            node[6] = saved + (n_convs - 1) * (int(n_words[depth - 1]) if depth else 0)
            if depth > floor:
                put(path[:-KEY], n_words, (node[2], n_convs, 1, node[5], node[6]), None)
        for path, n_words, conv_id, *rest in nodes.values():
            if depth > floor:
                yield depth, levels[depth - 1][path[:-KEY][-KEY:]][2], path[-KEY:], None, None, conv_id, *rest
            else:
                yield depth, conv_id, path[-KEY:], path, n_words[:depth], conv_id, *rest


def _peel_subtrees(parts: DataFrame) -> DataFrame:
    """Peel each ``top`` group down to its ``floor``."""

    def peel_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top, floor, held, done = None, 0, [], []
        for batch in batches:
            for own, own_floor, *part in batch.itertuples(index=False):
                if own != top and held:
                    done.extend(peel(held, floor))
                    held = []
                    if len(done) > 10_000:
                        yield pd.DataFrame(done, columns=columns)
                        done = []
                top, floor = own, own_floor
                held.append(part)
        if held:
            done.extend(peel(held, floor))
        if done:
            yield pd.DataFrame(done, columns=columns)

    columns = ["depth", "parent_conv_id", "key", "path", "n_words", *_SUMS, "ends"]
    ordered = parts.repartition("top").sortWithinPartitions("top")
    return ordered.select("top", "floor", "path", "n_words", *_SUMS, "ends").mapInPandas(peel_all, NODE)


def _with_floor(parts: DataFrame, limit: int) -> DataFrame:
    """``parts`` with the depth of the largest subtree around each that one task can hold.

    ``floor`` lies below the part itself where even its own subtree is too large.
    """
    parts = parts.withColumn("own", _key(_DEPTH))
    along = parts.select("own", "path", F.explode(F.sequence(F.lit(0), F.expr(f"int({_DEPTH})"))).alias("at"))
    along = along.select("own", "at", _key("at").alias("key"), F.expr(f"{_DEPTH} + 1").alias("size"))
    large = along.groupBy("key").agg(F.sum("size").alias("held"), F.count(F.lit(1)).alias("n")).where((F.col("held") > limit) & (F.col("n") > 1))
    floors = along.join(large.select("key"), "key").groupBy("own").agg((F.max("at") + 1).alias("floor"))
    found = parts.join(floors, "own", "left").withColumn("floor", F.coalesce("floor", F.lit(0)).cast("int"))
    return found.withColumn("top", _key("floor")).drop("own")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, limit: int = LIMIT) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conv_ids`` may name further
    conversations, which have no turns. Turns go by their number, null first; those with the same
    number go in a fixed order by content. A null role or text counts as empty. Rows without a
    ``conv_id`` are left out, repeated rows are turns of their own, other columns are ignored,
    and an empty table gives no nodes.

    ``conv_id`` is the smallest member of a node, ``parent_conv_id`` that of the node without its
    last turn (null for the root, at ``depth`` 0). ``n_convs`` counts members, ``n_children`` the
    nodes one turn longer, ``n_leaves`` the childless nodes in the subtree. ``saved_tokens`` is the
    number of words that the subtree's nodes spare by storing each shared turn once.
    ``ends_sha256`` digests the ids of the members that end at the node.
    """
    parts, passes = materialize(_merge_equal(conversation_paths(turns, conv_ids))), []
    while not parts.isEmpty():
        placed = materialize(_with_floor(parts, limit))
        fits = F.col("floor") <= F.expr(_DEPTH)
        nodes = materialize(_peel_subtrees(placed.where(fits)))
        passes.append(nodes)
        up = nodes.where("path IS NOT NULL AND depth > 0").select(
            F.expr(f"substring(path, 1, octet_length(path) - {KEY})").alias("path"),
            F.expr("slice(n_words, 1, depth - 1)").alias("n_words"),
            "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"),
        )
        merged = up.unionByName(placed.where(~fits).select(up.columns)).groupBy(_key(_DEPTH).alias("key")).agg(
            F.any_value("path").alias("path"), F.any_value("n_words").alias("n_words"), F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in _SUMS[1:]], F.max("ends").alias("ends"),
        )
        parts = materialize(merged.drop("key"))
    empty = turns.sparkSession.createDataFrame([], NODE)
    parents = reduce(DataFrame.unionByName, passes[1:], empty).select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = reduce(DataFrame.unionByName, passes, empty)
    tops = nodes.where("path IS NOT NULL").drop("parent_conv_id").withColumn("parent_key", F.when(F.col("depth") > 0, _key("(depth - 1)")))
    nodes = nodes.where("path IS NULL").unionByName(tops.join(parents, "parent_key", "left").drop("parent_key"))
    numbers = ["conv_id", "depth", "parent_conv_id", *_SUMS[1:]]
    ends = F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.select(*[F.col(c).cast("long").alias(c) for c in numbers], ends)
