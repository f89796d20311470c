"""Trie of conversation prefixes: who shares which opening turns, and what sharing saves.

Each prefix has a 128-bit digest, a running sum over its turns' hashes. A node belongs to its smallest
conversation, so its own figures are counted once. Sums over subtrees are made in shards of whole
paths: a shard gives each distinct digest a slot, scatters the figures into flat arrays and adds them
up through parent slots, deepest first. A node's total is the sum of what the shards found for it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.line_cleaning import words_of
from gatehouse.llm.sorted_rows import fold_groups, group_starts, sorted_parts, whole_groups

#: Path rows that a shard holds on average.
SHARD_ROWS = 500_000
#: Paths longer than this are cut; a shard holds at most so many turns of one conversation in a row.
BAND = 1 << 16
NODE = ["a", "b"]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scattered evenly (the finaliser of SplitMix64)."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int]:
    """(slot of each row, number of slots): equal keys (a, b) share a slot, others never do.

    Level by level, the keys left are hashed to places. A place goes to one key, checked in full; the
    keys that lose go on to the next level. Slots are the taken places, numbered without gaps.
    """
    found, used, level = np.full(len(a), -1), 0, 0
    left = np.arange(len(a))
    while len(left):
        place = (mixed(a[left] ^ mixed(b[left] + np.uint64(level))) % np.uint64(len(left))).astype(np.int64)
        holder = np.full(len(left), -1)
        holder[place] = left
        won = (a[holder[place]] == a[left]) & (b[holder[place]] == b[left])
        number = np.cumsum(holder >= 0) - 1 + used
        found[left[won]] = number[place[won]]
        used, left, level = int(number[-1]) + 1, left[~won], level + 1
    return found, used


def _digests(ids: pa.Array, hashes: list[np.ndarray], begin: tuple[int, int, int]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """(depth, running digests, start of each conversation) of sorted turns.

    ``begin`` holds the depth and digests at which the first conversation goes on from an earlier partition.
    """
    starts = group_starts(ids)
    sizes = np.diff(np.append(starts, len(ids)))
    depth = np.arange(len(ids)) - np.repeat(starts, sizes) + 1
    depth[: sizes[0]] += begin[0]
    sums = []
    for values, before in zip(hashes, begin[1:]):
        total = np.cumsum(mixed(values.view(np.uint64) ^ mixed(depth.astype(np.uint64))), dtype=np.uint64)
        total -= np.repeat(np.where(starts > 0, total[starts - 1], np.uint64(0)), sizes)
        total[: sizes[0]] += np.uint64(before)
        sums.append(total)
    return depth, sums, starts


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, the prefix's digest (a, b), its parent's (pa, pb), words of the turn, last.

    ``last`` marks the turn that ends its conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = [F.xxhash64(F.lit(n), role, text).alias(name) for n, name in enumerate(("x", "y"))]
    narrow = turns.select("conv_id", "turn", *hashed, F.size(words_of(text)).cast("long").alias("words"))
    ready = sorted_parts(narrow, *[F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "x", "y")])
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"

    # Where a conversation spans partitions, each piece goes on from the one before. There are fewer such pieces than twice the partitions.
    pieces = ready.groupBy("conv_id", "part").agg(F.count("*").alias("n")).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "n"))).alias("pieces"))
    spread = {r["conv_id"]: r["pieces"] for r in pieces.where(F.size("pieces") > 1).collect()}
    begin, unfinished = {}, set()
    for conv_id, parts in spread.items():
        depth = 0
        for part, n in parts:
            begin[part, conv_id] = (depth, 0, 0)
            depth += n
            unfinished.add((part, conv_id))
        unfinished.remove((part, conv_id))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id"):
            if table.num_rows == 0:
                continue
            rows = table.combine_chunks().to_batches()[0]
            ids, part = rows.column("conv_id"), rows.column("part")[0].as_py()
            hashes = [rows.column(c).to_numpy() for c in ("x", "y")]
            depth, sums, starts = _digests(ids, hashes, begin.get((part, ids[0].as_py()), (0, 0, 0)))
            # The last conversation may go on from an earlier partition only if it is the first one here.
            last = np.zeros(len(ids), bool)
            last[np.append(starts[1:], len(ids)) - 1] = True
            last[-1] = (part, ids[-1].as_py()) not in unfinished
            parents = [np.concatenate((s[:1], s[:-1])) for s in sums]
            for parent, before in zip(parents, begin.get((part, ids[0].as_py()), (0, 0, 0))[1:]):
                parent[starts] = 0
                parent[0] = before
            columns = [x.view(np.int64) for x in (*sums, *parents)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(depth), *map(pa.array, columns), rows.column("words"), pa.array(last)], names=["conv_id", "depth", "a", "b", "pa", "pb", "words", "last"])

    def found() -> DataFrame:
        return ready.mapInArrow(paths, f"{key}, depth long, a long, b long, pa long, pb long, words long, last boolean")

    if spread:
        sums = found().join(F.broadcast(_ends(ready, spread)), ["conv_id", "depth"]).select("conv_id", "depth", "a", "b")
        after = {(r["conv_id"], r["depth"]): np.array([r["a"], r["b"]], np.int64).view(np.uint64) for r in sums.collect()}
        for conv_id, parts in spread.items():
            total = np.zeros(2, np.uint64)
            for part, n in parts:
                depth = begin[part, conv_id][0]
                begin[part, conv_id] = (depth, *total.tolist())
                total = total + after[conv_id, depth + n]
    return found()


def _ends(ready: DataFrame, spread: dict) -> DataFrame:
    """(conv_id, depth) at the end of each piece of the conversations that span partitions."""
    rows = []
    for conv_id, parts in spread.items():
        depth = 0
        for _, n in parts:
            depth += n
            rows.append((conv_id, depth))
    return ready.sparkSession.createDataFrame(rows, f"conv_id {ready.schema['conv_id'].dataType.simpleString()}, depth long")


def _shard_sums(rows: pa.Table, band: int) -> pa.Table:
    """For each distinct digest of a shard's paths, the sums of ``leaves`` and ``saved`` at and below it."""
    column = lambda c: rows.column(c).to_numpy()
    depth, n = column("depth"), rows.num_rows
    keys = [np.concatenate((column(own), column(up))).view(np.uint64) for own, up in (("a", "pa"), ("b", "pb"))]
    slot, size = slots(*keys)
    own, up = slot[:n], slot[n:]
    parent, level = np.full(size, -1), np.zeros(size, np.int64)
    parent[own], level[own] = up, depth
    # A cut path's sums reach the shards above through the rows that end the earlier bands.
    parent[own[depth % band == 0]] = -1
    sums = []
    for name in ("leaves", "saved"):
        total = np.zeros(size, np.int64)
        np.add.at(total, own, column(name))
        sums.append(total)
    order = np.argsort(-level, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        for total in sums:
            np.add.at(total, parent[nodes], total[nodes])
    digests = [np.zeros(size, np.uint64) for _ in keys]
    for digest, key in zip(digests, keys):
        digest[slot] = key
    return pa.table({"a": digests[0].view(np.int64), "b": digests[1].view(np.int64), "leaves": sums[0], "saved": sums[1]})


def subtree_sums(paths: DataFrame, nodes: DataFrame, shard_rows: int = SHARD_ROWS, band_turns: int = BAND) -> DataFrame:
    """(a, b, n_leaves, saved_tokens): sums over each node's subtree of its nodes' own figures."""
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    band = F.floor(F.col("depth") / band_turns)
    # What lies in later bands of a very long path is handed to the last turn of each earlier band.
    later = own.where(band > 0).withColumn("depth", F.explode(F.transform(F.sequence(F.lit(1).cast("long"), band), lambda i: i * band_turns - 1)))
    figures = own.union(later).groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    valued = paths.select("conv_id", "depth", "a", "b", "pa", "pb").join(figures, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    shards = max(1, math.ceil(paths.count() / shard_rows))
    sharded = valued.withColumn("shard", F.pmod(F.xxhash64("conv_id", band), F.lit(shards)))
    found = sharded.groupBy("shard").applyInArrow(lambda rows: _shard_sums(rows, band_turns), "a long, b long, leaves long, saved long")
    return found.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS, band_turns: int = BAND) -> DataFrame:
    """One row per distinct opening sequence of turns in ``turns`` (conv_id, turn, role, text).

    conv_id: the smallest conversation that begins so, which with depth names the node; parent_conv_id;
    n_convs: conversations that begin so; n_children; n_leaves: childless nodes in the subtree;
    saved_tokens: words that need not be stored or read again in the subtree if each node is kept
    once; ends_sha256: digest of the ids, ascending and comma-joined, of the conversations that end
    here. The root (depth 0) is the empty sequence.

    Turns are taken by number, null first; equal numbers by a hash of role and text. A null role or
    text counts as empty. ``conversations`` (conv_id) may name further conversations without turns.
    Rows with a null conv_id are left out. No turns and no conversations give no rows.
    """
    turns = turns.where("conv_id is not null")
    paths = prefixes(turns).checkpoint()
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").where("conv_id is not null"))
    everyone = everyone.distinct()
    silent = everyone.join(paths.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = [F.lit(0).cast("long").alias(c) for c in ("a", "b")]
    top = root.select(*zero, F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"), *[F.lit(None).cast("long").alias(c) for c in ("pa", "pb")])
    below = paths.groupBy(*NODE).agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"), F.first("pa").alias("pa"), F.first("pb").alias("pb")
    )
    plain = below.unionByName(top)
    children = plain.where("pa is not null").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = plain.join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint()

    ending = paths.where("last").select(*NODE, "conv_id").union(silent.select(*zero, "conv_id"))
    digests = fold_groups(ending, NODE, ["conv_id"], _IdDigest, _IdDigest.add, _IdDigest.row, "a long, b long, ends_sha256 string")
    parents = nodes.where("n_children > 0").select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    # The root is in no path of its own: a trie of turnless conversations has no sums for it.
    sums = subtree_sums(paths, nodes, shard_rows, band_turns)
    full = nodes.join(sums, NODE, "left").join(digests, NODE, "left").join(parents, ["pa", "pb"], "left")
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


class _IdDigest:
    def __init__(self, row: tuple):
        self.node, self.digest, self.comma = row[:2], hashlib.sha256(), b""

    def add(self, row: tuple) -> None:
        self.digest.update(self.comma + str(row[2]).encode())
        self.comma = b","

    def row(self) -> tuple:
        return (*self.node, self.digest.hexdigest())
