"""Trie of the beginnings that conversations share, as double arrays over shards of sorted conversations.

A conversation is the path of its turns' fingerprints. Equal paths are counted once, and the rest is dealt in sorted
order, so that a shard is a stretch of neighbouring paths. Each shard packs its part of the trie into a BASE and a
CHECK array. Only nodes on a shard's first or last path can lie in other shards too; those are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrascreen.llm.digests import EMPTY_SHA256, ordered_sha256
from terrascreen.llm.tables import stored

#: Characters of a turn's fingerprint.
WIDTH = 32
NODES = pa.schema([(name, pa.int64()) for name in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "size", "chain")]
    + [(name, pa.string()) for name in ("ends_sha256", "key", "parent")])
NODES_SQL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in NODES)


class DoubleArray:
    """A trie whose node s has its child by code c at slot ``base[s] + c``, where ``check`` names s as the parent.

    Slot 0 is the root. A base may be negative, since a slot counts only where ``check`` agrees.
    """

    def __init__(self, slots: int):
        self.base = np.zeros(slots, np.int64)
        self.check = np.full(slots, -1, np.int64)
        self.check[0] = 0
        self.low = 1  # every slot below is taken
        self.top = 1  # every slot from here on is free

    def _room(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))

    def _free(self, start: int, n: int) -> np.ndarray:
        """The first ``n`` free slots from ``start``."""
        span = n + 64
        while True:
            self._room(start + span)
            free = np.flatnonzero(self.check[start : start + span] < 0)
            if len(free) >= n:
                return start + free[:n]
            span *= 2

    def add(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Give each node of ``nodes`` (equal ones side by side) a child by its code; return the children's slots."""
        first = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))
        n = np.diff(np.append(first, len(nodes)))
        slots = np.empty(len(nodes), np.int64)
        several = np.flatnonzero(n > 1)
        for g in several[np.argsort(-n[several], kind="stable")]:
            a, b = first[g], first[g] + n[g]
            steps = codes[a:b] - codes[a]
            self._room(self.top + int(steps.max()) + 1)
            tries = self._free(self.low, 16)
            tries = tries[tries + steps.max() < len(self.check)]
            fits = tries[(self.check[tries[:, None] + steps] < 0).all(1)] if len(steps) <= 64 else tries[:0]
            slots[a:b] = (fits[0] if len(fits) else self.top) + steps
            self._take(nodes[a:b], codes[a:b], slots[a:b])
        single = first[n == 1]
        if len(single):
            slots[single] = self._free(self.low, len(single))
            self._take(nodes[single], codes[single], slots[single])
            self.low = int(slots[single[-1]]) + 1
        return slots

    def _take(self, nodes: np.ndarray, codes: np.ndarray, slots: np.ndarray) -> None:
        self.base[nodes] = slots - codes
        self.check[slots] = nodes
        self.top = max(self.top, int(slots.max()) + 1)

    def walk(self, codes: np.ndarray) -> list[int]:
        """The slots that a path of codes passes, from the root on."""
        out = [0]
        for code in codes.tolist():
            slot = int(self.base[out[-1]]) + code
            if not 0 <= slot < len(self.check) or self.check[slot] != out[-1] or slot == 0:
                raise KeyError("the trie has no such path")
            out.append(slot)
        return out


def shard_nodes(paths: list[str], convs: np.ndarray, counts: np.ndarray, sizes: np.ndarray, ends: list[str], shard: int) -> pa.Table:
    """The trie nodes of one stretch of sorted, different paths; ``sizes`` has the text length of every turn of every path.

    Nodes on the first and the last path carry a key, their chain and sums over the nodes below that have none.
    """
    tokens = np.frombuffer("".join(paths).encode(), f"S{WIDTH}")
    codes = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1
    length = np.array([len(p) // WIDTH for p in paths], np.int64)
    start = np.concatenate(([0], np.cumsum(length)[:-1]))
    trie = DoubleArray(2 * len(codes) + 64)
    at = np.zeros(len(paths), np.int64)
    live, depth, levels = np.arange(len(paths)), 0, []
    while len(live := live[length[live] > depth]):
        place = start[live] + depth
        node, code = at[live], codes[place]
        new = np.concatenate(([True], (node[1:] != node[:-1]) | (code[1:] != code[:-1])))
        first = np.flatnonzero(new)
        slots = trie.add(node[first], code[first])
        at[live] = slots[np.cumsum(new) - 1]
        levels.append((slots, np.add.reduceat(counts[live], first), np.minimum.reduceat(convs[live], first), sizes[place[first]]))
        depth += 1

    slots = len(trie.check)
    n, conv, size, deep = (np.zeros(slots, np.int64) for _ in range(4))
    n[0], conv[0] = counts.sum(), convs.min()
    for d, (at_level, n_level, conv_level, size_level) in enumerate(levels, 1):
        n[at_level], conv[at_level], size[at_level], deep[at_level] = n_level, conv_level, size_level, d
    nodes = np.flatnonzero(trie.check >= 0)
    parent = trie.check[nodes]
    chains = [trie.walk(codes[start[i] : start[i] + length[i]]) for i in (0, len(paths) - 1)]
    edge = np.zeros(slots, bool)
    edge[chains[0]] = edge[chains[1]] = True
    inner = nodes[~edge[nodes]]
    below = nodes != 0
    children = np.bincount(parent[below & ~edge[nodes]], minlength=slots)
    leaves, saved = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    leaves[inner] = children[inner] == 0
    saved[inner] = (n[inner] - 1) * size[inner]
    for at_level, *_ in reversed(levels):
        np.add.at(leaves, trie.check[at_level], leaves[at_level])
        np.add.at(saved, trie.check[at_level], saved[at_level])
    end = dict(zip(at.tolist(), ends, strict=True))

    keys, edge_rows = {}, []
    for side, (chain, i) in enumerate(zip(chains, (0, len(paths) - 1), strict=True)):
        digest, above = hashlib.sha256(), None
        for d, slot in enumerate(chain):
            if d:
                digest.update(paths[i][(d - 1) * WIDTH : d * WIDTH].encode())
            known = slot in keys  # both paths pass here: its figures count once
            keys[slot] = digest.hexdigest()
            row = [None, d, None, 0, 0, 0, 0] if known else [conv[slot], d, None, n[slot], children[slot], leaves[slot], saved[slot]]
            edge_rows.append([*row, size[slot], 2 * shard + side, end.get(slot), keys[slot], above])
            above = keys[slot]
    up = trie.check[inner]
    hangs = edge[up]
    none = pa.nulls(len(inner), pa.string())
    inner_table = pa.table([
        conv[inner], deep[inner], pa.array(conv[up], mask=hangs), n[inner], children[inner], leaves[inner], saved[inner], size[inner],
        pa.nulls(len(inner), pa.int64()), pa.array([end.get(s) for s in inner.tolist()], pa.string()), none,
        pa.array([keys[s] if h else None for s, h in zip(up.tolist(), hangs.tolist(), strict=True)], pa.string())], schema=NODES)
    columns = [[int(v) if v is not None and f.type == pa.int64() else v for v in column] for f, column in zip(NODES, zip(*edge_rows, strict=True), strict=True)]
    return pa.concat_tables([inner_table, pa.table([pa.array(c, f.type) for f, c in zip(NODES, columns, strict=True)], schema=NODES)])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 19) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one that all share.

    ``turns`` has ``conv_id, turn, role, text``; turns go by ``turn``, nulls first, and those with the same number in the
    order of their fingerprints. Null roles and texts are empty. ``conversations`` may name more ``conv_id``, which then
    count although they have no turns. Rows without ``conv_id`` are left out, other columns are ignored, and no
    conversation at all gives no row.

    - ``conv_id``: the smallest conversation that begins so; with ``depth``, the number of turns, it names the node.
    - ``parent_conv_id``: the ``conv_id`` of the node one turn shorter, null for the root.
    - ``n_convs, n_children``: conversations that begin so, and different next turns.
    - ``n_leaves, saved_tokens``: over the node and all below it, how many have no next turn, and how many characters a
      cache of shared beginnings need not read again: all but the first reading of each node's last text.
    - ``ends_sha256``: SHA-256 of the conversations that end there, ascending, with commas between.

    A task holds ``shard_turns`` turns at a time, as fingerprints, and more only for a single longer conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(WIDTH))
    steps = turns.select("conv_id", F.struct("turn", key.alias("key"), F.length(text).alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = steps.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    whole = stored(whole.select(F.col("conv_id").cast("long"), F.array_join("steps.key", "").alias("path"), F.col("steps.size").alias("sizes")), "paths")

    # Ids come in numbered stretches first, so that a path of very many conversations is hashed from few rows.
    ids = whole.groupBy("path", F.shiftright("conv_id", 16).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ordered_sha256(ids, "path", "part", "ids", ",")
    paths = whole.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.first("sizes").alias("sizes"))
    # The sampled bounds of the ranges pass through the driver, so they take at most 128 turns of a path.
    sorted_paths = (paths.join(ends, "path").repartitionByRange(F.left("path", F.lit(128 * WIDTH))).sortWithinPartitions("path")
                    .select("path", "conv_id", "n", "sizes", "sha256"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, size = TaskContext.get().partitionId() << 32, [], 0
        step = max(1, shard_turns >> 9)

        def nodes():
            rows = pa.Table.from_batches(held).combine_chunks()
            sizes = rows["sizes"].combine_chunks().flatten().to_numpy().astype(np.int64)
            return shard_nodes(rows["path"].to_pylist(), rows["conv_id"].to_numpy(), rows["n"].to_numpy(), sizes,
                               rows["sha256"].to_pylist(), shard).to_batches(1 << 14)

        for batch in batches:
            for start in range(0, batch.num_rows, step):
                held.append(batch.slice(start, step))
                size += len(held[-1].column("sizes").flatten())
                if size >= shard_turns:
                    yield from nodes()
                    shard, held, size = shard + 1, [], 0
        if sum(b.num_rows for b in held):
            yield from nodes()

    return merged_nodes(stored(sorted_paths.mapInArrow(shards, NODES_SQL), "trie-shards"))


def merged_nodes(parts: DataFrame) -> DataFrame:
    """Join the shards' nodes: those with a key may lie in several shards, and their figures are summed here."""
    edge = parts.where("key is not null")
    total = lambda name: F.sum(name).alias(name)
    merged = edge.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), total("n_convs"), total("n_children"),
        total("n_leaves"), total("saved_tokens"), F.max("size").alias("size"), F.max("ends_sha256").alias("ends_sha256"), F.min("chain").alias("owner"))
    merged = stored(merged, "trie-shared")
    more = merged.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    merged = merged.join(more, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # What the shared nodes add themselves goes up the one chain that owns each, so every node above meets it once.
    own = merged.select("key", "owner", ((F.col("n_convs") - 1) * F.col("size")).alias("saves"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    up = Window.partitionBy("chain").orderBy(F.desc("depth"))
    mine = lambda name: F.sum(F.when(F.col("chain") == F.col("owner"), F.col(name)).otherwise(0)).over(up).alias(name)
    sums = edge.select("key", "chain", "depth").join(own, "key").select("key", mine("saves"), mine("leaf"))
    sums = sums.groupBy("key").agg(total("saves"), total("leaf"))
    names = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    shared = merged.join(sums, "key").withColumns(
        {"n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("saves")}).join(names, "parent", "left")
    columns = lambda parent: ["conv_id", "depth", F.col(parent).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                              F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")]
    inner = parts.where("key is null")
    return (inner.where("parent is null").select(*columns("parent_conv_id"))
            .unionByName(inner.where("parent is not null").join(names, "parent").select(*columns("above")))
            .unionByName(shared.select(*columns("above"))))
