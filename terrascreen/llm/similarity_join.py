"""Near-duplicate documents by a chosen-path join on word shingles.

Every run samples one shingle per document by a shared random order, so two
documents meet under the same shingle with a probability equal to their Jaccard
similarity. Groups that are still large are split again on a further sampled
shingle; small ones are compared pair by pair. Enough runs are made for the
target recall. See Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (ICDE 2018).

Documents with equal shingle sets are one class throughout, so a large group of
copies costs as much as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import stored, table
from terrascreen.llm.words import blocks, mix, shingle_sets
from terrascreen.operators.graph import connected_components

#: Groups up to this size are compared at once; larger ones are split on a further shingle.
SMALL = 64
#: How often a path is split at most. What is still large then is compared in blocks of documents.
DEPTH = 3
BLOCK = 512


def runs_for(recall: float, threshold: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, on paths of full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def _sketches(shingle: int, runs: int):
    """Per document: a digest of its shingle set, and the shingle sampled at each run and depth."""
    seeds = mix(np.arange(1, runs * DEPTH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].tolist()
            for a, b in blocks(texts):
                sets = shingle_sets(texts[a:b], shingle)
                sizes = np.array([len(s) for s in sets])
                full = sizes > 0
                if not full.any():
                    continue
                flat, first = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                path = np.stack([np.minimum.reduceat(mix(flat ^ s), first) for s in seeds], 1).view(np.int64)
                digest = np.stack([np.add.reduceat(f, first) for f in (flat, mix(flat))], 1).view(np.int64)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy()[a:b][full], "set1": digest[:, 0], "set2": digest[:, 1],
                    "n": sizes[full], "path": list(path)})

    return sketch


def _sets(shingle: int):
    def shingles(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].tolist()
            for a, b in blocks(texts):
                yield part.iloc[a:b].drop(columns="text").assign(
                    shingles=[s.view(np.int64) for s in shingle_sets(texts[a:b], shingle)])

    return shingles


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    m = len(sets)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(column, minlength=len(values)) > 1
    row = np.repeat(np.arange(m), [len(s) for s in sets])[often[column]]
    column = (np.cumsum(often) - 1)[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out, columns = np.zeros((m, m), np.float32), int(often.sum())
    width = max(1, min(columns, (1 << 22) // m))
    for at in range(0, columns, width):
        a, b = np.searchsorted(column, (at, at + width))
        held = np.zeros((m, width), np.float32)
        held[row[a:b], column[a:b] - at] = 1
        out += held @ held.T
    return out


def _linked(ids: np.ndarray, sets: list[np.ndarray], leaves: list[np.ndarray], block: np.ndarray, here: int, threshold: float):
    """The links within one group: the linked documents, one document of each one's cluster, and how many links count here."""
    n = np.array([len(s) for s in sets], np.float32)
    if len(sets) == 2:
        shared = np.intersect1d(*sets, assume_unique=True).size
        if shared * (1 + threshold) < threshold * (n[0] + n[1]) - 1e-3:
            return None
        first = min(set(leaves[0].tolist()).intersection(leaves[1].tolist()))
        return ids, ids[[0, 0]], np.full(2, int(first == here))
    near = _shared(sets) * (1 + threshold) >= threshold * (n[:, None] + n[None, :]) - 1e-3
    np.fill_diagonal(near, False)
    if block.min() != block.max():  # two blocks of a larger group: each block's own pairs are compared elsewhere
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    if not len(a):
        return None
    # A pair may meet in several groups; it counts in the first that both documents are in.
    width = max(map(len, leaves))
    wide = np.stack([np.pad(x, (0, width - len(x)), mode="edge") for x in leaves])
    counted = np.zeros(len(ids), np.int64)
    for at in range(0, len(a), 1 << 17):
        x, y = wide[a[at : at + (1 << 17)]], wide[b[at : at + (1 << 17)]]
        common = np.where((x[:, :, None] == y[:, None, :]).any(2), x, np.iinfo(np.int64).max).min(1)
        counted += np.bincount(a[at : at + (1 << 17)][common == here], minlength=len(ids))
    label = np.arange(len(ids))
    while True:  # spread the smallest position over each cluster
        low = label.copy()
        np.minimum.at(low, a, label[b])
        low = low[low]
        if (low == label).all():
            break
        label = low
    some = near.any(1)
    return ids[some], ids[label[some]], counted[some]


def _compare(threshold: float):
    """Walk over rows sorted by group and compare each group's documents once it is complete."""

    def links(rows: pd.DataFrame, bounds: list[int]) -> pd.DataFrame:
        ids, leaf, block = (rows[c].to_numpy() for c in ("doc_id", "leaf", "block"))
        sets, leaves = rows["shingles"].tolist(), rows["leaves"].tolist()
        found = [_linked(ids[a:b], sets[a:b], leaves[a:b], block[a:b], leaf[a], threshold)
                 for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a > 1]
        columns = zip(*(f for f in found if f is not None), strict=True)
        return pd.DataFrame(dict(zip(("doc_id", "other", "links"), map(np.concatenate, columns), strict=False)), columns=["doc_id", "other", "links"])

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for part in parts:
            if rest is not None:
                part = pd.concat([rest, part], ignore_index=True)
            keys = part[["leaf", "left", "right"]].to_numpy()
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
            yield links(part, bounds)
            rest = part.iloc[bounds[-1]:]
        if rest is not None:
            yield links(rest, [0, len(rest)])

    return compare


def _leaves(sketches: DataFrame, runs: int) -> DataFrame:
    """``leaf, doc_id, size``: the groups of at least two documents that the paths end in."""
    spread = F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
    paths = sketches.select("doc_id", "path", spread.alias("run")).select(
        "doc_id", F.slice("path", F.col("run") * DEPTH + 1, DEPTH).alias("path"), "run")
    paths = paths.withColumn("leaf", F.xxhash64("run", F.get("path", F.lit(0)))).drop("run")
    done = []
    for depth in range(1, DEPTH + 1):
        sizes = stored(paths.groupBy("leaf").count().where("count > 1"), "path-sizes")
        paths = stored(paths.join(sizes, "leaf").withColumnRenamed("count", "size"), "paths")
        last = depth == DEPTH
        done.append(paths.select("leaf", "doc_id", "size") if last else paths.where(F.col("size") <= SMALL).select("leaf", "doc_id", "size"))
        paths = paths.where(F.col("size") > SMALL)
        if last or paths.isEmpty():
            break
        paths = paths.select("doc_id", "path", F.xxhash64("leaf", F.get("path", F.lit(depth))).alias("leaf"))
    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.unionByName(more)
    # Runs often end in the very same group; one of each is enough.
    once = leaves.groupBy("leaf").agg(
        F.max("size").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("sum"),
        F.bit_xor(F.xxhash64(F.lit(7), "doc_id")).alias("xor")).groupBy("size", "sum", "xor").agg(F.min("leaf").alias("leaf"))
    return leaves.join(stored(once.select("leaf"), "path-groups"), "leaf")


def similar_documents(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, recall: float = 0.99,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join documents whose sets of ``shingle``-word runs have a Jaccard similarity of at least ``threshold``.

    Returns one row per distinct id: ``doc_id``; ``class_id``, the smallest id
    among all documents that links join to it, directly or through others;
    ``copy_id``, the smallest id with the very same shingle set; and ``links``,
    how many different shingle sets are similar to its own. A document without
    words (null, empty or punctuation only) is alone in its class. Repeated ids
    count once per different text. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = runs_for(recall, threshold)
    sketches = stored(texts.mapInPandas(
        _sketches(shingle, runs), "doc_id long, set1 long, set2 long, n int, path array<long>"), "sketches")
    same = ["set1", "set2", "n"]
    copies = stored(sketches.groupBy(*same).agg(F.min("doc_id").alias("copy_id")), "shingle-sets")
    firsts = stored(sketches.select(*same, "doc_id").join(copies, same).select("doc_id", "copy_id"), "copies")
    unique = sketches.join(firsts.where("doc_id = copy_id").select("doc_id").distinct(), "doc_id", "left_semi")
    leaves = stored(_leaves(unique.dropDuplicates(["doc_id"]), runs), "leaves")

    members = leaves.groupBy("doc_id").agg(F.collect_list(F.struct("leaf", "size")).alias("groups"))
    sets = (texts.join(members, "doc_id").mapInPandas(
        _sets(shingle), "doc_id long, groups array<struct<leaf:long,size:long>>, shingles array<long>"))
    n_blocks = F.ceil(F.col("g.size") / BLOCK).cast("int")
    each = sets.select("doc_id", "shingles", F.col("groups.leaf").alias("leaves"), F.explode("groups").alias("g")).select(
        "doc_id", "shingles", "leaves", "g.leaf", n_blocks.alias("n_blocks"), F.pmod(F.xxhash64("doc_id"), n_blocks).cast("int").alias("block"))
    pairs = each.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "leaf", F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"), "block", "doc_id", "leaves", "shingles")
    links = stored(
        pairs.repartition("leaf", "left", "right").sortWithinPartitions("leaf", "left", "right")
        .mapInPandas(_compare(threshold), "doc_id long, other long, links long"), "links")
    classes = connected_components(spark, links.select(F.lit(0).alias("g"), F.col("doc_id").alias("u"), F.col("other").alias("v")))
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    labels = stored(counted.join(classes.select(F.col("node").alias("doc_id"), "label"), "doc_id", "left").select(
        F.col("doc_id").alias("copy_id"), "links", F.coalesce("label", "doc_id").alias("class_id")), "classes")
    found = firsts.join(labels, "copy_id", "left").select(
        "doc_id", "copy_id", F.coalesce("class_id", "copy_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    found = found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.min("copy_id").alias("copy_id"), F.max("links").alias("links"))
    every = texts.select("doc_id").distinct()
    return every.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("copy_id", "doc_id").alias("copy_id"),
        F.coalesce("links", F.lit(0)).alias("links"))


def document_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes and link counts over all ``documents``."""
    return similar_documents(table(spark, folder, "documents"))
