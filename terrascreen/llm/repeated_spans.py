"""Long byte strings that repeat anywhere in a corpus, removed from all places but the first.

Every stretch of ``length`` bytes is assigned to the smallest hash among its
40-byte strings, its anchor. Equal stretches have equal anchors, so neighbours
with one anchor travel together and only stretches whose anchor occurs twice
travel at all. What shares an anchor is indexed in bounded blocks by a
Burrows-Wheeler transform. Breadth-first backward extension of its intervals
gives the common prefixes by increasing value and stops at ``length``: positions
without a value by then start with a repeated string. See Beller, Gog, Ohlebusch
and Schnattinger, "Computing the Longest Common Prefix Array Based on the
Burrows-Wheeler Transform" (2013).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import stored, table
from terrascreen.llm.words import blocks, mix

#: Long enough that common phrases alone don't make an anchor repeat; a multiple of 8.
GRAM = 40
#: An anchor with more different stretches than this has them compared one string at a time instead.
MOST = 5000
#: Stretches are indexed together up to about so many bytes.
INDEXED = 1 << 17
_SLICE = 1 << 23
_APART, _END = 0xFF, 0xFE  # bytes that UTF-8 never has


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring stretches with one anchor: its hash, the first stretch's place, and how many there are."""
    n = len(raw) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = np.ndarray((len(raw) - 7,), "<u8", np.ascontiguousarray(raw), strides=(1,))
    hashes = np.zeros(len(raw) - GRAM + 1, np.uint64)
    for at in range(0, GRAM, 8):
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ eight[at : at + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mix(hashes)
    # The place in the low bits makes the first of equal hashes the smallest.
    low = (hashes & ~np.uint64(_SLICE * 2 - 1)) | np.arange(len(hashes), dtype=np.uint64)
    width, done = length - GRAM + 1, 1
    while 2 * done <= width:
        low = np.minimum(low[:-done], low[done:])
        done *= 2
    if done < width:
        low = np.minimum(low[: done - width], low[width - done :])
    starts = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    return hashes[(low[starts] & np.uint64(_SLICE * 2 - 1)).astype(np.int64)], starts, np.diff(np.append(starts, n))


def _anchor_rows(length: int):
    """Runs of stretches with one anchor. ``run`` is ``length`` times the first one's place, plus their number, which is smaller."""

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ids, texts = part["doc_id"].to_numpy(), part["text"].tolist()
            for a, b in blocks(texts):
                found, docs, shifts = [], [], []
                for i in range(a, b):
                    raw = np.frombuffer(_encoded(texts[i]), np.uint8)
                    for at in range(0, max(1, len(raw)), _SLICE):
                        found.append(anchors(raw[at : at + _SLICE + length - 1], length))
                        docs.append(ids[i])
                        shifts.append(at)
                each = [len(f[0]) for f in found]
                begin, count = np.concatenate([f[1] for f in found]) + np.repeat(shifts, each), np.concatenate([f[2] for f in found])
                yield pd.DataFrame({
                    "anchor": np.concatenate([f[0] for f in found]).view(np.int64), "doc_id": np.repeat(docs, each),
                    "run": begin * length + count})

    return find


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The text's suffixes sorted by their first ``depth`` bytes at least, by prefix doubling."""
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    key = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    known = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], (ordered[1:] != ordered[:-1]).astype(np.int64))))
        if known >= depth or rank[order[-1]] == n:
            return order
        later = np.zeros(n, np.int64)
        later[:-known] = rank[known:] if known < n else 0
        key = rank * np.int64(n + 1) + later
        known *= 2


def short_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares fewer than ``length`` bytes with the one sorted before it.

    Intervals of the transform are extended backwards, all of one string length at a time. An interval whose end has a
    value already is not followed further, which keeps the work in proportion to the text.
    """
    n = len(text)
    transform = text[order - 1]
    back = np.empty(n, np.int64)
    back[np.argsort(transform, kind="stable")] = np.arange(n)
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    left, right = np.array([0]), np.array([n - 1])
    for _ in range(length):
        width = right - left + 1
        interval = np.repeat(np.arange(len(left)), width)
        place = np.arange(len(interval)) + np.repeat(left - np.cumsum(width) + width, width)
        # Sorted by interval, then by the byte before, then by place.
        by = np.sort((interval * 256 + transform[place]) << 32 | place)
        group, place = by >> 32, by & 0xFFFFFFFF
        change = np.flatnonzero(group[1:] != group[:-1])
        left, right = back[place[np.concatenate(([0], change + 1))]], back[place[np.concatenate((change, [len(by) - 1]))]]
        new = ~known[right + 1]
        left, right = left[new], right[new]
        if not len(left):
            break
        known[right + 1] = True
    return known[:n]


def repeats(stretches: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """``(stretch, start, end)`` of what starts with strings that an earlier place in the list has too."""
    sizes = np.array([len(s) for s in stretches])
    text = np.frombuffer(bytes([_APART]).join(stretches) + bytes([_APART, _END]), np.uint8)
    order = suffix_order(text, length + 1)
    group = np.cumsum(short_prefixes(text, order, length))
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    owner = np.searchsorted(begins, order, side="right") - 1
    whole = order - begins[owner] + length <= sizes[owner]  # the string ends within its own stretch
    place, group = order[whole], group[whole]
    first = np.full(group.max(initial=0) + 1, len(text))
    np.minimum.at(first, group, place)
    later = np.sort(place[place > first[group]])
    if len(later):
        cut = np.flatnonzero(np.diff(later) > 1)
        for a, b in zip(later[np.concatenate(([0], cut + 1))], later[np.concatenate((cut, [len(later) - 1]))], strict=True):
            at = int(np.searchsorted(begins, a, side="right")) - 1
            yield at, int(a - begins[at]), int(b - begins[at]) + length


def _indexed(length: int):
    """Walk over stretches sorted by anchor and index them in blocks of whole anchors."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "begin"], ignore_index=True)
        found = [(rows["doc_id"][i], rows["begin"][i] + a, rows["begin"][i] + b) for i, a, b in repeats(rows["stretch"].tolist(), length)]
        return pd.DataFrame(found, columns=["doc_id", "start", "end"])

    def walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for part in parts:
            if rest is not None:
                part = pd.concat([rest, part], ignore_index=True)
            keys = part["anchor"].to_numpy()
            read, begin = np.cumsum([len(s) for s in part["stretch"]]), 0
            for end in (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist():
                if read[end - 1] - (read[begin - 1] if begin else 0) >= INDEXED:
                    yield search(part.iloc[begin:end])
                    begin = end
            rest = part.iloc[begin:]
        if rest is not None and len(rest):
            yield search(rest)

    return walk


def _strings(length: int):
    """Each string of ``length`` bytes in the stretches, by two hashes."""

    def spread(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sizes = part["stretch"].map(len).to_numpy(np.int64) - length + 1
            digests = [hashlib.blake2b(s[i : i + length], digest_size=16).digest() for s, n in zip(part["stretch"], sizes, strict=True) for i in range(n)]
            within = np.arange(len(digests)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pd.DataFrame({"digest": digests, "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes),
                                "start": np.repeat(part["begin"].to_numpy(), sizes) + within})

    return spread


def _cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take the found spans out of each text."""
    for part in parts:
        rows = []
        for doc, raw, spans in zip(part["doc_id"], part["raw"], part["spans"], strict=True):
            kept, at, runs = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                if start > at or not runs:
                    kept.append(raw[at:start])
                    runs += 1
                at = max(at, end)
            kept = b"".join([*kept, raw[at:]])
            rows.append((doc, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept if runs else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, length: int = 100, most: int = MOST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one. Strings lie within one document's
    UTF-8 text and are judged on the input. Returns one row per document: ``doc_id, n_bytes, n_removed, n_spans`` (removed
    runs), ``kept_sha256``, and ``kept``, the bytes that stay, which is null where nothing is removed. A null text is
    empty. Ids must be unique: rows that repeat an id are each returned with what was found in any of them. Other columns
    are ignored. ``length`` is over 40.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = texts.mapInPandas(_anchor_rows(length), "anchor long, doc_id long, run long")
    twice = stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = runs.join(twice, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("run", "anchor")).alias("runs"))
    # Only texts with such an anchor are needed again.
    raw = F.coalesce("text", F.lit("")).cast("binary")
    marked = stored(texts.join(shared, "doc_id", "left").select(
        "doc_id", "runs", F.when(F.col("runs").isNotNull(), raw).alias("raw"), F.octet_length(raw).cast("long").alias("n_bytes"),
        F.when(F.col("runs").isNull(), F.sha2(raw, 256)).alias("kept_sha256")), "marked-texts")
    def content(run: str) -> Column:
        return F.substring("raw", F.col(f"{run}.begin").cast("int") + 1, F.col(f"{run}.count") + length - 1)

    unpacked = F.struct("_r.anchor", F.floor(F.col("_r.run") / length).alias("begin"), (F.col("_r.run") % length).cast("int").alias("count"))
    stretches = stored(marked.where("runs is not null").select("doc_id", "raw", F.explode("runs").alias("_r")).withColumn("r", unpacked).select(
        "r.anchor", F.xxhash64(content("r")).alias("print"), "doc_id", "r.begin", "r.count"), "stretches")

    # Equal stretches, by two hashes, are one from here on; all but the first of them are repeats as a whole.
    first = F.min(F.struct("doc_id", "begin", "count")).alias("at")
    different = stored(stretches.groupBy("anchor", "print").agg(first, F.count(F.lit(1)).alias("n")), "different-stretches")
    copied = different.where("n > 1").select("anchor", "print", "at")
    found = stretches.join(copied, ["anchor", "print"]).where(F.struct("doc_id", "begin", "count") != F.col("at")).select(
        "doc_id", F.col("begin").alias("start"), (F.col("begin") + F.col("count") + length - 1).alias("end"))
    groups = stored(different.groupBy("anchor").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "anchor-groups")
    wanted = different.join(groups, "anchor").groupBy("at.doc_id").agg(
        F.collect_list(F.struct("anchor", "at.begin", "at.count", "members")).alias("runs"))
    unlike = stored(marked.where("runs is not null").select("doc_id", "raw").join(wanted, "doc_id").select(
        "doc_id", "raw", F.explode("runs").alias("r")).select(
        "r.anchor", "doc_id", "r.begin", content("r").alias("stretch"), "r.members"), "unlike-stretches")
    found = found.unionByName(
        unlike.where(F.col("members") <= most).drop("members").repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(_indexed(length), "doc_id long, start long, end long"))
    if not groups.where(F.col("members") > most).isEmpty():
        strings = stored(unlike.where(F.col("members") > most).select("doc_id", "begin", "stretch").mapInPandas(
            _strings(length), "digest binary, doc_id long, start long"), "strings")
        firsts = stored(strings.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("at"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select("digest", "at"), "first-strings")
        found = found.unionByName(strings.join(firsts, "digest").where(F.struct("doc_id", "start") != F.col("at")).select(
            "doc_id", "start", (F.col("start") + length).alias("end")))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = marked.where("runs is not null").select("doc_id", "raw").join(spans, "doc_id", "left").mapInPandas(_cut, schema)
    none = F.lit(0).cast("long")
    return cut.unionByName(marked.where("runs is null").select(
        "doc_id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), "kept_sha256", F.lit(None).cast("binary").alias("kept")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of all ``documents`` without 100-byte strings that occur earlier."""
    return without_repeats(table(spark, folder, "documents")).drop("kept")
