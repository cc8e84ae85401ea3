"""Benchmark passages in documents, found by the q-gram lemma and verified by banded alignment.

A passage of ``n`` characters that occurs with at most ``k`` edits shares at
least ``n + 1 - q * (k + 1)`` of its character q-grams with the place where it
occurs, all within ``k + 1`` neighbouring diagonals. Shared q-grams are counted
in overlapping diagonal bands, and only bands that meet this bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import table
from terrascreen.llm.words import blocks, mix

Q = 10
#: One edit is allowed per so many characters of a passage.
EDIT_EVERY = 12
#: Passages are looked for in blocks of at most so many characters, each small enough to send to every task.
BLOCK_CHARS = 2_000_000
_FILTER_BITS = 22

_LOWER = np.arange(0x10000, dtype=np.uint32)
for _c in range(0x10000):
    _one = chr(_c).lower()
    if chr(_c).isspace():
        _LOWER[_c] = 32
    elif len(_one) == 1:
        _LOWER[_c] = ord(_one)


def normalised(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the texts in lower case with white space runs as one space, the place of each
    in its own text, and where each text starts. A zero follows every text."""
    joined = "\0".join((t or "").replace("\0", " ") for t in texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 0x10000, _LOWER[np.minimum(codes, 0xFFFF)], codes)
    blank = codes == 32
    keep = np.flatnonzero(~(blank & np.concatenate(([False], blank[:-1]))))
    begins = np.concatenate(([0], np.cumsum([len(t or "") + 1 for t in texts])))
    first = np.searchsorted(keep, begins)
    return codes[keep], keep - np.repeat(begins[:-1], np.diff(first)), first


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each position on."""
    h = codes.astype(np.uint64) + np.uint64(1)
    two = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    four = two[:-2] * np.uint64(0xBF58476D1CE4E5B9) + two[2:]
    eight = four[:-4] * np.uint64(0x94D049BB133111EB) + four[4:]
    return mix(eight[:-2] * np.uint64(0xD6E8FEB86659FD93) + two[8:]) if len(codes) >= Q else np.zeros(0, np.uint64)


def aligned(passages: list[np.ndarray], texts: list[np.ndarray], bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits that turn each passage into some stretch of its text, and where that stretch ends.

    Only paths in the band are followed: text place minus passage place is from 0 to below ``bands``.
    """
    count, width = len(passages), int(bands.max())
    lengths = np.array([len(p) for p in passages])
    longest = int(lengths.max())
    pattern = np.zeros((longest, count), np.uint32)
    text = np.full((count, longest + width), 0xFFFFFFFF, np.uint32)
    for i, (p, t) in enumerate(zip(passages, texts, strict=True)):
        pattern[: len(p), i] = p
        text[i, : min(len(t), longest + width)] = t[: longest + width]
    steps, far = np.arange(width, dtype=np.int32), np.int32(1 << 20)
    cost = np.where(steps < bands[:, None], 0, far).astype(np.int32)
    closed = cost > 0
    best, end = np.zeros(count, np.int32), np.zeros(count, np.int64)
    for row in range(longest):
        new = cost + (text[:, row : row + width] != pattern[row][:, None])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)  # a character only the passage has
        new = np.minimum.accumulate(new - steps, axis=1) + steps  # characters only the text has
        new[closed] = far
        cost = new
        for i in np.flatnonzero(lengths == row + 1):
            at = int(cost[i].argmin())
            best[i], end[i] = cost[i, at], row + 1 + at
    return best, end


class Passages:
    """The q-grams of a block of benchmark passages."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.codes = []
        for _, text in items:
            codes, _, _ = normalised([text.strip()])
            self.codes.append(codes[:-1])
        n = np.array([len(c) for c in self.codes])
        # Fewer edits for a short passage, whose bound would not ask for any shared q-gram otherwise.
        self.edits = np.minimum(n // EDIT_EVERY, np.maximum(n // (Q + 1) - 1, 0))
        self.least = n + 1 - Q * (self.edits + 1)
        grams = [_grams(c) for c in self.codes]
        flat, item = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(flat, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item id, start, end, edits)`` of the best occurrence of each passage in each text."""
        codes, origin, first = normalised(texts)
        grams = _grams(codes)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        gram = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[gram] == grams[at]
        at, gram = at[same], gram[same]
        each = self.count[gram]
        entry = np.repeat(self.first[gram] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        item, at = self.item[entry], np.repeat(at, each)
        text = np.searchsorted(first, at, side="right") - 1
        diagonal = at - self.place[entry] + int(self.place.max(initial=0))  # never negative
        step = self.edits[item] + 1
        band = diagonal // step
        # A band is two steps wide and starts at every step, so that any run of diagonals lies in one whole.
        keys = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate((band, band - 1))])
        size = int(band.max(initial=0)) + 2
        key = (keys[0] * len(self.ids) + keys[1]) * size + keys[2] + 1
        key, shared = np.unique(key, return_counts=True)
        text, item, band = key // size // len(self.ids), key // size % len(self.ids), key % size - 1
        near = shared >= self.least[item]
        text, item, band = text[near], item[near], band[near]
        begin = band * (self.edits[item] + 1) - int(self.place.max(initial=0))
        width = 2 * (self.edits[item] + 1)
        for a in range(0, len(text), 256):
            yield from self._verified(codes, origin, first, text[a : a + 256], item[a : a + 256], begin[a : a + 256], width[a : a + 256])

    def _verified(self, codes, origin, first, text, item, begin, width):
        wanted, stretches = [self.codes[i] for i in item], []
        for t, i, b, w in zip(text, item, begin, width, strict=True):
            low, high = b, b + w + len(self.codes[i]) - 1
            inside = codes[max(low, first[t]) : min(high, first[t + 1] - 1)]
            stretches.append(np.concatenate((np.full(max(0, first[t] - low), 0xFFFFFFFE, np.uint32), inside)))
        edits, end = aligned(wanted, stretches, width)
        good = np.flatnonzero(edits <= self.edits[item])
        if not len(good):
            return
        # The same alignment from the other side gives the start.
        turned = [np.concatenate((np.full(max(0, width[g] + len(wanted[g]) - 1 - len(stretches[g])), 0xFFFFFFFE, np.uint32), stretches[g][::-1])) for g in good]
        _, back = aligned([wanted[g][::-1] for g in good], turned, width[good])
        for g, tail in zip(good, back, strict=True):
            t = text[g]
            stop = min(int(begin[g] + end[g]), int(first[t + 1]) - 1)
            start = min(max(int(begin[g] + width[g] + len(wanted[g]) - 1 - tail), int(first[t])), stop - 1)
            yield int(t), int(self.ids[item[g]]), int(origin[start]), int(origin[stop - 1]) + 1, int(edits[g])


def _passage_blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's usable passages, read a partition at a time and handed on in bounded blocks."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        F.col("item_id").isNotNull() & (F.length(F.regexp_replace("text", r"\s+", " ")) >= 2 * Q)).distinct()
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > most:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where passages of ``benchmark`` (``item_id, text``) occur in documents, give or take one edit per 12 characters.

    Returns one row per document and passage that it holds: ``doc_id, item_id,
    start, end`` (characters of the text) and ``edits``, for the closest
    occurrence. Case and the amount of white space don't count. Passages under
    20 characters, null ones among them, are too short to tell and are passed
    over. Null and empty texts hold none. Repeated rows give one row. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, start int, end int, edits int"

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def found(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            passages = Passages(items)
            for part in parts:
                ids, whole = part["doc_id"].tolist(), part["text"].tolist()
                rows = [(ids[a + t], *rest) for a, b in blocks(whole) for t, *rest in passages.find(whole[a:b])]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        return texts.mapInPandas(found, schema)

    parts = [search(items) for items in _passage_blocks(benchmark, BLOCK_CHARS)]
    if not parts:
        return texts.sparkSession.createDataFrame([], schema)
    best = F.min(F.struct("edits", "start", "end")).alias("best")
    return reduce(DataFrame.unionByName, parts).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.start", "best.end", "best.edits")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """All ``benchmark`` passages found in all ``documents``."""
    return benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
