"""Packing token sequences by a grouping genetic algorithm on islands.

Documents become token pieces that fit a sequence. The pieces are dealt into
shares of bounded size, and several islands evolve packings of each share. A
crossover injects whole well-filled bins of one packing into another, removes
the bins that hold a piece twice, and puts the displaced pieces back by best
fit. Between epochs each island's best packing also migrates to the next
island of its share. See Falkenauer, "A Hybrid Grouping Genetic Algorithm for
Bin Packing" (1996).
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import stored, table
from terrascreen.llm.words import mix

#: About how many pieces islands of one share pack together.
SHARE = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6

#: White space next to a space that is itself next to white space: words can't be encoded one by one there.
_WIDE = re.compile(r"  |\s \s")


class WordCache(dict):
    """Token ids of words, as little-endian 32-bit bytes, encoded when first met.

    A byte-level BPE tokenizer encodes a space and the word after it apart from
    the rest, so a text's ids are its words' ids in a row. The file's merges are
    run by tiktoken, which is many times faster; words with a special token in
    them, and texts with wide white space, go through tokenizers.
    """

    def __init__(self, path: str, most: int = 300_000):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.most, self.whole = most, Tokenizer.from_file(path)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # Byte-level vocabularies write each byte as a printable character: itself, or the next free one from 256 on.
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        ranks = {bytes(shown[c] for c in t): i for t, i in self.whole.get_vocab().items() if t not in special}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.encode = tiktoken.Encoding("file", pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
                                        mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = self._whole(" " + word) if self.special.search(word) else np.array(self.encode(" " + word), "<u4").tobytes()
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if _WIDE.search(text) or self.special.search(text):
            return self._whole(text)
        first, *words = text.split(" ")
        return np.array(self.encode(first), "<u4").tobytes() + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _cache(path: str) -> WordCache:
    return WordCache(path)


def _pieces(tokenizer: str, size: int, end_id: int):
    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, end = _cache(tokenizer), np.array([end_id], "<u4").tobytes()
        for part in parts:
            rows = []
            for doc, text in zip(part["doc_id"].tolist(), part["text"].tolist(), strict=True):
                ids = cache.ids(text or "") + end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % size + 1, n + 1, size)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


class _Bins:
    """Open bins by the room they have left; a bit per room size finds the best fit at once."""

    def __init__(self, bins: np.ndarray, rooms: np.ndarray, used: int):
        self.by_room: dict[int, list[int]] = {}
        self.mask, self.next = 0, used
        for b, room in zip(bins.tolist(), rooms.tolist(), strict=True):
            self.put(b, room)

    def put(self, b: int, room: int) -> None:
        if room > 0:
            self.by_room.setdefault(room, []).append(b)
            self.mask |= 1 << room

    def fit(self, length: int, size: int) -> int:
        """The fullest bin that still has room for ``length``, or a new one."""
        m = self.mask >> length
        if not m:
            b, self.next = self.next, self.next + 1
            self.put(b, size - length)
            return b
        room = length + (m & -m).bit_length() - 1
        open_bins = self.by_room[room]
        b = open_bins.pop()
        if not open_bins:
            self.mask &= ~(1 << room)
        self.put(b, room - length)
        return b


def _best_fit(genes: np.ndarray, lengths: np.ndarray, loose: np.ndarray, size: int) -> np.ndarray:
    """Place the loose pieces, longest first, beside what ``genes`` holds already."""
    genes = genes.copy()
    fixed = np.setdiff1d(np.arange(len(genes)), loose)
    used, genes[fixed] = np.unique(genes[fixed], return_inverse=True)
    fill = np.bincount(genes[fixed], lengths[fixed], len(used)).astype(np.int64)
    bins = _Bins(np.arange(len(used)), size - fill, len(used))
    order = loose[np.argsort(-lengths[loose], kind="stable")]
    genes[order] = [bins.fit(n, size) for n in lengths[order].tolist()]
    return genes


def _fitness(genes: np.ndarray, lengths: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer bins first, then bins that are full or nearly empty rather than all alike."""
    fill = np.bincount(genes, lengths) / size
    return -len(fill), float((fill**2).mean())


def _cross(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """Inject about half of ``b``'s fullest bins into ``a``."""
    fill = np.bincount(b, lengths)
    chosen = (fill >= np.quantile(fill, 0.25)) & (random.random(len(fill)) < 0.5)
    injected = chosen[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[injected]] = True  # a's bins that hold an injected piece go; the rest of their pieces is loose
    loose = np.flatnonzero(broken[a] & ~injected)
    return _best_fit(np.where(injected, b + a.max() + 1, a), lengths, loose, size)


def _mutated(genes: np.ndarray, lengths: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """Empty the worst-filled bins and a few others, and place their pieces anew."""
    fill = np.bincount(genes, lengths)
    gone = (fill < np.quantile(fill, 0.05)) | (random.random(len(fill)) < 0.05)
    return _best_fit(genes, lengths, np.flatnonzero(gone[genes]), size)


def evolve(lengths: np.ndarray, size: int, seeds: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing after some generations: a bin number for each piece."""
    random, every = np.random.default_rng(seed), np.arange(len(lengths))
    people = list(seeds)
    if not people:
        people.append(_best_fit(np.zeros(len(lengths), np.int64), lengths, every, size))
    least = -(-int(lengths.sum()) // size)
    while len(people) < POPULATION:
        people.append(_mutated(people[0], lengths, size, random))
    for _ in range(GENERATIONS):
        people.sort(key=lambda g: _fitness(g, lengths, size), reverse=True)
        if people[0].max() + 1 <= least:  # no packing has fewer
            break
        half = people[: POPULATION // 2]
        mates = random.integers(0, len(people), len(half))
        people = half + [_mutated(_cross(a, people[m], lengths, size, random), lengths, size, random)
                         for a, m in zip(half, mates, strict=True)]
    return max(people, key=lambda g: _fitness(g, lengths, size))


def _epoch(size: int, last: bool):
    def island(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        share, here, epoch = map(int, key)
        part = part.sort_values(["origin", "doc_id", "piece", "copy"], kind="stable")
        groups = [g for _, g in part.groupby("origin")]
        first = groups[0]
        seeds = [np.unique(g["bin"].to_numpy(), return_inverse=True)[1] for g in groups if g["bin"].iloc[0] >= 0]
        lengths = first["length"].to_numpy().astype(np.int64)
        seed = int(mix(np.array([share * 1009 + here * 31 + epoch], np.uint64))[0] >> np.uint64(1))
        genes = evolve(lengths, size, seeds, seed)
        out = first[["share", "doc_id", "piece", "copy", "length"]].assign(island=here, bin=genes, bins=int(genes.max()) + 1)
        if last:
            order = np.argsort(genes, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            starts = np.concatenate(([True], genes[order][1:] != genes[order][:-1]))
            offset = np.empty_like(lengths)
            offset[order] = before - np.maximum.accumulate(np.where(starts, before, 0))
            return out.assign(offset=offset)
        return out.assign(offset=0)

    return island


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Assign ``pieces`` (``doc_id, piece, copy, length``) to as few bins of ``size`` as the islands find.

    Adds ``sequence_id`` and ``offset``. Pieces that fill a sequence alone take no part in the search.
    """
    partial, full = pieces.where(F.col("length") < size), pieces.where(F.col("length") >= size)
    shares = max(1, round(partial.count() / SHARE))
    key = F.pmod(F.xxhash64("doc_id", "piece", "copy"), F.lit(shares))
    islands = partial.select(key.alias("share"), "doc_id", "piece", "copy", "length", F.lit(-1).cast("long").alias("bin"), F.lit(0).alias("origin"),
                             F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    schema = "share long, doc_id long, piece int, copy long, length long, island int, bin long, bins int, offset long"
    for epoch in range(EPOCHS):
        best = islands.groupBy("share", "island", F.lit(epoch).alias("epoch")).applyInPandas(_epoch(size, epoch == EPOCHS - 1), schema)
        best = stored(best, "islands")
        # Each island goes on from its own best packing and from its neighbour's.
        targets = F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))
        islands = best.select("share", "doc_id", "piece", "copy", "length", "bin", F.col("island").alias("origin"), F.explode(targets).alias("island"))
    winners = best.groupBy("share").agg(F.min(F.struct("bins", "island")).alias("won")).select("share", "won.island")
    packed = best.join(winners, ["share", "island"]).select(
        "doc_id", "piece", "copy", (F.col("share") * F.lit(1 << 24) + F.col("bin")).alias("sequence_id"), "offset")
    alone = full.select("doc_id", "piece", "copy", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the search finds.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR; each document
    ends with ``end_id``. Only longer documents are cut, into full pieces after
    a first one that may be shorter. Returns one row per piece: ``doc_id, piece,
    start, length, ids_crc32, sequence_id, offset``. Null and empty texts are a
    piece of one token. Repeated rows are packed as often as they occur. Other
    columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = texts.mapInPandas(
        _pieces(tokenizer, size, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")
    # Numbered and then stored, so that repeated rows stay apart.
    pieces = stored(pieces.withColumn("copy", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("doc_id", "piece", "copy", "length"), size)
    return pieces.join(places, ["doc_id", "piece", "copy"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens."""
    return packed_sequences(table(spark, folder, "documents"))
