"""Fingerprints of whole texts by order MinHash, whose likeness falls with the edit distance.

A text is its runs of ``K`` characters, each numbered by how often it came before. Every one of ``PARTS`` permutations
picks the two smallest of them; their hash in the order of the text is one part of the fingerprint. Moving a passage
changes that order, so texts with the same words in another order are less alike than with a plain MinHash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from terrascreen.llm.words import mix

K = 6
PARTS = 128
#: Hex digits of a part.
DIGITS = 4
_P, _Q = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_FACTORS = (mix(np.arange(1, PARTS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MOST = np.uint32(0xFFFFFFFF)
_BLOCK = 8192
_ROWS = np.arange(PARTS)
_PERMUTED = np.empty(PARTS * _BLOCK, np.uint32)  # written anew for every block of a text


def numbered_runs(text: str) -> np.ndarray:
    """A 32-bit hash for each run of ``K`` characters and its number among equal ones, in the order of the text.

    A shorter text is one run; an empty one has none.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(chars):
        return np.zeros(0, np.uint32)
    if len(chars) < K:
        chars = np.concatenate((chars, np.zeros(K - len(chars), np.uint64)))
    pair = chars[:-1] * np.uint64(_P) + chars[1:]
    run = np.zeros(len(chars) - K + 1, np.uint64)
    for i in range(0, K, 2):
        run = run * np.uint64(_Q) + pair[i : i + len(run)]
    # Sorting hash and place as one number brings equal runs together in the order of the text.
    bits = np.uint64(max(1, int(len(run) - 1).bit_length()))
    together = np.sort(run >> bits << bits | np.arange(len(run), dtype=np.uint64))
    value = together >> bits
    again = np.flatnonzero(value[1:] == value[:-1]) + 1
    # Each of these is one further than the one before, from 1 where a new stretch of them begins.
    begins = np.concatenate(([True], again[1:] != again[:-1] + 1)) if len(again) else np.zeros(0, bool)
    number = again - again[begins][np.cumsum(begins) - 1] + 1
    place = (together[again] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    run[place] += number.astype(np.uint64) * np.uint64(_P)
    return (mix(run) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> str:
    """``PARTS`` parts of ``DIGITS`` hex digits each. Equal texts have equal fingerprints; those of other texts hardly share a part."""
    runs = numbered_runs(text)
    least, places = np.full((2, PARTS), _MOST), np.full((2, PARTS), -1)
    for start in range(0, len(runs), _BLOCK):
        block = runs[start : start + _BLOCK]
        values = np.multiply(block, _FACTORS[:, None], out=_PERMUTED[: PARTS * len(block)].reshape(PARTS, -1))
        for k in range(min(2, len(block))):
            at = values.argmin(1)
            value = values[_ROWS, at]
            values[_ROWS, at] = _MOST
            if not start:
                least[k], places[k] = value, at
                continue
            nearer = value < least[0]
            second = ~nearer & (value < least[1])
            least[1, nearer], places[1, nearer] = least[0, nearer], places[0, nearer]
            least[0, nearer], places[0, nearer] = value[nearer], start + at[nearer]
            least[1, second], places[1, second] = value[second], start + at[second]
    chosen = np.zeros((2, PARTS), np.uint64)
    for k, place in enumerate((places.min(0), places.max(0))):
        chosen[k, place >= 0] = runs[place[place >= 0]] + np.uint64(1)
    parts = mix(chosen[0] * np.uint64(_P) + chosen[1]) >> np.uint64(64 - 4 * DIGITS)
    return parts.astype(">u2").tobytes().hex()


def order_minhash(text: Column) -> Column:
    """The fingerprint of each whole text; null counts as empty.

    A task needs about 60 bytes for each character of its longest text.
    """

    @F.pandas_udf("string")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(fingerprint)

    return fingerprints(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1."""
    parts = lambda f: F.regexp_extract_all(f, F.lit(f".{{{DIGITS}}}"), F.lit(0))
    same = F.filter(F.zip_with(parts(a), parts(b), lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.lit(PARTS)
