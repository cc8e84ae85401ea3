"""Word and shingle hashes of many texts at once, as numpy arrays.

A word is a run of ASCII letters and digits or of non-ASCII characters, lower
case. Hashes are polynomial prefix sums modulo 2**64, so a block of texts costs
a handful of array operations however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_P = 0x9E3779B97F4A7C15 | 1
_P_INV = pow(_P, -1, 1 << 64)
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_SHINGLE = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def blocks(texts: list[str | None], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a list into slices of about ``most`` characters; a longer text has a slice of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts``: their hashes, the first word of each text (one more entry closes the last),
    the bytes of the texts, and where in them each word starts and ends."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    inside = np.concatenate(([False], _WORD[raw]))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edge[::2], edge[1::2]
    with np.errstate(over="ignore"):
        powers = np.full(len(raw) + 1, _P, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
        back = np.full(len(raw) + 1, _P_INV, np.uint64)
        back[0] = 1
        back = np.cumprod(back)
        hashes = mix((sums[ends] - sums[starts]) * back[starts])
    offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return hashes, np.searchsorted(starts, offsets), raw, starts, ends


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A shorter text has one shingle of all its words; a text without words has none.
    """
    hashes, first, *_ = word_hashes(texts)
    out = []
    with np.errstate(over="ignore"):
        factors = np.resize(_SHINGLE, size) + np.arange(size, dtype=np.uint64) * np.uint64(2)
        for a, b in zip(first[:-1], first[1:], strict=True):
            n = b - a
            if n >= size:
                s = sum(hashes[a + k : b - size + 1 + k] * factors[k] for k in range(size))
            else:
                s = (hashes[a:b] * factors[:n]).sum(keepdims=True, dtype=np.uint64) if n else np.zeros(0, np.uint64)
            out.append(np.unique(mix(s)))
    return out
