"""Hashes of word n-grams, computed for a whole batch of texts at once in numpy."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_FACTOR = _U(0x9E3779B97F4A7C15)  # odd, so powers never vanish modulo 2**64
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that sums of them rarely meet."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word (run of non-white ASCII-space characters, A-Z lower-cased) of every text.

    Returns the hashes in order and ``len(texts) + 1`` offsets: words of text i
    are ``hashes[offsets[i]:offsets[i + 1]]``. NULL counts as empty.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64) if raw else np.zeros(0, np.int64)
    inside = ~_WHITE[data]
    if not inside.any():
        return np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(first[at])
    lengths = np.diff(np.append(begins, len(at)))
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR))
    place = np.arange(len(at)) - np.repeat(begins, lengths)
    hashes = mix(np.add.reduceat(_BYTE[_LOWER[data[at]]] * powers[place], begins))
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)]).astype(np.int64)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``words``-word shingles.

    A text of fewer words, but not none, has its whole word sequence as its one
    shingle; a text without words has an empty set.
    """
    hashes, offsets = word_hashes(texts)
    if len(hashes) >= words:
        runs = np.zeros(len(hashes) - words + 1, _U)
        for k in range(words):
            runs = mix(runs * _FACTOR + hashes[k:len(hashes) - words + 1 + k])
    out = []
    for lo, hi in zip(offsets[:-1], offsets[1:]):
        if hi - lo >= words:
            out.append(np.unique(runs[lo:hi - words + 1]))
        elif hi > lo:
            short = np.zeros(1, _U) + _U(hi - lo)
            for h in hashes[lo:hi]:
                short = mix(short * _FACTOR + h)
            out.append(short)
        else:
            out.append(np.zeros(0, _U))
    return out
