"""Hashes of words and word shingles, computed on whole Arrow string columns at once.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. All texts of a batch
are hashed with a few array operations, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z = z * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


@dataclass
class Words:
    """The words of some consecutive texts, as flat arrays in text order."""

    hashes: np.ndarray   # one 64-bit hash per word
    starts: np.ndarray   # starts[i]:starts[i + 1] are the words of text i
    begins: np.ndarray   # first byte of each word, within its text
    ends: np.ndarray     # byte after each word, within its text

    def __len__(self) -> int:
        return len(self.starts) - 1


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    size = len(data)
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none)
    space = _IS_SPACE[data]
    edge_before, edge_after = np.ones(size, dtype=bool), np.ones(size, dtype=bool)
    edge_before[1:], edge_after[:-1] = space[:-1], space[1:]
    edge_before[offsets[offsets < size]] = True
    edge_after[offsets[offsets > 0] - 1] = True
    begins = np.flatnonzero(~space & edge_before)
    ends = np.flatnonzero(~space & edge_after) + 1
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, size), out=total[1:])
    hashes = mix((total[ends] - total[begins]) * _powers_of(_INVERSE, size)[begins])
    starts = np.searchsorted(begins, offsets)
    text_begin = np.repeat(offsets[:-1], np.diff(starts))
    return Words(hashes, starts, begins - text_begin, ends - text_begin)


def words_of(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, Words]]:
    """Yield (index of the first text, words) for runs of texts of about ``max_bytes``.

    A null text has no words. A text longer than ``max_bytes`` forms a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = (pc.fill_null(texts, "") if texts.null_count else texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first:last + 1]
        yield first, _words(data[own[0]:own[-1]], own - own[0])
        first = last


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words and the offsets of each text's runs.

    A text of fewer words (but at least one) has one shingle, its whole sequence.
    """
    counts = np.diff(words.starts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - words.starts[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    out = length.astype(np.uint64)
    for i in range(width):
        inside = length > i
        word = words.hashes[np.where(inside, at + i, 0)] if len(at) else out
        out = np.where(inside, (out ^ word) * np.uint64(_BASE) + (word >> np.uint64(29)), out)
    return mix(out), offsets
