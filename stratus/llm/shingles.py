"""Word-shingle sets as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
Two different shingles get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed together; a longer text is still taken whole.
CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C17)
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0
# For terms instead of words: every ASCII character but letters and digits separates.
TERM_CODES = np.where([b > 127 or chr(b).isalnum() for b in range(256)], _BYTE_CODES, np.uint64(0))
_PLACE_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values; each seed gives another one-to-one mapping."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the odd base modulo 2**64, and their inverses."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


_POWERS = _powers(CHUNK_BYTES)


def _word_hashes(data: np.ndarray, ends: np.ndarray, byte_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and the number of words of each text; ``ends`` are the texts' end offsets."""
    up, down = _POWERS if len(data) <= CHUNK_BYTES else _powers(len(data))
    codes = byte_codes[data]
    inside = codes != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = ends[:-1][ends[:-1] < len(data)]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(at, ends), prepend=0)
    if not len(at):
        return np.empty(0, np.uint64), counts
    codes *= up[: len(data)]
    return mix(np.add.reduceat(codes, at) * down[at]), counts


def word_hashes(texts: pa.Array, byte_codes: np.ndarray = _BYTE_CODES) -> Iterator[tuple[np.ndarray, list[int]]]:
    """The hashed words of all texts in order, some texts at a time, with the number of words of each."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        words, counts = _word_hashes(data[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at], byte_codes)
        yield words, counts.tolist()
        at = to


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``size`` words as sorted hashes.

    A text of fewer words gives its whole word sequence as the one shingle; a
    null text or one without words gives an empty set.
    """
    for words, counts in word_hashes(texts):
        windows = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for j in range(size):
            windows += words[j : j + len(windows)] * _PLACE_CODES[j]
        first = 0
        for n in counts:
            if n >= size:
                yield np.unique(windows[first : first + n - size + 1])
            elif n:
                own = words[first : first + n] * _PLACE_CODES[:n]
                yield mix(own.sum(dtype=np.uint64, keepdims=True), n)
            else:
                yield np.empty(0, np.uint64)
            first += n
