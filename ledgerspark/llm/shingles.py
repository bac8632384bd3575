"""Word and shingle hashes of many texts at once, for work inside a Spark task.

Words are runs of bytes other than space and ``\\x09``-``\\x0D``, with A-Z
lower-cased. All hashes are 64-bit, the same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Text bytes hashed at a time: bounds the memory of one step.
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every word's hash, in text order, and the index of each text's first word."""
    raw, at = text_bytes(texts)
    breaks = np.zeros(len(raw) + 1, bool)
    breaks[at] = True
    hashes, starts, pos = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while pos < len(raw):
        end = min(len(raw), pos + BLOCK)
        while end < len(raw) and not _SPACE[raw[end]]:
            more = _SPACE[raw[end:end + BLOCK]]
            end += int(more.argmax()) if more.any() else len(more)
        block = raw[pos:end]
        inside = ~_SPACE[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | breaks[pos + 1:end]
        where = np.flatnonzero(first)
        if len(where):
            letters = np.flatnonzero(inside)
            begin = np.searchsorted(letters, where)
            length = np.diff(np.append(begin, len(letters)))
            place = np.arange(len(letters)) - np.repeat(begin, length)
            value = _BYTE[block[letters]] * _powers(int(length.max()))[place]
            hashes.append(mix(np.add.reduceat(value, begin) + length.astype(np.uint64)))
            starts.append(where + pos)
        pos = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def shingle_sets(hashes: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for j in range(size):
        rolled += hashes[j:j + len(rolled)] * _powers(size + 1)[size - j]
    rolled = mix(rolled)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= size:
            out.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            part = hashes[a:b] * _powers(size + 1)[size - np.arange(b - a)]
            out.append(mix(part.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash values (unsigned 32-bit) of each set; an empty set has the largest."""
    rng = np.random.default_rng(11)
    factor = rng.integers(1, 2**32, count, dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 2**32, count, dtype=np.uint32)
    out = np.full((len(sets), count), np.uint32(2**32 - 1))
    for i, values in enumerate(sets):
        for pos in range(0, len(values), 4096):
            part = (values[pos:pos + 4096] >> np.uint64(32)).astype(np.uint32)
            np.minimum(out[i], (factor[:, None] * part + shift[:, None]).min(axis=1), out=out[i])
    return out


def binary_column(arrays: list[np.ndarray]) -> pa.Array:
    """A binary column holding each array's bytes."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())
