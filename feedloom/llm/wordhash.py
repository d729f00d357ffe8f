"""Word and shingle hashes of whole Arrow text columns.

The texts of a batch are hashed as one flat byte array, so a pass over a
corpus costs a few nanoseconds per byte. Words are maximal runs of word bytes;
every byte above 127 belongs to a word, so UTF-8 characters are never cut.
The letters A-Z count as a-z unless asked otherwise. Hashes have 64 bits and
depend only on the word. Large batches are read in slices of whole texts, so
that the temporary arrays stay small beside the texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the temporary arrays, not the texts.
CHUNK_BYTES = 1 << 20
# Bytes of texts whose words are looked for at a time; a longer text is read alone.
SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C13
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EXACT = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT[_LOWER]

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
NON_SPACE = np.ones(256, bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False


@dataclass
class Words:
    """Words of a batch: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffer = texts.buffers()[1]
    if not len(texts) or buffer is None:
        return np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(buffer, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that together have at most ``size`` bytes, or one longer text."""
    at, lo = _offsets(texts), 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def _give_back() -> None:
    """Return freed memory to the system; only some C libraries can be asked to."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with little text in the given column.

    Python workers serve one task after another; what Arrow and the C library
    keep for later buffers is given back after each batch, since the executor
    needs it too.
    """
    for batch in batches:
        for lo, hi in slices(batch.column(column)):
            yield batch.slice(lo, hi - lo)
        del batch
        _give_back()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    data, at = texts.buffers()[2], _offsets(texts)
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Hash every word of every text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    firsts, hashes, n = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)], 0
    for lo, hi in slices(texts):
        data, at = utf8(texts.slice(lo, hi - lo))
        starts, ends = word_spans(data, at, word_bytes)
        firsts.append(np.searchsorted(starts, at[1:]) + n)
        hashes.append(hash_spans(data, starts, ends, fold_case))
        n += len(starts)
    return Words(np.concatenate(firsts), np.concatenate(hashes))


def word_spans(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes inside the texts that start at ``at``."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = word_bytes[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = at[:-1][np.diff(at) > 0]
    begin[full] = inside[full]
    last = at[1:][np.diff(at) > 0] - 1
    end[last] = inside[last]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and don't overlap."""
    hashes, lo = np.empty(len(starts), np.uint64), 0
    values = _FOLDED if fold_case else _EXACT
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + CHUNK_BYTES, "right")))
        hashes[lo:hi] = _hash_chunk(data, starts[lo:hi], ends[lo:hi], values)
        lo = hi
    return hashes


_TABLES: dict[str, np.ndarray] = {}


def _hash_chunk(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hashes from one running sum over the chunk."""
    n = int(ends[-1] - starts[0])
    if len(_TABLES.get("up", ())) <= n:
        size = max(n, CHUNK_BYTES) + 1
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data[starts[0] : ends[-1]]] * _TABLES["up"][:n], out=sums[1:])
    lo, hi = starts - starts[0], ends - starts[0]
    return mix((sums[hi] - sums[lo]) * _TABLES["down"][lo])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` words start none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out *= np.uint64(_BASE)
        out += hashes[j : j + n]
    return mix(out)


def ordered_sums(found: Words) -> np.ndarray:
    """One hash for all words of each text, in their order; texts without words have none."""
    counts = found.counts()
    if not len(found.hashes):
        return np.zeros(0, np.uint64)
    place = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], counts)
    return mix(np.add.reduceat(found.hashes * _powers(_BASE, int(counts.max()))[place], found.first[:-1][counts > 0]))
