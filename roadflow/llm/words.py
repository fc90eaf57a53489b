"""Words, word hashes and shingles of Arrow text columns, computed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Every function works on whole
texts.  Memory stays bounded by cutting record batches into slices of about
`SLICE_BYTES` of text; a single longer text forms a slice of its own, and its
bytes are hashed in windows that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
WINDOW_BYTES = 1 << 19

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20240901).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    """1, step, step^2, ... modulo 2^64."""
    out = np.full(max(n, 1), _STEP, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (two multiply and xor-shift steps)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts of about `limit` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per row the index of its first word (one more at the end)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    solid = ~BLANK[data]
    fresh = np.ones(len(data) + 1, dtype=bool)  # a word may start here, or end before here
    np.logical_not(solid[:-1], out=fresh[1:-1])
    fresh[offsets] = True
    starts = np.flatnonzero(solid & fresh[:-1])
    fresh[:-1] |= ~solid
    fresh[offsets] = True
    ends = np.flatnonzero(solid & fresh[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_lists(data: bytes, at_once: int = 1 << 16) -> Iterator[list[bytes]]:
    """The words of one text in lists of at most `at_once`, so that a very long text needs little memory."""
    while data:
        words = data.split(None, at_once)
        data = words.pop() if len(words) > at_once else b""
        yield words


def count_words(column: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    return np.diff(word_bounds(*utf8(column))[2])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for words that differ only in A-Z against a-z."""
    out = np.empty(len(starts), dtype=np.uint64)
    if not len(starts):
        return out
    window = starts // WINDOW_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(window)) + 1).tolist(), len(starts)]
    powers = _powers(int((ends - starts).max()))
    for a, b in zip(cuts, cuts[1:]):
        lengths = ends[a:b] - starts[a:b]
        firsts = np.cumsum(lengths) - lengths
        inside = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
        codes = _BYTE_CODES[data[np.repeat(starts[a:b], lengths) + inside]]
        out[a:b] = np.add.reduceat(codes * powers[inside], firsts)
    return mix(out)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct `size`-word shingles of each text as sorted hashes, and the offsets of the rows.

    A text with fewer words has one shingle, its whole sequence of words; a
    text without words has none.
    """
    data, offsets = utf8(column)
    starts, ends, rows = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends)
    weights = _powers(size + 1)[1:]
    padded = np.concatenate([hashes, np.zeros(size - 1, dtype=np.uint64)])
    shingles = sum(padded[i : i + len(hashes)] * weights[i] for i in range(size))
    shingles = mix(shingles) if len(hashes) else hashes
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= size:
            found = np.sort(shingles[a : b - size + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            whole = np.uint64(b - a) + (hashes[a:b] * weights[: b - a]).sum(dtype=np.uint64)
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(hashes[:0])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate([hashes[:0], *sets]), bounds
