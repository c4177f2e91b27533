"""Word hashing over Arrow text columns.

Finding shared passages and near copies compares words by the billion.  These
helpers cut and hash every word of a column at once with numpy, directly on
the UTF-8 bytes, so no Python string is made per word.

A word table gives each byte value a random 64-bit number, or 0 for bytes that
separate words.  A word's hash is a polynomial in those numbers, finished with a
bit mixer; two different words share a hash with probability about 2**-64.
Every process computes the same hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one go; bounds the temporary arrays whatever a text's length.
BLOCK_BYTES = 256 << 10
#: Text bytes handled at a time by callers that slice their batches.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_powers: dict[int, np.ndarray] = {}


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks; without this, each keeps room for the largest task that it ever had.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """A number for each byte value; 0 marks a separator, A-Z can count as a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words are runs without ASCII white space.
SPACED = word_table(_SPACE, fold_case=False)
SPACED_FOLDED = word_table(_SPACE, fold_case=True)
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALNUM_FOLDED = word_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each row starts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column in order, and where each row's words start."""
    data, bounds = text_bytes(column)
    n = len(data)
    hashes, starts = [], []
    at = 0
    while at < n:
        end = min(n, at + BLOCK_BYTES)
        if end < n:
            end = _cut(data, bounds, at, end, table)
        block = data[at:end]
        value = table[block]
        inside = value != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        rows = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        first[rows] = inside[rows]
        before = rows[rows > 0] - 1
        last[before] = inside[before]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(value * _power(_BASE, len(block)), out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * _power(_INVERSE, len(block))[begin] + np.uint64(1)))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds).astype(np.int64)


def _cut(data: np.ndarray, bounds: np.ndarray, at: int, end: int, table: np.ndarray) -> int:
    """The first place from ``end`` on where no word goes across."""
    row = int(bounds[np.searchsorted(bounds, end)])
    while end < row:
        found = np.flatnonzero(table[data[end : min(row, end + 4096)]] == 0)
        if len(found):
            return end + int(found[0])
        end = min(row, end + 4096)
    return end


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``size`` words within a row, and where each row's start.

    Running sums of ``word * base**position`` give each window's hash by one
    subtraction; multiplying by the inverse power removes the position.
    """
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    out = np.zeros(len(bounds), np.int64)
    np.cumsum(counts, out=out[1:])
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=total[1:])
    start = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    return (total[start + size] - total[start]) * _power(_INVERSE, len(words))[start], out


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``limit`` text bytes; one long row stays whole."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def pack(values: np.ndarray) -> bytes:
    """64-bit values byte by byte: first all highest bytes, so that equal ones lie together and compress."""
    return np.ascontiguousarray(values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T[::-1]).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The values that ``pack`` packed, as unsigned numbers."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1)[::-1].T).view("<u8").ravel()


def by_part(docs: np.ndarray, values: np.ndarray, parts: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Values and their documents, split by the documents' number modulo ``parts``; empty parts are left out."""
    part = docs % parts
    order = np.argsort(part, kind="stable")
    part, docs, values = part[order], docs[order], values[order]
    begins = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    if not len(begins):
        return part, [], []
    return part[begins], np.split(docs, begins[1:]), np.split(values, begins[1:])
