"""Words and word shingles of Arrow text columns as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z and no other letter is folded.
Everything works on the UTF-8 bytes of a whole column slice at once, so the cost
per byte is a few numpy operations and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    values[65:91] = values[97:123]
    return values


_BYTE_VALUES = _byte_values()


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, end row) of slices of about ``most`` bytes; a longer text is
    a slice of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if row > first and held + size > most:
            yield first, row
            first, held = row, 0
        held += int(size)
    if first < len(sizes):
        yield first, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts; null is empty."""
    joined = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(joined.buffers()[1], np.int64)
    offsets = offsets[joined.offset : joined.offset + len(joined) + 1]
    data = joined.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row of each word, hash of each word) in reading order."""
    raw, offsets = text_bytes(texts)
    n = len(raw)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = ~_IS_SPACE[raw]
    opens = np.zeros(n + 1, bool)
    opens[offsets] = True
    opens[1:n] |= ~inside[:-1]
    closes = opens[1:].copy()
    closes[-1] = True
    closes[:-1] |= ~inside[1:]
    start = np.flatnonzero(inside & opens[:n])
    end = np.flatnonzero(inside & closes)
    summed = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _power(_BASE, n), out=summed[1:])
    hashes = (summed[end + 1] - summed[start]) * _power(_INVERSE, n)[start]
    rows = np.searchsorted(offsets, start, side="right") - 1
    return rows, mix(hashes + (end - start).astype(np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of each text.

    Returns (hashes, bounds): row i holds hashes[bounds[i]:bounds[i + 1]], sorted.
    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    rows, words = word_hashes(texts)
    n, total = len(texts), len(words)
    first_of_row = np.searchsorted(rows, np.arange(n + 1))
    count = np.diff(first_of_row)
    begins = np.ones(total, bool)
    last = np.minimum(np.arange(total) + width - 1, total - 1)
    begins = (rows[last] == rows) & (np.arange(total) + width <= total)
    short = first_of_row[:-1][(count > 0) & (count < width)]
    begins[short] = True
    at = np.flatnonzero(begins)
    hashes = np.zeros(len(at), np.uint64)
    for j in range(width):
        other = np.minimum(at + j, total - 1)
        same = (rows[other] == rows[at]) & (at + j < total)
        hashes = hashes * np.uint64(_BASE) + np.where(same, words[other], np.uint64(0))
    hashes = mix(hashes)
    edges = np.searchsorted(rows[at], np.arange(n + 1))
    parts = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    bounds = np.zeros(n + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=bounds[1:])
    return (np.concatenate(parts) if parts else hashes), bounds
