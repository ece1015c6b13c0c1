"""Vectorised splitting and hashing of words over Arrow string columns.

A column is handled in slices of bounded size, so memory in a task does not
grow with the length of a batch. Words are hashed by a polynomial over their
bytes modulo 2**64, with one running sum per slice instead of a loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_RUN_BASE = 0xD1342543DE82EF95
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _lookup(separator) -> np.ndarray:
    """Byte to byte: ASCII lower-cased, separators 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for code in range(256):
        if separator(table[code]):
            table[code] = 0
    return table


# Words are runs of digits, letters and any non-ASCII characters.
WORD_BYTES = _lookup(lambda b: not (48 <= b <= 57 or 97 <= b <= 122 or b >= 128))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < count:
        size = int(count * 1.25) + 1024
        have = tuple(
            np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, b, dtype=np.uint64), dtype=np.uint64)))
            for b in (base, pow(base, -1, 2**64)))
        _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of some consecutive rows; word k of row r has index first[r] + k."""

    data: np.ndarray        # the rows' bytes, as stored
    rows: np.ndarray        # start of each row in data, with the end as last entry
    starts: np.ndarray      # first byte of each word
    ends: np.ndarray        # byte after each word
    hashes: np.ndarray      # uint64
    first: np.ndarray       # index of each row's first word, with the word count as last entry

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the runs of `length` consecutive words within a row, and their hashes."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        up, down = powers(_RUN_BASE, n + 1)
        total = np.concatenate(([np.uint64(0)], np.cumsum(self.hashes * up[:n], dtype=np.uint64)))
        row_end = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n) + length <= row_end)
        return at, mix((total[at + length] - total[at]) * down[at])


def words_of(data: np.ndarray, rows: np.ndarray, table: np.ndarray = WORD_BYTES,
             kinds: np.ndarray | None = None) -> Words:
    """Split rows of UTF-8 bytes at the bytes that `table` maps to 0.

    `kinds` gives some bytes a kind above 0; words are also cut between two
    neighbouring bytes of different kinds above 0.
    """
    low = table[data]
    inside = np.concatenate(([False], low > 0, [False]))
    edge = inside[1:] != inside[:-1]
    starts_at = edge & inside[1:]
    ends_at = edge & inside[:-1]
    cuts = rows[1:-1]
    if kinds is not None:
        kind = kinds[data]
        cuts = np.union1d(cuts, np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1)
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # words that touch across two rows
    starts_at[joined] = True
    ends_at[joined] = True
    starts, ends = np.flatnonzero(starts_at), np.flatnonzero(ends_at)
    up, down = powers(_BASE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_CODES[low], up[:len(data)], out=total[1:])
    np.cumsum(total[1:], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(data, rows, starts, ends, hashes, np.searchsorted(starts, rows))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of at most `limit` bytes, or one longer row.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
