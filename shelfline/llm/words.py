"""Words of whole Arrow text columns as 64-bit hashes, computed on bytes with numpy.

A word's hash depends only on its (folded) bytes, so every task on every
machine gives the same one, and the hash of any run of words follows from two
entries of a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time; a longer text is taken alone.
SLICE_BYTES = 2 << 20

_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out
_BYTE_CODES = np.random.default_rng(20_261).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _fold_table(separators: bytes, lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


_BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Words are runs of anything but ASCII white space, taken as they are.
PLAIN = _fold_table(_BLANKS, lower=False)
#: The same, with A-Z in lower case.
LOWER = _fold_table(_BLANKS, lower=True)
#: Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case.
ALNUM = _fold_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
#: Marks that no phrase runs across: punctuation between clauses, and line ends.
CLAUSE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
#: Words of clauses: runs of anything but blanks, tabs and clause ends, with A-Z in lower case.
CLAUSE = _fold_table(b"\x20\x09" + CLAUSE_ENDS, lower=True)
# A NUL byte inside a word must not read as a separator.
for _table in (PLAIN, LOWER, CLAUSE):
    _table[0] = 0xFF


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of a number, modulo 2**64."""
    out = np.ones(1 << bits, np.uint64)
    for k in range(bits):
        out[1 << k : 2 << k] = out[: 1 << k] * np.uint64(pow(base, 1 << k, 2**64))
    return out


#: Powers are put together from two short tables, the second in steps of this many bits.
_LOW_BITS = 12
_INVERSE = pow(_STEP, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RunningHash:
    """Hash of any slice of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self._bits = (len(codes) >> _LOW_BITS).bit_length()
        steps = _powers(pow(_STEP, 1 << _LOW_BITS, 2**64), self._bits)[: (len(codes) >> _LOW_BITS) + 1]
        terms = np.multiply.outer(steps, _powers(_STEP, _LOW_BITS)).ravel()[: len(codes)]
        terms *= codes
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        steps = _powers(pow(_INVERSE, 1 << _LOW_BITS, 2**64), self._bits)
        inverse = steps[start >> _LOW_BITS] * _powers(_INVERSE, _LOW_BITS)[start & ((1 << _LOW_BITS) - 1)]
        return mix((self._sums[end] - self._sums[start]) * inverse)


@dataclass
class Words:
    """The words of some texts, in order: hash, text's number, and byte range in ``data``."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bytes_hash: RunningHash
    n_rows: int

    def __len__(self) -> int:
        return len(self.hash)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.row, minlength=self.n_rows)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        if len(self) < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.row[: len(self) - size + 1] == self.row[size - 1 :])
        return first, RunningHash(self.hash).of(first, first + size)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(column: pa.Array | pa.ChunkedArray, fold: np.ndarray) -> Words:
    """Find and hash the words of each text; ``fold`` is one of the tables of this module."""
    data, offsets = text_bytes(column)
    folded = fold[data]
    inside = folded != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    running = RunningHash(_BYTE_CODES[folded])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(running.of(start, end), row, start, end, folded, running, len(offsets) - 1)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or a single longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.concatenate(([0], np.cumsum(sizes)))
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
