"""Ask all other documents about hashes, with one packed row per pair of tasks instead of one row per hash.

Documents are dealt into blocks of a few megabytes. A block sends its distinct
hashes, sorted and cut by hash into buckets; a bucket sees the hashes of all
blocks that fall into it and answers each block. Blocks and buckets both grow
in number with the text, never in size. A hash that occurs in a third of all
documents is one entry per block, so it makes no bucket large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, on average.
BLOCK_BYTES = 4 << 20

BLOCK = "text_block"
LETTERS = "bucket int, sender int, hashes binary, details binary"


def free_name(wanted: str, taken: list[str]) -> str:
    """A name for a helper column that no input column has; case doesn't tell names apart."""
    lowered = {name.lower() for name in taken}
    while wanted.lower() in lowered:
        wanted += "_"
    return wanted


def block_count(documents: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks for these documents, from one pass over the sizes of their texts."""
    total = documents.agg(F.sum(F.octet_length(text))).head()[0] or 0
    return max(1, math.ceil(total / block_bytes))


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def pack(values: np.ndarray) -> bytes:
    """Bytes of a numeric array, all first bytes first, as small numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def letters(sender: int, buckets: int, hashes: np.ndarray, details: np.ndarray | None = None, keep_bits: int = 64) -> pa.Table:
    """One row per bucket with the hashes that fall into it; ``details`` go along in the same order.

    With ``keep_bits`` 32 only the lower half of each hash is sent, which is
    enough where a rare false match costs nothing but a second look.
    """
    bucket = ((hashes >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    sent = hashes[order].astype(np.uint32) if keep_bits == 32 else hashes[order]
    details = None if details is None else details[order]
    full = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[b], cuts[b + 1]) for b in full]
    return pa.table(
        {
            "bucket": pa.array(full, pa.int32()),
            "sender": pa.array(np.full(len(full), sender), pa.int32()),
            "hashes": pa.array([sent[p].tobytes() for p in parts], pa.binary()),
            "details": pa.array([None if details is None else pack(details[p]) for p in parts], pa.binary()),
        }
    )
