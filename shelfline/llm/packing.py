"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are packed group by group with best fit, largest first. Nearly full
sequences are final. The others go on as items of their own to a round with
fewer groups, and so on until one group has taken them all, like a tree that
merges upwards. Only lengths travel between tasks, never the tokens.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_folder
from .tokens import byte_bpe
from .words import slices

#: Tokens in a sequence.
SEQUENCE = 2048
#: Id that ends every document.
END_ID = 0
#: Pieces that one task packs at a time.
GROUP = 20_000
#: A sequence with fewer free tokens than this is final.
NEARLY_FULL = 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, final boolean"


def cut_into_pieces(documents: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece: where it starts in its document's ids, its length and a CRC-32 of its ids.

    A document is its text's ids and one end id; a null text has only the end
    id. A longer one is cut into pieces of ``sequence`` tokens, of which the
    first may be shorter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = encoder.encode(part.column("text"))
                rows = []
                for key, begin, end in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    own = np.append(ids[begin:end], END_ID).astype("<u4")
                    stop = (len(own) - 1) % sequence + 1
                    start = 0
                    for piece in range(math.ceil(len(own) / sequence)):
                        rows.append((key, piece, start, stop - start, zlib.crc32(own[start:stop].tobytes())))
                        start, stop = stop, stop + sequence
                columns = list(zip(*rows)) or [[]] * 5
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in it of each item: largest first, each into the fullest bin that still takes it."""
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    has = 0  # bit r is set when some bin has r free
    used = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = has >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            own = open_[free].pop()
            if not open_[free]:
                has ^= 1 << free
        else:
            free, own, used = capacity, used, used + 1
        bins[item], places[item] = own, capacity - free
        free -= size
        open_[free].append(own)
        has |= 1 << free
    return bins, places


def _packer(level: int, sequence: int, closed: int):
    """Pack the items of one group in one round: pieces at first, later the sequences of the round before.

    Sequences of more than ``closed`` tokens are final.
    """

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        length, held = table.column("length").to_numpy(), table.column("sequence_id").to_numpy()
        item = np.arange(len(table)) if level == 0 else np.unique(held, return_inverse=True)[1]
        sizes = np.bincount(item, length).astype(np.int64)
        bins, places = best_fit(sizes, sequence)
        own = bins[item]
        new = {
            "sequence_id": pa.array((level << 56) + (key[0].as_py() << 28) + own, pa.int64()),
            "offset": pa.array(table.column("offset").to_numpy() + places[item], pa.int64()),
            "final": pa.array(np.bincount(bins, sizes)[own] > closed),
        }
        return pa.table({name: new.get(name, table.column(name)) for name in (part.split()[0] for part in PACKED.split(", "))})

    return pack


def pack_sequences(pieces: DataFrame, *, sequence: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there, without gaps from 0.

    Pieces keep their order and ties within a sequence as they fall; repeated
    rows are packed as often as they occur. No piece may exceed ``sequence``.
    """
    spark = pieces.sparkSession
    shared_folder(spark)  # where checkpoints go
    left = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(0).cast("long"), "final": F.lit(False)}).checkpoint()
    count, done, level, closed = left.count(), None, 0, sequence - NEARLY_FULL
    while True:
        groups = max(1, math.ceil(count / group))
        key = F.xxhash64("doc_id", "piece") if level == 0 else F.xxhash64("sequence_id")
        dealt = left.groupBy(F.pmod(key, F.lit(groups)).alias("packing_group"))
        packed = dealt.applyInArrow(_packer(level, sequence, closed), PACKED).checkpoint()
        left = packed.where(~F.col("final"))
        before, count = count, left.count()
        if groups == 1:  # the root of the tree
            return (packed if done is None else done.unionByName(packed)).drop("final")
        if 2 * count > before:
            # Most are over half full and no longer merge; from now on only those go on that take one another.
            closed = sequence // 2
        final = packed.where("final")
        done = final if done is None else done.unionByName(final)
        level += 1
