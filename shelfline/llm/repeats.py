"""Remove passages that an earlier document already holds, word for word.

A repeated window of 13 words is found through anchors: only the 7-word
windows that start at positions 0, 1 and 3 modulo 7 are looked up. These
positions are a difference cover, so wherever two equal 13-word windows start,
some anchor lies at the same place inside both. Anchors that occur in more than
one document are then extended: only the 13-word windows around them are
compared in full, and the document with the smallest id keeps its copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .exchange import BLOCK, LETTERS, block_count, block_of, free_name, letters, unpack
from .words import PLAIN, Words, hash_words

#: Length in words of a repeated window.
WINDOW = 13
#: Period and positions of the difference cover; an anchor is as long as what the cover leaves of a window.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

N_WORDS, N_REMOVED, KEPT = "n_words", "n_removed", "kept_text"
_NO_ID = np.iinfo(np.int64).min


class _Block:
    """Words, anchors and windows of the documents of one block."""

    def __init__(self, table: pa.Table, doc_id: str, text: str):
        self.words: Words = hash_words(table.column(text), PLAIN)
        self.counts = self.words.counts()
        self.first_word = np.cumsum(self.counts) - self.counts
        ids = table.column(doc_id).cast(pa.int64()).fill_null(_NO_ID)
        self.ids = ids.to_numpy().astype(np.int64)
        starts, hashes = self.words.windows(ANCHOR)
        row = self.words.row[starts]
        at_cover = np.isin((starts - self.first_word[row]) % PERIOD, COVER) & (self.counts[row] >= WINDOW)
        self.anchor_at, self.anchors = starts[at_cover], hashes[at_cover]

    def doc(self, word: np.ndarray) -> np.ndarray:
        return self.ids[self.words.row[word]]


def _first_docs(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest and largest document id of each."""
    order = np.argsort(hashes)
    hashes, docs = hashes[order], docs[order]
    heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.empty(0, np.int64)
    if not len(heads):
        return hashes, docs, docs
    return hashes[heads], np.minimum.reduceat(docs, heads), np.maximum.reduceat(docs, heads)


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(of):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(of, values), len(of) - 1)
    return of[at] == values


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Tell every block which of its anchors another block also has."""
    parts = [np.frombuffer(x, np.uint32) for x in table.column("hashes").to_pylist()]
    ordered = np.sort(np.concatenate(parts))
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return _answers(table, [p[_member(p, shared)] for p in parts])


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Tell every block which of its windows a document with a smaller id than its own has in another block."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    docs = [unpack(x, np.int64) for x in table.column("details").to_pylist()]
    hashes, first, _ = _first_docs(np.concatenate(parts), np.concatenate(docs))
    return _answers(table, [p[first[np.searchsorted(hashes, p)] < d] for p, d in zip(parts, docs)])


def _answers(table: pa.Table, found: list[np.ndarray]) -> pa.Table:
    full = pa.array([k for k, x in enumerate(found) if len(x)], pa.int64())
    return pa.table(
        {
            "bucket": table.column("bucket").take(full),
            "sender": table.column("sender").take(full),
            "hashes": pa.array([x.tobytes() for x in found if len(x)], pa.binary()),
            "details": pa.nulls(len(full), pa.binary()),
        }
    )


def _told(answers: pa.Table, dtype) -> np.ndarray:
    found = answers.column("hashes").to_pylist()
    return np.sort(np.concatenate([np.frombuffer(x, dtype) for x in found])) if found else np.empty(0, dtype)


def _kept(texts: pa.ChunkedArray, removed: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The words of each text that stay, joined by one space."""
    out, at = [], 0
    for k, text in enumerate(texts.cast(pa.large_binary())):
        words = (text.as_py() or b"").split()
        gone = removed[at : at + counts[k]]
        at += counts[k]
        if gone.any():
            words = [w for w, g in zip(words, gone.tolist()) if not g]
        out.append(b" ".join(words))
    return out


def remove_repeated_passages(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add to each document what is left after its repeated passages are taken out.

    A word goes if a window of 13 consecutive words covers it whose exact
    sequence also starts in a document with a smaller id. New columns:
    ``n_words``, ``n_removed`` and ``kept_text``, the words that stay joined by
    one space; input columns of these names are replaced and all others kept.
    Words are runs of anything but ASCII white space. A null text has no words.
    Repeats within one document stay, as do those between rows that share an
    id; rows without an id count as one document before all others.
    """
    columns = documents.drop(N_WORDS, N_REMOVED, KEPT)
    blocks = block_count(columns, text)
    # All three passes group the same rows, so the texts are shuffled once.
    block_column = free_name(BLOCK, columns.columns)
    dealt = columns.withColumn(block_column, block_of(doc_id, blocks))

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table, doc_id, text)
        return letters(key[0].as_py(), blocks, np.unique(block.anchors), keep_bits=32)

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return letters(key[0].as_py(), blocks, np.empty(0, np.uint64), np.empty(0, np.int64))
        block = _Block(table, doc_id, text)
        anchors, first, last = _first_docs(block.anchors, block.doc(block.anchor_at))
        here = _member(block.anchors, anchors[first != last])
        elsewhere = _member(block.anchors.astype(np.uint32), _told(answers, np.uint32))
        starts, hashes = block.words.windows(WINDOW)
        # A window holds a shared anchor if one starts at one of its first PERIOD words.
        marks = np.zeros(len(block.words) + 1, np.int32)
        marks[block.anchor_at[here | elsewhere] + 1] = 1
        marks = np.cumsum(marks)
        near = marks[starts + PERIOD] > marks[starts]
        hashes, first, _ = _first_docs(hashes[near], block.doc(starts[near]))
        return letters(key[0].as_py(), blocks, hashes, first)

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in columns.schema])
    schema = schema.add(N_WORDS, "long").add(N_REMOVED, "long").add(KEPT, "string")

    def strip(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.drop_columns([block_column])
        block = _Block(table, doc_id, text)
        starts, hashes = block.words.windows(WINDOW)
        docs = block.doc(starts)
        distinct, first, last = _first_docs(hashes, docs)
        several = first != last
        distinct, first = distinct[several], first[several]
        repeated = _member(hashes, _told(answers, np.uint64))
        if len(distinct):
            at = np.minimum(np.searchsorted(distinct, hashes), len(distinct) - 1)
            repeated |= (distinct[at] == hashes) & (first[at] < docs)
        edge = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(edge, starts[repeated], 1)
        np.add.at(edge, starts[repeated] + WINDOW, -1)
        removed = np.cumsum(edge)[:-1] > 0
        gone = np.bincount(block.words.row[removed], minlength=len(table))
        kept = pa.array(_kept(table.column(text), removed, block.counts), pa.binary()).cast(pa.string())
        new = {N_WORDS: pa.array(block.counts, pa.int64()), N_REMOVED: pa.array(gone, pa.int64()), KEPT: kept}
        return pa.table({name: table.column(name) for name in table.column_names} | new)

    anchors = dealt.groupBy(block_column).applyInArrow(ask_anchors, LETTERS)
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, LETTERS)
    windows = dealt.groupBy(block_column).cogroup(shared.groupBy("sender")).applyInArrow(ask_windows, LETTERS)
    earlier = windows.groupBy("bucket").applyInArrow(_earlier_windows, LETTERS)
    return dealt.groupBy(block_column).cogroup(earlier.groupBy("sender")).applyInArrow(strip, schema)
