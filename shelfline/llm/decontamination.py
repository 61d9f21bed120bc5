"""Find passages of test sets in a training corpus, to keep them out of training.

Every task indexes its share of the documents (a word-level FM-index) and
looks all test phrases up in it. Words that no test item uses cannot be part
of a hit: they enter the index as one break symbol, and passages too short for
any phrase are left out, which keeps an index a small part of its texts.

The test items are the query set. They are read in blocks of a bounded size,
each broadcast on its own and applied to all documents, so neither the driver
nor a task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .fm_index import FMIndex
from .words import ALNUM, hash_words, slices

#: Consecutive words of a test item that count as a hit; a shorter item is one phrase.
PHRASE_WORDS = 13
#: Bytes of test items that are broadcast at a time.
BLOCK_BYTES = 8 << 20
#: Bytes of documents that share one index.
INDEX_BYTES = 8 << 20

SPANS, ITEMS, N_WORDS = "benchmark_spans", "benchmark_items", "n_words"
_SPAN = pa.struct([("begin", pa.int32()), ("end", pa.int32())])


@dataclass
class Phrases:
    """Distinct phrases of a block of test items, as numbers into the block's vocabulary."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    item_at: np.ndarray  # the items of phrase k are items[item_at[k]:item_at[k + 1]]
    items: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, names: list[str], texts: list[str], size: int) -> Phrases:
        found = hash_words(pa.array(texts, pa.large_string()), ALNUM)
        vocabulary, numbers = np.unique(found.hash, return_inverse=True)
        counts = found.counts()
        ends = np.cumsum(counts)
        first, length, item = [], [], []
        for k in np.flatnonzero(counts):
            n = min(size, counts[k])
            begin = np.arange(ends[k] - counts[k], ends[k] - n + 1)
            first.append(begin)
            length.append(np.full(len(begin), n))
            item.append(np.full(len(begin), k))
        if not first:
            return cls(vocabulary, np.empty((0, 0), np.int64), np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.int64), names)
        first, length, item = map(np.concatenate, (first, length, item))
        columns = first[:, None] + length[:, None] - np.arange(size, 0, -1)[None, :]
        table = np.where(np.arange(size, 0, -1)[None, :] <= length[:, None], numbers[np.maximum(columns, 0)] + 1, 0)
        words, which = np.unique(table, axis=0, return_inverse=True)
        pairs = np.unique(np.stack((which.ravel(), item), axis=1), axis=0)
        at = np.searchsorted(pairs[:, 0], np.arange(len(words) + 1))
        return cls(vocabulary, words, (words > 0).sum(axis=1), at, pairs[:, 1], names)


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, size: int) -> Iterator[Phrases]:
    rows = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")), F.col(text_column)).where(F.col(text_column).isNotNull())
    names, texts, held = [], [], 0
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text)
        held += len(text)
        if held >= BLOCK_BYTES:
            yield Phrases.of(names, texts, size)
            names, texts, held = [], [], 0
    if names:
        yield Phrases.of(names, texts, size)


def _runs(row: np.ndarray, number: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Passages of known words of one text that a phrase could fit in: (text with breaks, word positions)."""
    known = number > 0
    cut = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | ~known[1:] | ~known[:-1], [True])))
    begin, end = cut[:-1], cut[1:]
    keep = known[begin] & (end - begin >= shortest)
    begin, size = begin[keep], (end - begin)[keep]
    if not len(begin):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.repeat(begin - np.concatenate(([0], np.cumsum(size + 1)[:-1])), size + 1) + np.arange(int((size + 1).sum()))
    text = number[np.minimum(at, len(number) - 1)]
    text[np.cumsum(size + 1) - 1] = 0
    return text, at


def search_texts(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, ...]:
    """Number of words of each text, and per hit its text, first word, end word and phrase."""
    found = hash_words(texts, ALNUM)
    counts, none = found.counts(), np.empty(0, np.int64)
    if not len(found) or not len(phrases.words):
        return counts, none, none, none, none
    number = np.minimum(np.searchsorted(phrases.vocabulary, found.hash), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[number] == found.hash, number + 1, 0)
    text, at = _runs(found.row, number, int(phrases.lengths.min()))
    if not len(text):
        return counts, none, none, none, none
    index = FMIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.words, phrases.lengths)
    n = high - low
    phrase = np.repeat(np.arange(len(n)), n)
    rows = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))
    begin = at[index.locate(rows)]
    row = found.row[begin]
    begin = begin - (np.cumsum(counts) - counts)[row]
    return counts, row, begin, begin + phrases.lengths[phrase], phrase


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"begin": begin, "end": end})
    return out


def mark_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text", phrase_words: int = PHRASE_WORDS
) -> DataFrame:
    """Add to each document the test passages it holds.

    New columns: ``n_words``; ``benchmark_spans``, the merged word ranges
    [begin, end) that lie in an occurrence of a phrase of some test item; and
    ``benchmark_items``, the ids (as text) of the items with an occurring
    phrase. Words are runs of ASCII letters, digits and non-ASCII characters,
    in lower case. Columns of these names in the input are replaced; all
    others, and repeated rows, stay as they are. A null or empty text has no
    words; so does a null or empty item, which never matches. Without test
    items the spans and lists are empty.
    """
    out = documents.drop(N_WORDS, SPANS, ITEMS).withColumns(
        {N_WORDS: F.lit(0).cast("long"), SPANS: F.array().cast("array<struct<begin:int,end:int>>"), ITEMS: F.array().cast("array<string>")}
    )
    context = documents.sparkSession.sparkContext
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    blocks = _blocks(benchmark, item_id, item_text, phrase_words)
    # Without any test item an empty block still runs, to count the words.
    for phrases in chain([next(blocks, Phrases.of([], [], phrase_words))], blocks):
        out = out.mapInArrow(_marker(context.broadcast(phrases), text), schema)
    return out


def _marker(shared, text: str):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for part in slices(batch, text, INDEX_BYTES):
                yield _mark(part, phrases, text)

    return mark


def _mark(part: pa.RecordBatch, phrases: Phrases, text: str) -> pa.RecordBatch:
    counts, row, begin, end, phrase = search_texts(part.column(text), phrases)
    spans, items = part.column(SPANS).to_pylist(), part.column(ITEMS).to_pylist()
    order = np.argsort(row, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(row[order])) + 1) if len(order) else ():
        k = row[own[0]]
        named = {phrases.names[i] for p in np.unique(phrase[own]) for i in phrases.items[phrases.item_at[p] : phrases.item_at[p + 1]]}
        spans[k] = _merged([(s["begin"], s["end"]) for s in spans[k]] + list(zip(begin[own].tolist(), end[own].tolist())))
        items[k] = sorted(named | set(items[k]))
    new = {N_WORDS: pa.array(counts, pa.int64()), SPANS: pa.array(spans, pa.list_(_SPAN)), ITEMS: pa.array(items, pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays([new.get(name, column) for name, column in zip(part.schema.names, part.columns)], names=part.schema.names)


def hit_words(spans: str = SPANS):
    """Number of words inside the marked passages."""
    return F.aggregate(F.col(spans), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def is_contaminated(n_words: str = N_WORDS, spans: str = SPANS):
    """A document is contaminated when marked passages are at least a twentieth of its words."""
    hits = hit_words(spans)
    return (hits > 0) & (20 * hits >= F.col(n_words))
