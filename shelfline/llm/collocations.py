"""Word phrases that occur together more often than their parts would, per language.

Only the longest windows are counted: each word of a clause with the three
that follow it, in four columns, padded where the clause ends sooner. Spark's
ROLLUP over these columns then sums the counts of ever shorter prefixes, which
are the counts of all phrases of one to four words, and of all words.

No phrase is more frequent than the runs of words inside it. First passes
therefore count pairs, then triples of frequent pairs, by their hash and mark the
frequent ones in a filter of fixed size; windows end where it lacks a run. That
changes no count of a frequent phrase, and leaves few different windows to
shuffle. A run let through by mistake costs a row and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfline.sources.tables import shared_folder

from .words import CLAUSE, CLAUSE_ENDS, RunningHash, hash_words, mix, slices, text_bytes

#: Longest phrase in words, occurrences it needs, and phrases returned per language.
LONGEST, LEAST_COUNT, TOP = 4, 30, 2000
#: The language of texts without one.
UNKNOWN = "und"
#: The filter of frequent runs has 2**27 bits, 16 MB, whatever the input. More bits keep more rare runs out.
FILTER_BITS = 27
#: Hashes that a task gathers before it sends their counts, and bytes of text whose windows are counted at a time.
RUNS_AT_ONCE, WINDOW_BYTES = 1 << 20, 2 << 20

LEADS = [f"word{k}" for k in range(1, LONGEST + 1)]
_BITMAP_BITS = 32768  # of one row of Spark's bitmap functions
_ENDS = np.isin(np.arange(256), list(CLAUSE_ENDS)).astype(np.int32)
_LOWER_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE[65:91] += 32


class _Clauses:
    """The words of some texts, and which of them are followed by another of the same clause."""

    def __init__(self, part: pa.RecordBatch, text: str, lang: str):
        self.data, _ = text_bytes(part.column(text))
        self.words = words = hash_words(part.column(text), CLAUSE)
        ends = np.concatenate(([0], np.cumsum(_ENDS[self.data], dtype=np.int32)))
        self.joined = np.zeros(len(words), bool)
        if len(words):
            self.joined[:-1] = (words.row[1:] == words.row[:-1]) & (ends[words.start[1:]] == ends[words.end[:-1]])
        self.langs = pc.fill_null(part.column(lang).cast(pa.string()), UNKNOWN)
        coded = self.langs.dictionary_encode()
        codes = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
        self.lang_code = np.array(codes, np.uint64)[coded.indices.to_numpy()][words.row] if len(words) else np.empty(0, np.uint64)
        self.running = RunningHash(words.hash)

    def hashes(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of runs of words together with their language."""
        return mix(self.running.of(first, first + length) ^ self.lang_code[first])

    def promising(self, size: int, bits: np.ndarray) -> np.ndarray:
        """Which words start a run of ``size`` words with no shorter run that the filter lacks."""
        if size == 2:
            return self.joined
        held = self.held(size - 1, bits)
        held[:-1] &= held[1:]
        held[-1:] = False
        return held

    def held(self, size: int, bits: np.ndarray) -> np.ndarray:
        """Which words start a run of ``size`` words that the filter holds, as it does every shorter run inside."""
        out = self.promising(size, bits).copy()
        first = np.flatnonzero(out)
        slot = self.hashes(first, size) >> np.uint64(65 - (8 * len(bits)).bit_length())
        out[first] = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
        return out

    def strings(self, at: np.ndarray, there: np.ndarray) -> pa.Array:
        """The words at these places in lower case; empty where ``there`` is false."""
        words = self.words
        # Words and the gaps between them follow each other in the texts, so the words are every other slice.
        offsets = np.stack([words.start, words.end], axis=1).ravel().astype(np.int64)
        runs = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(_LOWER_CASE[self.data]))
        return pc.fill_null(runs.take(pa.array(2 * at, mask=~there)), "").cast(pa.string())


def _run_counter(size: int, shared, text: str, lang: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            runs, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n, pa.int64())], names=["run", "n"])

        for batch in batches:
            for part in slices(batch, text):
                clauses = _Clauses(part, text, lang)
                held.append(clauses.hashes(np.flatnonzero(clauses.promising(size, shared.value)), size))
                if sum(map(len, held)) >= RUNS_AT_ONCE:
                    yield counted()
        if held:
            yield counted()

    return count


def frequent_runs(documents: DataFrame, text: str, lang: str, least: int) -> np.ndarray:
    """A filter of fixed size that holds at least every run of two or three words with ``least`` occurrences."""
    bits = np.zeros((max(1, (1 << FILTER_BITS) // _BITMAP_BITS), _BITMAP_BITS // 8), np.uint8)
    for size in range(2, LONGEST):
        shared = documents.sparkSession.sparkContext.broadcast(bits.ravel())
        runs = documents.mapInArrow(_run_counter(size, shared, text, lang), "run long, n long")
        frequent = runs.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        slot = F.shiftrightunsigned("run", 64 - FILTER_BITS) + 1
        rows = frequent.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        for row in rows.toLocalIterator():
            bits[row["at"] - 1] |= np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _window_counter(shared, text: str, lang: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for part in slices(batch, text, WINDOW_BYTES):
                clauses = _Clauses(part, text, lang)
                if not len(clauses.words):
                    continue
                length = np.ones(len(clauses.words), np.int64) + clauses.promising(LONGEST, bits)
                for size in range(2, LONGEST):
                    length += clauses.held(size, bits)
                _, first, n = np.unique(clauses.hashes(np.arange(len(length)), length), return_index=True, return_counts=True)
                leads = [clauses.strings(np.minimum(first + k, len(length) - 1), length[first] > k) for k in range(LONGEST)]
                langs = clauses.langs.take(pa.array(clauses.words.row[first]))
                yield pa.RecordBatch.from_arrays([langs, *leads, pa.array(n, pa.int64())], names=["lang", *LEADS, "n"])

    return count


def phrase_counts(documents: DataFrame, *, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """Occurrences of every phrase of one to four words that has ``least`` of them, per language.

    Columns: lang, size (words), phrase (joined by one space), f. The row of
    size 0 holds the number of all words of a language.
    """
    source = documents.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    shared = documents.sparkSession.sparkContext.broadcast(frequent_runs(source, "text", "lang", least))
    windows = source.mapInArrow(_window_counter(shared, "text", "lang"), f"lang string, {', '.join(f'{c} string' for c in LEADS)}, n long")
    longest = windows.groupBy("lang", *LEADS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *LEADS).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled"))
    size = LONGEST - F.bit_count("rolled")
    last = F.coalesce(*reversed(LEADS), F.lit("all"))  # padding is empty, and no word is
    wanted = (size >= 0) & (last != "") & ((F.col("f") >= least) | (size == 0))
    return sums.where(wanted).select("lang", size.cast("int").alias("size"), F.concat_ws(" ", *LEADS).alias("phrase"), "f")


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def rank_collocations(counts: DataFrame, *, top: int = TOP) -> DataFrame:
    """The best-scoring phrases of each language, from the counts of ``phrase_counts``.

    A phrase is cut in two after each of its words; its score is that of its
    weakest cut, two million times its own count by the sum of the counts of
    both parts, rounded down. Phrases that lie inside a longer one with at
    least four fifths of their occurrences are left out.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    of_part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), "f")

    cuts = phrases.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _part(words, 1, F.col("k")), "rest": _part(words, F.col("k") + 1, F.col("size") - F.col("k"))})
    cuts = cuts.join(of_part.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(of_part.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    # Two million times a count can pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20))) DIV (CAST(l AS DECIMAL(20)) + r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> struct(i, n))))"))
    inside = phrases.where("size > 2").select("lang", "phrase", "a", "size", inner.alias("at"))
    inside = inside.select("lang", _part(words, F.col("at.i"), F.col("at.n")).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr("100 * CAST(longer AS DECIMAL(20)) >= 80 * CAST(a AS DECIMAL(20))")
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    n = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(documents: DataFrame, *, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of two to four words that belong together, the best ``top`` of each language.

    Columns: lang, rank, phrase, a (occurrences), l and r (those of its parts at
    the weakest cut), n (words of the language) and score. Words are runs of
    anything but blanks, with A-Z in lower case; no phrase crosses one of
    ``. , ; : ! ?`` or a line end. A null text is empty, a null language is
    ``und``, repeated rows count again, and other columns are not read. Ties in
    score go to the more frequent phrase, then to the first by its bytes.
    """
    shared_folder(documents.sparkSession)  # where checkpoints go
    return rank_collocations(phrase_counts(documents, text=text, lang=lang, least=least).checkpoint(), top=top)
