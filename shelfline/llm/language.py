"""Tell the language of texts from their words, and from parts of words where a word is new.

The model holds, per language, the smoothed log frequency of words and of
character n-grams. A known word is scored as a whole. An unseen word backs off
to its longest n-grams, and to shorter ones while none of those is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import ALNUM, Words, hash_words, slices

#: Labelled documents to learn from: about this many per language, drawn by a hash of their ids.
SAMPLE_PER_LANGUAGE = 1_000
#: Bytes that are learned from one text at most, which bounds the sample.
SAMPLE_TEXT = 20_000
#: Times a word or n-gram must occur in the sample to be known.
MIN_COUNT = 3
#: Lengths of character n-grams in bytes of UTF-8, longest first.
GRAMS = (6, 5, 4, 3, 2, 1)
#: Bytes of one Arrow slice while scoring, kept small as n-grams multiply it.
SCORE_BYTES = 1 << 20

UNKNOWN = "und"
LANG, SCORE = "lang_pred", "lang_score"


@dataclass
class Level:
    """Sorted hashes of known units with their log frequency in each language."""

    hashes: np.ndarray
    logs: np.ndarray

    @classmethod
    def of(cls, counts: list[tuple[np.ndarray, np.ndarray]], least: int) -> Level:
        known = np.unique(np.concatenate([h for h, _ in counts]))
        table = np.zeros((len(known), len(counts)))
        for k, (hashes, n) in enumerate(counts):
            table[np.searchsorted(known, hashes), k] = n
        kept = table.sum(axis=1) >= least
        totals = table.sum(axis=0) + 0.5 * (len(known) + 1)
        return cls(known[kept], np.log((table[kept] + 0.5) / totals).astype(np.float32))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


def _grams(words: Words, of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n-gram of the chosen words, and which of them it belongs to."""
    n = np.maximum(words.end[of] - words.start[of] - size + 1, 0)
    which = np.repeat(np.arange(len(of)), n)
    start = np.repeat(words.start[of] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))
    return words.bytes_hash.of(start, start + size), which


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))


@dataclass
class LanguageModel:
    languages: list[str]
    words: Level | None
    grams: dict[int, Level]

    @classmethod
    def train(cls, texts: dict[str, list[str]]) -> LanguageModel:
        """Count words and n-grams of labelled texts."""
        if not texts:
            return cls([], None, {})
        languages = sorted(texts)
        word_counts, gram_counts = [], {n: [] for n in GRAMS}
        for language in languages:
            words = hash_words(_lower(pa.array(texts[language], pa.large_string())), ALNUM)
            word_counts.append(np.unique(words.hash, return_counts=True))
            distinct = np.unique(words.hash, return_index=True)[1]  # each word counts once, as new words are rare ones
            for n in GRAMS:
                gram_counts[n].append(np.unique(_grams(words, distinct, n)[0], return_counts=True))
        return cls(languages, Level.of(word_counts, MIN_COUNT), {n: Level.of(gram_counts[n], MIN_COUNT) for n in GRAMS})

    def score(self, column: pa.Array) -> np.ndarray:
        """Log likelihood of each text in each language, up to a constant of the text."""
        words = hash_words(_lower(column), ALNUM)
        at, known = self.words.find(words.hash)
        total = np.zeros((words.n_rows, len(self.languages)))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(words.row[known], self.words.logs[at[known], k], words.n_rows)
        left = np.flatnonzero(~known)
        for n in GRAMS:
            if not len(left):
                break
            level = self.grams[n]
            hashes, which = _grams(words, left, n)
            at, known = level.find(hashes)
            at, which = at[known], which[known]
            found = np.bincount(which, minlength=len(left))
            row = words.row[left[which]]
            for k in range(len(self.languages)):
                # The mean over the n-grams of a word, so that a long word weighs no more than a known one.
                total[:, k] += np.bincount(row, level.logs[at, k] / found[which], words.n_rows)
            left = left[found == 0]
        return total


def train_language_model(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Learn from a bounded sample of the labelled documents, the same one in every run.

    About ``per_language`` documents of each language are drawn by a hash of
    their ids. Rows without a text or label are not drawn. Of a text of over
    ``SAMPLE_TEXT`` bytes, an excerpt from its middle is learned from.
    """
    # A character has up to four bytes. Long texts often begin with a preface or licence in another language.
    excerpt = F.substr(F.col(text), F.floor(F.length(text) / 2).cast("int"), F.lit(SAMPLE_TEXT // 4))
    sample = F.when(F.octet_length(text) <= SAMPLE_TEXT, F.col(text)).otherwise(excerpt)
    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), sample.alias("text"), F.xxhash64(F.lit("sample"), F.col(doc_id)).alias("draw")
    )
    counts = labelled.groupBy("lang").count().collect()
    held: dict[str, list[str]] = {row["lang"]: [] for row in counts}
    if not held:
        return LanguageModel.train({})
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, per_language / row["count"]))])
    drawn = F.pmod("draw", F.lit(1 << 30)) < share[F.col("lang")] * float(1 << 30)
    for row in sorted(labelled.where(drawn).collect(), key=lambda row: row["draw"]):
        held[row["lang"]].append(row["text"])
    return LanguageModel.train(held)


def identify_languages(documents: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to each document.

    The score is the language's share of the likelihood. A null text, one
    without any letter, or any text under a model that has seen no labelled
    text is ``und`` with score 0. A text of which no part is known scores the
    same in all languages and gets the first by name. Input columns of these
    names are replaced; all others, and repeated rows, stay.
    """
    columns = documents.drop(LANG, SCORE)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in columns.schema]).add(LANG, "string").add(SCORE, "double")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, text, SCORE_BYTES):
                column = part.column(text)
                readable = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
                best, sure = np.full(len(part), len(known.languages)), np.zeros(len(part))
                if known.languages:
                    total = known.score(column)
                    odds = np.exp(total - total.max(axis=1, keepdims=True))
                    best = np.where(readable, total.argmax(axis=1), best)
                    sure = np.where(readable, 1 / odds.sum(axis=1), 0.0)
                new = [pa.array(names[best].tolist(), pa.string()), pa.array(sure, pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, LANG, SCORE])

    return columns.mapInArrow(identify, schema)
