"""Token counts of texts of any length under a SentencePiece BPE model.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are
spliced in their overlap, at a token boundary that both have and that is
proven stable: no piece of the vocabulary joins the characters on its two
sides, so no merge can ever cross it and the tokens before and after do not
depend on each other. Where an overlap has no such boundary, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import slices

#: Characters of a chunk, and of its first overlap with the next one.
CHUNK, OVERLAP = 50_000, 200

N_BYTES, N_TOKENS = "n_bytes", "n_tokens"


class PieceCounter:
    """Counts the tokens of single texts."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        self.prefix = sum(map(len, self.model.encode("a", out_type=str))) - 1  # a space before every text, for most models
        words = (self.model.id_to_piece(i) for i in range(len(self.model)) if not (self.model.is_byte(i) or self.model.is_control(i)))
        self.joined = {word[k : k + 2] for word in words for k in range(len(word) - 1)}

    def _ends(self, text: str, start: int, stop: int) -> np.ndarray | None:
        """Where each token of a chunk ends in the text; None if the model rewrites the chunk."""
        sizes = [
            # The bytes of a character that has no piece count as one, with the first.
            int(not 0x80 <= int(piece[3:5], 16) < 0xC0) if len(piece) == 6 and piece.startswith("<0x") else len(piece)
            for piece in self.model.encode(text[start:stop], out_type=str)
        ]
        ends = np.cumsum(sizes) + (start - self.prefix)
        return ends if ends[-1] == stop else None

    def _splice(self, text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
        """The last stable boundary that two chunks share strictly inside their overlap."""
        common = np.intersect1d(left, right)
        for at in common[(common > begin) & (common < end)][::-1].tolist():
            if text[at - 1 : at + 1].replace(" ", "▁") not in self.joined:
                return at
        return None

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return len(self.model.encode(text))
        start, end, ends = 0, self.chunk, self._ends(text, 0, self.chunk)
        total = counted = 0  # tokens up to the last splice, and how many of those this chunk holds too
        last = 0
        while end < len(text) and ends is not None:
            overlap, at = self.overlap, None
            stop = min(len(text), end + self.chunk)
            while at is None:
                begin = max(start, end - overlap)
                following = self._ends(text, begin, stop)
                if following is None or begin == start:
                    break  # the chunks have grown into one, which needs no splice
                at = self._splice(text, ends, following, max(begin, last), end)
                overlap *= 4
            if at is not None:
                total += int(np.searchsorted(ends, at, side="right")) - counted
                counted, last = int(np.searchsorted(following, at, side="right")), at
            elif following is not None and last:
                counted = int(np.searchsorted(following, last, side="right"))
            start, end, ends = begin, stop, following
        return len(self.model.encode(text)) if ends is None else total + len(ends) - counted


@cache
def piece_counter(path: str) -> PieceCounter:
    """The worker's counter for a model file."""
    return PieceCounter(path)


def count_tokens(documents: DataFrame, model: str, *, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, without begin or end tokens.

    A null or empty text has none of either. Input columns of these names are
    replaced; all others, and repeated rows, stay.
    """
    columns = documents.drop(N_BYTES, N_TOKENS)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in columns.schema]).add(N_BYTES, "long").add(N_TOKENS, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for batch in batches:
            for part in slices(batch, text):
                column = part.column(text)
                sizes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
                tokens = pa.array([counter.count(x) if x else 0 for x in column.to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, sizes, tokens], names=[*part.schema.names, N_BYTES, N_TOKENS])

    return columns.mapInArrow(count, schema)
