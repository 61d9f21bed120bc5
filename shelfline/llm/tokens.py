"""Token ids of whole text columns under a byte-level BPE tokenizer."""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from .words import RunningHash, text_bytes

#: Distinct chunks whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000

#: Chunks that are encoded as one text.
RUN = 200

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
#: First bytes of the characters among which all non-ASCII white space lies.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing a token: before a single space between two visible characters.

    The tokenizers' split pattern starts a new piece there whatever surrounds
    it, and no token crosses a piece. Next to characters that might be white
    space themselves no cut is made.
    """
    n = len(data)
    cut = data == 32
    cut[:1] = cut[-1:] = False
    cut[1:] &= ~_SPACE[data[:-1]]
    cut[:-1] &= ~(_SPACE | _MAYBE_SPACE)[data[1:]]
    for back in (2, 3):
        if n > back:
            cut[back:] &= ~(_MAYBE_SPACE[data[:-back]] & (data[1 : n - back + 1] >= 0x80))
    cut[offsets[:-1][offsets[:-1] < n]] = True
    return np.flatnonzero(cut)


class ByteBpe:
    """Encodes each distinct chunk of text once and puts texts together from the chunks."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # In a byte-level vocabulary each character of a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, keys: list[int], texts: list[str]) -> None:
        """Encode new chunks: in long runs, as far as cuts between them are safe, else one by one."""
        safe = [len(t) > 1 and t[0] == " " and not t[1].isspace() and not t[-1].isspace() for t in texts]
        runs = [k for k, ok in enumerate(safe) if ok]
        order = runs + [k for k, ok in enumerate(safe) if not ok]
        joined = ["".join([texts[k] for k in runs[at : at + RUN]]) for at in range(0, len(runs), RUN)]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(joined + [texts[k] for k in order[len(runs) :]], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, sum(map(len, encoded)))
        # The bytes of tokens tell where each chunk ends.
        chunk_ends = np.cumsum([len(texts[k].encode()) for k in order])
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), chunk_ends) + 1
        self.known.update(zip([keys[k] for k in order], range(len(self.known), len(self.known) + len(keys))))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of each text in it."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        start = safe_cuts(data, offsets)
        end = np.append(start[1:], len(data))
        hashes, first, which = np.unique(RunningHash(_CODES[data]).of(start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        keys = hashes.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            raw = data.tobytes()
            self._learn([keys[k] for k in new], [raw[start[first[k]] : end[first[k]]].decode() for k in new])
        chunk = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        sizes = self.ends[chunk + 1] - self.ends[chunk]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.ends[chunk] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]


@cache
def byte_bpe(path: str) -> ByteBpe:
    """The worker's encoder for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
    return ByteBpe(path)
