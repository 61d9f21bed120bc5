"""Score texts with a word n-gram model kept as Elias-Fano tries.

The model grows with its corpus, so it is cut into shards by the first two words
of an n-gram; no task ever holds more than one. A shard is a trie of three
levels in memory-mapped arrays: sorted first words, the words that follow each,
and the words that follow each such pair. Monotone pointers lead from a node to
its range in the next level, where words are kept relative to their node and
found by successor search. Each carries its smoothed probability in 8 bits.

Documents are dealt into blocks. A block first learns the counts and numbers of
its words; frequent words have small numbers, which pack well. Then it tells the
shards its word pairs and triples, gets their stored probabilities back and adds
up those of its texts:

    P(w | u v) = 0.3 c(u v w) / c(u v) + 0.7 P(w | v)
    P(w | v) = 0.3 c(v w) / c(v) + 0.7 P(w),  P(w) = (c(w) + 0.5) / (N + 0.5 (V + 1))

The first parts are what a shard stores. After an unknown pair, P(w | v) is all
there is, and after an unknown word, P(w). A text's first word has only the
start before it. One unknown word takes the place of all words outside the
training texts.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_folder
from .elias_fano import EliasFano
from .exchange import BLOCK, block_count, block_of, pack, unpack
from .words import LOWER, hash_words, mix, slices

#: Weight of the estimate from one word less of context.
SMOOTHING = 0.7
#: Step of stored probabilities as a power of ten; 255 steps reach down to 10**-10.
STEP = 0.04
#: Shards that a context's following words are spread over, as one context may hold a third of all pairs.
SPREAD = 16
#: Distinct words whose counts a task gathers before it sends them on.
HELD_WORDS = 1_000_000
#: Stands for the end of a text, and for the start of the next.
END = np.uint64(0x0BADC0DE5EED5EED)

#: Bytes of text in a block, on average. Blocks and shards exchange a letter each, so few large ones are cheaper.
MODEL_BLOCK_BYTES = 8 << 20
#: Blocks of text per shard, and so per bucket of words.
BLOCKS_PER_SHARD = 2
#: Entries that are looked up in a trie at a time.
LOOKED_UP = 1 << 20

LETTERS = "bucket int, sender int, data binary"
VOCABULARY = "bucket int, words binary, counts binary, tokens long, distinct long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _seal(*columns: np.ndarray) -> bytes:
    """Columns of any lengths as one compressed letter."""
    data = np.array([len(c) for c in columns], np.uint32).tobytes() + b"".join(map(pack, columns))
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _open(letter: bytes, *kinds) -> list[np.ndarray]:
    """The columns of a letter."""
    data = pa.decompress(letter[4:], int.from_bytes(letter[:4], "little"), "zstd", asbytes=True)
    at, out = 4 * len(kinds), []
    for n, kind in zip(np.frombuffer(data, np.uint32, len(kinds)).tolist(), kinds):
        size = n * np.dtype(kind).itemsize
        out.append(unpack(data[at : at + size], kind))
        at += size
    return out


def _open_all(letters: pa.ChunkedArray, *kinds) -> list[np.ndarray]:
    """The columns of some letters, one letter after the other."""
    opened = [_open(x, *kinds) for x in letters.to_pylist()]
    return [np.concatenate(c) for c in zip(*opened)] if opened else [np.empty(0, kind) for kind in kinds]


def _order(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of entries by bucket, and where each bucket starts in it."""
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    return order, np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))


def _bucket(route: np.ndarray, buckets: int) -> np.ndarray:
    return ((route >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def _letters(sender: int, buckets: int, route: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Entries cut by bucket, one letter for each bucket that gets any."""
    order, cuts = _order(_bucket(route, buckets), buckets)
    columns = [c[order] for c in columns]
    full = np.flatnonzero(np.diff(cuts))
    return _posted(sender, full, [_seal(*(c[cuts[b] : cuts[b + 1]] for c in columns)) for b in full])


def _posted(sender: int, full: np.ndarray, data: list[bytes]) -> pa.Table:
    return pa.table({"bucket": pa.array(full, pa.int32()), "sender": pa.array(np.full(len(full), sender), pa.int32()), "data": pa.array(data, pa.binary())})


class _Texts:
    """Tokens of a block's texts; the last of each text is its end."""

    def __init__(self, table: pa.Table):
        hashes, counts = [], []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"), LOWER)
                counts.append(words.counts())
                hashes.append(np.insert(words.hash, np.cumsum(counts[-1]), END))
        self.sizes = np.concatenate(counts) + 1
        self.words, self.word = np.unique(np.concatenate(hashes), return_inverse=True)


class _Phrases:
    """Pairs and triples of known words in a block's texts, in the order in which the shards are told about them."""

    def __init__(self, texts: _Texts, number: np.ndarray, shards: int):
        """``number`` holds the number of each word, 0 for unknown ones."""
        self.shards = shards
        self.starts = np.cumsum(texts.sizes) - texts.sizes
        self.before = np.roll(texts.word, 1)
        self.before[self.starts] = np.searchsorted(texts.words, END)
        own, context = number[texts.word], number[self.before]
        # Tokens that end a pair of known words, and those that end a triple of them.
        self.paired = np.flatnonzero((own > 0) & (context > 0))
        pairs, self.pair = np.unique((context[self.paired] << np.uint64(32)) | own[self.paired], return_inverse=True)
        pair_at = np.full(len(own), -1)
        pair_at[self.paired] = self.pair
        stem = np.roll(pair_at, 1)
        stem[self.starts] = -1
        self.tripled = np.flatnonzero((own > 0) & (stem >= 0))
        triples, self.triple = np.unique((stem[self.tripled].astype(np.uint64) << np.uint64(32)) | own[self.tripled], return_inverse=True)
        self.context, self.second = pairs >> np.uint64(32), pairs.astype(np.uint32)
        self.stem, self.third = (triples >> np.uint64(32)).astype(np.int64), triples.astype(np.uint32)
        # All pairs of a context and a sixteenth of the words go to the same shard, with the triples they start.
        bucket = _bucket(mix(self.context + (pairs % np.uint64(SPREAD)) * np.uint64(0x9E3779B97F4A7C15)), shards)
        self.pair_order, self.pair_cuts = _order(bucket, shards)
        self.triple_order, self.triple_cuts = _order(bucket[self.stem], shards)

    def letters(self, sender: int, training: np.ndarray, total_of: np.ndarray) -> pa.Table:
        """What each shard is told: contexts with their total counts, the words that follow them, and those that follow these.

        ``training`` says which tokens the model learns from; ``total_of`` holds the count of each pair's context.
        """
        order, cuts = self.pair_order, self.pair_cuts
        context = self.context[order].astype(np.uint32)
        new = np.ones(len(order), bool)
        new[1:] = context[1:] != context[:-1]
        new[cuts[:-1][np.diff(cuts) > 0]] = True
        heads = np.flatnonzero(new)
        head_cuts = np.searchsorted(heads, cuts)
        followed = np.diff(np.append(heads, len(order))).astype(np.uint32)
        pair_count = np.bincount(self.pair[training[self.paired]], minlength=len(order)).astype(np.uint32)[order]
        triple_count = np.bincount(self.triple[training[self.tripled]], minlength=len(self.stem)).astype(np.uint32)[self.triple_order]
        started = np.bincount(self.stem, minlength=len(order)).astype(np.uint32)[order]
        by_context = [context[heads], total_of[order][heads], followed]
        by_pair = [self.second[order], pair_count, started]
        by_triple = [self.third[self.triple_order], triple_count]
        full = np.flatnonzero(np.diff(cuts))
        data = []
        for b in full:
            own = [c[head_cuts[b] : head_cuts[b + 1]] for c in by_context]
            own[0] = np.diff(own[0], prepend=np.uint32(0))  # they ascend
            own += [c[cuts[b] : cuts[b + 1]] for c in by_pair]
            own += [c[self.triple_cuts[b] : self.triple_cuts[b + 1]] for c in by_triple]
            data.append(_seal(*own))
        return _posted(sender, full, data)

    def stored(self, answers: pa.Table, tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Stored probability of each token after one word and after two, from the answers of all shards; 0 where there is none."""
        out = []
        codes = _open_all(answers.sort_by("bucket").column("data"), np.uint8, np.uint8)
        for code, order, which, at in zip(codes, (self.pair_order, self.triple_order), (self.pair, self.triple), (self.paired, self.tripled)):
            own = np.empty(len(order), np.uint8)
            own[order] = code
            out.append(np.zeros(tokens))
            out[-1][at] = DECODED[own[which]]
        return out[0], out[1]


def _count_words(buckets: int):
    """Distinct words of some training texts with their counts, for the bucket of each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.unique(np.append(hash_words(part.column("text"), LOWER).hash, np.full(len(part), END)), return_counts=True)
                words, which = np.unique(np.concatenate((words, found[0])), return_inverse=True)
                counts = np.bincount(which, np.concatenate((counts, found[1])), len(words)).astype(np.int64)
                if len(words) > HELD_WORDS:
                    yield from _letters(0, buckets, words, words, counts.astype(np.uint32)).to_batches()
                    words, counts = words[:0], counts[:0]
        yield from _letters(0, buckets, words, words, counts.astype(np.uint32)).to_batches()

    return count


def _sum_words(table: pa.Table) -> pa.Table:
    """The bucket's words in order, with their counts over all training texts."""
    words, counts = _open_all(table.column("data"), np.uint64, np.uint32)
    words, which = np.unique(words, return_inverse=True)
    total = np.bincount(which, counts, len(words)).astype(np.int64)
    return pa.table(
        {
            "bucket": table.column("bucket").slice(0, 1),
            "words": pa.array([words.tobytes()], pa.binary()),
            "counts": pa.array([pack(total)], pa.binary()),
            "tokens": pa.array([total.sum()], pa.int64()),
            "distinct": pa.array([len(words)], pa.int64()),
        }
    )


def _tell_counts(buckets: int):
    """The training counts of the words that each block asks for, and their numbers."""

    def tell(table: pa.Table, known: pa.Table) -> pa.Table:
        words, counts, number = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.uint32)
        if len(known):
            words = np.frombuffer(known.column("words")[0].as_py(), np.uint64)
            counts = unpack(known.column("counts")[0].as_py(), np.int64)
            number = np.empty(len(words), np.uint32)
            number[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * buckets + known.column("bucket")[0].as_py() + 1
        answers = []
        for (asked,) in (_open(x, np.uint64) for x in table.column("data").to_pylist()):
            at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
            there = words[at] == asked
            answers.append(_seal(np.where(there, counts[at], 0), np.where(there, number[at], np.uint32(0))))
        return pa.table({"bucket": table.column("bucket"), "sender": table.column("sender"), "data": pa.array(answers, pa.binary())})

    return tell


class TrieLevel:
    """Words that follow the nodes of the level above, with their stored probabilities."""

    def __init__(self, nodes: np.ndarray, words: np.ndarray, codes: np.ndarray, above: int, keep: Callable = lambda array: array):
        """Entries must be sorted by node, a number less than ``above``, then by word of 32 bits."""
        self.pointers = EliasFano(np.searchsorted(nodes, np.arange(above + 1)), keep)
        # Within a node the words ascend; on top of their node's number all do.
        self.words = EliasFano((nodes.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64), keep)
        self.codes = keep(codes)

    def find(self, nodes: np.ndarray, words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and stored code of each word after its node; the code is 0 if it isn't there or the node isn't known."""
        place, code = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.uint8)
        asked = np.flatnonzero(known)
        if not self.words.size or not len(asked):
            return place, code
        node = nodes[asked]
        begin, end = self.pointers.get(node), self.pointers.get(node + 1)
        wanted = (node.astype(np.uint64) << np.uint64(32)) | words[asked].astype(np.uint64)
        at = self.words.successor(wanted)
        inside = (at >= begin.astype(np.int64)) & (at < end.astype(np.int64))
        asked, at, wanted = asked[inside], at[inside], wanted[inside]
        same = self.words.get(at) == wanted
        place[asked[same]], code[asked[same]] = at[same], self.codes[at[same]]
        return place, code


def encode(probability: np.ndarray) -> np.ndarray:
    """Probabilities in 8 bits, rounded down so that they never sum to more than before."""
    return np.clip(np.ceil(-np.log10(probability) / STEP - 1e-9) + 1, 1, 255).astype(np.uint8)


#: Probability of each code; 0 stands for none.
DECODED = np.concatenate(([0.0], 10.0 ** (-STEP * np.arange(255))))


def _pieces(chosen: np.ndarray) -> list[np.ndarray]:
    """Places of the chosen entries, a bounded number at a time."""
    places = np.flatnonzero(chosen)
    return [places[at : at + LOOKED_UP] for at in range(0, len(places), LOOKED_UP)]


def _ask_shard(table: pa.Table) -> pa.Table:
    """Build a shard from the training counts of all blocks, then tell each block what is stored about its pairs and triples."""
    letters = [_open(x, *[np.uint32] * 8) for x in table.column("data").to_pylist()]
    sizes = np.array([(len(x[3]), len(x[6])) for x in letters])
    context = np.concatenate([np.repeat(np.cumsum(x[0], dtype=np.uint32), x[2]) for x in letters])
    total = np.concatenate([np.repeat(x[1], x[2]) for x in letters])
    word, count, started, third, third_count = (np.concatenate([x[k] for x in letters]) for k in range(3, 8))
    del letters
    stem = np.repeat(np.arange(len(context)), started)

    seen = count > 0
    keys, which = np.unique((context[seen].astype(np.uint64) << np.uint64(32)) | word[seen], return_inverse=True)
    counts = np.bincount(which, count[seen], len(keys))
    totals = np.zeros(len(keys))
    totals[which] = total[seen]
    first, node = np.unique((keys >> np.uint64(32)).astype(np.uint32), return_inverse=True)

    # A triple of a training text starts with a pair of that text, so that pair is in the trie.
    pair = np.zeros(len(context), np.int64)
    pair[seen] = which
    seen_third = third_count > 0
    triples, which_third = np.unique((pair[stem[seen_third]].astype(np.uint64) << np.uint64(32)) | third[seen_third], return_inverse=True)
    triple_counts = np.bincount(which_third, third_count[seen_third], len(triples))
    above = (triples >> np.uint64(32)).astype(np.int64)
    with tempfile.TemporaryFile() as file:

        def keep(array: np.ndarray) -> np.ndarray:
            if not array.size:
                return array
            at = file.seek(-(-file.seek(0, os.SEEK_END) // 8) * 8)
            file.write(array.tobytes())
            file.flush()
            return np.memmap(file, array.dtype, "r", at, array.shape)

        contexts = EliasFano(first, keep)
        pairs = TrieLevel(node, keys.astype(np.uint32), encode((1 - SMOOTHING) * counts / totals), len(first), keep)
        longer = TrieLevel(above, triples.astype(np.uint32), encode((1 - SMOOTHING) * triple_counts / counts[above]), len(keys), keep)
        # A block knows the places of what it has taught; all else is looked up.
        codes, third_codes = np.zeros(len(context), np.uint8), np.zeros(len(third), np.uint8)
        codes[seen], third_codes[seen_third] = pairs.codes[which], longer.codes[which_third]
        if contexts.size:
            for some in _pieces(~seen):
                number, known = contexts.find(context[some])
                pair[some], codes[some] = pairs.find(number, word[some], known)
            for some in _pieces(~seen_third):
                third_codes[some] = longer.find(pair[stem[some]], third[some], codes[stem[some]] > 0)[1]
        del contexts, pairs, longer
    ends = np.cumsum(sizes, axis=0)
    answers = [_seal(codes[i - n : i], third_codes[j - m : j]) for (i, j), (n, m) in zip(ends, sizes)]
    return table.select(["bucket", "sender"]).append_column("data", pa.array(answers, pa.binary()))


def score_texts(documents: DataFrame, training: Column, *, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """Log10 probability of each text under a model of the texts where ``training`` holds, and the model's tokens.

    One row per input row: ``doc_id``; ``n_tokens``, its words (runs of anything
    but ASCII white space, A-Z in lower case) and one end; ``n_known``, those
    that occur in training; ``base_score`` from single words and ``score`` from
    each word after the two before it. A null text has only its end. Without any training text every
    token is unknown.
    """
    shared_folder(documents.sparkSession)
    blocks = block_count(documents, text, MODEL_BLOCK_BYTES)
    shards = max(1, blocks // BLOCKS_PER_SHARD)
    dealt = documents.select(
        block_of(doc_id, blocks).alias(BLOCK), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )

    learned = dealt.where("training").select("text").mapInArrow(_count_words(shards), LETTERS)
    vocabulary = learned.groupBy("bucket").applyInArrow(_sum_words, VOCABULARY).checkpoint()
    n_train, n_words = (x or 0 for x in vocabulary.agg(F.sum("tokens"), F.sum("distinct")).head())

    def ask_words(key: tuple, table: pa.Table) -> pa.Table:
        words = _Texts(table).words
        return _letters(key[0].as_py(), shards, words, words)

    def told(texts: _Texts, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Count and number of each word of a block."""
        order, _ = _order(_bucket(texts.words, shards), shards)
        total, number = np.empty(len(order), np.int64), np.empty(len(order), np.uint64)
        total[order], number[order] = _open_all(answers.sort_by("bucket").column("data"), np.int64, np.uint32)
        return total, number

    def ask_shards(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _posted(0, np.empty(0, np.int64), [])
        texts = _Texts(table)
        total, number = told(texts, answers)
        phrases = _Phrases(texts, number, shards)
        training = np.repeat(table.column("training").to_numpy().astype(bool), texts.sizes)
        contexts = np.zeros(len(phrases.context), np.uint32)
        contexts[phrases.pair] = np.minimum(total[phrases.before[phrases.paired]], 2**32 - 1)
        return phrases.letters(key[0].as_py(), training, contexts)

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _Texts(table)
        level = answers.column("level").to_numpy()
        total, number = told(texts, answers.filter(pa.array(level == 1)))
        phrases = _Phrases(texts, number, shards)
        single = (total + 0.5) / (n_train + 0.5 * (n_words + 1))
        after_one, after_two = phrases.stored(answers.filter(pa.array(level == 2)), len(texts.word))
        smoothed = after_one + np.where(total[phrases.before] > 0, SMOOTHING, 1.0) * single[texts.word]
        known_pair = np.roll(after_one > 0, 1)
        known_pair[phrases.starts] = False
        smoothed = after_two + np.where(known_pair, SMOOTHING, 1.0) * smoothed
        n = len(table)
        row = np.repeat(np.arange(n), texts.sizes)
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_tokens": pa.array(texts.sizes, pa.int64()),
                "n_known": pa.array(np.bincount(row[total[texts.word] > 0], minlength=n), pa.int64()),
                "base_score": np.bincount(row, np.log10(single)[texts.word], n),
                "score": np.bincount(row, np.log10(smoothed), n),
            }
        )

    asked = dealt.groupBy(BLOCK).applyInArrow(ask_words, LETTERS).groupBy("bucket").cogroup(vocabulary.groupBy("bucket")).applyInArrow(_tell_counts(shards), LETTERS)
    letters = dealt.groupBy(BLOCK).cogroup(asked.groupBy("sender")).applyInArrow(ask_shards, LETTERS)
    # Answers about words (1) and about pairs and triples (2).
    answers = asked.withColumn("level", F.lit(1)).unionByName(letters.groupBy("bucket").applyInArrow(_ask_shard, LETTERS).withColumn("level", F.lit(2)))
    return dealt.groupBy(BLOCK).cogroup(answers.groupBy("sender")).applyInArrow(score, SCORES), n_train
