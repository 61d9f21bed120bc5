"""The document jobs against brute force, on made-up texts with nulls, blanks, repeats and odd characters."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm import decontamination, exchange, fingerprints, jaccard_join, language, ngram_model, packing, repeats, token_counts
from shelfline.llm.elias_fano import EliasFano
from shelfline.llm.tokens import tokenizer_path

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _made_up_texts() -> list[tuple[int, str | None]]:
    """Random words with copies, near copies and shared passages."""
    draw = random.Random(5)
    words = ["the", "Of", "été", "x\x00y", "naïve,", "a b", *(f"w{k}" for k in range(300))]
    texts: list[str | None] = [" ".join(draw.choice(words) for _ in range(draw.choice((3, 20, 150, 400)))) for _ in range(40)]
    texts += texts[:6]
    texts += [" ".join(t.split(" ")[:-1] + ["changed"]) for t in texts[6:12]]
    texts += [texts[k] + "\n\t" + texts[k + 1] for k in range(12, 18)]
    texts += [None, "", "  \n", "one", "one two", "one two", "word " * 3000]
    return [(k * 3 - 20, t) for k, t in enumerate(texts)]


TEXTS = _made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    # n_words also names a column that some jobs add.
    return spark.createDataFrame([(i, t, "kept") for i, t in TEXTS], "doc_id long, text string, n_words string").repartition(5)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 10_000)


def test_elias_fano_finds_what_binary_search_finds():
    draw = np.random.default_rng(0)
    for size, top in ((0, 9), (1, 1), (1, 2**40), (10, 12), (900, 2**50), (900, 1000)):
        values = np.sort(draw.integers(0, top, size, dtype=np.uint64))
        wanted = np.concatenate([draw.integers(0, top + 5, 500, dtype=np.uint64), values, values + np.uint64(1)])
        packed = EliasFano(values)
        assert (packed.successor(wanted) == np.searchsorted(values, wanted)).all()
        assert (packed.get(np.arange(size)) == values).all()


def test_model_scores(documents):
    def tokens(text):
        return [*SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    learned = [tokens(t) for i, t in TEXTS if i % 2]
    single = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([None, *t], t))
    triples = Counter(p for t in learned for p in zip([None, *t], t, t[1:]))
    total, distinct = sum(single.values()), len(single)
    scored, n_train = ngram_model.score_texts(documents, F.col("doc_id") % 2 != 0)
    rows = {r.doc_id: r for r in scored.collect()}
    assert n_train == total and len(rows) == len(TEXTS)

    def base(w):
        return (single[w] + 0.5) / (total + 0.5 * (distinct + 1))

    for i, text in TEXTS:
        own, row = tokens(text), rows[i]
        assert (row.n_tokens, row.n_known) == (len(own), sum(single[w] > 0 for w in own))
        assert math.isclose(row.base_score, sum(math.log10(base(w)) for w in own), rel_tol=1e-9)
        after_one = [0.3 * pairs[v, w] / single[v] + 0.7 * base(w) if single[v] else base(w) for v, w in zip([None, *own], own)]
        after_two = [0.3 * triples[u, v, w] / pairs[u, v] + 0.7 * p if pairs[u, v] else p for u, v, w, p in zip([None, *own], own, own[1:], after_one[1:])]
        exact = sum(map(math.log10, [after_one[0], *after_two]))
        assert exact - 0.041 * len(own) <= row.score <= exact + 1e-6  # stored in steps of 0.04, rounded down


def test_model_knows_longer_wording(spark):
    # Made-up texts: all word pairs of the last two are known, but only the first of them repeats a known triple.
    texts = ["a b c", "d b e", "a b c", "d b e", "a b c", "a b e"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ngram_model.score_texts(table, F.col("doc_id") < 4)[0].collect()}
    assert scores[4] > scores[5] + 0.1


def test_model_scores_do_not_depend_on_blocks(documents, monkeypatch):
    def scores():
        return {r.doc_id: (r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in ngram_model.score_texts(documents, F.col("doc_id") % 2 != 0)[0].collect()}

    whole = scores()
    monkeypatch.setattr(ngram_model, "MODEL_BLOCK_BYTES", 1000)
    assert scores() == whole


def test_model_letters_are_smaller_than_their_texts():
    # Made-up words, a few of them frequent, as in any text.
    ranks = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    text = " ".join(f"word{r}" for r in ranks)
    texts = ngram_model._Texts(pa.table({"text": [text]}))
    words, count = np.unique(texts.word, return_counts=True)
    number = np.empty(len(words), np.uint64)
    number[np.argsort(-count)] = np.arange(len(words)) + 1
    phrases = ngram_model._Phrases(texts, number, 4)
    letters = phrases.letters(0, np.ones(len(texts.word), bool), np.ones(len(phrases.context), np.uint32))
    assert sum(map(len, letters.column("data").to_pylist())) < len(text)


def test_repeated_passages(documents):
    first: dict[tuple, int] = {}
    for i, text in sorted(TEXTS):
        own = SPACED.findall(text or "")
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    rows = {r.doc_id: r for r in repeats.remove_repeated_passages(documents).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in TEXTS:
        own = SPACED.findall(text or "")
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(own), len(gone))
        assert rows[i].kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


@pytest.mark.parametrize("tile", [2_500, 2])
def test_near_duplicate_classes(documents, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile)
    sets = {}
    for i, text in TEXTS:
        own = SPACED.findall(text or "")
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    for row in jaccard_join.near_duplicate_classes(documents).collect():
        group, edge = {row.doc_id}, {row.doc_id}
        while edge := {j for i in edge for j in near[i]} - group:
            group |= edge
        assert (row.duplicate_class, row.n_links) == (min(group), len(near[row.doc_id]))


def test_benchmark_passages(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    long = next(t for _, t in TEXTS if t and len(t) > 1000)
    items = [("7", " ".join(long.split(" ")[20:50])), ("10", "one two"), ("8", "never seen words here"), ("9", None), ("6", " ,;"), ("10", "one two")]
    items += [(str(k), TEXTS[k][1]) for k in range(20, 26)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    marked = decontamination.mark_benchmark_passages(documents, spark.createDataFrame(items, "item_id string, text string"))
    rows = {r.doc_id: r for r in marked.withColumn("n_hit", decontamination.hit_words()).collect()}
    for i, text in TEXTS:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            phrase = words(item)
            size = min(13, len(phrase))
            wanted = {tuple(phrase[k : k + size]) for k in range(len(phrase) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in wanted:
                    hit |= set(range(k, k + size))
                    names.add(name)
        assert (rows[i].n_words, rows[i].n_hit, rows[i].benchmark_items) == (len(own), len(hit), sorted(names))
    none = decontamination.mark_benchmark_passages(documents, spark.createDataFrame([], "item_id string, text string"))
    assert none.where("size(benchmark_items) > 0").isEmpty()


def test_fingerprints_add_up_and_tell_edits(spark, documents):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(documents).collect()}
    ordered = sorted((i, t or "") for i, t in TEXTS)
    for k, (i, text) in enumerate(ordered):
        following, half = ordered[(k + 1) % len(ordered)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert len({rows[i].fingerprint for i, _ in ordered}) == len({t for _, t in ordered})
    parts = spark.createDataFrame([("both", "a b\nc"), ("turned", "c\na b"), ("one", "a b"), ("other", "c"), ("mixed", "a c\nb")], "k string, t string")
    v = fingerprints.add_fingerprints(parts, ["k"], "t").groupBy().pivot("k").agg(F.first("vector"))
    row = v.select("*", fingerprints.combine(v.one, v.other).alias("added"), fingerprints.combine(v.both, v.other, -1).alias("less")).head()
    assert row.both == row.turned == row.added != row.mixed
    assert row.less == row.one
    # likeness of stored fingerprints, combined ones included
    same, other = v.select(fingerprints.likeness(fingerprints.combine(v.one, v.other), v.turned), fingerprints.likeness(v.one, v.other)).head()
    assert same == 1 and other < 0.5


def test_likeness_follows_the_shared_wording(spark):
    draw = random.Random(8)
    words = [f"w{draw.randrange(5000)}" for _ in range(2000)]
    texts = [" ".join(words[:keep] + [f"x{draw.randrange(5000)}" for _ in range(2000 - keep)]) for keep in (2000, 1500, 1000, 0)]
    v = fingerprints.add_fingerprints(spark.createDataFrame(list(enumerate(texts)), "k int, t string"), ["k"], "t")
    whole = v.where("k = 0").select(F.col("vector").alias("whole"))
    near = {r.k: r.near for r in v.join(whole).select("k", fingerprints.likeness(F.col("whole"), F.col("vector")).alias("near")).collect()}
    assert near[0] == 1 and all(abs(near[k] - share) < 0.25 for k, share in ((1, 0.75), (2, 0.5), (3, 0.0)))


def test_texts_that_share_an_id_or_have_none_keep_their_rows(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (None, "d"), (None, "d"), (None, None), (2, "e")]
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "2", "None", "None", "None"]
    assert len({r.fingerprint for r in found}) == 6


def test_languages_of_held_out_texts(spark):
    stems = {"aa": "bado ketu limo", "bb": "schra pfeng ungst", "cc": "éatou quillè ançois"}  # made-up languages
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choice(s.split()) + draw.choice(s.split())[:3] for _ in range(12)), lang) for k in range(60) for lang, s in stems.items()]
    table = spark.createDataFrame([*rows, (1, None, "aa"), (2, "text", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(table.where("doc_id < 40"))
    told = language.identify_languages(table.where("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in told)
    odd = language.identify_languages(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model).collect()
    assert {(r.lang_pred, r.lang_score) for r in odd} == {("und", 0.0)}
    untrained = language.identify_languages(table, language.train_language_model(table.where("false")))
    assert untrained.where("lang_pred != 'und'").isEmpty()


def test_languages_of_long_texts_are_learned(spark):
    # made-up languages; one has only texts longer than what is learned from each
    rows = [(k, "bado ketu limo " * 5, "aa") for k in range(5)] + [(k, "schra pfeng ungst " * 2000, "bb") for k in range(5, 10)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    told = language.identify_languages(spark.createDataFrame([("ketu bado",), ("pfeng schra",)], "text string"), model).collect()
    assert [r.lang_pred for r in sorted(told, key=lambda r: r.text)] == ["aa", "bb"]


def test_near_duplicates_with_shared_or_missing_ids(spark):
    def text(name, end="end"):
        return " ".join([*(f"{name}{k}" for k in range(60)), end])

    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("c", "other")), (1, text("d")), (3, text("b", "other"))]
    table = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    assert len(kept) == 4 and set(kept) == {(None, text("a")), (1, text("c")), (1, text("d")), (3, text("b", "other"))}


def test_chunked_token_counts_equal_whole_ones(documents):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, path).collect()}
    assert counted == {i: (len((t or "").encode()), len(whole.encode(t or ""))) for i, t in TEXTS}
    chunked, draw = token_counts.PieceCounter(path, chunk=60, overlap=4), random.Random(2)
    parts = ["the ", "a", " ", "   ", "é", "🙂", "\n", "x" * 70, " " * 80, "ation", "<s>", "▁", "①"]
    for _ in range(500):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 150)))
        assert chunked.count(text) == len(whole.encode(text))


def test_packing_keeps_every_token_once(spark, documents):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    packed = packing.pack_sequences(packing.cut_into_pieces(documents, path), group=15).toPandas()
    for i, text in TEXTS:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        own = packed[packed.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 2048).all()
        for piece in own.itertuples():
            part = np.array(ids[piece.start : piece.start + piece.length], "<u4")
            assert zlib.crc32(part.tobytes()) == piece.ids_crc32
    packed = packed.sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert packed.sequence_id.nunique() <= packed.length.sum() / 2048 * 1.2 + 1


@pytest.mark.parametrize(("low", "high"), [(900, 1400), (20, 2048), (1025, 1100)])
def test_packing_in_groups_is_nearly_as_tight_as_at_once(spark, low, high):
    draw = np.random.default_rng(0)
    sizes = draw.integers(low, high, 6000)
    rows = [(k, 0, 0, int(n), 0) for k, n in enumerate(sizes)]
    pieces = spark.createDataFrame(rows, packing.PIECES)
    packed = packing.pack_sequences(pieces, group=1000).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("pieces")).toPandas()
    assert packed.pieces.sum() == 6000 and packed.n.sum() == sizes.sum() and packed.n.max() <= 2048
    assert len(packed) <= (packing.best_fit(sizes, 2048)[0].max() + 1) * 1.015 + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeated_passages(none).isEmpty()
    assert jaccard_join.near_duplicate_classes(none).isEmpty()
    assert ngram_model.score_texts(none, F.lit(True))[0].isEmpty()
    assert fingerprints.compare_with_edits(none).isEmpty()
    assert packing.pack_sequences(packing.cut_into_pieces(none, tokenizer_path("byte_bpe_50k.json"))).isEmpty()
