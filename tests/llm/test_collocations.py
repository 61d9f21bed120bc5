"""Phrase mining against a plain count of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfline.llm import collocations


def _expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rated = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            longer = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not any(100 * b >= 80 * a for b in longer):
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def _made_up_rows():
    draw = random.Random(3)
    common = ["new", "York", "été", "of", "the", "x\x00y", "a-b", "NEW", " z"]
    marks = [" ", " ", " ", "\t", "  ", ", ", ". ", "\n", "\x0b", "!"]
    rows = []
    for k in range(120):
        words = [draw.choice(common if draw.random() < 0.8 else [f"w{draw.randrange(400)}"]) for _ in range(draw.choice((1, 30, 90)))]
        text = "".join(w + draw.choice(marks) for w in words)
        rows.append((text + " in the new york times " * (k % 3), ["en", "fr", None, "und"][k % 4]))
    return rows + rows[:5] + [(None, "en"), ("", "fr"), (" .\n", "de"), ("ha " * 2000, "de")]


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_a_plain_count(spark, top):
    rows = _made_up_rows()
    documents = spark.createDataFrame([(t, l, 1) for t, l in rows], "text string, lang string, n int").repartition(4)
    found = collocations.mine_collocations(documents, least=5, top=top)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 5, top)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    rows = _made_up_rows()
    documents = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(collocations, "FILTER_BITS", 15)
    monkeypatch.setattr(collocations, "frequent_runs", lambda *_: collocations.np.full(4096, 255, "uint8"))
    assert sorted(tuple(r) for r in collocations.mine_collocations(documents, least=5).collect()) == _expected(rows, 5, 2000)


def test_counts_beyond_64_bits_are_exact(spark):
    a = 6_000_000_000_000_000  # two million times this passes 64 bits
    counts = spark.createDataFrame([("en", 0, "", 9 * a), ("en", 1, "x", a + 1), ("en", 1, "y", a + 2), ("en", 2, "x y", a)], "lang string, size int, phrase string, f long")
    (row,) = collocations.rank_collocations(counts).collect()
    assert (row.l, row.r, row.n, row.score) == (a + 1, a + 2, 9 * a, 2_000_000 * a // (2 * a + 3))


def test_no_documents(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
