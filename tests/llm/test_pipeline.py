"""All stages from documents to packed sequences, and rows with odd ids and column names; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from shelfline.llm import jaccard_join, page_text, repeats


def _text(draw: random.Random, syllables: str, n: int) -> str:
    return " ".join("".join(draw.choice(syllables.split()) for _ in range(3)) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(3)
    spoken = {"xx": "ba ke lo mi nu sa", "yy": "tsch rund zwei korb pfau gneis"}
    rows = [(k, _text(draw, spoken[lang], 60), lang) for k, lang in enumerate(["xx", "yy"] * 30)]
    own, item = _text(draw, spoken["xx"], 40), _text(draw, spoken["yy"], 20)
    rows += [
        (100, rows[0][1] + " more", "xx"),
        (101, own + " " + " ".join(rows[2][1].split()[:20]), "xx"),
        (102, _text(draw, spoken["yy"], 30) + " " + item, "yy"),
        (103, "12345 67890 !!!", "xx"),
    ]
    documents = spark.createDataFrame([(i, t, lang, "site", len(t)) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = {i for i, _, _ in rows}
    docs = documents
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], (103, 100, None, 102)):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left -= {gone}
        assert docs.columns == documents.columns, name
        assert sorted(r.doc_id for r in docs.collect()) == sorted(left), name
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert texts == {i: (own if i == 101 else t, len(own if i == 101 else t)) for i, t, _ in rows if i in left}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == left
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_near_copies_are_linked_without_ids_or_with_shared_ones(spark):
    draw = random.Random(4)
    first, second = (_text(draw, "ba ke lo mi nu sa", 80) for _ in range(2))
    rows = [(None, first), (None, first + " more"), (7, second), (7, second + " more"), (7, "something else"), (3, first + " again")]
    found = jaccard_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    links = sorted((r[jaccard_join.CLASS], r[jaccard_join.LINKS]) for r in found)
    assert links == [(3, 2), (3, 2), (3, 2), (7, 0), (7, 1), (7, 1)]


def test_input_columns_may_have_the_names_of_helper_columns(spark):
    rows = [(1, "a b", "mine"), (2, "c", "yours")]
    left = repeats.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, TEXT_BLOCK string"))
    assert sorted((r.doc_id, r.TEXT_BLOCK) for r in left.collect()) == [(1, "mine"), (2, "yours")]
    pages = spark.createDataFrame([("http://a.example/1", "<p>Hello there</p>", "own", "cut", "h")], "url string, html string, page_host string, cut_nodes string, host string")
    page = page_text.extract_text(pages).first()
    assert (page.text, page.page_host, page.cut_nodes, page.host) == ("Hello there", "own", "cut", "h")
