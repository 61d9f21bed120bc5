"""License detection against a plain word search, and on typical license lines."""

from __future__ import annotations

import random
import re

import pytest

from shelfline.llm import licenses, queries


def test_rules_are_well_formed():
    rules = [rule for behind in licenses.compiled_rules().values() for rule in behind]
    assert len(rules) > 200 and len({order for order, *_ in rules}) == len(rules)
    assert all(re.fullmatch(r"[a-z0-9.-]+", label) and 0 < certainty <= 1 for _, label, certainty, _ in rules)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0 (the \"License\")", ["apache-2.0"]),
        ("SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-later"]),
        ("This is covered by the GNU Lesser General Public License v2.1.", ["lgpl-2.1"]),
        ("GNU General Public License", ["gpl"]),
        ("see https://creativecommons.org/licenses/by-sa/4.0/ for more", ["cc-by-sa-4.0"]),
        ("CC BY-NC 4.0, and elsewhere CC-BY", ["cc-by-nc-4.0", "cc-by"]),
        ("The MIT License (MIT)\n\nCopyright (c) 2019 A. Person", ["mit", "copyright-notice"]),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
        ("© 2021 Ejemplo. Todos los derechos reservados.", ["copyright-notice", "reserved"]),
        ("Vermit licensees go to summit licensing", []),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted", ["bsd"]),
    ],
)
def test_typical_lines(text, labels):
    words = text.encode().translate(licenses._PLAIN).split()
    assert [found["label"] for found in licenses.find_licenses(b" ".join(words))] == labels


def test_a_detection_inside_a_higher_one_is_left_out():
    (found,) = licenses.find_licenses(b"a b gnu affero general public license version 3 or later")
    assert found == {"label": "agpl-3.0", "begin": 2, "end": 11, "certainty": 0.8}


def test_counts_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(4)
    parts = ["CC", "by", "cc", "By", "general", "Public", "license", "ALL", "rights", "reserved", "été", "mit"]
    marks = [" ", "-", "\n", ", ", "\x00", "'", "é"]
    texts = ["".join(draw.choice(parts) + draw.choice(marks) for _ in range(n)) for n in (1, 5, 60, 60, 400, 9000) * 6]
    texts += [None, "", " .", "cc by", "cc by cc by", "all rights reserved " * 500]
    spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.license_scans(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        row, at, labels = rows[k], [i for i, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(","))
        assert row.labels == ",".join(sorted(set(row.labels.split(",")))) and 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "text string")).isEmpty()
