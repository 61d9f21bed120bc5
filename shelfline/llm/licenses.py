"""Detect licenses and rights notices in texts with ordered signature rules.

Each rule is a regular expression behind a keyword: it only runs on texts that
hold the keyword, so most texts meet no expression at all. Where detections
overlap, one that lies within another of a rule higher up is left out, so a
"GNU Lesser General Public License" is not reported as a GPL too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .license_rules import RULES
from .words import ALNUM, slices

#: Phrases that are always reported, wherever their words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

N_WORDS, PHRASES_FOUND, LICENSES = "n_words", "phrases_found", "licenses"
_PHRASE = pa.struct([("label", pa.string()), ("word", pa.int64())])
_LICENSE = pa.struct([("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("certainty", pa.float64())])
_ADDED = f"{N_WORDS} long, {PHRASES_FOUND} array<struct<label:string,word:long>>, {LICENSES} array<struct<label:string,begin:long,end:long,certainty:double>>"
#: Separators become blanks, and A-Z lower case.
_PLAIN = bytes(np.where(ALNUM == 0, 32, ALNUM).astype(np.uint8))


@cache
def compiled_rules() -> dict[bytes, list[tuple[int, str, float, re.Pattern]]]:
    """The rules behind each keyword: place in the order, label, certainty and expression."""
    behind: dict[bytes, list] = {}
    lines = ((line, certainty) for table, certainty in RULES for line in table.strip().splitlines())
    for order, (line, certainty) in enumerate(lines):
        label, keyword, pattern = re.split(r"\s*\|\s*", line.strip(), maxsplit=2)
        pattern = pattern.replace(" ~", "(?: version| v)? v?")
        whole_words = re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")
        behind.setdefault(keyword.encode(), []).append((order, label, certainty, whole_words))
    return behind


def word_numbers(text: bytes, places: list[int]) -> list[int]:
    """The number of the word at each place, for places in ascending order."""
    numbers, number, before = [], 0, 0
    for place in places:
        number += text.count(b" ", before, place)
        numbers.append(number)
        before = place
    return numbers


def find_phrases(text: bytes) -> list[dict]:
    """Every place of the fixed phrases in a text of words joined by blanks."""
    padded, found = b" " + text + b" ", []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        places, at = [], padded.find(sought)
        while at >= 0:
            places.append(at)
            at = padded.find(sought, at + 1)
        found += [{"label": label, "word": word} for word in word_numbers(padded, places)]
    return found


def find_licenses(text: bytes) -> list[dict]:
    """Detections in a text of words joined by blanks, without those inside one of a higher rule."""
    hits = [
        (m.start(), -m.end(), order, label, certainty)
        for keyword, rules in compiled_rules().items()
        if keyword in text
        for order, label, certainty, pattern in rules
        for m in pattern.finditer(text)
    ]
    kept, reaching = [], []  # detections that reach beyond the current place
    for start, end, order, label, certainty in sorted(hits):
        reaching = [(e, o) for e, o in reaching if e > start]
        if not any(e >= -end and o < order for e, o in reaching):
            kept.append((label, start, -end, certainty))
        reaching.append((-end, order))
    begins = word_numbers(text, [start for _, start, _, _ in kept])
    return [
        {"label": label, "begin": begin, "end": begin + text.count(b" ", start, end) + 1, "certainty": certainty}
        for begin, (label, start, end, certainty) in zip(begins, kept)
    ]


def scan_licenses(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Add to each document the licenses and rights notices that its whole text names.

    New columns: ``n_words``; ``phrases_found``, every place of the ``PHRASES``
    (label and number of the first word, from 0); and ``licenses``, the
    detections of the rules (label, words [begin, end) and certainty). Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower
    case. A null or empty text has no words and empty lists. Input columns of
    these names are replaced; all others, and repeated rows, stay.
    """
    columns = documents.drop(N_WORDS, PHRASES_FOUND, LICENSES)
    schema = T.StructType([*columns.schema.fields, *T.StructType.fromDDL(_ADDED).fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                counts, phrases, licenses = [], [], []
                for value in part.column(text).cast(pa.large_binary()):
                    words = (value.as_py() or b"").translate(_PLAIN).split()
                    plain = b" ".join(words)
                    counts.append(len(words))
                    phrases.append(find_phrases(plain))
                    licenses.append(find_licenses(plain))
                added = [pa.array(counts, pa.int64()), pa.array(phrases, pa.list_(_PHRASE)), pa.array(licenses, pa.list_(_LICENSE))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, N_WORDS, PHRASES_FOUND, LICENSES])

    return columns.mapInArrow(scan, schema)
