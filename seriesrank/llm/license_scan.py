"""Licence notices in texts: phrases found by an Aho-Corasick automaton, expressions evaluated by precedence.

A text is reduced to its words (ASCII letters in lower case, digits, and all
characters outside ASCII) joined by single spaces. One automaton finds every
notice phrase where its words stand consecutively, and the identifier tag.
After a tag, the licence expression is read from the original text and
evaluated with a shunting-yard parser: ``with`` binds closest, then ``and``,
then ``or``.

``score`` says how freely a text may be reused: 1 for permissive licences down
to 0 where a notice forbids it or none is found. ``or`` offers a choice and
takes the best part, ``and`` binds to the worst, and separate notices all apply.

Odd rows: a null text is empty; a malformed expression gives its licence names
but the score 0; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesrank.llm import texts as tx

# Notice phrases, as words, with their labels. The base phrases come first.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely a text under a licence may be reused, by the start of the label; the longest start counts.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "bsl": 1.0, "cc0": 1.0, "public-domain": 1.0,
    "unlicense": 1.0, "zlib": 1.0, "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "cc-by-nd": 0.1, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.5

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TAG_TEXT = re.compile(r"spdx[^0-9a-z\x80-\U0010ffff]+license[^0-9a-z\x80-\U0010ffff]+identifier[ \t]*:([^\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_SPACED = np.where(tx.ALPHANUMERIC, tx.LOWER, 32).astype(np.uint8).tobytes()


def freedom(label: str) -> float:
    """The entry of ``FREEDOM`` for the longest start of ``label``."""
    starts = [x for x in FREEDOM if label.startswith(x)]
    return FREEDOM[max(starts, key=len)] if starts else UNKNOWN


def evaluate(expression: str) -> tuple[list[str], float]:
    """The licence names of an expression and its freedom; reading ends where the expression does."""
    names: list[str] = []
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        if operator == "(":
            raise ValueError("open parenthesis")
        right, left = values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": left}[operator])

    expects_name, after_with = True, False
    try:
        for token in _TOKEN.findall(expression):
            word = token.lower()
            if expects_name and token == "(":
                operators.append(token)
            elif expects_name and token != ")" and word not in PRECEDENCE:
                values.append(freedom(word))
                names += [] if after_with else [word.rstrip(".")]
                expects_name = after_with = False
            elif not expects_name and token == ")" and "(" in operators:
                while operators[-1] != "(":
                    apply()
                operators.pop()
            elif not expects_name and word in PRECEDENCE:
                while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[word]:
                    apply()
                operators.append(word)
                expects_name, after_with = True, word == "with"
            else:
                break
        while operators:
            apply()
        return names, values[0] if values and not expects_name else 0.0
    except (IndexError, ValueError):
        return names, 0.0


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**BASE_PHRASES, **MORE_PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> dict:
    """Notices, labels and score of one text."""
    words = text.encode().translate(_SPACED).split()
    places = [
        (end, phrase, label)
        for end, (phrase, label) in automaton.iter(f" {b' '.join(words).decode('latin-1')} ")
    ]
    base = [(end, phrase, label) for end, phrase, label in places if phrase in BASE_PHRASES]
    out = {
        "n_words": len(words), "n_base": len(base), "first_word": None, "last_word": None,
        "base_labels": ",".join(sorted({x[2] for x in base})), "labels": "", "score": 0.0, "expressions": [],
    }
    if not places:
        return out
    if base:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [int(np.searchsorted(ends, end)) - phrase.count(" ") for end, phrase, _ in base]
        out["first_word"], out["last_word"] = min(starts), max(starts)
    labels = {label for _, _, label in places if label}
    most_special = [x for x in labels if not any(y.startswith(f"{x}-") for y in labels)]
    scores = [freedom(x) for x in most_special]
    if any(phrase == TAG for _, phrase, _ in places):
        for expression in _TAG_TEXT.findall(text):
            names, score = evaluate(expression)
            labels.update(names)
            scores.append(score)
            out["expressions"].append(expression.strip())
    out["labels"], out["score"] = ",".join(sorted(labels)), min(scores, default=0.0)
    return out


_FOUND = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, expressions array<string>"
)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    names = [x.split()[0] for x in _FOUND.split(", ")]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string())]
    for batch in tx.text_slices(batches):
        rows = [scan_text(text or "", automaton) for text in batch.column("text").to_pylist()]
        columns = [pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its licence notices: counts, places, labels, score, tagged expressions."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _scan, f"doc_id bigint, {_FOUND}"
    )
