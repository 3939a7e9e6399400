"""Personal data in texts: patterns, and a conditional random field for what the patterns miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They miss values that stand next to each other, since one match then swallows
both, and phone numbers without a country code. The field labels every word by
its shape and its neighbours' shapes: which signs it holds and how many digits.
It is trained from a small labelled table. Its spans are kept where they pass
the checks of their kind and touch no pattern's span.

Odd rows: a null text is empty; repeated rows are searched one by one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesrank.llm import crf
from seriesrank.llm import texts as tx

KINDS = ["email", "ip", "card", "phone"]

# Made-up lines that teach the shapes; each value is marked as [kind value].
LABELLED = """
write to [email ann.lee@mail.example.org] today
[email bo7@example.com] answered
contact [email c_d@sub.example.net] or [phone +44 20 5550 1234] please
[email a.b@example.org] [email k9@mail2.example.com] both bounced
the server [ip 192.0.2.17] was down
from [ip 198.51.100.4] to [ip 203.0.113.250] it took long
[ip 10.0.0.1] [ip 10.20.30.40] were blocked
paid with [card 4000123412341234] last week
[card 4000 1234 1234 1234] was charged
cards [card 4000123412341234] [card 5100432143214321] were lost
[card 5100-4321-4321-4321] expired
call [phone +1 (202) 555-0143] now
[phone (202) 555-0143] is the office
ring [phone 202-555-0143] after noon
phone [phone +1 (202) 555-0143] [ip 192.0.2.17] logged
[ip 192.0.2.17] [phone +1 (202) 555-0143] was shown
[phone +1 (303) 555-0199] [card 4000123412341234] on file
[card 4000123412341234] [phone +1 (303) 555-0199] on file
[phone +1 (303) 555-0199] [phone +1 (202) 555-0143] are old
mail [email bo7@example.com] [phone +1 (303) 555-0199] anytime
in 2019 there were 1200 people and 35 dogs
it cost 19.99 or about 1,250.50 in total
version 2.10.3 replaced 1.4 on 12.05.2020
the meeting is at 10:30 on 2021-03-04 (room 12)
order 123456 has 3 parts (see page 45)
between 1998 and 2004 about 3.5 million came
chapter 7 (1987) covers pages 120-145
token = "04deb85687d33eeaaf9ac699e1188f96" was revoked
follow @someone or @other7 for more
well-known (and simple) words, nothing else here
a plain line of ordinary words without numbers
"""

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive digits give the same matches and never read a long number twice.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _small_parts(ip: str) -> bool:
    parts = [x.lstrip("0") for x in ip.split(".")]
    return len(parts) == 4 and all(len(x) <= 3 and int(x or 0) <= 255 for x in parts)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """The checks that a found value must pass."""
    if kind == "email":
        return True
    if kind == "ip":
        return _small_parts(value)
    digits = _NOT_DIGIT.sub("", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: a domain after ``@`` and all address characters before it."""
    done = 0
    for match in _DOMAIN.finditer(text):
        before = text[done : match.start()]
        start = done + len(before.rstrip(_LOCAL))
        if start < match.start():
            yield start, match.end()
            done = match.end()


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """``(start, index of the kind, end)`` of every valid match, in order."""
    found = [(a, 0, b) for a, b in find_emails(text)] if "@" in text else []
    for i, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), i, m.end()) for m in pattern.finditer(text) if is_valid(KINDS[i], m[0])]
    return sorted(found)


_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_LETTER = tx.ALPHANUMERIC & ~_DIGIT
_SIGNS = {sign: np.arange(256) == ord(sign) for sign in "@.+(-"}
_DIGIT_CLASS = np.digitize(np.arange(40), [1, 3, 5, 8, 11, 14, 20])
FEATURES = 1 << 11


def word_shapes(data: np.ndarray, words: tx.Words) -> np.ndarray:
    """A number below ``FEATURES`` for each word: digits in eight classes, inner dots, signs, letters."""

    def count(marks: np.ndarray) -> np.ndarray:
        sums = np.zeros(marks.size + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[words.ends] - sums[words.starts]

    inner = np.append(tx.ALPHANUMERIC[data[1:]], False) if data.size else np.zeros(0, bool)
    shape = _DIGIT_CLASS[np.minimum(count(_DIGIT[data]), 39)]
    shape = shape * 4 + np.minimum(count(_SIGNS["."][data] & inner), 3)
    for sign in "@+(-":
        shape = shape * 2 + (count(_SIGNS[sign][data] & inner) > 0)
    return shape * 2 + (count(_LETTER[data]) > 0) + 1


def _labelled_sequences(lines: Iterable[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word shapes and labels: 0 none, then for each kind one label for its first word and one for the others."""
    out = []
    for line in lines:
        labels, kind = [], None
        for word in line.split():
            if word.startswith("[") and word[1:] in KINDS:
                kind, first = KINDS.index(word[1:]), True
                continue
            labels.append(0 if kind is None else 1 + 2 * kind + (not first))
            first = False
            if kind is not None and word.endswith("]"):
                kind = None
        plain = re.sub(r"\[(?:email|ip|card|phone) ([^\]]*)\]", r"\1", line)
        data = np.frombuffer(plain.encode(), np.uint8)
        words = tx.find_words(data, np.array([0, data.size]), tx.NOT_SPACE)
        out.append((word_shapes(data, words), np.array(labels)))
    return out


@cache
def trained_field(labelled: str = LABELLED) -> crf.Field:
    """The field for a labelled table, one marked line per row."""
    lines = [x for x in labelled.splitlines() if x.strip()]
    return crf.train(_labelled_sequences(lines), FEATURES + 1, 1 + 2 * len(KINDS))


def _field_spans(field: crf.Field, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(text, start, kind, end)`` of the field's spans, in code points of their text."""
    words = tx.find_words(data, offsets, tx.NOT_SPACE)
    joined = np.ones(words.starts.size + 1, bool)
    joined[words.first] = False
    shapes = np.append(word_shapes(data, words), 0)
    outside = ~joined
    before = np.where(outside[:-1], 0, np.append(0, shapes[:-2])) if words.starts.size else shapes[:0]
    after = np.where(outside[1:], 0, shapes[1:])
    scores = field.before[before] + field.here[shapes[:-1]] + field.after[after]
    labels = crf.decode(field, scores, joined[:-1])
    heads = np.flatnonzero(labels % 2 == 1)
    if not heads.size:
        return
    characters = np.zeros(data.size + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    texts = np.searchsorted(words.first, heads, "right") - 1
    for i, text in zip(heads, texts, strict=True):
        last = i
        while last + 1 < words.first[text + 1] and labels[last + 1] == labels[i] + 1:
            last += 1
        base = characters[offsets[text]]
        yield (
            int(text), int(characters[words.starts[i]] - base), int(labels[i] - 1) // 2,
            int(characters[words.ends[last]] - base),
        )


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and not (text[start].isascii() and (text[start].isalnum() or text[start] in "+(")):
        start += 1
    while start < end and not (text[end - 1].isascii() and text[end - 1].isalnum()):
        end -= 1
    return start, end


def _search(field: crf.Field, texts: pa.Array) -> dict[str, pa.Array]:
    """The result columns for one slice of texts."""
    data, offsets = tx.text_bytes(texts)
    marked = tx.counts_per_text(_DIGIT[data] | _SIGNS["@"][data], offsets)
    base = [find_patterns(texts[i].as_py()) if n else [] for i, n in enumerate(marked)]
    more: dict[int, list[tuple[int, int, int]]] = {}
    for i, start, kind, end in _field_spans(field, data, offsets):
        text = texts[i].as_py()
        start, end = _trimmed(text, start, end)
        value = text[start:end]
        valid = next(find_emails(value), None) == (0, len(value)) if kind == 0 else is_valid(KINDS[kind], value)
        if valid and all(end <= a or b <= start for a, _, b in base[i]):
            more.setdefault(i, []).append((start, kind, end))

    def written(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    digests = [hashlib.sha256(written(x).encode()).hexdigest() for x in base]
    spans = [written(sorted(x + more.get(i, []))) for i, x in enumerate(base)]
    counts = {
        f"n_{name}": pa.array([sum(k == kind for _, k, _ in x) for x in base], pa.int64())
        for kind, name in enumerate(KINDS)
    }
    return {**counts, "base_sha256": pa.array(digests, pa.string()), "spans": pa.array(spans, pa.string())}


def _finder(field: crf.Field):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.text_slices(batches):
            found = _search(field, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.values()], ["doc_id", *found])

    return find


def find_personal_data(docs: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """One row per document: matches of each pattern, their digest, and all spans as ``kind:start:end``."""
    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _finder(trained_field(labelled)), f"doc_id bigint, {counts}, base_sha256 string, spans string"
    )


def mask_spans(text: str, spans: str) -> str:
    """Replace every span by its kind in angle brackets; where spans overlap, the first one counts."""
    parts, done = [], 0
    for kind, start, end in (x.split(":") for x in spans.split(",") if x):
        if int(start) >= done:
            parts += [text[done : int(start)], f"<{kind}>"]
        done = max(done, int(end))
    return "".join([*parts, text[done:]])


def _masker(field: crf.Field):
    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.text_slices(batches):
            spans = _search(field, batch.column("text"))["spans"].to_pylist()
            texts = [t and mask_spans(t, s) for t, s in zip(batch.column("text").to_pylist(), spans, strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return mask


def mask_personal_data(docs: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """The documents with all their columns; each found span of a text is replaced by its kind."""
    return docs.mapInArrow(_masker(trained_field(labelled)), docs.schema)
