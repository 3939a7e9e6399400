"""Personal data against plain patterns, and on lines that the trained field has never seen; all values are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from seriesrank.llm import jobs
from seriesrank.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[str]:
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": all(int(x) <= 255 for x in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits or "1"),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((match.start(), place, f"{kind}:{match.start()}:{match.end()}"))
    return [span for _, _, span in sorted(found)]


def made_up_lines(n: int) -> list[tuple[str, set[str]]]:
    """Lines crowded with personal data, dates, years and amounts, and the spans that are personal data."""
    rng = random.Random(11)

    def digits(k: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(k))

    def word() -> str:
        return "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        start = "4" + digits(14)
        return next(start + last for last in "0123456789" if luhn(start + last))

    def phone() -> str:
        local = rng.choice([f"({digits(3)}) ", f"{digits(3)}-"]) + f"{digits(3)}-{digits(4)}"
        return rng.choice([local, f"+1 {local}", f"+49 {digits(2)} {digits(4)} {digits(4)}"])

    private = {
        "email": lambda: f"{word()}.{word()}@{word()}.example.org",
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": card,
        "phone": phone,
    }
    others = [word] * 4 + [
        lambda: digits(4),
        lambda: f"{digits(2)}.{digits(2)}",
        lambda: f"({digits(4)})",
        lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
    ]
    lines = []
    for _ in range(n):
        text, spans = "", set()
        for _ in range(rng.randint(4, 14)):
            if rng.random() < 0.25:
                kind = rng.choice(list(private))
                value = private[kind]()
                spans.add(f"{kind}:{len(text)}:{len(text) + len(value)}")
            else:
                value = rng.choice(others)()
            text += value + " "
        lines.append((text, spans))
    return lines


@pytest.fixture(scope="module")
def lines():
    return made_up_lines(1500)


def test_the_field_finds_what_patterns_miss_in_unseen_lines(spark, lines):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(lines)], "doc_id bigint, text string")
    found = {r.doc_id: set(r.spans.split(",")) - {""} for r in find_personal_data(docs).collect()}
    total = sum(len(spans) for _, spans in lines)
    right = sum(len(found[i] & spans) for i, (_, spans) in enumerate(lines))
    by_pattern = sum(len(set(plain_spans(text)) & spans) for text, spans in lines)
    assert right / sum(map(len, found.values())) > 0.9
    assert right / total > 0.85 and right > 1.2 * by_pattern


def test_the_job_reports_exactly_the_plain_matches(spark, lines, texts, tmp_path):
    rows = [*enumerate(text for text, _ in lines), (9001, "é 1.2.3.4.5.6.7.8 a@b.c@d.e +1 2 3"), (9002, None)]
    rows += [(10_000 + i, text) for i, (_, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in jobs.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        spans, row = plain_spans(text or ""), got[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(x.startswith(kind) for x in spans) for kind in PATTERNS
        ]
        assert set(spans) <= set(row.spans.split(",")) or not spans
