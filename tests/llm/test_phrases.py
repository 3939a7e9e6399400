"""Phrases against counting every phrase one by one, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from seriesrank.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n bigint, word string, key int"


def plain_phrases(rows, fewest, top):
    found = []
    by_lang = defaultdict(list)
    for _, text, lang in rows:
        by_lang[lang or "und"].append(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    for lang, texts in by_lang.items():
        f = Counter()
        for text in texts:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        long_ones = [(p, a) for p, a in f.items() if len(p) == 3 and a >= fewest]
        rated = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < fewest:
                continue
            if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in long_ones):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rated.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(4)
    words = ["the", "of", "Harbour", "élan", "tea", "new", "york", "city", "|", "a\x00b", "ﬁn", "𝔸x"]
    rows = []
    for i in range(300):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += rng.choice(["New York City", "tea Of", *words, "the the the"]) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"])
        rows.append((i, text, rng.choice(["en", "fr", None])))
    return [*rows, (None, None, "en"), (1, "", "xx"), (2, "  " * 5000, "en"), (2, "  " * 5000, "en")]


@pytest.mark.parametrize("group_words", [phrases.GROUP_WORDS, 300, 40])
def test_phrases_match_counting_every_phrase(spark, group_words):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 5, "x", 1) for row in rows], SCHEMA).repartition(5)
    for top in (7, 5000):
        got = phrases.mine_phrases(docs, fewest=10, top=top, group_words=group_words).collect()
        assert sorted(tuple(r) for r in got) == plain_phrases(rows, 10, top)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
