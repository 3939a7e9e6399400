"""Toxicity scores: the models against a plain version of their formula, and accuracy on texts they have not seen.

All texts are made up of random syllables; the "insults" are two invented stems with random endings.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from seriesrank.llm import toxicity
from tests.llm.conftest import sentence

LABELS = "doc_id bigint, toxic int, text string"


def plain_ratio(ordinary, toxic, word):
    """Log-likelihood ratio of a word from dictionaries of counts, one string at a time."""
    longest, shared, discount = toxicity.LONGEST, toxicity.SHARED, toxicity.DISCOUNT

    def strings(words, length):
        for spelt, n in words.items():
            spelt = f" {spelt} ".encode()
            for end in range(2, len(spelt) + 1):
                yield spelt[max(0, end - length) : end], n

    def counts(words, length):
        own, before = Counter(), defaultdict(set)
        for found, n in strings(words, length):
            own[found] += n
        if length == longest:
            return own
        for found, _ in strings(words, length + 1):
            before[found[-length:]].add(found)
        return {x: n if len(x) < length or x[:1] == b" " else len(before[x]) for x, n in own.items()}

    def chance(words, found, length):
        if length == 0:
            return 1 / 256
        used = ordinary + toxic if length <= shared else words
        shorter = chance(words, found, length - 1)
        found = found[-length:]
        same = [n for x, n in counts(used, length).items() if x[:-1] == found[:-1]]
        if not same:
            return shorter
        return (max(counts(used, length).get(found, 0) - discount, 0) + discount * len(same) * shorter) / sum(same)

    spelt = f" {word} ".encode()
    return sum(
        math.log(chance(toxic, spelt[max(0, end - longest) : end], longest))
        - math.log(chance(ordinary, spelt[max(0, end - longest) : end], longest))
        for end in range(2, len(spelt) + 1)
    )


def test_ratios_match_the_plain_formula():
    ordinary = Counter({"gentle": 3, "river": 2, "a": 5, "rivers": 1})
    toxic = Counter({"grumble": 2, "a": 2, "grumbler": 1, "river": 1})
    tables = []
    for words in (ordinary, toxic):
        seen = toxicity.vocabulary(pa.array([" ".join(words)]))
        order = [" ".join(words).split()[i] for i in range(len(words))]
        keys = {toxicity.vocabulary(pa.array([w])).grams.tobytes(): n for w, n in words.items()}
        number = [keys[seen.grams[seen.gram_words == i].tobytes()] for i in range(len(order))]
        tables.append((seen.grams, np.array(number)[seen.gram_words]))
    grams = np.unique(np.concatenate([g for g, _ in tables]))
    counts = np.array([np.bincount(np.searchsorted(grams, g), n, minlength=grams.size) for g, n in tables])
    model = toxicity.fit_spelling(grams, counts)
    for word in ["grumbling", "river", "a", "rivets", "zebra", "gentler"]:
        words = toxicity.vocabulary(pa.array([word]))
        assert toxicity._string_ratios(words.grams, model).sum() == pytest.approx(plain_ratio(ordinary, toxic, word), rel=1e-5)


def made_up_documents(rng, n):
    rows = []
    for i in range(n):
        words = sentence(rng, rng.randint(20, 200)).split()
        toxic = i % 6 == 0
        for _ in range(rng.randint(3, 6) if toxic else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(["vexomur", "grolquip"]) + sentence(rng, 1))
        rows.append((i, int(toxic), " ".join(words)))
    return rows


def test_unseen_documents_are_told_apart(spark):
    rows = spark.createDataFrame(made_up_documents(random.Random(2), 900), LABELS)
    scored = toxicity.score_documents(rows, rows.where("doc_id < 500")).withColumnRenamed("doc_id", "id")
    unseen = scored.join(rows, scored.id == rows.doc_id).where("doc_id >= 500").collect()
    assert sum(r.predicted == r.toxic for r in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in unseen)


def test_odd_rows_have_scores(spark, docs, texts):
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(20)] + [(None, 1, ""), (3000, 1, ""), (30, None, "")], LABELS)
    found = toxicity.score_documents(docs, labels).collect()
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(str(i) for i, _ in texts)
    without = {r.score for r in found if r.doc_id in (34, 35, 36)}
    assert len(without) == 1


def test_one_kind_of_label_teaches_nothing(spark, docs, no_docs):
    labels = spark.createDataFrame([(i, 0, "x") for i in range(20)], LABELS)
    assert {(r.score, r.predicted) for r in toxicity.score_documents(docs, labels).collect()} == {(0.0, 0)}
    assert toxicity.score_documents(no_docs, labels).collect() == []
