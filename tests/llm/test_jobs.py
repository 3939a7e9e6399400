"""The digests that ready jobs report, against plain computations over small made-up tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seriesrank.llm import jobs
from seriesrank.llm.token_ids import default_tokenizer
from tests.llm.conftest import PASSAGE

REPEATED = "A made-up passage of more than fifty bytes, which several documents hold in the middle."
TEXTS = {
    3: f"First words. {REPEATED} Other words é end.",
    1: f"{REPEATED} {PASSAGE}",
    2: f"{PASSAGE.upper()}! {REPEATED}",
    7: None,
    5: "",
    9: f"short, {REPEATED}{REPEATED}",
    12: "one two three four five six seven eight nine ten eleven " * 300,
}
ITEMS = {21: PASSAGE, 3: "three four five", 100: "not found anywhere", 4: None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    docs = [(i, text, f"host{i % 2}") for i, text in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").write.parquet(f"{path}/documents.parquet")
    items = spark.createDataFrame(list(ITEMS.items()), "item_id bigint, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in TEXTS.items()}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_the_rest_of_repeated_documents(spark, folder):
    rows = {r.doc_id: r for r in jobs.document_repeats(spark, folder).collect()}
    seen: set[bytes] = set()
    for i in sorted(TEXTS):
        raw = (TEXTS[i] or "").encode()
        strings = [raw[p : p + 50] for p in range(len(raw) - 49)]
        gone = {k for p, string in enumerate(strings) if string in seen for k in range(p, p + 50)}
        seen.update(strings)
        kept = bytes(x for k, x in enumerate(raw) if k not in gone)
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(raw), len(gone))
        assert rows[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_the_benchmark_items_of_documents(spark, folder):
    def words(text: str | None) -> list[str]:
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())

    for row in jobs.document_contamination(spark, folder).collect():
        text = f" {' '.join(words(TEXTS[row.doc_id]))} "
        found = []
        for item, content in ITEMS.items():
            own = words(content)
            windows = [own[i : i + 10] for i in range(max(len(own) - 9, 1))] if own else []
            if any(f" {' '.join(window)} " in text for window in windows):
                found.append(str(item))
        assert row.n_items == len(found) and row.contaminated == bool(found)
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_the_token_files_hold_the_tokenizers_ids(spark, folder, token_ids):
    rows = {r.doc_id: r for r in jobs.document_token_files(spark, folder).collect()}
    start = 0
    for i in sorted(TEXTS):
        ids = [*token_ids[i], 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)


def test_the_pieces_of_sequences_hold_every_token_once(spark, folder, token_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.document_sequences(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == TEXTS.keys()
    for i, own in pieces.items():
        ids, at = [*token_ids[i], 1], 0
        for row in sorted(own, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == checksum(ids[row.start : at])
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048
