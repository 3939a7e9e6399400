"""Each operator against a brute-force version or an exact round trip, on made-up documents."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from seriesrank.llm import (
    benchmark_search,
    jaccard_join,
    license_scan,
    line_frequency,
    minimax_shards,
    mixture_packing,
    personal_data,
    pseudo_likelihood,
    repeated_passages,
    token_files,
)
from seriesrank.llm.token_ids import Encoder, default_tokenizer
from seriesrank.llm.word_network import WORDS
from tests.llm.conftest import PASSAGE, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "job",
    [
        line_frequency.judge_documents,
        line_frequency.clean_documents,
        license_scan.scan_licenses,
        jaccard_join.join_similar,
        minimax_shards.shard_documents,
        personal_data.find_personal_data,
        personal_data.mask_personal_data,
        repeated_passages.remove_repeated,
        pseudo_likelihood.score_documents,
        lambda docs: mixture_packing.pack_documents(docs, default_tokenizer()),
    ],
)
def test_an_empty_table_gives_an_empty_result(no_docs, job):
    assert job(no_docs).collect() == []


def test_measures_match_a_plain_count(docs, texts):
    def measures(text):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        covered = {j for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)

    got = rows_of(line_frequency.judge_documents(docs).select("doc_id", *line_frequency.MEASURES))
    assert got == sorted(((i, *measures(t)) for i, t in texts), key=repr)


def test_lines_of_many_texts_are_removed_and_depleted_documents_rejected(spark):
    rng = random.Random(1)
    banner = "Subscribe to our newsletter and never miss a story again, dear reader of ours!"
    rows = [(i, f"{banner}\n{sentence(rng, 30)}", "a") for i in range(30)] + [(99, banner, "a"), (98, sentence(rng, 20), "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    verdicts = {r.doc_id: r.kept for r in line_frequency.judge_documents(docs).collect()}
    assert [i for i, kept in verdicts.items() if not kept] == [99]
    cleaned = {r.doc_id: r.text for r in line_frequency.clean_documents(docs).collect()}
    assert cleaned == {i: t.removeprefix(f"{banner}\n") for i, t, _ in rows if i != 99}


@pytest.mark.parametrize(
    ("expression", "names", "score"),
    [
        ("MIT OR GPL-3.0-only AND Apache-2.0", ["mit", "gpl-3.0-only", "apache-2.0"], 1.0),
        ("(MIT OR GPL-3.0-only) AND GPL-2.0-only", ["mit", "gpl-3.0-only", "gpl-2.0-only"], 0.3),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", ["gpl-2.0-only", "mit"], 0.3),
        ("(MIT OR", ["mit"], 0.0),
        ("", [], 0.0),
    ],
)
def test_licence_expressions(expression, names, score):
    assert license_scan.evaluate(expression) == (names, score)


def test_licence_notices(spark):
    text = "x\nSPDX-License-Identifier: MIT OR GPL-3.0-only\nUnder the Apache  License, and CC-BY-NC."
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).collect()
    first = next(r for r in found if r.doc_id == 1)
    assert (first.n_base, first.first_word, first.last_word, first.base_labels) == (2, 12, 15, "apache,cc-by")
    assert first.labels == "apache,cc-by,cc-by-nc,gpl-3.0-only,mit" and first.score == 0.1


@pytest.mark.parametrize("block_words", [benchmark_search.BLOCK_WORDS, 25])
def test_benchmark_windows_match_a_plain_search(spark, docs, texts, monkeypatch, block_words):
    monkeypatch.setattr(benchmark_search, "BLOCK_WORDS", block_words)
    items = [(1, PASSAGE), (2, "dry place to sleep"), (3, None), (4, "..."), (None, PASSAGE), (5, PASSAGE)]
    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(0, len(found) - 9) or bool(found)):
            windows[tuple(found[i : i + 10])].update([] if item is None else [str(item)])
    expected = []
    for doc_id, text in texts:
        found, hit, names = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= ids
        expected.append((doc_id, len(found), len(hit), sorted(names)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = benchmark_search.find_benchmark(docs, benchmark).select("doc_id", "n_words", "n_hit", "items")
    assert rows_of(got) == sorted(expected, key=repr)


def test_similar_documents_match_all_pairs(docs, texts):
    sets = [(i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}) for i, t in texts if (w := words(t))]
    links = Counter()
    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if len(x & y) >= 0.8 * len(x | y):
                links.update([i, j])
    found = jaccard_join.join_similar(docs).where("doc_id is not null").collect()
    assert len(found) == sum(i is not None for i, _ in texts)
    assert {r.doc_id: r.n_links for r in found if r.doc_id != 41} == {i: links[i] for i, _ in texts if i not in (None, 41)}
    assert {r.doc_id for r in found if r.class_id == 30} == {30, 31, 32}


def test_shards_keep_equal_texts_together_with_gapless_slots(docs, texts):
    rows = minimax_shards.shard_documents(docs, 4).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(rows) == len(texts) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in homes.values())


@pytest.mark.parametrize("sizes", [[1] * 200 + [50], [50] + [1] * 200, [1] * 99 + [100] + [1], [7] * 16, [3, 1, 4], [1, 1, 50, *[1] * 13]])
def test_shards_are_even_and_hold_the_smallest_capacity(spark, sizes):
    table = spark.createDataFrame(list(zip(sizes, np.cumsum(sizes).tolist(), strict=True)), "bytes bigint, end bigint")
    capacity = int(max(np.diff([0, *minimax_shards.smallest_capacity(table, 16)])))
    filled = np.diff([0, *minimax_shards.even_cuts(table, 16, capacity)])
    assert filled.max() == capacity and filled.sum() == sum(sizes)
    assert (filled > 0).sum() == min(16, len(sizes))


def test_prose_about_licence_tags_names_no_licence(spark):
    texts = ["The SPDX license identifier is useful", "SPDX-License-Identifier: MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()} == {0: "", 1: "mit"}


def test_the_greedy_search_finds_the_smallest_capacity(spark):
    sizes = [random.Random(3).randint(1, 50) for _ in range(40)]
    ends = np.cumsum(sizes).tolist()
    table = spark.createDataFrame(list(zip(sizes, ends, strict=True)), "bytes bigint, end bigint")
    cuts = minimax_shards.smallest_capacity(table, 5)
    nearest = minimax_shards._nearest([0, *ends])
    best = next(c for c in range(max(sizes), sum(sizes)) if minimax_shards.greedy_cuts(c, 5, nearest)[-1] == ends[-1])
    assert max(np.diff([0, *cuts])) == best and cuts[-1] == ends[-1]


def test_encoding_equals_the_tokenizer_on_odd_white_space():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoder, rng = Encoder(default_tokenizer()), random.Random(2)
    pieces = [" ", "  ", "\n", " \n", "\t", " ", " ", "it's", "über", "x,y", "12.5", "漢字", "<|endoftext|>", "🙂"]
    for text in ["", *("".join(rng.choices(pieces, k=12)) for _ in range(500))]:
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_an_added_token_in_a_text_is_one_id():
    encoder = Encoder(default_tokenizer())
    assert np.frombuffer(encoder.encode("one<|endoftext|>two"), encoder.kind).tolist() == [505, 50256, 11545]


def test_token_files_round_trip(spark, docs, texts, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens", default_tokenizer())
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = token_files.read_token_index(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    got = sorted(tokenizer.decode(r.ids[:-1]) for r in rows)
    assert got == sorted(t or "" for _, t in texts) and {r.ids[-1] for r in rows} == {token_files.END_ID}


def test_packing_keeps_every_token_and_the_mixture(spark, scratch):
    rng = random.Random(4)
    sources = ["big"] * 12 + ["small"] * 3 + ["tiny"]
    rows = [(i, sentence(rng, rng.randint(10, 390)), sources[i % 16]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces = mixture_packing.pack_documents(docs, default_tokenizer(), room=4096, part_tokens=60_000).collect()
    encoder, by_doc, by_sequence = Encoder(default_tokenizer()), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text, _ in rows:
        ids = np.append(np.frombuffer(encoder.encode(text), encoder.kind), mixture_packing.END_ID).astype("<u4").tobytes()
        assert b"".join(p.ids for p in sorted(by_doc[i], key=lambda p: p.start)) == ids
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    full = [x for x in by_sequence.values() if sum(p.length for p in x) == 4096]
    assert len(full) >= 0.8 * len(by_sequence)
    total, wrong = Counter(), []
    for p in pieces:
        total[p.source] += p.length
    for x in full:
        held = Counter()
        for p in x:
            held[p.source] += p.length
        wrong.append(sum(abs(held[s] / 4096 - n / total.total()) for s, n in total.items()) / 2)
    assert np.median(wrong) < 0.02


def test_parts_of_very_large_sources(spark):
    row = spark.createDataFrame([(9_999_999_999_999, 10_000_000_000_000)], "place bigint, size bigint")
    assert row.select(mixture_packing.part_of("place", "size", 4_768_372)).first()[0] == 4_768_371


def test_personal_data_beside_other_personal_data(spark):
    # Made-up values; card numbers that fail the check sum are left alone.
    text = "é call +1 (202) 555-0143 192.0.2.17 or 4111111111111111 4111111111111111, not 4111111111111112; a.b@x.example.org"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[2].spans) == (1, 1, 0, "")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1] == "é call <phone> <ip> or <card> <card>, not 4111111111111112; <email>" and masked[2] is None


def test_repeated_passages_match_a_plain_search(docs, texts):
    seen, expected = set(), []
    by_id = defaultdict(list)
    for i, t in texts:
        by_id[-1 if i is None else i].append((t or "").encode())
    for i in sorted(by_id):
        for raw in by_id[i]:
            gone = {k for p in range(len(raw) - 49) if raw[p : p + 50] in seen for k in range(p, p + 50)}
            kept = bytes(x for k, x in enumerate(raw) if k not in gone)
            expected.append((None if i < 0 else i, len(raw), len(gone), sum(k - 1 not in gone for k in gone), kept))
        seen.update(raw[p : p + 50] for raw in by_id[i] for p in range(len(raw) - 49))
    got = [(*r[:4], bytes(r[4])) for r in repeated_passages.remove_repeated(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("different_keys", [1, 7])
def test_strings_that_share_a_key_stay_apart(docs, texts, monkeypatch, different_keys):
    span_keys = repeated_passages.tx.span_keys
    monkeypatch.setattr(
        repeated_passages.tx, "span_keys", lambda *spans: span_keys(*spans) % np.uint64(different_keys)
    )
    raw = [(t or "").encode() for i, t in texts if i is not None and i < 36]
    data = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([len(x) for x in raw])
    starts = np.concatenate([np.arange(e - len(x), max(e - 49, e - len(x))) for x, e in zip(raw, ends, strict=True)])
    ids = np.searchsorted(ends, starts, "right")
    keys = repeated_passages.tx.span_keys(repeated_passages.tx.running_sums(data), starts, starts + 50)
    family, found = repeated_passages.SuffixFamily(data), []
    for some in (ids < 10, (ids >= 10) & (ids < 22), ids >= 22):
        found += repeated_passages.repeated_suffixes(family, keys[some], starts[some], ids[some]).tolist()
    first = {}
    for start, i in zip(starts.tolist(), ids.tolist(), strict=True):
        first.setdefault(data[start : start + 50].tobytes(), i)
    assert found == [first[data[s : s + 50].tobytes()] < i for s, i in zip(starts.tolist(), ids.tolist(), strict=True)]
    assert any(found)


def test_spans_are_the_same_only_with_equal_bytes():
    data = np.frombuffer(b"abcabcabdab", np.uint8)
    starts, lengths = np.array([0, 3, 6, 9]), np.array([3, 3, 3, 2])
    same = repeated_passages.same_spans(data, starts, lengths, np.array([1, 2, 3]), np.array([0, 0, 0]))
    assert same.tolist() == [True, False, False]


def test_the_suffix_family_keeps_few_levels():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, (1 << 14) + 49).astype(np.uint8)
    family, everything = repeated_passages.SuffixFamily(data), rng.permutation(1 << 14)
    keys = everything.astype(np.uint64) << np.uint64(40)
    for some in np.split(np.arange(everything.size), 64):
        found = repeated_passages.repeated_suffixes(family, keys[some], everything[some], np.zeros(some.size))
        assert not found.any()
    assert len(family.levels) <= 7 and family.known(np.sort(keys | everything.astype(np.uint64))).all()


def test_the_language_model_prefers_known_word_order_in_held_out_texts(spark):
    # Made-up sentences with a fixed order of word kinds.
    rng = random.Random(6)
    kinds = [["the", "a"], ["red", "old", "wet"], ["dog", "boat", "tree"], ["sees", "likes"], ["my", "your"], ["hat", "cup"]]
    rows = [(i, " ".join(rng.choice(k) for _ in range(40) for k in kinds)) for i in range(600)]
    mixed = [(i, " ".join(rng.sample(t.split(), len(t.split())))) for i, t in rows[:20]]
    schema = "doc_id bigint, text string"
    network = pseudo_likelihood.train_network(spark.createDataFrame(rows[20:], schema).repartition(2))
    good, bad = (
        {r.doc_id: r.log_probability for r in pseudo_likelihood.score_documents(spark.createDataFrame(x, schema), network).collect()}
        for x in (rows[:20], mixed)
    )
    assert all(good[i] > bad[i] for i in good)


@pytest.mark.parametrize("common_share", [1e-6, 1])
def test_every_word_has_its_own_probability(spark, monkeypatch, common_share):
    # Made-up text; the unknown and the seldom word share their number in the network with "boat".
    def key(word):
        return int(pseudo_likelihood.word_neighbours(pa.array([word]))[0].keys[0])

    shared = (w for w in map("q{}x".format, range(100_000)) if (key(w) - key("boat")) % WORDS == 0)
    seldom, unknown = next(shared), next(shared)
    schema = "doc_id bigint, text string"
    corpus = [(i, "the old boat is here") for i in range(90)] + [(i, f"the old {seldom} is here") for i in range(9)]
    monkeypatch.setattr(pseudo_likelihood, "COMMON_SHARE", common_share)
    model = pseudo_likelihood.train_network(spark.createDataFrame(corpus, schema))
    texts = [(i, f"the old {w} is here") for i, w in enumerate(["boat", seldom, unknown])]
    rows = pseudo_likelihood.score_documents(spark.createDataFrame(texts, schema), model).orderBy("doc_id").collect()
    scores = np.array([r.log_probability for r in rows])
    assert np.exp(scores - scores[2]) == pytest.approx([90, 9, 1])


def test_the_language_model_learns_from_every_word(monkeypatch):
    learned = []
    monkeypatch.setattr(pseudo_likelihood.WordNetwork, "learn", lambda _, near, words: learned.extend(words.tolist()))
    texts = pa.array([sentence(random.Random(8), 5000), None, "one", "two words"])
    list(pseudo_likelihood._learn([pa.RecordBatch.from_arrays([texts], ["text"])]))
    assert sorted(learned) == sorted(pseudo_likelihood.word_neighbours(texts)[1].tolist())


def test_shingles_of_a_large_group_take_memory_for_its_shingles_only():
    """Made-up texts: a group of 10 MB, one of them without words."""
    numbers = np.random.default_rng(1).integers(0, 5000, (600, 3000))
    texts = pa.table({"text": ["", *(" ".join(f"w{n}" for n in row) for row in numbers.tolist())]})
    tracemalloc.start()
    keys, first = jaccard_join._group_shingles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    whole = jaccard_join.shingle_sets(texts.column("text").combine_chunks())
    assert (keys == whole[0]).all() and (first == whole[1]).all()
