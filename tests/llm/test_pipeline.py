"""The corpus pipeline on made-up documents whose other columns clash with names used inside the stages."""

from __future__ import annotations

import gc
import random

import pyarrow as pa

import corpus_pipeline
from seriesrank.llm.token_ids import Encoder
from tests.llm.conftest import PASSAGE, sentence

SCHEMA = (
    "doc_id bigint, text string, source string, n_chars bigint, removed string, first_id int, hit_id int, "
    "verdict_host string, class_id bigint, items string, part int, place int"
)


def write_tables(spark, folder, rows):
    documents = [(i, text, source, 0, "x", 1, 2, "y", 3, "z", 4, 5) for i, text, source in rows]
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_keeps_what_it_should(spark, scratch):
    rng = random.Random(8)
    article = sentence(rng, 150)
    rows = [(i, sentence(rng, 60), f"s{i % 3}") for i in range(12)]
    rows += [(20, article, "s1"), (21, article, "s2"), (22, f"{article} now", None), (23, "too short", "s1")]
    rows += [(24, f"{sentence(rng, 30)} {PASSAGE}", "s1"), (25, f"{sentence(rng, 40)} write to a.b@x.example.org", "s0")]
    rows += [(26, None, "s1"), (27, "", None), (None, sentence(rng, 50), "s1"), (28, sentence(rng, 50), "s1"), (28, sentence(rng, 50), "s2")]
    write_tables(spark, scratch, rows)
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage{number}")
        docs = spark.read.parquet(f"{scratch}/stage{number}")
        assert docs.columns == columns
        left[name] = sorted((r.doc_id for r in docs.collect()), key=str)
    everything = sorted([*range(12), 20, 21, 22, 24, 25, None, 28, 28], key=str)
    assert left["quality rules"] == everything
    assert left["near copies"] == [i for i in everything if i not in (21, 22)]
    assert left["benchmark decontamination"] == left["personal data"] == [i for i in everything if i not in (21, 22, 24)]
    masked = {r.doc_id: r for r in docs.where("doc_id = 25").collect()}[25]
    assert masked.text.endswith("write to <email>") and masked.n_chars == len(masked.text)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({p.doc_id for p in pieces}, key=str) == sorted(set(left["personal data"]), key=str)


def test_an_empty_table_passes_all_stages(spark, scratch):
    write_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_the_words_of_a_packing_job_take_no_memory_from_later_jobs(spark, docs):
    def encoders(batches):
        for _ in batches:
            yield pa.record_batch([pa.array([sum(type(x) is Encoder for x in gc.get_objects())])], ["n"])

    corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {row.n for row in spark.range(16).repartition(16).mapInArrow(encoders, "n bigint").collect()} == {0}
