"""The stages of the corpus pipeline, alone and in a row, on invented documents."""

from __future__ import annotations

import random

import pytest
from odd_rows import SCHEMA, documents, odd_texts, prose

import corpus_pipeline
from revspan.llm import packing


def long_prose(seed: int) -> str:
    return prose(random.Random(seed), 150)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns(spark, name, stage):
    docs = documents(spark, odd_texts())
    out = stage(spark, docs, "")
    assert out.schema.simpleString() == docs.schema.simpleString() and 0 < out.count() <= docs.count()
    assert stage(spark, documents(spark, []), "").count() == 0


def test_near_copies_leave_one_document(spark):
    text = long_prose(1)
    out = corpus_pipeline.near_dedup(spark, documents(spark, [long_prose(2), text, text, text]), "")
    assert sorted(r["doc_id"] for r in out.collect()) == [0, 1]


def test_rows_that_share_an_id_leave_one_of_each_text(spark):
    a, b, c = long_prose(6), long_prose(7), long_prose(8)
    near = a.replace(".", ",", 1)
    given = [(5, a), (5, a), (5, a), (5, near), (5, b), (7, b), (7, c), (7, c), (9, a)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t), "e", 1, 2, 3) for i, t in given], SCHEMA)
    rows = [(r["doc_id"], r["text"].replace(",", ".")) for r in corpus_pipeline.near_dedup(spark, docs, "").collect()]
    assert sorted(rows) == sorted([(5, a), (5, b), (7, c)])


def test_private_keys_go_from_every_document(spark):
    # Invented keys: random characters between the usual marks, which both documents share.
    rng = random.Random(9)
    keys = ["\n".join("".join(rng.choices("abcdefghABCDEFGH01234567+/", k=64)) for _ in range(4)) for _ in range(2)]
    texts = [f"{long_prose(10 + i)}\n-----BEGIN PRIVATE KEY-----\n{k}\n-----END PRIVATE KEY-----\nend {i}" for i, k in enumerate(keys)]
    docs = documents(spark, texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == {i: f"{long_prose(10 + i)}\n[secret]\nend {i}" for i in range(2)}


def test_documents_without_an_id(spark):
    # An invented credential; it opens nothing.
    texts = [long_prose(3), long_prose(4) + "\npassword = abcdefghijklmnop", long_prose(5)]
    docs = spark.createDataFrame([(None, t, "en", None, len(t), "e", 1, 2, 3) for t in texts], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.count() == 3, name
    assert sorted(r["text"] for r in docs.collect()) == sorted(t.replace("password = abcdefghijklmnop", "[secret]") for t in texts)


def test_whole_run(spark, tmp_dir):
    texts = [long_prose(i) for i in range(20)] + ["too short", None]
    documents(spark, texts).write.parquet(f"{tmp_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, tmp_dir).collect()
    assert {r["doc_id"] for r in rows} == set(range(20))
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.SEQUENCE
