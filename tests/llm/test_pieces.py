from __future__ import annotations

import sentencepiece
from odd_rows import documents, odd_texts

from revspan.llm import pieces

TEXTS = [t for t in odd_texts() if t is None or len(t) < 5000]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(pieces, "FREQUENT", 20)
    texts = [*TEXTS, "  two  spaces ", "a\n\n b\t", " "]
    path = pieces.piece_model_path()
    rows = {r["doc_id"]: r for r in pieces.decode(pieces.encode(documents(spark, texts), path), path).collect()}
    assert {i: r["text"] for i, r in rows.items()} == {i: t or "" for i, t in enumerate(texts)}
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {i: r["ids"] for i, r in rows.items()} == {i: library.encode(t or "") for i, t in enumerate(texts)}


def test_words_are_cut_as_the_library_does(spark):
    path = pieces.piece_model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    words = ["▁the", "▁international", "▁▁▁x", "▁▁▁▁▁▁▁", "▁q\U0001f984z", "▁naïveté", "▁" + "a" * 31, "▁ththationing"]
    for r in pieces.segment_words(spark.createDataFrame([(w,) for w in words], "word string"), path).collect():
        assert r["ids"] == library.encode(r["word"][1:].replace("▁", " "))


def test_no_documents(spark):
    assert pieces.encode(documents(spark, []), pieces.piece_model_path()).count() == 0


def test_rows_that_share_an_id(spark, monkeypatch):
    monkeypatch.setattr(pieces, "FREQUENT", 2)
    texts = ["one rare wording", "another unusual phrase", "one rare wording"]
    docs = spark.createDataFrame([(i, t) for t in texts for i in (None, 1)], "doc_id long, text string")
    path = pieces.piece_model_path()
    assert sorted(r["text"] for r in pieces.decode(pieces.encode(docs, path), path).collect()) == sorted(texts * 2)


def test_texts_are_not_shuffled(spark):
    encoded = pieces.encode(documents(spark, ["some words"]), pieces.piece_model_path())
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_a_very_long_word(spark):
    text = "thequickbrown" * 4000
    path = pieces.piece_model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [r["ids"] for r in pieces.encode(documents(spark, [text]), path).collect()] == [library.encode(text)]
