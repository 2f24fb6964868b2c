from __future__ import annotations

import os
import struct
import zlib
from collections import Counter, defaultdict

from odd_rows import documents, odd_texts
from tokenizers import Tokenizer

from revspan.llm import packing


def test_every_token_lies_in_one_place(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = ["<|endoftext|>", "<|endoftext|> start", "in <|endoftext|>side", "end\n <|endoftext|>", "<|endoftext|><|endoftext|> x"]
    texts = odd_texts() * 3 + marked
    rows = packing.pack_documents(documents(spark, texts), packing.vocabulary_path()).collect()
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    seen, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r["doc_id"]]
        part = own[r["start"] : r["start"] + r["length"]]
        assert r["doc_tokens"] == len(own) and r["length"] == len(part)
        assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        seen[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans, sizes in ((seen, dict(enumerate(map(len, ids)))), (sequences, None)):
        for key, own in spans.items():
            at = 0
            for start, length in sorted(own):
                assert start == at
                at += length
            assert at == sizes[key] if sizes else at <= packing.SEQUENCE
    assert len(seen) == len(texts)


def test_patterns_use_each_length_once():
    counts = Counter({1: 500, 700: 3, 1024: 9, 1500: 4, 2048: 2, 30: 77})
    patterns = packing.pack_histogram(counts)
    used = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= packing.SEQUENCE
        for length in pattern:
            used[length] += count
    assert used == counts
    assert packing.pack_histogram({}) == []


def test_ranks_run_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED", 10)
    pieces = spark.range(500).selectExpr("id as doc_id", "id % 2 + 900 as length")
    rows = packing.pack(pieces, ["doc_id"]).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 500
    assert len({r["sequence_id"] for r in rows}) == 250


def test_no_documents(spark):
    assert packing.pack_documents(documents(spark, []), packing.vocabulary_path()).count() == 0


def test_pieces_carry_their_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = odd_texts()
    rows = packing.pack_documents(documents(spark, texts), packing.vocabulary_path()).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        found[r["doc_id"]] += struct.unpack(f"<{r['length']}I", r["ids"])
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_tokens_are_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = packing.pack_documents(documents(spark, odd_texts()), packing.vocabulary_path())
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 4
