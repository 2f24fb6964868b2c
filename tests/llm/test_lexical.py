from __future__ import annotations

import math
import random
import re
from collections import Counter

from odd_rows import documents, odd_texts, prose

from revspan.llm import lexical
from revspan.llm.lexical import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in TERM.findall(text or "")]


def slow_ranking(texts: list, items: dict, top: int) -> dict[int, list]:
    held = {i: Counter(words(t)) for i, t in enumerate(texts)}
    held = {i: c for i, c in held.items() if c}
    n, total = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = {}
    for item, text in items.items():
        scores = []
        for i, c in held.items():
            m = 50 + 50 * c.total() * n // total
            w = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(words(text)) & c.keys()}
            score = sum(w[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in w)
            if score > 0:
                scores.append((-score, i))
        if scores:
            out[item] = [(i, -s) for s, i in sorted(scores)[:top]]
    return out


def found(spark, texts, items, top=50):
    rows = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    out: dict[int, list] = {}
    for r in sorted(rank_documents(documents(spark, texts), rows, top).collect(), key=lambda r: (r["item_id"], r["rank"])):
        out.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(out[r["item_id"]])
    return out


def test_equals_brute_force_with_ties(spark):
    rng = random.Random(4)
    texts = odd_texts() + [prose(rng, 40) for _ in range(60)] + ["same text, The one"] * 30
    items = {1: "the same one", 2: None, 3: "", 4: prose(rng, 50), 5: "ONE\x00two naïve 你好", 6: "nowhere_to be-found"}
    for top in (5, 50, 5000):
        assert found(spark, texts, items.items(), top) == slow_ranking(texts, items, top)


def test_small_tiles_give_the_same(spark, monkeypatch):
    rng = random.Random(5)
    texts = [prose(rng, 30) for _ in range(40)]
    items = {i: prose(rng, 20) for i in range(7)}
    whole = found(spark, texts, items.items(), 10)
    for name, size in (("ITEMS", 2), ("TERMS", 3), ("DOCUMENTS", 8), ("GROUP_CHARS", 100)):
        monkeypatch.setattr(lexical, name, size)
    assert found(spark, texts, items.items(), 10) == whole == slow_ranking(texts, items, 10)


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "red apple"), (1, "red pear"), (1, "red pear"), (2, "plum")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "pear"), (None, "plum")], "item_id long, text string")
    rows = rank_documents(docs, items).collect()
    assert [(r["item_id"], r["doc_id"]) for r in rows] == [(7, 1), (7, 1)]
    assert sorted(r["rank"] for r in rows) == [1, 2]


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == {}
    assert found(spark, ["a"], []) == {}
    assert found(spark, [None, ""], [(1, "a")]) == {}
