from __future__ import annotations

import random

import numpy as np
import pytest
from odd_rows import documents, odd_texts, prose

from revspan.llm import overlap_join
from revspan.llm.common import possibly_in, surely_not_in
from revspan.llm.overlap_join import Lists, WordHashes, overlapping_documents, set_keys, shingle_set


def words(text: str | None) -> list[str]:
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def slow_set(text: str | None) -> frozenset:
    w = words(text)
    return frozenset(tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))) if w else frozenset()


def slow_components(texts: list) -> dict[int, tuple[int, int]]:
    sets, root = [slow_set(t) for t in texts], list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def found(spark, texts) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in overlapping_documents(documents(spark, texts)).collect()}


def varied(rng: random.Random, text: str, changes: int) -> str:
    """``text`` with some words replaced."""
    w = text.split(" ")
    for _ in range(changes):
        w[rng.randrange(len(w))] = str(rng.random())
    return " ".join(w)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    texts = odd_texts()
    for n in (11, 12, 30, 62, 150, 400):
        base = prose(rng, n)
        texts += [varied(rng, base, rng.randint(0, 1 + n // 50)) for _ in range(12)]
        texts += [" ".join(base.split(" ")[: n - rng.randint(0, n // 8)]) for _ in range(4)]
    assert found(spark, texts) == slow_components(texts)


@pytest.mark.parametrize("whole", [0, 32])
def test_large_groups_are_searched_in_blocks(spark, monkeypatch, whole):
    monkeypatch.setattr(overlap_join, "BLOCK", 1000)
    monkeypatch.setattr(overlap_join, "WHOLE_BLOCKS", whole)
    rng = random.Random(3)
    base, passage = prose(rng, 100), prose(rng, 60)
    texts = [varied(rng, base, rng.randint(0, 3)) for _ in range(150)]
    texts += [f"{passage} {prose(rng, 30)}" for _ in range(60)]
    assert found(spark, texts) == slow_components(texts)


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(6)
    for size in [*range(9, 60), 100, 333]:
        for _ in range(40):
            pool = rng.integers(0, 1 << 63, size, dtype=np.uint64) * 2
            union = len(pool)
            gone = rng.permutation(union)[: union // 10]
            cut = rng.integers(0, len(gone) + 1)
            a, b = (np.unique(np.delete(pool, g)) for g in (gone[:cut], gone[cut:]))
            if len(gone) and len(a) and len(b):
                assert np.intersect1d(set_keys(a), set_keys(b)).size


def test_linked_sets_share_a_key_if_many_parts_are_empty():
    rng = np.random.default_rng(9)
    for size in (60, 333, 1200):
        pool = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))  # no hash in the upper half of the parts
        gone = rng.permutation(size)[: size // 10]
        a, b = (np.delete(pool, g) for g in (gone[::2], gone[1::2]))
        assert np.intersect1d(set_keys(a), set_keys(b)).size


def test_unrelated_sets_with_frequent_members_share_no_key():
    rng = np.random.default_rng(10)
    frequent = rng.integers(0, 1 << 50, 20, dtype=np.uint64)  # the least hashes of every set
    sets = [np.unique(np.concatenate([frequent, rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * 2])) for _ in range(300)]
    keys = np.concatenate([np.unique(set_keys(s)) for s in sets])
    assert len(np.unique(keys)) == len(keys)


def test_repeated_rows_are_searched_once(spark):
    text = prose(random.Random(11), 80)
    rows = [(5, text), (5, text), (7, text + " end"), (7, text + " end"), (8, "another")]
    found = overlapping_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(5, 5), (5, 5), (7, 5), (7, 5), (8, 8)]


def test_search_finds_exactly_the_linked_sets():
    rng = np.random.default_rng(7)
    pool = rng.integers(0, 1 << 63, 240, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool[: rng.integers(205, 240)], 200, replace=False)) for _ in range(80)]
    lists = Lists(sets)
    for query in sets[:20]:
        wanted = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, query)) >= 90 * len(np.union1d(s, query))]
        assert lists.search(query).tolist() == wanted
    assert lists.search(np.array([1, 2, 3], dtype=np.uint64)).tolist() == []


def test_missing_and_repeated_ids(spark):
    text = prose(random.Random(8), 80)
    rows = [(None, text), (5, text + " end"), (5, "another"), (5, text), (3, text + " at last"), (None, "lonely"), (9, None)]
    found = overlapping_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size = len(shingle_set(text.encode(), WordHashes()))
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found) == sorted(
        [(0, size, 3), (5, size + 1, 3), (5, 1, 5), (5, size, 3), (3, size + 2, 3), (0, 1, 0), (9, 0, 9)]
    )


def test_no_documents(spark):
    assert found(spark, []) == {}


def test_bitmap_keeps_all_wanted_rows(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id = 7, null, xxhash64(id)) as row")
    wanted = rows.where("id % 100 = 7").select("row")
    kept = [r["id"] for r in possibly_in(rows, wanted, "row").collect()]
    assert {i for i in range(20_000) if i % 100 == 7 and i != 7} <= set(kept)
    assert len(kept) == len(set(kept)) < 300
    rest = [r["id"] for r in surely_not_in(rows, wanted, "row").collect()]
    assert sorted(kept + rest) == list(range(20_000))
