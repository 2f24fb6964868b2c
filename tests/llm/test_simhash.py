from __future__ import annotations

import random

import numpy as np
import xxhash
from odd_rows import documents, odd_texts

from revspan.llm.simhash import fingerprint, links, near_duplicates, spanning_links


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    for c in "\t\n\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(fps: dict[int, int], bits: int = 3) -> dict[int, int]:
    root = {i: i for i in fps}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(fps)
    for i in ids:
        for j in ids:
            if i < j and (fps[i] ^ fps[j]).bit_count() <= bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_documents_match_brute_force(spark):
    texts = odd_texts()
    found = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    fps = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fp"] % (1 << 64) for i, r in found.items()} == fps
    assert {i: r["component_id"] for i, r in found.items()} == slow_components(fps)


def test_chains_and_dense_groups_are_linked(spark):
    rng = random.Random(3)
    fps = set()
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            fps.add(at)
            for _ in range(rng.randint(1, 4)):
                at ^= 1 << rng.randrange(64)
    fps = dict(enumerate(sorted(fps)))
    rows = [(f - (1 << 64) if f >> 63 else f, i) for i, f in fps.items()]
    found = links(spark.createDataFrame(rows, "fp long, rep long")).collect()
    assert all((fps[r["a"]] ^ fps[r["b"]]).bit_count() <= 3 for r in found)
    root = {i: i for i in fps}
    for _ in fps:
        for r in found:
            root[r["a"]] = root[r["b"]] = min(root[r["a"]], root[r["b"]])
    assert root == slow_components(fps)


def test_dense_group_gives_one_link_per_member():
    fps = np.array([0] + [1 << b for b in range(64)], dtype=np.uint64)
    assert len(spanning_links(fps)) == 64


def test_short_text_is_one_shingle():
    assert fingerprint(b" One\ntwo ") == xxhash.xxh64_intdigest(b"one two", seed=42)


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_documents_without_a_doc_id_link_others(spark):
    """A chain of texts, each near the next, that runs through documents without a doc_id."""
    rng = random.Random(6)
    words = [str(rng.random()) for _ in range(400)]
    texts = []
    for i in range(40):
        words[i * 9] = "changed"
        texts.append(" ".join(words))
    rows = [(None if i % 3 else i, t) for i, t in enumerate(texts)] + [(None, "alone here"), (None, None), (50, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    fps = [slow_fingerprint(t) for _, t in rows]
    roots = slow_components(dict(enumerate(fps)))
    names: dict[int, list] = {}
    for i, (doc_id, _) in enumerate(rows):
        names.setdefault(roots[i], []).append(doc_id)
    wanted = sorted((str(d), f, str(min((n for n in names[roots[i]] if n is not None), default=None))) for i, ((d, _), f) in enumerate(zip(rows, fps, strict=True)))
    assert sorted((str(r["doc_id"]), r["fp"] % (1 << 64), str(r["component_id"])) for r in found) == wanted
