from __future__ import annotations

import random

import numpy as np
from odd_rows import documents, odd_texts, prose

from revspan.llm import lines


def similarity(a: str, b: str) -> float:
    k = lines.SHINGLE_CHARS
    if min(len(a), len(b)) < k:
        return float(a == b)
    x, y = ({t[i : i + k] for i in range(len(t) - k + 1)} for t in (a, b))
    return len(x & y) / len(x | y)


def test_links_match_brute_force(spark):
    rng = random.Random(8)
    base = [prose(rng, 30).replace("\n", " ") for _ in range(20)]
    near = [t[:100] + "X" + t[101:] for t in base[:12]] + [t[:60] + "YY" + t[70:] for t in base[:6]]
    texts = [*odd_texts()[5:18], "\n".join(base), "\n".join(near), base[3], near[2]]
    found = {(r["doc_id"], r["line"]): (r["first_doc_id"], r["first_line"]) for r in lines.line_components(documents(spark, texts)).collect()}
    parts = {(d, n): x for d, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if x.strip()}
    root = {k: k for k in parts}
    keys = sorted(parts)
    for _ in range(4):
        for i, a in enumerate(keys):
            for b in keys[i + 1 :]:
                if root[a] != root[b] and similarity(parts[a], parts[b]) >= lines.SIMILARITY:
                    root[a] = root[b] = min(root[a], root[b])
    assert found == root


def test_text_keeps_first_lines_only(spark):
    rng = random.Random(9)
    a, b, c = (prose(rng, 20).replace("\n", " ") for _ in range(3))
    texts = [f"{a}\nshort\n{b}", f"{b}\nshort\n{c}\n{b}", a, None, "short", ""]
    rows = {r["doc_id"]: r for r in lines.deduplicate_lines(documents(spark, texts)).collect()}
    assert {i: r["text"] for i, r in rows.items()} == {0: texts[0], 1: c, 3: None, 5: ""}
    assert rows[1]["n_chars"] == len(rows[1]["text"]) and rows[1]["edit"] == "e"


def test_short_lines_are_linked_too(spark):
    texts = ["Yes.\nSee the table of contents below\n \n", "No.\nYes.\nSee the table of contents below.", "}\nother words\n}"]
    found = {(r["doc_id"], r["line"]): (r["first_doc_id"], r["first_line"], r["kept"]) for r in lines.line_components(documents(spark, texts)).collect()}
    assert found == {
        (0, 0): (0, 0, True),
        (0, 1): (0, 1, True),
        (1, 0): (1, 0, True),
        (1, 1): (0, 0, False),
        (1, 2): (0, 1, False),
        (2, 0): (2, 0, True),
        (2, 1): (2, 1, True),
        (2, 2): (2, 0, False),
    }


def test_spared_lines_stay_beside_other_words(spark):
    texts = ["<<\none\n>>", "<<\ntwo\n>>", "<<\none\n>>"]
    rows = lines.deduplicate_lines(documents(spark, texts), "<<|>>").collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {0: texts[0], 1: texts[1]}


def test_near_copies_of_a_line_without_a_doc_id(spark):
    line = prose(random.Random(10), 30).replace("\n", " ")
    rows = [(None, f"first\n{line}"), (1, line), (2, f"second\n{line}X"), (3, f"{line}Y\nthird")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in lines.deduplicate_lines(docs).collect()}
    assert kept == {None: rows[0][1], 2: "second", 3: "third"}


def test_no_documents(spark):
    assert lines.line_components(documents(spark, [])).count() == 0
    assert lines.deduplicate_lines(documents(spark, [])).count() == 0


def test_different_texts_that_share_a_doc_id(spark):
    rng = random.Random(11)
    a, b, c = (prose(rng, 30).replace("\n", " ") for _ in range(3))
    rows = [(7, f"{a}\n{b}"), (7, f"{c}\n{a}X"), (7, f"{c}\n{a}X"), (8, f"{b}Y\nown words"), (9, f"{c}Z"), (6, f"first {c[5:]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in lines.line_components(docs).collect()} == {6, 7, 8, 9}
    kept = lines.deduplicate_lines(docs).collect()
    found = [line for r in kept for line in r["text"].split("\n")]
    # One of each group of near copies is left; a repeated row keeps the same lines twice.
    for part in (a, b, c):
        assert len({line for line in found if part[10:60] in line}) == 1
    assert "own words" in found and len(kept) >= 3


def test_one_repeated_id_does_not_hide_a_copy(spark):
    line = prose(random.Random(12), 30).replace("\n", " ")
    docs = spark.createDataFrame([(1, "something else"), (1, line), (2, f"{line}X")], "doc_id long, text string")
    assert sorted(r["text"] for r in lines.deduplicate_lines(docs).collect()) == sorted(["something else", line])


def test_groups_compared_together_match_single_pairs():
    rng = random.Random(13)
    texts, groups = [], []
    for group in range(60):
        for _ in range(rng.choice([1, 1, 2, 6])):
            line = "".join(rng.choices("abc \u00e9\U0001f600", k=rng.choice([8, 9, 40, 200])))
            copies = [line[:at] + "X" + line[at:] for at in rng.choices(range(len(line)), k=rng.choice([0, 1, 5]))]
            texts += [line, *copies, "a" * 30]
            groups += [group] * (len(copies) + 2)
    root = list(range(len(texts)))
    for a, b in zip(*lines.similar_links(texts, np.array(groups)), strict=True):
        assert groups[a] == groups[b] and similarity(texts[a], texts[b]) >= lines.SIMILARITY
        old, new = root[b], root[a]
        root = [new if r == old else r for r in root]
    for a, b in ((a, b) for b in range(len(texts)) for a in range(b) if groups[a] == groups[b]):
        assert root[a] == root[b] or similarity(texts[a], texts[b]) < lines.SIMILARITY
