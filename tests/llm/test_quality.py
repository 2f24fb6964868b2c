from __future__ import annotations

import re

import pytest
from odd_rows import documents, odd_texts, prose

from revspan.llm import quality


def slow_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = {w: 0 for w in windows}
    for w in windows:
        counts[w] += 1
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    dups = len(lines) - len(set(lines))
    n = len(words)
    failed = n < 50 or 100 * len(inside) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(inside), failed


def test_counts_match_brute_force(spark):
    texts = [*odd_texts(), "a b c a b c a b d " * 9, "same line here\n" * 4 + "other | # line\n \n \n", "a a a a a"]
    rows = {r["doc_id"]: tuple(r)[1:7] for r in quality.verdicts(documents(spark, texts)).collect()}
    assert rows == {i: slow_counts(t or "") for i, t in enumerate(texts)}


@pytest.mark.parametrize(
    "line",
    [
        "Home | News | Sport | Weather | Video",
        "BUY!! NOW!! CHEAP!! PILLS!!",
        "some### words$$$ with%%% marks***",
        "Licensed under the Apache License, Version 2.0.",
    ],
)
def test_failing_lines_go_and_the_text_stays(spark, line):
    import random

    text = prose(random.Random(5), 100)
    rows = quality.clean(documents(spark, [f"{line}\n{text}", text, "\n".join([line] * 60), None])).collect()
    assert [(r["doc_id"], r["text"], r["n_chars"]) for r in rows] == [(0, text, len(text)), (1, text, len(text))]


def test_no_documents(spark):
    assert quality.verdicts(documents(spark, [])).count() == 0
    assert quality.clean(documents(spark, [])).count() == 0
