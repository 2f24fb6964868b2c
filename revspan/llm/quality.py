"""Quality rules that clean by line first and judge the document after.

Each line is tested for punctuation (words wrapped in symbols, shouting),
navigation (menus and cell rows without sentences) and boilerplate (licence
and cookie notices). Failing lines go; a document that loses too much of its
text that way, or fails the base counts, is rejected as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import map_batches, rewrite_texts, table

SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
#: Notices that appear on many pages whatever their subject.
BOILERPLATE = re.compile(
    rb"licensed under |released under |all rights reserved|copyright \(c\)|terms of (?:use|service)"
    rb"|privacy policy|accept (?:all )?cookies|enable javascript",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Rules:
    """Limits of the line rules and of the document's verdict."""

    max_symbol_words: float = 0.3  # share of a line's words that carry symbols
    max_exclaimed_words: float = 0.3  # share of words that end in an exclamation mark
    max_separators: float = 0.2  # share of words that only separate menu entries or cells
    notice_words: int = 30  # a longer line with a notice in it holds other text too
    max_lost_words: float = 0.5  # share of the document's words in failing lines
    min_words: int = 50
    max_repeated: float = 0.5  # share of words in repeated three-word windows


def line_fails(words: list[bytes], line: bytes, rules: Rules) -> bool:
    """Whether a line with words breaks a punctuation, navigation or boilerplate rule."""
    n = len(words)
    separators = sum(w in (b"|", b">", b"\xc2\xbb", b"\xc2\xb7", b"/") for w in words)
    if separators > rules.max_separators * n:
        return True
    if len(line) - len(line.translate(None, SYMBOLS)) > rules.max_symbol_words * n:
        marked = sum(len(w) > len(w.translate(None, SYMBOLS)) for w in words)
        if marked > rules.max_symbol_words * n:
            return True
    if line.count(b"!") > rules.max_exclaimed_words * n:
        if sum(w.endswith(b"!") for w in words) > rules.max_exclaimed_words * n:
            return True
    return n <= rules.notice_words and BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, done = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, done)
            done = i + 3
    return total


def judge(text: bytes, rules: Rules) -> tuple[tuple, bytes]:
    """The document's counts and verdict, and its text without failing lines."""
    words = text.split()
    n = len(words)
    dup = lost = 0
    seen, good = set(), []
    for line in text.split(b"\n"):
        own = line.split()
        if own:
            dup += line in seen
            seen.add(line)
            if line_fails(own, line, rules):
                lost += len(own)
                continue
        good.append(line)
    repeats = repeated_words(words)
    failed = n < rules.min_words or repeats > rules.max_repeated * n
    kept = not failed and lost <= rules.max_lost_words * n
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(text.translate(None, _NOT_SYMBOLS))
    return (n, chars, symbols, dup, repeats, failed, kept), b"\n".join(good)


VERDICT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
_NAMES = [f.split()[0] for f in VERDICT.split(", ")]


def verdicts(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed`` and ``kept`` of every row of ``docs``.

    A null text has no words and fails. Rows are judged one by one, so
    repeated rows repeat their verdict; columns besides id and text are not read.
    """

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [judge(t or b"", rules)[0] for t in rows.column(1).to_pylist()]
        cols = [pa.array(c) for c in zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays([rows.column(0), *cols], ["doc_id", *_NAMES])

    return map_batches(
        docs.select("doc_id", F.col("text").cast("binary")), batch, f"doc_id long, {VERDICT}"
    )


def clean(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents worth keeping, without their failing lines."""

    def change(text: str, _: None) -> str | None:
        (*_, kept), good = judge(text.encode(), rules)
        return good.decode() if kept else None

    return rewrite_texts(docs, change)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return verdicts(table(spark, data_dir, "documents"))
