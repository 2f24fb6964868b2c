"""Documents invented for the tests: nulls, empty and long texts, copies, awkward columns."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, edit string, fp long, spans int, _key int"


def prose(rng: random.Random, words: int) -> str:
    """Invented words in sentences and lines."""
    out = []
    for i in range(words):
        word = "".join(rng.choice(["the", "on", "ré", "sch", "ti", "an", "er", "ble"]) for _ in range(rng.randint(1, 4)))
        out.append(word + (".\n" if i % 17 == 16 else "." if i % 9 == 8 else ""))
    return " ".join(out).replace("\n ", "\n")


def odd_texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    base = [prose(rng, n) for n in (60, 80, 120, 300, 700)]
    near = [b.replace(".", ",", 1) for b in base]
    return [
        *base,
        *base[:3],
        *near,
        None,
        "",
        " \n\t ",
        "one",
        "one two",
        "one two three",
        "ONE two\x0bthree\u00a0x \u3000 y",
        "naïve 你好 \U0001f600 end\x00",
        prose(rng, 30_000),
        "x" * 20_000,
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Numbered documents, with columns whose names the operators use themselves."""
    rows = [(i, t, "en", None, len(t or ""), "e", 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
