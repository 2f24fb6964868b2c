"""From raw documents to training sequences: clean, deduplicate, redact and pack.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame; all but the last return the
columns of ``documents``. :func:`run` writes every stage's result as a table
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspan.llm import lines, packing, quality, secret_scan, simhash
from revspan.llm.common import store, table
from revspan.sources import sinks


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, notice and symbol lines; drop documents that are mostly such lines or too short."""
    return quality.clean(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of lines that nearly repeat each other across the corpus.

    The first and last lines of private keys stay, since the secret scan finds the keys by them.
    """
    return lines.deduplicate_lines(docs, f"{secret_scan.KEY_BEGIN}|{secret_scan.KEY_END}")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the least doc_id.

    This holds for rows that share a doc_id too. Documents without a doc_id stay.
    """
    return simhash.keep_first(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.redact(docs, sinks.fresh_dir(spark, "secret-ledger"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, packing.vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
