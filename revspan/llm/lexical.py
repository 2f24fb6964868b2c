"""Ranks all documents for short texts by the terms they share with them.

The terms of the texts, the items, make a vocabulary; of each document only its
length and its counts of these terms are kept. Scores are then products of
dense tiles: a tile of items with the weights of its own terms, times a tile of
documents with the impacts of the same terms. All factors are whole numbers, and
a product spans so few terms that its sums stay below 2**53, where float64 is
exact; the products are added up as 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspan.llm.common import map_batches, store, table

#: Characters of item texts whose terms are held in memory at once; more items take further passes.
GROUP_CHARS = 8_000_000
#: Items, terms and documents of a tile.
ITEMS, TERMS, DOCUMENTS = 256, 1024, 1024
#: Impacts stay below this number.
IMPACT_LIMIT = 1_000_000

#: Everything but ASCII letters, digits and non-ASCII bytes becomes a space; A-Z become a-z.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text: runs of letters, digits and non-ASCII characters, only A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Corpus:
    """Documents with terms, and all their terms with repeats."""

    documents: int
    terms: int

    def weight(self, df: int) -> int:
        """Weight of a term that stands in ``df`` documents: rare terms count more."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))

    def impacts(self, tf: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each count ``tf`` in a document of so many terms adds per unit of weight."""
        norms = [50 + 50 * n * self.documents // self.terms for n in lengths.tolist()]
        return 1_000_000_000 * tf // (1000 * tf + 20 * np.array(norms, dtype=np.int64))


@dataclass(frozen=True)
class ItemTile:
    """Some items, the numbers of their terms in order, and the weight of each term of each item."""

    items: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def item_tiles(wanted: dict[int, set[int]], weights: dict[int, int]) -> list[ItemTile]:
    """Tiles of at most ``ITEMS`` items; terms that no document has are left out."""
    out, ids = [], sorted(wanted)
    for at in range(0, len(ids), ITEMS):
        items = ids[at : at + ITEMS]
        pairs = [(row, t) for row, i in enumerate(items) for t in sorted(wanted[i]) if weights.get(t)]
        rows, numbers = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        own, columns = np.unique(numbers, return_inverse=True)
        out.append(ItemTile(np.array(items), own, rows, columns, np.array([weights[t] for t in numbers.tolist()], dtype=np.float64)))
    return out


def tile_scores(tile: ItemTile, docs: np.ndarray, numbers: np.ndarray, impacts: np.ndarray, width: int) -> np.ndarray:
    """Scores of the tile's items (rows) for ``DOCUMENTS`` documents (columns).

    ``docs``, ``numbers`` and ``impacts`` list the documents' terms. A product
    spans ``width`` terms.
    """
    scores = np.zeros((len(tile.items), DOCUMENTS), dtype=np.int64)
    at = np.searchsorted(tile.terms, numbers)
    at[at == len(tile.terms)] = 0
    known = tile.terms[at] == numbers if len(tile.terms) else np.zeros(len(at), dtype=bool)
    docs, at, impacts = docs[known], at[known], impacts[known]
    for first in range(0, len(tile.terms), width):
        here = (at >= first) & (at < first + width)
        own = (tile.columns >= first) & (tile.columns < first + width)
        weights = np.zeros((len(tile.items), width))
        weights[tile.rows[own], tile.columns[own] - first] = tile.weights[own]
        found = np.zeros((width, DOCUMENTS))
        found[at[here] - first, docs[here]] = impacts[here]
        scores += (weights @ found).astype(np.int64)
    return scores


def best(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` entries of each item: highest score first, equal ones by document."""
    order = np.lexsort((docs, -scores, items))
    items = items[order]
    keep = np.arange(len(order)) - np.searchsorted(items, items) < top
    return items[keep], docs[order][keep], scores[order][keep]


def _term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n``, and the numbered ``terms`` with their counts ``tf``."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        lengths, found, counts = [], [], []
        for text in rows.column(1).to_pylist():
            words = terms(text or b"")
            lengths.append(len(words))
            known, tf = np.unique([i for i in map(number.get, words) if i is not None], return_counts=True)
            found.append(known.astype(np.int32))
            counts.append(tf.astype(np.int32))
        ints = pa.list_(pa.int32())
        cols = [rows.column(0), pa.array(lengths, pa.int64()), pa.array(found, ints), pa.array(counts, ints)]
        return pa.RecordBatch.from_arrays(cols, ["doc_id", "n", "terms", "tf"])

    schema = "doc_id long, n long, terms array<int>, tf array<int>"
    return map_batches(docs.select("doc_id", F.col("text").cast("binary")), batch, schema)


def _top_ranked(found: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _found(docs: DataFrame, items: dict[int, set[bytes]], top: int) -> DataFrame:
    """The best documents of each item, from every partition of ``docs``."""
    number = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    counted = store(_term_counts(docs, number), "term-counts")
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    corpus = Corpus(documents, total)
    # One row per term of the items.
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = {r["term"]: corpus.weight(r["count"]) for r in held}
    tiles = item_tiles({i: {number[t] for t in own} for i, own in items.items()}, weights)
    width = int(min(TERMS, 2**53 // (IMPACT_LIMIT * max([1, *weights.values()]))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading = [(np.zeros(0, dtype=np.int64),) * 3 for _ in tiles]
        for rows in batches:
            for at in range(0, rows.num_rows, DOCUMENTS):
                ids, lengths, numbers, tf = rows.slice(at, DOCUMENTS).columns
                ids = ids.to_numpy(zero_copy_only=False)
                docs = np.repeat(np.arange(len(ids)), numbers.value_lengths().to_numpy(zero_copy_only=False))
                numbers, tf = (c.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (numbers, tf))
                impacts = corpus.impacts(tf, lengths.to_numpy(zero_copy_only=False)[docs])
                for i, tile in enumerate(tiles):
                    scores = tile_scores(tile, docs, numbers, impacts, width)
                    # Whatever equals the last score that counts stays, so ties are settled by document.
                    last = np.partition(scores, -top, axis=1)[:, -top] if top < DOCUMENTS else np.zeros(len(scores))
                    item, doc = np.nonzero(scores >= np.maximum(last, 1)[:, None])
                    new = tile.items[item], ids[doc], scores[item, doc]
                    leading[i] = best(*map(np.concatenate, zip(leading[i], new, strict=True)), top)
        for part in leading:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], ["item_id", "doc_id", "score"])

    sharing = counted.where("doc_id is not null and size(terms) > 0")
    return sharing.select("doc_id", "n", "terms", "tf").mapInArrow(score, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents of each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read. Only scores above 0 count; equal ones
    rank by doc_id. Null and empty texts have no terms. Rows that repeat an
    item_id are one item with the terms of all of them; rows that repeat a
    doc_id are ranked each for itself. Documents without a doc_id count in the
    statistics but are not ranked; items without an item_id are left out.
    """
    named = items.where("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    chars = named.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = -(-chars // GROUP_CHARS)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):
        own: dict[int, set[bytes]] = {}
        for item_id, text in named.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            own.setdefault(item_id, set()).update(terms(bytes(text or b"")))
        if own:
            found = found.union(_found(docs, own, top))
    # Every partition sends its best; they are narrowed down in shares before one task ranks an item's.
    shares = _top_ranked(found.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(64))), top, "share")
    return _top_ranked(shares.drop("share", "rank"), top).select("item_id", "rank", "doc_id", "score")


def ranked_benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item, to find leaked test passages."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
