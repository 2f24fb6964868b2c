"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence, and the pieces are
packed by their lengths alone: the histogram of lengths has one bar per token
count, however many documents there are, so the packing itself is a small
calculation. It yields patterns (lengths that share a sequence) with counts.
Pieces then find their place by rank: the k-th piece of a length takes the
k-th slot that the patterns hold for that length.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspan.llm.common import map_batches, store, table

SEQUENCE = 2048
END = 1
#: Pieces of one length that are ranked together; longer runs are split and offset.
RANKED = 1000

#: Split pattern of the byte-level vocabulary: contractions, words, numbers, signs, white space.
#: Possessive forms of the published pattern; they match the same spans without backtracking.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary's rank file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def load_encoder(path: str):
    """Encoder of a rank file, with the added tokens that the JSON file of the same name lists."""
    import tiktoken

    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as described:
        added = {t["content"]: t["id"] for t in json.load(described)["added_tokens"]}

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)


def tokenised_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE) -> DataFrame:
    """Each document's token ids with a closing ``END``, cut into pieces of at most ``size``.

    Returns ``doc_id``, ``start`` and ``length`` in tokens, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit). A null text counts as empty and
    gives the closing token alone.
    """

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        encoder = load_encoder(vocabulary)
        out: list[tuple] = []
        for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
            ids = encoder.encode_to_numpy(text or "", allowed_special="all")
            ids = np.append(ids, END).astype("<u4")
            out += [
                (doc_id, at, min(size, len(ids) - at), len(ids), ids[at : at + size].tobytes())
                for at in range(0, len(ids), size)
            ]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)],
            ["doc_id", "start", "length", "doc_tokens", "ids"],
        )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(docs.select("doc_id", "text"), batch, schema)


def pack_histogram(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence, each with its number of sequences.

    Lengths are placed longest first, each into the shortest pack so far that
    is open; if even that one is too full, they start new packs.
    """
    open_packs: list[tuple[int, tuple[int, ...], int]] = []  # (tokens, pattern, count)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                used, pattern, count = heapq.heappop(open_packs)
                taken = min(left, count)
                if taken < count:
                    heapq.heappush(open_packs, (used, pattern, count - taken))
            else:
                used, pattern, taken = 0, (), left
            left -= taken
            heapq.heappush(open_packs, (used + length, (*pattern, length), taken))
    return [(pattern, count) for _, pattern, count in sorted(open_packs)]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Runs of slots by length and first rank: keys, first sequence and offset of each run."""
    runs, ranks, sequence = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rank = ranks.get(length, 0)
            runs.append((length << 44 | rank, sequence, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    runs.sort()
    return tuple(np.array(c, dtype=np.int64) for c in zip(*runs, strict=True)) if runs else ()


def _ranked(pieces: DataFrame, order: list[str], most: int) -> DataFrame:
    """``pieces`` with ``rank``, their number from 0 among all pieces of their length."""
    shards = -(-most // RANKED)
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(*order), F.lit(shards)))
    counts = dealt.groupBy("length", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "shard").orderBy(*order)
    numbered = dealt.withColumn("at", F.row_number().over(own))
    # No shard is large, so the pieces, with all their tokens, can stay where they were numbered.
    return numbered.join(firsts, ["length", "shard"]).withColumn(
        "rank", F.col("first") + F.col("at") - 1
    ).drop("shard", "first", "at")


def pack(pieces: DataFrame, order: list[str], size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` of their place.

    ``pieces`` needs ``length`` (1 to ``size``) and the columns ``order`` that
    tell its rows apart; it is read three times, so pass a stored table. Rows
    that agree in all of ``order`` take places of their own. Every sequence is
    filled without gaps from offset 0. No pieces give no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most size rows
    keys, *places = _slots(pack_histogram(counts, size)) or (np.array([], np.int64),) * 3
    ranked = _ranked(pieces, order, max(counts.values(), default=1))

    names = [*pieces.columns, "sequence_id", "offset"]

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        *rest, rank = rows.columns
        want = rows.column("length").to_numpy() << 44 | rank.to_numpy()
        run = np.searchsorted(keys, want, side="right") - 1
        sequence = places[0][run] + (want - keys[run])
        return pa.RecordBatch.from_arrays([*rest, pa.array(sequence), pa.array(places[1][run])], names)

    schema = f"{', '.join(f'`{n}` {t}' for n, t in pieces.dtypes)}, sequence_id long, offset long"
    return map_batches(ranked.select(*pieces.columns, "rank"), batch, schema)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """The token ids of each piece of each document, with their checksum and their place.

    The ``ids`` of a sequence, in order of ``offset``, are its content. Without
    ``with_ids`` they are left out, and only the places and checksums are moved.
    """
    pieces = tokenised_pieces(docs, vocabulary, size)
    ids = ["ids"] if with_ids else []
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", *ids)
    return pack(store(checked, "packing-pieces"), ["doc_id", "start"], size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of all documents lies in the training sequences, with a checksum of its token ids."""
    return pack_documents(table(spark, data_dir, "documents"), vocabulary_path(), with_ids=False)
