"""SimHash near-duplicates: 64-bit fingerprints linked at a small bit distance.

Fingerprints that differ in at most three bits differ in at most three of
their eight bytes, so they share at least five bytes position by position. An
inverted index over positional bytes therefore finds every such pair, and
counting the shared bytes drops most others before the bits are compared.

Postings of single bytes would hold a 256th of the corpus each, so the index
is keyed by four positional bytes at once. The fourteen position sets below
leave out every set of three positions exactly once: whichever three bytes
differ, one posting holds both fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import join_hot, map_batches, store, table
from revspan.operators.links import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Position sets of four bytes: the blocks of the Steiner system S(3, 4, 8),
#: that is, all sets of four numbers below 8 whose exclusive or is zero.
POSITIONS = [
    (a, b, c, a ^ b ^ c)
    for a in range(8)
    for b in range(a + 1, 8)
    for c in range(b + 1, 8)
    if c < a ^ b ^ c
]
#: Distinct fingerprints of one posting that a task compares at once.
BLOCK = 4096


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: each bit is the majority over shingle hashes."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` (longs) and ``fp`` (the fingerprint's bits as a long) of every document."""
    names = [*keys, "fp"]

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        *kept, texts = rows.columns
        fps = [fingerprint(t or b"", words) for t in texts.to_pylist()]
        signed = np.array(fps, dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([*kept, pa.array(signed)], names)

    return map_batches(
        docs.select(*keys, F.col("text").cast("binary")), batch, ", ".join(f"{n} long" for n in names)
    )


def spanning_links(fps: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints linked within ``max_bits``.

    Walks the links breadth first and compares each fingerprint only with
    those not reached yet, so a dense group costs few comparisons and gives
    one link per member rather than all its pairs.
    """
    left, links = np.arange(len(fps)), []
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        differ = fps[left] ^ fps[at]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = shared >= 8 - max_bits
        near[near] = np.bitwise_count(differ[near]) <= max_bits
        found = left[near].tolist()
        links += [(at, x) for x in found]
        queue += found
        left = left[~near]
    return links


def _postings(classes: DataFrame) -> DataFrame:
    masks = [sum(0xFF << (8 * p) for p in pos) for pos in POSITIONS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    return classes.select(F.explode(keys).alias("key"), "fp", "rep")


def _blocks(members: DataFrame) -> DataFrame:
    """Postings as rows of bounded arrays; a large one gives a row per pair of its blocks."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp", F.lit("block")), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j"))
    )
    return (
        members.select("key", "fp", "rep", F.explode(pairs).alias("pair"))
        .groupBy("key", "pair")
        .agg(F.collect_list("fp").alias("fps"), F.collect_list("rep").alias("reps"))
    )


def links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between representatives of distinct fingerprints.

    ``classes`` has one row per fingerprint ``fp`` with its representative
    ``rep``. The links connect exactly the fingerprints that chains of pairs
    within ``max_bits`` connect.
    """
    postings = _postings(classes)
    # Close fingerprints meet in many postings; of postings with the same members one is enough.
    shared = (
        postings.groupBy("key")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(fp))").alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min("key").alias("key"))
        .select("key", "n")
    )

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        a, b = [], []
        for fps, reps in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
            for i, j in spanning_links(np.array(fps, dtype=np.int64).view(np.uint64), max_bits):
                a.append(reps[i])
                b.append(reps[j])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    blocks = _blocks(join_hot(postings, shared, ["key"]))
    return map_batches(blocks.select("fps", "reps"), batch, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the least doc_id linked to it by any chain.

    Copies share a fingerprint and are linked as one. Documents without a doc_id
    link others but lend no name; a group of only such documents has none.
    Documents without words (null and empty texts too) have fingerprint zero.
    Repeated rows give equal result rows; other columns of ``docs`` are not read.
    """
    if max_bits > 3:
        raise ValueError("the index guarantees pairs of at most 3 differing bits")
    fps = store(fingerprints(docs, words), "simhash")
    rooted = _rooted(fps.groupBy("fp").agg(F.min("doc_id").alias("first")), max_bits)
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return join_hot(fps, join_hot(rooted.select("fp", "root"), firsts, ["root"]).drop("root"), ["fp"])


def _rooted(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``classes`` (one row per ``fp``, with its ``first``) with the fingerprint ``root`` of their group."""
    # Fingerprints stand for themselves, since documents may lack a doc_id or share one.
    classes = store(classes.withColumn("rep", F.col("fp")), "simhash-classes")
    roots = connected_components(links(classes.select("fp", "rep"), max_bits))
    rooted = classes.join(roots, classes.rep == roots.vertex, "left")
    return store(rooted.select("fp", "first", F.coalesce("root", "rep").alias("root")), "simhash-roots")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, one with the least doc_id.

    Rows are judged by their own text: of rows that share a doc_id, near-duplicates
    leave one and different texts all stay. Rows without a doc_id stay.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    named = docs.where("doc_id is not null").select("doc_id", row.alias("row"), "text")
    fps = store(fingerprints(named, keys=("doc_id", "row")), "simhash-rows")
    rooted = _rooted(fps.groupBy("fp").agg(F.min(F.struct("doc_id", "row")).alias("first")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("least"))
    labels = join_hot(rooted.select("fp", "root"), firsts, ["root"]).select("fp", F.col("least.row").alias("least"))
    surplus = (
        join_hot(fps, labels, ["fp"])
        .groupBy(F.col("row").alias("surplus_row"))
        .agg(F.max(F.expr("row = least")).alias("first"), F.count("*").alias("n"))
        .where("not first or n > 1")
    )
    surplus = store(surplus, "simhash-surplus")
    alone = docs.join(surplus, row == F.col("surplus_row"), "left_anti")
    repeated = surplus.where("first")
    if repeated.isEmpty():
        return alone
    # Equal rows that come first in their group: one of them stays.
    return alone.union(docs.join(repeated, row == F.col("surplus_row"), "left_semi").dropDuplicates(["doc_id", "text"]))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
