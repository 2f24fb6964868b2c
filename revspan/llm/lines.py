"""Removal of lines that repeat, or nearly repeat, another line of the corpus.

Equal lines are counted as one from the start, whatever their length. Each
distinct line that has a character shingle gets a MinHash signature over its
shingles; lines that agree in a band of the signature meet as candidates, and
their exact Jaccard similarity decides. Linked lines form components, of which
only the first line stays.

Every line with words takes part. Lines are told apart by 64-bit digests; among
ten billion distinct lines about three pairs share one by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import join_hot, map_batches, possibly_in, rewrite_texts, store, surely_not_in, table
from revspan.operators.links import connected_components

#: Shorter lines have no shingle and are linked to equal ones only.
SHINGLE_CHARS = 8
SIMILARITY = 0.8
#: Eight bands of four values each: lines at the similarity limit meet with a
#: probability of 98.5 percent, those at 0.9 with over 99.99.
BANDS, BAND_ROWS = 8, 4
#: Distinct lines of one band value that a task compares at once, and their characters.
BLOCK, BLOCK_CHARS = 256, 1 << 22
#: Seed of Spark's own xxhash64, so that tasks on either side give a line the same digest.
SEED = 42
#: Code points that are hashed in one go; what they take should fit a processor's cache.
CHUNK = 1 << 17

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * 2 + 1
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the shingle that starts at each code point."""
    n = len(codes) - SHINGLE_CHARS + 1
    h = np.zeros(n, dtype=np.uint32)
    for i in range(SHINGLE_CHARS):
        h ^= codes[i : i + n]
        h *= np.uint32(0x01000193)
    h ^= h >> 15
    h *= np.uint32(0x85EBCA6B)
    return h ^ (h >> 13)


def band_values(lines: list[str]) -> np.ndarray:
    """For each line, of ``SHINGLE_CHARS`` or more characters, one value per band."""
    if not lines:
        return np.zeros((0, BANDS), dtype=np.int64)
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(line) for line in lines])
    starts = np.concatenate([[0], ends[:-1]])
    hashes = np.append(shingle_hashes(codes), np.uint32(0))
    # reduceat takes what lies between two bounds; every other stretch spans two lines.
    bounds = np.stack([starts, ends - SHINGLE_CHARS + 1], axis=1).ravel()
    out = np.zeros((BANDS, len(lines)), dtype=np.uint64)
    mixed = np.empty_like(hashes)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        np.multiply(hashes, factor, out=mixed)
        mixed += shift
        least = np.minimum.reduceat(mixed, bounds)[::2]
        band = i // BAND_ROWS
        out[band] = (out[band] ^ least ^ np.uint64(band)) * _BASE
        out[band] ^= out[band] >> np.uint64(29)
    return out.T.view(np.int64)


def _chunks(rows: pa.RecordBatch) -> Iterator[list[tuple[int, int, int, str]]]:
    """Lines with words, as (doc_id, row, line number, line), some at a time."""
    part, size = [], 0
    for doc_id, row, text in zip(*(c.to_pylist() for c in rows.columns), strict=True):
        for number, line in enumerate((text or "").split("\n")):
            if line.strip():
                part.append((doc_id, row, number, line))
                size += len(line)
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def _row() -> Column:
    """Tells rows apart that share a doc_id or have none; equal rows are one."""
    return F.xxhash64("doc_id", "text")


def _signed_lines(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch):
                ids, owners, numbers, lines = zip(*part, strict=True)
                digests = np.array([xxhash.xxh64_intdigest(line.encode(), SEED) for line in lines], dtype=np.uint64)
                signed = [len(line) >= SHINGLE_CHARS for line in lines]
                values = band_values([line for line, s in zip(lines, signed, strict=True) if s])
                ends = np.cumsum([0, *signed], dtype=np.int32) * np.int32(BANDS)
                bands = pa.ListArray.from_arrays(ends, values.ravel())
                places = [pa.array(c, pa.int64()) for c in (ids, owners, numbers)]
                chars = pa.array([len(line) for line in lines], pa.int64())
                cols = [*places, pa.array(digests.view(np.int64)), chars, bands]
                yield pa.RecordBatch.from_arrays(cols, ["doc_id", "row", "line", "id", "chars", "bands"])

    schema = "doc_id long, row long, line long, id long, chars long, bands array<long>"
    return docs.select("doc_id", _row().alias("row"), "text").mapInArrow(run, schema)


def distinct_shingles(lines: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line, one line after the other, and their counts.

    Shingles are numbered from 0 on; equal ones of a group have equal numbers.
    Shingles are told apart by what a 64-bit integer holds beside the line's
    position: over 50 bits of hash for a few thousand lines.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), [len(line) for line in lines])
    n = len(codes) - SHINGLE_CHARS + 1
    hashes = groups.astype(np.uint64)[owner[:n]]
    for i in range(SHINGLE_CHARS):
        hashes *= _BASE
        hashes += codes[i : i + n]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _BASE
    bits = np.uint64(len(lines).bit_length())
    keys = (hashes >> bits << bits | owner[:n])[owner[:n] == owner[SHINGLE_CHARS - 1 :]]
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    hashes = keys >> bits
    numbers = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
    owner = (keys ^ (hashes << bits)).astype(np.min_scalar_type(len(lines)))
    return numbers[np.argsort(owner, kind="stable")], np.bincount(owner)


def similar_links(lines: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of lines that connect all lines of a group linked by a similarity of ``SIMILARITY`` or more.

    ``groups`` numbers each line's group, in order from 0. A pass compares one
    line of every group with all lines of the group that are not reached yet,
    so near copies of one line take a single pass.
    """
    shingles, sizes = distinct_shingles(lines, groups)
    n, held = len(lines), np.arange(len(lines))
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    new, reached = np.ones(n, dtype=bool), np.zeros(n, dtype=bool)
    marked, backwards = np.zeros(len(shingles), dtype=bool), np.arange(n)[::-1]
    a, b = [], []
    while (open_groups := np.logical_or.reduceat(new, starts)).any():
        # Next are lines reached by a link, then the first that is new.
        best = np.maximum.reduceat((2 * reached + new) * n + backwards, starts)
        pivots = n - 1 - best % n
        at = np.zeros(n, dtype=bool)
        at[pivots[open_groups]] = True
        new[at] = reached[at] = False
        own = shingles[np.repeat(at[held], sizes[held])]
        marked[own] = True
        common = np.zeros(n, dtype=np.int64)
        common[held] = np.add.reduceat(marked[shingles], np.cumsum(sizes[held]) - sizes[held], dtype=np.int64)
        marked[own] = False
        pivot = pivots[groups]
        near = new & (common >= SIMILARITY * (sizes + sizes[pivot] - common))
        a.append(pivot[near])
        b.append(np.flatnonzero(near))
        new[near], reached[near] = False, True
        left = (new | reached) & np.logical_or.reduceat(new, starts)[groups]
        if 2 * sizes[left].sum() < len(shingles):
            shingles = shingles[np.repeat(left[held], sizes[held])]
            held = np.flatnonzero(left)
    return np.concatenate(a), np.concatenate(b)


def _compared(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Links ``a``, ``b`` within each array of lines (``id``, ``text``)."""
    members = rows.column(0).flatten()
    ids, lines = members.field("id").to_numpy(), members.field("text").to_pylist()
    ends = np.cumsum(rows.column(0).value_lengths().to_numpy())
    sizes = np.cumsum([len(line) for line in lines])[ends - 1]
    links, start = [], 0
    # Small groups are compared together, up to a size that suits the processor's cache.
    for last in np.flatnonzero(np.append(sizes[1:] // CHUNK != sizes[:-1] // CHUNK, True)):
        first = ends[start - 1] if start else 0
        groups = np.repeat(np.arange(last + 1 - start), np.diff(ends[start : last + 1], prepend=first))
        links += [ids[first:][found] for found in similar_links(lines[first : ends[last]], groups)]
        start = last + 1
    return pa.RecordBatch.from_arrays([np.concatenate(links[::2]), np.concatenate(links[1::2])], ["a", "b"])


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the lines with a ``wanted`` id; documents stay where they are."""
    each = docs.select(F.explode(F.split("text", "\n")).alias("text")).select(F.xxhash64("text").alias("id"), "text")
    texts = possibly_in(each, wanted, "id").groupBy("id").agg(F.first("text").alias("text"))
    return texts.join(wanted, "id", "left_semi")


def _links(docs: DataFrame, lines: DataFrame) -> DataFrame:
    postings = lines.select("id", "chars", F.explode("bands").alias("key"))
    shared = postings.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
    shared = store(shared.where("least < greatest").select("key"), "line-bands")
    members = store(join_hot(possibly_in(postings, shared, "key").distinct(), shared, ["key"]), "line-candidates")
    texts = store(_texts(docs, members.select("id").distinct()), "line-texts")
    parts = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("chars") / BLOCK_CHARS)).cast("int")
    groups = (
        members.groupBy("key")
        .agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.expr("bit_xor(xxhash64(id))").alias("members"))
        .groupBy("n", "chars", "members")  # similar lines meet in several bands; once is enough
        .agg(F.min("key").alias("key"))
        .select("key", parts.alias("parts"))
    )
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j"))
    )
    blocks = (
        join_hot(members.select("id", "key"), groups, ["key"])
        .join(texts, "id")
        .select("key", F.explode(pairs).alias("pair"), F.struct("id", "text").alias("row"))
        .groupBy("key", "pair")
        .agg(F.collect_list("row").alias("rows"))
    )

    return map_batches(blocks.select("rows"), _compared, "a long, b long")


def _rooted_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``row`` and the ``least`` such entry of each line's component."""
    lines = store(_signed_lines(docs), "lines")
    roots = connected_components(_links(docs, lines))
    repeated = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    linked = roots.select(F.explode(F.array("vertex", "root")).alias("id"))
    several = store(repeated.union(linked), "repeated-lines")
    places = lines.select("doc_id", "line", "row", "id")
    place = F.struct("doc_id", "line", "row")
    # Most lines occur once and are linked to none: they are first themselves, without a join.
    alone = surely_not_in(places, several, "id").select("doc_id", "line", "row", place.alias("least"))
    places = possibly_in(places, several, "id")
    distinct = places.groupBy("id").agg(F.min(place).alias("first"))
    rooted = distinct.join(roots, distinct.id == roots.vertex, "left").select(
        "id", "first", F.coalesce("root", "id").alias("root")
    )
    rooted = store(rooted, "line-roots")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("least"))
    labels = join_hot(rooted.select("id", "root"), firsts, ["root"]).select("id", "least")
    return join_hot(places, labels, ["id"]).drop("id").union(alone)


def _is_first() -> Column:
    return F.struct("doc_id", "line", "row") == F.col("least")


def line_components(docs: DataFrame) -> DataFrame:
    """Each line with words, the first line of its component, and whether it stays.

    Returns ``doc_id``, ``line`` (numbered from 0), ``first_doc_id``,
    ``first_line`` and ``kept``. First is the least doc_id, then the least
    number. Null and empty texts have no such lines. Different texts that share
    a doc_id are told apart; equal rows count as one, whose lines stay in all
    of them or none.
    """
    return _rooted_lines(docs).select(
        "doc_id",
        "line",
        F.col("least.doc_id").alias("first_doc_id"),
        F.col("least.line").alias("first_line"),
        _is_first().alias("kept"),
    )


def drop_lines(text: str, numbers: list[int] | None, spared: re.Pattern | None = None) -> str | None:
    """``text`` without the numbered lines; None if no words are left of a text that lost some.

    Lines in which ``spared`` is found stay as long as other words do.
    """
    if not numbers:
        return text
    gone, lines = set(numbers), text.split("\n")
    if not any(line.strip() for i, line in enumerate(lines) if i not in gone):
        return None
    return "\n".join(line for i, line in enumerate(lines) if i not in gone or spared and spared.search(line))


def deduplicate_lines(docs: DataFrame, spared: str | None = None) -> DataFrame:
    """``docs`` without lines that repeat an earlier one; documents left without words go.

    Documents without a doc_id keep all their lines. Repeated lines in which
    the pattern ``spared`` is found stay where a document keeps other words:
    marks that a later step needs to read the text around them.
    """
    pattern = spared and re.compile(spared)

    def change(text: str, numbers: list[int] | None) -> str | None:
        return drop_lines(text, numbers, pattern)

    gone = _rooted_lines(docs).where(F.col("doc_id").isNotNull() & ~_is_first())
    edits = gone.groupBy(F.col("row").alias("key")).agg(F.collect_set("line").alias("edit"))
    return rewrite_texts(docs, change, edits, F.when(F.col("doc_id").isNotNull(), _row()))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all documents with the line they repeat."""
    return line_components(table(spark, data_dir, "documents"))
