"""Documents that share most of their word n-grams, found by their overlap.

A T-occurrence search asks for the sets that stand in at least T of a query
set's inverted lists. It merges the short lists with a heap, and looks up what
they give in the long ones by binary search (DivideSkip), so the lists of very
frequent n-grams are never read through.

Sets are dealt to tasks by keys that no similar pair can miss. At the required
similarity two sets of a given size differ in at most D n-grams. Dealt by hash
to more than D parts, at least one part is equal in both, and its content is a key of
both. Unrelated documents hardly share a whole part, even if they share a long
passage, so a frequent n-gram makes no large group.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import join_hot, map_batches, possibly_in, store, table
from revspan.operators.links import connected_components

WORDS = 3
#: Sets are linked if their intersection makes up this percentage of their union.
PERCENT = 90
#: N-grams of the sets that a task searches at once, and of the sets it searches for.
BLOCK = 2_000_000
#: Candidates connected by shared keys are compared as one group up to so many blocks. That moves
#: a set twice per block; beyond it, once per key, of which a set has dozens, costs less.
WHOLE_BLOCKS = 16
#: Weight of a list's length when long lists are told from short ones.
SKIP = 0.01

_LOW = np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: bytes, known: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a UTF-8 text; of all its words if they are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    n = max(1, len(words) - WORDS + 1)
    hashes = np.zeros(n + WORDS - 1, dtype=np.uint64)
    hashes[: len(words)] = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    out = hashes[:n]
    for i in range(1, WORDS):
        out = _mixed(out) + hashes[i : i + n]
    return np.unique(_mixed(out))


def required(a: int, b: int) -> int:
    """Least intersection of linked sets of ``a`` and ``b`` members."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _largest_partner(size: int) -> int:
    return 100 * size // PERCENT


def size_class(size: int) -> tuple[int, int]:
    """First size of the class that ``size`` is in, and of the class before.

    Linked sets are in one class or in neighbouring ones.
    """
    before, first = 0, 1
    while True:
        following = max(first + 1, _largest_partner(first - 1) + 1)
        if size < following:
            return first, before
        before, first = first, following


def part_keys(hashes: np.ndarray, first: int) -> np.ndarray:
    """Keys of a set for the smaller sets of the class that starts at ``first``.

    Linked sets, of which the smaller is in that class, share a key.
    """
    largest = max(first, _largest_partner(first - 1))
    differ = (largest + _largest_partner(largest)) * (100 - PERCENT) // (100 + PERCENT)
    # Of the equal parts, which are one more than the spare ones, some may be empty in both sets.
    spare = (differ + 48) // 64
    parts = differ + 1 + spare
    part = ((hashes >> _LOW) * np.uint64(parts) >> _LOW).astype(np.int64)
    counts = np.bincount(part, minlength=parts)
    ends = np.cumsum(counts)
    totals = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    content = totals[ends] - totals[ends - counts]
    tags = np.arange(parts, dtype=np.uint64) + np.uint64(first << 24)
    keys = _mixed(content ^ _mixed(tags))[counts > 0]
    if parts - len(keys) <= spare:
        return keys
    # All equal parts may be empty in both sets. Such sets also meet by their least hashes: linked
    # sets share one of them. So do many others, if an n-gram is frequent, hence the spare parts.
    least = hashes[: len(hashes) - required(len(hashes), -(-PERCENT * len(hashes) // 100)) + 1]
    return np.concatenate([keys, _mixed(least ^ _mixed(np.array([~np.uint64(first)])))])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def set_keys(hashes: np.ndarray) -> np.ndarray:
    """All keys of a set; none if only equal sets can be linked to it."""
    if _largest_partner(len(hashes)) == len(hashes) and -(-PERCENT * len(hashes) // 100) == len(hashes):
        return np.zeros(0, dtype=np.uint64)
    own, before = size_class(len(hashes))
    return np.concatenate([part_keys(hashes, first) for first in (own, before) if first])


class Lists:
    """Inverted lists of some sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.members, starts = np.unique(flat[order], return_index=True)
        self.ends = np.append(starts, len(flat))
        self.owners = owners[order]
        # Lists lie one behind the other, in order of list and owner, for the binary search.
        self.places = np.repeat(np.arange(len(self.members)), np.diff(self.ends)) * len(sets) + self.owners

    def search(self, query: np.ndarray) -> np.ndarray:
        """Sets that are linked to ``query``."""
        at = np.searchsorted(self.members, query)
        at[at == len(self.members)] = 0
        at = at[self.members[at] == query]
        lengths = self.ends[at + 1] - self.ends[at]
        least = required(len(query), max(int(self.sizes.min()), -(-PERCENT * len(query) // 100)))
        if len(at) < least:
            return np.zeros(0, dtype=np.int64)
        at = at[np.argsort(lengths, kind="stable")]
        n_long = min(int(least / (SKIP * np.log2(lengths.max()) + 1)), least - 1)
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        merged = heapq.merge(*(self.owners[self.ends[i] : self.ends[i + 1]].tolist() for i in short))
        counts = [(owner, sum(1 for _ in same)) for owner, same in groupby(merged)]
        found = np.array([c for c in counts if c[1] >= least - n_long], dtype=np.int64).reshape(-1, 2)
        candidates, shared = found.T
        if n_long:
            probes = long[:, None] * len(self.sizes) + candidates
            hits = np.searchsorted(self.places, probes)
            hits[hits == len(self.places)] = 0
            shared = shared + (self.places[hits] == probes).sum(axis=0)
        union = len(query) + self.sizes[candidates] - shared
        return candidates[100 * shared >= PERCENT * union]


def _signed(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, size ``n``, the set's hash ``id`` and its ``keys``, for every document."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        sizes, ids, keys, known = [], [], [], WordHashes()
        for text in rows.column(2).to_pylist():
            hashes = shingle_set(text or b"", known)
            sizes.append(len(hashes))
            ids.append(xxhash.xxh64_intdigest(hashes.tobytes()))
            keys.append(set_keys(hashes).view(np.int64))
        found = [pa.array(sizes, pa.int64()), pa.array(np.array(ids, dtype=np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*rows.columns[:2], *found], ["doc_id", "row", "n", "id", "keys"])

    return map_batches(rows, batch, "doc_id long, row long, n long, id long, keys array<long>")


def _sets(texts: DataFrame) -> DataFrame:
    """``id``, ``root``, ``size`` and ``hashes`` of the sets of some ``texts`` (``id``, ``root``, ``size``, ``text``)."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        known = WordHashes()
        hashes = [shingle_set(t, known).view(np.int64) for t in rows.column(3).to_pylist()]
        return pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(hashes, pa.list_(pa.int64()))], ["id", "root", "size", "hashes"])

    return map_batches(texts, batch, "id long, root long, size long, hashes array<long>")


def _packed(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of each ``block`` of ``rows`` (``block``, ``id``, ``star``, ``asks``, ``held``) as one array."""
    entry = F.struct("id", "star", "asks", "held", "hashes")
    return rows.join(sets, "id").groupBy("block").agg(F.collect_list(entry).alias("sets"))


def _search(blocks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` of the sets of a block that ask to those that are held there.

    Sets of one ``star`` are known to be connected; only links that connect
    more are returned, so a dense group gives no more links than it has sets.
    """

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        a, b = [], []
        for members in rows.column(0):
            asked, held = (members.values.filter(members.values.field(role)) for role in ("asks", "held"))
            if not len(asked) or not len(held):
                continue
            ids, stars = held.field("id").to_pylist(), held.field("star").to_pylist()
            lists = Lists([np.asarray(h.values).view(np.uint64) for h in held.field("hashes")])
            root: dict[int, int] = {}

            def find(x: int) -> int:
                while x in root:
                    x = root[x]
                return x

            for query, star, hashes in zip(*(asked.field(n) for n in ("id", "star", "hashes")), strict=True):
                for j in lists.search(np.asarray(hashes.values).view(np.uint64)).tolist():
                    own, other = find(star.as_py()), find(stars[j])
                    if own != other:
                        root[own] = other
                        a.append(query.as_py())
                        b.append(ids[j])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return map_batches(blocks.select("sets"), batch, "a long, b long")


def _count(size: str) -> F.Column:
    return F.ceil(F.col(size) / BLOCK).cast("int")


def _shard(blocks: str) -> F.Column:
    return F.pmod(F.xxhash64("id", F.lit("block")), F.col(blocks)).cast("int")


def _within(sets: DataFrame) -> DataFrame:
    """Links within groups (``root``) that one task can hold."""
    both = F.lit(True)
    entry = F.struct("id", F.col("id").alias("star"), both.alias("asks"), both.alias("held"), "hashes")
    return _search(sets.groupBy("root").agg(F.collect_list(entry).alias("sets")))


def _to_pivots(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of each set to the pivot of its groups: in a group of near copies that reaches most."""
    led = store(members.groupBy("id", "n").agg(F.min("pivot").alias("pivot")).where("id != pivot"), "overlap-pivots")
    sizes = led.groupBy("pivot").agg(F.sum("n").alias("size")).withColumn("blocks", _count("size"))
    block = F.struct("pivot", "part").alias("block")
    asked = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = asked.select(block, F.col("pivot").alias("id"), F.col("pivot").alias("star"), F.lit(True).alias("asks"), F.lit(False).alias("held"))
    held = join_hot(led, sizes, ["pivot"]).withColumn("part", _shard("blocks"))
    held = held.select(block, "id", F.col("id").alias("star"), F.lit(False).alias("asks"), F.lit(True).alias("held"))
    return _search(_packed(asked.union(held), sets))


def _across(members: DataFrame, stars: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets of one group that no pivot connects.

    Of each group, the sets outside its largest star are compared with all of it.
    """
    marked = members.join(stars, "id", "left").select("key", "id", "n", F.coalesce("star", "id").alias("star"))
    marked = store(marked, "overlap-stars")
    largest = (
        marked.groupBy("key", "star")
        .agg(F.count("*").alias("count"), F.sum("n").alias("size"))
        .groupBy("key")
        .agg(F.max(F.struct("count", "star", "size")).alias("top"), F.count("*").alias("stars"), F.sum("size").alias("size"))
        .where("stars > 1")
        .select("key", F.col("top.star").alias("top"), "size", (F.col("size") - F.col("top.size")).alias("rest"))
        .select("key", "top", _count("size").alias("blocks"), _count("rest").alias("asking"))
    )
    rows = join_hot(marked, largest, ["key"])
    # Block (i, j) compares the i-th part of the asking sets with the j-th part of all.
    asks = F.when(F.col("star") != F.col("top"), F.pmod(F.xxhash64("id", F.lit("asks")), F.col("asking")).cast("int"))
    rows = store(rows.select("key", "id", "star", "blocks", "asking", asks.alias("i"), _shard("blocks").alias("j")), "overlap-rest")
    as_held = F.transform(F.sequence(F.lit(0), F.col("asking") - 1), lambda i: F.struct(i.alias("i"), F.col("j").alias("j")))
    as_asking = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.col("i").alias("i"), j.alias("j")))
    cells = F.when(F.col("i").isNull(), as_held).otherwise(F.array_union(as_held, as_asking))
    placed = rows.withColumn("cell", F.explode(cells)).select(
        F.struct("key", "cell").alias("block"),
        "id",
        "star",
        F.coalesce(F.col("cell.i") == F.col("i"), F.lit(False)).alias("asks"),
        (F.col("cell.j") == F.col("j")).alias("held"),
    )
    return _search(_packed(placed, sets))


def _links(rows: DataFrame, signed: DataFrame, classes: DataFrame) -> DataFrame:
    postings = signed.select("id", "n", F.explode("keys").alias("key"))
    # Few keys are held by different sets; the bitmap leaves the postings of most others where they are.
    shared = postings.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
    shared = store(shared.where("least < greatest").select("key"), "overlap-shared")
    meeting = store(join_hot(possibly_in(postings, shared, "key").distinct(), shared, ["key"]), "overlap-meeting")
    # An id is a hash itself, so the least one is as good a pivot as any, and their exclusive or tells groups apart.
    groups = (
        meeting.groupBy("key")
        .agg(F.count("*").alias("count"), F.expr("bit_xor(id)").alias("members"), F.min("id").alias("pivot"))
        .groupBy("count", "members", "pivot")  # similar sets share many keys; once is enough
        .agg(F.min("key").alias("key"))
        .select("key", "pivot")
    )
    members = store(join_hot(meeting, groups, ["key"]), "overlap-candidates")
    # All that may be linked to a set is in one group with it. Most groups are small and searched whole.
    met = members.select("id", "n").distinct()
    roots = connected_components(members.select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    rooted = store(met.join(roots, met.id == roots.vertex, "left").select("id", "n", F.coalesce("root", "id").alias("root")), "overlap-groups")
    sizes = rooted.groupBy("root").agg(F.sum("n").alias("size"))
    rooted = store(join_hot(rooted, sizes, ["root"]), "overlap-groups")
    wanted = store(classes.join(rooted, "id").select("id", "row", "root", "size"), "overlap-wanted")
    # Repeated rows lie together after the join, so texts are moved once.
    texts = possibly_in(rows, wanted, "row").join(wanted, "row").dropDuplicates(["row"])
    sets = store(_sets(texts.select("id", "root", "size", "text")), "overlap-sets")
    small = _within(sets.where(F.col("size") <= BLOCK))
    sets = sets.where(F.col("size") > BLOCK).select("id", "hashes")
    large = members.join(rooted.where(F.col("size") > BLOCK).select("id", "root", "size"), "id")
    if large.isEmpty():
        return small
    direct = store(_to_pivots(large, sets), "overlap-links")
    # Each set is linked to one pivot at most.
    stars = direct.select(F.col("b").alias("id"), F.col("a").alias("star"))
    group = F.when(F.col("size") <= WHOLE_BLOCKS * BLOCK, F.col("root")).otherwise(F.col("key"))
    return small.union(direct).union(_across(large.select(group.alias("key"), "id", "n").distinct(), stars, sets))


def overlapping_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least doc_id linked to it by any chain.

    Only ``doc_id`` and ``text`` are read. Equal sets are one until the end, so
    copies cost nothing more. Null texts and texts without words have an empty
    set, linked with nothing. Repeated rows give equal result rows. Documents
    without a doc_id link others but lend no name; a component of only such
    documents has a null component_id.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    rows = docs.select("doc_id", row, F.col("text").cast("binary").alias("text"))
    signed = store(_signed(rows), "overlap-keys")
    classes = store(signed.where("n > 0").groupBy("id").agg(F.min("doc_id").alias("first"), F.min("row").alias("row")), "overlap-classes")
    roots = connected_components(_links(rows, signed, classes))
    rooted = classes.join(roots, classes.id == roots.vertex, "left").select("id", "first", F.coalesce("root", "id").alias("root"))
    rooted = store(rooted, "overlap-roots")
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = join_hot(rooted.select("id", "root"), names, ["root"]).select("id", "component_id")
    alone = signed.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    linked = join_hot(signed.where("n > 0").select("doc_id", "id", F.col("n").alias("n_shingles")), labels, ["id"])
    return linked.select("doc_id", "n_shingles", "component_id").union(alone)


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-gram count and near-duplicate group of every document."""
    return overlapping_documents(table(spark, data_dir, "documents"))
