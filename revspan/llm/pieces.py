"""SentencePiece encoding and decoding as joins over a word lattice.

No piece of the vocabulary reaches over a space into the next word, or from
letters into digits and signs, so each run of either is segmented alone: its
substrings are joined to the piece table, the matches form a lattice, and a fold
over the lattice finds the segmentation. Documents then take over the
segmentation of their words.

In a model of merges (BPE) a piece's score is the turn at which it was learned,
not a probability, so the best total score is not what the model means. The
fold takes the lattice's edges in order of score instead and merges two
neighbouring pieces wherever an edge spans exactly them. A merged piece was
always learned after its parts, so one pass gives the model's own encoding.

The most frequent words, a bounded number, are segmented once for the whole
corpus and handed to every task. Most other words stand in one or two documents.
Bringing them and their texts together would move more than the texts hold, so
their lattices are built where the texts lie, and no text is moved.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import map_batches, store, table

SPACE = "▁"
#: The most frequent words, which every task knows from the start.
FREQUENT = 50_000
#: Longest word among them; exploded, a word takes space by the square of its length.
FREQUENT_LENGTH = 64
#: Words that a task remembers before it forgets all but the frequent ones.
HELD = 200_000
#: Documents that are encoded or decoded at once.
SLICE = 500
#: Distinct words whose lattices one task builds.
TASK_WORDS = 20_000
#: A word is a run of letters or of other characters. Spaces belong to the word they
#: precede; a line break is in no piece.
WORD = regex.compile(rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}\n]+|{SPACE}+|\n")


@lru_cache(maxsize=1)
def load_pieces(path: str) -> tuple[list[tuple[str, int, float]], list[int], list[bytes]]:
    """Pieces with id and score, the ids of the 256 single bytes, and the bytes of every id.

    A model with pieces that reach over several words is refused.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    single = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    content = [b""] * len(ids)
    for i in plain:
        content[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
    for b, i in enumerate(single):
        content[i] = bytes([b])
    pieces = [(model.id_to_piece(i), i, model.get_score(i)) for i in plain]
    mixed = [piece for piece, _, _ in pieces if not WORD.fullmatch(piece)]
    if mixed:
        raise ValueError(f"{path} has pieces of several words, such as {mixed[0]!r}")
    return pieces, single, content


def cut(text: str | None) -> list[str]:
    """The words of a text, each with the spaces before it; the first gets one more."""
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = Counter(chain.from_iterable(cut(text.as_py()) for text in rows.column(0)))
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return map_batches(docs.select("text"), batch, "word string, n long").groupBy("word").agg(F.sum("n").alias("count"))


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few at a time, so that memory holds the ids of few documents."""
    for rows in batches:
        for at in range(0, rows.num_rows, SLICE):
            yield rows.slice(at, SLICE)


def merged(word: str, edges: Iterable[tuple[float, int, int]], ids: dict[str, int], single: list[int]) -> list[int]:
    """Piece ids of a word whose lattice has the ``edges`` (turn, start and end), in order of turn and start.

    A character that is no piece becomes its UTF-8 bytes.
    """
    ends = [*range(1, len(word) + 1), 0]  # where the piece that starts at a place ends; 0 if none does
    for _, start, end in edges:
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle] = end, 0
    out, start = [], 0
    while start < len(word):
        piece = word[start : ends[start]]
        found = ids.get(piece)
        out += [single[b] for b in piece.encode()] if found is None else [found]
        start = ends[start]
    return out


def segment_words(words: DataFrame, path: str) -> DataFrame:
    """``word`` and its piece ``ids``, for distinct words.

    Of equal pieces the leftmost are merged first. ``words`` is read twice, so
    pass a stored table.

    Words are dealt to tasks before they are exploded: their edges then already
    lie together, and only the words themselves are shuffled.
    """
    words = words.select("word").repartition(-(-words.count() // TASK_WORDS) or 1, "word")
    table_, single, _ = load_pieces(path)
    ids = {piece: i for piece, i, _ in table_}
    longest = max(map(len, ids))
    vocabulary = words.sparkSession.createDataFrame(table_, "piece string, id int, score double")
    size = F.length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(1), size)).alias("at"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("at") + 1))
    parts = starts.select("word", "at", F.explode(lengths).alias("n")).withColumn(
        "piece", F.substring("word", F.col("at"), F.col("n"))
    )
    # The vocabulary has a fixed size.
    edges = parts.join(F.broadcast(vocabulary), "piece", "left").where("id is not null or n = 1")
    edge = F.struct(
        (-F.coalesce("score", F.lit(0.0))).alias("turn"),
        (F.col("at") - 1).alias("start"),
        (F.col("at") + F.col("n") - 1).alias("end"),
    )
    lattices = edges.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            merged(word, [tuple(e.values()) for e in edges], ids, single)
            for word, edges in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True)
        ]
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(pa.int32()))], ["word", "ids"])

    return map_batches(lattices, batch, "word string, ids array<int>")


class Segments(dict):
    """Piece ids of words, as 32-bit integers. A word is segmented when it is first asked for."""

    def __init__(self, known: dict[str, list[int]], pieces: list[tuple[str, int, float]], single: list[int]):
        super().__init__((word, array("i", ids).tobytes()) for word, ids in known.items())
        self.ids = {piece: i for piece, i, _ in pieces}
        self.single = single
        # The turn of every piece; what only begins a piece never has its turn.
        self.turns = {piece[:n]: inf for piece in self.ids for n in range(2, len(piece))}
        self.turns.update((piece, -score) for piece, _, score in pieces)

    def __missing__(self, word: str) -> bytes:
        edges, turn_of, size = [], self.turns.get, len(word)
        for start in range(size - 1):
            for end in range(start + 2, size + 1):
                turn = turn_of(word[start:end])
                if turn is None:
                    break
                if turn < inf:
                    edges.append((turn, start, end))
        edges.sort()
        found = self[word] = array("i", merged(word, edges, self.ids, self.single)).tobytes()
        return found


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and piece ``ids`` of every document.

    A null or empty text has no pieces. Rows that repeat a doc_id each keep
    their own result.
    """
    counts = word_counts(docs).where(F.length("word") <= FREQUENT_LENGTH)
    frequent = store(counts.orderBy(F.desc("count"), "word").limit(FREQUENT), "words")
    known = {r["word"]: r["ids"] for r in segment_words(frequent, path).collect()}  # at most FREQUENT
    pieces, single, _ = load_pieces(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = Segments(known, pieces, single)
        for rows in in_slices(batches):
            found = [b"".join(map(segments.__getitem__, cut(text.as_py()))) for text in rows.column(1)]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([rows.column(0), ids], ["doc_id", "ids"])
            if len(segments) > HELD:
                segments = Segments(known, pieces, single)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; the space before the first word goes."""
    content = load_pieces(path)[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_slices(batches):
            ids = (i.values.to_numpy().tolist() for i in rows.column("ids"))
            texts = [b"".join(map(content.__getitem__, i)).decode("utf-8", "replace").removeprefix(" ") for i in ids]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names)

    names = [*encoded.columns, "text"]
    return encoded.mapInArrow(run, f"{', '.join(f'`{n}` {t}' for n, t in encoded.dtypes)}, text string")


def piece_model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    return decode(encode(table(spark, data_dir, "documents"), piece_model_path()), piece_model_path())
