"""Web archives (WARC 1.1) compressed record by record with a shared dictionary.

Each archive file starts with a skippable Zstandard frame that holds the
dictionary, followed by one frame per record, so a reader can open any record
on its own and small records still compress well. Spark's text writer writes
the files and commits them task by task; its "line" separator is an empty
skippable frame, which every Zstandard reader passes over. The same separator
lets Spark split a large archive between tasks when it is read.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import join_hot, table
from revspan.sources import sinks

#: Magic number of an empty skippable frame, and its length of zero.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY = b"]*M\x18"

#: Payloads from this size on are archived once; later copies refer to the first.
REVISIT_BYTES = 1000
DICTIONARY_BYTES = 112_640
#: The dictionary is trained on about this many records, and at most this much of each.
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 16_384

_RECORD_ID = "urn:record:"
_NO_ID = "unnumbered"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(records: DataFrame, payload: str = "payload") -> bytes | None:
    """A dictionary for records like these, from a bounded sample of them.

    None if the records are too few or too small for one.
    """
    share = min(1.0, SAMPLE_RECORDS / max(1, records.count()))
    sample = records.sample(share, seed=1).select(F.substring(payload, 1, SAMPLE_BYTES).alias("part")).collect()
    separator = SEPARATOR.encode()
    parts = [part for r in sample if (part := bytes(r["part"])) and separator not in part]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return None
    return None if separator in dictionary else dictionary


def mark_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``digest`` (SHA-1), ``payload_bytes`` and ``refers_to``.

    Of equal payloads of at least ``REVISIT_BYTES``, all but the one with the
    largest ``record_id`` refer to that one. Smaller payloads never do, and
    rows that repeat the largest id are all kept whole.
    """
    known = records.withColumns(
        {"digest": F.unhex(F.sha1("payload")), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    copies = (
        known.where(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("record_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(~F.col("original").eqNullSafe(F.col("record_id")), F.col("original"))
    return join_hot(known, copies, ["digest"], "left").withColumn("refers_to", refers).drop("original")


def _header(fields: list[tuple[str, str | None]]) -> bytes:
    # A line break inside a value would start a new field.
    return "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields if v is not None).encode()


def encode_record(row: dict, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit without its body."""
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(row["payload_bytes"]))])
    block = b"HTTP/1.1 200 OK\r\n" + http + b"\r\n"
    revisit = row["refers_to"] is not None
    if not revisit:
        block += row["payload"]
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{_RECORD_ID}{_NO_ID if row['record_id'] is None else row['record_id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", row["url"]),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(row["digest"]).decode()),
        ("WARC-Refers-To", f"<{_RECORD_ID}{row['refers_to']}>" if revisit else None),
        ("WARC-Profile", _REVISIT if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return b"WARC/1.1\r\n" + _header(fields) + b"\r\n" + block + b"\r\n\r\n"


def compress_record(record: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """One frame that doesn't hold the separator, at which a reader would cut it."""
    frame, separator = compressor.compress(record), SEPARATOR.encode()
    if separator in frame:
        # Bytes of the record stand in the frame as they are; a new block between them parts them.
        stream = compressor.compressobj(size=len(record))
        first, *rest = record.split(separator)
        blocks = [first + separator[:4], *(separator[4:] + part + separator[:4] for part in rest)]
        blocks[-1] = blocks[-1][:-4]
        frame = b"".join(stream.compress(b) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for b in blocks)
        frame += stream.flush()
    return frame


def write_archives(records: DataFrame, path: str, date: str) -> None:
    """Write ``record_id``, ``url`` and ``payload`` (binary) as archives in the folder ``path``.

    ``date`` is the crawl's time in ISO 8601. Null urls leave out the target
    field; no records give archives without records. Each task writes one file.
    """
    dictionary = train_dictionary(records)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = dictionary and zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=words or None)
        first = [DICTIONARY + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch in batches:
            out = [compress_record(encode_record(row, date), compressor) for row in batch.to_pylist()]
            if out:
                out, first = first + out, []
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    marked = mark_revisits(records).select("record_id", "url", "payload", "digest", "payload_bytes", "refers_to")
    written = marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    written.write.option("lineSep", SEPARATOR).text(path)


def decode_record(record: bytes) -> dict:
    """The fields of a record that :func:`encode_record` wrote; checks a payload against its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    whole = fields["WARC-Type"] == "response"
    if whole and hashlib.sha1(body).digest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")

    def number(name: str) -> int | None:
        found = fields.get(name, _NO_ID).strip("<>").removeprefix(_RECORD_ID)
        return None if found == _NO_ID else int(found)

    return {
        "record_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": body if whole else None,
    }


_READ = pa.schema(
    [
        ("record_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("digest", pa.binary()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``path``; without ``payload`` that column is null."""
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary"))
    is_dictionary = F.substring("value", 1, 4) == F.lit(DICTIONARY)
    # One dictionary serves all archives of a run, so the distinct ones are few.
    kept = [bytes(r[0])[8:] for r in frames.where(is_dictionary).distinct().collect()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [zstandard.ZstdCompressionDict(d) for d in kept]
        readers = {w.dict_id(): zstandard.ZstdDecompressor(dict_data=w) for w in words}
        readers[0] = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for frame in batch.column(0).to_pylist():
                used = zstandard.get_frame_parameters(frame).dict_id
                rows.append(decode_record(readers[used].decompress(frame)))
                if not payload:
                    rows[-1]["payload"] = None
            yield pa.RecordBatch.from_pylist(rows, _READ)

    schema = "record_id long, url string, payload_bytes long, digest binary, record_type string, refers_to long, payload binary"
    return frames.where(~is_dictionary).mapInArrow(records, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    pages = table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    path = sinks.fresh_dir(spark, "archives")
    write_archives(pages, path, "2026-01-01T00:00:00Z")
    return read_archives(spark, path, payload=False).select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        F.lower(F.hex("digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
