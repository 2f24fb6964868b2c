"""Secret scan with a ledger of scanned contents.

Texts are addressed by the SHA-256 of their content. The ledger, a Parquet
table in a shared folder, records for each content and rule version what was
found, so a later run scans only contents or rules it has not met; copies and
unchanged versions of a document cost a hash. Findings are then joined back to
every document that holds the content.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import join_key, map_batches, rewrite_texts, store, table
from revspan.sources import sinks

#: First and last line of a private key in PEM form.
KEY_BEGIN, KEY_END = (rf"-----{edge} [A-Z ]*PRIVATE KEY-----" for edge in ("BEGIN", "END"))
#: What parts the lines of a key: white space, also escaped, and the marks of quoted or joined strings.
_GAP = r"""(?:\\[nrt]|[\s"'`,>\\]|\+(?=\s))*+"""
#: A private key with all its Base64 lines. Without an end line it reaches as far as
#: long pieces of Base64 do, and over a shorter last one that is padded or fills its line.
_KEY = (
    rf"{KEY_BEGIN}(?:{_GAP}(?:Proc-Type|DEK-Info):\x20*[^\s\\]+)*+"
    rf"(?:[A-Za-z0-9+/=\s\"'`,>\\]*+{KEY_END}"
    rf"|(?:{_GAP}[A-Za-z0-9+/]{{16,}}+=*+)++(?:{_GAP}[A-Za-z0-9+/]{{1,15}}+=++|\r?\n[A-Za-z0-9+/]{{1,15}}+(?=\s*?(?:\n|\Z)))?"
    r")?"
)

#: Kind, pattern, number of the group that holds the value, least length of the value.
#: The first three kinds are the base rules; their order breaks ties between spans.
RULES = [
    (
        "assign",
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
        r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("private_key", _KEY, 0, 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    ("host_token", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
]
BASE_KINDS = ("assign", "access", "hex")
#: Change it with the rules: contents scanned under another version are scanned again.
RULE_VERSION = 2

SPANS = "array<struct<start: long, kind: int, end: long>>"
LEDGER = f"blob binary, rule_version int, spans {SPANS}"

_PATTERNS = [(re.compile(p), group, least) for _, p, group, least in RULES]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) in code points, by start, then kind.

    Matches of a kind don't overlap. One whose value is too short is dropped
    after matching, so it still hides what lies inside it.
    """
    found = []
    for kind, (pattern, group, least) in enumerate(_PATTERNS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _scan(blobs: DataFrame, rule_version: int) -> DataFrame:
    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        spans = [
            [{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(t.decode("utf-8", "replace"))]
            for t in rows.column(1).to_pylist()
        ]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
        version = pa.array([rule_version] * rows.num_rows, pa.int32())
        return pa.RecordBatch.from_arrays(
            [rows.column(0), version, pa.array(spans, kind)], ["blob", "rule_version", "spans"]
        )

    return map_batches(blobs, batch, LEDGER)


def _blob(text: F.Column) -> F.Column:
    """Address of a content: the SHA-256 of its UTF-8 bytes."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def scan_documents(
    docs: DataFrame, ledger_dir: str, rule_version: int = RULE_VERSION
) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` of every document, scanning only new contents.

    ``ledger_dir`` holds the ledger of earlier runs, or nothing yet; what this
    run scans is added to it. A null text counts as empty. Copies are scanned
    once and each keeps its result row; only rows that repeat both id and text,
    and runs that fail before their ledger entries are committed, scan again.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # The document to read a content from; those without an id go by a hash of their text.
    owner = F.coalesce("doc_id", F.xxhash64("text"))
    paths = store(docs.select("doc_id", _blob(F.col("text")).alias("blob"), owner.alias("owner")), "blob-paths")
    unseen = paths.groupBy("blob").agg(F.min("owner").alias("owner"))
    if sinks.path_exists(spark, ledger_dir):
        known = spark.read.schema(LEDGER).parquet(ledger_dir).where(F.col("rule_version") == rule_version)
        unseen = unseen.join(known, "blob", "left_anti")
    owners = store(unseen, "blob-owners")
    texts = docs.select(owner.alias("owner"), text.alias("text")).join(owners, "owner")
    # Rows that repeat a doc_id may differ in text; the content decides.
    fresh = texts.where(F.unhex(F.sha2("text", 256)) == F.col("blob")).select("blob", "text")
    _scan(fresh, rule_version).write.mode("append").parquet(ledger_dir)

    ledger = (
        spark.read.schema(LEDGER)
        .parquet(ledger_dir)
        .where((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
        .groupBy("blob")
        .agg(F.first("spans").alias("spans"))
        .withColumn("_key", join_key("blob"))
        .drop("blob")
    )
    none = F.array().cast(SPANS)
    return (
        paths.withColumn("_key", join_key("blob"))
        .join(ledger, "_key", "left")
        .select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))
    )


def _digest_text(spans) -> F.Column:
    names = F.array(*[F.lit(r[0]) for r in RULES])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )


def _of_kind(kind: str) -> F.Column:
    at = [r[0] for r in RULES].index(kind)
    return F.size(F.filter("spans", lambda s: s["kind"] == at)).cast("long")


def redact(docs: DataFrame, ledger_dir: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``; the others stay as they are."""
    found = scan_documents(docs, ledger_dir).where(F.size("spans") > 0)
    edits = found.groupBy(F.col("blob").alias("key")).agg(F.first("spans").alias("edit"))

    def change(text: str, spans: list | None) -> str:
        return replace_spans(text, [(s["start"], s["end"]) for s in spans or []], mark)

    return rewrite_texts(docs, change, edits, _blob(F.col("text")))


def replace_spans(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """``text`` with each run of overlapping ``spans`` (ordered by start) replaced."""
    out, done = [], 0
    for start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    found = scan_documents(table(spark, data_dir, "documents"), sinks.fresh_dir(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[_of_kind(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_digest_text(base).cast("binary"), 256).alias("base_sha256"),
        _digest_text(F.col("spans")).alias("spans"),
    )
