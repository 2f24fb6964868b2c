"""URL filter with a rule list and mined token rules.

A list of host and path rules judges the URLs it covers. Those verdicts are
the labels from which FP-growth mines combinations of URL tokens (host labels,
path segments, query names) that go with a block; the mined rules judge the
rest. Everything runs as DataFrame operations and Spark's own FP-growth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import join_hot, store, table

#: Verdict and rule (host, then path); a rule covers its host and all subdomains.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCKED = "verdict:block"


@dataclass(frozen=True)
class Mining:
    """Limits of the mined rules."""

    min_support: float = 0.01  # share of labelled URLs that hold the tokens and are blocked
    min_confidence: float = 0.9  # share of the URLs with the tokens that are blocked
    max_tokens: int = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    found = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(found, host).otherwise(""), F.when(found, path).otherwise("")


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        at, _, rest = text.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(f"/{rest}")
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, said).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL, each marked with the part it comes from."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    parts = [
        F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t)),
        F.transform(F.split(path, "/"), lambda t: F.concat(F.lit("path:"), t)),
        F.transform(F.split(query, "&"), lambda t: F.concat(F.lit("query:"), F.substring_index(t, "=", 1))),
    ]
    return F.array_distinct(F.filter(F.concat(*parts), lambda t: ~t.endswith(":")))


def merge_inseparable(urls: DataFrame, labelled: DataFrame, min_support: float) -> DataFrame:
    """``urls`` with each token replaced by the first of those that no labelled URL has apart.

    A path of many fixed segments would give a frequent set for every choice of
    them; as one token it gives one. The tokens that are looked at are frequent,
    so their number is bounded by the tokens of a URL over ``min_support``.
    """
    sets = labelled.groupBy("tokens").agg(F.count("*").alias("n"))
    total = sets.agg(F.sum("n")).first()[0] or 0
    tokens = sets.select("n", F.xxhash64("tokens").alias("set"), F.explode("tokens").alias("token"))
    held = tokens.groupBy("token").agg(F.sum("n").alias("n"), F.expr("bit_xor(set)").alias("sets"))
    together = held.where(F.col("n") >= min_support * total).groupBy("n", "sets").agg(F.array_sort(F.collect_set("token")).alias("tokens"))
    others = {t: r["tokens"][0] for r in together.where("size(tokens) > 1").collect() for t in r["tokens"][1:]}
    if not others:
        return urls
    first = F.create_map(*[F.lit(t) for pair in others.items() for t in pair])
    return urls.withColumn("tokens", F.array_distinct(F.transform("tokens", lambda t: F.coalesce(F.try_element_at(first, t), t))))


def mine_rules(labelled: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Token sets that go with a block: ``antecedent`` and its ``confidence``.

    ``labelled`` has ``tokens`` (distinct) and ``blocked``. Of two rules one of
    which is contained in the other, the shorter stays if it is as sure.
    """
    baskets = labelled.select(
        F.when(F.col("blocked"), F.array_append("tokens", _BLOCKED)).otherwise(F.col("tokens")).alias("items")
    )
    model = FPGrowth(
        itemsCol="items", minSupport=mining.min_support, minConfidence=mining.min_confidence
    ).fit(baskets)
    rules = store(
        model.associationRules.where(F.col("consequent")[0] == _BLOCKED)
        .where(F.size("antecedent") <= mining.max_tokens)
        .select(F.array_sort("antecedent").alias("antecedent"), "confidence"),
        "url-rules",
    )
    wide, short = rules.alias("wide"), rules.alias("short")
    covered = (
        wide.withColumn("token", F.explode("antecedent"))
        .join(short.withColumn("token", F.col("antecedent")[0]), "token")
        .where("size(short.antecedent) < size(wide.antecedent) and short.confidence >= wide.confidence")
        .where("size(array_except(short.antecedent, wide.antecedent)) = 0")
        .select("wide.antecedent")
        .distinct()
    )
    return rules.join(covered, "antecedent", "left_anti")


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``tokens`` sets of ``urls`` that hold all tokens of some rule.

    Rules are indexed by one token each, the one least common in ``urls``, so
    a token that nearly every URL has doesn't meet all rules.
    """
    sets = urls.select("tokens").distinct()
    postings = sets.select("tokens", F.explode("tokens").alias("token"))
    used = rules.select(F.explode("antecedent").alias("token")).distinct()
    common = postings.join(used, "token", "left_semi").groupBy("token").count()
    index = (
        rules.select("antecedent", F.explode("antecedent").alias("token"))
        .join(common, "token")
        .groupBy("antecedent")
        .agg(F.min(F.struct("count", "token"))["token"].alias("token"))
    )
    return (
        postings.join(index, "token")
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .select("tokens")
        .distinct()
    )


def judge_urls(pages: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A null URL, or one without ``://``, has neither host nor path, fits no
    rule and is allowed, as is every URL that neither a listed nor a mined rule
    blocks. Repeated rows repeat their verdict.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"))
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path"))
    urls = store(
        parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), tokens.alias("tokens")),
        "urls",
    )
    urls = merge_inseparable(urls, urls.where("verdict is not null"), mining.min_support)
    labelled = urls.where("verdict is not null").select("tokens", (F.col("verdict") == "block").alias("blocked"))
    open_urls = urls.where("verdict is null")
    blocked = matched(open_urls, mine_rules(labelled, mining)).withColumn("mined", F.lit("block"))
    found = join_hot(open_urls, blocked, ["tokens"], "left").withColumn("verdict", F.coalesce("mined", F.lit("allow")))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return urls.where("verdict is not null").select(columns).union(found.select(columns))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return judge_urls(table(spark, data_dir, "pages"))
