"""URL filters: block and allow rules for hosts with their subdomains and paths, found by hashes of URL parts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.texts import small_side

SHORT = 8  # hex digits of a digest that the join goes by
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_part(url: str, part: int) -> Column:
    """The host (1, with A-Z in lower case) or the path (2) of a URL; empty if it is null or has no ``://``."""
    found = F.coalesce(F.regexp_extract(url, _PARTS, part), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase) if part == 1 else found


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.translate(path, "/", ""))


def _beginning(path: Column, slashes: Column) -> Column:
    """A path up to its slash of that number; nothing for 0."""
    return F.when(slashes > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), slashes), F.lit("/"))).otherwise("")


def rule_keys(rules: DataFrame) -> DataFrame:
    """``rules`` (verdict, host, path) with the digest of their host and of their path up to its last slash."""
    key = F.concat("host", _beginning(F.col("path"), _slashes(F.col("path"))))
    return rules.select("verdict", "host", "path", F.sha2(key.cast("binary"), 256).alias("digest"))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Which of ``rules`` (verdict, host, path) decides on each row of ``pages`` (page_id, url), and its verdict.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest one wins, by host and path together, then by host; of equal
    ones a block.  Each URL is written as every ending of its host with every
    beginning of its path, as far as some rule reaches.  These meet the rules by
    the first digits of their digests; whole digests and paths are then compared.
    Without a fitting rule, ``rule`` is null and the verdict ``otherwise``.  Rules with
    a null host or path never fit.  Repeated rows stay.
    """
    keys = small_side(rule_keys(rules.where("host IS NOT NULL AND path IS NOT NULL")))
    labels, slashes = keys.select(F.coalesce(F.max(_labels(F.col("host"))), F.lit(1)), F.coalesce(F.max(_slashes(F.col("path"))), F.lit(0))).first()
    known = keys.select(F.left("digest", F.lit(SHORT)).alias("_short"), *[F.col(c).alias(f"rule_{c}") for c in keys.columns])
    parts = pages.select("page_id", url_part("url", 1).alias("host"), url_part("url", 2).alias("path"), F.monotonically_increasing_id().alias("row"))
    endings = F.transform(F.sequence(F.lit(1), F.least(_labels(F.col("host")), F.lit(labels))),
                          lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    beginnings = F.transform(F.sequence(F.lit(0), F.least(_slashes(F.col("path")), F.lit(slashes))), lambda n: _beginning(F.col("path"), n))
    written = F.flatten(F.transform(endings, lambda h: F.transform(beginnings, lambda p: F.sha2(F.concat(h, p).cast("binary"), 256))))
    met = parts.withColumn("digest", F.explode(written)).withColumn("short", F.left("digest", F.lit(SHORT))).join(known, F.col("short") == F.col("_short"), "left")
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict").alias("verdict"),
                    F.concat("rule_host", "rule_path").alias("rule"))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(F.when(fits, rank)).alias("best"))
    return best.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def _labels(host: Column) -> Column:
    """Parts of a host name between its dots."""
    return F.length(host) - F.length(F.translate(host, ".", "")) + 1
