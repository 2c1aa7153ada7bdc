"""Rules of hosts and paths that allow or block addresses.

Each address is expanded into its host suffixes combined with its path prefixes.  A short prefix of
their digests finds possible rules in an equi-join, the full digest confirms them, and the longest
rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.materialize import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
#: Bytes of a digest that the join compares.
SHORT_DIGEST = 4

#: Rules of the corpus: verdict, host, path.
CORPUS_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    before_query = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    host = F.substring_index(before_query, "/", 1)
    path = F.substring(before_query, F.length(host) + 1, F.length(url))
    return _lower(host), F.coalesce(path, F.lit(""))


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit(" "), path), 256))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Verdict on the url of every page: page_id, host, path, rule and verdict.

    ``rules`` has the columns verdict (allow or block), host and path.  A rule fits its host and all
    subdomains if the path of the url starts with the rule's.  The rule with the longest text (host and
    path) wins, then the one with the longer host, then block before allow.  Rules with an
    empty or null host are left out, a null path is an empty one.  Where no rule fits, rule is null and the verdict is
    ``otherwise``; so for null urls and urls without ``://``.  Repeated pages are judged one by one.
    """
    rules = rules.where("host != ''").select(
        "verdict", _lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path")
    ).distinct()
    # only expansions as long as some rule can match: a few numbers, bounded by the longest rule
    open_ended = F.when(~F.endswith("rule_path", F.lit("/")), F.length("rule_path"))
    numbers = [_labels(F.col("rule_host")), F.length("rule_path"), open_ended]
    labels, lengths, within = (
        F.lit(found).cast("array<int>") for found in rules.agg(*(F.sort_array(F.collect_set(n)) for n in numbers)).first()
    )

    host, path = F.col("host"), F.col("path")
    suffixes = F.transform(
        F.filter(labels, lambda n: n <= _labels(host)), lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
    ends_here = lambda n: F.array_contains(within, n) | (F.substring(path, n, F.lit(1)) == "/")
    prefixes = F.transform(
        F.filter(lengths, lambda n: (n <= F.length(path)) & ends_here(n)), lambda n: F.substring(path, F.lit(1), n)
    )
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: _digest(s, p))))

    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url")
    parts = dict(zip(("host", "path"), address_parts(F.col("url"))))
    expanded = rows.withColumns(parts).select("row", "page_id", "url", F.explode_outer(expressions).alias("digest"))
    digest = _digest(F.col("rule_host"), F.col("rule_path"))
    precedence = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        F.col("verdict"),  # block after allow
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    keyed = rules.select(digest.alias("rule_digest"), precedence.alias("found"))
    keyed = broadcast_if_small(keyed.withColumn("short", F.substring("rule_digest", 1, SHORT_DIGEST)))
    same = (F.substring("digest", 1, SHORT_DIGEST) == F.col("short")) & (F.col("digest") == F.col("rule_digest"))
    # all expansions of a page stand in one partition, so one row of each is shuffled
    best = expanded.join(keyed, same, "left").groupBy("row", "page_id", "url").agg(F.max("found").alias("found"))
    return best.withColumns(parts).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")
    )
