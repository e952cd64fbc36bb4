"""Allowing and blocking URLs by host and path rules, in SQL functions only.

A URL is expanded into every host suffix and path prefix that some rule could name. These
expressions meet the rules in an equi-join on the first bytes of their SHA-256 digests, so the cost
doesn't grow with the number of rules. The full digest then confirms a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from tillhouse.llm.tasks import sanitize_text
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """From `pages` (page_id, url) to (page_id, host, path, rule, verdict), row for row.

    `rules` has (host, path, verdict). A rule fits its host and all subdomains if the URL's path
    starts with the rule's. The longest rule wins, then the one with the longer host, then a block.
    `rule` is the winner's host and path; without one it is null and the verdict is `default`.

    The host follows the first `://` and is compared with A to Z lower-cased; a port or user name
    is part of it. A URL that is null or has no `://` has an empty host and path. Every row is
    judged on its own, whatever its id. A rule with a null path fits every path; one without a host
    or verdict is ignored. Other columns are ignored.
    """
    path = regexp_extract(sanitize_text("url"), _HOST_PATH_PATTERN, 2)
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), path.alias("path")
    )
    rules = materialize(_with_hash_prefix(_normalize_rules(rules), prefix_bytes))

    # These lists are no longer than the longest rule.
    depths, lengths = rules.agg(
        collect_set(_host_depth(col("host"))), collect_set(F.length("path"))
    ).first()
    depths = sorted(depths) or [1]
    lengths = sorted(lengths) or [0]

    # URLs that no rule can tell apart are expanded once.
    stem = struct(
        substring_index("host", ".", -depths[-1]).alias("host"),
        substring("path", 1, lengths[-1]).alias("path"),
    )
    urls = urls.withColumn("stem", stem)
    expressions = _with_hash_prefix(
        _expand_url_expressions(urls.select("stem").distinct(), depths, lengths),
        prefix_bytes,
    )
    winners = materialize(
        _select_best_rules(expressions.select("stem", "prefix", "digest"), rules)
    )
    return lookup_join(urls, winners, "stem", spread_by=["page_id"], how="left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def extract_host(url: Column | str) -> Column:
    """The URL's host as `judge_urls` reads it; never null."""
    return _ascii_lower(regexp_extract(sanitize_text(url), _HOST_PATH_PATTERN, 1))


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_depth(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _normalize_rules(rules: DataFrame) -> DataFrame:
    tidy = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    return tidy.filter("host != '' AND verdict IS NOT NULL")


def _with_hash_prefix(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    """Add the `digest` of each (host, path), and its first bytes as `prefix`."""
    digest = unhex(sha2(concat_ws("/", "host", "path"), 256))
    prefix = substring("digest", 1, prefix_bytes)
    return expressions.withColumn("digest", digest).withColumn("prefix", prefix)


def _expand_url_expressions(
    stems: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """(stem, host, path) for each of a stem's host suffixes and path prefixes of these sizes."""
    host = col("stem.host")
    path = col("stem.path")
    own_depths = F.filter(lit(depths), lambda depth: depth <= _host_depth(host))
    own_lengths = F.filter(lit(lengths), lambda length: length <= F.length(path))
    suffixes = transform(
        own_depths,
        lambda depth: call_function("substring_index", host, lit("."), -depth),
    )
    prefixes = transform(own_lengths, lambda length: left(path, length))
    return stems.withColumn("host", explode(suffixes)).withColumn(
        "path", explode(prefixes)
    )


def _select_best_rules(expressions: DataFrame, rules: DataFrame) -> DataFrame:
    name = concat("host", "path")
    precedence = struct(
        F.length(name),
        F.length("host"),
        col("verdict") == BLOCK,
        name.alias("rule"),
        "verdict",
    )
    ranked = rules.select(
        "prefix", col("digest").alias("rule_digest"), precedence.alias("rank")
    )
    # Checking digests inside the aggregate keeps the optimizer from adding them to the join key.
    confirmed = when(col("digest") == col("rule_digest"), col("rank"))
    best = (
        expressions.join(ranked, "prefix")
        .groupBy("stem")
        .agg(F.max(confirmed).alias("best"))
    )
    return best.select("stem", "best.rule", "best.verdict")
