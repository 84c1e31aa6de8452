"""Allowing and blocking URLs by rules on hosts and paths.

Each URL is expanded into the `host-suffix + path-prefix` expressions that a rule could equal. These
are joined to the rules on four bytes of their SHA-256, a match is confirmed by the full digest, and
the longest confirmed rule decides. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    substring,
)

from rowfence.functions.text import ascii_lower
from rowfence.llm.rows import unpack_row_struct, row_struct
from rowfence.operators.joins import Lookup, join_lookup

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Every row of `pages` with the `host` and `path` of its `url`, its `rule` and its `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule fits its host and all subdomains if the URL's
    path starts with the rule's. The longest rule wins, then the longer host, then `block`. Without
    a fitting rule, `rule` is null and the verdict is `default`.

    A URL that is null or has no `://` has an empty host and path. Repeated rows stay repeated, and
    input columns named like the added ones are replaced. Rules without host or verdict are ignored;
    a rule's null path fits every path.
    """
    urls = _parse_urls(pages)
    judged = join_lookup(
        urls, _match_rules(urls, rules, prefix_bytes), ["host", "path"], "left"
    )
    judged = judged.withColumn("verdict", coalesce("verdict", lit(default)))
    return unpack_row_struct(judged, "host", "path", "rule", "verdict")


def drop_blocked(
    pages: DataFrame, rules: DataFrame, prefix_bytes: int = 4
) -> DataFrame:
    """The rows of `pages`, unchanged, that `judge_urls` does not block."""
    urls = _parse_urls(pages)
    blocked = _match_rules(urls, rules, prefix_bytes).filter("verdict = 'block'")
    return unpack_row_struct(
        join_lookup(urls, blocked.select("host", "path"), ["host", "path"], "anti")
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    return pages.select(
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        row_struct(),
    )


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """(host, path, rule, verdict), once for each URL that some rule fits."""
    index = _build_rule_index(rules, prefix_bytes)
    expressions = _expand_url_expressions(
        urls, index.figures["label_counts"], index.figures["path_lengths"]
    )
    probes = expressions.withColumn("prefix", _hash_prefix("digest", prefix_bytes))
    confirmed = index.join(probes, "prefix").filter("digest = rule_digest")
    precedence = "struct(length(rule), labels, verdict = 'block', verdict)"
    winner = expr(f"max_by(struct(rule, verdict), {precedence}) AS winner")
    return (
        confirmed.groupBy("host", "path").agg(winner).select("host", "path", "winner.*")
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> Lookup:
    """The rules by hash prefix, with the label counts and path lengths that occur among them."""
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    hashed = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        concat(host, path).alias("rule"),
        "verdict",
        _digest(host, path).alias("rule_digest"),
        _label_count(host).alias("labels"),
        length(path).alias("path_length"),
    )
    return Lookup.of(
        hashed.distinct().withColumn(
            "prefix", _hash_prefix("rule_digest", prefix_bytes)
        ),
        label_counts="collect_set(labels)",
        path_lengths="collect_set(path_length)",
    )


def _expand_url_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """(host, path, digest) for the suffixes and prefixes of a size that some rule has.

    No other expression could match, and so a very long URL costs no more than a short one.
    """

    def each(sizes: list[int]) -> Column:
        return explode(lit(sorted(sizes)).cast("array<int>"))

    suffixes = urls.select("host", "path", each(label_counts).alias("kept_labels"))
    suffixes = suffixes.filter(col("kept_labels") <= _label_count(col("host")))
    pairs = suffixes.withColumn("kept_length", each(path_lengths))
    suffix = expr("substring_index(host, '.', -kept_labels)")
    digest = _digest(suffix, left("path", "kept_length")).alias("digest")
    return pairs.filter("kept_length <= length(path)").select("host", "path", digest)


def _label_count(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _digest(host: Column, path: Column) -> Column:
    """SHA-256 of an expression; `#` is in no host or path, so it keeps the two apart."""
    return sha2(concat(host, lit("#"), path), 256)


def _hash_prefix(digest: str, size: int) -> Column:
    if not 1 <= size <= 7:
        raise ValueError(f"A hash prefix takes 1 to 7 bytes, not {size}.")
    return conv(substring(digest, 1, 2 * size), 16, 10).cast("long")
