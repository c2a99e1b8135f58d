"""Allowlist and blocklist filtering of web pages by their URLs and URL aliases.

Uses only DataFrame operations, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    inline,
    left,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from chargelake.llm.components import connected_components
from chargelake.sources.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TRACKING_PARAM = r"(?i)^(utm_\w*|fbclid|gclid|msclkid)(=|$)"

# Comments and scripts are matched too, so that tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL = r"""(?is)^link.*\srel\s*=\s*["']?\s*canonical\b"""
_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_LINK_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET = (
    r"""(?i)\scontent\s*=\s*["']?\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]+)"""
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`apply_url_rules` from a small list of (verdict, host, path) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(0, 1, 1, 1).select(inline(typed_rows))


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the ``target`` of each canonical link and meta refresh in ``html``, resolved against ``url``."""
    tags = pages.select(
        "url", explode_outer(regexp_extract_all("html", lit(_TAGS), 1)).alias("tag")
    )
    tag = col("tag")
    target = when(tag.rlike(_CANONICAL), regexp_extract(tag, _LINK_TARGET, 1)).when(
        tag.rlike(_REFRESH), regexp_extract(tag, _REFRESH_TARGET, 1)
    )
    links = tags.select(
        "url", replace(target, lit("&amp;"), lit("&")).alias("target")
    ).filter("target != ''")
    return links.withColumn("target", _resolve_url(col("url"), col("target")))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply ``rules`` (``verdict``, ``host``, ``path``) to ``pages`` (``page_id``, ``url``, ``html``).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule wins,
    with ties going to allow rules and then to the longer host. URLs connected by canonical links, meta refreshes or
    ``redirects`` (``url``, ``target``, as in a crawl log) are aliases, even through URLs that were never fetched.
    A page with no matching rule is blocked if a rule blocks any of its aliases, and is allowed otherwise. An explicit
    allow is never overridden and does not propagate, so a blocked site cannot bypass a rule by linking to an allowed one.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` or null, the ``verdict``, and for inherited blocks
    ``blocked_alias``, the first blocked alias in sort order. Each input row yields one output row, including duplicates
    and null ids. A null URL, or one without ``://``, has an empty host and path and no alias, and is allowed.
    """
    spark = pages.sparkSession
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    with workspace(spark, "aliases") as store:
        rules = materialize(_rank_rules(rules), "url-rules")
        edges = store(links).select(
            _normalise_url(col("url")).alias("url"),
            _normalise_url(col("target")).alias("target"),
        )
        aliases = connected_components(edges, store)
        parsed_urls = aliases.withColumns(
            _parse_host_and_path(concat(lit("://"), "node"))
        )
        blocked = parsed_urls.join(
            _match_rules(parsed_urls, rules), ["host", "path"]
        ).filter(col("verdict") == BLOCK)
        blocked_components = store(
            blocked.groupBy("component").agg(F.min("node").alias("blocked_alias"))
        )
        blocked_aliases = materialize(
            aliases.join(blocked_components, "component").select(
                "node", "blocked_alias"
            ),
            "blocked-aliases",
        )

    url = col("url")
    parsed_urls = pages.select("page_id", url).withColumns(
        _parse_host_and_path(url) | {"node": _normalise_url(url)}
    )
    matched_rules = materialize(_match_rules(parsed_urls, rules), "fitting-rules")
    joined = parsed_urls.join(matched_rules, ["host", "path"], "left").join(
        blocked_aliases, "node", "left"
    )
    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "verdict", when(blocked_alias.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _normalise_url(url: Column) -> Column:
    """Strip the scheme, fragment and tracking parameters and resolve dot segments. Return null if there is no host."""
    host, path = _parse_host_and_path(url).values()

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    resolved_path = array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), resolve_segment), "/"
    )
    normalised_path = coalesce(
        nullif(when(path.contains("/."), resolved_path).otherwise(path), lit("")),
        lit("/"),
    )
    parameters = split(regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    query = array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM)), "&"
    )
    return when(
        host != "",
        concat_ws("?", concat(host, normalised_path), nullif(query, lit(""))),
    )


def _resolve_url(base_url: Column, target: Column) -> Column:
    """Resolve a possibly relative link ``target`` against ``base_url``."""
    prefix = (
        when(target.rlike(r"^[A-Za-z][\w+.-]*:"), "")
        .when(target.startswith("//"), regexp_extract(base_url, r"^[^/]*", 0))
        .when(target.startswith("/"), regexp_extract(base_url, r"^.*?://[^/?#]*", 0))
        .when(target.startswith("?"), regexp_extract(base_url, r"^[^?#]*", 0))
        .when(target.startswith("#"), regexp_extract(base_url, r"^[^#]*", 0))
        .otherwise(
            concat(
                regexp_extract(base_url, r"^.*?://[^/?#]*(?:[^?#]*(?=/))?", 0), lit("/")
            )
        )
    )
    return concat(prefix, target)


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Keep the highest-priority rule (``claim``) per host and path. Drop rules without a host or a valid verdict."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    priority = struct(
        length(concat(host, path)).alias("length"),
        (col("verdict") == ALLOW).alias("allows"),
        length(host).alias("host_length"),
        concat(host, path).alias("rule"),
        "verdict",
    )
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.groupBy(host.alias("domain"), path.alias("prefix")).agg(
        F.max(priority).alias("claim")
    )


def _match_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each ``host`` and ``path`` with a match.

    Uses two equi-joins: first on the host and its parent domains, then on the path prefix at each length that the
    domain has rules for. The cost per URL is therefore no higher for millions of rules than for a short list.
    """
    label_counts = sequence(lit(1), regexp_count("host", lit(r"\.")) + 1)
    domains = parsed_urls.select(
        "host", "path", explode(label_counts).alias("n_labels")
    ).selectExpr("host", "path", "substring_index(host, '.', -n_labels) AS domain")
    prefix_lengths = rules.select(
        "domain", length("prefix").alias("n_chars")
    ).distinct()
    prefixes = domains.join(prefix_lengths, "domain").withColumn(
        "prefix", left("path", "n_chars")
    )
    best_matches = (
        prefixes.join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max("claim").alias("claim"))
    )
    return best_matches.select("host", "path", "claim.rule", "claim.verdict")
