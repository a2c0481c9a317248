"""Apply allow and block rules to URLs and their aliases, using only DataFrame operations.

Redirects and canonical links form edges between addresses of the same page. Each connected component is an alias
class, and a block on one address propagates to the whole class, so a blocked site cannot bypass the filter with a
different URL. An address that a rule explicitly allows is never blocked through its aliases.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.execution import broadcast_if_small, save
from tallydock.operators.components import connected_components
from tallydock.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_PATH_PATTERN = r"^([^/?]*)([^?]*)"
_HOST_AFFIX_PATTERN = r"^(www|m)\.(?=[^.]+\.[^.:])|\.?(:80|:443)?\z"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(utm_[a-z]+|gclid|fbclid)=[^&]*&?"
# Comments and scripts are matched only to skip the tags inside them.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link.*?\srel\s*=\s*["']?\s*canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^meta.*?\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_LINK_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^"'\s]*)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``classify_pages`` from ``(verdict, host, path)`` tuples."""
    rule = F.explode(
        F.from_json(F.lit(json.dumps(list(rules))), "array<array<string>>")
    ).alias("rule")
    return (
        spark.range(0, 1, 1, 1)
        .select(rule)
        .selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; ``rules`` needs ``verdict``, ``host`` and ``path``. A rule
    matches its host and all subdomains by path prefix. The longest matching rule takes precedence, and allow wins
    ties. A page with no matching rule is allowed unless one of its aliases is blocked, in which case ``blocked_alias``
    holds the first such alias in sort order. Aliases come from canonical links, meta refresh tags and the crawler's
    ``redirects`` (``url``, ``target``), and do not have to appear in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases and is allowed. Null or empty HTML
    yields no links, and long HTML is not truncated. Rules with a missing host or unknown verdict are ignored, and a
    null path matches every path. Duplicate rows and null ids are preserved, empty inputs are supported, and extra
    columns are ignored.
    """
    edges = _build_alias_edges(pages, redirects)
    non_roots = connected_components(edges).toDF("address", "alias_class")
    members = non_roots.unionByName(
        non_roots.select(
            F.col("alias_class").alias("address"), "alias_class"
        ).distinct()
    )
    page_addresses = pages.select(
        "page_id", _normalize_url(F.col("url")).alias("address")
    )

    addresses = (
        page_addresses.select("address")
        .unionByName(members.select("address"))
        .dropna()
        .distinct()
    )
    rule_matches = save(_apply_rules(addresses, rules), "ruled")
    blocked = members.join(rule_matches.filter(F.col("verdict") == BLOCK), "address")
    blocked = blocked.groupBy("alias_class").agg(
        F.min("address").alias("blocked_alias")
    )
    propagated_blocks = lookup_join(members, blocked, ["alias_class"], "inner").select(
        "address", "blocked_alias"
    )

    joined = lookup_join(
        page_addresses,
        rule_matches.join(propagated_blocks, "address", "full"),
        ["address"],
    )
    blocked_alias = F.when(F.isnull("rule"), F.col("blocked_alias"))
    verdict = F.coalesce(
        "verdict", F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
    )
    host, path = _extract_host_and_path(F.coalesce("address", F.lit("")))
    return joined.select(
        "page_id",
        host,
        path,
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def infer_redirects(pages: DataFrame) -> DataFrame:
    """Infer conventional redirects (``url``, ``target``) for pages that have no crawl log.

    The target strips any mobile or ``www`` host prefix, user info, default port, trailing dot in the host and tracking
    parameters. An empty path becomes ``/``.
    """
    url = F.col("url")
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(
        _lower_ascii(F.substring_index(host, "@", -1)), _HOST_AFFIX_PATTERN, ""
    )
    query = F.regexp_replace(
        F.regexp_replace(query, _TRACKING_PARAM_PATTERN, ""), r"[?&]\z", ""
    )
    canonical = F.concat(host, F.when(path == "", "/").otherwise(path), query)
    return pages.filter(canonical != _normalize_url(url)).select(
        "url", F.concat(F.lit("//"), canonical).alias("target")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query, dropping the scheme and fragment. Return null if it lacks ``://``."""
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return F.when(url.contains("://"), F.concat(_lower_ascii(host), path, query))


def _extract_host_and_path(address: Column) -> tuple[Column, Column]:
    return F.regexp_extract(address, _HOST_PATH_PATTERN, 1).alias(
        "host"
    ), F.regexp_extract(address, _HOST_PATH_PATTERN, 2).alias("path")


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return the edges (``address``, ``alias``) between addresses that refer to the same page."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(_CANONICAL_LINK_PATTERN),
            F.regexp_extract(tag, _LINK_TARGET_PATTERN, 1),
        )
        target = canonical.when(
            tag.rlike(_META_REFRESH_PATTERN),
            F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    tags = pages.select(
        "url",
        F.explode_outer(
            F.regexp_extract_all("html", F.lit(_HTML_TAG_PATTERN), 1)
        ).alias("tag"),
    )
    links = tags.select("url", extract_target(F.col("tag")).alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = links.select(
        _normalize_url(F.col("url")).alias("address"),
        F.substring_index("target", "#", 1).alias("target"),
    )
    links = save(
        links.filter(F.isnotnull("address") & (F.col("target") != "")), "page-links"
    )
    return links.select(
        "address", _resolve_link(F.col("address"), F.col("target")).alias("alias")
    )


def _resolve_link(base: Column, target: Column) -> Column:
    """Resolve ``target`` against the ``base`` address. Return null for schemes such as ``mailto:``."""
    host, path = _extract_host_and_path(base)
    target_path = F.substring_index(target, "?", 1)
    query = F.regexp_extract(target, r"(?s)\?.*", 0)
    base_dir = F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))
    merged_path = F.when(target_path.startswith("/"), target_path).when(
        target_path == "", path
    )
    merged_path = merged_path.otherwise(
        F.concat(F.when(base_dir == "", "/").otherwise(base_dir), target_path)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(merged_path, r"(/\.\.?)\z", "$1/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(
        target.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]"),
        _normalize_url(F.regexp_replace(target, "^//", "://")),
    ).when(
        ~target.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|//)"),
        F.concat(host, resolved_path, query),
    )


def _apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each address that matches a rule.

    Each host suffix is used as a join key, so this scales to any number of rules.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "verdict",
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    (max_labels,) = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()
    suffixes = [
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, (max_labels or 1) + 1)
    ]
    candidates = addresses.select("address", *_extract_host_and_path(F.col("address")))
    candidates = candidates.withColumn(
        "domain", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    matches = candidates.join(broadcast_if_small(rules), "domain").filter(
        F.col("path").startswith(F.col("prefix"))
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
    return best_matches.select("address", "best.rule", "best.verdict")
