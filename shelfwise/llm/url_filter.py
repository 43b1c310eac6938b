"""Rule-based URL filtering that propagates blocks to aliases connected by redirects or canonical links.

Uses only built-in DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping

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
    create_map,
    element_at,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    nvl2,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from shelfwise.functions import evaluate_once
from shelfwise.functions.strings import ascii_lower
from shelfwise.llm.components import connected_components
from shelfwise.llm.frames import prepare_join_side
from shelfwise.operators.joins import lookup
from shelfwise.session import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"
_CANONICAL_LINK = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s<>]+)"""


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame from a few rules such as ``{"example.com/ads/": "block"}``. Read long lists from files."""
    rule_map = create_map(
        *(lit(part) for entry in rules.items() for part in entry)
    ).cast("map<string, string>")
    return spark.range(1).select(explode(rule_map).alias("rule", "action"))


def extract_aliases(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return ``url, target`` for each canonical link and meta refresh redirect, resolving relative URLs.

    Comments and scripts are skipped. Null or empty HTML produces no rows.
    """
    markup = regexp_replace(html_column, _COMMENT_OR_SCRIPT, "")
    references = concat(
        *(
            regexp_extract_all("markup", lit(regex))
            for regex in (_CANONICAL_LINK, _META_REFRESH)
        )
    )
    return (
        pages.select(
            col(url_column).alias("url"), evaluate_once(markup).alias("markup")
        )
        .select("url", explode(references).alias("reference"))
        .withColumn("reference", replace("reference", lit("&amp;"), lit("&")))
        .select("url", _resolve_url(col("url"), col("reference")).alias("target"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host, path, rule, verdict`` and ``blocked_alias`` for every row of ``pages``.

    ``rules`` has ``rule, action``. The rule ``example.com/de/`` matches that host and its subdomains where the
    path starts with ``/de/``. The longest matching rule determines the verdict; ties resolve to ``allow``.
    ``aliases`` has ``url, target``, from a crawler's redirects or ``extract_aliases``. Transitively linked URLs,
    crawled or not, are treated as one page, as are URLs that differ only in scheme, host case or fragment.
    A URL with no matching rule is blocked if a rule blocks any alias; ``blocked_alias`` is the first in sort order.
    An explicit allow takes precedence over blocked aliases. It does not propagate to aliases, since any site
    could then bypass the filter by declaring an allowed page as canonical.

    A null URL or one without ``://`` has empty host and path, no rule and no alias, and is allowed. Rows are
    classified by URL alone, so ids may be null or duplicated. Rules and aliases containing nulls, and rules with
    an unknown action, are ignored; duplicates have no effect. Other columns are ignored. Any input may be empty.
    """
    page_urls = pages.select(
        col(id_column).alias("id"), _normalize_url(col(url_column)).alias("node")
    )
    edges = aliases.select(
        _normalize_url(col("url")).alias("node"),
        _normalize_url(col("target")).alias("other"),
    )
    nodes = checkpoint(
        connected_components(edges)
        .unionByName(page_urls.select("node").dropna(), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("component").alias("component"))
    )
    rule_matches = checkpoint(_match_longest_rule(nodes, rules))
    first_alias = F.min("node").alias("blocked_alias")
    blocked_components = (
        rule_matches.filter(col("action") == BLOCK)
        .dropna()
        .groupBy("component")
        .agg(first_alias)
    )
    inherited_blocks = lookup(nodes.dropna(), blocked_components, "component").drop(
        "component"
    )
    return (
        lookup(
            lookup(page_urls, rule_matches.drop("component"), "node", "left"),
            inherited_blocks,
            "node",
            "left",
        )
        .withColumn("blocked_alias", when(isnull("rule"), col("blocked_alias")))
        .select(
            col("id").alias(id_column),
            *_extract_host_and_path(col("node")),
            "rule",
            coalesce("action", nvl2("blocked_alias", lit(BLOCK), lit(ALLOW))).alias(
                "verdict"
            ),
            "blocked_alias",
        )
    )


def _normalize_url(url: Column) -> Column:
    """Return a URL's lowercased host followed by its path and query, or null if it has no ``://``."""
    host, path_and_query = regexp_extract(url, _HOST_AND_PATH, 1), regexp_extract(
        url, r"://[^/?#]*([^#]*)", 1
    )
    return when(url.contains("://"), concat(ascii_lower(host), path_and_query))


def _extract_host_and_path(normalized_url: Column) -> list[Column]:
    url = concat_ws("", lit("://"), normalized_url)
    return [
        regexp_extract(url, _HOST_AND_PATH, group).alias(name)
        for group, name in ((1, "host"), (2, "path"))
    ]


def _match_longest_rule(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rules on domain and return each matched node with its longest matching ``rule`` and ``action``."""
    parsed_rules = rules.filter(col("action").isin(ALLOW, BLOCK)).select(
        "rule",
        "action",
        ascii_lower(substring_index("rule", "/", 1)).alias("domain"),
        regexp_extract("rule", "(?s)/.*", 0).alias("prefix"),
    )
    parsed_rules = prepare_join_side(
        parsed_rules.filter("domain != ''"), 2 * octet_length("rule")
    )
    max_labels = parsed_rules.agg(
        F.max(regexp_count("domain", lit("[.]")) + 1)
    ).scalar()
    return (
        nodes.select("*", *_extract_host_and_path(col("node")))
        .withColumn(
            "labels",
            least(regexp_count("host", lit("[.]")) + 1, coalesce(max_labels, lit(1))),
        )
        .withColumn(
            "domain",
            expr(
                "explode(transform(sequence(1, labels), n -> substring_index(host, '.', -n)))"
            ),
        )
        .join(parsed_rules, "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("node", "component")
        .agg(F.min(struct(-length("rule"), "action", "rule")).alias("best"))
        .select("node", "component", "best.rule", "best.action")
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL, following RFC 3986."""
    origin, base_path = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), regexp_extract(
        base, _HOST_AND_PATH, 2
    )
    ref_path, query_and_fragment = regexp_extract(
        reference, r"^[^?#]*", 0
    ), regexp_extract(reference, r"[?#].*", 0)
    base_dir = when(reference.startswith("/"), "").otherwise(
        regexp_extract(base_path, r"^/?(.*/)?", 1)
    )
    segments = split(concat(base_dir, regexp_replace(ref_path, "^/", "")), "/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    ends_with_dot_segment = element_at(segments, -1).isin(".", "..")
    segments = when(ends_with_dot_segment, array_append(segments, "")).otherwise(
        segments
    )
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            concat(substring_index(base, "//", 1), reference),
        )
        .when(reference.startswith("#"), base)
        .when(reference.startswith("?"), concat(origin, base_path, reference))
        .otherwise(concat(origin, lit("/"), path, query_and_fragment))
    )
