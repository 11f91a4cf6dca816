"""Filter URLs with allow and block rules, propagating blocks across URL aliases.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
The path follows the host, up to ``?`` or ``#``. Both are empty if the URL is null or has no
``://``. A rule matches URLs on its host or any subdomain whose path starts with the rule's path.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from feedlake.llm.components import min_id_components
from feedlake.operators.joins import salted_join
from feedlake.sources.datasets import create_inline_table
from feedlake.sources.scratch import materialize

RULE_COLUMN_TYPES = {"verdict": "STRING", "host": "STRING", "path": "STRING"}

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match comments and scripts outside the capture group so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\s\d.]*+[;,]\s*+(?:url\s*=\s*)?['"]?([^'"]*)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame of ``(verdict, host, path)`` rules. Verdicts are ``allow`` or ``block``."""
    return create_inline_table(spark, rules, RULE_COLUMN_TYPES)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_via`` per page.

    The longest matching rule applies. Ties prefer allow, then the first rule by name. ``rules``
    may be of any size; rules with a null field or an unknown verdict are ignored.

    URLs are aliases if they differ only in scheme or fragment, or are transitively connected by
    canonical links or meta refresh redirects in ``html``, or by ``redirects`` from ``url`` to
    ``target``. A URL with no matching rule is blocked if a rule blocks any alias, crawled or not,
    and ``blocked_via`` names that rule. Otherwise it is allowed. An explicit allow is never
    overridden, but does not propagate, since any site could declare an allowed page as canonical.

    Null or malformed URLs have no aliases, null HTML has no links, and HTML is never truncated.
    Every row gets a verdict, even with a null or duplicate id. Empty input gives empty output.
    """
    parsed_pages = materialize(
        pages.select(
            "page_id", "url", _extract_redirect_targets(col("html")).alias("targets")
        ).withColumns(_parse_url(col("url")))
    )
    links = parsed_pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    edges = materialize(
        links.withColumn("target", _resolve_url(col("url"), col("target"))).select(
            _parse_url_struct(col("url")).alias("one"),
            _parse_url_struct(col("target")).alias("other"),
        )
    )
    urls = materialize(
        parsed_pages.select("host", "path", "address")
        .union(edges.select(inline(array("one", "other"))))
        .distinct()
    )
    components = min_id_components(edges.select("one.address", "other.address")).toDF(
        "address", "class"
    )
    urls_with_rules = materialize(
        salted_join(
            urls,
            _find_best_matching_rules(urls, rules),
            ["host", "path"],
            ["address"],
            "left",
        )
        .join(components, "address", "left")
        .withColumn("class", coalesce("class", "address"))
    )
    blocked_components = (
        urls_with_rules.filter(col("verdict") == "block")
        .groupBy("class")
        .agg(F.min("rule").alias("via"))
    )
    blocked_via = when(col("rule").isNull(), col("via"))
    alias_verdict = when(blocked_via.isNull(), "allow").otherwise("block")
    verdicts = salted_join(
        urls_with_rules, blocked_components, ["class"], ["address"], "left"
    ).withColumns(
        {"verdict": coalesce("verdict", alias_verdict), "blocked_via": blocked_via}
    )
    page_verdicts = salted_join(
        parsed_pages, verdicts, ["address", "host", "path"], ["page_id"], "left"
    )
    verdict = coalesce("verdict", lit("allow")).alias("verdict")
    return page_verdicts.select(
        "page_id", "host", "path", "rule", verdict, "blocked_via"
    )


def _parse_url(url: Column) -> dict[str, Column]:
    """Parse a URL into ``host``, ``path`` and a normalised ``address`` (null without a host)."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    address = concat(host, when(path == "", "/").otherwise(path), query)
    return {"host": host, "path": path, "address": when(host != "", address)}


def _parse_url_struct(url: Column) -> Column:
    return struct(*(part.alias(name) for name, part in _parse_url(url).items()))


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each ``host`` and ``path`` with a match.

    First look up which of a host's domain suffixes have rules, and their path prefix lengths.
    Rules can then be matched with an equi-join, regardless of how many a host has.
    """
    rules = (
        rules.select(
            "verdict", col("host").alias("domain"), col("path").alias("prefix")
        )
        .withColumn(
            "domain",
            translate("domain", string.ascii_uppercase, string.ascii_lowercase),
        )
        .filter(col("verdict").isin("allow", "block") & (col("domain") != ""))
        .dropna()
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    domain = explode(array_distinct(domains)).alias("domain")
    url_domains = urls.select("host", "path", domain)
    prefixes = materialize(
        salted_join(url_domains, prefix_lengths, ["domain"], ["host", "path"])
        .select("host", "path", "domain", explode("lengths").alias("length"))
        .filter(col("length") <= length("path"))
        .select("host", "path", "domain", left("path", "length").alias("prefix"))
    )
    rule = concat("domain", "prefix").alias("rule")
    best_rule = F.min(struct(-length(rule), "verdict", rule)).alias("best")
    matches = salted_join(prefixes, rules, ["domain", "prefix"], ["host", "path"])
    best_matches = matches.groupBy("host", "path").agg(best_rule)
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _extract_redirect_targets(html: Column) -> Column:
    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        raw_url = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return replace(btrim(raw_url, lit(string.whitespace)), lit("&amp;"), lit("&"))

    tags = regexp_extract_all(html, lit(_HEAD_TAG_PATTERN), 1)
    tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    return array_distinct(
        F.filter(transform(tags, extract_target), lambda url: url != "")
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value_pattern = r"""(?<=")[^"]*|(?<=')[^']*|\S*"""
    return regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*+["']?+({value_pattern})""", 1)


def _resolve_url(base_url: Column, target: Column) -> Column:
    """Resolve a link target against ``base_url`` to an absolute URL."""
    host, path, query = (regexp_extract(base_url, _URL_PATTERN, n) for n in (1, 2, 3))
    origin = concat(lit("://"), host)
    base_dir = concat(regexp_extract(path, r"(?s)^(.*)/", 1), lit("/"))
    target_path, suffix = (
        regexp_extract(target, r"(?s)^([^?#]*)(.*)", n) for n in (1, 2)
    )
    full_path = when(target_path.startswith("/"), target_path).otherwise(
        concat(base_dir, target_path)
    )
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("?"), concat(origin, path, target))
        .when(target_path == "", concat(origin, path, query))
        .otherwise(concat(origin, _remove_dot_segments(full_path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_extract(acc, r"(?s)^(.*)/", 1))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    padded_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(split(substr(padded_path, lit(2)), "/"), lit(""), apply_segment)
