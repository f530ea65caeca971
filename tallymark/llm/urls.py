"""Filter pages by URL rules, propagating blocks to the aliases of a blocked URL.

Redirects and canonical links mark two URLs as the same page. The connected components of these
links are the alias groups. Blocking any member blocks every member that no rule explicitly allows.
"""

from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tallymark.folders import materialize
from tallymark.llm.tables import sanitize_text
from tallymark.operators.graph import connected_components
from tallymark.operators.joins import lookup_join, adaptive_skew_join

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched too, but not captured, so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*)>)"
_ALIAS_KEYWORDS_PATTERN = "(?i)canonical|refresh"
_LINK_SCHEMA = pa.schema({"url": pa.string(), "target": pa.string()})


def create_rules_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Turn pairs such as ("block", "example.org/es/") into a table of `verdict` and `rule`."""
    verdicts = [verdict for verdict, _ in rules]
    patterns = [rule for _, rule in rules]
    if not set(verdicts) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    table = pa.table({"verdict": verdicts, "rule": patterns})
    return spark.createDataFrame(table, "verdict string, rule string")


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Apply URL rules and return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_alias`.

    A `rule` is a host and a path prefix. It matches pages on that host or its subdomains whose path
    starts with the prefix. The longest matching rule determines the `verdict`, and allow rules win
    ties. A page with no matching rule is blocked if one of its aliases is, and `blocked_alias` is
    the first such alias in sort order. Otherwise it is allowed. Allow rules do not propagate, so a
    page cannot bypass a block by declaring an allowed URL as its alias.

    `links` has `url` and `target` columns and defaults to `extract_alias_links(pages)`. A target
    need not appear in `pages`. URLs are compared without their scheme and fragment.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased; the path
    from there to the next `?` or `#`. Both are empty for a null URL or one without `://`, which has
    no rule and no alias. Each row of `pages` produces one output row. Extra columns are ignored, as
    are rules and links that contain a null.
    """
    matcher = _RuleMatcher(rules)
    links = extract_alias_links(pages) if links is None else links
    endpoints = links.select(
        _parse_url("url").alias("node"), _parse_url("target").alias("neighbour")
    )
    edges = materialize(endpoints.filter("node <> neighbour").distinct())

    urls = pages.select("page_id", _parse_url("url").alias("node"))
    evaluated = lookup_join(
        matcher.apply(urls), _find_blocked_aliases(edges, matcher), ["node"]
    )
    inherited_block = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce("verdict", when(inherited_block.isNotNull(), BLOCK), lit(ALLOW))
    resolved = evaluated.withColumns(
        {"verdict": verdict, "blocked_alias": inherited_block}
    )
    return resolved.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return `url` and `target` for each canonical link and meta refresh in the pages' `html`.

    Tags are prefiltered in Spark so that only the relevant ones are parsed in Python. Relative
    targets are resolved, and invalid URLs are skipped.
    """
    tags = regexp_extract_all(sanitize_text("html"), lit(_HEAD_TAGS_PATTERN), 1)
    relevant_tags = F.filter(
        tags, lambda tag: tag.rlike(f"{_ALIAS_KEYWORDS_PATTERN}|^base")
    )
    page_tags = pages.select(sanitize_text("url"), relevant_tags.alias("tags"))
    return page_tags.mapInArrow(_resolve_links, "url string, target string")


def _parse_url(url: str) -> Column:
    """Normalize a URL to its lower-cased host, path and query, or null if it has no `://`."""
    url = col(url).cast("string")
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    lower_host = translate(host, ascii_uppercase, ascii_lowercase)
    return when(url.contains("://"), concat(lower_host, path, query))


class _RuleMatcher:
    """Matches URLs to rules with an equi-join on host suffixes, to scale to millions of rules."""

    def __init__(self, rules: DataFrame):
        host = translate(
            substring_index("rule", "/", 1), ascii_uppercase, ascii_lowercase
        )
        self.rules = materialize(
            rules.filter(col("verdict").isin(ALLOW, BLOCK) & (host != "")).select(
                host.alias("domain"),
                regexp_extract("rule", "(?s)/.*", 0).alias("prefix"),
                "verdict",
            )
        )
        n_labels = size(split("domain", r"\."))
        self.depth = self.rules.agg(F.max(n_labels)).first()[0] or 1

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `host`, `path`, `rule` and `verdict` for the normalized URL in `node`."""
        url_parts = {
            name: coalesce(regexp_extract("node", "^([^/?]*)([^?]*)", group), lit(""))
            for name, group in (("host", 1), ("path", 2))
        }
        host_suffixes = [
            substring_index("host", ".", -n) for n in range(1, self.depth + 1)
        ]
        candidates = (
            df.select("node")
            .withColumns(url_parts)
            .withColumn("domain", explode(array_distinct(array(*host_suffixes))))
        )
        rule = concat("domain", "prefix")
        precedence = struct(
            length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
        )
        best_matches = (
            lookup_join(candidates, self.rules, ["domain"], "inner")
            .filter(col("path").startswith(col("prefix")))
            .groupBy("node")
            .agg(F.max(precedence).alias("winner"))
            .select("node", "winner.rule", "winner.verdict")
        )
        return adaptive_skew_join(df, best_matches, ["node"], "left").withColumns(
            url_parts
        )


def _find_blocked_aliases(edges: DataFrame, matcher: _RuleMatcher) -> DataFrame:
    """Return each `node` whose component has a blocked member, with the minimum `blocked_alias`."""
    members = connected_components(edges)
    members = members.union(members.select("component", "component").distinct())
    blocked_components = (
        matcher.apply(members)
        .filter(col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("node").alias("blocked_alias"))
    )
    return materialize(
        adaptive_skew_join(members, blocked_components, ["component"]).drop("component")
    )


class _AliasTagParser(HTMLParser):
    """Collects a page's base URL and its canonical link and meta refresh targets."""

    def __init__(self):
        super().__init__()
        self.base, self.targets = "", []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base":
            self.base = self.base or attributes.get("href", "")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            target = attributes.get("content", "").partition(";")[2].strip()
            param_name, _, param_value = target.partition("=")
            target = param_value if param_name.strip().lower() == "url" else target
            self.targets.append(target.strip().strip("'\""))


def _resolve_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            {"url": page["url"], "target": target}
            for page in batch.to_pylist()
            if page["tags"]
            for target in _extract_alias_targets(page["url"], page["tags"])
        ]
        yield pa.RecordBatch.from_pylist(links, _LINK_SCHEMA)


def _extract_alias_targets(url: str, tags: list[str]) -> Iterator[str]:
    parser = _AliasTagParser()
    for tag in tags:
        parser.feed(f"<{tag}>")
        parser.reset()
    for target in filter(None, parser.targets):
        try:
            yield urljoin(urljoin(url, parser.base), target)
        except ValueError:
            continue
