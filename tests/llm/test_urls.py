"""Test URL filtering rules and their propagation to aliases. All URLs and pages are synthetic."""

import re

from tallymark.llm import jobs
from tallymark.llm.urls import extract_alias_links, filter_urls, create_rules_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, has_same_rows, read_table_rows


def pages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def apply_reference_rules(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule), rule, verdict)
        for verdict, rule in jobs.URL_RULES
        for domain, prefix in [rule.split("/", 1)]
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:], None


def canonical(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    expected = [
        (row["page_id"], *apply_reference_rules(row["url"]))
        for row in read_table_rows(sample_dir, "pages")
    ]
    assert has_same_rows(jobs.url_verdicts(spark, sample_dir), expected)


def test_edge_case_url_verdicts_match_reference(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org/",
            "http://a.org",
            "http://a.org?/es/",
        ),
        *(
            "HTTP://A.Example.ORG/es/1",
            "http://example.org/ES/",
            "http://badexample.org/es/",
        ),
        *(
            "http://example.org:80/es/",
            "http://ÉK\u212a.com/de/#x",
            "x://u@a.com/fr/?b://c.org/",
        ),
        *("http://example.org/en/12\n", "http://a.org./", "http://.com/de/"),
        "a?b=http://c.com/de/",
        "http://" + "a." * 20_000 + "com/de/" + "b" * 100_000,
    ]
    rows = [(n or None, url, None) for n, url in enumerate(urls)] * 2
    result_df = filter_urls(
        pages(spark, rows), create_rules_table(spark, jobs.URL_RULES)
    )
    assert has_same_rows(
        result_df, [(page_id, *apply_reference_rules(url)) for page_id, url, _ in rows]
    )
    assert filter_urls(pages(spark, []), create_rules_table(spark, [])).collect() == []


def test_extracts_links_from_tags_and_ignores_comments_and_scripts(spark):
    target_by_html = {
        "<LINK HREF='/a?x=1&amp;y=2' REL=Canonical>": "http://h.net/a?x=1&y=2",
        "<meta http-equiv=refresh content=\"0; URL='../b'\">": "http://h.net/b",
        '<base href="//cdn.net/x/"><link rel="canonical" href="c"/>': "http://cdn.net/x/c",
        "<p>text</p>" * 50_000 + canonical("https://end.net/"): "https://end.net/",
        f"<!-- {canonical('/no')} --><script>'{canonical('/no')}'</script>": None,
        '<meta http-equiv="refresh" content="30"><link rel=icon href=canonical.png>': None,
        canonical("http://[broken"): None,
        "<link rel=canonical href='/unclosed><!--": None,
    }
    links_df = extract_alias_links(
        pages(spark, [(1, "http://h.net/d/e", html) for html in target_by_html])
    )
    assert has_same_rows(
        links_df,
        [("http://h.net/d/e", target) for target in target_by_html.values() if target],
    )


def test_block_verdict_propagates_to_aliases_unless_explicitly_allowed(huge_spark):
    rules = [("block", "bad.net/"), ("allow", "good.net/"), ("block", "good.net/")]
    chain = [
        (n, f"http://hop.net/{n}", canonical(f"https://HOP.net/{n + 1}#x"))
        for n in range(40)
    ]
    rows = [
        *chain,
        (40, "http://hop.net/40", canonical("http://www.bad.net/never-crawled")),
        (41, "http://good.net/", canonical("http://hop.net/7")),
        (42, "http://hides.net/", canonical("http://good.net/")),
        (43, "http://hop.net/7?other", None),
        (44, "http://free.net/a", canonical("/b")),
        (45, "http://free.net/b", canonical("/a")),
        (46, None, canonical("http://bad.net/")),
    ]
    result_df = filter_urls(
        pages(huge_spark, rows), create_rules_table(huge_spark, rules)
    )
    blocked_by_alias = [
        (n, None, "block", "www.bad.net/never-crawled") for n in (*range(41), 42)
    ]
    allowed_by_default = [(n, None, "allow", None) for n in range(43, 47)]
    allowed_by_rule = (41, "good.net/", "allow", None)
    assert has_same_rows(
        result_df.drop("host", "path"),
        [*blocked_by_alias, allowed_by_rule, *allowed_by_default],
    )


def test_block_verdict_propagates_through_crawl_log_redirects(spark):
    redirects = [
        ("http://short.net/1", "http://bad.net/x"),
        ("http://short.net/2", None),
    ]
    input_df = pages(spark, [(n, f"https://short.net/{n}", None) for n in (1, 2)])
    links_df = make_df(spark, redirects, "url string, target string")
    result_df = filter_urls(
        input_df, create_rules_table(spark, [("block", "BAD.net")]), links_df
    )
    assert has_same_rows(result_df["page_id", "verdict"], [(1, "block"), (2, "allow")])
