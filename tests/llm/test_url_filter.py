"""Tests for URL filtering by rules and learned templates. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from filingdesk.llm.queries import URL_RULES, url_verdicts
from filingdesk.llm.url_filter import filter_urls
from tests.llm.corpus import (
    with_conflicting_columns,
    sort_rows,
    collect_sorted_rows,
    table,
    words,
)
from tests.support.compare import read_records

SITE = "https://site.example"
DEEP_PATH = "/down" * 12


def reference_rule_match(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.fixture(scope="module")
def judged(spark):
    """Learn from the labelled paths, then map every (site, path) to its template and verdict."""
    usernames = sorted(set(words(1, 40)))
    labels = {f"/u/{name}/offers": "bad" for name in usernames}
    labels |= {f"/u/{name}/posts": "good" for name in usernames}
    for i in range(20):
        labels |= {f"/ads/{i}": "bad", f"/promo/{i}": "bad", f"/news/{i}": "good"}
        labels |= {f"/ads/banner/{i}": "bad", f"/mixed/{i}": ("good", "bad")[i % 2]}
        labels |= {f"{DEEP_PATH}/spam/{i}": "bad", f"{DEEP_PATH}/help/{i}": "good"}
    labels |= {"/once": "bad", "/once?again": None}
    unlabelled_paths = [
        "/u/newcomer/offers",
        "/u/newcomer/posts",
        "/promo/banner/77",
        "/news/99",
    ]
    unlabelled_paths += [
        "/mixed/99",
        "/f/0b7e2c1a-55aa-4c3d-9e21-7f6a1d2b3c4d",
        "/deep" * 5000,
    ]
    unlabelled_paths += [f"{DEEP_PATH}/spam/99", f"{DEEP_PATH}/help/99"]
    pages = [
        (0, SITE + path, label)
        for path, label in (labels | dict.fromkeys(unlabelled_paths)).items()
    ]
    pages.append((1, "https://other.example/ads/1", None))
    result_df = filter_urls(
        with_conflicting_columns(table(spark, "pages", pages)),
        label=F.col("html") == "bad",
    )
    return {
        (row.host[:-8], row.path): (row.template, row.verdict)
        for row in result_df.collect()
    }


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    pages = read_records(sample_dir, "pages")
    expected = sort_rows(
        (page["page_id"], *reference_rule_match(page["url"])) for page in pages
    )
    assert (
        collect_sorted_rows(url_verdicts(spark, sample_dir).drop("template", "purity"))
        == expected
    )


@pytest.mark.usefixtures("spread_out")
def test_edge_case_url_verdicts_match_reference(spark):
    urls = [None, "", "example.net/en/", "://", "http://net/"]
    urls += ["http://a.net", "http://a.net?x=/en/"]
    urls += [
        "HTTP://WWW.Example.NET/en/1#/de/",
        "http://badexample.net/en/",
        "http://É.org/fr/\n",
    ]
    urls += [
        "http://example.net/EN/",
        "http://example.com:80/de/",
        "a://b.org/fr/c://d.net/",
    ]
    pages = [*enumerate(urls), (None, "http://net/"), (0, None)]
    result_df = filter_urls(
        with_conflicting_columns(table(spark, "pages", pages)), URL_RULES
    )
    expected = sort_rows(
        (page_id, *reference_rule_match(url)) for page_id, url in pages
    )
    assert collect_sorted_rows(result_df.drop("template", "purity")) == expected
    assert filter_urls(table(spark, "pages", [])).isEmpty()


def test_rare_segments_collapse_to_wildcard_and_next_segment_determines_verdict(judged):
    assert judged["site", "/u/newcomer/offers"][1] == "block"
    assert judged["site", "/u/newcomer/posts"][1] == "allow"
    assert judged["site", "/u/newcomer/posts"][0].endswith("/{*}/posts")


def test_only_similar_branches_are_merged(judged):
    assert judged["site", "/promo/banner/77"] == judged["site", "/ads/banner/1"]
    assert judged["site", "/promo/banner/77"][1] == "block"
    assert judged["site", "/news/99"] == ("/news/{n}", "allow")


def test_mixed_sparse_and_cross_host_labels_do_not_block(judged):
    assert judged["site", "/mixed/99"][1] == "allow"
    assert judged["site", "/once"] == ("/once", "allow")
    assert judged["other", "/ads/1"] == ("/ads/{n}", "allow")


def test_identifiers_are_generalised(judged):
    assert judged["site", "/f/0b7e2c1a-55aa-4c3d-9e21-7f6a1d2b3c4d"][0] == "/f/{id}"


def test_segments_beyond_max_depth_affect_verdict(judged):
    assert judged["site", f"{DEEP_PATH}/spam/99"][1] == "block"
    assert judged["site", f"{DEEP_PATH}/help/99"][1] == "allow"
    assert judged["site", f"{DEEP_PATH}/spam/99"][0].endswith("/down/spam/{n}")
    assert judged["site", "/deep" * 5000] == ("/deep" * 5000, "allow")
