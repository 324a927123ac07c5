"""Tests for URL rule matching and the template tree learned from labels."""

import math
import random
from collections import defaultdict
from statistics import mean

import pytest

from hirelake.llm.queries import URL_RULES, url_filter
from hirelake.llm.url_filter import TreeSettings, classify_urls
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_by_key, collect_rows, create_df

PAGE_SCHEMA = "page_id long, url string, bad boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            1,
            "https://WWW.Example.ORG/es/1?x=/en/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "http://example.org/en/123#top",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        (3, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (4, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            5,
            "http://a.com/de/x?next=http://b.org/",
            "a.com",
            "/de/x",
            "com/de/",
            "block",
        ),
        (6, "http://a.telecom/de/", "a.telecom", "/de/", None, "allow"),
        (7, "http://a.org?/", "a.org", "", None, "allow"),
        (8, "://É.org:80/\n/", "É.org:80", "/\n/", None, "allow"),
        (9, "example.org/es/", "", "", None, "allow"),
        (10, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        (
            11,
            "ftp://com/fr" + "/a" * 50_000,
            "com",
            "/fr" + "/a" * 50_000,
            "com/fr/",
            "allow",
        ),
    ]
    pages_df = documents(
        spark, [(page_id, url, None) for page_id, url, *_ in cases], PAGE_SCHEMA
    )
    classified_df = classify_urls(pages_df, URL_RULES, TreeSettings(depth=2))
    assert_same_rows(
        collect_rows(classified_df, *classified_df.columns[:5]),
        [(page_id, *expected) for page_id, _, *expected in cases],
    )


@pytest.fixture(scope="module")
def held_out(salting_spark):
    """Return the verdict and template for each unlabelled URL after training with 5% label noise."""
    rng, rows = random.Random(6), []
    for index in range(1500):
        section = rng.choice(["article", "story", "guide", "tag"])
        rows.append(
            (
                f"http://news.test/{rng.choice(['en', 'de', 'fr'])}/{section}/{index}.html",
                section == "tag",
            )
        )
    rows += [(f"http://farm.test/{rng.randbytes(10).hex()}", True) for _ in range(40)]
    rows = [(url, is_bad != (rng.random() < 0.05)) for url, is_bad in rows]
    rows += [
        ("http://tiny.test/a", True),
        *((f"http://spam.org/{index}", True) for index in range(40)),
    ]
    held_out_urls = """news.test/en/tag/77777.html news.test/pt/tag/1.html news.test/pt/story/1.html farm.test/new
        tiny.test/b unknown.test/en/tag/1.html spam.org/new""".split()
    pages = [(None, *row) for row in rows] + [
        (page_id, f"http://{url}", None) for page_id, url in enumerate(held_out_urls)
    ]
    classified_df = classify_urls(
        documents(salting_spark, pages, PAGE_SCHEMA), URL_RULES
    ).dropna(subset="page_id")
    return {
        held_out_urls[page_id]: result
        for page_id, result in collect_by_key(
            classified_df, "verdict", "template"
        ).items()
    }


def test_merges_similar_branches_and_keeps_bad_branch_separate(held_out):
    assert held_out["news.test/en/tag/77777.html"] == ("block", "news.test/*/tag/*")
    assert held_out["news.test/pt/tag/1.html"] == ("block", "news.test/*/tag/*")
    assert held_out["news.test/pt/story/1.html"] == ("allow", "news.test/*/*/*")


def test_templates_are_scoped_to_host_and_single_label_does_not_block(held_out):
    assert held_out["farm.test/new"] == ("block", "farm.test/*")
    assert (
        held_out["tiny.test/b"][0]
        == held_out["unknown.test/en/tag/1.html"][0]
        == "allow"
    )


def test_rule_overrides_learned_verdict(held_out):
    assert held_out["spam.org/new"][0] == "allow"


def _differ_significantly(left: list[bool], right: list[bool]) -> bool:
    def log_likelihood(labels: list[bool]) -> float:
        return sum(
            labels.count(label) * math.log(labels.count(label) / len(labels))
            for label in set(labels)
        )

    return (
        2
        * (log_likelihood(left) + log_likelihood(right) - log_likelihood(left + right))
        > TreeSettings().split_evidence
    )


def _build_reference_leaves(
    template: str, pages: list[tuple[int, list[str], bool]]
) -> dict[str, list]:
    """Recursively group pages by leaf under ``template``. Each page is (id, remaining path segments, label)."""
    segments = {remaining[0] for _, remaining, _ in pages}
    children = defaultdict(list)

    def get_labels(*branches: str) -> list[bool]:
        return [is_bad for _, remaining, is_bad in pages if remaining[0] in branches]

    segments_by_sign = defaultdict(set)
    for segment in segments:
        is_outlier = _differ_significantly(
            get_labels(segment), get_labels(*segments - {segment})
        )
        segments_by_sign[
            is_outlier
            * math.copysign(1, mean(get_labels(segment)) - mean(get_labels(*segments)))
        ].add(segment)
    largest_group = max(
        segments_by_sign.values(),
        key=lambda group: (len(get_labels(*group)), sum(get_labels(*group))),
    )
    segment_patterns = {
        segment: (
            segment
            if _differ_significantly(
                get_labels(segment), get_labels(*largest_group - {segment})
            )
            else "*"
        )
        for segment in segments
    }
    for page_id, (segment, *remaining), is_bad in pages:
        children[f"{template}/{segment_patterns[segment]}"].append(
            (page_id, remaining, is_bad)
        )
    if len(pages[0][1]) == 1:
        return children
    return {
        leaf: leaf_pages
        for child in children.items()
        for leaf, leaf_pages in _build_reference_leaves(*child).items()
    }


def test_template_tree_matches_recursive_reference(spark):
    rng, pages_by_host, expected = random.Random(7), defaultdict(list), {}
    for page_id in range(4000):
        host, *path = (rng.choice(options) for options in ("hjk", "abcd", "pqr", "xyz"))
        bad_rates = (
            random.Random(f"{host}{path[:depth]}").choice([0.05, 0.05, 0.05, 0.5, 0.9])
            for depth in (1, 2, 3)
        )
        pages_by_host[host].append((page_id, path, rng.random() < max(bad_rates)))
    rows = [
        (page_id, f"x://{host}/{'/'.join(path)}", is_bad)
        for host in pages_by_host
        for page_id, path, is_bad in pages_by_host[host]
    ]

    def smoothed_bad_share(pages: list[tuple], prior: float) -> float:
        return (sum(is_bad for *_, is_bad in pages) + 2 * prior) / (len(pages) + 2)

    for host, pages in pages_by_host.items():
        host_share = smoothed_bad_share(
            pages, sum(is_bad for *_, is_bad in rows) / (len(rows) + 1)
        )
        for template, leaf_pages in _build_reference_leaves(host, pages).items():
            expected |= {
                page_id: (
                    template,
                    pytest.approx(smoothed_bad_share(leaf_pages, host_share)),
                )
                for page_id, *_ in leaf_pages
            }
    assert (
        collect_by_key(
            classify_urls(documents(spark, rows, PAGE_SCHEMA)), "template", "bad_share"
        )
        == expected
    )
    assert 15 < len({template for template, _ in expected.values()}) < 100


def test_query_blocks_bad_template_and_allows_sibling_regardless_of_hostname(
    spark, tmp_path
):
    pages = [
        (
            doc_id,
            f"https://casino.example.net/{'tag' if doc_id % 3 == 0 else 'news'}/{doc_id}",
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0), 0) for doc_id in range(100)]
    create_df(spark, "page_id long, url string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    verdicts = collect_by_key(url_filter(spark, str(tmp_path)), "verdict")
    assert verdicts == {
        doc_id: "allow" if doc_id % 3 else "block" for doc_id in range(200)
    }


def test_handles_empty_input(spark):
    assert classify_urls(documents(spark, [], PAGE_SCHEMA)).collect() == []
