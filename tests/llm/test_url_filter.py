"""Tests for URL filtering with rules and block lists. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_partitioned_df
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.__main__ import main
from wattlake.llm.queries import classify_pages
from wattlake.llm.url_filter import UrlRule, with_url_verdicts
from wattlake.llm.urls import canonical_url, sort_key

LONG_PATH = "/" + "x/" * 100_000


def test_applies_longest_matching_rule_and_falls_back_to_block_list(spark):
    cases = [
        ("http://a.NET/x?y#z", "a.net", "/x", "net/", "block", False),
        ("http://a.net", "a.net", "", None, "allow", False),
        ("http://a.net?x=/y", "a.net", "", None, "allow", False),
        ("http://a.net:80/", "a.net:80", "/", None, "allow", False),
        ("http://planet/", "planet", "/", None, "allow", False),
        ("://net/\n", "net", "/\n", "net/", "block", False),
        (
            "https://m.example.net/en/listed",
            "m.example.net",
            "/en/listed",
            "example.net/en/",
            "allow",
            True,
        ),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block", False),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block", False),
        (
            "x://Ä.Example.com/de/http://b.org/",
            "Ä.example.com",
            "/de/http://b.org/",
            "example.com/de/",
            "block",
            False,
        ),
        (
            "http://www.spam.example/a/#top",
            "www.spam.example",
            "/a/",
            None,
            "block",
            True,
        ),
        ("http://spam.example/a/b", "spam.example", "/a/b", None, "allow", False),
        (
            f"http://spam.example{LONG_PATH}",
            "spam.example",
            LONG_PATH,
            None,
            "block",
            True,
        ),
        *((url, "", "", None, "allow", False) for url in ("a.net/x", "", None, None)),
    ]
    pages = create_partitioned_df(
        spark, [(None, case[0]) for case in cases], "page_id long, url string"
    )
    pages = pages.withColumns({name: F.lit("x") for name in ("host", "listed", "rule")})
    block_list_urls = [
        "https://spam.example/a",
        "http://spam.example/a/",
        "http://m.example.net/en/listed",
    ]
    block_list_urls += [f"x://spam.example{LONG_PATH}", "", None]
    block_list = create_partitioned_df(
        spark, [(url,) for url in block_list_urls], "url string"
    )
    assert_same_rows(
        collect_rows(classify_pages(pages, block_list)),
        [(None, *case[1:]) for case in cases],
    )
    assert collect_rows(classify_pages(pages.limit(0), block_list)) == []
    assert classify_pages(pages, block_list.limit(0)).filter(
        "not listed"
    ).count() == len(cases)


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    pages = create_partitioned_df(spark, [("http://a.b/c/d",)], "url string")
    rules = [UrlRule("block", "b", "/c/"), UrlRule("allow", "a.b", "/")]
    for extra_rules, expected in (
        ([], "allow"),
        ([UrlRule("block", "a.b", "/")], "block"),
    ):
        assert collect_rows(
            with_url_verdicts(pages, pages, rules + extra_rules).select(
                "rule", "verdict"
            )
        ) == [("a.b/", expected)]


@pytest.mark.parametrize("filter_bytes", [32, 1 << 20])
def test_filter_false_positives_do_not_block_urls(spark, filter_bytes):
    pages = spark.range(30_000).withColumn(
        "url", F.format_string("http://example.com/%d", F.col("id") % 15_000)
    )
    classified_df = with_url_verdicts(
        pages, pages.filter("id % 5 = 0"), filter_bytes=filter_bytes
    )
    counts = classified_df.groupBy(F.col("id") % 5 == 0, "verdict").count()
    assert_same_rows(
        collect_rows(counts), [(True, "block", 6000), (False, "allow", 24_000)]
    )


def test_normalizes_urls_to_canonical_form_and_sort_key(spark):
    cases = [
        (
            "https://www.Blog.Example.com.:443/a//b/./c/../",
            "blog.example.com/a/b",
            "com,example,blog)/a/b",
        ),
        (
            "http://example.com/?z=1&utm_x=2&a=3#f",
            "example.com/?a=3&z=1",
            "com,example)/?a=3&z=1",
        ),
        (
            "http://guest@example.com:8080/../A b",
            "example.com:8080/A b",
            "com,example:8080)/A%20b",
        ),
        ("http://example.com?", "example.com/", "com,example)/"),
        ("example.com", None, ")/"),
        (None, None, ")/"),
    ]
    urls = create_partitioned_df(spark, [case[:1] for case in cases], "url string")
    url_col = F.col("url")
    assert_same_rows(
        collect_rows(urls.select(url_col, canonical_url(url_col), sort_key(url_col))),
        cases,
    )


def test_cli_classifies_pages_in_corpus_directory(spark, tmp_path):
    pages = create_partitioned_df(
        spark,
        [(1, "http://example.com/a"), (2, "http://example.com/b")],
        "page_id long, url string",
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    pages.filter("page_id = 2").write.parquet(f"{tmp_path}/block_list.parquet")
    main(["listed_pages", "--corpus", str(tmp_path), "--output", f"{tmp_path}/judged"])
    classified_df = spark.read.parquet(f"{tmp_path}/judged")
    assert_same_rows(
        collect_rows(classified_df.select("page_id", "verdict")),
        [(1, "allow"), (2, "block")],
    )
