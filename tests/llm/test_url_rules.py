"""Tests for rule-based URL filtering. All URLs are synthetic."""

import itertools

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan, table
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.url_rules import apply_url_rules

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_sample_urls_match_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts, queries_sql.URL_VERDICTS, sample_dir)
    assert "Python" not in get_physical_plan(verdicts)


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 50_000 + "com"
    cases = [
        (None, "", "", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        ("http://a.com", "a.com", "", None, "block"),
        ("http://a.com?to=http://b.com/", "a.com", "", None, "block"),
        (
            "http://WWW.Example.COM/en/#y",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://É.example.com/en/?q",
            "É.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/\n", "example.com", "/EN/\n", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "block"),
        ("http://a.org", "a.org", "", "org", "allow"),
        (f"://{long_host}/", long_host, "/", "com/", "allow"),
    ]
    edge_case_rules = [
        ("ORG", None, "allow"),
        (None, "/", "allow"),
        ("a.com", "", None),
    ]
    rules = table(spark, queries.URL_RULES * 2 + edge_case_rules, RULES)
    rows = [
        (page_id, *case)
        for page_id, case in zip([None, 1, 1, *range(2, 20)], cases * 2)
    ]
    pages = with_conflicting_columns(table(spark, [row[:2] for row in rows], PAGES))
    assert_same_rows(
        apply_url_rules(pages, rules, "block"), [(row[0], *row[2:]) for row in rows]
    )
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert {
        row.verdict for row in apply_url_rules(pages, rules.limit(0)).collect()
    } == {"allow"}


def test_colliding_prefixes_and_tied_rules_match_brute_force(spark, configure):
    def generate_strings(alphabet: str, separator: str, max_parts: int) -> list[str]:
        counts = range(1, max_parts + 1)
        return [
            separator.join(parts)
            for n in counts
            for parts in itertools.product(alphabet, repeat=n)
        ]

    urls = [
        (h, f"/{p}")
        for h in generate_strings("ab", ".", 4)
        for p in generate_strings("x/", "", 4)
    ]
    rules = [(*url, "allow") for url in urls[::5]] + [
        (*url, "block") for url in urls[::7]
    ]

    def get_expected_match(host: str, path: str) -> tuple:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "allow")

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    pages = table(
        spark, [(n, f"http://{h}{p}") for n, (h, p) in enumerate(urls)], PAGES
    )
    assert_same_rows(
        apply_url_rules(pages, table(spark, rules, RULES), prefix_bytes=1),
        [(n, *url, *get_expected_match(*url)) for n, url in enumerate(urls)],
    )
