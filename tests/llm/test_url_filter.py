"""Tests that hash-based URL matching selects the same rule as a brute-force comparison."""

from itertools import product

import pytest

from bazaargraph.llm import url_filter
from bazaargraph.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from bazaargraph.llm.url_filter import drop_blocked, classify_urls, build_rule_table
from bazaargraph.operators import joins
from tests.llm.support import (
    add_conflicting_columns,
    get_physical_plan,
    run_table_sql,
    table,
)
from tests.support import assert_same_rows

RULE_SCHEMA = "verdict string, host string, path string"

# Synthetic test cases: each URL is followed by its expected host, path, rule and verdict.
URL_CASES = [
    ("http://example.com/en/a", "example.com", "/en/a", "example.com/en/", "block"),
    (
        "HTTP://A.WWW.Example.COM/en/?q",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://É.net/fr/\n#x://y", "É.net", "/fr/\n", "net/fr/", "block"),
    (
        "x://net/es/http://example.com/",
        "net",
        "/es/http://example.com/",
        "net/es/",
        "block",
    ),
    ("x://" + "a." * 9999 + "net/es/", "a." * 9999 + "net", "/es/", "net/es/", "block"),
    ("x://net/es" + "/" * 9999, "net", "/es" + "/" * 9999, "net/es/", "block"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, rows):
    return add_conflicting_columns(table(spark, rows, "page_id long, url string"))


@pytest.mark.parametrize("judged", [URL_CASES, []])
def test_handles_edge_case_and_duplicate_urls(spark, judged):
    expected = [(n or None, *row) for n, row in enumerate(judged)]
    pages = make_pages_df(spark, [row[:2] for row in expected] * 2)
    rules = build_rule_table(spark, URL_RULES)
    assert_same_rows(classify_urls(pages, rules), expected)
    allowed = [row[:2] for row in expected if row[-1] == "allow"]
    assert_same_rows(drop_blocked(pages, rules), make_pages_df(spark, allowed * 2))


@pytest.mark.parametrize(("digits", "broadcast_rows"), [(8, 100), (1, 100), (1, 0)])
def test_hash_collisions_and_join_strategy_do_not_affect_results(
    spark, monkeypatch, digits, broadcast_rows
):
    monkeypatch.setattr(url_filter, "SHORT_HASH_DIGITS", digits)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    hosts = [
        ".".join(labels) for n in (1, 2, 3) for labels in product(("a", "ab"), repeat=n)
    ]
    host_paths = list(
        product(hosts, ["", "/", "/a", "/a/", "/ab", "/a/b", "/a/b/", "//", "/a/bc"])
    )
    rules = [
        ("block" if n % 3 else "allow", *host_path)
        for n, host_path in enumerate(host_paths[1::5])
    ]
    expected = []
    for n, (host, path) in enumerate(host_paths):
        matches = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append((n, *max(matches, default=(0, 0, None, "block"))[2:]))
    pages = make_pages_df(
        spark, [(n, f"x://{host}{path}") for n, (host, path) in enumerate(host_paths)]
    )
    classified = classify_urls(pages, table(spark, rules, RULE_SCHEMA), default="block")
    assert_same_rows(classified.select("page_id", "rule", "verdict"), expected)


@pytest.mark.parametrize(
    ("rules", "outcome"),
    [
        ([], (None, "allow")),
        (
            [("allow", "ORG", None), ("block", "org", ""), ("allow", "org", "")],
            ("org", "block"),
        ),
        ([(None, "org", "/"), ("?", "org", "")], (None, "allow")),
        ([("block", None, "/"), ("block", "", "")], (None, "allow")),
        ([("block", "example.or", "g/")], (None, "allow")),
    ],
)
def test_handles_edge_case_rules(spark, rules, outcome):
    classified = classify_urls(
        make_pages_df(spark, [(1, "x://example.org/")]),
        table(spark, rules, RULE_SCHEMA),
    )
    assert_same_rows(classified.select("rule", "verdict"), [outcome])


def test_job_matches_reference_sql_and_reads_only_urls(spark, medium_dir):
    result = url_verdicts(spark, medium_dir)
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "RDD", "html")
    )
    assert_same_rows(result, run_table_sql(medium_dir, "pages", URL_VERDICTS_SQL))
