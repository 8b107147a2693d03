"""Test URL filter verdicts against brute-force rule matching. All URLs are synthetic."""

import random
from collections import Counter

from cardrisk.llm import queries, url_filter
from cardrisk.llm.url_filter import apply_url_rules
from cardrisk.schemas import TEXT, build_schema
from tests.compare import to_multiset
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    with_conflicting_columns,
)
from tests.rows import make_df

RULE_SCHEMA = build_schema(host=TEXT, path=TEXT, verdict=TEXT)


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, [{"url": url} for url in urls], build_schema(url=TEXT)), "host"
    )
    rules_df = make_df(
        spark, [dict(zip(RULE_SCHEMA.names, rule)) for rule in rules], RULE_SCHEMA
    )
    result_df = apply_url_rules(pages_df, with_conflicting_columns(rules_df), **options)
    assert result_df.columns == [
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    return to_multiset(result_df.drop(*CONFLICTING_COLUMNS))


def test_nested_rules_match_brute_force_across_runs(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_EVENTS_PER_RUN", 5)
    rng = random.Random(0)

    def generate_address(max_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/a", "/ab", "/", "/😀"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_address(3, 3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    addresses = [generate_address(4, 4) for _ in range(600)]
    expected = Counter()
    for host, path in addresses:
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        expected[
            f"x://{host}{path}",
            host,
            path,
            *max(matching_rules, default=(None, "allow"))[-2:],
        ] += 1
    assert (
        run_url_filter(spark, [f"x://{host}{path}" for host, path in addresses], rules)
        == expected
    )


def test_edge_case_urls(spark):
    long_path = "/en/" + "x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://WWW.Éxample.NET/#/en/", "www.Éxample.net", "/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/\n", "example.net", "/EN/\n", "net/", "block"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("://org/fr/http://a.net/", "org", "/fr/http://a.net/", "org/fr/", "allow"),
        (
            f"x://a.example.net{long_path}",
            "a.example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    urls = [url for url, *_ in expected] * 2
    assert run_url_filter(spark, urls, queries.URL_RULES) == dict.fromkeys(expected, 2)


def test_edge_case_rules(spark):
    rules = [
        (None, "/p", "block"),
        ("A", None, "allow"),
        ("b", "", None),
        ("c", "/", "allow"),
    ]
    urls = ["x://a", "x://b/p", "x://b", "x://c/"]
    actual = run_url_filter(spark, urls, rules * 2 + [("c", "/", "block")])
    assert {row[0]: row[-2:] for row in actual} == {
        "x://a": ("a", "allow"),
        "x://b/p": ("/p", "block"),
        "x://b": (None, "allow"),
        "x://c/": ("c/", "block"),
    }


def test_empty_tables(spark):
    assert run_url_filter(spark, [], queries.URL_RULES) == {}
    without_rules = run_url_filter(spark, ["x://a/"], [], default="block")
    assert without_rules == {("x://a/", "a", "/", None, "block"): 1}


def test_url_verdicts_match_sql_on_sample(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result_df, queries.URL_VERDICTS_SQL, sample_dir, "pages")
