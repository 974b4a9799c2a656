"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest

from tests.llm.corpora import assert_matches_sql, with_conflicting_columns
from tests.support import values
from tillhouse.llm import queries
from tillhouse.llm.url_filter import classify_urls
from tillhouse.sources.tables import create_literal_df


def collect_url_verdicts(spark, pages, rules, **options):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, pages, "page_id long, url string")
    )
    rules_df = create_literal_df(spark, rules, "url string, verdict string")
    return values(classify_urls(pages_df, rules_df, **options))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "http://A.Example.ORG/es/É?q#f": (
            "a.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=http://b.com/de/": ("example.org", "", None, "allow"),
        "ftp://É.com/de/a\nb#c": ("É.com", "/de/a\nb", "com/de/", "block"),
        f"x://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    expected = [(n, *case) for n, case in enumerate(cases.values())]
    assert collect_url_verdicts(spark, enumerate(cases), queries.URL_RULES) == expected


def test_handles_ties_duplicates_and_invalid_rules(spark):
    rules = [
        ("a.com", "allow"),
        ("HTTP://A.COM?x", "block"),
        (None, "block"),
        ("/p", "block"),
    ]
    rules += [("b.com", None), ("b.com", "maybe"), ("a.com", "allow")]
    pages = [
        (1, "x://a.com/p"),
        (1, "x://a.com/p"),
        (None, "x://a.com"),
        (2, "x://b.com/p"),
    ]
    assert [row[3:] for row in collect_url_verdicts(spark, pages, rules)] == [
        ("a.com", "block"),
        ("a.com", "block"),
        (None, "allow"),
        ("a.com", "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []
    assert collect_url_verdicts(spark, [(1, "x://a/")], [], default="block") == [
        (1, "a", "/", None, "block")
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"max_filter_blocks": 1, "max_broadcast_bytes": 0}]
)
def test_large_rule_set_matches_brute_force(spark, small_slices, limits):
    rng = random.Random(1)

    def random_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_labels + 2)))

    rules = {
        random_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(250)
    }
    pages = [random_host_and_path(5) for _ in range(400)]

    def find_longest_match(host, path):
        matches = [
            (len(h + p), verdict == "block", h + p, verdict)
            for (h, p), verdict in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    urls = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(pages)]
    actual = collect_url_verdicts(
        spark, urls, [(h + p, verdict) for (h, p), verdict in rules.items()], **limits
    )
    assert actual == [
        (n, *page, *find_longest_match(*page)) for n, page in enumerate(pages)
    ]


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    assert_matches_sql(
        queries.url_verdicts(spark, str(data_dir)), "url_verdicts", data_dir
    )
