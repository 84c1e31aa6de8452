import random

import pytest

from rowfence.llm import expected_sql, queries
from rowfence.llm.url_filter import drop_blocked, classify_urls
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import run_sql, with_internal_columns

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs with their expected host, path, rule and verdict under the built-in rules.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://EXAMPLE.com/en/a?b#c", "example.com", "/en/a", "example.com/en/", "block"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("://É.net/fr/\n#x://com/", "É.net", "/fr/\n", "net/fr/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http:///es/", "", "/es/", None, "allow"),
    (
        f"a://{'b.' * 9000}net{'/es' * 9000}",
        f"{'b.' * 9000}net",
        "/es" * 9000,
        "net/es/",
        "block",
    ),
]


def test_url_verdicts_match_sql_on_sample_pages(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert_rows_equal(result, run_sql(expected_sql.URL_VERDICTS, sample_dir))
    assert "Python" not in get_physical_plan(
        result
    ) and "html" not in get_physical_plan(result)


def test_handles_edge_cases_duplicate_urls_and_column_name_collisions(spark, frame):
    pages_df = with_internal_columns(
        frame("url string", [case[:1] for case in 2 * CASES])
    )
    rules_df = spark.sql(queries.URL_RULES)
    classified_df = classify_urls(pages_df, rules_df).select(
        "url", "host", "path", "rule", "verdict", "digest"
    )
    assert_rows_equal(classified_df, [(*case, "mine") for case in 2 * CASES])
    allowed = [(case[0], "mine") for case in 2 * CASES if case[-1] == "allow"]
    assert_rows_equal(drop_blocked(pages_df, rules_df).select("url", "host"), allowed)


def test_full_digest_resolves_hash_prefix_collisions(frame):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [generate_host_and_path() for _ in range(500)]
    expected = []
    for host, path in urls:
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, "block", None))[:1:-1])
        )
    pages_df = frame("url string", [(f"http://{host}{path}",) for host, path in urls])
    rules += [(None, "/", "block"), ("", "", "block"), ("a", "/", None)]
    classified_df = classify_urls(
        pages_df, frame(RULE_SCHEMA, rules), default="block", prefix_bytes=1
    )
    assert_rows_equal(classified_df.drop("url"), expected)


@pytest.mark.parametrize("urls", [[], [("http://a/",)]])
def test_handles_empty_rules_and_pages(frame, urls):
    classified_df = classify_urls(frame("url string", urls), frame(RULE_SCHEMA, []))
    assert_rows_equal(
        classified_df.select("rule", "verdict"), [(None, "allow")] * len(urls)
    )
