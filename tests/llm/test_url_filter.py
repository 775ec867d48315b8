import random

import pytest

from matchlens.llm.queries import URL_RULES, url_verdicts
from matchlens.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.corpora import (
    uses_python_udf,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, create_df, collect_sorted_rows

PAGES_SCHEMA = {"page_id": "bigint", "url": "string"}
RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}


def test_parses_urls_and_applies_matching_rules(spark):
    expected = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "HTTP://Blog.EXAMPLE.net/en/1?q=/de/": (
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=://b.org/fr/": ("a.net", "", None, "allow"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "://É.org/fr/\n"
        + "y" * 50_000: ("É.org", "/fr/\n" + "y" * 50_000, "org/fr/", "allow"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, list(enumerate(expected))),
        "host",
        "rule",
        "key",
        "id",
    )
    result = apply_url_rules(pages, create_rules_df(spark, URL_RULES))
    assert collect_sorted_rows(result) == [
        (page_id, *row) for page_id, row in enumerate(expected.values())
    ]
    assert not uses_python_udf(result)


def test_verdicts_match_brute_force_on_nested_rules_and_skewed_urls(spark):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, 4))
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/x\x00", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [generate_host_and_path() for _ in range(1500)] + [("ab.a", "/x/x")] * 800

    def get_expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (longest_match[0] + longest_match[1], longest_match[2])
            if longest_match
            else (None, "block")
        )

    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, f"x://{host}{path}") for page_id, (host, path) in enumerate(urls)],
    )
    result = apply_url_rules(
        pages, create_df(spark, RULES_SCHEMA, rules), default="block"
    )
    assert collect_sorted_rows(result) == [
        (page_id, *url, *get_expected_match(*url)) for page_id, url in enumerate(urls)
    ]


def test_handles_duplicates_null_ids_and_incomplete_rules(spark):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (1, "x://b.a/p"),
            (1, "x://b.a/p"),
            (1, "x://c"),
            (None, "x://c"),
            (None, "x://c"),
        ],
    )
    rules = [
        ("a", None, "allow"),
        ("B.a", "/", "allow"),
        ("b.a", "/", "block"),
        (None, "", "block"),
        ("c", "", None),
    ]
    assert collect_sorted_rows(
        apply_url_rules(pages, create_df(spark, RULES_SCHEMA, rules)),
        "page_id",
        "rule",
        "verdict",
    ) == [
        *[(1, "b.a/", "block")] * 2,
        (1, None, "allow"),
        *[(None, None, "allow")] * 2,
    ]


@pytest.mark.parametrize("copies", [4096, 10_000])
def test_preserves_row_count_with_many_duplicates(spark, copies):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "x://a.org/"), *[(None, "x://a.example.net/en/")] * copies],
    )
    counts = (
        apply_url_rules(pages, create_rules_df(spark, URL_RULES))
        .groupBy("page_id", "rule")
        .count()
    )
    assert collect_sorted_rows(counts) == [
        (1, None, 1),
        (None, "example.net/en/", copies),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        create_df(spark, PAGES_SCHEMA, []), create_rules_df(spark, URL_RULES)
    ).isEmpty()
    assert collect_sorted_rows(
        apply_url_rules(
            create_df(spark, PAGES_SCHEMA, [(1, "x://a/")]), create_rules_df(spark, [])
        )
    ) == [(1, "a", "/", None, "allow")]


def test_rejects_unknown_default_verdict(spark):
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(
            create_df(spark, PAGES_SCHEMA, []),
            create_rules_df(spark, []),
            default="maybe",
        )


def test_verdicts_match_reference_sql_on_sample_data(spark):
    assert_same_rows(
        url_verdicts(spark, data_dir("sf0.01")),
        run_reference_sql("url_verdicts", data_dir("sf0.01")),
    )
