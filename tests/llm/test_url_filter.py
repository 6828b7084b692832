"""Compare the URL rule range join with a brute-force check of every rule against every URL."""

from random import Random

import pytest

from leadmill.llm.url_filter import apply_url_rules
from tests.llm import plain
from tests.llm.samples import table
from tests.support.tables import assert_same_rows

EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "http://a.b?x=/y",
    "x://É.a/#://b",
    "http://u@a.b:80/x",
    "h://./",
]


@pytest.mark.usefixtures("low_limits")
def test_nested_rules_apply_across_range_partitions(spark):
    rng = Random(1)

    def random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("xy/😀\uffff", k=rng.randrange(max_length)))

    rules = [
        (random_host(3), random_path(4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [("b", "", "block"), ("a", "/", "allow"), ("a", "/", "block")]
    urls = (
        [f"https://{random_host(4)}{random_path(6)}?q" for _ in range(1_500)]
        + ["http://b.a/xy"] * 700
        + EDGE_CASE_URLS
    )
    urls.append(f"http://{'a.' * 20_000}b/{'x' * 100_000}")
    rule_rows = [
        (0, *rule)
        for rule in [
            *rules,
            (None, "/", "block"),
            ("ab", "/", None),
            ("B", None, "block"),
        ]
    ]

    pages_df = table(
        spark,
        [(n % 2_000 or None, url, "old") for n, url in enumerate(urls)],
        "page_id",
        "url",
        "verdict",
    )
    result_df = apply_url_rules(
        pages_df, table(spark, rule_rows, "rule_id", "host", "path", "verdict")
    )
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict", "key"),
        [
            (n % 2_000 or None, *plain.classify_url(url, rules), "clash")
            for n, url in enumerate(urls)
        ],
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages_df = table(spark, [(1, "http://a/")], "page_id", "url")
    empty_rules_df = table(spark, [], "id", "host", "path", "verdict")
    assert_same_rows(
        apply_url_rules(pages_df, empty_rules_df, default="block").select(
            "rule", "verdict"
        ),
        [(None, "block")],
    )
