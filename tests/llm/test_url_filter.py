import random
import re
from collections import Counter

from pyspark.sql.functions import col

from fareledger.llm.prefix_join import with_enclosing_prefixes
from fareledger.llm.queries import url_verdicts
from fareledger.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from fareledger.sql_definitions import get_sql
from tests.datasets import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import get_physical_plan, table, with_clashing_columns


def test_stack_contains_exactly_the_matching_prefixes_across_slices(spark):
    rng = random.Random(5)
    keys = ["".join(rng.choices("ab😀", k=rng.randrange(8))) for _ in range(1500)] + [
        "abab"
    ] * 700
    prefixes = sorted({"", "ab", *rng.sample(keys, 300)}, key=len)
    keys_df = table(spark, enumerate(keys), "number long, key string")
    result_df = with_enclosing_prefixes(
        keys_df, col("key"), table(spark, zip(prefixes), "prefix string"), "prefix"
    )
    expected = [
        (index, [prefix for prefix in prefixes if key.startswith(prefix)])
        for index, key in enumerate(keys)
    ]
    assert collect_sorted_rows(result_df, "number", "stack.prefix") == expected
    assert not re.search(
        "Python|Pandas|Join|SinglePartition", get_physical_plan(result_df)
    )


def test_edge_case_rows_match_sql(spark, odd_dir):
    assert_matches_sql(url_verdicts(spark, odd_dir), get_sql("url_verdicts"), odd_dir)


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(8)

    def generate_url_parts():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/a", "/ab"], k=rng.randrange(4)))

    rules = [(*generate_url_parts(), rng.choice([ALLOW, BLOCK])) for _ in range(120)]
    url_parts = [generate_url_parts() for _ in range(800)]

    def get_expected_row(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == BLOCK),
            default=None,
        )
        return (
            (host, path, best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (host, path, None, "review")
        )

    pages_df = table(
        spark, [(0, f"http://{host}{path}") for host, path in url_parts], "pages"
    )
    verdicts_df = apply_url_rules(
        with_clashing_columns(pages_df, "host"),
        table(spark, rules, RULE_SCHEMA),
        default="review",
    )
    assert Counter(
        collect_sorted_rows(verdicts_df, "host", "path", "rule", "verdict")
    ) == Counter(get_expected_row(*parts) for parts in url_parts)


def test_handles_incomplete_rules_and_very_long_url(spark):
    rules_df = table(
        spark,
        [(None, "/", BLOCK), ("", "", BLOCK), ("a", "/", None), ("B", None, BLOCK)],
        RULE_SCHEMA,
    )
    pages_df = table(
        spark,
        [(0, None), (1, "x://a/"), (2, f"x://{'sub.' * 20_000}b/{'path/' * 20_000}")],
        "pages",
    )
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules_df), "page_id", "rule"
    ) == [(0, None), (1, None), (2, "b")]


def test_empty_pages_or_rules(spark, no_rows_dir):
    assert url_verdicts(spark, no_rows_dir).isEmpty()
    verdicts_df = apply_url_rules(
        table(spark, [(0, "x://a/")], "pages"), table(spark, [], RULE_SCHEMA)
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, ALLOW)]
