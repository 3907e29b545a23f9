"""Tests for URL filter rules and the rule index. All URLs here are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from barflow.llm import queries, statements
from barflow.llm.url_filter import COMMON_PATTERNS, Rule, index_rules, classify_urls
from tests.llm.support import get_physical_plan, run_sql, create_df
from tests.support import assert_same_rows


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def test_page_verdicts_match_reference_sql_without_a_shuffle(spark, corpus):
    verdicts_df = queries.page_verdicts(spark, corpus)
    plan = get_physical_plan(verdicts_df)
    assert (
        plan.count("over_texts") == 1 and "Exchange" not in plan and "html" not in plan
    )
    assert_same_rows(verdicts_df, run_sql(statements.PAGE_VERDICTS_SQL, corpus))


def test_classifies_example_urls(spark):
    cases = {
        "https://A.Example.org/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://my-example.org/es/": ("my-example.org", "/es/", "org/", "allow"),
        "https://example.org#/es/": ("example.org", "", None, "allow"),
        "https://example.net/a.com/de/": ("example.net", "/a.com/de/", None, "allow"),
        "https://poker.example.com/fr/": (
            "poker.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "https://example.net/Poker": ("example.net", "/Poker", "^poker^", "block"),
        "https://example.net/loads": ("example.net", "/loads", None, "allow"),
        "poker.example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        create_urls_df(spark, cases), queries.SITE_RULES + COMMON_PATTERNS
    ).drop("rule_kind")
    assert {row.url: row[1:] for row in classified_df.collect()} == cases


def test_index_lookup_matches_brute_force(spark):
    rng = random.Random(5)

    def generate_string(special_chars, n_fragments):
        return "".join(
            rng.choices(["a", "b", "ab", "B", "1", *special_chars], k=n_fragments)
        )

    addresses = [f"h.test/{generate_string('/.-', 7)}" for _ in range(600)]
    rules = {Rule.pattern("block", generate_string("/.-^^*", 6)) for _ in range(120)}
    rows = classify_urls(
        create_urls_df(spark, [f"x://{address}" for address in addresses]), rules
    ).collect()
    matching_rules = [
        [rule.name for rule in rules if re.search(rule.regex, a)] for a in addresses
    ]
    expected = [
        min(names, key=lambda name: (-len(name), name), default=None)
        for names in matching_rules
    ]
    assert [row.rule for row in rows] == expected and len(set(expected)) > 20


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules = [
        Rule.site("block", "example.org", "/es/x"),
        Rule.pattern("block", "ad*/track"),
    ]
    sample_df = create_urls_df(spark, ["example.org/en/", "example.org/es/"]).toDF(
        "address"
    )
    assert index_rules(rules, sample_df) == {"es": [0], "": [1]}


def test_handles_ties_duplicate_rows_column_name_collisions_and_empty_inputs(spark):
    pages_df = create_urls_df(spark, ["x://example.org/"] * 2).withColumn(
        "host", lit(1)
    )
    tied_rules = [Rule.site("allow", "example.org"), Rule.site("block", "example.org")]
    verdicts = [
        (row.host, row.verdict) for row in classify_urls(pages_df, tied_rules).collect()
    ]
    assert verdicts == [("example.org", "block")] * 2
    assert classify_urls(pages_df, [], default="block").first().verdict == "block"
    assert classify_urls(create_urls_df(spark, []), tied_rules).collect() == []
