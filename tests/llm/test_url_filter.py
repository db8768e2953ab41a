"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import pmod, xxhash64

from ledgerscope.llm.queries import URL_RULES
from ledgerscope.llm.url_examples import generate_example_urls
from ledgerscope.llm.url_filter import UrlRule, filter_urls, train_url_model
from tests.builders import create_df
from tests.compare import rows_of
from tests.llm.corpus import with_clashing_columns


def is_held_out():
    return pmod(xxhash64("url"), 5) == 0


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_df(
        "url string, blocked boolean", [(None, True), ("https://a.example/", None)]
    )
    return train_url_model(
        generate_example_urls(spark).filter(~is_held_out()).union(invalid_df)
    )


def pages(urls):
    return create_df("page_id bigint, url string", enumerate(urls))


def test_classifies_held_out_urls_accurately(spark, model):
    held_out_df = (
        generate_example_urls(spark)
        .filter(is_held_out())
        .withColumnRenamed("blocked", "page_id")
    )
    predictions = rows_of(filter_urls(held_out_df, model), "page_id", "verdict")
    assert sum(
        blocked == (verdict == "block") for blocked, verdict in predictions
    ) > 0.95 * len(predictions)


def test_subword_features_generalize_to_unseen_sites(model):
    sites = ["megacasinos24", "hotpornstars", "citylibraries", "quorvex"]
    result_df = filter_urls(
        pages(f"http://{site}.example.com/a" for site in sites), model
    )
    verdicts = [verdict for _, verdict in rows_of(result_df, "page_id", "verdict")]
    assert verdicts == ["block", "block", "allow", "allow"]


def test_longest_matching_rule_takes_precedence(model):
    cases = {
        "HTTP://Casino.Example.ORG/?q=/es/": (
            "casino.example.org",
            "/",
            "org/",
            "allow",
        ),
        "x://example.org/es/a#b": ("example.org", "/es/a", "example.org/es/", "block"),
        "x://a.example.org/en/12": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "x://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "x://É.com/de/x://y\nz": ("É.com", "/de/x://y\nz", "com/de/", "block"),
        "x://news.example.org?/es/": ("news.example.org", "", None, "allow"),
        "x://news.example.com/DE/": ("news.example.com", "/DE/", None, "allow"),
        f"x://com/fr/{'a' * 100_000}": (
            "com",
            f"/fr/{'a' * 100_000}",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    result_df = filter_urls(with_clashing_columns(pages(cases)), model, URL_RULES)
    assert [row[1:5] for row in rows_of(result_df)] == list(cases.values())


def test_handles_conflicting_rules_duplicate_rows_and_empty_input(model):
    rules = [UrlRule("block", "a.example"), UrlRule("allow", "a.example")]
    duplicates_df = create_df(
        "page_id bigint, url string", [(None, "x://a.example")] * 2
    )
    result_df = filter_urls(duplicates_df, model, rules)
    assert rows_of(result_df, "page_id", "verdict") == [(None, "block")] * 2
    assert filter_urls(pages([]), model).isEmpty()


def test_allows_url_when_training_set_is_empty(spark):
    result_df = filter_urls(
        pages(["x://a.example"]), train_url_model(generate_example_urls(spark).limit(0))
    )
    assert rows_of(result_df, "verdict", "block_score") == [("allow", 0.5)]
