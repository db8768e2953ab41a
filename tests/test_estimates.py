"""Tests comparing approximate aggregations and pairwise joins with exact results."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, floor, lit

from ledgerscope.audit import content, flows, queries, similar_names
from ledgerscope.sources.dataset import read_table
from ledgerscope.sql import sql_for
from tests.builders import table
from tests.compare import assert_matches_sql, assert_same_rows, rows_of, run_sql


def assert_quantiles_within_rank_error(quantiles_df, values_by_account: dict) -> None:
    rows = quantiles_df.collect()
    assert len(rows) == len(values_by_account)
    for row in rows:
        values = values_by_account[row.analysis_id, row.account_id]
        assert (row.line_count, row.max_amount) == (len(values), max(values))
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert sum(value < row[column] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[column] for value in values) >= (
                quantile - 0.005
            ) * len(values)


@pytest.mark.parametrize("dataset", ["awkward", "sf0.1"])
def test_amount_quantiles_are_within_rank_error(spark, dataset, awkward_dir, data_root):
    data_dir = awkward_dir if dataset == "awkward" else data_root / dataset
    sql = "SELECT analysis_id, account_id, amount FROM ({{lines}}) WHERE account_id IS NOT NULL"
    amounts = defaultdict(list)
    for analysis_id, account_id, amount in run_sql(sql, data_dir)[1]:
        amounts[analysis_id, account_id].append(amount)
    assert_quantiles_within_rank_error(
        queries.approx_amount_quantiles(spark, data_dir), amounts
    )


def test_source_profile_approximates_exact_counts(spark, awkward_dir):
    sql = """
        SELECT analysis_id, source_id, count(*), count(DISTINCT transaction_id),
               count(DISTINCT account_id), count(DISTINCT entered_by), count(DISTINCT memo)
        FROM journal_lines GROUP BY analysis_id, ROLLUP (source_id)"""
    expected = {row[:3]: row[3:] for row in run_sql(sql, awkward_dir)[1]}
    actual = {
        row[:3]: row[3:]
        for row in rows_of(queries.approx_source_profile(spark, awkward_dir))
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.05) for key, counts in expected.items()
    }


def test_source_profile_rollup_deduplicates_across_large_sources(spark):
    ledger_df = spark.range(300_000).select(
        lit("a1").alias("analysis_id"),
        (col("id") % 3).cast("string").alias("source_id"),
        floor(col("id") / 3).alias("transaction_id"),
        lit("").alias("account_id"),
        lit(None).cast("string").alias("entered_by"),
        col("id").cast("string").alias("memo"),
    )
    rollup_row = (
        content.approx_source_profile(ledger_df).filter("source_id IS NULL").first()
    )
    assert rollup_row[2:] == pytest.approx((300_000, 100_000, 1, 0, 300_000), rel=0.05)


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_similar_names_match_brute_force_across_name_lengths(threshold):
    rng = Random(4)
    names = []
    for length in (3, 4, 5, 6, 8, 12, 25, 90, 110, 130, 200):
        base = rng.choices("abc" if length < 10 else "abcdefghijklmnop", k=length)
        for _ in range(20):
            variant = base[: rng.randint(length * 2 // 3, length)] + rng.choices(
                "abc", k=1
            )
            variant[rng.randrange(len(variant))] = rng.choice("abc")
            names.append("".join(variant))
    ngrams = {
        f"v{i:03}": {n[j : j + 3] for j in range(len(n) - 2)}
        for i, n in enumerate(names)
    }
    expected = [
        (a, b, similarity)
        for a, b in combinations(ngrams, 2)
        if (similarity := len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        >= threshold
    ]
    rows = [
        {"entry_id": i, "vendor_id": f"v{i:03}", "vendor_name": n}
        for i, n in enumerate(names)
    ]
    pairs_df = similar_names.similar_vendor_names(
        table("vendor_entries", *rows), threshold
    )
    assert len(expected) > 300
    assert_same_rows(rows_of(pairs_df, "vendor_a", "vendor_b", "similarity"), expected)


def test_account_flows_match_sql_for_long_transactions(spark, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "journal_lines")
    flows_df = flows.account_flows(ledger_df, long_transaction_rows=2)
    assert_matches_sql(flows_df, sql_for(queries.account_flows), awkward_dir)
