"""Tests that full ledger rows are shuffled only when necessary, however large the other join side."""

import pytest
from pyspark.sql.functions import col, count_distinct, lit, nullif

from ledgerscope.operators.columns import GENERAL_LEDGER, map_columns
from ledgerscope.operators.scoring import score_lines
from ledgerscope.scale import joins
from ledgerscope.sources.csv_files import ingest_source, write_csv
from ledgerscope.sources.dataset import read_table
from ledgerscope.stores import ledger as ledger_store
from tests.builders import settings, table, transaction
from tests.compare import sorted_column_values, executed_plan, rows_of


def make_line_batch(txids, amount: str = "5", **fields):
    """Build journal lines for the given transaction IDs, mapped to the general ledger schema."""
    lines = [line for txid in txids for line in transaction(txid, amount, **fields)]
    return map_columns(table("journal_lines", *lines), GENERAL_LEDGER)


@pytest.fixture
def small_broadcasts():
    limits = {
        joins.BROADCAST_LIMIT_SETTING: 8000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(limits):
        yield


@pytest.fixture
def shuffled(monkeypatch, small_broadcasts) -> list[int]:
    """Record the left-side row count of each shuffle join."""
    row_counts = []
    original_shuffle_join = joins.shuffle_join

    def shuffle_join_spy(df, *args):
        row_counts.append(df.count())
        return original_shuffle_join(df, *args)

    monkeypatch.setattr(joins, "shuffle_join", shuffle_join_spy)
    return row_counts


def test_read_after_large_upsert_shuffles_only_replaced_rows(
    spark, workspace, shuffled
):
    target_table = workspace.table("t", ["id"])
    target_table.append(spark.range(5000).withColumn("version", lit(1)))
    target_table.upsert(
        spark.range(4900, 5400).withColumn("version", lit(2)), spark.range(1)
    )
    assert rows_of(target_table.read()) == [
        (n, 1 + (n >= 4900)) for n in range(1, 5400)
    ]
    assert 101 <= sum(shuffled) < 150


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("limit", "key_type"), [(200, "bigint"), (4000, "bigint"), (4000, "int")]
)
def test_sparse_join_is_exact_with_nulls_duplicates_and_saturated_filter(
    spark, how, limit, key_type
):
    join_key = nullif(col("id") % 700, lit(3))
    left_df = spark.range(1400).select(join_key.alias("key"))
    right_df = spark.range(0, 900, 3).select(join_key.cast(key_type).alias("key"), "id")
    with settings({joins.BROADCAST_LIMIT_SETTING: limit}):
        actual = rows_of(
            joins.lookup(left_df, right_df, "key", how, null_safe=True, sparse=True)
        )
    assert actual == rows_of(
        joins.join_on(left_df, right_df, "key", how, null_safe=True)
    )


def test_gzip_csv_is_smaller_and_yields_same_rows(spark, awkward_dir, tmp_path):
    ledger_df = read_table(spark, awkward_dir, "journal_lines")
    output_dirs = write_csv(ledger_df, tmp_path / "plain"), write_csv(
        ledger_df, tmp_path / "gz", gzip=True
    )
    plain_rows, compressed_rows = (
        rows_of(
            ingest_source(spark, output_dir, GENERAL_LEDGER).drop(
                "file_name", "file_path"
            )
        )
        for output_dir in output_dirs
    )
    assert compressed_rows == plain_rows and len(plain_rows) == ledger_df.count()
    plain_size, compressed_size = (
        sum(path.stat().st_size for path in tmp_path.rglob(pattern))
        for pattern in ("*.csv", "*.csv.gz")
    )
    assert 0 < compressed_size < plain_size / 2


def test_load_ranks_only_lines_with_duplicate_keys(workspace, monkeypatch):
    ranked_counts = []
    original_first_per_key = ledger_store.first_per_key

    def first_per_key_spy(df, *args):
        ranked_counts.append(df.count())
        return original_first_per_key(df, *args)

    monkeypatch.setattr(ledger_store, "first_per_key", first_per_key_spy)
    store = ledger_store.LedgerStore(workspace)
    conflicting_df = make_line_batch([8], "6", source_id="s2", loaded_at=None)
    store.add_lines(
        make_line_batch([*range(500), 7], loaded_at=None).union(conflicting_df)
    )
    assert 8 <= max(ranked_counts) < 20
    assert rows_of(store.lines().groupBy("source_id").count()) == [
        ("s1", 998),
        ("s2", 2),
    ]
    assert store.lines().agg(count_distinct("loaded_at")).first()[0] == 1
    assert rows_of(store.superseded(), "rowid", "source_id") == [(80, "s1"), (81, "s1")]


@pytest.mark.parametrize(("limit", "moves_lines"), [(8000, False), (1000, True)])
def test_duplicate_amounts_are_broadcast_when_within_limit(
    small_broadcasts, limit, moves_lines
):
    lines = [
        line for txid in range(500) for line in transaction(txid, str(1 + txid % 300))
    ]
    with settings({joins.BROADCAST_LIMIT_SETTING: limit}):
        scored_df = score_lines(table("journal_lines", *lines))
    assert ("Exchange hashpartitioning" in executed_plan(scored_df)) == moves_lines
    assert sorted_column_values(
        scored_df.filter("NOT duplicate_amount"), "txid"
    ) == sorted([*range(200, 300)] * 2)
    assert scored_df.filter("duplicate_amount").count() == 800


def test_large_load_shuffles_only_existing_lines_with_matching_keys(
    workspace, shuffled
):
    store = ledger_store.LedgerStore(workspace)
    store.add_lines(make_line_batch(range(0, 2000, 2)))
    assert store.add_lines(make_line_batch(range(1, 2000, 10))).count() == 400
    assert store.lines().count() == 2400
    assert shuffled and sum(shuffled) < 20
