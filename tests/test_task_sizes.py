"""Tests that task count scales with data volume while task size stays bounded."""

import re

import pytest
from pyspark.sql.functions import col, count_distinct

from ledgerscope.audit import duplicates, flows, integrity
from ledgerscope.operators import indicators, scoring
from ledgerscope.plans.exports import compute_control_totals
from ledgerscope.scale import sizing
from ledgerscope.sources.csv_files import read_csv, write_csv
from ledgerscope.sources.dataset import stream_table
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.streaming.refresh import stream_refresh
from tests.builders import append_to_table, settings, table, transaction
from tests.compare import executed_plan, rows_of

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def six_files(spark, tmp_path, monkeypatch) -> str:
    """Write six Parquet files, set TASK_BYTES to fit one per task, and return the table path."""
    spark.range(600, numPartitions=6).write.parquet(str(tmp_path / "rows"))
    max_size = max(file.stat().st_size for file in (tmp_path / "rows").iterdir())
    monkeypatch.setattr(sizing, "TASK_BYTES", max_size)
    return str(tmp_path / "rows")


@pytest.fixture
def ledger(monkeypatch):
    """Build a ledger sized for 11 tasks.

    Every row appears twice, and transactions 9 and 10 have widely spaced row IDs.
    """
    monkeypatch.setattr(sizing, "TASK_ROWS", 8)
    lines = [line for txid in (1, 2) for line in transaction(txid, "5")]
    for txid in (9, 10):
        for index, line in enumerate(transaction(txid, "1") * 10):
            lines.append({**line, "rowid": 5000 * index + 100 + txid})
    lines[-1]["company_code"] = None
    return table("journal_lines", *lines * 2)


def repartition_counts(df) -> set[int]:
    """Return the partition counts of the REPARTITION_BY_NUM shuffles in the executed plan."""
    return set(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", executed_plan(df))))


def test_sorted_table_write_uses_small_tasks(spark, workspace, six_files):
    stored_df = workspace.table("t", sort_by="id").append(spark.read.parquet(six_files))
    assert (stored_df.count(), len(stored_df.inputFiles())) == (600, 6)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


@pytest.mark.parametrize(
    ("own", "within"), [("1g", str(sizing.TASK_BYTES)), ("64KB", "64KB")]
)
def test_small_tasks_only_lowers_partition_size_and_restores_it_on_error(
    spark, own, within
):
    with settings({MAX_PARTITION_BYTES_KEY: own}):
        with pytest.raises(KeyError), sizing.small_tasks(spark), sizing.small_tasks(
            spark
        ):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == within
            raise KeyError
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_account_flows_partition_count_scales_with_ledger_size(ledger):
    result_df = flows.account_flows(ledger)
    assert repartition_counts(result_df) == {11}
    assert rows_of(result_df) == [("a1", "4000", "1000", 4, 30.0)]


def test_large_micro_batch_write_uses_small_tasks(
    spark, workspace, tmp_path, monkeypatch
):
    for txid in range(6):
        append_to_table(tmp_path, "journal_lines", transaction(txid, "5"))
    max_size = max(
        file.stat().st_size for file in (tmp_path / "journal_lines.parquet").iterdir()
    )
    monkeypatch.setattr(sizing, "TASK_BYTES", max_size)
    stream_refresh(workspace, stream_table(spark, tmp_path, "journal_lines"))
    stored_df = LedgerStore(workspace).lines()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (12, 6)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_group_statistics_use_small_tasks(spark, six_files):
    entries_df = spark.read.parquet(six_files).selectExpr(
        "id", "1 AS book", "DATE '2022-04-13' AS day", "spark_partition_id() AS task"
    )
    task_count_stat = indicators.Statistic(
        (indicators.SCOPE,),
        lambda group: group.agg(count_distinct("task").alias("tasks")),
    )
    rule = indicators.Indicator("six_tasks", 1, col("tasks") == 6, (task_count_stat,))
    roles = scoring.SubledgerRoles("id", "book", "day", "id", "book")
    assert (
        scoring.score_subledger(entries_df, roles, [rule]).filter("six_tasks").count()
        == 600
    )


def test_unbalanced_transactions_partition_count_scales_with_ledger_size(ledger):
    result_df = integrity.unbalanced_transactions(ledger)
    assert repartition_counts(result_df) == {11}
    assert rows_of(result_df.drop("effective_date")) == [("a1", 10, 20, 10, 10, 0, 2)]


def test_control_totals_partition_count_scales_with_ledger_size(ledger):
    result_df = compute_control_totals(ledger)
    assert repartition_counts(result_df) == {11}
    assert rows_of(result_df) == [("a1", 88, 44, 60, 60, 2, 1, 88, 0, 0)]


def test_duplicate_transactions_partition_count_scales_with_ledger_size(
    ledger, monkeypatch
):
    partition_counts = set()
    materialize = duplicates.materialize

    def materialize_spy(df):
        partition_counts.update(repartition_counts(df))
        return materialize(df)

    monkeypatch.setattr(duplicates, "materialize", materialize_spy)
    result_df = duplicates.duplicate_transactions(ledger)
    assert partition_counts == {11}
    assert rows_of(result_df) == [("a1", 2, 1, 2, 2, 5), ("a1", 10, 9, 2, 20, 10)]


@pytest.mark.parametrize("folders", [3, 70])
def test_partitioned_csv_write_uses_small_tasks(spark, tmp_path, six_files, folders):
    df = spark.read.parquet(six_files).withColumn("key", col("id") % folders)
    export = write_csv(df, tmp_path / "out", folder_per="key")
    assert len(list((tmp_path / "out").glob("*/key=0/*.csv"))) == 6
    assert rows_of(read_csv(spark, export, df.schema)) == rows_of(df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
