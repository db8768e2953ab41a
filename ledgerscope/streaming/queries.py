"""Queries that run each streaming job over a whole dataset directory in a temporary workspace."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators.ledger import LINE_KEY
from ledgerscope.schemas import JOURNAL_LINES, JOURNAL_TRANSACTIONS, RESULT_ID
from ledgerscope.sources.dataset import read_table, read_tables, stream_table
from ledgerscope.stores.tasks import TaskStore
from ledgerscope.stores.workspace import Workspace
from ledgerscope.streaming import ingest, monitoring, refresh, tasks


def stream_json_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ledger records ingested from the JSON Lines upload stream."""
    uploads = stream_table(spark, data_dir, "upload_records")
    return ingest.stream_json_lines_ingest(Workspace.temporary(spark), uploads).drop(
        "file_name"
    )


def stream_upload_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload volume per organization and hour."""
    uploads = stream_table(spark, data_dir, "upload_records")
    return ingest.stream_upload_volume(Workspace.temporary(spark), uploads)


def stream_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly account totals aggregated from the ledger line stream."""
    ledger = stream_table(spark, data_dir, "journal_lines")
    return monitoring.stream_account_activity(Workspace.temporary(spark), ledger)


def stream_incomplete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that arrived unbalanced or are currently unbalanced."""
    ledger = stream_table(spark, data_dir, "journal_lines")
    return monitoring.stream_incomplete_transactions(Workspace.temporary(spark), ledger)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line risk scores from the latest refresh of each analysis."""
    ledger = stream_table(spark, data_dir, "journal_lines")
    lines = refresh.stream_refresh(Workspace.temporary(spark), ledger).scan_result(
        JOURNAL_LINES
    )
    return lines.select(*LINE_KEY, "txid", "risk", "effective_date", "company_code")


def stream_refresh_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction risk scores from the latest refresh of each analysis."""
    ledger = stream_table(spark, data_dir, "journal_lines")
    result_store = refresh.stream_refresh(Workspace.temporary(spark), ledger)
    transactions = result_store.scan_result(JOURNAL_TRANSACTIONS)
    return transactions.select(
        "analysis_id", "txid", "risk", "effective_date", "line_count"
    )


def stream_subledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-risk entries from the vendor entry stream."""
    entries = stream_table(spark, data_dir, "vendor_entries")
    return refresh.stream_subledger_refresh(Workspace.temporary(spark), entries)


def stream_latest_line_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's latest and peak risk scores from the result stream."""
    result_rows = stream_table(spark, data_dir, "result_rows")
    runs = read_table(spark, data_dir, "analysis_runs")
    return refresh.stream_latest_line_risk(
        Workspace.temporary(spark), result_rows, runs
    ).drop("run_seq")


def stream_review_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the new review tasks created from the stream of scored lines."""
    workspace = Workspace.temporary(spark)
    existing_tasks = (
        TaskStore(workspace)
        .start_as(read_table(spark, data_dir, "review_tasks"))
        .tasks()
    )
    all_tasks = tasks.stream_review_tasks(
        workspace,
        stream_table(spark, data_dir, "result_rows"),
        *read_tables(
            spark, data_dir, "review_requests", "analysis_runs", "analyses", "reviewers"
        ),
    )
    return all_tasks.join(existing_tasks, "task_id", "anti").select(
        RESULT_ID,
        "row_id",
        "transaction_id",
        "analysis_id",
        "assigned_id",
        "task_type",
        "status",
    )
