"""Tests that streaming results match batch SQL despite micro-batching, duplicates and restarts."""

from pathlib import Path

import pytest

from ledgerscope.operators import indicators
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import JOURNAL_TRANSACTIONS
from ledgerscope.sources.dataset import read_table, read_tables, stream_table
from ledgerscope.sql import sql_for
from ledgerscope.stores.tasks import TaskStore
from ledgerscope.stores.uploads import UploadStore
from ledgerscope.streaming import ingest, monitoring, queries, refresh, tasks
from ledgerscope.streaming.runner import for_each_batch
from tests.awkward_data import generate_edge_case_tables
from tests.builders import append_to_table, settings, transaction
from tests.compare import assert_same_rows, sorted_column_values, rows_of, run_sql


@pytest.fixture
def feed(spark, workspace, tmp_path, awkward_dir, stop_at):
    """Return a helper that checks a streaming job's output against its batch SQL.

    The helper streams a table in overlapping micro-batches, interrupting and replaying one.
    """

    def assert_stream_matches_batch(
        table_name: str, job, fail_on_table: str, query
    ) -> None:
        def run_stream():
            return job(stream_table(spark, tmp_path, table_name))

        rows = generate_edge_case_tables()[table_name]
        with settings({"spark.sql.shuffle.partitions": 2}):
            append_to_table(tmp_path, table_name, rows[::2])
            run_stream()
            append_to_table(tmp_path, table_name, rows[1::2] + rows[::10])
            with stop_at(fail_on_table):
                run_stream()
            run_stream()
            # Delete the commit marker so Spark replays a batch whose writes already completed.
            for marker in list(Path(workspace.root).glob("checkpoints/*/commits/*1*")):
                marker.unlink()
            result_df = run_stream()
        columns, expected = run_sql(sql_for(query), awkward_dir)
        assert_same_rows(rows_of(result_df, *columns), expected)

    return assert_stream_matches_batch


def test_json_lines_ingest(workspace, feed):
    def run_job(uploads_df):
        return ingest.stream_json_lines_ingest(workspace, uploads_df)

    feed("upload_records", run_job, "jsonl", queries.stream_json_lines_ingest)
    rejected_df = UploadStore(workspace, "jsonl").rejected()
    assert set(sorted_column_values(rejected_df, "status")) == {
        "MALFORMED",
        "BAD_VALUE",
    }
    assert rejected_df.count() == rejected_df.select("record_id").distinct().count()


def test_upload_volume(workspace, feed):
    def run_job(uploads_df):
        return ingest.stream_upload_volume(workspace, uploads_df)

    feed("upload_records", run_job, "upload_volume", queries.stream_upload_volume)
    assert not Path(workspace.path("checkpoints/upload_volume/state")).exists()


def test_account_activity(workspace, feed):
    def run_job(ledger_df):
        return monitoring.stream_account_activity(workspace, ledger_df)

    feed("journal_lines", run_job, "account_activity", queries.stream_account_activity)


def test_incomplete_transactions(workspace, feed):
    def run_job(ledger_df):
        return monitoring.stream_incomplete_transactions(workspace, ledger_df)

    feed(
        "journal_lines",
        run_job,
        "incomplete_transactions",
        queries.stream_incomplete_transactions,
    )


def test_ledger_refresh(workspace, feed):
    def run_job(ledger_df):
        return refresh.stream_refresh(workspace, ledger_df).scan_result(
            JOURNAL_TRANSACTIONS
        )

    feed(
        "journal_lines", run_job, JOURNAL_TRANSACTIONS, queries.stream_refresh_analysis
    )


def test_subledger_refresh(workspace, feed):
    def run_job(entries_df):
        return refresh.stream_subledger_refresh(workspace, entries_df)

    feed(
        "vendor_entries",
        run_job,
        "risky_vendor_entries",
        queries.stream_subledger_refresh,
    )


def test_latest_line_risk(spark, workspace, feed, awkward_dir):
    def run_job(results_df):
        runs_df = read_table(spark, awkward_dir, "analysis_runs")
        return refresh.stream_latest_line_risk(workspace, results_df, runs_df)

    feed("result_rows", run_job, "latest_line_risk", queries.stream_latest_line_risk)


def test_review_tasks(spark, workspace, feed, awkward_dir):
    existing_df = (
        TaskStore(workspace)
        .start_as(read_table(spark, awkward_dir, "review_tasks"))
        .tasks()
    )
    table_names = ("review_requests", "analysis_runs", "analyses", "reviewers")
    static_dfs = read_tables(spark, awkward_dir, *table_names)

    def run_job(results_df):
        return tasks.stream_review_tasks(workspace, results_df, *static_dfs).exceptAll(
            existing_df
        )

    feed("result_rows", run_job, "unroutable_rows", queries.stream_review_tasks)
    unroutable_df = tasks.unroutable_rows(workspace).read()
    assert set(sorted_column_values(unroutable_df, "outcome")) == {
        "NO_RULE",
        "NO_USER",
        "SEVERAL_USERS",
    }
    assert unroutable_df.count() == unroutable_df.distinct().count()


def test_refresh_reruns_only_analyses_with_new_lines(spark, workspace, tmp_path):
    def append_and_refresh(lines: list[dict]) -> list[str]:
        if lines:
            append_to_table(tmp_path, "journal_lines", lines)
        ledger_df = stream_table(spark, tmp_path, "journal_lines", files_per_batch=1)
        result_store = refresh.stream_refresh(
            workspace, ledger_df, [indicators.weekend()]
        )
        return sorted_column_values(result_store.runs(), "analysis_id")

    initial_lines = transaction(1, "5") + transaction(2, "5", analysis_id="a2")
    assert append_and_refresh(initial_lines) == ["a1", "a2"]
    assert append_and_refresh([]) == ["a1", "a2"]
    assert append_and_refresh(initial_lines) == ["a1", "a2"]
    assert append_and_refresh(transaction(3, "5")) == ["a1", "a1", "a2"]


def test_json_lines_stream_applies_schema_and_sets_parse_status(
    spark, workspace, tmp_path
):
    # The second record is deliberately truncated.
    record = '{"rowid": 1, "transaction_id": 2, "effective_date": "1999-1-1", "account_id": "07"}'
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "day1.jsonl").write_text(f"{record}\n{record[:-1]}\n")
    stored_table = workspace.table("records")
    for checkpoint in ("first", "first", "started afresh"):
        stream_df = ingest.stream_json_lines(spark, tmp_path / "inbox")
        for_each_batch(workspace, checkpoint, stream_df, stored_table.append)
    expected = [("day1.jsonl", "MALFORMED", None), ("day1.jsonl", "OK", "07")]
    assert rows_of(stored_table.read(), "file_name", "status", "account_id") == sorted(
        expected * 2
    )


def test_completed_batch_cleans_up_scratch_files(spark, workspace, tmp_path):
    append_to_table(tmp_path, "journal_lines", transaction(1, "5"))
    files = []
    stream_df = stream_table(spark, tmp_path, "journal_lines")
    for_each_batch(
        workspace,
        "copies",
        stream_df,
        lambda df, _: files.extend(materialize(df).inputFiles()),
    )
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
