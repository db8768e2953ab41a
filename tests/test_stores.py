"""Tests for stored table consistency after updates, retries and interrupted writes."""

import re
from pathlib import Path

import pytest

from ledgerscope.errors import UnknownTableError
from ledgerscope.operators.tasks import build_tasks
from ledgerscope.scale.joins import join_back
from ledgerscope.schemas import JOURNAL_LINES
from ledgerscope.stores import table as stored_tables
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.tasks import TaskStore
from ledgerscope.stores.workspace import Workspace
from tests.builders import create_df, table
from tests.compare import sorted_column_values, executed_plan, rows_of

SCHEMA = "key string, value int"


def rows(*pairs):
    return create_df(SCHEMA, pairs)


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_upsert_replaces_all_rows_with_matching_keys(workspace, partition_by):
    stored_table = workspace.table("t", ["key"], SCHEMA, partition_by)
    assert rows_of(stored_table.read()) == []
    stored_table.append(rows(("01", 1), ("01", 2), ("b", 3), ("c", 4)))
    snapshot_df = stored_table.read()
    stored_table.upsert(
        rows(("01", 5), ("d", 6)), withdraw=rows(("b", None), ("01", None))
    )
    stored_table.append(rows(("d", 7)))
    assert rows_of(stored_table.read()) == [("01", 5), ("c", 4), ("d", 6), ("d", 7)]
    assert snapshot_df.count() == 4


def test_interrupted_write_leaves_table_unchanged(workspace, stop_at):
    stored_table = workspace.table("t", ["key"]).start_as(rows(("a", 1)))
    with stop_at("t"):
        stored_table.replace(rows(("a", 2)))
    assert rows_of(workspace.table("t", ["key"]).read()) == [("a", 1)]
    stored_table.upsert(rows(("a", 3)))
    assert rows_of(stored_table.read()) == [("a", 3)]
    (orphaned_path,) = stored_table.log.obsolete_paths()
    assert Path(orphaned_path).name == "commit=0000000002-replace"


def test_append_with_same_token_is_idempotent(workspace):
    stored_table = workspace.table("t")
    stored_table.append(rows(("a", 1)), token="monday")
    assert rows_of(stored_table.append(rows(("a", 2)), token="monday")) == [("a", 1)]
    assert rows_of(stored_table.read()) == [("a", 1)]


def test_pending_upserts_are_compacted_at_threshold(workspace, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_PENDING_UPSERTS", 2)
    stored_table = workspace.table("t", ["key"])
    for value in range(3):
        stored_table.upsert(rows(("same", value), (str(value), value)))
    assert [commit.kind for commit in stored_table.log.current()] == [
        "replace",
        "upsert",
    ]
    assert rows_of(stored_table.read()) == [("0", 0), ("1", 1), ("2", 2), ("same", 2)]


def test_appends_are_compacted_at_increasing_intervals(workspace, monkeypatch):
    monkeypatch.setattr(stored_tables, "MIN_PENDING_APPENDS", 1)
    stored_table = workspace.table("t")
    for value in range(8):
        stored_table.append(rows(("a", value)))
    assert [
        commit.number
        for commit in stored_table.log.finished()
        if commit.kind == "replace"
    ] == [3, 7]
    assert sorted_column_values(stored_table.read(), "value") == list(range(8))


def test_batch_range_filter_is_pushed_down_to_pending_upserts(workspace, monkeypatch):
    stored_table = workspace.table("t", ["value"], SCHEMA)
    for value in (1, 2, 3):
        stored_table.upsert(rows(("a", value)))
    plans = []

    def join_back_spy(df, summary_df, *args, **kwargs):
        plans.append(executed_plan(summary_df))
        return join_back(df, summary_df, *args, **kwargs)

    monkeypatch.setattr(stored_tables, "join_back", join_back_spy)
    assert rows_of(
        stored_table.matching(rows(("b", 3)), ["value"], rising="value")
    ) == [("a", 3)]
    assert "GreaterThanOrEqual(value,3)" in plans[0] and "max(commit" in plans[0]


def test_workspace_path_supports_spaces(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "year end 100%"))
    workspace.report("findings", rows(("old", 1)))
    workspace.report("findings", rows(("new", 2)))
    assert rows_of(workspace.read_report("findings")) == [("new", 2)]


def test_unknown_report_table_or_result_raises(workspace):
    with pytest.raises(UnknownTableError):
        workspace.read_report("never_written")
    with pytest.raises(UnknownTableError):
        ResultStore(workspace).scan_result("gl_balances")
    with pytest.raises(UnknownTableError, match="r9"):
        ResultStore(workspace).scan_result(JOURNAL_LINES, "r9")


def test_scan_result_uses_partition_pruning(workspace):
    results_df = table(
        "result_rows", {"rowid": 1}, {"rowid": 2, "analysis_result_id": "r2"}
    )
    failed_run = {"run_seq": 2, "analysis_result_id": "r2", "run_state": "FAILED"}
    store = ResultStore(workspace).start_as(
        table("analysis_runs", {}, failed_run), results_df
    )
    for result_id, run_seq in ((None, 1), ("r2", 2)):
        lines_df = store.scan_result(JOURNAL_LINES, result_id)
        assert rows_of(lines_df, "analysis_id", "rowid") == [("a1", run_seq)]
        assert re.search(
            rf"PartitionFilters: [^]]*run_seq#\w+ = {run_seq}", executed_plan(lines_df)
        )


def test_save_tasks_deduplicates_by_row_and_result(workspace):
    def make_tasks(result_id: str):
        schema = "analysis_id string, analysis_result_id string, txid int, rowid int"
        keys = [("a1", result_id, 1, row_id, "u1") for row_id in (10, 10, None)]
        return build_tasks(create_df(f"{schema}, assigned_id string", keys))

    store = TaskStore(workspace)
    assert [
        store.save_tasks(make_tasks(result_id)).count()
        for result_id in ("r1", "r1", "r2")
    ] == [2, 0, 2]
    assert len(set(sorted_column_values(store.tasks(), "task_id"))) == 4
