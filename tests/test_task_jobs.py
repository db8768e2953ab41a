"""Tests for review task assignment. All URLs and email addresses are fictitious."""

import pytest
from pyspark.sql.functions import col, lit

from ledgerscope.errors import FilterError, RoutingError
from ledgerscope.operators import indicators
from ledgerscope.plans import ledger_runs, task_assignment
from ledgerscope.plans.task_assignment import TaskSettings, build_single_request
from ledgerscope.schemas import JOURNAL_LINES
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.tasks import TaskStore
from tests.builders import create_df, table, transaction
from tests.compare import rows_of

ANALYSIS_URL = "https://host.example/engagement/e1/analysis/r1"
KNOWN = "known@audit.example"
UNKNOWN = "unknown@audit.example"


@pytest.fixture
def users():
    return table("reviewers", {"user_id": "u1", "email": KNOWN})


@pytest.fixture
def assign(spark, workspace, users):
    def run_assignment(url: str, rules: dict, **settings):
        results_df = table(
            "result_rows",
            {"rowid": 1, "risk": 1500},
            {"rowid": 2, "risk": 1500, "company_code": "7"},
            {"rowid": 3, "risk": 1499, "company_code": "unruled"},
        )
        lookup_dfs = table("analysis_runs", {}), table("analyses", {}), users
        request_df = build_single_request(spark, url, rules)
        return task_assignment.assign_review_tasks(
            workspace, request_df, results_df, *lookup_dfs, TaskSettings(**settings)
        )

    return run_assignment


def test_invalid_request_is_rejected_without_saving_tasks(workspace, assign):
    assert assign(ANALYSIS_URL, {"0042": KNOWN, "unused": UNKNOWN}).isEmpty()
    rejections = rows_of(workspace.read_report("refused_requests"), "reason", "subject")
    assert rejections == [("NO_RULE", "7"), ("NO_USER", UNKNOWN)]
    assert TaskStore(workspace).tasks().isEmpty()


def test_assignment_preserves_existing_tasks_and_is_idempotent(workspace, assign):
    existing_task = {"task_id": "old", "row_id": 1, "status": "DISMISSED"}
    store = TaskStore(workspace).start_as(table("review_tasks", existing_task))
    first_df, second_df = (
        assign(ANALYSIS_URL, {"1": KNOWN}, routing_column="txid") for _ in range(2)
    )
    assert rows_of(first_df, "row_id", "existing_task_id") == [(1, "old"), (2, None)]
    assert second_df.filter("existing_task_id IS NULL").isEmpty()
    columns = ("row_id", "status", "task_type", "assigned_id", "audit_areas")
    assert rows_of(store.tasks(), *columns) == [
        (1, "DISMISSED", "ENTRY", None, None),
        (2, "OPEN", "ENTRY", "u1", ["Audit Area 1"]),
    ]


def test_restart_after_scoring_reuses_result(spark, workspace, users, stop_at):
    ledger_df = table(
        "journal_lines", *transaction(1, "5"), *transaction(2, "5", company_code=None)
    )

    def run_job():
        return task_assignment.score_then_assign_tasks(
            workspace,
            ledger_df,
            build_single_request(spark, ANALYSIS_URL, {"0042": KNOWN}),
            table("analysis_runs", {}),
            table("analyses", {}),
            users,
            run_key="monday",
            indicators=[indicators.round_amount()],
        )

    with stop_at("tasks"):
        run_job()
    assert rows_of(run_job()) == rows_of(run_job())
    assert len(ResultStore(workspace).table(JOURNAL_LINES).log.finished()) == 1
    saved_tasks = rows_of(
        TaskStore(workspace).tasks(), "row_id", "engagement_id", "assigned_id"
    )
    assert saved_tasks == [
        (10, "e1", "u1"),
        (11, "e1", "u1"),
        (20, "e1", None),
        (21, "e1", None),
    ]
    unassigned = rows_of(workspace.read_report("unassigned_tasks"), "row_id", "outcome")
    assert unassigned == [(20, "NO_RULE"), (21, "NO_RULE")]


def test_shared_run_key_does_not_collide_across_jobs_or_analyses(
    spark, workspace, users
):
    analyses_df = table("analyses", {}, {"analysis_id": "a2", "engagement_id": "e2"})
    second_run = {"run_seq": 2, "analysis_result_id": "r2", "analysis_id": "a2"}
    runs_df = table("analysis_runs", {}, second_run)
    ledger_df = table(
        "journal_lines", *transaction(1, "5"), *transaction(2, "5", analysis_id="a2")
    )
    chart_df = table("account_chart", {"account_id": "1000"}, {"account_id": "4000"})
    job_kwargs = {"run_key": "2022-07-01", "indicators": [indicators.round_amount()]}
    ledger_runs.append_and_rerun_analysis(
        workspace, ledger_df, analyses_df, chart_df, **job_kwargs
    )
    for result_id in ("r2", "r1"):
        url = f"https://host.example/analysis/{result_id}"
        request_df = build_single_request(spark, url, {"0042": KNOWN})
        task_assignment.score_then_assign_tasks(
            workspace, ledger_df, request_df, runs_df, analyses_df, users, **job_kwargs
        )
    saved_tasks = rows_of(TaskStore(workspace).tasks(), "row_id", "engagement_id")
    assert saved_tasks == [(10, "e1"), (11, "e1"), (20, "e2"), (21, "e2")]


def test_routes_stored_results_by_any_ledger_column_without_duplicates(workspace):
    analyses_df = table("analyses", {})
    ledger_df = table(
        "journal_lines", *transaction(1, "5", entered_by="clerk")
    ).withColumns({"cost_center": col("rowid") * 10, "status": lit("posted")})
    ledger_runs.run_analyses(
        ResultStore(workspace), ledger_df, analyses_df, [indicators.round_amount()]
    )

    def assign_by_column(column: str, *rules: tuple):
        settings = TaskSettings({"status": "posted"}, routing_column=column)
        rules_df = create_df("value string, assigned_id string", rules)
        task_assignment.assign_tasks_by_chosen_columns(
            workspace, rules_df, analyses_df, settings
        )
        return rows_of(TaskStore(workspace).tasks(), "row_id", "status", "assigned_id")

    with pytest.raises(FilterError, match="region"):
        assign_by_column("region", ("north", "u1"))
    with pytest.raises(RoutingError):
        assign_by_column("cost_center", ("100", "u1"), ("100", "u2"))
    assert assign_by_column("cost_center", ("100", "u1")) == [(10, "OPEN", "u1")]
    assert rows_of(workspace.read_report("unassigned_lines"), "row_id", "value") == [
        (11, "110")
    ]
    assert assign_by_column("entered_by", ("clerk", "u2")) == [
        (10, "OPEN", "u1"),
        (11, "OPEN", "u2"),
    ]
