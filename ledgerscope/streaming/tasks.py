"""Create review tasks from a stream of scored rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerscope.operators.filters import filter_query
from ledgerscope.operators.runs import select_result_table
from ledgerscope.operators.tasks import (
    ROUTED,
    TASK_KEY,
    build_tasks,
    get_first_requests,
    resolve_assignees,
    route_rows,
    explode_routing_rules,
)
from ledgerscope.plans.task_assignment import DEFAULT_TASK_SETTINGS, TaskSettings
from ledgerscope.scale.joins import lookup
from ledgerscope.scale.parallel import run_concurrently, materialize_all
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import COMPLETED, RESULT_ID
from ledgerscope.stores.table import StoredTable
from ledgerscope.stores.tasks import TaskStore
from ledgerscope.stores.workspace import Workspace
from ledgerscope.streaming.runner import for_each_batch


def unroutable_rows(workspace: Workspace) -> StoredTable:
    """Open the dead-letter table of rows with no unique assignee and their failure reasons."""
    return workspace.table("unroutable_rows", TASK_KEY)


def stream_review_tasks(
    workspace: Workspace,
    result_rows: DataFrame,
    requests: DataFrame,
    runs: DataFrame,
    analyses: DataFrame,
    users: DataFrame,
    settings: TaskSettings = DEFAULT_TASK_SETTINGS,
) -> DataFrame:
    """Create at most one task per selected row of each completed result with a review request.

    Rows that cannot be assigned to exactly one user do not block the batch. They are written to
    the ``unroutable_rows`` table with the failure reason. Returns all stored tasks.
    """
    store = TaskStore(workspace)
    unroutable_table = unroutable_rows(workspace)
    completed_runs = runs.filter(col("run_state") == COMPLETED)
    first_requests, assignees = materialize_all(
        get_first_requests(requests, completed_runs, analyses, per=RESULT_ID),
        resolve_assignees(explode_routing_rules(requests), users),
    )
    routing_column = settings.routing_column

    def create_tasks(batch: DataFrame, _: str) -> None:
        routed = route_rows(
            lookup(batch, first_requests, RESULT_ID, "inner"),
            routing_column,
            assignees,
            "keep",
        )
        tasks = build_tasks(materialize(routed), settings.audit_areas)
        is_routed = col("outcome") == ROUTED
        unroutable = tasks.filter(~is_routed).select(
            *TASK_KEY, "request_id", routing_column, "email", "outcome"
        )
        run_concurrently(
            workspace.spark,
            lambda: store.save_tasks(tasks.filter(is_routed)),
            lambda: unroutable_table.upsert(unroutable),
        )

    selected = filter_query(
        select_result_table(result_rows, settings.logical_name), settings.query
    )
    for_each_batch(workspace, "review_tasks", selected, create_tasks)
    return store.tasks()
