"""Jobs that create review tasks for risky result rows and route them to assignees."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    struct,
    when,
)

from ledgerscope.errors import RoutingError
from ledgerscope.functions.risk import MEDIUM_RISK
from ledgerscope.functions.text import quoted
from ledgerscope.operators.accounts import with_engagement_id
from ledgerscope.operators.filters import filter_query, select_fields
from ledgerscope.operators.indicators import Indicator
from ledgerscope.operators.runs import first_per_key, select_result_table
from ledgerscope.operators.tasks import (
    DEFAULT_AUDIT_AREAS,
    NO_RULE,
    ROUTED,
    TASK_KEY,
    build_tasks,
    get_first_requests,
    join_linked_runs,
    resolve_assignees,
    route_rows,
    explode_routing_rules,
)
from ledgerscope.plans.ledger_runs import (
    build_run_key,
    run_analyses,
    prepare_scoring_input,
)
from ledgerscope.scale.joins import lookup, cache_lookup_table, filter_by_values
from ledgerscope.scale.parallel import run_concurrently, materialize_all
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import JOURNAL_LINES, RESULT_ID
from ledgerscope.sources.csv_files import export_table
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.tasks import TaskStore
from ledgerscope.stores.workspace import Workspace


@dataclass(frozen=True)
class TaskSettings:
    """The row filter, result table, routing column and audit areas used to create tasks."""

    query: Mapping[str, Any] = field(
        default_factory=lambda: {"risk": {"$gte": MEDIUM_RISK}}
    )
    logical_name: str = JOURNAL_LINES
    routing_column: str = "company_code"
    audit_areas: Sequence[str] = DEFAULT_AUDIT_AREAS


DEFAULT_TASK_SETTINGS = TaskSettings()


def build_single_request(
    spark: SparkSession, result_url: str, rules: Mapping[str, str]
) -> DataFrame:
    """Build a one-row request DataFrame from a result URL and a routing value to email mapping."""
    assignees = map_entries(
        map_from_arrays(lit(list(rules)), lit(list(rules.values())))
    )
    return spark.range(1, 2, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(result_url).alias("analysis_url"),
        assignees.cast("array<struct<company_code string, email string>>").alias(
            "assignees"
        ),
    )


def assign_review_tasks(
    workspace: Workspace,
    requests: DataFrame,
    result_rows: DataFrame,
    runs: DataFrame,
    analyses: DataFrame,
    users: DataFrame,
    settings: TaskSettings = DEFAULT_TASK_SETTINGS,
) -> DataFrame:
    """Create a task for each selected row of the results that the requests link to.

    Each request is fully validated before any task is stored, and invalid requests go to the
    ``refused_requests`` report. If several valid requests target the same result, the one with
    the lowest ID is used.

    Returns one row per selected row. If a row already has a task, ``existing_task_id`` identifies
    it, and its status and assignee are preserved.
    """
    routing_column = settings.routing_column
    targets, assignees = run_concurrently(
        workspace.spark,
        lambda: cache_lookup_table(
            with_engagement_id(join_linked_runs(requests, runs), analyses)
        ),
        lambda: cache_lookup_table(
            resolve_assignees(explode_routing_rules(requests), users)
        ),
    )
    candidates = export_table(
        filter_by_values(
            select_result_table(result_rows, settings.logical_name), targets, RESULT_ID
        ),
        workspace.path("exports/task_candidates"),
        settings.query,
        list(
            dict.fromkeys(
                [RESULT_ID, "rowid", "txid", "risk", "effective_date", routing_column]
            )
        ),
        keep_empty_text=True,
    )
    request_errors = cache_lookup_table(
        _find_request_errors(targets, assignees, candidates, routing_column)
    )
    workspace.report("refused_requests", request_errors)

    valid_requests = lookup(targets, request_errors, "request_id", "anti")
    first_requests = cache_lookup_table(
        first_per_key(valid_requests, [RESULT_ID], ["request_id"])
    )
    routed = route_rows(
        lookup(candidates, first_requests, RESULT_ID, "inner"),
        routing_column,
        assignees,
        "keep",
    )
    task_store = TaskStore(workspace)
    stored_tasks = filter_by_values(task_store.tasks(), targets, RESULT_ID)
    existing_tasks = first_per_key(stored_tasks, TASK_KEY, ["task_id"])
    tasks = materialize(
        _inherit_from_existing_tasks(
            build_tasks(routed, settings.audit_areas), existing_tasks
        )
    )
    task_store.add(tasks.filter(isnull("existing_task_id")))
    return tasks


def score_then_assign_tasks(
    workspace: Workspace,
    ledger: DataFrame,
    requests: DataFrame,
    runs: DataFrame,
    analyses: DataFrame,
    users: DataFrame,
    run_key: str,
    settings: TaskSettings = DEFAULT_TASK_SETTINGS,
    indicators: Sequence[Indicator] | None = None,
) -> DataFrame:
    """Score the ledgers that have routing rules, and create tasks from the new results.

    Each analysis uses the rules of the lowest-ID request that links to one of its earlier runs. A
    row that cannot be routed gets an unassigned task and is listed in the ``unassigned_tasks``
    report. Restarting with the same ``run_key`` reuses the stored results and creates no duplicate
    tasks. Returns the tasks for this run with their risk scores.
    """
    first_requests, assignees = materialize_all(
        get_first_requests(requests, runs, analyses, per="analysis_id"),
        resolve_assignees(explode_routing_rules(requests), users),
    )
    result_store = ResultStore(workspace)
    run_key = build_run_key("score_then_assign", run_key)
    pending = result_store.still_to_run(first_requests, run_key)
    if not pending.isEmpty():
        lines = prepare_scoring_input(filter_by_values(ledger, pending, "analysis_id"))
        run_analyses(result_store, lines, pending, indicators, run_key)

    review_rows = _select_review_rows(
        result_store.rows_of(settings.logical_name, result_store.runs(run_key)),
        settings,
    )
    candidates = lookup(
        review_rows.drop("line"), first_requests, "analysis_id", "inner"
    )
    routed = route_rows(candidates, "value", assignees, "keep")
    tasks = build_tasks(materialize(routed), settings.audit_areas)
    unassigned = tasks.filter(isnull("assigned_id")).select(
        "task_id", *TASK_KEY, "value", "email", "outcome"
    )
    run_concurrently(
        workspace.spark,
        lambda: TaskStore(workspace).save_tasks(tasks),
        lambda: workspace.report("unassigned_tasks", unassigned),
    )
    return tasks


def assign_tasks_by_chosen_columns(
    workspace: Workspace,
    rules: DataFrame,
    analyses: DataFrame,
    settings: TaskSettings,
    result_id: str | None = None,
) -> DataFrame:
    """Create tasks for one stored result or all latest results, filtered and routed by any columns.

    ``rules`` maps each string ``value`` of the routing column to an ``assigned_id``, optionally
    scoped by ``analysis_id``. An unknown column or conflicting rules raise an error before
    anything is stored. A row without an assignee gets no task and is listed in the
    ``unassigned_lines`` report. Existing tasks are left unchanged.

    Returns the proposed task for every selected row, with the row's columns in the ``line`` struct.
    """
    review_rows = _select_review_rows(
        ResultStore(workspace).scan_result(settings.logical_name, result_id), settings
    )
    join_keys = [name for name in ("analysis_id", "value") if name in rules.columns]
    rules = cache_lookup_table(rules.select(*join_keys, "assigned_id").distinct())
    conflict = rules.groupBy(*join_keys).count().filter("count > 1").first()
    if conflict:
        raise RoutingError(f"Several rules route the value {conflict.value!r}")

    routed = lookup(with_engagement_id(review_rows, analyses), rules, join_keys)
    assignee = when(isnotnull("engagement_id"), col("assigned_id"))
    routed = materialize(routed.withColumn("assigned_id", assignee))
    tasks = build_tasks(routed, settings.audit_areas)
    unassigned = tasks.filter(isnull("assigned_id")).select(*TASK_KEY, "value")
    run_concurrently(
        workspace.spark,
        lambda: TaskStore(workspace).save_tasks(
            tasks.dropna(subset="assigned_id").drop("line")
        ),
        lambda: workspace.report("unassigned_lines", unassigned),
    )
    return tasks


def _select_review_rows(result_rows: DataFrame, settings: TaskSettings) -> DataFrame:
    """Return the rows to review with their routing ``value``.

    Client columns are nested in the ``line`` struct to avoid name collisions.
    """
    select_fields(result_rows, [settings.routing_column])
    routing_value = col(quoted(settings.routing_column)).cast("string").alias("value")
    return filter_query(result_rows, settings.query).select(
        "analysis_id",
        RESULT_ID,
        "rowid",
        "txid",
        "risk",
        routing_value,
        struct("*").alias("line"),
    )


def _find_request_errors(
    targets: DataFrame, assignees: DataFrame, candidates: DataFrame, routing_column: str
) -> DataFrame:
    """Return one row per request error, with a ``reason`` and the offending URL, email or value."""
    link_error = when(isnull("analysis_id"), "UNKNOWN_RESULT").otherwise(
        "UNKNOWN_ANALYSIS"
    )
    invalid_links = targets.filter(isnull("engagement_id")).select(
        "request_id", link_error.alias("reason"), col("analysis_url").alias("subject")
    )
    invalid_emails = assignees.filter(col("outcome") != ROUTED)
    routing_values = candidates.select(
        RESULT_ID, col(routing_column).cast("string").alias("subject")
    ).distinct()
    routed = route_rows(
        lookup(routing_values, targets, RESULT_ID, "inner"),
        "subject",
        assignees,
        "keep",
    )
    unmatched_values = routed.filter(col("outcome") == NO_RULE)
    return invalid_links.union(
        invalid_emails.select("request_id", "outcome", "email")
    ).union(unmatched_values.select("request_id", "outcome", "subject"))


def _inherit_from_existing_tasks(
    candidates: DataFrame, existing_tasks: DataFrame
) -> DataFrame:
    """Override each candidate's status and assignee with those of its existing task, if any."""
    existing_state = existing_tasks.select(
        *TASK_KEY, struct("task_id", "status", "assigned_id").alias("old")
    )
    merged_cols = {
        name: when(isnull("old"), col(name)).otherwise(col("old")[name])
        for name in ("status", "assigned_id")
    }
    joined = candidates.join(existing_state, list(TASK_KEY), "left")
    return joined.withColumns(
        {**merged_cols, "existing_task_id": col("old.task_id")}
    ).drop("old")
