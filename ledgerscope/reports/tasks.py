"""Reports on review task assignment, coverage, and duplicate or superseded tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    struct,
    when,
)

from ledgerscope.functions.dates import hours_between
from ledgerscope.functions.links import DEFAULT_BASE_URL
from ledgerscope.functions.risk import MEDIUM_RISK
from ledgerscope.operators.entities import attach_context, build_links
from ledgerscope.operators.filters import filter_risk
from ledgerscope.operators.runs import get_latest_completed_runs, latest_rows
from ledgerscope.operators.tasks import (
    TASK_KEY,
    join_rows_to_requests,
    resolve_assignees,
    route_rows,
    explode_routing_rules,
    with_line_risk,
    with_task_key,
)
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.schemas import CONFIRMED, DISMISSED, OPEN, RESULT_ID


def route_risky_lines(
    line_results: DataFrame,
    requests: DataFrame,
    users: DataFrame,
    min_risk: int = MEDIUM_RISK,
) -> DataFrame:
    """Preview each risky line's assignee per request, or the reason it would be unassigned."""
    candidates = join_rows_to_requests(filter_risk(line_results, min_risk), requests)
    assignees = resolve_assignees(explode_routing_rules(requests), users)
    return route_rows(candidates, "company_code", assignees, on_missing="keep").select(
        "request_id",
        "rowid",
        "txid",
        "risk",
        "company_code",
        "email",
        "outcome",
        "assigned_id",
    )


def task_inbox_with_links(
    tasks: DataFrame,
    users: DataFrame,
    analyses: DataFrame,
    engagements: DataFrame,
    line_results: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return each open task with its assignee's email, risk score and a labelled link."""
    open_tasks = with_line_risk(tasks.filter(col("status") == OPEN), line_results)
    enriched_tasks = attach_context(
        _with_assignee_email(open_tasks, users), analyses, engagements
    )
    return build_links(enriched_tasks, "risk_overview", base_url).select(
        "task_id",
        "assigned_id",
        "email",
        "transaction_id",
        "row_id",
        "risk",
        "label",
        "link",
    )


def duplicate_tasks(tasks: DataFrame) -> DataFrame:
    """Return all but the oldest task for each result row, flagging conflicting verdicts."""
    duplicate_groups = (
        tasks.groupBy(*TASK_KEY)
        .agg(
            F.min(struct("created_at", "task_id", "assigned_id")).alias("kept"),
            count("*").alias("copies"),
            (_has_any_status(CONFIRMED) & _has_any_status(DISMISSED)).alias(
                "conflicting"
            ),
        )
        .filter(col("copies") > 1)
    )
    return (
        join_back(tasks, duplicate_groups, TASK_KEY, "inner", null_safe=True)
        .filter(col("task_id") != col("kept.task_id"))
        .select(
            "task_id",
            col("kept.task_id").alias("kept_task_id"),
            RESULT_ID,
            "transaction_id",
            "row_id",
            "copies",
            col("assigned_id")
            .eqNullSafe(col("kept.assigned_id"))
            .alias("same_assignee"),
            "conflicting",
        )
    )


def reviewer_workload(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize open tasks, verdicts and mean time to close by assignee and audit area."""
    status = col("status")
    has_valid_close_time = (status != OPEN) & (col("closed_at") >= col("created_at"))
    hours_to_close = when(
        has_valid_close_time, hours_between(col("created_at"), col("closed_at"))
    )
    audit_area = explode_outer(array_distinct(array_compact("audit_areas")))
    group_keys = ["assigned_id", "audit_area"]
    grouped_tasks = tasks.withColumn("audit_area", audit_area).groupBy(*group_keys)
    workload = grouped_tasks.agg(
        count("*").alias("tasks"),
        count_if(status == OPEN).alias("open_tasks"),
        count_if(status == CONFIRMED).alias("confirmed"),
        count_if(status == DISMISSED).alias("dismissed"),
        F.min(when(status == OPEN, col("created_at"))).alias("oldest_open_at"),
        avg(hours_to_close).alias("mean_hours_to_close"),
    )
    return _with_assignee_email(workload, users).select(
        *group_keys, "email", *workload.columns[len(group_keys) :]
    )


def review_coverage(
    line_results: DataFrame,
    runs: DataFrame,
    tasks: DataFrame,
    min_risk: int = MEDIUM_RISK,
) -> DataFrame:
    """Report task and verdict coverage of the risky lines in each latest result, by company."""
    risky_lines = with_task_key(latest_rows(filter_risk(line_results, min_risk), runs))
    review_status = tasks.groupBy(*TASK_KEY).agg(
        _has_any_status(CONFIRMED, DISMISSED).alias("has_verdict"),
        _has_any_status(CONFIRMED).alias("is_confirmed"),
    )
    return (
        risky_lines.join(review_status, list(TASK_KEY), "left")
        .groupBy("analysis_id", "company_code")
        .agg(
            count("*").alias("risky_lines"),
            count("has_verdict").alias("with_task"),
            count_if("has_verdict").alias("reviewed"),
            count_if("is_confirmed").alias("confirmed"),
            (count_if("has_verdict") / count("*")).alias("reviewed_share"),
            F.max(when(isnull("has_verdict"), col("risk"))).alias("top_untasked_risk"),
        )
    )


def superseded_open_tasks(
    tasks: DataFrame,
    runs: DataFrame,
    line_results: DataFrame,
    min_risk: int = MEDIUM_RISK,
) -> DataFrame:
    """Return open line tasks on non-latest results, with each line's outcome in the latest result.

    The outcome is RETASKED, GONE, STILL_RISKY or BELOW_FLOOR.
    """
    latest_runs = get_latest_completed_runs(runs).select(
        "analysis_id", col(RESULT_ID).alias("latest_result_id")
    )
    line_tasks = lookup(
        tasks.filter(isnotnull("row_id")), latest_runs, "analysis_id", "inner"
    )
    is_current = col(RESULT_ID) == col("latest_result_id")
    current_tasks = (
        line_tasks.filter(is_current)
        .groupBy(*TASK_KEY)
        .agg(F.min("task_id").alias("newer_task_id"))
    )
    superseded_tasks = line_tasks.filter(~is_current & (col("status") == OPEN))
    rekeyed_tasks = superseded_tasks.withColumn(RESULT_ID, col("latest_result_id"))
    outcome = (
        when(isnotnull("newer_task_id"), "RETASKED")
        .when(isnull("in_result"), "GONE")
        .when(col("risk") >= min_risk, "STILL_RISKY")
        .otherwise("BELOW_FLOOR")
    )
    return join_back(
        with_line_risk(rekeyed_tasks, line_results), current_tasks, TASK_KEY
    ).select(
        "task_id",
        "analysis_id",
        "row_id",
        "latest_result_id",
        col("risk").alias("current_risk"),
        "newer_task_id",
        outcome.alias("outcome"),
    )


def _with_assignee_email(df: DataFrame, users: DataFrame) -> DataFrame:
    return lookup(
        df, users.select(col("user_id").alias("assigned_id"), "email"), "assigned_id"
    )


def _has_any_status(*statuses: str) -> Column:
    return bool_or(col("status").isin(*statuses))
