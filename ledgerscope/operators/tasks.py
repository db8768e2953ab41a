"""Route result rows to reviewers and create review tasks."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    posexplode,
    when,
)

from ledgerscope.errors import RoutingError
from ledgerscope.functions.ids import entity_id
from ledgerscope.functions.links import extract_path_segment_after
from ledgerscope.functions.text import quoted
from ledgerscope.operators.accounts import with_engagement_id
from ledgerscope.operators.entities import parse_links
from ledgerscope.operators.runs import first_per_key, get_latest_run_per_result
from ledgerscope.scale.joins import join_back, join_on, lookup
from ledgerscope.schemas import OPEN, RESULT_ID

# Tasks are unique per result row, regardless of status or assignee. A new result gets new tasks.
TASK_KEY = ("analysis_id", RESULT_ID, "transaction_id", "row_id")
DEFAULT_AUDIT_AREAS = ("Audit Area 1",)
UNKNOWN_ENGAGEMENT = "unknown"

# Outcomes of routing a row.
ROUTED = "ROUTED"
NO_RULE = "NO_RULE"
NO_USER = "NO_USER"
SEVERAL_USERS = "SEVERAL_USERS"


def join_linked_runs(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse the result id from each request's link and left join that result's latest run."""
    links = parse_links(requests).select(
        "request_id", "analysis_url", "host", RESULT_ID
    )
    return lookup(links, get_latest_run_per_result(runs), RESULT_ID)


def get_first_requests(
    requests: DataFrame, runs: DataFrame, analyses: DataFrame, per: str
) -> DataFrame:
    """Return the lowest ``request_id`` per result or analysis, with the analysis's engagement.

    If the analysis is not in ``analyses``, fall back to the engagement in the link, if any.
    """
    matched = join_linked_runs(requests, runs).filter(isnotnull("analysis_id"))
    id_from_url = extract_path_segment_after(F.col("analysis_url"), "engagement")
    return with_engagement_id(
        first_per_key(matched, [per], ["request_id"]), analyses
    ).select(
        *dict.fromkeys([per, "analysis_id", "request_id"]),
        coalesce("engagement_id", id_from_url, lit(UNKNOWN_ENGAGEMENT)).alias(
            "engagement_id"
        ),
    )


def build_team_rules(
    analyses: DataFrame, engagements: DataFrame, assignees: Mapping[str, Column]
) -> DataFrame:
    """Build per-analysis rules that assign each routing ``value`` to an engagement team member.

    ``assignees`` maps a value to an expression over the engagement, such as its lead's id.
    """
    rules = create_map(
        *[col for value, user in assignees.items() for col in (lit(value), user)]
    )
    teams = lookup(
        analyses.select("analysis_id", "engagement_id"), engagements, "engagement_id"
    )
    return teams.select("analysis_id", explode(rules).alias("value", "assigned_id"))


def join_rows_to_requests(result_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each result row to the ``request_id`` of every request that links to its result."""
    links = parse_links(requests).select("request_id", RESULT_ID)
    return lookup(result_rows, links, RESULT_ID, "inner")


def explode_routing_rules(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per routing rule, with its ``position``, ``value`` and email."""
    exploded = requests.select(
        "request_id", posexplode("assignees").alias("position", "rule")
    )
    return exploded.select(
        "request_id",
        "position",
        F.col("rule.company_code").alias("value"),
        "rule.email",
    )


def resolve_assignees(rules: DataFrame, users: DataFrame) -> DataFrame:
    """Add each rule's ``outcome``, and its ``assigned_id`` if its email matches exactly one user."""
    users_by_email = users.groupBy("email").agg(
        count("*").alias("owners"), F.min("user_id").alias("owner_id")
    )
    unique = F.col("owners") == 1
    return lookup(rules, users_by_email, "email").select(
        *rules.columns,
        when(unique, ROUTED)
        .when(~unique, SEVERAL_USERS)
        .otherwise(NO_USER)
        .alias("outcome"),
        when(unique, F.col("owner_id")).alias("assigned_id"),
    )


def route_rows(
    result_rows: DataFrame,
    column: str,
    assignees: DataFrame,
    on_missing: Literal["error", "skip", "keep"] = "error",
) -> DataFrame:
    """Add ``email``, ``outcome`` and ``assigned_id`` from each row's first matching routing rule.

    A rule matches if it belongs to the row's request and its value equals ``column`` cast to
    string. ``on_missing`` controls whether unassigned rows raise an error, are dropped or are kept.
    """
    if on_missing not in ("error", "skip", "keep"):
        raise ValueError(f"on_missing must be error, skip or keep, not {on_missing!r}")
    first_rules = first_per_key(
        assignees, ["request_id", "value"], ["position"]
    ).select(
        "request_id", F.col("value").alias("_value"), "email", "outcome", "assigned_id"
    )
    with_join_key = result_rows.withColumn(
        "_value", F.col(quoted(column)).cast("string")
    )
    routed = lookup(with_join_key, first_rules, ["request_id", "_value"])
    routed = routed.drop("_value").fillna(NO_RULE, ["outcome"])
    if on_missing == "error":
        unrouted = routed.filter(F.col("outcome") != ROUTED).first()
        if unrouted:
            raise RoutingError(
                f"{unrouted.outcome}: {column} {unrouted[column]!r}, {unrouted.email!r}"
            )
    return routed.filter(F.col("outcome") == ROUTED) if on_missing == "skip" else routed


def with_task_key(result_rows: DataFrame) -> DataFrame:
    """Rename ``rowid`` and ``txid`` to their task key column names."""
    return result_rows.withColumnsRenamed({"rowid": "row_id", "txid": "transaction_id"})


def with_line_risk(tasks: DataFrame, line_results: DataFrame) -> DataFrame:
    """Add the ``risk`` of each task's result line, and ``in_result`` where that line exists.

    Few lines have a task, so the results are prefiltered with a semi join.
    """
    keys = [RESULT_ID, "row_id"]
    risks = with_task_key(line_results).select(
        *keys, "risk", lit(True).alias("in_result")
    )
    return join_back(
        tasks, join_back(risks, tasks.select(*keys).distinct(), keys, "semi"), keys
    )


def build_tasks(
    result_rows: DataFrame, audit_areas: Sequence[str] = DEFAULT_AUDIT_AREAS
) -> DataFrame:
    """Create an open task for each result row, with a deterministic id derived from the task key."""
    return with_task_key(result_rows).withColumns(
        {
            "task_id": entity_id("task", *map(F.col, TASK_KEY)),
            "task_type": lit("ENTRY"),
            "status": lit(OPEN),
            "audit_areas": lit(list(audit_areas)).cast("array<string>"),
        }
    )


def find_new_tasks(candidates: DataFrame, existing_tasks: DataFrame) -> DataFrame:
    """Return the candidates that have no existing task, deduplicated by task key."""
    existing_keys = existing_tasks.select(*TASK_KEY).distinct()
    new_tasks = join_on(candidates, existing_keys, TASK_KEY, "anti", null_safe=True)
    return first_per_key(new_tasks, TASK_KEY, [asc_nulls_last("assigned_id")])


def find_existing_tasks(candidates: DataFrame, existing_tasks: DataFrame) -> DataFrame:
    """Return the existing tasks whose task key matches a candidate."""
    candidate_keys = candidates.select(*TASK_KEY).distinct()
    return join_on(existing_tasks, candidate_keys, TASK_KEY, "semi", null_safe=True)
