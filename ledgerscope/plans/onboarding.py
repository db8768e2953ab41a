"""Onboarding job that creates, loads and scores analyses for unassigned uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from ledgerscope.functions.links import DEFAULT_BASE_URL
from ledgerscope.operators.entities import ENGAGEMENT_NAME_COLUMNS, build_links
from ledgerscope.operators.indicators import Indicator
from ledgerscope.operators.periods import (
    assign_periods,
    with_current_period,
    periods_or_default,
)
from ledgerscope.operators.runs import get_latest_completed_runs
from ledgerscope.operators.uploads import OK
from ledgerscope.plans.ledger_runs import compute_result_totals, run_analyses
from ledgerscope.plans.loading import parse_uploads, quarantine_invalid_records
from ledgerscope.plans.setup import (
    AnalysisSpec,
    get_engagement_table,
    ensure_analyses,
    ensure_engagements,
)
from ledgerscope.scale.joins import cache_lookup_table, filter_by_values
from ledgerscope.schemas import RESULT_ID
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.stores.results import RUN_COLUMNS, ResultStore
from ledgerscope.stores.workspace import Workspace


def set_up_and_run_new_analyses(
    workspace: Workspace,
    uploads: DataFrame,
    engagements: DataFrame,
    analyses: DataFrame,
    spec: AnalysisSpec,
    indicators: Sequence[Indicator] | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Create, load and score an analysis for each engagement referenced by unassigned uploads.

    Organizations and engagements are looked up by name and created if missing. Account
    verification is skipped because a new client has no chart of accounts yet. Records that are
    invalid or have no engagement are quarantined in ``unmerged_records``. The job is idempotent:
    a rerun creates no duplicates and rescores only the analyses that changed.

    Returns each analysis with its current period, its counts and the ``link`` to its result.
    """
    uploads = uploads.filter(isnull("analysis_id"))
    engagement_names = cache_lookup_table(
        uploads.select(*ENGAGEMENT_NAME_COLUMNS).dropna().distinct()
    )
    all_engagements = ensure_engagements(
        get_engagement_table(workspace).start_as(engagements), engagement_names
    )
    target_engagements = cache_lookup_table(
        all_engagements.join(engagement_names, list(ENGAGEMENT_NAME_COLUMNS), "semi")
    )
    requested_analyses = cache_lookup_table(spec.under(target_engagements))
    target_analyses = filter_by_values(
        ensure_analyses(workspace, analyses, requested_analyses),
        requested_analyses,
        "analysis_id",
    )

    analysis_id = when(
        isnotnull("engagement_name"), spec.id_under(*map(col, ENGAGEMENT_NAME_COLUMNS))
    )
    parsed_records = parse_uploads(uploads.withColumn("analysis_id", analysis_id))
    changes = quarantine_invalid_records(
        workspace, parsed_records, unassigned="NO_ENGAGEMENT"
    )
    ledger_store = LedgerStore(workspace)
    result_store = ResultStore(workspace)
    ledger_store.apply_changes(with_current_period(changes, target_analyses))

    lines = filter_by_values(ledger_store.accepted(), target_analyses, "analysis_id")
    line_stats = assign_periods(
        lines.select("analysis_id", "effective_date", "loaded_at"), target_analyses
    )
    line_stats = cache_lookup_table(
        line_stats.groupBy("analysis_id").agg(
            count("*").alias("line_count"),
            count_if(~col("is_current")).alias("outside_period"),
            F.max("loaded_at").alias("loaded_through"),
        )
    )
    latest_runs = get_latest_completed_runs(result_store.runs())
    stale_analyses = cache_lookup_table(
        line_stats.join(latest_runs, ["analysis_id", "loaded_through"], "anti")
    )
    if not stale_analyses.isEmpty():
        run_analyses(result_store, lines, stale_analyses, indicators)

    runs = filter_by_values(
        result_store.runs_of(), target_analyses, "analysis_id"
    ).select(*RUN_COLUMNS)
    rejected_count = count_if(col("status") != OK).alias("rejected_records")
    current_period = periods_or_default()[0]
    summary = (
        target_analyses.withColumns(
            {
                "period_start": current_period["start_date"],
                "period_end": current_period["end_date"],
            }
        )
        .join(target_engagements, "engagement_id")
        .join(line_stats.drop("loaded_through"), "analysis_id", "left")
        .join(
            parsed_records.groupBy("analysis_id").agg(rejected_count),
            "analysis_id",
            "left",
        )
        .join(runs, "analysis_id", "left")
        .join(compute_result_totals(result_store, runs), RESULT_ID, "left")
        .fillna(0, ["line_count", "outside_period", "rejected_records"])
    )
    return build_links(summary, "risk_overview", base_url)
