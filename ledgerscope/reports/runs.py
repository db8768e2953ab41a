"""Reports on result freshness, completeness and changes between runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from ledgerscope.functions.risk import HIGH_RISK
from ledgerscope.operators.entities import get_earliest_analyses
from ledgerscope.operators.ledger import LINE_KEY, LINE_KEY_ROWID_FIRST, distinct_lines
from ledgerscope.operators.runs import get_latest_completed_runs
from ledgerscope.operators.tasks import join_linked_runs
from ledgerscope.scale.joins import lookup
from ledgerscope.scale.ordered import top_per_key
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import COMPLETED, RESULT_ID


def latest_results(
    analyses: DataFrame, runs: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each analysis's latest result and the ledger line count loaded since its run began."""
    latest_runs = get_latest_completed_runs(runs).select(
        "analysis_id", RESULT_ID, "started_at"
    )
    loaded_by_run_start = col("loaded_at") <= col("started_at")
    unscored_lines = distinct_lines(
        lookup(ledger, latest_runs, "analysis_id", "anti", loaded_by_run_start),
        "analysis_id",
    )
    unscored_counts = unscored_lines.groupBy("analysis_id").agg(
        count("*").alias("unscored_lines")
    )
    run_stats = runs.groupBy("analysis_id").agg(
        count("*").alias("runs"), max_by("run_state", "run_seq").alias("newest_state")
    )
    earliest_analyses = get_earliest_analyses(analyses).select(
        "analysis_id", lit(True).alias("is_first")
    )
    report = analyses.select("analysis_id", "engagement_id")
    for summary in (earliest_analyses, run_stats, latest_runs, unscored_counts):
        report = report.join(summary, "analysis_id", "left")
    return report.fillna({"is_first": False, "runs": 0, "unscored_lines": 0}).select(
        "analysis_id",
        "engagement_id",
        "is_first",
        "runs",
        RESULT_ID,
        "started_at",
        "newest_state",
        "unscored_lines",
    )


def risk_changes_between_runs(line_results: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the lines ADDED, REMOVED or RESCORED between each analysis's last two results."""
    runs_with_results = _filter_runs_with_results(
        runs.filter(col("run_state") == COMPLETED), line_results
    )
    last_two_runs = materialize(
        top_per_key(runs_with_results, ["analysis_id"], [desc("run_seq")], 2, "age")
    )
    runs_to_compare = lookup(
        last_two_runs, last_two_runs.filter(col("age") == 2), "analysis_id", "semi"
    )
    result_rows = lookup(
        line_results.drop("analysis_id"), runs_to_compare, RESULT_ID, "inner"
    )
    is_current = col("age") == 1
    line_risks = result_rows.groupBy(*LINE_KEY).agg(
        bool_or(is_current).alias("in_current"),
        bool_or(~is_current).alias("in_previous"),
        F.max(when(~is_current, col("risk"))).alias("previous_risk"),
        F.max(when(is_current, col("risk"))).alias("current_risk"),
    )
    previous_risk = col("previous_risk")
    current_risk = col("current_risk")
    change_type = (
        when(~col("in_previous"), "ADDED")
        .when(~col("in_current"), "REMOVED")
        .when(~previous_risk.eqNullSafe(current_risk), "RESCORED")
    )
    is_high, was_high = (
        (risk >= HIGH_RISK).eqNullSafe(True) for risk in (current_risk, previous_risk)
    )
    return line_risks.filter(change_type.isNotNull()).select(
        *LINE_KEY,
        change_type.alias("change_type"),
        previous_risk,
        current_risk,
        (current_risk.cast("bigint") - previous_risk).alias("risk_change"),
        (is_high & ~was_high).alias("newly_high"),
    )


def result_completeness(
    line_results: DataFrame, runs: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Reconcile each latest result against the ledger as of the start of its run.

    Return the mismatched lines, labelled NOT_SCORED, NOT_IN_LEDGER, or DIFFERENT if the
    transaction, date or company differs.
    """
    latest_runs = materialize(
        _filter_runs_with_results(get_latest_completed_runs(runs), line_results)
    )
    loaded_by_run_start = col("loaded_at") <= col("started_at")
    ledger_snapshot = lookup(
        ledger, latest_runs, "analysis_id", "semi", loaded_by_run_start
    )
    compare_cols = ["txid", "effective_date", "company_code"]
    expected = distinct_lines(
        ledger_snapshot.withColumnRenamed("transaction_id", "txid"),
        "analysis_id",
        "source_id",
        *compare_cols,
    ).select(*LINE_KEY, "source_id", struct(*compare_cols).alias("expected"))
    actual = lookup(
        line_results.drop("analysis_id"), latest_runs, RESULT_ID, "inner"
    ).select(*LINE_KEY, "risk", struct(*compare_cols).alias("found"))
    mismatch_type = (
        when(isnull("found"), "NOT_SCORED")
        .when(isnull("expected"), "NOT_IN_LEDGER")
        .when(col("found") != col("expected"), "DIFFERENT")
    )
    mismatches = expected.join(actual, LINE_KEY_ROWID_FIRST, "full").filter(
        mismatch_type.isNotNull()
    )
    return lookup(mismatches, latest_runs, "analysis_id", "inner").select(
        *LINE_KEY, RESULT_ID, mismatch_type.alias("problem"), "risk", "source_id"
    )


def resolve_request_links(
    requests: DataFrame, runs: DataFrame, line_results: DataFrame
) -> DataFrame:
    """Resolve each request's URL to its host, result, run and stored line count."""
    line_counts = line_results.groupBy(RESULT_ID).agg(count("*").alias("stored_lines"))
    return (
        join_linked_runs(requests, runs)
        .join(line_counts, RESULT_ID, "left")
        .fillna(0, ["stored_lines"])
        .select(
            "request_id", "host", RESULT_ID, "analysis_id", "run_state", "stored_lines"
        )
    )


def _filter_runs_with_results(runs: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Return the runs whose result rows are still stored."""
    return runs.join(result_rows.select(RESULT_ID).distinct(), RESULT_ID, "semi")
