"""Queries that build each report from a dataset directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators.runs import latest_rows
from ledgerscope.reports import calibration, risk, runs, tasks
from ledgerscope.schemas import JOURNAL_LINES, JOURNAL_TRANSACTIONS
from ledgerscope.sources.dataset import (
    read_latest,
    read_results,
    read_table,
    read_tables,
)


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each analysis's latest result and the ledger lines ingested since."""
    tables = read_tables(spark, data_dir, "analyses", "analysis_runs", "journal_lines")
    return runs.latest_results(*tables)


def risk_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines added, removed or rescored by each analysis's latest rerun."""
    lines = read_results(spark, data_dir, JOURNAL_LINES)
    return runs.risk_changes_between_runs(
        lines, read_table(spark, data_dir, "analysis_runs")
    )


def result_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each latest result with its ledger and report mismatched lines."""
    tables = read_tables(spark, data_dir, "analysis_runs", "journal_lines")
    return runs.result_completeness(
        read_results(spark, data_dir, JOURNAL_LINES), *tables
    )


def resolve_request_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request URL to its result, analysis and stored lines."""
    tables = read_tables(spark, data_dir, "review_requests", "analysis_runs")
    return runs.resolve_request_links(
        *tables, read_results(spark, data_dir, JOURNAL_LINES)
    )


def risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest transaction risk by analysis, company and month, with subtotals."""
    return risk.risk_overview(read_latest(spark, data_dir, JOURNAL_TRANSACTIONS))


def risk_by_category_and_preparer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest line risk by account category and preparer, with totals."""
    tables = read_tables(spark, data_dir, "journal_lines", "analyses", "account_chart")
    return risk.risk_by_category_and_preparer(
        read_latest(spark, data_dir, JOURNAL_LINES), *tables
    )


def top_risk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's 20 highest-risk lines in the latest result."""
    ledger = read_table(spark, data_dir, "journal_lines")
    return risk.top_risk_lines(read_latest(spark, data_dir, JOURNAL_LINES), ledger)


def risk_floor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count, transaction count and amount to review at each risk threshold."""
    ledger = read_table(spark, data_dir, "journal_lines")
    return risk.risk_floor_sweep(read_latest(spark, data_dir, JOURNAL_LINES), ledger)


def approx_review_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk thresholds that select the top 1, 5 and 10 percent of each result table."""
    return risk.compute_review_cutoffs(read_table(spark, data_dir, "result_rows"))


def customer_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by their high-risk revenue in the latest result."""
    tables = read_tables(spark, data_dir, "revenue_results", "analysis_runs")
    return risk.customer_risk_ranking(latest_rows(*tables))


def indicator_verdict_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's confirmation rate over the reviewed lines that trigger it."""
    tables = read_tables(spark, data_dir, "journal_lines", "review_tasks")
    return calibration.indicator_verdict_rates(*tables)


def rule_and_service_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule-based risk bands with those of the external service."""
    ledger = read_table(spark, data_dir, "journal_lines")
    service_lines = read_latest(spark, data_dir, JOURNAL_LINES)
    return calibration.rule_and_service_agreement(ledger, service_lines)


def backtest_scores_on_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each scorer separates confirmed from dismissed tasks (ROC AUC)."""
    tables = read_tables(spark, data_dir, "journal_lines", "review_tasks")
    service_lines = read_results(spark, data_dir, JOURNAL_LINES)
    return calibration.backtest_scores_on_verdicts(*tables, service_lines)


def route_risky_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposed assignee for each risky line, or the reason it cannot be routed."""
    tables = read_tables(spark, data_dir, "review_requests", "reviewers")
    return tasks.route_risky_lines(
        read_results(spark, data_dir, JOURNAL_LINES), *tables
    )


def task_inbox_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open tasks with their assignee, risk, path label and link."""
    tables = read_tables(
        spark, data_dir, "review_tasks", "reviewers", "analyses", "engagements"
    )
    return tasks.task_inbox_with_links(
        *tables, read_results(spark, data_dir, JOURNAL_LINES)
    )


def duplicate_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored tasks that violate the constraint of one task per result row."""
    return tasks.duplicate_tasks(read_table(spark, data_dir, "review_tasks"))


def reviewer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each assignee's open tasks, verdicts and time to close by audit area."""
    return tasks.reviewer_workload(
        *read_tables(spark, data_dir, "review_tasks", "reviewers")
    )


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the risky lines in each latest result that have a task and a verdict."""
    tables = read_tables(spark, data_dir, "analysis_runs", "review_tasks")
    return tasks.review_coverage(read_results(spark, data_dir, JOURNAL_LINES), *tables)


def superseded_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open tasks on superseded results, with the current state of their lines."""
    tables = read_tables(spark, data_dir, "review_tasks", "analysis_runs")
    return tasks.superseded_open_tasks(
        *tables, read_results(spark, data_dir, JOURNAL_LINES)
    )
