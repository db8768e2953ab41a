"""Queries that run each operator on the full tables in a dataset directory, using defaults."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from ledgerscope.functions import links, risk
from ledgerscope.functions.dates import is_night
from ledgerscope.functions.money import net_amount, total
from ledgerscope.functions.text import true_condition_names
from ledgerscope.operators import (
    accounts,
    columns,
    entities,
    filters,
    indicators,
    ledger,
    periods,
    runs,
    scoring,
    tasks,
    uploads,
    validation,
)
from ledgerscope.scale.joins import lookup
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import JOURNAL_LINES, RESULT_ID, REVENUE_ENTRIES, TOTAL
from ledgerscope.sources.dataset import read_table, read_tables

# Defaults: the exclusive upper bound on transaction IDs in extracts, and the review filter.
TRANSACTION_BOUND = 50_000
REVIEW_START = date(2022, 4, 1)
REVIEW_END = date(2022, 6, 1)
REVIEW_QUERY = {
    "risk": {"$gte": risk.MEDIUM_RISK},
    "effective_date": {"$gte": REVIEW_START, "$lt": REVIEW_END},
}

LEDGER_AND_CHART_TABLES = ("journal_lines", "analyses", "account_chart")


def filter_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows with a transaction ID below ``TRANSACTION_BOUND``."""
    lines = read_table(spark, data_dir, "journal_lines")
    return filters.filter_below(lines, "transaction_id", TRANSACTION_BOUND)


def filter_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result rows with a risk of 30% or more."""
    return filters.filter_risk(
        read_table(spark, data_dir, "result_rows"), risk.HIGH_RISK
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result rows dated within the review period."""
    results = read_table(spark, data_dir, "result_rows")
    return filters.filter_date_range(
        results, "effective_date", REVIEW_START, REVIEW_END
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open tasks for individual entries."""
    tasks_df = read_table(spark, data_dir, "review_tasks")
    return filters.filter_equals(tasks_df, {"status": "OPEN", "task_type": "ENTRY"})


def filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result rows in the review period with at least medium risk."""
    return filters.filter_query(
        read_table(spark, data_dir, "result_rows"), REVIEW_QUERY
    )


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue results without their filter-only column."""
    return filters.select_fields(_load_flagged_revenue(spark, data_dir))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the vendor subledger to the schema that scoring expects."""
    entries = read_table(spark, data_dir, "vendor_entries")
    return columns.map_columns(entries, columns.VENDOR_SUBLEDGER)


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vendor subledger's ``entry_date`` column as a date."""
    return columns.coerce_date(
        read_table(spark, data_dir, "vendor_entries"), "entry_date"
    )


def coerce_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date column in the revenue results."""
    return columns.coerce_date_columns(read_table(spark, data_dir, "revenue_results"))


def date_coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that date coercion would nullify, per revenue result and date column."""
    return columns.count_date_coercion_losses(
        read_table(spark, data_dir, "revenue_results"), RESULT_ID
    )


def risk_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the risk score as a percentage to every result row."""
    results = read_table(spark, data_dir, "result_rows")
    return results.withColumn("risk_percent", risk.risk_percent(col("risk")))


def map_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of each uploaded CSV file to the ledger schema."""
    return uploads.map_upload_columns(read_table(spark, data_dir, "upload_records"))


def infer_upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded CSV file from all of its values."""
    return uploads.infer_column_types(read_table(spark, data_dir, "upload_records"))


def list_engagement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each engagement's uploaded files with their size and latest upload."""
    return uploads.list_engagement_files(read_table(spark, data_dir, "upload_records"))


def append_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid lines from all uploaded CSV sources to the ledger."""
    ledger_df = read_table(spark, data_dir, "journal_lines")
    return ledger.append_source(ledger_df, _load_uploaded_lines(spark, data_dir))


def assign_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every ledger line to a financial period, reporting gaps and overlaps."""
    ledger_df, analyses = read_tables(spark, data_dir, "journal_lines", "analyses")
    lines = ledger.distinct_lines(ledger_df, "analysis_id", "effective_date")
    return periods.assign_periods(lines, analyses).drop("period_end")


def map_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every ledger line to its engagement's chart of accounts."""
    ledger_df, analyses, chart = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    lines = ledger.distinct_lines(ledger_df, *ledger.ACCOUNT_KEY, "debit", "credit")
    return accounts.map_accounts(lines, analyses, chart).select(
        "rowid",
        *ledger.ACCOUNT_KEY,
        "chart_name",
        "parent_account_id",
        "category",
        "verified",
        net_amount().cast(TOTAL).alias("net_amount"),
    )


def map_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ledger's line count and net amount by account category."""
    by_category = map_ledger_accounts(spark, data_dir).groupBy(
        "analysis_id", "category"
    )
    return by_category.agg(
        count("*").alias("line_count"), total("net_amount").alias("net_amount")
    )


def suggest_account_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each ledger account from its exact or longest matching chart code."""
    lines, analyses, chart = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    suggestions = accounts.suggest_accounts(
        accounts.count_lines_by_account(lines, analyses), chart
    )
    return suggestions.select(*suggestions.drop("line_count").columns, "line_count")


def suggest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each account in the uploaded CSV sources before they are loaded."""
    analyses, chart = read_tables(spark, data_dir, "analyses", "account_chart")
    used_accounts = accounts.used_accounts(
        _load_uploaded_lines(spark, data_dir), analyses
    )
    return accounts.suggest_accounts(used_accounts, chart)


def verify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger account mappings that would result from accepting all suggestions."""
    lines, analyses, chart = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    used_accounts = accounts.used_accounts(lines, analyses)
    return accounts.verify_accounts(accounts.suggest_accounts(used_accounts, chart))


def unverified_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unverified accounts that block an analysis, with line counts and amounts."""
    return accounts.unverified_accounts(
        *read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    )


def get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of accounts with a placeholder row for each missing ledger account."""
    df, analyses, chart = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    return entities.get_or_create(
        chart, accounts.used_accounts(df, analyses), accounts.CHART_KEY
    )


def validate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run integrity checks on the uploaded CSV sources before they are loaded."""
    reference_tables = read_tables(spark, data_dir, "analyses", "account_chart")
    return validation.validate_source(
        _load_uploaded_lines(spark, data_dir), *reference_tables
    )


def validate_subledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor entries that are duplicated or lack a valid vendor, date or amount."""
    tables = read_tables(spark, data_dir, "vendor_entries", "analyses")
    return validation.validate_subledger(*tables)


def check_exactly_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicated ledger lines referenced by vendor entries."""
    entries, lines = read_tables(spark, data_dir, "vendor_entries", "journal_lines")
    referenced_ids = entries.select(col("ledger_rowid").alias("rowid")).dropna()
    return validation.check_exactly_one(referenced_ids, lines, "rowid")


def setup_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find engagements, analyses and routing emails that do not have exactly one match."""
    table_names = ("engagements", "analyses", "review_requests", "reviewers")
    return validation.find_setup_violations(*read_tables(spark, data_dir, *table_names))


def score_journal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and indicator flags for every journal line."""
    scored_df = scoring.score_lines(read_table(spark, data_dir, "journal_lines"))
    flag_cols = [indicator.name for indicator in indicators.get_ledger_indicators()]
    return scored_df.select(*ledger.LINE_KEY, "txid", "amount", *flag_cols, "risk")


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal lines with at least medium risk and the indicators they triggered."""
    scored_df = scoring.score_lines(read_table(spark, data_dir, "journal_lines"))
    flags = scoring.format_triggered_flags(indicators.get_ledger_indicators()).alias(
        "indicators"
    )
    risky_df = filters.filter_risk(scored_df, risk.MEDIUM_RISK)
    return risky_df.select(*ledger.LINE_KEY, "txid", "account_id", "risk", flags)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and highest-risk line for every ledger transaction."""
    scored_df = scoring.score_lines(read_table(spark, data_dir, "journal_lines"))
    return scoring.score_transactions(scored_df).select(
        "analysis_id",
        "txid",
        "risk",
        risk.risk_percent(col("risk")).alias("risk_percent"),
        "riskiest_rowid",
        "effective_date",
        "line_count",
        "total_debit",
        "total_credit",
    )


def score_with_custom_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lines with two reweighted built-ins plus indicators for manual and night postings."""
    custom_indicators = [
        indicators.large_amount(weight=30, times_mean=3),
        indicators.unbalanced(weight=20),
        indicators.Indicator(
            "manual", 15, col("journal") == "MANUAL", reads=("journal",)
        ),
        indicators.Indicator(
            "night", 10, is_night(col("posted_at")), reads=("posted_at",)
        ),
    ]
    scored_df = scoring.score_lines(
        read_table(spark, data_dir, "journal_lines"), custom_indicators
    )
    flags = true_condition_names({ind.name: col(ind.name) for ind in custom_indicators})
    return scored_df.select(*ledger.LINE_KEY, "risk", flags.alias("indicators"))


def score_subledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and indicator flags for every vendor entry."""
    roles = scoring.SubledgerRoles("entry_id", "vendor_id", "entry_date", "amount")
    entries = read_table(spark, data_dir, "vendor_entries").select(
        *vars(roles).values()
    )
    return scoring.score_subledger(materialize(entries.distinct()), roles)


def score_revenue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revenue entry's rule-based risk score alongside the external service's score."""
    entries = read_table(spark, data_dir, "revenue_results")
    entries = columns.coerce_date(
        entries.withColumnRenamed("risk", "service_risk"), "invoice_date"
    )
    roles = scoring.SubledgerRoles(
        entry_id="rowid",
        party="customer_id",
        date="invoice_date",
        amount="amount",
        scope=RESULT_ID,
    )
    return scoring.score_subledger(entries, roles).select(
        RESULT_ID,
        "rowid",
        "customer_id",
        "invoice_date",
        "amount",
        "risk",
        "service_risk",
    )


def latest_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed run for each analysis, with its ledger result row count."""
    runs_df, results = read_tables(spark, data_dir, "analysis_runs", "result_rows")
    row_counts = results.groupBy(RESULT_ID).agg(count("*").alias("stored_rows"))
    return (
        runs.get_latest_completed_runs(runs_df)
        .join(row_counts, RESULT_ID, "left")
        .fillna(0, ["stored_rows"])
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry for each vendor."""
    entries = read_table(spark, data_dir, "vendor_entries")
    return runs.first_per_key(entries, ledger.VENDOR, ["entry_id"])


def describe_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored result tables of every run, with their analysis, state and size."""
    runs_df = read_table(spark, data_dir, "analysis_runs")
    return runs.describe_tables(_load_result_tables(spark, data_dir), runs_df)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in each analysis's latest result."""
    runs_df = read_table(spark, data_dir, "analysis_runs")
    tables = _load_result_tables(spark, data_dir)
    latest_tables = {name: runs.latest_rows(df, runs_df) for name, df in tables.items()}
    return runs.describe_tables(latest_tables, runs_df)


def describe_result_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data dictionary for the result tables: column types, flags and null counts."""
    results = read_table(spark, data_dir, "result_rows").drop(RESULT_ID)
    ledger_profile = runs.describe_columns(results, by=["logical_name"])
    revenue_profile = runs.describe_columns(
        _load_flagged_revenue(spark, data_dir).drop(RESULT_ID)
    )
    return ledger_profile.select(lit("LEDGER").alias("table_type"), "*").union(
        revenue_profile.select(lit("SUBLEDGER"), lit(REVENUE_ENTRIES), "*")
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data dictionary for the general ledger."""
    lines = read_table(spark, data_dir, "journal_lines")
    return runs.describe_columns(columns.flag_columns(lines, keyword_search=["memo"]))


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every task with its engagement, organization and path label."""
    tasks_df, *dims = read_tables(
        spark, data_dir, "review_tasks", "analyses", "engagements"
    )
    return entities.attach_context(
        tasks_df.select("task_id", "analysis_id", RESULT_ID), *dims
    )


def build_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build links to each task's parent pages, from its organization down to its result."""
    tasks_df = attach_context(spark, data_dir)
    for view in links.VIEWS:
        tasks_df = entities.build_links(tasks_df, view, column=f"{view}_link")
    return tasks_df.select("task_id", *[f"{view}_link" for view in links.VIEWS])


def parse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the host and result ID from each request's URL, and add that result's task count."""
    requests, tasks_df = read_tables(spark, data_dir, "review_requests", "review_tasks")
    task_counts = tasks_df.groupBy(RESULT_ID).agg(count("*").alias("tasks"))
    joined_df = entities.parse_links(requests).join(task_counts, RESULT_ID, "left")
    return joined_df.select("request_id", "host", RESULT_ID, "tasks").fillna(
        0, ["tasks"]
    )


def resolve_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the assignee of each routing rule, and add their existing task count."""
    table_names = ("review_requests", "reviewers", "review_tasks")
    requests, users, tasks_df = read_tables(spark, data_dir, *table_names)
    task_counts = tasks_df.groupBy("assigned_id").agg(count("*").alias("tasks"))
    assignees = tasks.resolve_assignees(tasks.explode_routing_rules(requests), users)
    return assignees.join(task_counts, "assigned_id", "left").fillna(0, ["tasks"])


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign risky lines to users by each request's routing rules, skipping unmatched lines."""
    table_names = ("result_rows", "review_requests", "reviewers")
    df, requests, users = read_tables(spark, data_dir, *table_names)
    risky_df = filters.filter_risk(
        runs.select_result_table(df, JOURNAL_LINES), risk.MEDIUM_RISK
    )
    assignees = tasks.resolve_assignees(tasks.explode_routing_rules(requests), users)
    joined_df = tasks.join_rows_to_requests(risky_df, requests)
    return tasks.route_rows(joined_df, "company_code", assignees, "skip")


def build_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a task for each routed risky line of a known run, before deduplication."""
    runs_df, analyses = read_tables(spark, data_dir, "analysis_runs", "analyses")
    analysis_lookup = runs.get_latest_run_per_result(runs_df).select(
        RESULT_ID, "analysis_id"
    )
    routed_df = lookup(route_rows(spark, data_dir), analysis_lookup, RESULT_ID, "inner")
    tasks_df = tasks.build_tasks(accounts.with_engagement_id(routed_df, analyses))
    detail_cols = ["task_type", "status", "audit_areas", "assigned_id"]
    return tasks_df.select("task_id", "engagement_id", *tasks.TASK_KEY, *detail_cols)


def new_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new tasks for the routed risky lines that have no existing task."""
    existing_df = read_table(spark, data_dir, "review_tasks")
    return tasks.find_new_tasks(build_tasks(spark, data_dir), existing_df)


def existing_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing tasks that match a routed risky line."""
    existing_df = read_table(spark, data_dir, "review_tasks")
    return tasks.find_existing_tasks(build_tasks(spark, data_dir), existing_df)


def _load_flagged_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    revenue = read_table(spark, data_dir, "revenue_results")
    return columns.flag_columns(
        revenue, filter_only=["last_update"], keyword_search=["description"]
    )


def _load_result_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    df, revenue = read_tables(spark, data_dir, "result_rows", "revenue_results")
    return {
        "LEDGER": df,
        "SUBLEDGER": revenue.withColumn("logical_name", lit(REVENUE_ENTRIES)),
    }


def _load_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines from uploaded CSV sources that have an ``analysis_id``."""
    records = uploads.filter_by_format(
        read_table(spark, data_dir, "upload_records"), "csv"
    )
    records = records.filter(isnotnull("analysis_id"))
    parsed_df = uploads.parse_csv_records(
        records.select("record_id", "analysis_id", *uploads.FILE_KEY, "record_text")
    )
    output_cols = [
        "analysis_id",
        "source_id",
        *[field.name for field in columns.LEDGER_FILE],
    ]
    materialized_df = materialize(parsed_df.select("status", *output_cols))
    return materialized_df.filter(col("status") == uploads.OK).drop("status")
