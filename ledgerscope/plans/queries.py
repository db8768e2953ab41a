"""Run each job once on a dataset directory, using default settings and a temporary workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerscope.operators.accounts import unverified_accounts
from ledgerscope.operators.columns import GENERAL_LEDGER, map_columns
from ledgerscope.operators.indicators import large_amount, unbalanced, weekend
from ledgerscope.operators.ledger import LINE_KEY, LINE_KEY_ROWID_FIRST
from ledgerscope.operators.queries import (
    LEDGER_AND_CHART_TABLES,
    REVIEW_QUERY,
    TRANSACTION_BOUND,
)
from ledgerscope.plans import (
    exports,
    ledger_runs,
    loading,
    onboarding,
    publishing,
    risky_transactions,
    setup,
    task_assignment,
)
from ledgerscope.scale.joins import lookup, filter_by_values
from ledgerscope.scale.scratch import new_scratch_path
from ledgerscope.schemas import JOURNAL_LINES, RESULT_ID
from ledgerscope.sources.catalog import register_table, temporary_schema
from ledgerscope.sources.csv_files import write_csv
from ledgerscope.sources.dataset import read_table, read_tables
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.tasks import TaskStore
from ledgerscope.stores.uploads import LINE_FIELDS
from ledgerscope.stores.workspace import Workspace

REVIEW_SETTINGS = task_assignment.TaskSettings(REVIEW_QUERY)


def ledger_to_risky_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ledger as gzip CSV and return the transactions with a risk of 30% or more."""
    workspace = Workspace.temporary(spark)
    ledger, *reference_tables = read_tables(
        spark, data_dir, *LEDGER_AND_CHART_TABLES, "engagements"
    )
    ledger_path = write_csv(ledger, workspace.path("inbox/ledger"), gzip=True)
    return risky_transactions.ledger_to_risky_transactions(
        workspace,
        ledger_path,
        workspace.path("exports/risky_transactions"),
        *reference_tables,
    )


def first_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and score each general ledger, and return a summary of the initial run."""
    tables = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES, "engagements")
    return ledger_runs.first_analysis_run(Workspace.temporary(spark), *tables).select(
        "analysis_id",
        "status",
        "accepted_lines",
        "rejected_lines",
        "unverified_accounts",
        "transactions",
        "total_risk",
        RESULT_ID,
    )


def rerun_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept all suggested account mappings, rerun the blocked analyses and return the report."""
    workspace = Workspace.temporary(spark)
    ledger, analyses, chart = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    blocked_ids = (
        unverified_accounts(ledger, analyses, chart).select("analysis_id").distinct()
    )
    blocked_analyses = filter_by_values(analyses, blocked_ids, "analysis_id")
    ledger_runs.load_sources(workspace, ledger, blocked_analyses)
    mapping_table = setup.get_mapping_table(workspace).start_as(chart)
    verified_mappings = setup.verify_account_mappings(
        mapping_table, LedgerStore(workspace).lines(), analyses
    )
    return ledger_runs.rerun_analysis(
        workspace, blocked_analyses, verified_mappings
    ).drop("run_seq")


def append_and_rerun_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's risk before and after its ledger's latest load is appended."""
    workspace = Workspace.temporary(spark)
    ledger, analyses, chart = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    runs_before, runs_after = (
        ledger_runs.append_and_rerun_analysis(workspace, sources, analyses, chart)
        for sources in ledger_runs.split_at_latest_load(ledger)
    )
    result_store = ResultStore(workspace)
    previous_scores = result_store.rows_of(JOURNAL_LINES, runs_before)
    previous_scores = previous_scores.select(
        "rowid", col("risk").alias("previous_risk")
    )
    comparison = result_store.rows_of(JOURNAL_LINES, runs_after).join(
        previous_scores, "rowid", "left"
    )
    return comparison.select(*LINE_KEY, "source_id", "previous_risk", "risk")


def upload_and_rerun_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's risk before and after the uploads are merged into its ledger."""
    workspace = Workspace.temporary(spark)
    ledger, analyses, chart = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    loaded_analyses = ledger_runs.load_sources(workspace, ledger, analyses)
    runs_before = ledger_runs.rerun_analysis(workspace, loaded_analyses, chart)
    uploads = read_table(spark, data_dir, "upload_records")
    runs_after = loading.upload_and_rerun_analysis(workspace, uploads, analyses, chart)

    result_store = ResultStore(workspace)
    previous_scores = result_store.rows_of(
        JOURNAL_LINES, runs_before
    ).withColumnRenamed("risk", "previous_risk")
    changed_lines = LedgerStore(workspace).lines().select(*LINE_KEY, "action").dropna()
    return (
        result_store.rows_of(JOURNAL_LINES, runs_after)
        .join(
            previous_scores.select(*LINE_KEY, "previous_risk"),
            LINE_KEY_ROWID_FIRST,
            "left",
        )
        .join(changed_lines, LINE_KEY_ROWID_FIRST, "left")
        .fillna("KEPT", ["action"])
        .select(*LINE_KEY, "action", "source_id", "txid", "previous_risk", "risk")
    )


def rerun_with_stored_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stale ledgers with their stored settings and return each line's risk."""
    workspace = Workspace.temporary(spark)
    ledger, analyses, run_history = read_tables(
        spark, data_dir, "journal_lines", "analyses", "analysis_runs"
    )
    result_store = ResultStore(workspace).start_as(run_history)
    ledger_analyses = analyses.filter(col("analysis_type") == "GENERAL_LEDGER")
    is_usd = col("currency_code").eqNullSafe("USD")
    for currency_filter, indicators in (
        (is_usd, [large_amount(5, times_mean=3), unbalanced(3), weekend(1)]),
        (~is_usd, [large_amount(2, times_mean=2), unbalanced(4), weekend(1)]),
    ):
        ledger_runs.store_settings(
            workspace, ledger_analyses.filter(currency_filter), indicators, ledger
        )

    runs = ledger_runs.rerun_with_stored_settings(workspace, ledger)
    lines = result_store.rows_of(JOURNAL_LINES, runs)
    lines = lookup(lines, runs.select(RESULT_ID, "previous_result_id"), RESULT_ID)
    return lines.select(*LINE_KEY, "previous_result_id", "risk")


def set_up_and_run_new_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and score 2021 analyses for unassigned uploads, and return a summary of each."""
    spec = setup.AnalysisSpec(periods=[(date(2021, 1, 1), date(2021, 12, 31))])
    tables = read_tables(spark, data_dir, "upload_records", "engagements", "analyses")
    return onboarding.set_up_and_run_new_analyses(
        Workspace.temporary(spark), *tables, spec
    ).select(
        "organization_name",
        "engagement_name",
        "engagement_created",
        "analysis_id",
        "analysis_name",
        "currency_code",
        "period_start",
        "period_end",
        "line_count",
        "rejected_records",
        "outside_period",
        "total_risk",
        RESULT_ID,
    )


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume stopped runs and return their line-level results."""
    ledger, *history_tables = read_tables(
        spark, data_dir, "journal_lines", "analysis_runs", "result_rows"
    )
    result_store = ResultStore(Workspace.temporary(spark)).start_as(*history_tables)
    resumed_runs = ledger_runs.resume_stopped_runs(result_store, ledger)
    return result_store.rows_of(JOURNAL_LINES, resumed_runs).select(
        RESULT_ID, "rowid", "txid", "risk"
    )


def register_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing engagements referenced by uploads and return all engagements."""
    engagements, uploads = read_tables(spark, data_dir, "engagements", "upload_records")
    engagement_table = setup.get_engagement_table(Workspace.temporary(spark)).start_as(
        engagements
    )
    return setup.register_engagements(engagement_table, uploads).select(
        "organization_name",
        "engagement_name",
        "organization_id",
        "engagement_id",
        "organization_created",
        "engagement_created",
        "uploads",
    )


def verify_account_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept all suggested account mappings and return the stored mappings."""
    ledger, analyses, chart = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    mapping_table = setup.get_mapping_table(Workspace.temporary(spark)).start_as(chart)
    mappings = setup.verify_account_mappings(mapping_table, ledger, analyses)
    return mappings.drop("account_name", "parent_account_id")


def validate_ledger_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run integrity checks on every ledger source and return the stored report."""
    tables = read_tables(spark, data_dir, *LEDGER_AND_CHART_TABLES)
    return setup.validate_ledger_sources(Workspace.temporary(spark), *tables)


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads and return each record with its status, lineage and typed fields."""
    uploads = read_table(spark, data_dir, "upload_records")
    stored_records = loading.ingest_csv_uploads(Workspace.temporary(spark), uploads)
    lineage_columns = ["record_id", "source_id", "analysis_id", "file_name"]
    return stored_records.select(*lineage_columns, "status", *LINE_FIELDS)


def merge_uploads_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the JSON Lines uploads and return the merged ledger."""
    workspace = Workspace.temporary(spark)
    ledger, uploads = read_tables(spark, data_dir, "journal_lines", "upload_records")
    value_columns = [
        "source_id",
        *[name for name in LINE_FIELDS if name not in LINE_KEY],
    ]
    LedgerStore(workspace).add_lines(map_columns(ledger, GENERAL_LEDGER))
    return loading.merge_uploads_into_ledger(workspace, uploads).select(
        *LINE_KEY, "action", *value_columns
    )


def ledger_extract_to_gzip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rows under the transaction bound, as read back from ``upload.csv.gz``."""
    table = register_table(spark, data_dir, "journal_lines", temporary_schema(spark))
    sql_args = {"table": table, "bound": TRANSACTION_BOUND}
    output_dir = new_scratch_path(spark, "extract")
    return exports.ledger_extract_to_gzip_csv(
        spark, exports.LEDGER_EXTRACT_SQL, sql_args, output_dir
    )


def export_ledger_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV partitioned by analysis and return the export's control totals."""
    ledger = read_table(spark, data_dir, "journal_lines")
    return exports.export_ledger_csv_folders(ledger, new_scratch_path(spark, "export"))


def export_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each request's saved filter and field list, and return the rows exported as CSV."""
    workspace = Workspace.temporary(spark)
    tables = read_tables(spark, data_dir, "review_requests", "result_rows")
    return exports.export_saved_queries(
        workspace, *tables, workspace.path("exports/saved_queries")
    )


def vendor_subledger_to_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vendor entries and publish them to a catalog table."""
    schema = temporary_schema(spark)
    return publishing.vendor_subledger_to_results_table(
        Workspace.temporary(spark),
        input_table=register_table(spark, data_dir, "vendor_entries", schema),
        output_table=f"{schema}.vendor_results",
        analyses=read_table(spark, data_dir, "analyses"),
    )


def high_risk_transactions_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each engagement's latest high-risk transactions to a catalog table."""
    workspace = Workspace.temporary(spark)
    return publishing.high_risk_transactions_to_table(
        workspace,
        *read_tables(
            spark, data_dir, "result_rows", "analysis_runs", "analyses", "engagements"
        ),
        export_path=workspace.path("exports/high_risk_transactions"),
        output_table=f"{temporary_schema(spark)}.high_risk_transactions",
    )


def revenue_results_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest revenue results to a catalog table with typed date columns."""
    return publishing.revenue_results_to_table(
        Workspace.temporary(spark),
        *read_tables(spark, data_dir, "revenue_results", "analysis_runs", "analyses"),
        output_table=f"{temporary_schema(spark)}.revenue_results",
    )


def assign_review_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new or existing review task for each line selected by an accepted request."""
    workspace = Workspace.temporary(spark)
    TaskStore(workspace).start_as(read_table(spark, data_dir, "review_tasks"))
    table_names = (
        "review_requests",
        "result_rows",
        "analysis_runs",
        "analyses",
        "reviewers",
    )
    tables = read_tables(spark, data_dir, *table_names)
    return task_assignment.assign_review_tasks(
        workspace, *tables, REVIEW_SETTINGS
    ).select(
        RESULT_ID,
        "row_id",
        "transaction_id",
        "analysis_id",
        "engagement_id",
        "request_id",
        "existing_task_id",
        "status",
        "assigned_id",
    )


def score_then_assign_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledgers and return the newly created review tasks with their risk and assignee."""
    table_names = (
        "journal_lines",
        "review_requests",
        "analysis_runs",
        "analyses",
        "reviewers",
    )
    tasks = task_assignment.score_then_assign_tasks(
        Workspace.temporary(spark),
        *read_tables(spark, data_dir, *table_names),
        run_key="first",
        settings=REVIEW_SETTINGS,
    )
    return tasks.select(
        "analysis_id", "row_id", "transaction_id", "risk", "assigned_id"
    )
