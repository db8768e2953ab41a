"""Jobs that publish results as catalog tables for dashboards. Each job overwrites its table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, size, struct, to_json

from ledgerscope.functions.links import DEFAULT_BASE_URL
from ledgerscope.functions.risk import HIGH_RISK, risk_percent
from ledgerscope.operators.columns import (
    VENDOR_SUBLEDGER,
    coerce_date,
    find_date_columns,
    map_columns,
)
from ledgerscope.operators.entities import (
    attach_context,
    build_links,
    get_earliest_analyses,
    get_sole_analyses,
)
from ledgerscope.operators.indicators import (
    Indicator,
    get_required_columns,
    get_subledger_indicators,
)
from ledgerscope.operators.runs import get_latest_completed_runs, select_result_table
from ledgerscope.operators.scoring import (
    VENDOR_ROLES,
    format_triggered_flags,
    score_subledger,
)
from ledgerscope.operators.validation import (
    find_analysis_count_violations,
    find_source_type_count_violations,
)
from ledgerscope.scale.joins import lookup, filter_by_values
from ledgerscope.scale.parallel import run_concurrently
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import JOURNAL_TRANSACTIONS, RESULT_ID, VENDOR_ENTRIES
from ledgerscope.sources.catalog import save_table, scan_table
from ledgerscope.sources.csv_files import export_table, read_csv, write_csv
from ledgerscope.stores.results import RUN_COLUMNS, ResultStore
from ledgerscope.stores.workspace import Workspace

_VENDOR_FIELDS = [field.name for field in VENDOR_SUBLEDGER]
_TRANSACTION_FIELDS = [
    RESULT_ID,
    "rowid",
    "txid",
    "risk",
    "effective_date",
    "company_code",
]


def vendor_subledger_to_results_table(
    workspace: Workspace,
    input_table: str,
    output_table: str,
    analyses: DataFrame,
    min_risk: int = 0,
    indicators: Sequence[Indicator] | None = None,
    table_format: str | None = None,
) -> DataFrame:
    """Score a vendor subledger table and publish the entries at or above ``min_risk``.

    An analysis is scored only if it is the only one in its engagement and has exactly one source
    type. Violations are listed in the ``refused_setups`` report. Entries that fail type conversion
    are not scored and are written to the ``unreadable_entries`` report with their raw values.
    Valid entries are staged as CSV, which is retained in the workspace as an audit trail.
    """
    spark = workspace.spark
    violations = find_analysis_count_violations(analyses, analyses)
    violations = violations.unionByName(find_source_type_count_violations(analyses))
    raw_entries = scan_table(spark, input_table).withColumn(
        "as_given", to_json(struct("*"))
    )
    typed_entries = map_columns(raw_entries, VENDOR_SUBLEDGER)
    valid_entries = typed_entries.filter(isnull("unreadable_fields")).drop(
        "unreadable_fields", "as_given"
    )
    invalid_entries = typed_entries.filter(isnotnull("unreadable_fields"))
    invalid_entries = invalid_entries.select(
        "entry_id", "analysis_id", "unreadable_fields", "as_given"
    )
    staging_path, *_ = run_concurrently(
        spark,
        lambda: write_csv(valid_entries, workspace.path("inbox/vendor_entries")),
        lambda: workspace.report("refused_setups", violations),
        lambda: workspace.report("unreadable_entries", invalid_entries),
    )
    staged_entries = read_csv(spark, staging_path, valid_entries.schema)
    eligible_analyses = get_sole_analyses(analyses).filter(size("source_types") == 1)
    entries = lookup(staged_entries, eligible_analyses, "analysis_id", "semi")
    required_columns = dict.fromkeys(
        [*_VENDOR_FIELDS, *get_required_columns(indicators)]
    )
    entries = materialize(entries.select(*required_columns).distinct())

    result_store = ResultStore(workspace)
    runs = result_store.begin(entries.select("analysis_id").distinct())
    active_indicators = get_subledger_indicators() if indicators is None else indicators
    scored_entries = score_subledger(entries, VENDOR_ROLES, active_indicators)
    scored_entries = lookup(
        scored_entries, runs.select(*RUN_COLUMNS), "analysis_id", "inner"
    )
    scored_entries = scored_entries.withColumn(
        "indicators", format_triggered_flags(active_indicators)
    )
    stored_entries = result_store.table(VENDOR_ENTRIES).append(scored_entries)
    result_store.complete(runs)

    exported_rows = export_table(
        stored_entries,
        workspace.path("exports/vendor_entries"),
        {"risk": {"$gte": min_risk}},
        [*_VENDOR_FIELDS, "risk"],
    )
    return save_table(coerce_date(exported_rows, "date"), output_table, table_format)


def high_risk_transactions_to_table(
    workspace: Workspace,
    result_rows: DataFrame,
    runs: DataFrame,
    analyses: DataFrame,
    engagements: DataFrame,
    export_path: str,
    output_table: str,
    min_risk: int = HIGH_RISK,
    base_url: str = DEFAULT_BASE_URL,
    table_format: str | None = None,
) -> DataFrame:
    """Publish the high-risk transactions from each engagement's earliest analysis.

    Each row includes a label and a link. Only the latest completed result is used. If it has no
    transaction table, it is listed in the ``results_without_transactions`` report, with no
    fallback to an older result.
    """
    latest_runs = lookup(
        get_latest_completed_runs(runs),
        get_earliest_analyses(analyses),
        "analysis_id",
        "semi",
    )
    runs_with_links = build_links(
        attach_context(latest_runs, analyses, engagements, "inner"), "result", base_url
    )
    selected_results = materialize(runs_with_links.select(RESULT_ID, "label", "link"))
    transactions = select_result_table(result_rows, JOURNAL_TRANSACTIONS)
    transactions = filter_by_values(transactions, selected_results, RESULT_ID).select(
        *_TRANSACTION_FIELDS
    )
    unmatched_results = selected_results.join(
        transactions.select(RESULT_ID).distinct(), RESULT_ID, "anti"
    )
    exported_rows, _ = run_concurrently(
        workspace.spark,
        lambda: export_table(transactions, export_path, {"risk": {"$gte": min_risk}}),
        lambda: workspace.report("results_without_transactions", unmatched_results),
    )
    output_rows = lookup(exported_rows, selected_results, RESULT_ID, "inner").select(
        RESULT_ID,
        "rowid",
        "txid",
        "risk",
        risk_percent(col("risk")).alias("risk_percent"),
        "effective_date",
        "company_code",
        "label",
        "link",
    )
    return save_table(output_rows, output_table, table_format)


def revenue_results_to_table(
    workspace: Workspace,
    revenue_results: DataFrame,
    runs: DataFrame,
    analyses: DataFrame,
    output_table: str,
    min_risk: int = 0,
    engagements: DataFrame | None = None,
    table_format: str | None = None,
) -> DataFrame:
    """Publish the latest stored revenue results with typed date columns, without rescoring.

    Engagements that do not have exactly one analysis are listed in the ``refused_engagements``
    report. Those with no analyses are reported only if ``engagements`` is provided. Raises an
    error if ``revenue_results`` has no ``_date`` column.
    """
    date_columns = find_date_columns(revenue_results)
    latest_runs = lookup(
        get_latest_completed_runs(runs),
        get_sole_analyses(analyses),
        "analysis_id",
        "semi",
    )
    entries = filter_by_values(revenue_results, latest_runs, RESULT_ID)
    violations = find_analysis_count_violations(
        analyses if engagements is None else engagements, analyses
    )
    export_path = workspace.path("exports/revenue_entries")
    exported_rows, _ = run_concurrently(
        workspace.spark,
        lambda: export_table(entries, export_path, {"risk": {"$gte": min_risk}}),
        lambda: workspace.report("refused_engagements", violations),
    )
    return save_table(
        coerce_date(exported_rows, *date_columns), output_table, table_format
    )
