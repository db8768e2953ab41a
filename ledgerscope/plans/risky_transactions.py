"""End-to-end job that ingests ledger CSV files and exports high-risk transactions to CSV."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgerscope.functions.risk import HIGH_RISK
from ledgerscope.operators.columns import GENERAL_LEDGER
from ledgerscope.operators.entities import ENGAGEMENT_NAME_COLUMNS
from ledgerscope.operators.indicators import Indicator
from ledgerscope.operators.periods import with_current_period
from ledgerscope.operators.runs import describe_columns, union_tables
from ledgerscope.operators.validation import count_account_usage
from ledgerscope.plans.ledger_runs import rerun_analysis
from ledgerscope.plans.setup import (
    AnalysisSpec,
    get_engagement_table,
    ensure_analyses,
    ensure_engagements,
    get_known_analyses,
    get_mapping_table,
    verify_account_mappings,
)
from ledgerscope.scale.joins import lookup, cache_lookup_table, filter_by_values
from ledgerscope.scale.parallel import run_concurrently
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import COMPLETED, JOURNAL_TRANSACTIONS, RESULT_ID
from ledgerscope.sources.csv_files import export_table, ingest_source
from ledgerscope.stores.ledger import SOURCE_KEY, LedgerStore
from ledgerscope.stores.results import LEDGER_TABLES, ResultStore
from ledgerscope.stores.workspace import Workspace

EXPORT_FIELDS = (
    "analysis_id",
    "txid",
    "risk",
    "effective_date",
    "line_count",
    "total_debit",
)
DEFAULT_ORGANIZATION = "Unassigned"
DEFAULT_ENGAGEMENT = "Ledger intake"

_INPUT_LEDGER_FIELDS = [
    replace(field, required=False) if field.name in SOURCE_KEY else field
    for field in GENERAL_LEDGER
]

# Maps a pre-flight status to the reason the analysis did not run.
_BLOCK_REASONS = {"BLOCKED": "UNMAPPED_ACCOUNTS", "EMPTY": "NO_ACCEPTED_LINES"}


def ledger_to_risky_transactions(
    workspace: Workspace,
    ledger_path: str,
    output_path: str,
    analyses: DataFrame,
    chart: DataFrame,
    engagements: DataFrame,
    risk_threshold: int = HIGH_RISK,
    organization_name: str = DEFAULT_ORGANIZATION,
    engagement_name: str = DEFAULT_ENGAGEMENT,
    indicators: Sequence[Indicator] | None = None,
    new: AnalysisSpec = AnalysisSpec(),
    source_id: str | None = None,
) -> DataFrame:
    """Load, map, validate and score ledger files, and export transactions at or above a threshold.

    The files may cover multiple analyses and add to their existing lines. Lines with no analysis
    ID, as in a single client's plain ledger file, are assigned to the analysis ``new`` under the
    given organization and engagement, all of which are created if missing. Chart rows with no
    engagement ID default to that engagement. Lines with no source ID default to ``source_id``,
    falling back to their file path.

    Suggested account mappings are accepted in bulk, so only an account that matches no chart code
    blocks its analysis. Rejected lines stay in the ledger store, and the ``blocked_analyses``,
    ``result_tables`` and ``result_columns`` reports are written to the workspace. Returns the
    exported rows, read back from the output.
    """
    spark = workspace.spark
    ledger_store = LedgerStore(workspace)
    name_cols = lit(organization_name), lit(engagement_name)
    engagement_names = cache_lookup_table(
        spark.range(1).select(*name_cols).toDF(*ENGAGEMENT_NAME_COLUMNS)
    )
    known_analyses = cache_lookup_table(get_known_analyses(workspace, analyses))
    default_analysis = cache_lookup_table(
        new.under(
            engagement_names.withColumn("engagement_id", lit(None).cast("string"))
        )
    )
    default_analysis_id = default_analysis.first().analysis_id
    is_default = col("analysis_id") == default_analysis_id
    pending_analysis = default_analysis.filter(
        lit(known_analyses.filter(is_default).isEmpty())
    )
    analyses = known_analyses.unionByName(pending_analysis, allowMissingColumns=True)

    lines = _read_ledger_files(spark, ledger_path, default_analysis_id, source_id)
    _, ingested_ids, engagement_id = run_concurrently(
        spark,
        lambda: ledger_store.add_lines(with_current_period(lines, analyses)),
        lambda: cache_lookup_table(lines.select("analysis_id").distinct()),
        lambda: _set_up_engagement(workspace, engagement_names, engagements, chart),
    )
    if not ingested_ids.filter(is_default).isEmpty():
        known_analyses = ensure_analyses(
            workspace,
            known_analyses,
            default_analysis.fillna(engagement_id, ["engagement_id"]),
        )
    usage = materialize(
        count_account_usage(
            filter_by_values(ledger_store.lines(), ingested_ids, "analysis_id")
        )
    )
    mappings = verify_account_mappings(
        get_mapping_table(workspace), usage, known_analyses
    )
    analyses_to_run = filter_by_values(known_analyses, ingested_ids, "analysis_id")
    run_outcomes = rerun_analysis(
        workspace, analyses_to_run, mappings, indicators, usage=usage
    )

    result_store = ResultStore(workspace)
    tables = {name: result_store.rows_of(name, run_outcomes) for name in LEDGER_TABLES}
    risk_filter = {"risk": {"$gte": risk_threshold}}
    exported, *_ = run_concurrently(
        spark,
        lambda: export_table(
            tables[JOURNAL_TRANSACTIONS], output_path, risk_filter, EXPORT_FIELDS
        ),
        lambda: workspace.report(
            "blocked_analyses", _get_blocked_analyses(usage, run_outcomes)
        ),
        lambda: _write_result_metadata(workspace, tables),
    )
    return exported


def _read_ledger_files(
    spark: SparkSession, path: str, analysis_id: str, source_id: str | None
) -> DataFrame:
    """Read ledger files, fill in missing IDs and materialize so the CSV is parsed only once."""
    lines = ingest_source(spark, path, _INPUT_LEDGER_FIELDS).withColumns(
        {
            "analysis_id": coalesce("analysis_id", lit(analysis_id)),
            "source_id": coalesce("source_id", lit(source_id), "file_path"),
        }
    )
    return materialize(lines.drop("file_name", "file_path"))


def _set_up_engagement(
    workspace: Workspace,
    engagement_names: DataFrame,
    engagements: DataFrame,
    chart: DataFrame,
) -> str:
    """Get or create the engagement, upsert the chart of accounts, and return the engagement ID."""
    registered = ensure_engagements(
        get_engagement_table(workspace).start_as(engagements), engagement_names
    )
    engagement_id = (
        lookup(registered, engagement_names, ENGAGEMENT_NAME_COLUMNS, "semi")
        .first()
        .engagement_id
    )
    mapping_table = get_mapping_table(workspace)
    mapping_table.upsert(
        mapping_table.conform(chart).fillna(engagement_id, ["engagement_id"])
    )
    return engagement_id


def _write_result_metadata(
    workspace: Workspace, tables: Mapping[str, DataFrame]
) -> None:
    """Write column-level and table-level metadata reports for each result in a single pass."""
    result_key = [RESULT_ID, "analysis_id"]
    metadata_by_table = {
        name: describe_columns(df, result_key) for name, df in tables.items()
    }
    column_metadata = workspace.report(
        "result_columns", union_tables(metadata_by_table)
    )
    first_columns = column_metadata.filter(col("position") == 1)
    workspace.report(
        "result_tables", first_columns.select(*result_key, "logical_name", "row_count")
    )


def _get_blocked_analyses(usage: DataFrame, run_outcomes: DataFrame) -> DataFrame:
    """Return the ingested analyses that did not run, with the reason for each."""
    line_count = F.sum(col("accepted") + col("rejected")).alias("line_count")
    counts_by_analysis = usage.groupBy("analysis_id").agg(line_count)
    return (
        lookup(counts_by_analysis, run_outcomes, "analysis_id")
        .withColumn("reason", coalesce("status", lit("UNKNOWN_ANALYSIS")))
        .filter(col("reason") != COMPLETED)
        .replace(_BLOCK_REASONS, subset="reason")
        .select("analysis_id", "reason", "line_count", "unverified_accounts")
    )
