"""Command-line interface with one subcommand per job, plus ``query`` for built-in queries."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ledgerscope.errors import LedgerscopeError, SettingsError, ValidationError
from ledgerscope.functions.risk import HIGH_RISK
from ledgerscope.operators.columns import LEDGER_FILE
from ledgerscope.operators.indicators import Indicator
from ledgerscope.operators.settings import deserialize_settings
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
from ledgerscope.plans.risky_transactions import (
    DEFAULT_ENGAGEMENT,
    DEFAULT_ORGANIZATION,
)
from ledgerscope.plans.task_assignment import DEFAULT_TASK_SETTINGS, TaskSettings
from ledgerscope.queries import discover_queries
from ledgerscope.session import build_session
from ledgerscope.sources.csv_files import ingest_source
from ledgerscope.sources.dataset import read_table, read_tables, stream_table
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.tasks import TaskStore
from ledgerscope.stores.workspace import Workspace
from ledgerscope.streaming.refresh import stream_refresh

_OPTIONS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "--data": {
        "required": True,
        "help": "dataset folder with one NAME.parquet per table",
    },
    "--workspace": {
        "required": True,
        "help": "shared folder for ledgers, results and tasks",
    },
    "--output": {"required": True, "help": "folder for the CSV export"},
    "--save-to": {"help": "new folder in which to save the whole result as Parquet"},
    "--ledger": {"required": True, "help": "ledger CSV file or folder"},
    "--organization": {
        "default": DEFAULT_ORGANIZATION,
        "help": "owner of unattributed lines",
    },
    "--engagement": {
        "default": DEFAULT_ENGAGEMENT,
        "help": "engagement for unattributed lines",
    },
    "--own-results": {
        "action": "store_true",
        "help": "use the workspace's results as input",
    },
    "--sources": {
        "required": True,
        "help": "Parquet file or folder with the new ledger lines",
    },
    "--replace-sources": {
        "action": "store_true",
        "help": "drop the sources' other stored lines",
    },
    "--uploads": {
        "help": "Parquet file or folder of uploaded records; by default the dataset's"
    },
    "--analysis-id": {"required": True, "help": "the analysis that this is for"},
    "--source-id": {"help": "names this delivery; by default each file's path"},
    "--settings": {"help": "JSON list of indicators, which is kept for later runs"},
    "--analysis-name": {
        "default": setup.AnalysisSpec.name,
        "help": "name of a new analysis",
    },
    "--currency": {"default": setup.AnalysisSpec.currency_code, "help": "its currency"},
    "--period": {
        "nargs": 2,
        "action": "append",
        "type": date.fromisoformat,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
        "help": "one of its periods, the current one first",
    },
    "--input-table": {"required": True, "help": "catalog table to read"},
    "--output-table": {"required": True, "help": "catalog table to replace"},
    "--table-format": {"help": "format of the output table, such as delta"},
    "--risk-floor": {
        "type": int,
        "help": "lowest risk to keep, in hundredths of a percent",
    },
    "--bound": {
        "type": int,
        "required": True,
        "help": "transaction number to stay under",
    },
    "--sql": {
        "default": exports.LEDGER_EXTRACT_SQL,
        "help": "extract, using :table and :bound",
    },
    "--run-key": {
        "required": True,
        "help": "names this occasion, so that a retry repeats nothing",
    },
    "--link": {
        "help": "link to one result; without it, the dataset's requests are used"
    },
    "--rules": {
        "type": json.loads,
        "default": {},
        "help": "JSON from routing value to email",
    },
    "--filter": {
        "type": json.loads,
        "default": DEFAULT_TASK_SETTINGS.query,
        "help": "JSON row filter",
    },
    "--logical-name": {
        "default": DEFAULT_TASK_SETTINGS.logical_name,
        "help": "result table to review",
    },
    "--routing-column": {
        "default": DEFAULT_TASK_SETTINGS.routing_column,
        "help": "column that rules test",
    },
}
_TASK_OPTIONS = "--filter --logical-name --routing-column"
_NEW_ANALYSIS_OPTIONS = "--analysis-name --currency --period --settings"
_TABLE_OPTIONS = "--output-table --table-format --risk-floor"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and preview its result or save it as Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:35}{query.__doc__}")
        return
    try:
        result = args.job(SparkSession.getActiveSession() or build_session(), args)
    except LedgerscopeError as error:
        raise SystemExit(f"ledgerscope: {error}") from error
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(truncate=60)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a dataset."""
    return discover_queries()[args.name](spark, args.data)


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract ledger rows from a catalog table into upload.csv.gz."""
    sql_params = {"table": args.input_table, "bound": args.bound}
    return exports.ledger_extract_to_gzip_csv(spark, args.sql, sql_params, args.output)


def _risky_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score ledger CSV files and export their risky transactions."""
    reference_tables = read_tables(
        spark, args.data, "analyses", "account_chart", "engagements"
    )
    return risky_transactions.ledger_to_risky_transactions(
        Workspace(spark, args.workspace),
        args.ledger,
        args.output,
        *reference_tables,
        args.risk_floor,
        args.organization,
        args.engagement,
        _load_indicators(args),
        _build_new_analysis(args),
        args.source_id,
    )


def _first_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, validate and score each general ledger."""
    table_names = ("journal_lines", "analyses", "account_chart", "engagements")
    workspace = Workspace(spark, args.workspace)
    tables = read_tables(spark, args.data, *table_names)
    return ledger_runs.first_analysis_run(workspace, *tables, _load_indicators(args))


def _rerun(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append ledger sources and rescore their analyses."""
    return ledger_runs.append_and_rerun_analysis(
        Workspace(spark, args.workspace),
        spark.read.parquet(args.sources),
        _load_analyses(spark, args),
        _load_chart_of_accounts(spark, args),
        _load_indicators(args),
        args.run_key,
        args.replace_sources,
    )


def _add_file(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a client's CSV files into one analysis and rescore it."""
    workspace = Workspace(spark, args.workspace)
    analysis = _load_named_analysis(spark, args)
    source_id = coalesce(lit(args.source_id), "file_path")
    lines = ingest_source(spark, args.ledger, LEDGER_FILE).withColumns(
        {"analysis_id": lit(args.analysis_id), "source_id": source_id}
    )
    lines = lines.drop("file_name", "file_path")
    ledger_runs.load_sources(workspace, lines, analysis, args.replace_sources)
    return ledger_runs.rerun_analysis(
        workspace, analysis, _load_chart_of_accounts(spark, args)
    )


def _upload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge uploaded records and rescore the affected ledgers."""
    rerun_args = (
        _load_analyses(spark, args),
        _load_chart_of_accounts(spark, args),
        args.run_key,
    )
    workspace = Workspace(spark, args.workspace)
    return loading.upload_and_rerun_analysis(
        workspace, _load_uploads(spark, args), *rerun_args
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge uploaded records into their ledgers without scoring."""
    workspace = Workspace(spark, args.workspace)
    return loading.merge_uploads_into_ledger(
        workspace, _load_uploads(spark, args), loading.FORMATS
    )


def _onboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create, load and score analyses for uploads without an existing analysis."""
    return onboarding.set_up_and_run_new_analyses(
        Workspace(spark, args.workspace),
        _load_uploads(spark, args),
        *read_tables(spark, args.data, "engagements", "analyses"),
        _build_new_analysis(args),
        _load_indicators(args),
    )


def _configure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save indicators, thresholds and weights for one analysis."""
    if not args.settings:
        raise SettingsError("Give the indicators with --settings")
    workspace = Workspace(spark, args.workspace)
    ledger_runs.store_settings(
        workspace, _load_named_analysis(spark, args), _load_indicators(args)
    )
    return ResultStore(workspace).settings()


def _rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rescore analyses that have stored settings and stale results."""
    workspace = Workspace(spark, args.workspace)
    return ledger_runs.rerun_with_stored_settings(
        workspace, LedgerStore(workspace).accepted()
    )


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume interrupted runs in the workspace."""
    workspace = Workspace(spark, args.workspace)
    lines = LedgerStore(workspace).accepted()
    return ledger_runs.resume_stopped_runs(ResultStore(workspace), lines)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest pending ledger files and rescore the affected analyses."""
    ledger_stream = stream_table(spark, args.data, "journal_lines")
    return stream_refresh(Workspace(spark, args.workspace), ledger_stream).runs()


def _publish_vendors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a vendor subledger table and publish the results as a table."""
    return publishing.vendor_subledger_to_results_table(
        Workspace(spark, args.workspace),
        args.input_table,
        args.output_table,
        read_table(spark, args.data, "analyses"),
        args.risk_floor,
        table_format=args.table_format,
    )


def _publish_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the latest high-risk transactions as a table."""
    return publishing.high_risk_transactions_to_table(
        Workspace(spark, args.workspace),
        *_load_results_and_runs(spark, args),
        *read_tables(spark, args.data, "analyses", "engagements"),
        args.output,
        args.output_table,
        args.risk_floor,
        table_format=args.table_format,
    )


def _publish_revenue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the latest revenue results as a table."""
    return publishing.revenue_results_to_table(
        Workspace(spark, args.workspace),
        *read_tables(spark, args.data, "revenue_results", "analysis_runs", "analyses"),
        args.output_table,
        args.risk_floor,
        read_table(spark, args.data, "engagements"),
        args.table_format,
    )


def _assign_tasks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create and route review tasks for the risky rows of linked results."""
    if args.link:
        requests = task_assignment.build_single_request(spark, args.link, args.rules)
    else:
        requests = read_table(spark, args.data, "review_requests")
    return task_assignment.assign_review_tasks(
        _open_workspace_with_tasks(spark, args),
        requests,
        *_load_results_and_runs(spark, args),
        _load_analyses(spark, args),
        read_table(spark, args.data, "reviewers"),
        _build_task_settings(args),
    )


def _score_and_assign(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the ledgers and create review tasks for the new results."""
    table_names = (
        "journal_lines",
        "review_requests",
        "analysis_runs",
        "analyses",
        "reviewers",
    )
    tables = read_tables(spark, args.data, *table_names)
    return task_assignment.score_then_assign_tasks(
        _open_workspace_with_tasks(spark, args),
        *tables,
        args.run_key,
        _build_task_settings(args),
        _load_indicators(args),
    )


def _load_analyses(spark: SparkSession, args: Namespace) -> DataFrame:
    input_analyses = read_table(spark, args.data, "analyses")
    return setup.get_known_analyses(Workspace(spark, args.workspace), input_analyses)


def _load_named_analysis(spark: SparkSession, args: Namespace) -> DataFrame:
    analysis = _load_analyses(spark, args).filter(
        col("analysis_id") == args.analysis_id
    )
    if analysis.isEmpty():
        raise ValidationError(f"There is no analysis {args.analysis_id}")
    return analysis


def _load_chart_of_accounts(spark: SparkSession, args: Namespace) -> DataFrame:
    input_chart = read_table(spark, args.data, "account_chart")
    return setup.get_known_mappings(Workspace(spark, args.workspace), input_chart)


def _load_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.uploads:
        return spark.read.parquet(args.uploads)
    return read_table(spark, args.data, "upload_records")


def _load_indicators(args: Namespace) -> list[Indicator] | None:
    return deserialize_settings(args.settings) if args.settings else None


def _build_new_analysis(args: Namespace) -> setup.AnalysisSpec:
    return setup.AnalysisSpec(args.analysis_name, args.currency, args.period or ())


def _load_results_and_runs(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    if not args.own_results:
        return read_tables(spark, args.data, "result_rows", "analysis_runs")
    result_store = ResultStore(Workspace(spark, args.workspace))
    return [result_store.result_rows(), result_store.runs()]


def _open_workspace_with_tasks(spark: SparkSession, args: Namespace) -> Workspace:
    workspace = Workspace(spark, args.workspace)
    TaskStore(workspace).start_as(read_table(spark, args.data, "review_tasks"))
    return workspace


def _build_task_settings(args: Namespace) -> TaskSettings:
    return TaskSettings(args.filter, args.logical_name, args.routing_column)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerscope", description="Ledger risk analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, job: Callable, options: str, **defaults: object) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in (*options.split(), "--save-to"):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job, **defaults)

    common = "--data --workspace"
    add_command("query", _query, "name --data")
    add_command("extract", _extract, "--input-table --bound --sql --output")
    add_command(
        "risky-transactions",
        _risky_transactions,
        f"{common} --ledger --source-id --output --risk-floor --organization --engagement "
        f"{_NEW_ANALYSIS_OPTIONS}",
        risk_floor=HIGH_RISK,
    )
    add_command("first-run", _first_run, f"{common} --settings")
    add_command("onboard", _onboard, f"{common} --uploads {_NEW_ANALYSIS_OPTIONS}")
    add_command(
        "rerun", _rerun, f"{common} --sources --replace-sources --run-key --settings"
    )
    add_command(
        "add-file",
        _add_file,
        f"{common} --analysis-id --ledger --source-id --replace-sources",
    )
    add_command("upload", _upload, f"{common} --uploads --run-key")
    add_command("merge", _merge, f"{common} --uploads")
    add_command("configure", _configure, f"{common} --analysis-id --settings")
    add_command("rescore", _rescore, "--workspace")
    add_command("resume", _resume, "--workspace")
    add_command("refresh", _refresh, common)
    add_command(
        "publish-vendors",
        _publish_vendors,
        f"{common} --input-table {_TABLE_OPTIONS}",
        risk_floor=0,
    )
    add_command(
        "publish-transactions",
        _publish_transactions,
        f"{common} --own-results --output {_TABLE_OPTIONS}",
        risk_floor=HIGH_RISK,
    )
    add_command(
        "publish-revenue", _publish_revenue, f"{common} {_TABLE_OPTIONS}", risk_floor=0
    )
    add_command(
        "assign-tasks",
        _assign_tasks,
        f"{common} --own-results --link --rules {_TASK_OPTIONS}",
    )
    add_command(
        "score-and-assign",
        _score_and_assign,
        f"{common} --run-key --settings {_TASK_OPTIONS}",
    )
    return parser
