"""Jobs that ingest uploaded records and merge them into the stored ledger used by analysis runs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from ledgerscope.operators.periods import with_current_period
from ledgerscope.operators.uploads import (
    OK,
    parse_csv_records,
    parse_json_records,
    filter_by_format,
)
from ledgerscope.plans.ledger_runs import build_run_key, rerun_analysis
from ledgerscope.scale.joins import lookup, cache_lookup_table, filter_by_values
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import small_tasks
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.stores.table import StoredTable
from ledgerscope.stores.uploads import LINEAGE_COLUMNS, UploadStore
from ledgerscope.stores.workspace import Workspace

FORMATS = ("csv", "jsonl")

_UNMERGED_SCHEMA = """
    record_id bigint, source_id string, analysis_id string, file_name string,
    sent_at timestamp_ntz, status string, header_line string, record_text string"""


def ingest_csv_uploads(workspace: Workspace, uploads: DataFrame) -> DataFrame:
    """Parse and store uploaded CSV sources, and return each record with its status.

    Reloading a source overwrites it. Other sources are not rewritten.
    """
    records = filter_by_format(uploads, "csv").select(
        *LINEAGE_COLUMNS, "header_line", "record_text"
    )
    return UploadStore(workspace, "csv").replace_sources(parse_csv_records(records))


def merge_uploads_into_ledger(
    workspace: Workspace, uploads: DataFrame, formats: Sequence[str] = ("jsonl",)
) -> DataFrame:
    """Upsert ledger lines from the uploads in the given file formats.

    The most recently sent change takes precedence, and only changed lines are written. Records
    that are invalid or have no analysis id are quarantined in ``unmerged_records``.

    Returns the merged ledger, where ``action`` is the last operation applied to each line:
    INSERTED, UPDATED, or KEPT if there was none.
    """
    ledger_store = LedgerStore(workspace)
    ledger_store.apply_changes(
        quarantine_invalid_records(workspace, parse_uploads(uploads, formats))
    )
    return ledger_store.lines().fillna("KEPT", ["action"])


def upload_and_rerun_analysis(
    workspace: Workspace,
    uploads: DataFrame | None,
    analyses: DataFrame,
    chart: DataFrame,
    run_key: str | None = None,
) -> DataFrame:
    """Merge CSV and JSON Lines uploads into their ledgers and rescore the affected analyses.

    If ``uploads`` is None, merges the records already ingested into the workspace. Each analysis
    keeps its settings, and a blocked analysis keeps its previous result. Returns the
    ``rerun_analysis`` report. Unknown analyses are listed in the ``unknown_analyses`` report.
    """
    if uploads is None:
        stored_records = reduce(
            DataFrame.union, [UploadStore(workspace, fmt).lines() for fmt in FORMATS]
        )
        parsed_records = stored_records.withColumn("status", lit(OK))
    else:
        parsed_records = parse_uploads(uploads)
    changes = quarantine_invalid_records(workspace, parsed_records)
    LedgerStore(workspace).apply_changes(with_current_period(changes, analyses))
    change_counts = cache_lookup_table(
        changes.groupBy("analysis_id").agg(count("*").alias("records"))
    )
    workspace.report(
        "unknown_analyses", lookup(change_counts, analyses, "analysis_id", "anti")
    )
    affected_analyses = filter_by_values(analyses, change_counts, "analysis_id")
    return rerun_analysis(
        workspace, affected_analyses, chart, run_key=build_run_key("upload", run_key)
    )


def parse_uploads(uploads: DataFrame, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Parse, deduplicate and materialize records in ``formats``, adding status and typed fields."""
    parsers = {
        "csv": parse_csv_records,
        "jsonl": lambda df: parse_json_records(df.distinct()),
    }
    columns = [*LINEAGE_COLUMNS, "header_line", "record_text"]
    parsed_dfs = [
        parsers[fmt](filter_by_format(uploads, fmt).select(*columns)) for fmt in formats
    ]
    unsupported_records = (
        uploads.filter(~col("file_format").isin(*FORMATS)).select(*columns).distinct()
    )
    parsed_records = reduce(DataFrame.unionByName, parsed_dfs).unionByName(
        unsupported_records.withColumn("status", lit("UNKNOWN_FORMAT")),
        allowMissingColumns=True,
    )
    with small_tasks(uploads.sparkSession):
        return materialize(parsed_records)


def quarantine_invalid_records(
    workspace: Workspace, records: DataFrame, unassigned: str = "NO_ANALYSIS"
) -> DataFrame:
    """Return valid records that have an analysis id, and quarantine the rest with a reason."""
    is_unassigned = (col("status") == OK) & isnull("analysis_id")
    status = when(is_unassigned, unassigned).otherwise(col("status"))
    records = records.withColumn("status", status)
    quarantine_table = unmerged_records(workspace)
    invalid_records = quarantine_table.conform(records.filter(col("status") != OK))
    quarantine_table.append(quarantine_table.unseen(invalid_records, "record_id"))
    return records.filter(col("status") == OK).drop("header_line", "record_text")


def unmerged_records(workspace: Workspace) -> StoredTable:
    """Return the quarantine table of unmerged records, with their raw text and rejection reason."""
    return workspace.table("unmerged_records", schema=_UNMERGED_SCHEMA)
