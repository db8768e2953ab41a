"""Tests for export and publishing jobs: validation, reports and output files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, trim, when

from ledgerscope.errors import ColumnMappingError, ValidationError
from ledgerscope.plans import exports, publishing
from ledgerscope.schemas import (
    JOURNAL_LINES,
    JOURNAL_TRANSACTIONS,
    RESULT_ID,
    VENDOR_ENTRIES,
)
from ledgerscope.sources.catalog import save_table, temporary_schema
from ledgerscope.sources.csv_files import current_export, write_csv_files
from ledgerscope.stores.results import ResultStore
from tests.builders import table, transaction
from tests.compare import sorted_column_values, rows_of


def test_export_with_altered_values_fails_control_totals(spark, tmp_path, monkeypatch):
    def write_trimmed(df, *args, **kwargs):
        return write_csv_files(df.withColumn("memo", trim("memo")), *args, **kwargs)

    monkeypatch.setattr(exports, "write_csv_files", write_trimmed)
    ledger_df = table("journal_lines", *transaction(1, "5", memo=" padded "))
    with pytest.raises(ValidationError, match="a1"):
        exports.export_ledger_csv_folders(ledger_df, tmp_path)
    assert current_export(spark, tmp_path) is None


def test_saved_query_export_partitions_by_request_and_reports_errors(
    spark, workspace, tmp_path
):
    requests_df = table(
        "review_requests",
        {"export_table": JOURNAL_LINES, "export_fields": ["risk"]},
        {
            "request_id": 2,
            "export_table": JOURNAL_LINES,
            "export_query": '{"risk": {"$near": 1}}',
        },
        {"request_id": 3, "export_table": "gl_balances"},
        {"request_id": 4, "export_table": JOURNAL_LINES, "analysis_url": None},
        {"request_id": 5, "export_table": JOURNAL_LINES, "export_query": '{"risk": 1}'},
    )
    results_df = table("result_rows", {"rowid": 7, "risk": 3000})
    exports.export_saved_queries(workspace, requests_df, results_df, tmp_path / "out")
    assert rows_of(
        workspace.read_report("export_requests"), "request_id", "outcome"
    ) == [
        (1, "EXPORTED"),
        (2, "INVALID_FILTER"),
        (3, "UNKNOWN_TABLE"),
        (4, "UNKNOWN_RESULT"),
        (5, "EXPORTED"),
    ]
    assert {
        file.parent.name: file.read_text() for file in (tmp_path / "out").rglob("*.csv")
    } == {
        "request_id=1": "rowid,txid,risk\n7,1,3000\n",
        "request_id=5": "rowid,txid,risk,effective_date,company_code\n",
    }


def test_vendor_amounts_are_published_exactly_or_reported(spark, workspace):
    schema = temporary_schema(spark)
    entries_df = table("vendor_entries", {"entry_id": 1}, {"entry_id": 2})
    amount = when(col("entry_id") == 1, 12500000.0).otherwise(1.239)
    save_table(entries_df.withColumn("amount", amount), f"{schema}.input")
    published_df = publishing.vendor_subledger_to_results_table(
        workspace, f"{schema}.input", f"{schema}.output", table("analyses", {})
    )
    assert rows_of(published_df, "entry_id", "amount") == [(1, 12500000)]
    (rejected_row,) = workspace.read_report("unreadable_entries").collect()
    assert (
        rejected_row.unreadable_fields == "amount" and "1.239" in rejected_row.as_given
    )


def test_vendor_job_rejects_invalid_setups_and_stores_results(spark, workspace):
    schema = temporary_schema(spark)
    entries_df = table(
        "vendor_entries", {"entry_id": 1}, {"entry_id": 2, "analysis_id": "a2"}
    )
    invalid_setup = {"analysis_id": "a2", "engagement_id": "e2", "source_types": []}
    args = (
        workspace,
        f"{schema}.input",
        f"{schema}.output",
        table("analyses", {}, invalid_setup),
    )

    save_table(entries_df.drop("amount"), f"{schema}.input")
    with pytest.raises(ColumnMappingError, match="amount"):
        publishing.vendor_subledger_to_results_table(*args)
    assert not spark.catalog.tableExists(f"{schema}.output")

    save_table(entries_df, f"{schema}.input")
    assert sorted_column_values(
        publishing.vendor_subledger_to_results_table(*args), "entry_id"
    ) == [1]
    assert sorted_column_values(
        ResultStore(workspace).scan_result(VENDOR_ENTRIES), "entry_id"
    ) == [1]
    violations = rows_of(
        workspace.read_report("refused_setups"), "rule_name", "subject"
    )
    assert violations == [("ONE_SOURCE_TYPE", "a2")]


def test_publishing_does_not_fall_back_to_stale_result(spark, workspace, tmp_path):
    df = table(
        "result_rows", {"logical_name": JOURNAL_TRANSACTIONS, "rowid": 1, "risk": 3000}
    )
    lookup_dfs = table("analyses", {}), table("engagements", {})
    targets = tmp_path / "export", f"{temporary_schema(spark)}.high_risk"

    def publish(*runs: dict) -> list[tuple]:
        runs_df = table("analysis_runs", *runs)
        published_df = publishing.high_risk_transactions_to_table(
            workspace, df, runs_df, *lookup_dfs, *targets
        )
        return rows_of(published_df, "company_code", "label")

    assert publish({}) == [("0042", "Org / Audit")]
    assert publish({}, {"run_seq": 2, RESULT_ID: "r2"}) == []
    assert sorted_column_values(
        workspace.read_report("results_without_transactions"), RESULT_ID
    ) == ["r2"]


def test_revenue_without_date_column_fails_before_writing(workspace):
    revenue_df = table("revenue_results").select(
        RESULT_ID, "rowid", "last_update", "risk"
    )
    with pytest.raises(ColumnMappingError):
        publishing.revenue_results_to_table(
            workspace, revenue_df, table("analysis_runs"), table("analyses"), "unused"
        )
    assert not Path(workspace.root).exists()
