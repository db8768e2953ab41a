"""Tests for consecutive job runs in a shared workspace, using synthetic ledger files."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, hour, lit

from ledgerscope.errors import ColumnMappingError, SettingsError
from ledgerscope.operators.indicators import (
    Indicator,
    duplicate_amount,
    large_amount,
    round_amount,
    unbalanced,
    weekend,
)
from ledgerscope.operators.scoring import score_lines
from ledgerscope.operators.settings import deserialize_settings, serialize_settings
from ledgerscope.plans import ledger_runs, loading
from ledgerscope.plans.risky_transactions import ledger_to_risky_transactions
from ledgerscope.schemas import JOURNAL_LINES, JOURNAL_TRANSACTIONS
from ledgerscope.sources.dataset import stream_table
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.stores.results import ResultStore
from ledgerscope.streaming.refresh import stream_refresh
from tests.builders import csv_upload, append_to_table, table, transaction
from tests.compare import sorted_column_values, rows_of

HEADER = "analysis_id,rowid,txid,effective_date,account_id,debit,credit\n"


@pytest.fixture
def setting():
    """Return the analyses and chart of accounts DataFrames."""
    chart_df = table("account_chart", {"account_id": "1000"}, {"account_id": "4000"})
    return table("analyses", {}), chart_df


def latest_risks(workspace) -> list[tuple]:
    return rows_of(ResultStore(workspace).scan_result(JOURNAL_LINES), "rowid", "risk")


def test_multi_file_ingest_deduplicates_without_losing_lines(
    workspace, tmp_path, setting
):
    files = {
        "q1/ledger.csv": f"{HEADER}a1,1,1,2022-01-05,1000,5,\na1,1\n",
        "q1/copy.csv": "credit,debit,account_id,effective_date,txid,rowid,analysis_id\n"
        ",5,1000,2022-01-05,1,1,a1\n",
        "q2/ledger.csv": f"{HEADER}a1,2,2,2022-04-05,1000,7,\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    job_args = tmp_path / "out", *setting, table("engagements", {})
    for quarter in ("q1", "q2"):
        exported_df = ledger_to_risky_transactions(
            workspace, tmp_path / quarter, *job_args, indicators=[round_amount()]
        )
    assert rows_of(exported_df, "txid", "line_count", "total_debit") == [
        (1, 1, 5),
        (2, 1, 7),
    ]
    rejected_df = LedgerStore(workspace).rejected()
    ((reason, raw_record),) = rows_of(rejected_df, "reject_reason", "malformed_record")
    assert (reason, raw_record.strip()) == ("MALFORMED", "a1,1")


@pytest.mark.parametrize(
    ("replace", "rowids"), [(False, [10, 11, 20, 21]), (True, [10, 20, 21])]
)
def test_source_reload_removes_old_lines_only_in_replace_mode(
    workspace, setting, replace, rowids
):
    analyses_df, _ = setting
    ledger_runs.load_sources(
        workspace, table("journal_lines", *transaction(1, "5")), analyses_df
    )
    updates_df = table("journal_lines", transaction(1, "6")[0], *transaction(2, "5"))
    ledger_runs.load_sources(workspace, updates_df, analyses_df, replace)
    lines_df = LedgerStore(workspace).lines()
    assert sorted_column_values(lines_df, "rowid") == rowids
    assert sorted_column_values(lines_df.filter("rowid = 10"), "debit") == [6]
    assert (
        sorted_column_values(LedgerStore(workspace).superseded(), "rowid")
        == [10, 11][: 1 + replace]
    )


def test_conflicting_version_in_same_batch_is_recorded_as_superseded(
    workspace, setting
):
    versions = transaction(1, "5")[0], transaction(1, "6", source_id="s2")[0]
    ledger_runs.load_sources(
        workspace, table("journal_lines", *versions * 2), setting[0]
    )
    assert rows_of(LedgerStore(workspace).lines(), "source_id", "debit") == [("s2", 6)]
    (superseded_row,) = LedgerStore(workspace).superseded().collect()
    assert superseded_row.source_id == "s1" and '"debit":5.00' in superseded_row.version


def test_rerun_includes_uploads_and_corrections(workspace, setting):
    ledger_df = table("journal_lines", *transaction(1, "5"))
    indicators = [unbalanced(3), duplicate_amount(1)]
    ledger_runs.first_analysis_run(
        workspace, ledger_df, *setting, table("engagements", {}), indicators
    )
    correction = """{"rowid": 10, "transaction_id": 1, "effective_date": "2022-4-13",
        "account_id": "1000", "debit": 999}"""
    uploads_df = table(
        "upload_records",
        csv_upload(1, "u1", "20,2,2022-4-13,4000,,5"),
        {"record_id": 2, "file_format": "jsonl", "record_text": correction},
    )
    loading.ingest_csv_uploads(workspace, uploads_df)
    loading.upload_and_rerun_analysis(workspace, None, *setting)
    assert latest_risks(workspace) == [(10, 0), (11, 2500), (20, 10000)]

    loading.upload_and_rerun_analysis(workspace, uploads_df, *setting)
    ledger_runs.load_sources(workspace, ledger_df, setting[0])
    store = LedgerStore(workspace)
    assert rows_of(store.lines(), "rowid", "action", "debit") == [
        (10, "UPDATED", Decimal(999)),
        (11, None, None),
        (20, "INSERTED", 0),
    ]
    assert latest_risks(workspace) == [(10, 7500), (11, 10000), (20, 10000)]
    expected_df = score_lines(store.accepted(), indicators)
    assert latest_risks(workspace) == rows_of(expected_df, "rowid", "risk")


def test_rerun_resume_and_refresh_reuse_initial_settings(
    spark, workspace, tmp_path, setting, stop_at
):
    def make_lines(transaction_id: int):
        return table(
            "journal_lines", *transaction(transaction_id, "5", journal="MANUAL")
        )

    indicators = [Indicator("manual", 3, col("journal") == "MANUAL"), weekend(1)]
    ledger_runs.first_analysis_run(
        workspace, make_lines(1), *setting, table("engagements", {}), indicators
    )
    with stop_at(JOURNAL_TRANSACTIONS):
        ledger_runs.append_and_rerun_analysis(workspace, make_lines(2), *setting)
    ledger_runs.resume_stopped_runs(
        ResultStore(workspace), LedgerStore(workspace).accepted()
    )
    assert latest_risks(workspace) == [(10, 7500), (11, 7500), (20, 7500), (21, 7500)]

    append_to_table(tmp_path, "journal_lines", transaction(3, "5"))
    stream_refresh(workspace, stream_table(spark, tmp_path, "journal_lines"))
    assert [risk for _, risk in latest_risks(workspace)] == [7500] * 4 + [0] * 2


def test_scheduled_job_resumes_with_original_settings_and_is_idempotent(
    workspace, setting, stop_at
):
    ledger_df = table(
        "journal_lines", *transaction(1, "5", loaded_at=datetime(2999, 1, 1))
    )
    ledger_runs.store_settings(
        workspace, setting[0], [round_amount(1), weekend(4)], ledger_df
    )
    with stop_at(JOURNAL_LINES):
        ledger_runs.rerun_with_stored_settings(workspace, ledger_df)
    ledger_runs.store_settings(workspace, setting[0], [weekend()], ledger_df)
    counts = [
        ledger_runs.rerun_with_stored_settings(workspace, ledger_df).count()
        for _ in "12"
    ]
    assert counts == [1, 0]
    assert latest_risks(workspace) == [(10, 2000), (11, 2000)]


def test_indicator_accepts_client_columns_and_rejects_missing_columns(
    workspace, setting
):
    ledger_df = table("journal_lines", *transaction(1, "5")).withColumns(
        {"Cost.Center": col("rowid") - 10, "risk": lit("the client's own")}
    )

    def run_analysis(column: str) -> None:
        indicators = [Indicator("head_office", 1, col(column) == 0)]
        ledger_runs.first_analysis_run(
            workspace, ledger_df, *setting, table("engagements", {}), indicators
        )

    with pytest.raises(ColumnMappingError, match="head_office"):
        run_analysis("branch")
    assert ResultStore(workspace).runs().isEmpty()
    run_analysis("`Cost.Center`")
    assert latest_risks(workspace) == [(10, 10000), (11, 0)]
    assert "client_risk" in ResultStore(workspace).scan_result(JOURNAL_LINES).columns


def test_settings_serialization_round_trip_preserves_scores():
    ledger_df = table(
        "journal_lines",
        *transaction(1, "5", memo="it's 50%\\", posted_at=datetime(2022, 4, 13, 23)),
        *transaction(2, "900", journal="MANUAL"),
    )
    conditions = [
        col("memo") == "it's 50%\\",
        ~hour("posted_at").between(6, 21),
        col("journal").isin("MANUAL", "ACCRUAL") & (col("amount") > 100.5),
        expr("exists(split(memo, ' '), word -> word LIKE '50%')"),
    ]
    indicators = [
        Indicator(f"test{n}", 2**n, condition) for n, condition in enumerate(conditions)
    ]
    indicators.append(large_amount(0.5, 1.5))
    before, after = (
        rows_of(
            score_lines(ledger_df, settings, keep=["memo", "posted_at", "journal"]),
            "rowid",
            "risk",
        )
        for settings in (
            indicators,
            deserialize_settings(serialize_settings(indicators, ledger_df)),
        )
    )
    assert before == after == [(10, 7096), (11, 7096), (20, 2903), (21, 2903)]
    with pytest.raises(SettingsError):
        deserialize_settings('[{"kind": "full_moon"}]')
